"""DuckDB reference SQL for the queries in ``classification`` that have exact results."""

_THRESHOLD_COUNTS = """
    SELECT logged_score AS threshold, count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label <> 1) AS negatives,
           (sum(positives) OVER (ORDER BY logged_score DESC))::BIGINT AS true_positives,
           (sum(negatives) OVER (ORDER BY logged_score DESC))::BIGINT AS false_positives,
           nullif(sum(positives) OVER (), 0) AS all_positives,
           nullif(sum(negatives) OVER (), 0) AS all_negatives
    FROM class_samples WHERE label IS NOT NULL AND isfinite(logged_score) GROUP BY logged_score"""

CONFUSION_MATRIX = """
    WITH cells AS (
        SELECT label AS actual_class, logged_class AS predicted_class, count(*) AS samples
        FROM class_samples WHERE label IS NOT NULL AND logged_class IS NOT NULL GROUP BY ALL
    ), classes AS (
        SELECT actual_class AS class FROM cells UNION SELECT predicted_class FROM cells
    ), square AS (
        SELECT actual.class AS actual_class, predicted.class AS predicted_class
        FROM classes AS actual, classes AS predicted
    )
    SELECT actual_class, predicted_class, coalesce(samples, 0) AS sample_count
    FROM square LEFT JOIN cells USING (actual_class, predicted_class)"""

ROC_CURVE = f"""
    SELECT threshold, true_positives, false_positives,
           true_positives / all_positives AS tpr, false_positives / all_negatives AS fpr
    FROM ({_THRESHOLD_COUNTS})"""

PRECISION_RECALL_CURVE = f"""
    SELECT threshold, share AS precision, true_positives / all_positives AS recall,
           sum(share * positives / all_positives) OVER () AS average_precision
    FROM (
        SELECT *, true_positives / (true_positives + false_positives) AS share FROM ({_THRESHOLD_COUNTS})
    )"""
