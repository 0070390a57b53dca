"""Rejecting documents whose statistics are robust outliers for their language and source.

Two fixed rules come first: a document needs 50 words, and at most half of them may lie in repeated
phrases. The documents that pass are compared with their peers by minimum covariance determinant
estimates (``mcd``). Everything is computed by built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import all_of
from spokeflow.llm import mcd
from spokeflow.llm.columns import WORD_PATTERN, let, null_to_empty, split_words
from spokeflow.llm.steps import CheckpointManager
from spokeflow.sources.folders import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PEERS = 30
FALSE_POSITIVE_RATE = 1e-6

SYMBOL_PATTERN = "[#*$%&|<>]+"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Each statistic, transformed to be roughly symmetric, and a deviation too small to matter.
STATISTICS = {
    "size": ("ln(n_words)", 0.75),
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.12),
}


def text_counts(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``lang`` and ``source`` with counts over its whole text.

    - ``n_words``, and ``word_chars``, the code points in them
    - ``n_symbols``: characters among ``#*$%&|<>``
    - ``n_lines``: lines with a word, and ``n_dup_lines``, those of them equal to an earlier one
    - ``n_repeat_words``: words within a three-word phrase that the text has more than once
    """
    text = F.col("text")
    texts = docs.select("doc_id", "lang", "source", null_to_empty("text").alias("text"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = texts.withColumns({"words": split_words(text), "lines": lines})
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.octet_length(text)
        - F.octet_length(F.regexp_replace(text, SYMBOL_PATTERN, "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    named = (count.cast("long").alias(name) for name, count in counts.items())
    return parts.select("doc_id", "lang", "source", *named)


def apply_quality_rules(
    docs: DataFrame,
    false_alarms: float = FALSE_POSITIVE_RATE,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """For each row its ``doc_id``, ``COUNTS``, ``base_failed``, ``kept`` and ``distance``.

    A document is kept if it passes the fixed rules and its Mahalanobis distance is one that all but
    ``false_alarms`` of a normal distribution stay within; the limit itself is within. Its peers are
    the passing documents of its language and source or, if those are fewer than ``min_peers``, of
    its language. With too few of either it has no distance and is kept.

    A null text has no words and fails the fixed rules; a long one counts whole. A null language or
    source is one of its own. Rows are judged one by one, so null ids and repeated rows pass
    through. Other columns are ignored, and no rows give no rows.
    """
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    vectors = materialize(text_counts(docs)).selectExpr(
        "*",
        f"{failed} AS base_failed",
        *(
            f"if({failed}, NULL, {formula}) AS {name}"
            for name, (formula, _) in STATISTICS.items()
        ),
    )
    language = F.xxhash64("lang", F.isnull("lang"))
    both = F.xxhash64(language, "source", F.isnull("source"))
    estimator = mcd.MCDEstimator(
        {name: floor for name, (_, floor) in STATISTICS.items()}
    )
    with CheckpointManager() as steps:
        cohorts = F.explode(F.array(both, language)).alias("cohort")
        fitted = estimator.fit(
            vectors.filter("NOT base_failed").select(cohorts, *STATISTICS), steps
        )
        models = materialize(fitted.filter(F.col("rows") >= min_peers))

    close = estimator.distances(vectors.withColumn("cohort", both), models)
    close = close.withColumnRenamed("distance", "among_peers")
    wide = estimator.distances(close.withColumn("cohort", language), models)
    distance = F.coalesce("among_peers", "distance")
    limit = mcd.chi_square_quantile(1 - false_alarms, len(STATISTICS)) ** 0.5
    kept = ~F.col("base_failed") & (F.zeroifnull(distance) <= limit)
    verdict = kept.alias("kept"), distance.alias("distance")
    return wide.select("doc_id", *COUNT_COLUMNS, "base_failed", *verdict)


def _count_repeated_words(words: Column) -> Column:
    """Sort the phrases, find those that equal a neighbour, and count the words that they cover."""
    count = F.size(words) - 2
    parts = [
        F.slice(words, shift + 1, count).alias(f"word{shift}") for shift in range(3)
    ]
    phrases = F.sort_array(
        F.arrays_zip(*parts, F.sequence(F.lit(1), count).alias("start"))
    )

    def covered(ordered: Column) -> Column:
        def repeats(n: Column) -> Column:
            return all_of(
                ordered[n][f"word{k}"] == ordered[n - 1][f"word{k}"] for k in (2, 1, 0)
            )

        def both_spans(n: Column) -> Column:
            return F.array(
                *(ordered[n - back]["start"] + k for back in (0, 1) for k in range(3))
            )

        later = F.filter(F.sequence(F.lit(1), count - 1), repeats)
        return F.size(F.array_distinct(F.flatten(F.transform(later, both_spans))))

    return F.when(count > 1, let(phrases, covered)).otherwise(0)
