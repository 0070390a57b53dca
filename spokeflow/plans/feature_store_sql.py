"""DuckDB reference SQL for the queries in ``feature_store``."""

from spokeflow.plans.common_sql import KEY, RUN_TIME, merge_into_features, window_counts
from spokeflow.plans.features_sql import LATE_EVENT_REPAIR

_HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in KEY.split(", "))
_REJECTED_BATCH_IDS = f"""
    SELECT DISTINCT batch_id FROM staged_features WHERE {_HAS_KEY}
    GROUP BY batch_id, {KEY} HAVING count(*) > 1"""
_ACCEPTED_ROWS = (
    f"SELECT * FROM staged_features WHERE batch_id NOT IN ({_REJECTED_BATCH_IDS})"
)
_STATION_COUNTS = window_counts(condition="station_id IS NOT NULL")
_WIDE_COLUMNS = {
    f"{name}_{window_len}": f"feature_name = '{name}' AND window_len = '{window_len}'"
    for name, window_len in [
        ("pickup_count", "30m"),
        ("dropoff_count", "60m"),
        ("pickup_count", "2h"),
        ("dropoff_count", "2h"),
        ("pickup_count", "5h"),
        ("dropoff_count", "5h"),
        ("inflow_velocity", "15m"),
        ("avg_delta_pickup", "24h"),
        ("is_peak_station", "all_time"),
    ]
}
_WIDE_VALUES = [
    f"max(value) FILTER ({condition}) AS {name}"
    for name, condition in _WIDE_COLUMNS.items()
]

DAILY_FEATURE_RUN = merge_into_features(
    window_counts(condition="event_date = DATE '2025-09-24'")
)

REFRESH_TRAILING_FEATURES = merge_into_features(f"""
    SELECT station_id, counted || '_count' AS feature_name, '5h' AS window_len,
           (count(*) FILTER (kind = counted))::DOUBLE AS value, {RUN_TIME} AS as_of
    FROM (SELECT *, unnest(['pickup', 'dropoff']) AS counted FROM raw_events)
    WHERE ts_iso >= {RUN_TIME} - INTERVAL 5 HOUR GROUP BY station_id, counted""")

MERGE_STAGED_FEATURES = merge_into_features(f"""
    SELECT * FROM ({_ACCEPTED_ROWS})
    QUALIFY NOT ({_HAS_KEY}) OR batch_id = max(batch_id) OVER (PARTITION BY {KEY})""")

MERGE_AUDIT_COUNTS = f"""
    WITH matched AS (
        SELECT batch_id, CASE WHEN {_HAS_KEY} THEN coalesce(
            copies, (batch_id > min(batch_id) OVER (PARTITION BY {KEY}))::BIGINT
        ) ELSE 0 END AS matches
        FROM ({_ACCEPTED_ROWS})
        LEFT JOIN (SELECT {KEY}, count(*) AS copies FROM station_features GROUP BY ALL)
            USING ({KEY})
    ), effects AS (
        SELECT batch_id, count(*) FILTER (matches = 0) AS inserts, sum(matches)::BIGINT AS updates
        FROM matched GROUP BY ALL
    )
    SELECT batch_id, staged_rows, inserts IS NULL AS refused,
           coalesce(inserts, 0) AS inserted_rows, coalesce(updates, 0) AS updated_rows,
           inserted_rows + updated_rows AS affected_rows
    FROM (SELECT batch_id, count(*) AS staged_rows FROM staged_features GROUP BY ALL)
    LEFT JOIN effects USING (batch_id)"""

BACKFILL_TUMBLING_FEATURES = f"""
    WITH days AS (
        SELECT DATE '2025-09-11' + unnest(range(14))::INTEGER AS run_day
    ), seen AS (
        SELECT ts_iso::DATE AS run_day, count(station_id) AS events FROM raw_events GROUP BY ALL
    ), changes AS (
        SELECT (as_of - INTERVAL 1 MINUTE)::DATE AS run_day, count(*) AS made,
               count(*) FILTER (copies IS NULL) AS inserts, sum(copies)::BIGINT AS updates
        FROM ({_STATION_COUNTS})
        LEFT JOIN (SELECT {KEY}, count(*) AS copies FROM station_features GROUP BY ALL)
            USING ({KEY})
        GROUP BY ALL
    )
    SELECT run_day, coalesce(events, 0) AS events_read, coalesce(made, 0) AS feature_rows,
           coalesce(inserts, 0) AS inserted_rows, coalesce(updates, 0) AS updated_rows
    FROM days LEFT JOIN seen USING (run_day) LEFT JOIN changes USING (run_day)"""

MERGE_LATE_EVENTS = merge_into_features(LATE_EVENT_REPAIR)

LAYOUT_FEATURES_CLUSTERED = """
    SELECT coalesce(stored.city_id, stations.city_id) AS city_id, station_id, feature_name,
           window_len, value, as_of, as_of::DATE AS event_date
    FROM station_features AS stored LEFT JOIN stations USING (station_id)"""

FEATURE_LOOKUP = (
    "SELECT * FROM station_features WHERE station_id = 'dk-hub' AND window_len = '2h'"
)

LATEST_FEATURES = """
    SELECT station_id, feature_name, window_len, value, as_of
    FROM station_features WHERE as_of IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, feature_name, window_len
        ORDER BY as_of DESC, value DESC NULLS LAST) = 1"""

PIVOT_LATEST_FEATURES = f"""
    SELECT station_id, max(value) FILTER (feature_name = 'pickup_count') AS pickup_count,
           max(value) FILTER (feature_name = 'dropoff_count') AS dropoff_count
    FROM ({LATEST_FEATURES}) WHERE window_len = '2h' GROUP BY ALL"""

WIDE_FEATURE_HISTORY = f"""
    SELECT station_id, as_of, {", ".join(_WIDE_VALUES)}
    FROM station_features
    WHERE station_id IS NOT NULL AND as_of IS NOT NULL AND ({" OR ".join(_WIDE_COLUMNS.values())})
    GROUP BY ALL"""

FEATURE_HISTORY = """
    SELECT *, rank() OVER (ORDER BY as_of DESC NULLS LAST) AS recency_rank
    FROM station_features ORDER BY recency_rank"""

RECONCILE_FEATURES = f"""
    WITH stored AS (
        SELECT {KEY}, count(*) AS copies, max(value) AS stored_value FROM station_features
        WHERE {_HAS_KEY} AND (feature_name = 'pickup_count' AND window_len = '30m'
                              OR feature_name = 'dropoff_count' AND window_len = '60m')
        GROUP BY ALL
    )
    SELECT {KEY},
           CASE WHEN copies IS NULL THEN 'missing'
                WHEN value IS NULL THEN 'surplus'
                WHEN copies > 1 THEN 'repeated'
                WHEN stored_value IS DISTINCT FROM value THEN 'wrong' END AS status,
           value AS expected_value, coalesce(copies, 0) AS stored_rows, stored_value
    FROM ({_STATION_COUNTS}) FULL JOIN stored USING ({KEY}) WHERE status IS NOT NULL"""

FEATURE_FRESHNESS = f"""
    SELECT city_id, feature_name, '5h' AS window_len,
           count(*) FILTER (newest > {RUN_TIME} - INTERVAL 5 HOUR) AS fresh_stations,
           count(*) FILTER (newest <= {RUN_TIME} - INTERVAL 5 HOUR) AS stale_stations,
           count(*) FILTER (newest IS NULL) AS missing_stations
    FROM (SELECT *, unnest(['pickup_count', 'dropoff_count']) AS feature_name FROM stations)
    LEFT JOIN (
        SELECT station_id, feature_name, max(as_of) AS newest FROM station_features
        WHERE window_len = '5h' AND as_of <= {RUN_TIME} AND isfinite(value) GROUP BY ALL
    ) USING (station_id, feature_name)
    GROUP BY city_id, feature_name"""
