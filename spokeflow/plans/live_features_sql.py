"""DuckDB reference SQL for the queries in ``live_features``."""

from spokeflow.plans.common_sql import merge_into_features, window_counts, window_end
from spokeflow.plans.ingest_sql import VALID_MESSAGES

STREAM_TUMBLING_FEATURES = window_counts(
    condition="station_id IS NOT NULL AND ingested_at < as_of + INTERVAL 2 HOUR"
)

STREAM_UPSERT_FEATURES = merge_into_features(
    window_counts(condition="station_id IS NOT NULL")
)

STREAM_TRAILING_COUNTS = f"""
    SELECT station_id, computed_at, count(*) FILTER (kind = 'pickup') AS pickup_count,
           count(*) FILTER (kind = 'dropoff') AS dropoff_count
    FROM (
        SELECT *, {window_end(30)} + unnest(range(4)) * INTERVAL 30 MINUTE AS computed_at
        FROM raw_events WHERE station_id IS NOT NULL AND ts_iso IS NOT NULL
    ) GROUP BY ALL"""

STREAM_MESSAGES_TO_FEATURES = f"""
    WITH once AS (SELECT DISTINCT message_id, station_id, kind, ts_iso FROM ({VALID_MESSAGES}))
    {window_counts("once")}"""

STREAM_LATEST_FEATURES = """
    SELECT station_id, feature_name, window_len, value, as_of, batch_id FROM staged_features
    WHERE station_id IS NOT NULL AND feature_name IS NOT NULL
      AND window_len IS NOT NULL AND as_of IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, feature_name, window_len
        ORDER BY as_of DESC, batch_id DESC, value DESC NULLS LAST) = 1"""
