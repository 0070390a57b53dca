"""DuckDB reference SQL for the queries in ``features``."""

from spokeflow.plans.common_sql import (
    KEY,
    RUN_TIME,
    SIGNED_DELTA,
    hourly_examples,
    window_counts,
    window_end,
    windowed_events,
)

_LAST_RUN = "TIMESTAMPTZ '2025-09-22 18:00:00+00'"


def _trailing_filter(kind: str, lookback: str) -> str:
    return f"FILTER (kind = '{kind}' AND ts_iso >= {RUN_TIME} - INTERVAL {lookback})"


def _feature_value_asof(name: str, window_len: str, lookback: str) -> str:
    return f"""coalesce((
        SELECT value FROM station_features AS stored
        WHERE stored.station_id = labels.station_id AND NOT isnan(value)
          AND feature_name = '{name}' AND window_len = '{window_len}'
          AND as_of <= hour_start AND as_of > hour_start - INTERVAL {lookback}
        ORDER BY as_of DESC, value DESC LIMIT 1
    ), 0) AS {name}_{window_len}"""


TUMBLING_FEATURES = window_counts()

INFLOW_VELOCITY = f"""
    SELECT station_id, 'inflow_velocity' AS feature_name, '15m' AS window_len,
           count(*) / 15 AS value, {window_end(15)} AS as_of
    FROM raw_events WHERE kind = 'dropoff' AND ts_iso IS NOT NULL GROUP BY ALL"""

TRAILING_COUNTS_WIDE = f"""
    SELECT station_id, count(*) FILTER (kind = 'pickup') AS pickup_count,
           count(*) FILTER (kind = 'dropoff') AS dropoff_count, {RUN_TIME} AS computed_at
    FROM raw_events WHERE ts_iso >= {RUN_TIME} - INTERVAL 2 HOUR GROUP BY station_id"""

AVG_DELTA_PICKUP = f"""
    SELECT station_id, 'avg_delta_pickup' AS feature_name, '24h' AS window_len,
           avg(delta) AS value, {RUN_TIME} AS as_of
    FROM raw_events WHERE kind = 'pickup' AND ts_iso >= {RUN_TIME} - INTERVAL 24 HOUR
    GROUP BY station_id"""

IS_PEAK_STATION = """
    SELECT station_id, stations.city_id, count(events.station_id) AS event_count,
           'is_peak_station' AS feature_name, 'all_time' AS window_len,
           (event_count > avg(event_count) OVER (PARTITION BY stations.city_id))::DOUBLE AS value
    FROM stations LEFT JOIN raw_events AS events USING (station_id)
    GROUP BY station_id, stations.city_id"""

FEATURE_CATALOG_RUN = f"""
    WITH wide AS (
        SELECT stations.city_id, station_id, count(events.station_id) AS seen,
               [count(*) {_trailing_filter("pickup", "2 HOUR")}, count(*) {_trailing_filter("dropoff", "2 HOUR")},
                count(*) {_trailing_filter("pickup", "5 HOUR")}, count(*) {_trailing_filter("dropoff", "5 HOUR")},
                count(*) {_trailing_filter("dropoff", "15 MINUTE")} / 15,
                avg(delta) {_trailing_filter("pickup", "24 HOUR")},
                (seen > avg(seen) OVER (PARTITION BY stations.city_id))::DOUBLE] AS cells
        FROM stations
        LEFT JOIN (FROM raw_events WHERE ts_iso < {RUN_TIME}) AS events USING (station_id)
        GROUP BY stations.city_id, station_id
    )
    SELECT city_id, station_id,
           unnest(['pickup_count', 'dropoff_count', 'pickup_count', 'dropoff_count',
                   'inflow_velocity', 'avg_delta_pickup', 'is_peak_station']) AS feature_name,
           unnest(['2h', '2h', '5h', '5h', '15m', '24h', 'all_time']) AS window_len,
           unnest(cells) AS value, {RUN_TIME} AS as_of
    FROM wide"""

BACKFILL_TRAILING_FEATURES = f"""
    WITH covered AS (
        SELECT station_id, kind, {window_end(30)} + unnest(range(10)) * INTERVAL 30 MINUTE AS as_of
        FROM raw_events WHERE ts_iso IS NOT NULL
    )
    SELECT station_id, counted || '_count' AS feature_name, '5h' AS window_len,
           (count(*) FILTER (kind = counted))::DOUBLE AS value, as_of
    FROM (SELECT *, unnest(['pickup', 'dropoff']) AS counted FROM covered)
    GROUP BY station_id, counted, as_of"""

LATE_EVENT_REPAIR = f"""
    SELECT {KEY}, (count(*) FILTER (ingested_at < {_LAST_RUN}))::DOUBLE AS old_value,
           count(*)::DOUBLE AS value
    FROM ({windowed_events("raw_events")})
    WHERE station_id IS NOT NULL AND as_of <= {_LAST_RUN}
    GROUP BY ALL HAVING max(ingested_at) >= {_LAST_RUN}"""

AUDIT_WINDOW_BATCHES = f"""
    SELECT feature_name, window_len, as_of, ((place - 1) // 500)::INTEGER AS batch_no,
           list(station_id ORDER BY place) AS station_ids, list(value ORDER BY place) AS counts
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY window_len, as_of ORDER BY station_id NULLS FIRST) AS place
        FROM ({window_counts()})
    ) GROUP BY ALL"""

DAILY_AUDIT_TRAIL = f"""
    WITH counts AS (
        SELECT event_date AS run_day, station_id, feature_name, window_len, as_of, count(*) AS n
        FROM ({windowed_events("raw_events")}) WHERE event_date IS NOT NULL GROUP BY ALL
    )
    SELECT run_day, feature_name, window_len, as_of, count(*) AS entries,
           sum(n)::BIGINT AS event_count, count(*) FILTER (replaced) AS overwritten
    FROM (
        SELECT *, EXISTS (
            FROM counts AS later
            WHERE later.station_id = own.station_id AND later.feature_name = own.feature_name
              AND later.as_of = own.as_of AND later.run_day > own.run_day) AS replaced
        FROM counts AS own
    ) GROUP BY ALL"""

HOURLY_NET_CHANGE = f"""
    SELECT station_id, date_trunc('hour', ts_iso) AS hour_start,
           coalesce(sum(delta) FILTER (kind = 'dropoff'), 0)::BIGINT AS bikes_in,
           coalesce(sum(delta) FILTER (kind = 'pickup'), 0)::BIGINT AS bikes_out,
           sum({SIGNED_DELTA})::BIGINT AS net_change
    FROM raw_events
    WHERE kind IN ('pickup', 'dropoff') AND station_id IS NOT NULL AND ts_iso IS NOT NULL
    GROUP BY ALL"""

TRAINING_SET_ASOF = f"""
    SELECT station_id, hour_start AS label_ts, net_change,
           {_feature_value_asof("pickup_count", "30m", "30 MINUTE")},
           {_feature_value_asof("dropoff_count", "60m", "60 MINUTE")},
           {_feature_value_asof("pickup_count", "5h", "5 HOUR")},
           {_feature_value_asof("dropoff_count", "5h", "5 HOUR")}
    FROM ({HOURLY_NET_CHANGE}) AS labels"""

HOURLY_TRAINING_SET = hourly_examples(known="ingested_at < as_of")
