"""DuckDB reference SQL for the queries in ``forecasts`` that can be reproduced exactly."""

from spokeflow.plans.common_sql import (
    RUN_TIME,
    SIGNED_DELTA,
    hourly_examples,
    parse_zoned_time,
)

_TIMESTAMPED_PREDICTIONS = f"""
    SELECT *, {parse_zoned_time("prediction_time")} AS predicted_at
    FROM station_predictions WHERE predicted_at IS NOT NULL"""
_PREDICTIONS_WITH_REGION_DAY = f"""
    SELECT station_id, net_change, predicted_at, coalesce(region, 'unknown') AS region,
           predicted_at::DATE AS dt
    FROM ({_TIMESTAMPED_PREDICTIONS}) LEFT JOIN stations USING (station_id)"""


def _fit_count_models(examples_sql: str) -> str:
    return f"""
    WITH examples AS (
        SELECT city_id, pickups_30m AS p, dropoffs_60m AS d, unnest([1, 2, 3]) AS horizon,
               unnest([net_change_1, net_change_2, net_change_3]) AS y
        FROM ({examples_sql})
    ), moments AS (
        SELECT city_id, horizon, count(*) AS train_rows,
               avg(p) AS mean_p, avg(d) AS mean_d, avg(y) AS mean_y,
               var_pop(p) AS pp, var_pop(d) AS dd,
               covar_pop(p, d) AS pd, covar_pop(p, y) AS py, covar_pop(d, y) AS dy,
               min(p) < max(p) AND min(d) < max(d) AS both_vary
        FROM examples GROUP BY city_id, horizon
    ), solved AS (
        SELECT *, pp * dd - pd * pd AS det, both_vary AND det >= 1e-9 * pp * dd AS is_unique,
               if(is_unique, (dd * py - pd * dy) / det, 0) AS coef_pickups,
               if(is_unique, (pp * dy - pd * py) / det, 0) AS coef_dropoffs
        FROM moments
    )
    SELECT city_id, horizon, train_rows,
           mean_y - coef_pickups * mean_p - coef_dropoffs * mean_d AS intercept,
           coef_pickups, coef_dropoffs
    FROM solved"""


def _stored_count(name: str, minutes: int) -> str:
    return f"""coalesce((
        SELECT value FROM station_features AS stored
        WHERE stored.station_id = stations.station_id AND isfinite(value)
          AND feature_name = '{name}' AND window_len = '{minutes}m'
          AND as_of <= {RUN_TIME} AND as_of > {RUN_TIME} - INTERVAL {minutes} MINUTE
        ORDER BY as_of DESC, value DESC LIMIT 1), 0)"""


_KNOWN_EXAMPLES = f"""
    FROM ({hourly_examples("true", f"(FROM raw_events WHERE ingested_at < {RUN_TIME})")})
    WHERE as_of <= {RUN_TIME} - INTERVAL 3 HOUR"""

FIT_NET_CHANGE_MODELS = _fit_count_models(hourly_examples(known="true"))

FORECAST_FROM_STORED_COUNTS = f"""
    SELECT city_id, station_id, horizon, pickups_30m, dropoffs_60m,
           intercept + coef_pickups * pickups_30m + coef_dropoffs * dropoffs_60m AS prediction
    FROM (
        SELECT *, {_stored_count("pickup_count", 30)} AS pickups_30m,
               {_stored_count("dropoff_count", 60)} AS dropoffs_60m
        FROM stations
    ) JOIN ({_fit_count_models(_KNOWN_EXAMPLES)}) USING (city_id)"""

PREDICTIONS_TO_AVRO = f"""
    SELECT regexp_replace(prediction_time[:16], '[^0-9]', '', 'g') || '_preds' AS batch_name,
           station_id, net_change, prediction_time
    FROM ({_TIMESTAMPED_PREDICTIONS})"""

LAYOUT_PREDICTIONS_BY_REGION_DAY = f"""
    SELECT region, dt, count(*) AS row_count, count(DISTINCT station_id) AS station_count,
           sum(net_change)::BIGINT AS net_change_sum
    FROM ({_PREDICTIONS_WITH_REGION_DAY}) GROUP BY ALL"""

FORECAST_ACCURACY_DAILY = f"""
    SELECT region, dt, count(*) AS prediction_count, avg(miss) AS bias, avg(abs(miss)) AS mae,
           sqrt(avg(miss * miss)) AS rmse
    FROM (
        SELECT *, net_change - coalesce((
            SELECT sum({SIGNED_DELTA}) FROM raw_events AS events
            WHERE events.station_id = placed.station_id
              AND ts_iso >= predicted_at AND ts_iso < predicted_at + INTERVAL 6 HOUR
        ), 0) AS miss
        FROM ({_PREDICTIONS_WITH_REGION_DAY}) AS placed
    ) GROUP BY ALL"""

REBALANCING_PRIORITIES = f"""
    WITH latest AS (
        FROM ({_TIMESTAMPED_PREDICTIONS}) QUALIFY row_number() OVER (
            PARTITION BY station_id ORDER BY predicted_at DESC, net_change DESC) = 1
    )
    SELECT city_id, if(net_change < 0, 'emptying', 'filling') AS direction,
           (row_number() OVER (
               PARTITION BY city_id, direction ORDER BY abs(net_change::BIGINT) DESC, station_id
           ))::INTEGER AS priority,
           station_id, net_change, predicted_at
    FROM latest JOIN stations USING (station_id) WHERE net_change <> 0 QUALIFY priority <= 5"""
