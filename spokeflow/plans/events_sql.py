"""DuckDB reference SQL for the queries in ``events``."""

from spokeflow.plans.common_sql import SIGNED_DELTA

LAYOUT_EVENTS_BY_DAY = """
    SELECT event_date, count(*) AS event_count, min(ts_iso) AS first_ts, max(ts_iso) AS last_ts
    FROM raw_events GROUP BY ALL"""

REPAIR_EVENT_PARTITIONS = """
    WITH filed AS (
        SELECT event_date AS was, coalesce(ts_iso::DATE, event_date) AS now FROM raw_events
    ), sides AS (
        SELECT was AS event_date, true AS is_before, was IS DISTINCT FROM now AS moved FROM filed
        UNION ALL
        SELECT now, false, was IS DISTINCT FROM now FROM filed
    )
    SELECT event_date,
           count(*) FILTER (is_before) AS rows_before,
           count(*) FILTER (is_before AND moved) AS moved_out,
           count(*) FILTER (NOT is_before AND moved) AS moved_in,
           count(*) FILTER (NOT is_before) AS rows_after
    FROM sides GROUP BY ALL"""

RECENT_EVENTS = """
    SELECT event_id, station_id, city_id, ts_iso, kind, delta, event_date FROM raw_events
    ORDER BY ts_iso DESC NULLS LAST, event_id, station_id, city_id, kind, delta, event_date
    LIMIT 10"""

EVENT_ID_CONFLICTS = """
    SELECT event_id, count(*) AS row_count,
           count(DISTINCT row(station_id, ts_iso, kind, delta)) AS distinct_events,
           distinct_events > 1 AS reused
    FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

COMPACT_EVENT_PARTITIONS = """
    SELECT *, count(DISTINCT date_trunc('hour', ingested_at)) OVER (PARTITION BY event_date)
           AS files_before, 1::BIGINT AS files_after
    FROM raw_events"""

STATION_STOCK_NEEDS = f"""
    WITH balances AS (
        SELECT station_id, ts_iso, ts_iso::DATE AS dt, {SIGNED_DELTA} AS change,
               sum(change) OVER (PARTITION BY station_id, dt ORDER BY ts_iso)::BIGINT AS balance
        FROM raw_events WHERE kind IN ('pickup', 'dropoff') AND ts_iso IS NOT NULL
    )
    SELECT city_id, station_id, dt,
           greatest(-min(balance), 0) AS bikes_needed,
           first(ts_iso ORDER BY balance, ts_iso) FILTER (balance < 0) AS emptiest_at,
           greatest(max(balance), 0) AS free_docks_needed,
           first(ts_iso ORDER BY balance DESC, ts_iso) FILTER (balance > 0) AS fullest_at,
           sum(change)::BIGINT AS net_change
    FROM balances JOIN stations USING (station_id) GROUP BY ALL"""
