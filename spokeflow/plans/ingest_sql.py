"""DuckDB reference SQL for the queries in ``ingest``."""

from spokeflow.plans.common_sql import (
    integer,
    json_object,
    json_string,
    parse_date,
    parse_sensor_time,
)

_BASE64 = "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL"
    for name in ("event_id", "station_id", "ts_iso", "kind", "delta")
)
_VALIDATION_ERROR = """
    CASE WHEN text IS NULL THEN 'encoding'
         WHEN document IS NULL THEN 'json'
         WHEN event_id IS NULL THEN 'event_id'
         WHEN station_id IS NULL THEN 'station_id'
         WHEN ts_iso IS NULL THEN 'ts_iso'
         WHEN kind IS NULL THEN 'kind'
         WHEN delta IS NULL THEN 'delta' END"""
_MESSAGE_VALIDATION_ERROR = (
    f"coalesce({_VALIDATION_ERROR}, CASE WHEN event_date IS NULL THEN 'event_date' END)"
)


def _parsed(relation: str) -> str:
    delta_expr = "json_extract_string(document, '$.delta')"
    return f"""
        SELECT message_id, publish_time, body, text, document,
               {json_string("document", "event_id")} AS event_id,
               {json_string("document", "station_id")} AS station_id,
               {json_string("document", "city_id")} AS city_id,
               {parse_sensor_time(json_string("document", "ts_iso"))} AS ts_iso,
               {json_string("document", "kind")} AS kind,
               CASE json_type(document, '$.delta')
                   WHEN 'BOOLEAN' THEN ({delta_expr} = 'true')::BIGINT
                   WHEN 'DOUBLE' THEN try_cast(trunc(try_cast({delta_expr} AS DOUBLE)) AS BIGINT)
                   ELSE {integer(delta_expr)}
               END AS delta,
               {parse_date(json_string("document", "event_date"))} AS event_date
        FROM (
            SELECT *, {json_object("text")} AS document
            FROM (SELECT *, try(decode(body)) AS text FROM {relation})
        )"""


_MESSAGES = _parsed("sensor_messages")
_ENVELOPES = _parsed(
    f"""(SELECT *, CASE WHEN regexp_full_match(data, '{_BASE64}') THEN from_base64(data) END AS body
         FROM push_envelopes)"""
)

VALID_MESSAGES = (
    f"SELECT * FROM ({_MESSAGES}) WHERE {_COMPLETE} AND event_date IS NOT NULL"
)

STREAM_INGEST_EVENTS = f"""
    SELECT event_id, station_id, ts_iso, kind, delta, event_date FROM ({VALID_MESSAGES})"""

STREAM_INGEST_DRAIN_RESUME = f"""
    SELECT message_id, count(*) FILTER (is_valid) AS stored,
           count(*) FILTER (NOT is_valid) AS quarantined
    FROM (SELECT *, {_COMPLETE} AND event_date IS NOT NULL AS is_valid FROM ({_MESSAGES}))
    GROUP BY ALL"""

STREAM_DROP_REDELIVERIES = """
    SELECT DISTINCT message_id, publish_time, octet_length(body)::INTEGER AS body_bytes
    FROM sensor_messages"""

PUSH_INGEST_EVENTS = f"""
    SELECT event_id, station_id, ts_iso, kind, delta FROM ({_ENVELOPES}) WHERE {_COMPLETE}"""

QUARANTINE_MESSAGES = f"""
    SELECT message_id, publish_time, {_MESSAGE_VALIDATION_ERROR} AS reason
    FROM ({_MESSAGES}) WHERE reason IS NOT NULL"""

UNIFY_INGEST_PATHS = f"""
    SELECT DISTINCT source, message_id, event_id, station_id, city_id, ts_iso, kind, delta,
           ts_iso::DATE AS event_date
    FROM (SELECT 'stream' AS source, * FROM ({_MESSAGES})
          UNION ALL SELECT 'push', * FROM ({_ENVELOPES}))
    WHERE {_COMPLETE}"""

INGEST_OUTCOMES = f"""
    SELECT source, publish_time::DATE AS publish_date, coalesce(reason, 'accepted') AS outcome,
           count(DISTINCT message_id) AS messages, count(*) - messages AS redeliveries
    FROM (SELECT 'stream' AS source, *, {_MESSAGE_VALIDATION_ERROR} AS reason FROM ({_MESSAGES})
          UNION ALL SELECT 'push', *, if(body IS NULL, 'base64', {_VALIDATION_ERROR}) FROM ({_ENVELOPES}))
    GROUP BY source, publish_date, outcome"""
