"""DuckDB reference SQL for the queries in ``files``."""

from spokeflow.plans.common_sql import (
    integer,
    json_object,
    json_string,
    parse_date,
    parse_sensor_time,
    window_counts,
    parse_zoned_time,
)

_EVENT_COLUMNS = (
    "event_id station_id city_id ts_iso kind delta event_date ingested_at".split()
)
_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^,\r\n]*)'
_CSV_RECORDS = rf"""
    SELECT object_name, list_transform(
        list_filter(
            regexp_extract_all(content || chr(10), '({_CSV_FIELD}(?:,{_CSV_FIELD})*)\r?\n', 1),
            lambda record: record <> ''),
        lambda record: list_transform(
            regexp_extract_all(',' || record, ',({_CSV_FIELD})', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field))
    ) AS records
    FROM bucket_objects WHERE folder = 'handoff'"""


def _select_lines(folder: str) -> str:
    return rf"""
        SELECT object_name, unnest(regexp_split_to_array(content, '\r?\n')) AS line
        FROM bucket_objects WHERE folder = '{folder}'"""


def _select_documents(folder: str) -> str:
    return f"""
        SELECT object_name, {json_object("content")} AS document
        FROM bucket_objects WHERE folder = '{folder}'"""


def _format_dump_field(name: str) -> str:
    if name not in ("ts_iso", "ingested_at"):
        return f"coalesce({name}::VARCHAR, 'None')"
    formatted_ts = (
        f"replace(strftime({name}, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '')"
    )
    return f"coalesce({formatted_ts}, 'None')"


CSV_HANDOFF = " UNION ALL ".join(
    f"""
    SELECT {position} AS position, '{name}' AS column_name, count(*) AS row_count,
           count(text) AS filled_rows,
           CASE WHEN filled_rows = 0 THEN 'empty'
                WHEN count({integer("text")}) = filled_rows THEN 'integer'
                WHEN bool_and(regexp_full_match(text, '{_DECIMAL}')) THEN 'float'
                ELSE 'other' END AS inferred_type
    FROM (SELECT nullif({name}::VARCHAR, '') AS text FROM raw_events)"""
    for position, name in enumerate(_EVENT_COLUMNS, start=1)
)

DUMP_SORTED_KEY_LINES = f"""
    SELECT concat_ws(',', {", ".join(map(_format_dump_field, sorted(_EVENT_COLUMNS)))}) AS line
    FROM raw_events"""

JSON_LINES_FEATURE_RUN = f"""
    WITH parsed AS (
        SELECT {json_string("document", "station_id")} AS station_id,
               {json_string("document", "kind")} AS kind,
               {parse_sensor_time(json_string("document", "ts_iso"))} AS ts_iso
        FROM (SELECT {json_object("line")} AS document FROM ({_select_lines("raw")}))
    )
    {window_counts("parsed", "station_id IS NOT NULL")}"""

STREAM_CSV_DELIVERIES = f"""
    SELECT object_name, {integer("fields[1]")} AS id,
           nullif(fields[2], '') AS label, nullif(fields[3], '') AS created_at
    FROM (SELECT object_name, unnest(records[2:]) AS fields FROM ({_CSV_RECORDS}))
    WHERE len(fields) = 3 AND id IS NOT NULL"""

DELIVERY_SHAPES = f"""
    SELECT object_name, coalesce(records[1], []) AS column_names,
           len(column_names)::INTEGER AS column_count, greatest(len(records) - 1, 0) AS row_count
    FROM ({_CSV_RECORDS})"""

READ_UPDATED_TEXTS = """
    SELECT object_name, created_at, updated_at, content FROM bucket_objects
    WHERE folder = 'notes' AND updated_at > TIMESTAMPTZ '2025-09-20 19:57:57+00'"""

SCAN_MODEL_METADATA = f"""
    SELECT object_name, document IS NOT NULL AS readable,
           {json_string("document", "env")} AS env,
           {json_string("document", "description")} AS description,
           {parse_zoned_time(json_string("document", "trained_at"))} AS trained_at,
           {parse_date(json_string("document", "validation_date"))} AS validation_date
    FROM ({_select_documents("models")})"""

EXPLODE_ROSTER_RESPONSES = f"""
    WITH people AS (
        SELECT object_name, document, unnest(listed) AS person,
               (generate_subscripts(listed, 1) - 1)::INTEGER AS position
        FROM (SELECT *, json_extract(document, '$.people[*]') AS listed
              FROM ({_select_documents("rosters")}))
    )
    SELECT object_name, position, {json_string("person", "name")} AS name,
           {json_string("person", "craft")} AS craft,
           CASE WHEN json_type(document, '$.number') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(document, '$.number') AS BIGINT) END AS number,
           name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS line
    FROM people WHERE line IS NOT NULL"""

EXTRACT_FACT_RESPONSES = f"""
    SELECT object_name, {json_string("document", "fact")} AS fact FROM ({_select_documents("facts")})"""

FILTER_ACTIVE_LINES = f"""
    SELECT object_name, string_split(line, ',') AS fields
    FROM ({_select_lines("status")}) WHERE fields[2] = 'active'"""
