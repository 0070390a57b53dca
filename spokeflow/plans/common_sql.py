"""DuckDB SQL fragments shared by the reference queries. The session time zone must be UTC."""

RUN_TIME = "TIMESTAMPTZ '2025-09-24 18:00:00+00'"
KEY = "station_id, feature_name, window_len, as_of"
SIGNED_DELTA = "CASE kind WHEN 'dropoff' THEN 1 WHEN 'pickup' THEN -1 ELSE 0 END * coalesce(delta, 0)"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ZONE_PATTERN = r"(Z|[+-](0\d|1[0-8]):[0-5]\d)"


def parse_sensor_time(expr: str) -> str:
    """Build SQL that parses a sensor timestamp string, yielding null if invalid."""
    return _cast_if_matches(
        expr,
        rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(\.\d{{1,6}})?{_ZONE_PATTERN}?",
        "TIMESTAMPTZ",
    )


def parse_zoned_time(expr: str) -> str:
    """Build SQL that parses a timestamp string with a time zone, yielding null if invalid."""
    return _cast_if_matches(
        expr, rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d+)?{_ZONE_PATTERN}", "TIMESTAMPTZ"
    )


def parse_date(expr: str) -> str:
    """Build SQL that parses a ``YYYY-MM-DD`` date string, yielding null if invalid."""
    return _cast_if_matches(expr, _DATE_PATTERN, "DATE")


def integer(expr: str) -> str:
    """Build SQL that parses an optionally signed 64-bit integer, yielding null if invalid."""
    return _cast_if_matches(expr, r"[+-]?\d+", "BIGINT")


def json_object(expr: str) -> str:
    """Build SQL that yields the input if it is a single JSON object, and null otherwise."""
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


def json_string(document: str, field_name: str) -> str:
    """Build SQL that extracts a top-level JSON field, yielding null unless it is a string."""
    json_args = f"{document}, '$.{field_name}'"
    return f"CASE WHEN json_type({json_args}) = 'VARCHAR' THEN json_extract_string({json_args}) END"


def window_end(minutes: int) -> str:
    """Build SQL for the end of the tumbling window that contains an event's timestamp."""
    return f"time_bucket(INTERVAL {minutes} MINUTE, ts_iso) + INTERVAL {minutes} MINUTE"


def windowed_events(events: str) -> str:
    """Build SQL that assigns each pickup and dropoff in a relation to its feature and window."""
    return f"""
        SELECT *, 'pickup_count' AS feature_name, '30m' AS window_len, {window_end(30)} AS as_of
        FROM {events} WHERE kind = 'pickup' AND ts_iso IS NOT NULL
        UNION ALL
        SELECT *, 'dropoff_count', '60m', {window_end(60)}
        FROM {events} WHERE kind = 'dropoff' AND ts_iso IS NOT NULL"""


def window_counts(events: str = "raw_events", condition: str = "true") -> str:
    """Build SQL for the window counts of events matching ``condition``, as tall feature rows."""
    return f"""
        SELECT station_id, feature_name, window_len, count(*)::DOUBLE AS value, as_of
        FROM ({windowed_events(events)}) WHERE {condition} GROUP BY ALL"""


def merge_into_features(updates: str) -> str:
    """Build SQL for the feature table after upserting ``updates``, which must have unique keys."""
    return f"""
        WITH updates AS (SELECT *, true AS matched FROM ({updates}))
        SELECT station_id, feature_name, window_len,
               CASE WHEN matched THEN updates.value ELSE stored.value END AS value, as_of
        FROM station_features AS stored LEFT JOIN updates USING ({KEY})
        UNION ALL
        SELECT station_id, feature_name, window_len, value, as_of
        FROM updates ANTI JOIN station_features USING ({KEY})"""


def hourly_examples(known: str, events: str = "raw_events") -> str:
    """Build SQL for hourly training examples for every station in the station table.

    Features count the events matching the ``known`` predicate. Labels are the net changes in each
    of the next three hours.
    """

    def build_net_change_sql(hour: int) -> str:
        return f"""coalesce(sum({SIGNED_DELTA}) FILTER (
            ts_iso >= as_of + INTERVAL {hour - 1} HOUR AND ts_iso < as_of + INTERVAL {hour} HOUR
        ), 0)::BIGINT AS net_change_{hour}"""

    return f"""
        SELECT grid.station_id, grid.city_id, as_of,
               count(*) FILTER (kind = 'pickup' AND ts_iso >= as_of - INTERVAL 30 MINUTE
                                AND ts_iso < as_of AND {known}) AS pickups_30m,
               count(*) FILTER (kind = 'dropoff' AND ts_iso < as_of AND {known}) AS dropoffs_60m,
               {build_net_change_sql(1)}, {build_net_change_sql(2)}, {build_net_change_sql(3)}
        FROM (
            SELECT *, unnest(generate_series(TIMESTAMPTZ '2025-09-11 01:00:00+00',
                TIMESTAMPTZ '2025-09-24 21:00:00+00', INTERVAL 1 HOUR)) AS as_of
            FROM stations
        ) AS grid
        LEFT JOIN {events} AS events ON events.station_id = grid.station_id
            AND ts_iso >= as_of - INTERVAL 1 HOUR AND ts_iso < as_of + INTERVAL 3 HOUR
        GROUP BY ALL"""


def _cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    matches = f"regexp_full_match({expr}, '{pattern}')"
    return f"CASE WHEN {matches} THEN try_cast({expr} AS {data_type}) END"
