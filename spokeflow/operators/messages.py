"""Parse sensor messages into events and report a rejection reason for invalid messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import with_pushdown_barrier
from spokeflow.functions.strict_json import FlatJsonObject
from spokeflow.functions.text import decode_base64
from spokeflow.functions.times import parse_date, parse_sensor_time, utc_date
from spokeflow.operators.parallelism import repartition_small_scan
from spokeflow.schemas import EVENT_COLUMNS

# Required event fields, in validation order.
REQUIRED_FIELDS = ("event_id", "station_id", "ts_iso", "kind", "delta")


def parse_messages(messages: DataFrame, derive_day: bool = False) -> DataFrame:
    """Parse each delivery from the subscription into an event or a rejection ``reason``.

    The reason is ``encoding``, ``json`` or the first required field that is missing or malformed.
    Only rejected rows keep their ``body``. ``event_date`` is required and read from the payload,
    unless ``derive_day`` is set, in which case it is the UTC date of ``ts_iso``.
    """
    payloads = repartition_small_scan(messages).withColumns(
        {"source": F.lit("stream"), "payload": F.col("body")}
    )
    return _parse_payloads(payloads, derive_day)


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parse push envelopes, whose ``data`` is the base64-encoded body, like ``parse_messages``.

    Undecodable data is rejected with the reason ``base64``. Few producers on this path send
    ``event_date``, so it is always derived. A rejected envelope keeps its raw data as ``body``.
    """
    data = F.col("data")
    payloads = repartition_small_scan(envelopes).withColumns(
        {
            "source": F.lit("push"),
            "body": data.cast("binary"),
            "payload": decode_base64(data),
        }
    )
    return _parse_payloads(payloads, derive_day=True)


def accepted(parsed: DataFrame, ingested_at: Column) -> DataFrame:
    """Return valid deliveries as rows for the event table."""
    events = parsed.filter(F.col("reason").isNull())
    return events.select(
        "source", "message_id", *EVENT_COLUMNS, ingested_at.alias("ingested_at")
    )


def refused(parsed: DataFrame) -> DataFrame:
    """Return invalid deliveries as rows for the quarantine table."""
    rejected = parsed.filter(F.col("reason").isNotNull())
    return with_publish_date(
        rejected.select("source", "message_id", "publish_time", "body", "reason")
    )


def with_publish_date(messages: DataFrame) -> DataFrame:
    """Add the UTC date the broker received each message. It is the same across redeliveries."""
    return messages.withColumn("publish_date", utc_date("publish_time"))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse station, kind and time from each JSON ``line``; set ``is_event`` if all are valid."""
    field_names = ["station_id", "kind", "ts_iso"]
    parsed = _typed_fields(lines.select(F.col("line").alias("text")), field_names)
    return parsed.select(
        *field_names, _first_validation_error(field_names).isNull().alias("is_event")
    )


def _parse_payloads(payloads: DataFrame, derive_day: bool) -> DataFrame:
    decoded = payloads.select(
        "source",
        "message_id",
        "publish_time",
        "body",
        F.col("payload").isNull().alias("undecodable"),
        F.try_validate_utf8(F.col("payload").cast("string")).alias("text"),
    )
    required_fields = (
        REQUIRED_FIELDS if derive_day else (*REQUIRED_FIELDS, "event_date")
    )
    reason = F.when(F.col("undecodable"), "base64").otherwise(
        _first_validation_error(required_fields)
    )
    parsed = _typed_fields(decoded, EVENT_COLUMNS).withColumn(
        "reason", with_pushdown_barrier(reason)
    )
    if derive_day:
        parsed = parsed.withColumn("event_date", utc_date("ts_iso"))
    body = F.when(F.col("reason").isNotNull(), F.col("body")).alias("body")
    return parsed.select(
        "source", "message_id", "publish_time", *EVENT_COLUMNS, "reason", body
    )


def _typed_fields(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add ``is_object`` and the event fields parsed from ``text``; malformed fields are null."""
    document = FlatJsonObject(F.col("text"), F.col("_parsed"))
    fields = [_parse_event_field(document, name).alias(name) for name in field_names]
    parsed = df.withColumn("_parsed", FlatJsonObject.parse(F.col("text"), field_names))
    return parsed.select(*df.columns, document.is_valid().alias("is_object"), *fields)


def _parse_event_field(document: FlatJsonObject, name: str) -> Column:
    match name:
        case "ts_iso":
            return parse_sensor_time(document.text(name))
        case "event_date":
            return parse_date(document.text(name))
        case "delta":
            return document.integer(name)
        case _:
            return document.string(name)


def _first_validation_error(required_fields: Sequence[str]) -> Column:
    error = F.when(F.col("text").isNull(), "encoding").when(~F.col("is_object"), "json")
    for name in required_fields:
        error = error.when(F.col(name).isNull(), name)
    return error
