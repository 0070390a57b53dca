"""Tests for message parsing and validation. The malformed payloads are synthetic test data."""

import base64
from datetime import date

import pytest

from spokeflow import schemas
from spokeflow.jobs import ingest
from spokeflow.operators.messages import parse_envelopes, parse_messages
from spokeflow.sources.event_table import open_events, open_quarantine
from spokeflow.sources.folders import Folder
from spokeflow.sources.tables import create_single_partition_df
from tests.builders import (
    append_parquet_file,
    at,
    body,
    make_event,
    make_events_df,
    fail_once,
    make_message,
)
from tests.comparison import assert_rows_equal, collect_rows


def parsed(spark, payloads, column):
    rows = [
        make_message(message_id, payload) for message_id, payload in enumerate(payloads)
    ]
    parsed_df = parse_messages(
        create_single_partition_df(spark, rows, schemas.SENSOR_MESSAGES)
    )
    return [
        value
        for _, value in sorted(collect_rows(parsed_df.select("message_id", column)))
    ]


def make_envelope(message_id, data):
    return {"message_id": message_id, "publish_time": at("10:00"), "data": data}


def test_rejection_reason_is_first_validation_failure(spark):
    expected = {
        body(): None,
        b" \n" + body(kind='""', extra='{"deep": [1, {"kind": null}]}') + b"\r\n": None,
        body().replace(b"e1", b"\xf6"): "encoding",
        body().decode().encode("utf-16"): "encoding",
        b"": "json",
        b"null": "json",
        b"[" + body() + b"]": "json",
        body()[:-1]: "json",
        body()[:-1] + b",}": "json",
        body() + b"x": "json",
        body() + body(): "json",
        body() + b"," + body(): "json",
        body() + b"]}": "json",
        body() + b',{"_seal":0}]}': "json",
        body().replace(b'"', b"'"): "json",
        b"\xef\xbb\xbf" + body(): "json",
        body(extra="NaN"): "json",
        body(extra="01"): "json",
        body(extra='"raw\ttab"'): "json",
        body(kind='"\\x"'): "json",
        body(event_id=None, EVENT_ID='"e1"', delta=None): "event_id",
        body(event_id=None, nested='{"event_id": "e1"}'): "event_id",
        body(station_id="7"): "station_id",
        body(station_id='["a"]'): "station_id",
        body(ts_iso="1758708000"): "ts_iso",
        body(kind="null"): "kind",
        body(kind="true"): "kind",
        body(delta='"many"'): "delta",
        body(event_date='"24/09/2025"'): "event_date",
    }
    assert dict(zip(expected, parsed(spark, expected, "reason"))) == expected


def test_delta_is_coerced_to_integer(spark):
    expected = {
        "1.9": 1,
        "-1.9": -1,
        "2e2": 200,
        "true": 1,
        "false": 0,
        '"+3"': 3,
        '"-007"': -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1e30": None,
        '"1.9"': None,
        '" 1"': None,
        '"true"': None,
        '""': None,
        "[1]": None,
        "null": None,
    }
    deltas = parsed(spark, [body(delta=delta) for delta in expected], "delta")
    assert dict(zip(expected, deltas)) == expected


def test_strings_are_preserved_without_type_coercion(spark):
    expected = {
        '"12"': "12",
        '"true"': "true",
        '"[1]"': "[1]",
        '"a\\u002d\\"b "': 'a-"b ',
    }
    station_ids = parsed(
        spark, [body(station_id=text) for text in expected], "station_id"
    )
    assert dict(zip(expected, station_ids)) == expected


def test_duplicate_json_key_uses_last_value(spark):
    assert parsed(spark, [body()[:-1] + b', "delta": 2.5}'], "delta") == [2]


def test_payload_is_parsed_once_regardless_of_filters(spark, home):
    messages_df = spark.read.parquet(
        append_parquet_file(home, [], schemas.SENSOR_MESSAGES)
    )
    valid_df = parse_messages(messages_df).filter(
        "reason IS NULL AND kind = 'pickup' AND delta > 0"
    )
    assert (
        valid_df._jdf.queryExecution().optimizedPlan().toString().count('{"items":')
        == 1
    )


def test_envelopes_require_standard_padded_base64(spark):
    payload = body(event_date=None, ts_iso='"2025-09-24T20:00:00-07:00"') + b" "
    encoded = base64.b64encode(payload).decode()
    assert encoded.endswith("=")
    expected = {
        encoded: None,
        encoded.rstrip("="): "base64",
        encoded[:8] + "\r\n\r\n" + encoded[8:]: "base64",
        "-_-_": "base64",
        "A===": "base64",
        None: "base64",
        "": "json",
    }
    rows = [
        make_envelope(message_id, encoded)
        for message_id, encoded in enumerate(expected)
    ]
    parsed_df = parse_envelopes(
        create_single_partition_df(spark, rows, schemas.PUSH_ENVELOPES)
    ).sort("message_id")
    assert [row.reason for row in parsed_df.collect()] == list(expected.values())
    assert parsed_df.first().event_date == date(2025, 9, 25)


def test_push_ingest_preserves_existing_events_and_quarantines_invalid_data(
    spark, home
):
    events_path = f"{home}/events"
    quarantine_path = f"{home}/quarantine"
    open_events(spark, events_path).append(
        make_events_df(spark, [make_event("old", at("09:00"))])
    )
    rows = [make_envelope(1, base64.b64encode(body()).decode())] * 2 + [
        make_envelope(2, "%%")
    ]
    source_path = append_parquet_file(f"{home}/in", rows, schemas.PUSH_ENVELOPES)

    ingest.ingest_envelopes(spark, source_path, events_path, quarantine_path)

    assert_rows_equal(
        open_events(spark, events_path).read().select("station_id"),
        [("old",), ("a",), ("a",)],
    )
    quarantined_df = (
        open_quarantine(spark, quarantine_path)
        .read()
        .select("source", "body", "reason")
    )
    assert_rows_equal(quarantined_df, [("push", b"%%", "base64")])
    with pytest.raises(ValueError, match="holds events already"):
        ingest.rebuild_event_table(
            spark, source_path, source_path, events_path, quarantine_path
        )


def test_push_ingest_requires_event_table(spark, home):
    with pytest.raises(ValueError, match="event_table"):
        ingest.ingest_envelopes(spark, f"{home}/in", "", f"{home}/quarantine")


@pytest.mark.parametrize("rebuild", [False, True])
def test_batch_ingest_writes_exactly_once_after_crash_and_retry(
    spark, home, monkeypatch, rebuild
):
    # The malformed messages are synthetic test data.
    payloads = [body(), body(ts_iso='"2025-09-23T10:00:00Z"'), b"{"]
    envelopes = [
        {**make_message(i, payload), "data": base64.b64encode(payload).decode()}
        for i, payload in enumerate(payloads)
    ]
    source_paths = [
        append_parquet_file(f"{home}/envelopes", envelopes, schemas.PUSH_ENVELOPES)
    ]
    if rebuild:
        source_paths.insert(
            0,
            append_parquet_file(
                f"{home}/messages", [make_message(7, b"")], schemas.SENSOR_MESSAGES
            ),
        )
    job = ingest.rebuild_event_table if rebuild else ingest.ingest_envelopes
    fail_once(monkeypatch, Folder, "move_to", after_calls=2)
    with pytest.raises(OSError):
        job(spark, *source_paths, f"{home}/events", f"{home}/refused")

    job(spark, *source_paths, f"{home}/events", f"{home}/refused")

    assert_rows_equal(
        open_events(spark, f"{home}/events").read().select("message_id"), [(0,), (1,)]
    )
    quarantined_df = (
        open_quarantine(spark, f"{home}/refused").read().select("message_id", "reason")
    )
    assert_rows_equal(quarantined_df, [(2, "json")] + [(7, "json")] * rebuild)
