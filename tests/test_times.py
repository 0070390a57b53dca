"""Tests that time arithmetic and parsing ignore the session time zone and reject invalid input."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from spokeflow.functions import times
from spokeflow.sources.tables import create_single_partition_df
from tests.builders import at
from tests.comparison import collect_rows


def apply_to_values(spark, column_fn, values, data_type):
    df = create_single_partition_df(
        spark, [{"value": value} for value in values], f"value {data_type}"
    )
    return dict(
        collect_rows(df.select("value", column_fn(F.col("value")).alias("result")))
    )


def test_parse_sensor_time(spark):
    expected = {
        "2025-09-24T10:00:00": at("10:00"),
        "2025-09-24 10:00:00.5Z": at("10:00:00.500"),
        "2025-09-24T10:00:00.12345": at("10:00:00.123450"),
        "2025-09-24T10:00:00-08:00": at("18:00"),
        "2025-09-24T10:00:00.000001+05:30": at("04:30:00.000001"),
        "2025-09-24T10:00:00.1234567Z": None,
        "2025-09-24T10:00:00+0530": None,
        "2025-09-24T10:00:00Z\n": None,
        "2025-09-24T24:00:00": None,
        "2025-09-24T23:59:60": None,
        "2025-02-29T10:00:00": None,
        "0000-01-01T00:00:00": None,
        "2025": None,
    }
    assert (
        apply_to_values(spark, times.parse_sensor_time, expected, "string") == expected
    )


def test_parse_zoned_time_requires_time_zone(spark):
    expected = {
        "2025-09-24T10:00:00.123456789+02:00": at("08:00:00.123456"),
        "2025-09-24T10:00:00": None,
        "2025-09-24 10:00:00Z": None,
    }
    assert (
        apply_to_values(spark, times.parse_zoned_time, expected, "string") == expected
    )


def test_parse_date(spark):
    expected = {"2024-02-29": date(2024, 2, 29), "2025-02-29": None, "2025-9-1": None}
    assert apply_to_values(spark, times.parse_date, expected, "string") == expected


def test_dates_windows_and_formatting_use_utc(spark):
    dst_transition = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)
    timestamps = [
        at("00:00"),
        at("23:59:59.000010"),
        dst_transition,
        times.EPOCH - times.MICROSECOND,
    ]

    def evaluate(column_fn):
        return apply_to_values(spark, column_fn, timestamps, "timestamp")

    assert evaluate(times.utc_date) == {
        timestamp: timestamp.date() for timestamp in timestamps
    }
    assert evaluate(times.utc_text) == {
        timestamp: str(timestamp) for timestamp in timestamps
    }
    assert evaluate(lambda ts: times.shift_timestamp(ts, times.DAY)) == {
        timestamp: timestamp + timedelta(hours=24) for timestamp in timestamps
    }
    assert evaluate(lambda ts: times.window_start(ts, times.HOUR)) == {
        timestamp: timestamp.replace(minute=0, second=0, microsecond=0)
        for timestamp in timestamps
    }


def test_naive_datetime_is_treated_as_utc():
    assert (
        times.format_iso_timestamp(datetime(2025, 9, 24, 18)) == "2025-09-24T18:00:00Z"
    )


@pytest.mark.parametrize("label", ["", "0m", "5", "2 h", "all_time"])
def test_rejects_invalid_durations(label):
    with pytest.raises(ValueError, match="not a duration"):
        times.parse_duration(label)
