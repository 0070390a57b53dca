"""Builders for test records, DataFrames and Parquet files."""

import uuid
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow import schemas
from spokeflow.sources.tables import create_single_partition_df


def at(time_of_day: str, day: int = 24) -> datetime:
    """Return a UTC timestamp for the given time and day in September 2025."""
    return datetime.fromisoformat(f"2025-09-{day:02}T{time_of_day}").replace(
        tzinfo=timezone.utc
    )


def make_event(station, ts, kind="pickup", delta=1, **overrides) -> dict:
    """Build an event record. By default, ``event_date`` and ``ingested_at`` come from ``ts``."""
    row = {
        "event_id": "e",
        "station_id": station,
        "ts_iso": ts,
        "kind": kind,
        "delta": delta,
    }
    return {
        **row,
        "event_date": ts and ts.date(),
        "ingested_at": ts or at("00:00"),
        **overrides,
    }


def feature(
    station, value, as_of, name="pickup_count", window_len="30m", **overrides
) -> dict:
    """Build a long-format feature record."""
    row = {"station_id": station, "feature_name": name, "window_len": window_len}
    return {**row, "value": value, "as_of": as_of, **overrides}


def make_station(station_id, city_id="c1", region="West") -> dict:
    """Build a record for the stations table."""
    return {"station_id": station_id, "city_id": city_id, "region": region}


def body(**overrides: str | None) -> bytes:
    """Build a message body from valid defaults. Overrides are raw JSON; None omits the field."""
    fields = {
        "event_id": '"e1"',
        "station_id": '"a"',
        "ts_iso": '"2025-09-24T10:00:00Z"',
        "kind": '"pickup"',
        "delta": "1",
        "event_date": '"2025-09-24"',
        **overrides,
    }
    fields_json = ", ".join(
        f'"{name}": {value}' for name, value in fields.items() if value is not None
    )
    return f"{{{fields_json}}}".encode()


def make_message(
    message_id: int, payload: bytes, publish_time: datetime | None = None
) -> dict:
    """Build a subscription message record."""
    return {
        "message_id": message_id,
        "publish_time": publish_time or at("10:00"),
        "body": payload,
    }


def make_events_df(spark, rows):
    return create_single_partition_df(spark, rows, schemas.RAW_EVENTS)


def make_features_df(spark, rows):
    return create_single_partition_df(spark, rows, schemas.STATION_FEATURES)


def append_parquet_file(directory: str, rows: list[dict], schema: str) -> str:
    """Write the rows to a new Parquet file in the directory and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    temp_path = Path(directory, f".{uuid.uuid4().hex}")
    write_parquet_file(str(temp_path), rows, schema)
    temp_path.rename(Path(directory, f"{uuid.uuid4().hex}.parquet"))
    return directory


def write_parquet_file(path: str, rows: list[dict], schema: str) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema))), path
    )


def list_data_files(directory: str) -> set[str]:
    """Return relative data file paths, skipping hidden paths (``.`` or ``_`` prefix)."""
    paths = (
        path.relative_to(directory)
        for path in Path(directory).rglob("*")
        if path.is_file()
    )
    return {
        str(path) for path in paths if not any(part[0] in "._" for part in path.parts)
    }


def fail_once(monkeypatch, target, method_name: str, after_calls: int = 0) -> None:
    """Simulate a crash by patching a method to raise once, after ``after_calls`` calls."""
    original = getattr(target, method_name)
    call_counter = iter(range(1_000_000))

    def wrapper(*args, **kwargs):
        if next(call_counter) == after_calls:
            raise OSError("simulated crash")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)
