"""Tests for file format round trips and partition overwrites on rerun."""

import csv
import io
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from spokeflow import schemas
from spokeflow.jobs import features, files, predictions, training
from spokeflow.operators import documents
from spokeflow.sources import formats, objects
from spokeflow.sources.predictions import read_by_region_day
from spokeflow.sources.tables import create_single_partition_df, table_path
from spokeflow.streaming.ingest import load_csv_deliveries
from spokeflow.streaming.runner import finish
from tests.builders import (
    append_parquet_file,
    at,
    body,
    list_data_files,
    make_event,
    make_events_df,
    make_station,
)
from tests.comparison import assert_rows_equal, collect_rows

TEXTS = [
    " padded ",
    'say "x"',
    "a,b",
    "l1\nl2",
    "l1\r\nl2",
    "cr\r",
    "back\\",
    "#c",
    "ü",
    None,
]


def make_bucket_objects_df(spark, contents, updated_at=None):
    rows = [
        {
            "object_name": name,
            "content": content,
            "updated_at": updated_at or at("10:00"),
        }
        for name, content in contents.items()
    ]
    return create_single_partition_df(spark, rows, schemas.BUCKET_OBJECTS)


def prediction(station_id, net_change, prediction_time):
    return {
        "station_id": station_id,
        "net_change": net_change,
        "prediction_time": prediction_time,
    }


@pytest.mark.parametrize(
    ("write", "read"),
    [(formats.write_csv, formats.read_csv), (formats.write_json, formats.read_json)],
)
def test_text_formats_preserve_whitespace_quotes_and_microseconds(
    spark, home, write, read
):
    events_df = make_events_df(
        spark,
        [make_event(text, at("10:00:00.000001"), event_id=text) for text in TEXTS],
    )
    write(events_df, f"{home}/out")
    assert_rows_equal(
        read(spark, f"{home}/out", schemas.RAW_EVENTS), collect_rows(events_df)
    )


def test_read_csv_infers_schema(spark, home):
    events_df = make_events_df(
        spark, [make_event("a", at("10:00:00.5"), delta=2**40, city_id="c1")]
    )
    formats.write_csv(events_df, f"{home}/out")
    inferred_df = formats.read_csv(spark, f"{home}/out", infer_types=True)
    assert inferred_df.dtypes == events_df.dtypes
    assert_rows_equal(inferred_df, collect_rows(events_df))


def test_csv_profiling_rejects_incomplete_export(spark, home):
    formats.write_csv(spark.range(3), f"{home}/partial")
    with pytest.raises(FileNotFoundError):
        files.profile_csv_export(spark, f"{home}/partial")


def test_profile_columns_infers_narrowest_type(spark):
    rows = [(None, "+1", "1", str(2**63), "1"), ("", "-2", ".5e-3", "1", " 1")]
    strings_df = spark.createDataFrame(
        rows, "`a.b` string, b string, c string, d string, e string"
    )
    inferred_types = [
        row.inferred_type for row in documents.profile_columns(strings_df).collect()
    ]
    assert inferred_types == ["empty", "integer", "float", "float", "other"]


def test_csv_shapes_match_stdlib_csv(spark):
    rng = random.Random(2)
    contents, expected = {}, []
    for name in map(str, range(200)):
        field_counts = [rng.randint(1, 4) for _ in range(rng.randint(1, 5))]
        records = [rng.choices([*TEXTS[:-1], ""], k=count) for count in field_counts]
        buffer = io.StringIO()
        for record in records:
            buffer.write(rng.choice(["", "", "\n", "\r\n"]))
            csv.writer(buffer).writerow(record)
        contents[name] = buffer.getvalue().removesuffix(rng.choice(["", "\r\n"]))
        expected.append((name, records[0], field_counts[0], len(records) - 1))
    contents["long"] = 'h\n"' + 'x""\n' * 200_000 + '"' + ",y" * 200_000
    expected.append(("long", ["h"], 1, 1))
    assert_rows_equal(
        documents.csv_shapes(make_bucket_objects_df(spark, contents)), expected
    )


def test_streaming_csv_ingest_matches_stdlib_csv(spark, home):
    rng = random.Random(3)
    contents = {
        "blank first": "\r\n7,x,y\r\n2,a,t\r\n",
        "quoted return": 'h\n1,a,"t\r"',
    }
    for name in map(str, range(40)):
        buffer = io.StringIO()
        for row_index in range(rng.randint(1, 6)):
            buffer.write(rng.choice(["", "", "\n", "\r\n"]))
            csv.writer(buffer).writerow(
                [row_index, *rng.choices(TEXTS, k=rng.choice([1, 2, 2, 2, 3]))]
            )
        contents[name] = buffer.getvalue().removesuffix(rng.choice(["", "\r\n"]))
    objects.write_objects(make_bucket_objects_df(spark, contents), f"{home}/in")

    finish(
        load_csv_deliveries(
            spark, f"{home}/in", f"{home}/out", f"{home}/bad", f"{home}/state"
        )
    )

    expected = [
        (name, int(record[0]), record[1] or None, record[2] or None)
        for name, content in contents.items()
        for record in list(filter(None, csv.reader(io.StringIO(content, newline=""))))[
            1:
        ]
        if len(record) == 3
    ]
    assert_rows_equal(spark.read.parquet(f"{home}/out").drop("delivery_date"), expected)


def test_dump_writes_one_line_per_event_with_sorted_columns(spark, home):
    events_path = append_parquet_file(
        f"{home}/in",
        [make_event("a,b", at("10:00"), delta=None)] * 2,
        schemas.RAW_EVENTS,
    )
    files.dump_event_lines(spark, events_path, f"{home}/out")
    output_text = "".join(
        Path(home, "out", name).read_text() for name in list_data_files(f"{home}/out")
    )
    timestamp = "2025-09-24 10:00:00+00:00"
    assert (
        output_text
        == f"None,None,2025-09-24,e,{timestamp},pickup,a,b,{timestamp}\n" * 2
    )


def test_response_parsers_use_last_value_of_duplicate_json_key(spark):
    content = """{"fact": "a", "fact": "b", "number": 1, "number": 2, "people": 0, "people": [
        "{\\"name\\": \\"S\\", \\"craft\\": \\"C\\"}", {"name": "M", "name": "N", "craft": "C"}]}"""
    responses_df = make_bucket_objects_df(spark, {"r": content})
    assert_rows_equal(documents.extract_text_field(responses_df, "fact"), [("r", "b")])
    assert_rows_equal(
        documents.parse_roster(responses_df).drop("line"), [("r", 1, "N", "C", 2)]
    )


def test_read_listed_texts_distinguishes_missing_from_empty_files(spark, home):
    existing_df = make_bucket_objects_df(spark, {"full": "text", "empty": ""})
    objects.write_objects(existing_df, home)
    assert_rows_equal(
        objects.read_listed_texts(existing_df, home).select("content"),
        [("text",), ("",)],
    )
    with pytest.raises(SparkRuntimeException, match="missing: gone"):
        objects.read_listed_texts(
            make_bucket_objects_df(spark, {"gone": "text"}), home
        ).collect()


def test_object_names_round_trip_without_path_traversal(spark, home):
    names = [
        "notes/dt=1/f.txt",
        "../out",
        "/rooted",
        "_a/.b",
        "x.gz",
        "a b+%41ü",
        "dir/",
        "[*]",
    ]
    root = f"{home}/a root"
    objects.write_objects(
        make_bucket_objects_df(spark, {name: name for name in names}), root
    )

    assert Path(root, names[0]).read_text() == names[0]
    assert Path(root, names[0]).stat().st_mtime == at("10:00").timestamp()
    assert len(list_data_files(root)) == len(list_data_files(home)) == len(names)
    assert_rows_equal(objects.read_texts(spark, root), [(name, name) for name in names])


def test_skips_files_modified_before_cutoff(spark, home):
    old_df = make_bucket_objects_df(spark, {"old": "1"}, at("09:00"))
    new_df = make_bucket_objects_df(spark, {"new": "2"}, at("11:00"))
    objects.write_objects(old_df.union(new_df), home)
    (file,) = objects.read_texts(spark, home, changed_after=at("10:00")).inputFiles()
    assert file.endswith("/new")
    with pytest.raises(ValueError, match="time zone"):
        objects.read_listed_texts(new_df, home, changed_after=datetime(2025, 9, 24))


def test_filter_status_lines_writes_matches_as_text(spark, home):
    objects.write_objects(
        make_bucket_objects_df(spark, {"s": "a,active,\r\nb,idle\nactive\n"}),
        f"{home}/in",
    )
    files.filter_status_lines(spark, f"{home}/in", f"{home}/out")
    assert_rows_equal(spark.read.text(f"{home}/out"), [("a,active,",)])


def test_json_lines_job_reports_skipped_line_count(spark, home):
    # The blank and malformed lines are synthetic test data.
    lines = b"\n".join(
        [body(), body(kind='"heartbeat"'), b"", b"{", body(ts_iso="null")]
    )
    objects.write_objects(
        make_bucket_objects_df(spark, {"events": lines.decode()}), f"{home}/in"
    )
    report = features.features_from_json_lines(spark, f"{home}/in", f"{home}/out")
    assert report == features.LinesReport(events_read=2, lines_skipped=3)


def test_training_set_csv_matches_parquet(spark, home, data_root):
    source_path = table_path(f"{data_root}/sf0.001", "training_rows")
    shape = training.prepare_training_set(spark, source_path, home)
    parquet_rows = collect_rows(training.read_training_set(spark, home))
    assert_rows_equal(
        formats.read_csv(spark, f"{home}/csv", training.TRAINING_SET_SCHEMA),
        parquet_rows,
        tolerance=0,
    )
    assert shape == training.TableShape(len(parquet_rows), 5)
    assert spark.read.json(f"{home}/shape").first().row_count == len(parquet_rows)


def test_write_avro_requires_schema(spark, home):
    with pytest.raises(ValueError, match="schema"):
        formats.write_avro(spark.range(1), home, None)


def test_archives_predictions_as_snappy_avro_partitioned_by_batch_name(spark, home):
    rows = [
        prediction("a", 1, "2025-09-23T23:00:10.5-07:00"),
        prediction("b", 2, "pending"),
    ]
    source_path = append_parquet_file(f"{home}/in", rows, schemas.STATION_PREDICTIONS)

    quarantine_path = predictions.archive_predictions(
        spark, source_path, f"{home}/avro", home, at("18:00")
    )

    (file,) = list_data_files(f"{home}/avro")
    assert file.startswith("batch_name=202509232300_preds/")
    content = Path(home, "avro", file).read_bytes()
    assert b"snappy" in content and b'{"name":"net_change","type":"int"}' in content
    assert_rows_equal(spark.read.parquet(quarantine_path), [("b", 2, "pending")])


def test_republish_overwrites_only_partitions_with_new_rows(spark, home):
    stations_path = append_parquet_file(
        f"{home}/stations", [make_station("a")], schemas.STATIONS
    )
    initial_rows = [
        prediction(station_id, 1, f"2025-09-{day}T06:00:00Z")
        for station_id in "ab"
        for day in (23, 24)
    ]
    for run_index, rows in enumerate(
        [initial_rows, [prediction("a", 9, "2025-09-24T12:00:00Z")]]
    ):
        source_path = append_parquet_file(
            f"{home}/in{run_index}", rows, schemas.STATION_PREDICTIONS
        )
        predictions.publish_predictions(
            spark, source_path, stations_path, f"{home}/out"
        )

    assert_rows_equal(
        read_by_region_day(spark, f"{home}/out").select("region", "dt", "net_change"),
        [
            ("West", date(2025, 9, 23), 1),
            ("West", date(2025, 9, 24), 9),
            ("unknown", date(2025, 9, 23), 1),
            ("unknown", date(2025, 9, 24), 1),
        ],
    )
