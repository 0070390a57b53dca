"""Tests for streaming jobs across micro-batches, restarts, late events and mid-batch crashes."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spokeflow import schemas
from spokeflow.models import linear
from spokeflow.sources.event_table import (
    open_events,
    open_message_archive,
    open_quarantine,
)
from spokeflow.sources.feature_table import FeatureTable
from spokeflow.sources.folders import Folder
from spokeflow.sources.forecast_models import FORECAST_MODELS, ForecastModelRegistry
from spokeflow.sources.predictions import read_live
from spokeflow.sources.tables import (
    load_table,
    read_table,
    create_single_partition_df,
    table_path,
)
from spokeflow.streaming import features, forecasts, ingest, ledger, models
from spokeflow.streaming.runner import finish, run_then_drain
from tests.builders import (
    append_parquet_file,
    at,
    body,
    list_data_files,
    make_event,
    fail_once,
    feature,
    make_features_df,
    make_message,
    make_station,
)
from tests.comparison import assert_rows_equal, collect_rows

# Deliberately invalid JSON that ingestion should reject.
MALFORMED_PAYLOAD = b"{cut off"


class StreamHarness:
    """Run a streaming job with its own source, checkpoint and outputs under one directory."""

    def __init__(self, spark, home, job, schema, *outputs, **options):
        self.inbox = f"{home}/inbox"
        self.checkpoint = f"{home}/checkpoint"
        self.schema = schema
        options |= {name: f"{home}/{name}" for name in outputs}
        self.start = partial(
            job, spark, source=self.inbox, checkpoint=self.checkpoint, **options
        )

    def process(self, rows):
        append_parquet_file(self.inbox, rows, self.schema)
        finish(self.start())

    def replay_last_batch(self):
        """Restart as if the job crashed between its last batch write and the checkpoint commit."""
        for commits_dir in Path(self.checkpoint).rglob("commits"):
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            for file in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                file.unlink()
        finish(self.start())


@pytest.fixture
def stream(spark, home):
    return partial(StreamHarness, spark, home)


def stored(spark, home):
    table = FeatureTable(spark, f"{home}/feature_table")
    return table.read().select("station_id", "as_of", "value")


def test_ingest_writes_each_delivery_exactly_once_after_crash(
    spark, home, stream, monkeypatch
):
    job = stream(
        ingest.ingest_messages, schemas.SENSOR_MESSAGES, "event_table", "quarantine"
    )
    fail_once(monkeypatch, Folder, "move_to", after_calls=1)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job.process(
            [
                make_message(1, body()),
                make_message(1, body()),
                make_message(2, MALFORMED_PAYLOAD),
            ]
        )

    job.process([make_message(3, body())])
    files_before = list_data_files(f"{home}/event_table"), list_data_files(
        f"{home}/quarantine"
    )
    job.replay_last_batch()
    finish(job.start())

    assert (
        list_data_files(f"{home}/event_table"),
        list_data_files(f"{home}/quarantine"),
    ) == files_before
    events_df = open_events(spark, f"{home}/event_table").read()
    assert_rows_equal(events_df.select("message_id"), [(1,), (1,), (3,)])
    quarantined_df = open_quarantine(spark, f"{home}/quarantine").read()
    assert_rows_equal(
        quarantined_df.select("message_id", "body", "reason"),
        [(2, MALFORMED_PAYLOAD, "json")],
    )


def test_drain_processes_pending_input_and_stops_stream(spark, home, stream):
    job = stream(
        ingest.ingest_messages, schemas.SENSOR_MESSAGES, "event_table", "quarantine"
    )
    append_parquet_file(job.inbox, [make_message(0, body())], job.schema)
    pending_ids = [1, 2, 3]

    def send_next_and_check_done():
        append_parquet_file(
            job.inbox, [make_message(pending_ids.pop(), body())], job.schema
        )
        return not pending_ids

    run_then_drain(job.start, "200 milliseconds", send_next_and_check_done)

    assert not spark.streams.active
    events_df = open_events(spark, f"{home}/event_table").read()
    assert_rows_equal(events_df.select("message_id"), [(0,), (1,), (2,), (3,)])


def test_new_checkpoint_is_not_treated_as_replay(spark, home, stream):
    job = stream(
        ingest.ingest_messages, schemas.SENSOR_MESSAGES, "event_table", "quarantine"
    )
    job.process([make_message(1, body())])
    finish(job.start(checkpoint=f"{home}/another"))
    assert open_events(spark, f"{home}/event_table").read().count() == 2


def test_accepts_streaming_dataframe_as_source(spark, home, stream):
    broker_schema = "offset bigint, timestamp timestamp, value binary"
    job = stream(ingest.ingest_messages, broker_schema, "event_table", "quarantine")
    append_parquet_file(
        job.inbox,
        [{"offset": 7, "timestamp": at("10:00"), "value": body()}],
        broker_schema,
    )
    broker_df = spark.readStream.schema(broker_schema).parquet(job.inbox)

    finish(job.start(source=broker_df.toDF("message_id", "publish_time", "body")))

    assert_rows_equal(
        open_events(spark, f"{home}/event_table").read().select("message_id"), [(7,)]
    )


def test_deduplicates_messages_across_batches_and_restarts(spark, home, stream):
    job = stream(ingest.drop_redeliveries, schemas.SENSOR_MESSAGES, "archive")
    old_message = make_message(1, MALFORMED_PAYLOAD, at("10:00", 1))
    job.process([old_message, old_message, make_message(2, b"")])
    job.process([old_message, make_message(3, MALFORMED_PAYLOAD)])
    job.replay_last_batch()
    archived_df = (
        open_message_archive(spark, f"{home}/archive")
        .read()
        .select("message_id", "body")
    )
    assert_rows_equal(
        archived_df, [(1, MALFORMED_PAYLOAD), (2, b""), (3, MALFORMED_PAYLOAD)]
    )


def test_out_of_order_events_are_counted_or_routed_to_late_table(spark, home, stream):
    outputs = "feature_table", "late_table", "ledger"
    job = stream(features.count_closing_windows, schemas.RAW_EVENTS, *outputs)

    def make_ingested_event(ingest_time, ts=at("10:00")):
        return make_event("a", ts, ingested_at=at(ingest_time))

    job.process(
        [make_ingested_event("20:00", ts=at("20:00")), make_ingested_event("20:01")]
    )
    job.process([make_ingested_event("12:29:59.999999"), make_ingested_event("12:30")])
    job.replay_last_batch()
    job.process(
        [make_ingested_event("10:00"), make_ingested_event("10:01", ts=at("10:00", 26))]
    )

    assert_rows_equal(
        stored(spark, home),
        [("a", at("10:30"), 2.0), ("a", at("20:30"), 1.0), ("a", at("10:30", 26), 1.0)],
    )
    late_df = open_events(spark, f"{home}/late_table").read().select("ingested_at")
    assert_rows_equal(late_df, [(at("12:30"),), (at("20:01"),)])


def test_late_events_rewrite_one_hourly_partition_and_ledger_is_compacted(
    spark, home, stream, monkeypatch
):
    monkeypatch.setattr(ledger, "LOADS_PER_DAY", 2)
    job = stream(
        features.upsert_window_counts, schemas.RAW_EVENTS, "feature_table", "ledger"
    )
    job.process([make_event("a", at(f"{hour}:10")) for hour in range(10, 14)])
    job.process([make_event("a", at("11:10"))])
    files_before = list_data_files(f"{home}/feature_table")

    job.process([make_event("a", at("11:20"))])
    job.replay_last_batch()

    assert (
        len(files_before - list_data_files(f"{home}/feature_table"))
        == 1
        < len(files_before)
    )
    assert_rows_equal(stored(spark, home).select("value"), [(1.0,)] * 3 + [(3.0,)])
    assert len(list_data_files(f"{home}/ledger")) == 1
    assert spark.read.parquet(f"{home}/ledger").count() == 5


def test_upsert_overwrites_stored_counts_regardless_of_lateness(spark, home, stream):
    existing_rows = [feature("a", 50.0, at("10:30", 1))] * 2 + [
        feature("other", 7.0, at("10:30", 1))
    ]
    FeatureTable(spark, f"{home}/feature_table").append(
        make_features_df(spark, existing_rows)
    )
    job = stream(
        features.upsert_window_counts, schemas.RAW_EVENTS, "feature_table", "ledger"
    )

    job.process(
        [
            make_event("a", at("10:00", 1)),
            make_event("a", at("10:00")),
            make_event(None, at("10:00")),
        ]
    )
    job.process([make_event("a", at("10:15", 1), ingested_at=at("23:00"))])
    files_before = list_data_files(f"{home}/feature_table")
    job.replay_last_batch()

    assert list_data_files(f"{home}/feature_table") == files_before
    corrected_rows = [("a", at("10:30", 1), 2.0)] * 2
    other_rows = [("other", at("10:30", 1), 7.0), ("a", at("10:30"), 1.0)]
    assert_rows_equal(stored(spark, home), corrected_rows + other_rows)


@pytest.mark.parametrize(
    ("owner", "step", "after_calls"),
    [(Folder, "move_to", 1), (Folder, "move_to", 2), (FeatureTable, "merge", 0)],
    ids=["ledger", "events", "features"],
)
def test_counts_messages_exactly_once_after_crash_at_any_step(
    spark, home, stream, monkeypatch, owner, step, after_calls
):
    outputs = "event_table", "quarantine", "feature_table", "ledger"
    job = stream(features.count_messages, schemas.SENSOR_MESSAGES, *outputs)
    messages = [
        make_message(1, body()),
        make_message(1, body()),
        make_message(2, MALFORMED_PAYLOAD),
    ]
    fail_once(monkeypatch, owner, step, after_calls)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job.process(messages)

    job.process([*messages, make_message(3, body())])

    assert_rows_equal(stored(spark, home), [("a", at("10:30"), 2.0)])
    assert open_events(spark, f"{home}/event_table").read().count() == 2
    assert open_quarantine(spark, f"{home}/quarantine").read().count() == 1


def test_stream_handles_min_and_max_timestamps(spark, home, stream):
    outputs = "event_table", "quarantine", "feature_table", "ledger"
    job = stream(features.count_messages, schemas.SENSOR_MESSAGES, *outputs)
    min_ts_payload = body(
        ts_iso='"0001-01-01T00:00:00+05:00"', event_date='"0001-01-01"'
    )
    max_ts_payload = body(ts_iso='"9999-12-31T23:59:59Z"', event_date='"9999-12-31"')
    job.process(
        [
            make_message(-(2**63), min_ts_payload),
            make_message(2**63 - 1, max_ts_payload),
        ]
    )
    job.process(
        [
            make_message(1, min_ts_payload),
            make_message(2, max_ts_payload),
            make_message(2**63 - 1, max_ts_payload),
        ]
    )
    assert_rows_equal(stored(spark, home).select("value"), [(2.0,), (2.0,)])


def test_late_event_corrects_trailing_counts_across_midnight(spark, home, stream):
    job = stream(
        features.count_trailing_windows, schemas.RAW_EVENTS, "counts_table", "ledger"
    )
    job.process([make_event("a", at("00:10"), "dropoff")])
    job.process([make_event("a", at("23:10", 23))])
    files_before = list_data_files(f"{home}/counts_table")
    job.process([make_event("a", at("00:20"), "dropoff")])
    job.replay_last_batch()
    assert len(files_before) == 4 and files_before & list_data_files(
        f"{home}/counts_table"
    ) == {min(files_before)}
    counts_df = read_table(spark, f"{home}/counts_table", features.TRAILING_COUNTS)
    assert_rows_equal(
        counts_df.select("computed_at", "pickup_count", "dropoff_count"),
        [
            (at("23:30", 23), 1, 0),
            (at("00:00"), 1, 0),
            (at("00:30"), 1, 2),
            (at("01:00"), 1, 2),
            (at("01:30"), 0, 2),
            (at("02:00"), 0, 2),
        ],
    )


def test_rebuilt_trailing_counts_keep_daily_partitioning(spark, home, stream):
    job = stream(
        features.count_trailing_windows, schemas.RAW_EVENTS, "counts_table", "ledger"
    )
    original_start, job.start = job.start, partial(
        job.start, layout=features.TRAILING_BY_DAY
    )
    job.process([make_event("a", at("10:10"), "dropoff")])
    job.start = original_start
    job.process([make_event("a", at("23:10", 23))])
    counts_df = read_table(spark, f"{home}/counts_table", features.TRAILING_COUNTS)
    assert (
        len(list(Path(home, "counts_table").glob(f"{features.TRAILING_BY_DAY}=*"))) == 2
    )
    assert_rows_equal(
        counts_df.select("computed_at", "pickup_count", "dropoff_count"),
        [
            (at("23:30", 23), 1, 0),
            *((at(time), 1, 0) for time in ("00:00", "00:30", "01:00")),
            *((at(time), 0, 1) for time in ("10:30", "11:00", "11:30", "12:00")),
        ],
    )


def test_stale_row_does_not_overwrite_served_feature(spark, home, stream):
    job = stream(
        features.serve_latest_features, schemas.STAGED_FEATURES, "serving_table"
    )
    job.process(
        [feature(station_id, 1.0, at("10:00"), batch_id=5) for station_id in "abc"]
    )
    stale_row = feature("a", 2.0, at("09:00"), batch_id=9)
    files_before = list_data_files(f"{home}/serving_table")
    job.start = partial(job.start, buckets=1)
    job.process([stale_row, feature("b", None, at("10:00"), batch_id=6)])
    job.replay_last_batch()
    assert (
        len(files_before) == 3
        and len(files_before - list_data_files(f"{home}/serving_table")) == 1
    )
    serving_df = spark.read.parquet(f"{home}/serving_table").select(
        "station_id", "value", "batch_id"
    )
    assert_rows_equal(serving_df, [("a", 1.0, 5), ("b", None, 6), ("c", 1.0, 5)])


def test_loads_each_csv_once_and_quarantines_bad_records_with_filename(
    spark, home, stream
):
    job = stream(ingest.load_csv_deliveries, None, "table", "quarantine")
    Path(job.inbox).mkdir()
    # Each file includes a deliberately malformed record.
    for filename, records in [
        ("one.csv", b"1,a,t\r\nn/a,b,t\r\n\r\n"),
        ("two.csv", b"2,,\n3,short\n"),
    ]:
        Path(job.inbox, filename).write_bytes(b"id,label,created_at\n" + records)
        finish(job.start())
    job.replay_last_batch()

    records = spark.read.parquet(f"{home}/table").drop("delivery_date")
    assert_rows_equal(records, [("one.csv", 1, "a", "t"), ("two.csv", 2, None, None)])
    quarantined_df = spark.read.parquet(f"{home}/quarantine").select(
        "object_name", "id", "reason"
    )
    assert_rows_equal(
        quarantined_df, [("one.csv", "n/a", "id"), ("two.csv", "3", "field_count")]
    )


def test_scores_are_appended_exactly_once(spark, home, stream, data_root):
    model_table = table_path(f"{data_root}/sf0.001", "model_runs")
    job = stream(
        models.score_arrivals, schemas.SCORING_ROWS, "output", model_table=model_table
    )
    job.process([{"row_id": 1}])
    job.process([{"row_id": 2}])
    job.replay_last_batch()
    scored_df = spark.read.parquet(f"{home}/output").filter("env = 'prod'")
    assert_rows_equal(scored_df.select("row_id", "prediction"), [(1, None), (2, None)])


def test_retraining_saves_model_per_delivery_without_double_counting(
    spark, home, stream, data_root
):
    job = stream(models.retrain_on_delivery, schemas.TRAINING_ROWS, "model_table")
    training_df = load_table(spark, f"{data_root}/sf0.001", "training_rows")
    rows = training_df.toArrow().to_pylist()
    for batch in ([{"row_id": -1}], rows[:100], rows[100:]):
        job.process(batch)
    job.replay_last_batch()

    assert spark.read.parquet(f"{home}/model_table").count() == 2
    latest_model_df = models.read_latest_retrained_model(
        spark, f"{home}/model_table"
    ).drop("delivery")
    assert_rows_equal(
        latest_model_df,
        collect_rows(linear.fit_global_model(training_df).drop("is_unique")),
    )


def test_live_forecasts_switch_to_newly_published_city_model(spark, home, stream):
    append_parquet_file(
        f"{home}/stations",
        [make_station("a"), make_station("b", "c2")],
        schemas.STATIONS,
    )
    outputs = "stations", "model_table", "output", "ledger"
    job = stream(forecasts.refresh_forecasts, schemas.RAW_EVENTS, *outputs, hours=1)
    previous_day_events = [
        make_event(station_id, at("18:30", 23), "dropoff", 4) for station_id in "ab"
    ]
    job.process(
        [
            *previous_day_events,
            make_event("a", at("18:30", 25), ingested_at=at("18:01")),
        ]
    )
    doubling_model = {"city_id": "c1", "intercept": 0.0, "coef": [2.0, 0.0, 0.0]}
    model_registry = ForecastModelRegistry(spark, f"{home}/model_table")
    model_registry.publish(
        create_single_partition_df(spark, [doubling_model], FORECAST_MODELS),
        at("18:06"),
    )

    job.process([make_event("b", at("18:20", 23), "dropoff", ingested_at=at("18:07"))])
    job.replay_last_batch()

    forecasts_df = read_live(spark, f"{home}/output")
    assert_rows_equal(
        forecasts_df.select(
            "prediction_time", "station_id", "net_change", "trained_for"
        ),
        [
            ("2025-09-24T18:05:00Z", "a", 4, None),
            ("2025-09-24T18:05:00Z", "b", 4, None),
            ("2025-09-24T18:10:00Z", "a", 8, at("18:06")),
            ("2025-09-24T18:10:00Z", "b", 5, None),
        ],
    )


def test_forecast_cycle_retrains_every_two_hours_and_is_idempotent(spark, home):
    previous_day_message = make_message(
        1, body(ts_iso='"2025-09-23T18:10:00Z"', delta="3")
    )
    messages_path = append_parquet_file(
        f"{home}/messages",
        [previous_day_message, previous_day_message],
        schemas.SENSOR_MESSAGES,
    )
    events_path = append_parquet_file(
        f"{home}/arrivals", [make_event("a", at("18:20", 23))], schemas.RAW_EVENTS
    )
    stations_path = append_parquet_file(
        f"{home}/stations", [make_station("a")], schemas.STATIONS
    )
    paths = messages_path, events_path, stations_path, f"{home}/feature_table", home

    for run_time in ("17:10", "17:35", "18:00", "18:00"):
        forecasts.run_forecast_cycle(spark, *paths, at(run_time))

    forecasts_df = read_live(spark, f"{home}/forecasts").filter("net_change != 0")
    assert_rows_equal(
        forecasts_df.select("trained_for", "hour_start", "net_change"),
        [
            (at("17:10"), at("18:10"), -4),
            (at("17:10"), at("17:35"), -4),
            (at("18:00"), at("18:00"), -4),
        ],
    )
    partition_dirs = {
        path.rpartition("/")[0] for path in list_data_files(f"{home}/forecasts")
    }
    assert "region=West/dt=2025-09-24/batch_name=202509241735_preds" in partition_dirs
