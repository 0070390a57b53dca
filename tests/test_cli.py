"""Tests for running jobs, streams and queries from the CLI."""

from datetime import date, timedelta

import pytest

from spokeflow import cli, schemas
from tests.builders import append_parquet_file, at, body, make_message
from tests.comparison import assert_rows_equal


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda command: cli.main(command.split())


def parse(command):
    return cli.build_parser().parse_args(command.split())


def test_options_are_parsed_to_parameter_types():
    backfill_args = parse(
        "query backfill_tumbling_features --data-dir d --first-day 2025-09-20"
    )
    assert (backfill_args.first_day, backfill_args.last_day) == (
        date(2025, 9, 20),
        date(2025, 9, 24),
    )
    path_options = (
        "--source s --feature-table f --late-table l --ledger g --checkpoint c"
    )
    stream_args = parse(
        f"stream count_closing_windows {path_options} --close-after 90m"
    )
    assert stream_args.close_after == timedelta(minutes=90)
    path_options = "--training-rows r --home h --env dev"
    training_args = parse(
        f"job train_select_publish {path_options} --local --run-time 2025-09-24T11:00-07:00"
    )
    assert (training_args.local, training_args.run_time) == (True, at("18:00"))


def test_missing_required_path_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        parse("job ingest_envelopes --envelopes e --quarantine q")
    assert "required: --event-table" in capsys.readouterr().err


def test_ingests_messages_and_stores_features_end_to_end(spark, home, run, capsys):
    source_path = append_parquet_file(
        f"{home}/inbox", [make_message(1, body())], schemas.SENSOR_MESSAGES
    )
    events_option = f"--event-table {home}/raw_events.parquet"
    features_option = f"--feature-table {home}/station_features.parquet"
    stream_options = f"--quarantine {home}/quarantine --checkpoint {home}/checkpoint"

    run(
        f"stream ingest_messages --source {source_path} {events_option} {stream_options}"
    )
    run(
        f"job run_daily_features {events_option} {features_option} --run-time 2025-09-24T18:00Z"
    )
    run(f"query latest_features --data-dir {home} --save-to {home}/latest")

    assert "inserted_rows=1" in capsys.readouterr().out
    latest_df = spark.read.parquet(f"{home}/latest")
    assert_rows_equal(latest_df, [("a", "pickup_count", "30m", 1.0, at("10:30"))])
