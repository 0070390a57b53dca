"""Tests that forecasts beat a no-change baseline on held-out hours without data leakage."""

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spokeflow import schemas
from spokeflow.functions.times import HOUR
from spokeflow.jobs import forecasts as jobs
from spokeflow.jobs.predictions import measure_accuracy, plan_rebalancing
from spokeflow.models.errors import UnusableModelError
from spokeflow.models.forecast import (
    BLEND_REGRESSION,
    ForecastWindow,
    forecast_inputs,
    history_from_events,
    training_examples,
)
from spokeflow.operators.documents import parse_model_metadata
from spokeflow.plans import forecasts
from spokeflow.plans.defaults import NIGHTLY_RUN_TIME, RUN_TIME
from spokeflow.sources.forecast_models import ForecastModelRegistry
from spokeflow.sources.objects import read_texts
from spokeflow.sources.predictions import (
    HOURLY_COLUMNS,
    read_batches,
    read_by_region_day,
)
from spokeflow.sources.tables import create_single_partition_df, table_path
from tests.builders import (
    append_parquet_file,
    at,
    body,
    list_data_files,
    make_event,
    make_events_df,
    fail_once,
    make_message,
    make_station,
)
from tests.comparison import assert_rows_equal, connect_duckdb, collect_rows

STATIONS = [
    make_station("a"),
    make_station("b", region=None),
    make_station("idle", "c2", "East"),
]
# Every day, station a gains five bikes after 18:00 and station b loses two after 19:00.
RECURRING_EVENTS = [
    row
    for day in range(10, 24)
    for row in (
        make_event("a", at("18:10", day), "dropoff", 5),
        make_event("b", at("19:10", day), delta=2),
    )
]
LEAKAGE_EVENTS = [
    make_event("a", at("18:00"), "dropoff", 1000, ingested_at=at("17:00")),
    make_event("a", at("18:10", 23), "dropoff", 1000, ingested_at=at("18:00")),
    make_event("idle", None, "dropoff", 1000),
    make_event(None, at("18:10", 23), "dropoff", None),
]


@pytest.fixture
def sources(spark, home):
    events_path = append_parquet_file(
        table_path(home, "raw_events"),
        RECURRING_EVENTS + LEAKAGE_EVENTS,
        schemas.RAW_EVENTS,
    )
    return events_path, append_parquet_file(
        table_path(home, "stations"), STATIONS, schemas.STATIONS
    )


def compute_error_ratio(data_dir, predictions_df, start_col, window_hours):
    """Return the predictions' squared error divided by that of a no-change (zero) baseline."""
    conn = connect_duckdb(data_dir)
    windows_df = predictions_df.select(
        "station_id", "net_change", start_col.alias("start")
    )
    conn.register("spans", windows_df.toArrow())
    return conn.sql(f"""
        SELECT sum(pow(net_change - actual, 2)) / sum(pow(actual, 2)) FROM (
            SELECT net_change, coalesce((
                SELECT sum(CASE kind WHEN 'dropoff' THEN delta WHEN 'pickup' THEN -delta END)
                FROM raw_events WHERE raw_events.station_id = spans.station_id
                  AND ts_iso >= start AND ts_iso < start + INTERVAL {window_hours} HOUR), 0) AS actual
            FROM spans)""").fetchall()[0][0]


def station_count(data_dir):
    return (
        connect_duckdb(data_dir).sql("SELECT count(*) FROM stations").fetchall()[0][0]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_scheduled_forecasts_beat_no_change_baseline(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    hour_start_col = F.timestamp_seconds(
        int(RUN_TIME.timestamp()) + (F.col("horizon") - 1) * 3600
    )
    for query, start_col, window_hours, num_horizons in [
        (forecasts.nightly_train_predict, F.lit(NIGHTLY_RUN_TIME), 24, 1),
        (forecasts.six_hour_forecast, F.col("hour_start"), 1, 6),
        (forecasts.regional_forecast, hour_start_col, 1, 3),
    ]:
        predictions_df = query(spark, data_dir)
        assert (
            predictions_df.dropna().distinct().count()
            == num_horizons * station_count(data_dir)
        )
        assert (
            compute_error_ratio(data_dir, predictions_df, start_col, window_hours)
            <= 0.5
        )


@pytest.mark.parametrize(
    "query", [forecasts.messages_to_forecasts, forecasts.stream_regional_forecasts]
)
def test_live_forecasts_beat_no_change_baseline(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = query(spark, data_dir)
    runs = collect_rows(
        predictions_df.groupBy("prediction_time", "trained_for").count()
    )
    assert len({trained_for for _, trained_for, _ in runs}) == len(runs) == 2
    for prediction_time, _, count in runs:
        run_df = predictions_df.filter(
            predictions_df.prediction_time == prediction_time
        )
        assert count == 3 * station_count(data_dir)
        assert collect_rows(run_df.agg(F.min("hour_start"))) == [
            (datetime.fromisoformat(prediction_time),)
        ]
        assert compute_error_ratio(data_dir, run_df, F.col("hour_start"), 1) <= 0.5


def test_saved_model_is_reused_across_three_nightly_runs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = forecasts.nightly_predict_saved_model(spark, data_dir)
    run_times = [f"2025-09-{day}T00:00:00Z" for day in (22, 23, 24)]
    assert_rows_equal(
        predictions_df.groupBy("prediction_time", "trained_at").count(),
        [
            (run_time, at("00:00", 21), station_count(data_dir))
            for run_time in run_times
        ],
    )
    assert (
        compute_error_ratio(
            data_dir, predictions_df, F.to_timestamp("prediction_time"), 24
        )
        <= 0.5
    )


def test_published_forecasts_feed_accuracy_metrics_and_rebalancing(
    spark, home, sources
):
    append_parquet_file(
        sources[0],
        [make_event("b", at("19:59:59.999999"), delta=3)],
        schemas.RAW_EVENTS,
    )
    accuracy_df = forecasts.published_forecast_accuracy(spark, home)
    assert accuracy_df.count() == (1 + 6 + 3) * len(STATIONS)
    assert_rows_equal(
        accuracy_df.filter("station_id = 'b' AND actual != 0"),
        [
            (
                job,
                "unknown",
                "b",
                horizon,
                -2,
                -3,
                1 / row_count,
                1 / row_count,
                row_count**-0.5,
            )
            for job, horizon, row_count in [
                ("nightly", 1, 1),
                ("six_hour", 2, 6),
                ("regional", 2, 3),
            ]
        ],
    )

    jobs.run_regional_forecast(
        spark, *sources, f"{home}/models", f"{home}/avro", RUN_TIME
    )
    measure_accuracy(spark, f"{home}/avro", *sources, f"{home}/metrics")
    metrics_df = spark.read.json(f"{home}/metrics").select("region", "bias")
    assert_rows_equal(
        metrics_df, [("East", 0.0), ("West", -995 / 3), ("unknown", 1 / 3)]
    )
    rebalancing_df = plan_rebalancing(spark, f"{home}/avro", sources[1])
    assert_rows_equal(
        rebalancing_df.select("direction", "station_id"),
        [("filling", "a"), ("emptying", "b")],
    )


def test_prediction_rejects_missing_and_unfitted_models(spark, home, sources):
    with pytest.raises(UnusableModelError):
        jobs.predict_from_counts(
            spark, home, sources[1], f"{home}/models", "dev", RUN_TIME
        )
    append_parquet_file(
        f"{home}/models/env=dev", [{"intercept": 1.0}], jobs.NIGHTLY_MODEL
    )
    for env in ("dev", "prod"):
        with pytest.raises(UnusableModelError):
            jobs.predict_next_day(spark, *sources, home, env, RUN_TIME)


def test_extreme_deltas_do_not_fail_forecasts_or_affect_other_stations(
    spark, home, sources
):
    extreme_deltas = [2**63 - 1, 2, -(2**63), -(2**63)]
    rows = [
        make_event(station_id, at("10:00", 23), delta=delta)
        for station_id in ("idle", "x")
        for delta in extreme_deltas
    ]
    append_parquet_file(sources[0], rows, schemas.RAW_EVENTS)
    messages = [
        make_message(i, body(station_id='"idle"', delta=str(delta)))
        for i, delta in enumerate(extreme_deltas)
    ]
    append_parquet_file(
        table_path(home, "sensor_messages"), messages, schemas.SENSOR_MESSAGES
    )
    append_parquet_file(
        table_path(home, "station_features"), [], schemas.STATION_FEATURES
    )

    accuracy_df = forecasts.published_forecast_accuracy(spark, home)
    assert accuracy_df.dropna().count() == (1 + 6 + 3) * len(STATIONS)
    assert_rows_equal(
        accuracy_df.filter("station_id = 'a' AND horizon = 1").select("predicted"),
        [(5,)] * 3,
    )
    for query in (forecasts.messages_to_forecasts, forecasts.stream_regional_forecasts):
        runs = query(spark, home).groupBy("prediction_time").count().collect()
        assert {run["count"] for run in runs} == {3 * len(STATIONS)}


def test_backtest_covers_every_city(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    city_metrics = forecasts.forecast_backtest(spark, data_dir).collect()
    expected_cities = (
        connect_duckdb(data_dir).sql("SELECT DISTINCT city_id FROM stations").fetchall()
    )
    assert_rows_equal([(row.city_id,) for row in city_metrics], expected_cities)
    assert all(0 < row.mae <= row.rmse < row.no_change_rmse for row in city_metrics)


def build_model_inputs(build_fn, spark, rows, window):
    history_df = history_from_events(make_events_df(spark, rows), window)
    return build_fn(
        history_df,
        create_single_partition_df(spark, STATIONS[:1], schemas.STATIONS),
        window,
    )


def test_features_average_prior_days_with_station_events(spark):
    delta_by_day = {19: 2, 20: 10, 22: 6, 23: 100}
    rows = [
        make_event("a", at("18:30", day), "dropoff", delta)
        for day, delta in delta_by_day.items()
    ]
    rows.append(make_event("a", at("09:00", 21)))
    window = ForecastWindow(RUN_TIME, periods=1)
    columns = ["days_seen", "usual", "usual_on_like_days"]
    # The 20th and 21st are a weekend, and the 21st had no events in the evening.
    training_df = build_model_inputs(training_examples, spark, rows, window).filter(
        "period IN (-72, -24)"
    )
    assert_rows_equal(
        training_df.select(*columns, "actual"),
        [(2, 6.0, 10.0, 0.0), (4, 4.5, 4.0, 100.0)],
    )
    inference_df = build_model_inputs(forecast_inputs, spark, rows, window)
    assert_rows_equal(inference_df.select(columns), [(5, 118 / 5, 108 / 3)])


def test_features_include_old_events_and_unclipped_deltas(spark):
    rows = [make_event("a", at("18:30", day), "dropoff", 200) for day in range(18, 24)]
    rows.append(make_event("a", at("18:30") - timedelta(days=90), "dropoff", 60))
    inference_df = build_model_inputs(
        forecast_inputs, spark, rows, ForecastWindow(RUN_TIME, periods=1)
    )
    assert_rows_equal(inference_df.select("days_seen", "usual"), [(7, 180.0)])


def test_features_have_no_training_serving_skew(spark):
    rng = random.Random(4)
    event_times = [
        at("00:00", day) + rng.random() * 24 * HOUR
        for day in (6, 12, 13, 18, 19, 20) * 60
    ]
    rows = [
        make_event("a", event_time, "dropoff", rng.randint(-3, 9))
        for event_time in event_times
    ]
    start = at("22:35", 19)
    columns = ["days_seen", *BLEND_REGRESSION.features]
    inference_df = build_model_inputs(
        forecast_inputs, spark, rows, ForecastWindow(start, periods=3)
    )
    training_df = build_model_inputs(
        training_examples, spark, rows, ForecastWindow(start + 30 * HOUR, periods=3)
    )
    assert_rows_equal(
        inference_df.select("period", *columns),
        collect_rows(
            training_df.filter("period BETWEEN -30 AND -28").selectExpr(
                "period + 30", *columns
            )
        ),
    )


def test_event_spike_at_one_station_does_not_distort_other_forecasts(
    spark, home, sources
):
    append_parquet_file(sources[0], RECURRING_EVENTS[-2:-1] * 2000, schemas.RAW_EVENTS)
    other_station_df = (
        forecasts.six_hour_forecast(spark, home)
        .filter("station_id = 'b'")
        .sort("horizon")
    )
    assert [row.net_change for row in other_station_df.collect()] == [0, -2, 0, 0, 0, 0]


def test_forecast_period_must_divide_day_evenly():
    with pytest.raises(ValueError):
        ForecastWindow(RUN_TIME, periods=3, period=timedelta(hours=7))


def test_recurring_patterns_are_forecast_exactly_without_leakage(spark, home, sources):
    predictions_df = forecasts.six_hour_forecast(spark, home)
    nonzero_df = predictions_df.filter("net_change != 0").select(
        "station_id", "hour_start", "net_change"
    )
    assert predictions_df.count() == 6 * len(STATIONS)
    assert_rows_equal(nonzero_df, [("a", at("18:00"), 5), ("b", at("19:00"), -2)])
    no_change_rmse = math.sqrt((5**2 + 2**2) / 48)
    backtest_df = forecasts.forecast_backtest(spark, home)
    assert_rows_equal(backtest_df, [("c1", 96, 0.0, 0.0, 0.0, no_change_rmse)])


def test_regional_rerun_overwrites_only_its_partition(spark, home, sources):
    output_paths = f"{home}/models", f"{home}/forecast"
    jobs.run_regional_forecast(spark, *sources, *output_paths, RUN_TIME)
    files_before = list_data_files(f"{home}/forecast")
    jobs.run_regional_forecast(
        spark, *sources, *output_paths, RUN_TIME, region="unknown"
    )

    (replaced_file,) = files_before - list_data_files(f"{home}/forecast")
    assert replaced_file.startswith("region=unknown/dt=2025-09-24/")
    predictions_df = read_by_region_day(spark, f"{home}/forecast", HOURLY_COLUMNS)
    net_changes = [
        row.net_change for row in predictions_df.sort("station_id", "horizon").collect()
    ]
    assert net_changes == [5, 0, 0, 0, -2, 0, 0, 0, 0]
    models_df = ForecastModelRegistry(spark, f"{home}/models").current(RUN_TIME)
    assert_rows_equal(models_df.select("city_id"), [("c1",), ("c2",)])


def test_prediction_rejects_model_trained_after_run_time(spark, home, sources):
    jobs.train_hourly_forecast(spark, *sources, f"{home}/models", RUN_TIME + HOUR)
    with pytest.raises(UnusableModelError):
        jobs.predict_hourly_forecast(
            spark, *sources, f"{home}/models", f"{home}/out", RUN_TIME
        )


def test_nightly_run_overwrites_model_and_appends_predictions_and_metrics(
    spark, home, sources
):
    for day in (23, 24):
        jobs.run_nightly_forecast(spark, *sources, home, "dev", at("00:00", day))

    assert spark.read.parquet(f"{home}/models").count() == 1
    metadata_df = parse_model_metadata(read_texts(spark, f"{home}/metadata"))
    assert_rows_equal(
        metadata_df.select("env", "trained_at", "validation_date"),
        [("dev", at("00:00"), date(2025, 9, 23))],
    )
    metrics_df = spark.read.json(f"{home}/metrics").select("dt", "rmse")
    assert_rows_equal(metrics_df, [(date(2025, 9, 22), 0.0), (date(2025, 9, 23), 0.0)])
    assert_rows_equal(
        read_batches(spark, f"{home}/predictions").select(
            "batch_name", "station_id", "net_change"
        ),
        [
            (f"202509{day}0000_preds", *prediction)
            for day in (23, 24)
            for prediction in [("a", 5), ("b", -2), ("idle", 0)]
        ],
    )


def test_nightly_run_writes_no_output_if_training_fails(
    spark, home, sources, monkeypatch
):
    fail_once(monkeypatch, jobs, "fit_forecaster")
    with pytest.raises(OSError):
        jobs.run_nightly_forecast(
            spark, *sources, f"{home}/nightly", "dev", at("00:00")
        )
    assert not list_data_files(f"{home}/nightly")
