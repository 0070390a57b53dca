"""Command-line interface. Each command's options are derived from its function's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

from spokeflow.functions.times import parse_duration
from spokeflow.jobs import (
    classification,
    features,
    files,
    forecasts,
    ingest,
    layout,
    predictions,
    training,
)
from spokeflow.plans.index import named_queries
from spokeflow.session import build_session
from spokeflow.sources.folders import Folder
from spokeflow.sources.formats import write_parquet
from spokeflow.streaming import features as feature_streams
from spokeflow.streaming import forecasts as forecast_streams
from spokeflow.streaming import ingest as ingest_streams
from spokeflow.streaming import models as model_streams
from spokeflow.streaming.runner import run_then_drain

JOBS = (
    ingest.ingest_envelopes,
    ingest.quarantine_messages,
    ingest.rebuild_event_table,
    layout.load_events,
    layout.compact_events,
    layout.repair_event_partitions,
    layout.load_features,
    layout.cluster_features,
    features.run_daily_features,
    features.refresh_trailing_features,
    features.merge_late_events,
    features.merge_batches,
    features.backfill_features,
    features.features_from_json_lines,
    features.audit_windows,
    features.audit_daily_runs,
    files.export_events_csv,
    files.profile_csv_export,
    files.filter_status_lines,
    files.dump_event_lines,
    training.prepare_training_set,
    training.train_city_models,
    training.train_select_publish,
    training.score_rows,
    classification.train_classifier,
    classification.validate_classifier,
    classification.classify_samples,
    classification.score_rare_class,
    classification.cross_validate_forest,
    classification.review_logged_classes,
    forecasts.run_nightly_forecast,
    forecasts.train_nightly_model,
    forecasts.predict_next_day,
    forecasts.train_hourly_forecast,
    forecasts.predict_hourly_forecast,
    forecasts.run_regional_forecast,
    forecasts.backtest_city_forecasts,
    forecasts.train_count_models,
    forecasts.predict_from_counts,
    forecast_streams.run_forecast_cycle,
    predictions.archive_predictions,
    predictions.publish_predictions,
    predictions.measure_accuracy,
    predictions.measure_scheduled_forecasts,
    predictions.plan_rebalancing,
)

STREAMS = (
    ingest_streams.ingest_messages,
    ingest_streams.drop_redeliveries,
    ingest_streams.load_csv_deliveries,
    feature_streams.count_closing_windows,
    feature_streams.upsert_window_counts,
    feature_streams.count_messages,
    feature_streams.count_trailing_windows,
    feature_streams.serve_latest_features,
    model_streams.score_arrivals,
    model_streams.retrain_on_delivery,
    forecast_streams.refresh_forecasts,
)

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: parse_duration,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for ``spokeflow {job,stream,query} NAME --option VALUE ...``."""
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save-to", help="write a resulting table here instead of showing it"
    )
    stream_parser = argparse.ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--drain-when", help="finish pending input and stop once this path exists"
    )

    parser = argparse.ArgumentParser(prog="spokeflow")
    parser.set_defaults(save_to=None, drain_when=None)
    subparsers = parser.add_subparsers(dest="kind", required=True)
    _add_commands(
        subparsers.add_parser("job", help="run a batch job"), JOBS, output_parser
    )
    _add_commands(
        subparsers.add_parser("stream", help="run a streaming job"),
        STREAMS,
        stream_parser,
    )
    queries = named_queries().values()
    _add_commands(
        subparsers.add_parser("query", help="run a query on a data folder"),
        queries,
        output_parser,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    kind = options.pop("kind")
    function = options.pop("function")
    save_to = options.pop("save_to")
    drain_when = options.pop("drain_when")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spokeflow").setLevel(logging.INFO)

    spark = build_session(f"spokeflow {function.__name__}")
    if kind == "stream":
        _run_stream(spark, function, options, drain_when)
    else:
        _output_result(function(spark, **options), save_to)


def _run_stream(
    spark: SparkSession, job: Callable, options: dict, drain_when: str | None
) -> None:
    def should_drain() -> bool:
        return drain_when is not None and Folder(spark, drain_when).exists()

    run_then_drain(partial(job, spark, **options), options["every"], should_drain)


def _output_result(result: object, save_to: str | None) -> None:
    if isinstance(result, DataFrame) and save_to:
        write_parquet(result, save_to)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)


def _add_commands(
    parser: argparse.ArgumentParser,
    functions: Iterable[Callable],
    parent_parser: argparse.ArgumentParser,
) -> None:
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for function in functions:
        description = inspect.getdoc(function)
        command_parser = subparsers.add_parser(
            function.__name__,
            parents=[parent_parser],
            help=description.partition("\n")[0],
            description=description,
        )
        command_parser.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters.values():
            _add_option(command_parser, parameter)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a function parameter if its type is supported."""
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif param_type == Sequence[date]:
        parser.add_argument(
            flag, type=_CONVERTERS[date], nargs="+", default=parameter.default
        )
    elif param_type in _CONVERTERS and parameter.default is parameter.empty:
        parser.add_argument(flag, type=_CONVERTERS[param_type], required=True)
    elif param_type in _CONVERTERS:
        parser.add_argument(
            flag,
            type=_CONVERTERS[param_type],
            default=parameter.default,
            help="default: %(default)s",
        )
