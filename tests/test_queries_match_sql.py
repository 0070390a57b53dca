"""Tests that every exact query matches its DuckDB SQL on standard, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from spokeflow import schemas
from spokeflow.models.errors import TrainingError, UnusableModelError
from spokeflow.plans.index import named_queries
from spokeflow.sources.tables import table_path
from tests.awkward import write_edge_case_tables
from tests.builders import write_parquet_file
from tests.comparison import assert_matches_sql, physical_plan

QUERIES = named_queries()
EXPECTED_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
EMPTY_INPUT_ERRORS = {
    "batch_score": UnusableModelError,
    "fit_linear": TrainingError,
    "score_per_city": TrainingError,
    "train_select_publish": TrainingError,
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    data_dirs = {
        dataset: str(tmp_path_factory.mktemp(dataset))
        for dataset in ("awkward", "empty")
    }
    data_dirs["usual"] = f"{data_root}/sf0.01"
    write_edge_case_tables(data_dirs["awkward"])
    for table_name, schema in schemas.TABLES.items():
        write_parquet_file(table_path(data_dirs["empty"], table_name), [], schema)

    def run_comparison(name, tables):
        result_df = QUERIES[name](spark, data_dirs[tables])
        plan = physical_plan(result_df)
        assert not [operator for operator in SLOW_OPERATORS if operator in plan]
        assert_matches_sql(result_df, EXPECTED_SQL[name], data_dirs[tables])

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_SQL)
@pytest.mark.parametrize("tables", ["usual", "awkward", "empty"])
def test_query_matches_sql(request, comparisons, name, tables):
    future = comparisons[request.node.name]
    if tables == "empty" and name in EMPTY_INPUT_ERRORS:
        with pytest.raises(EMPTY_INPUT_ERRORS[name]):
            future.result()
    else:
        future.result()
