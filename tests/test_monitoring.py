"""Tests that approximate monitoring metrics match exact results within their error bounds."""

import math

import pytest

from spokeflow.operators import quality
from spokeflow.plans import events, feature_store
from spokeflow.schemas import EVENT_COLUMNS
from tests.awkward import write_edge_case_tables
from tests.builders import make_events_df
from tests.comparison import assert_rows_equal, connect_duckdb, collect_rows


@pytest.fixture(scope="module", params=["usual", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "usual":
        return f"{data_root}/sf0.1"
    edge_case_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(edge_case_dir)
    return edge_case_dir


def assert_within_rank_error(estimates, sorted_values, probabilities, slack):
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = max(math.floor((probability - slack) * len(sorted_values)), 1)
        max_rank = min(
            math.ceil((probability + slack) * len(sorted_values)) + 1,
            len(sorted_values),
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_ingest_delays(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT city_id, ingested_at::DATE, list((epoch_us(ingested_at) - epoch_us(ts_iso)) / 1e6)
        FROM raw_events WHERE ts_iso IS NOT NULL GROUP BY ALL""")
    delays_by_city_day = {
        (city, day): sorted(values) for city, day, values in exact.fetchall()
    }
    for city, day, count, late_count, *quantiles in collect_rows(
        events.approx_ingest_delay(spark, data_dir)
    ):
        delays = delays_by_city_day.pop((city, day))
        assert (count, late_count) == (
            len(delays),
            sum(delay >= 300 for delay in delays),
        )
        assert_within_rank_error(quantiles, delays, [0.5, 0.95, 0.99], slack=0.005)
    assert not delays_by_city_day


def test_feature_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT feature_name, window_len, as_of::DATE, list(value)
        FROM station_features GROUP BY ALL""")
    groups = {row[:3]: row[3] for row in exact.fetchall() if None not in row[:3]}
    for row in collect_rows(feature_store.approx_feature_quantiles(spark, data_dir)):
        values = groups.pop(row[:3])
        finite_values = sorted(
            value for value in values if value is not None and math.isfinite(value)
        )
        assert row[3:5] == (len(finite_values), len(values) - len(finite_values))
        if finite_values:
            assert_within_rank_error(
                row[5:], finite_values, [0.1, 0.5, 0.9], slack=0.01
            )
        else:
            assert row[5:] == (None, None, None)
    assert not groups


def test_coverage(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """
        SELECT coalesce(day, 'all'), count(*), count(DISTINCT station_id), count(DISTINCT event_id)
        FROM (SELECT *, ingested_at::DATE::VARCHAR AS day FROM raw_events) GROUP BY ROLLUP (day)"""
    )
    estimated = sorted(collect_rows(events.approx_daily_coverage(spark, data_dir)))
    for actual, expected in zip(estimated, sorted(exact.fetchall()), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_coverage_returns_total_row_for_empty_table(spark):
    assert_rows_equal(
        quality.estimate_coverage(make_events_df(spark, [])), [("all", 0, 0, 0)]
    )


def test_preview_returns_ten_source_rows(spark, data_dir):
    conn = connect_duckdb(data_dir)
    preview = events.preview_events(spark, data_dir).toArrow()
    conn.register("shown", preview)
    extra_rows_sql = (
        f"FROM shown EXCEPT ALL SELECT {', '.join(EVENT_COLUMNS)} FROM raw_events"
    )
    assert preview.num_rows == 10
    assert not conn.sql(extra_rows_sql).fetchall()
