"""Test that mixing is earliest-deadline-first and preserves source weights in every prefix."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from spokeflow.llm import queries
from spokeflow.llm.mixing import Mixture, interleave, compute_balanced_quotas, mix
from spokeflow.llm.pfair import QuotaGroup, Period
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    corpus,
    sort_rows,
    with_conflicting_columns,
)


def sources(spark, num_partitions=3, **source_sizes):
    doc_sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return corpus(
        spark,
        [(doc_id, "text", "en", source) for doc_id, source in enumerate(doc_sources)],
        num_partitions,
    )


def get_mixed_rows(rows):
    mixed_rows = sorted(
        (row for row in rows if row.position is not None), key=lambda r: r.position
    )
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    return mixed_rows


def test_schedules_earliest_deadline_first_with_lag_under_one_block(spark):
    shares = {"a": 11, "b": 1, "c": 1, "d": 1, "e": 3}
    source_sizes = {"a": 900, "b": 40, "c": 31, "d": 500, "e": 200, "unlisted": 5}
    rows = interleave(
        sources(spark, **source_sizes), Mixture(shares), block_rows=3
    ).collect()
    mixed_rows = get_mixed_rows(rows)
    block_counts = Counter()
    weights = {source: Fraction(share, 17) for source, share in shares.items()}
    for slot, row in enumerate(mixed_rows[::3]):
        windows = {
            s: (floor(block_counts[s] / w), ceil((block_counts[s] + 1) / w))
            for s, w in weights.items()
        }
        _, source = min(
            (deadline, source)
            for source, (release, deadline) in windows.items()
            if release <= slot
        )
        assert (row.source, row.block, row.slot) == (source, block_counts[source], slot)
        assert (row.release, row.deadline) == windows[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[source] - (slot + 1) * w) < 1
            for source, w in weights.items()
        )
    assert len(rows) == sum(source_sizes.values())
    assert Counter(row.source for row in mixed_rows)["c"] == 31

    repartitioned_rows = mix(
        sources(spark, 5, **source_sizes), Mixture(shares), block_rows=3
    ).collect()
    assert [row.source for row in repartitioned_rows] == [
        row.source for row in mixed_rows
    ]


def assert_quotas_met(rows, quotas):
    """Assert that the mix starts with exactly these quotas, with per-source lag under one block."""
    total_quota = sum(quotas.values())
    row_counts = Counter()
    for row in get_mixed_rows(rows)[:total_quota]:
        weight = Fraction(quotas[row.source], total_quota)
        assert (row.weight, row.block) == (float(weight), row_counts[row.source] // 4)
        assert (row.release, row.deadline) == (
            row.block // weight,
            ceil((row.block + 1) / weight),
        )
        assert row.release <= row.slot == row.position // 4 < row.deadline
        assert abs(row_counts[row.source] - row.position * weight) < 4
        row_counts[row.source] += 1
        assert abs(row_counts[row.source] - (row.position + 1) * weight) < 4
    assert row_counts == quotas


def test_balanced_quotas_cap_dominant_source_and_fully_include_small_sources(spark):
    source_sizes = {"hot": 1000, "mid": 400, "small": 40, "x": 3, "y": 3, "z": 2}
    docs_df = sources(spark, **source_sizes)
    rows = interleave(docs_df, compute_balanced_quotas(docs_df, used=0.6)).collect()
    assert_quotas_met(rows, source_sizes | {"hot": 424})


def test_many_small_sources_are_fully_included_under_skew(spark, many_tasks):
    small_source_sizes = {f"site{n}": 1 + n % 6 for n in range(6000)} | {
        "mid": 999,
        "other": 1,
    }
    docs_df = sources(spark, hot=11_000, **small_source_sizes)
    rows = interleave(docs_df, compute_balanced_quotas(docs_df)).collect()
    assert sum(row.position is None for row in rows if row.source != "hot") == 0
    assert_quotas_met(rows, small_source_sizes | {"hot": 4400})


@pytest.mark.parametrize("block_rows", [1, 4])
def test_partitioned_schedule_matches_sequential_schedule(spark, block_rows):
    quota_groups = [
        QuotaGroup(1, 9),
        QuotaGroup(7, 3),
        QuotaGroup(0),
        QuotaGroup(30, 2),
        QuotaGroup(53),
        QuotaGroup(101),
        QuotaGroup(240, 2),
    ]
    period = Period(quota_groups, block_rows)
    pending = []
    expected = []
    for group_id, (quota, num_sources) in enumerate(quota_groups):
        for row_index in range(quota * num_sources):
            block = row_index // (num_sources * block_rows)
            weight = Fraction(quota, period.rows)
            pending.append(
                (ceil((block + 1) / weight), group_id, row_index, block // weight)
            )
    for offset in range(period.rows):
        next_doc = min(doc for doc in pending if doc[3] <= offset // block_rows)
        pending.remove(next_doc)
        expected.append((*next_doc[1:3], offset))
    assert sorted(period.turns(spark, span_slots=7).collect()) == sorted(expected)


def test_assigns_position_to_every_edge_case_row(spark):
    docs_df = with_conflicting_columns(
        corpus(spark, EDGE_CASE_ROWS), "lane", "key", "row", "slot", "rank"
    )
    rows = interleave(
        docs_df, compute_balanced_quotas(docs_df, 1.0, block_rows=1), block_rows=1
    ).collect()
    assert sort_rows(row[:4] for row in get_mixed_rows(rows)) == sort_rows(
        EDGE_CASE_ROWS
    )
    assert {(row.lane, row.rank) for row in rows} == {("extra", "extra")}
    empty_df = corpus(spark, [])
    assert interleave(empty_df, compute_balanced_quotas(empty_df)).collect() == []


@pytest.mark.parametrize("shares", [{}, {"a": -1, "b": 2}, {"a": 0.5}])
def test_shares_must_be_positive_integers(shares):
    with pytest.raises(ValueError):
        Mixture(shares)


def test_source_mix_query_returns_all_documents_and_respects_weights(
    spark, data_dir, given_texts
):
    result_df = queries.source_mix(spark, data_dir)
    rows = result_df.collect()
    mixed_rows = get_mixed_rows(rows)
    assert len(rows) == len(given_texts) and len(mixed_rows) >= 0.75 * len(rows)
    for (_, weight), count in Counter(
        (row.source, row.weight) for row in mixed_rows
    ).items():
        assert abs(count - weight * len(mixed_rows)) < 4
    assert_no_python_udfs(result_df)
