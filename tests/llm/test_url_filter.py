"""Tests that the Bloom filter cascade matches a brute-force search over all URL rules."""

import random

from pyspark.sql import functions as F

from spokeflow.llm import queries, queries_sql
from spokeflow.llm.url_filter import Cascade, apply_url_rules, create_rules_df
from spokeflow.sources.tables import create_single_partition_df
from tests.comparison import physical_plan
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    assert_no_python_udfs,
    sort_rows,
    with_conflicting_columns,
)

RULES_SCHEMA = "verdict string, host string, path string"


def pages(spark, urls):
    return create_single_partition_df(
        spark, [{"url": url} for url in urls], "page_id long, url string"
    )


def test_matches_hosts_and_paths_including_edge_case_urls(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?u=/en/", "example.com", "", None, "allow"),
        (
            "HTTP://A.Example.COM/en/x#y",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "HTTP://A.Example.COM/en/x#y",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        (
            "://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("x://É.net/fr/\n?to=y://a.com/", "É.net", "/fr/\n", "net/fr/", "block"),
        ("x://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        (f"x://{'a.' * 9999}net/es/", f"{'a.' * 9999}net", "/es/", "net/es/", "block"),
    ]
    input_df = with_conflicting_columns(
        pages(spark, [row[0] for row in expected]), "host", "page", "fitting"
    )
    verdicts_df = apply_url_rules(input_df, create_rules_df(spark, queries.URL_RULES))
    assert {"page", "fitting", "a.b c"} < set(verdicts_df.columns)
    result = verdicts_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sort_rows(result) == sort_rows(expected)


def test_multilevel_cascade_is_exact_and_compact(spark):
    keys = spark.range(60_000).selectExpr("id AS key", "id % 30 = 0 AS listed")
    cascade = Cascade.of(keys.filter("listed"), keys.filter("NOT listed"))
    assert len(cascade.levels) > 3
    assert 64 * sum(len(bloom.words) for bloom in cascade.levels) < 16 * 2000
    assert keys.filter(cascade.contains(F.col("key")) != F.col("listed")).isEmpty()


def test_resolves_rule_precedence_and_ties_across_multiple_passes(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host_labels = rng.choices("abc", k=rng.randint(1, 3))
        path_chars = rng.choices("xy", k=3)
        return ".".join(host_labels), "/" + "".join(path_chars)[: rng.randint(0, 3)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(90)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(300)]
    records = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    rules_df = create_single_partition_df(
        spark, [*records, {"verdict": "block"}, {"host": "a"}], RULES_SCHEMA
    )
    for row in apply_url_rules(
        pages(spark, urls), rules_df, "block", keys_per_cascade=40
    ).collect():
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for verdict, host, path in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "block", None)
        )[2:]


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        apply_url_rules(
            pages(spark, []), create_rules_df(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    unmatched_df = apply_url_rules(
        pages(spark, ["x://a.com/"]),
        create_single_partition_df(spark, [], RULES_SCHEMA),
    )
    assert unmatched_df.select("rule", "verdict").collect() == [(None, "allow")]


def test_query_matches_sql_without_join_or_shuffle(spark, data_dir):
    result = queries.url_filter(spark, data_dir)
    assert_matches_corpus_sql(result, queries_sql.URL_FILTER_SQL, data_dir)
    assert_no_python_udfs(result)
    assert "Join" not in physical_plan(result) and "Exchange" not in physical_plan(
        result
    )
