"""Synthetic corpora and assertion helpers for the corpus tests."""

import random
import re

import duckdb

from spokeflow.llm.tables import DOCUMENTS_SCHEMA
from spokeflow.sources.tables import create_single_partition_df, table_path
from tests.comparison import physical_plan


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocabulary=5000):
    """Generate a text of ``num_words`` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Return the text after ``num_edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(spark, rows, num_partitions=3):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        dict(zip(("doc_id", "text", "lang", "source"), row), n_chars=len(row[1] or ""))
        for row in rows
    ]
    return create_single_partition_df(spark, records, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def with_conflicting_columns(docs_df, *column_names):
    """Add placeholder columns with the given names, plus one whose name requires quoting."""
    extra_columns = [f"'extra' AS `{name}`" for name in (*column_names, "a.b c")]
    return docs_df.selectExpr("*", *extra_columns)


def sort_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", None, None),
    (9003, " \t\r\n\x0b\x0c ", "en", None),
    (9004, "one", None, "web"),
    (9005, "Él dijo\x85 \x00 \U0001f6b2 ÉL \x1c fin\n", "es", ""),
    (9006, generate_text(9006, 60), "en", "web"),
    (9006, generate_text(9006, 60), "en", "web"),
    (9007, generate_text(90071, 30), "en", "web"),
    (9007, generate_text(90072, 30), "de", "books"),
    (None, generate_text(9008, 70), "en", "web"),
    (None, None, None, None),
    (-(2**63), "y" * 100_000, "en", "web"),
    (2**63 - 2, generate_text(9009, 60_000), "en", "web"),
]


def assert_no_python_udfs(result_df):
    """Assert that the DataFrame's physical plan runs no Python code on the executors."""
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(result_df))


def assert_matches_corpus_sql(result_df, sql, data_dir):
    """Assert that the rows match a DuckDB query over the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
        )
    assert sort_rows(result_df.collect()) == sort_rows(connection.sql(sql).fetchall())


def generate_low_quality_text(seed, variant):
    """Generate text with one of four quality defects, selected by ``variant``."""
    words = generate_text(seed, 60 + seed % 200).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words[:30] * 4),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(20)),
    ][variant % 4]
