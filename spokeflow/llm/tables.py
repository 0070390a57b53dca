"""Schemas and readers for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources.tables import read_table, table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
PAGES_SCHEMA = "page_id long, url string, html string"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document texts with their language and source."""
    return read_table(spark, table_path(data_dir, "documents"), DOCUMENTS_SCHEMA)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``quality`` is 1 if good, ``toxic`` 1 if toxic."""
    return read_table(spark, table_path(data_dir, "labels"), LABELS_SCHEMA)


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages."""
    return read_table(spark, table_path(data_dir, "pages"), PAGES_SCHEMA)
