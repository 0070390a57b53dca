"""Queries over incoming files and file exports of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow import schemas
from spokeflow.jobs import files as jobs
from spokeflow.jobs.features import features_from_json_lines
from spokeflow.operators import documents
from spokeflow.plans.defaults import NOTES_CUT_OFF
from spokeflow.sources.folders import new_workspace_path
from spokeflow.sources.formats import read_json
from spokeflow.sources.objects import write_objects, read_listed_texts
from spokeflow.sources.tables import load_table, read_table, table_path
from spokeflow.streaming.ingest import CSV_RECORDS, load_csv_deliveries
from spokeflow.streaming.replay import split_in_half
from spokeflow.streaming.runner import finish


def csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event table to CSV and profile the export as read without a schema."""
    export_path = new_workspace_path(spark, "csv-export")
    jobs.export_events_csv(spark, table_path(data_dir, "raw_events"), export_path)
    return jobs.profile_csv_export(spark, export_path)


def dump_sorted_key_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the event table as plain text and return the lines."""
    events_path = table_path(data_dir, "raw_events")
    return jobs.dump_event_lines(spark, events_path, new_workspace_path(spark, "dump"))


def json_lines_feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on JSON Lines events and read the window counts from its JSON output."""
    output_path = new_workspace_path(spark, "json-features")
    features_from_json_lines(
        spark, _materialize_objects(_load_objects(spark, data_dir, "raw")), output_path
    )
    return read_json(spark, output_path, schemas.FEATURE_ROWS)


def stream_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files in two batches, restarting between them, and return the valid records."""
    workspace = new_workspace_path(spark, "csv-deliveries")
    input_path = f"{workspace}/inbox"
    records_path = f"{workspace}/records"
    for batch in split_in_half(_load_objects(spark, data_dir, "handoff"), "created_at"):
        write_objects(batch, input_path)
        finish(
            load_csv_deliveries(
                spark,
                input_path,
                records_path,
                f"{workspace}/quarantine",
                f"{workspace}/state",
            )
        )
    return read_table(spark, records_path, CSV_RECORDS).drop("delivery_date")


def delivery_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns and row count of each incoming CSV file."""
    return documents.csv_shapes(_load_objects(spark, data_dir, "handoff"))


def read_updated_texts(
    spark: SparkSession, data_dir: str, cut_off: datetime = NOTES_CUT_OFF
) -> DataFrame:
    """Read the full text of notes updated after ``cut_off``, which must be timezone-aware."""
    notes = _load_objects(spark, data_dir, "notes")
    updated_notes = read_listed_texts(
        notes, _materialize_objects(notes), changed_after=cut_off
    )
    return updated_notes.select("object_name", "created_at", "updated_at", "content")


def scan_model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a folder of JSON model metadata documents into a typed table."""
    listing = _load_objects(spark, data_dir, "models")
    return documents.parse_model_metadata(
        read_listed_texts(listing, _materialize_objects(listing))
    )


def explode_roster_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored roster responses into one formatted row per person."""
    return documents.parse_roster(_load_objects(spark, data_dir, "rosters"))


def extract_fact_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``fact`` field from each stored fact response."""
    return documents.extract_text_field(_load_objects(spark, data_dir, "facts"), "fact")


def filter_active_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of the status lines that are marked active."""
    source_path = _materialize_objects(_load_objects(spark, data_dir, "status"))
    return jobs.filter_status_lines(
        spark, source_path, new_workspace_path(spark, "active-lines")
    )


def _load_objects(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return load_table(spark, data_dir, "bucket_objects").filter(
        F.col("folder") == folder
    )


def _materialize_objects(objects: DataFrame) -> str:
    root = new_workspace_path(objects.sparkSession, "objects")
    write_objects(objects, root)
    return root
