"""Jobs that export data as CSV and plain text."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow import schemas
from spokeflow.operators import documents
from spokeflow.sources.folders import Folder
from spokeflow.sources.formats import read_csv, write_csv
from spokeflow.sources.objects import read_lines
from spokeflow.sources.tables import read_table

# The marker that tells consumers an export is complete.
EXPORT_COMPLETE_MARKER = "_COMPLETE"


def export_events_csv(spark: SparkSession, event_table: str, export: str) -> None:
    """Export the event table as CSV with a header, and mark the export complete."""
    write_csv(read_table(spark, event_table, schemas.RAW_EVENTS), export)
    (Folder(spark, export) / EXPORT_COMPLETE_MARKER).make()


def profile_csv_export(spark: SparkSession, export: str) -> DataFrame:
    """Profile the columns, types and counts of a completed export using only its files."""
    if not (Folder(spark, export) / EXPORT_COMPLETE_MARKER).exists():
        raise FileNotFoundError(f"the export at {export} is not complete")
    return documents.profile_columns(read_csv(spark, export))


def filter_status_lines(
    spark: SparkSession, source: str, output: str, state: str = "active"
) -> DataFrame:
    """Write the lines whose second field is ``state`` as text files, and return their fields."""
    matching_lines = documents.filter_lines_by_state(read_lines(spark, source), state)
    matching_lines.select("line").write.text(output)
    return matching_lines.select("object_name", "fields")


def dump_event_lines(spark: SparkSession, event_table: str, output: str) -> DataFrame:
    """Write every event as a plain comma-separated line, and return the lines."""
    lines = documents.sorted_key_lines(
        read_table(spark, event_table, schemas.RAW_EVENTS)
    )
    lines.write.text(output)
    return lines
