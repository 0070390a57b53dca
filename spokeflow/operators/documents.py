"""Parse raw text into DataFrames: JSON responses, model metadata, CSV files and delimited lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from spokeflow.functions.numbers import is_decimal, parse_integer
from spokeflow.functions.strict_json import FlatJsonObject
from spokeflow.functions.text import csv_header, csv_record_count
from spokeflow.functions.times import parse_date, parse_zoned_time, utc_text

# Output line for each person in a roster. Placeholders: name, craft, greeting.
ROSTER_LINE_TEMPLATE = "%s is currently in space flying on the %s! %s"
GREETING = "Hello! :)"

# Column types from narrowest to widest.
CSV_TYPES = ["empty", "integer", "float", "other"]


def parse_roster(responses: DataFrame, greeting: str = GREETING) -> DataFrame:
    """Parse ``{number, people: [{craft, name}]}`` responses into one row per person.

    Malformed responses are dropped. Elements missing a name or craft are skipped but still count
    toward ``position``. For duplicate JSON keys, the last value is used.
    """
    document = FlatJsonObject(F.col("content"), F.col("parsed"))
    parsed = FlatJsonObject.parse(F.col("content"), ["people"])
    valid_responses = responses.withColumn("parsed", parsed).filter(document.is_valid())
    people = F.posexplode(document.objects("people", ["name", "craft"])).alias(
        "position", "person"
    )
    roster = (
        valid_responses.withColumn("number", document.exact_integer("number"))
        .select("object_name", "number", people)
        .select("object_name", "position", "person.name", "person.craft", "number")
        .dropna(subset=["name", "craft"])
    )
    return roster.withColumn(
        "line", F.format_string(ROSTER_LINE_TEMPLATE, "name", "craft", F.lit(greeting))
    )


def extract_text_field(responses: DataFrame, field_name: str) -> DataFrame:
    """Extract a top-level string field, or null if it is missing or the response is malformed."""
    parsed = responses.withColumn(
        "parsed", FlatJsonObject.parse(F.col("content"), [field_name])
    )
    document = FlatJsonObject(parsed.content, parsed.parsed)
    value = F.when(document.is_valid(), document.string(field_name))
    return parsed.select("object_name", value.alias(field_name))


def parse_model_metadata(documents: DataFrame) -> DataFrame:
    """Parse model metadata into typed columns. A malformed field does not affect the others."""
    document = FlatJsonObject(F.col("content"), F.col("parsed"))
    fields = {
        "env": document.string("env"),
        "description": document.string("description"),
        "trained_at": parse_zoned_time(document.text("trained_at")),
        "validation_date": parse_date(document.text("validation_date")),
    }
    parsed = documents.withColumn(
        "parsed", FlatJsonObject.parse(F.col("content"), list(fields))
    )
    return parsed.withColumn("readable", document.is_valid()).select(
        "object_name",
        "readable",
        *(
            F.when(F.col("readable"), value).alias(name)
            for name, value in fields.items()
        ),
    )


def csv_shapes(files: DataFrame) -> DataFrame:
    """Return the column names, column count and row count of each file's CSV ``content``."""
    record_count = csv_record_count(F.col("content"))
    return files.withColumn("column_names", csv_header(F.col("content"))).select(
        "object_name",
        "column_names",
        F.array_size("column_names").alias("column_count"),
        F.greatest(record_count - 1, F.lit(0)).cast("long").alias("row_count"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column with its non-empty count and narrowest inferred type.

    All columns are profiled in one pass.
    """
    profiles = []
    for position, name in enumerate(df.columns, start=1):
        value = F.col("`" + name.replace("`", "``") + "`")
        type_index = (
            F.when(~is_decimal(value), 3)
            .when(parse_integer(value).isNull(), 2)
            .otherwise(1)
        )
        max_type_index = F.zeroifnull(F.max(F.when(value != "", type_index)))
        profiles.append(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(value != "").alias("filled_rows"),
                F.get(F.lit(CSV_TYPES), max_type_index).alias("inferred_type"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def filter_lines_by_state(lines: DataFrame, state: str) -> DataFrame:
    """Split lines on commas into ``fields`` and keep those whose second field is ``state``."""
    split_lines = lines.withColumn("fields", F.split("line", ","))
    return split_lines.filter(F.get("fields", 1) == state)


def sorted_key_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as a comma-separated ``line``, with values ordered by column name.

    Values are not quoted, and nulls are written as ``None``.
    """
    fields = sorted(df.schema, key=lambda field: field.name)
    return df.select(F.concat_ws(",", *map(_format_field, fields)).alias("line"))


def _format_field(field: StructField) -> Column:
    value = F.col(field.name)
    text = (
        utc_text(value)
        if isinstance(field.dataType, TimestampType)
        else value.cast("string")
    )
    return F.coalesce(text, F.lit("None"))
