"""Write the text objects in a bucket listing to files by object name, and read them back."""

import os
import posixpath
import uuid
from datetime import datetime, timedelta
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.text import strip_carriage_return
from spokeflow.functions.times import as_utc
from spokeflow.operators.parallelism import repartition_small_scan
from spokeflow.sources.folders import Folder

# Percent-encodings for patterns with special meaning to Spark or the file system: a leading
# dot or underscore hides a file, ".." allows path traversal, empty segments are collapsed, and a
# compression suffix makes Spark decompress the file.
_ESCAPES = {
    r"(?<![^/])\.|\.(?=(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)\z)": "%2E",
    r"(?<![^/])_": "%5F",
    r"(?<![^/])/|/\z": "%2F",
    r"\*": "%2A",
}


def write_objects(objects_df: DataFrame, root: str) -> None:
    """Write each object to ``<root>/<object_name>`` from the executors.

    Files are moved into place once complete, so a running stream never reads a partial file. On
    local file systems, the modification time is set to ``updated_at``.
    """
    folder = Folder(objects_df.sparkSession, root)
    folder.make()
    # Hadoop and Arrow use different URI schemes for S3.
    uri = quote(folder.uri(), safe=":/@").replace("s3a://", "s3://", 1)

    def write_files(batches):
        fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for file in batch.to_pylist():
                path = f"{base_path}/{file['path']}"
                temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
                fs.create_dir(posixpath.dirname(path))
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(file["content"])
                if fs.type_name == "local":
                    os.utime(temp_path, ns=(file["micros"] * 1000,) * 2)
                fs.move(temp_path, path)
        return iter(())

    files_df = repartition_small_scan(objects_df).select(
        _relative_path(F.col("object_name")).alias("path"),
        F.col("content").cast("binary"),
        F.unix_micros("updated_at").alias("micros"),
    )
    files_df.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()


def object_name(spark: SparkSession, root: str) -> Column:
    """Derive each row's object name from its source file path, relative to ``root``."""
    root_depth = len(
        [segment for segment in Folder(spark, root).uri().split("/") if segment]
    )
    encoded_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]+/+){{{root_depth}}}", ""
    )
    relative_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    decoded_name = F.try_url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded_name, relative_path).alias("object_name")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Return ``object_name`` and ``line`` for every line under ``root``, split on LF or CRLF."""
    lines_df = spark.read.schema("value string").text(
        root, lineSep="\n", recursiveFileLookup=True
    )
    return lines_df.select(
        object_name(spark, root), strip_carriage_return(F.col("value")).alias("line")
    )


def read_texts(
    spark: SparkSession, root: str, changed_after: datetime | None = None
) -> DataFrame:
    """Return the ``object_name`` and full ``content`` of each file under ``root``.

    Spark skips empty files. Files modified before ``changed_after`` are not opened, with a
    one-second tolerance because some file systems store modification times in whole seconds.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if changed_after is not None:
        cutoff = as_utc(changed_after) - timedelta(seconds=1)
        reader = reader.options(
            modifiedAfter=f"{cutoff:%Y-%m-%dT%H:%M:%S}", timeZone="UTC"
        )
    return reader.load(root).select(
        object_name(spark, root), F.col("content").cast("string")
    )


def read_listed_texts(
    listing_df: DataFrame, root: str, changed_after: datetime | None = None
) -> DataFrame:
    """Join the object listing with each file's ``content``, including empty files.

    If ``changed_after`` is set, keep only objects whose ``updated_at`` is strictly later. The read
    fails if the file for a non-empty listed object is missing.
    """
    if changed_after is not None:
        if changed_after.tzinfo is None:
            raise ValueError("the cut-off needs a time zone")
        listing_df = listing_df.filter(F.col("updated_at") > F.lit(changed_after))
    texts_df = read_texts(listing_df.sparkSession, root, changed_after)
    expected_df = listing_df.withColumn("is_empty", F.col("content") == "").drop(
        "content"
    )
    missing_file_error = F.raise_error(
        F.concat(F.lit("a listed file is missing: "), "object_name")
    )
    content = F.coalesce("content", F.when(F.col("is_empty"), ""), missing_file_error)
    joined_df = expected_df.join(texts_df, "object_name", "left")
    return joined_df.withColumn("content", content).drop("is_empty")


def _relative_path(name: Column) -> Column:
    """Percent-encode an object name as needed to form a valid, non-hidden relative path."""
    path = F.url_encode(name)
    for escape, replacement in {"+": "%20", "%2F": "/", "%3D": "="}.items():
        path = F.replace(path, F.lit(escape), F.lit(replacement))
    for pattern, escape in _ESCAPES.items():
        path = F.regexp_replace(path, pattern, escape)
    return path
