"""Utilities for reading streaming sources and starting and stopping streaming queries."""

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spokeflow.sources.folders import Folder, require_locations

# Approximate input size limit per micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 1024**3

# A Parquet input directory or any streaming DataFrame, such as one from a message broker.
Source = str | DataFrame


def read_stream(spark: SparkSession, source: Source, schema: str) -> DataFrame:
    """Read a source as a stream with the given schema. Files are read oldest first."""
    if isinstance(source, DataFrame):
        return source.to(StructType.fromDDL(schema))
    require_locations(source=source)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    if Folder(spark, source).is_file():
        # File streams require a directory or glob, so convert the file path to a glob.
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


def configure_writer(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Set the checkpoint location and the trigger interval ``every``, such as ``1 minute``.

    Without an interval, the query processes all available input and then stops.
    """
    require_locations(checkpoint=checkpoint)
    writer = writer.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, load_id)`` for every micro-batch.

    Load IDs are unique across streams and stay the same when a batch is replayed.
    """
    writer = configure_writer(
        stream_df.writeStream.outputMode(output_mode), checkpoint, every
    )
    stream_id = _get_stream_id(Folder(stream_df.sparkSession, checkpoint))
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"{stream_id}-{batch_id}")
    ).start()


def finish(
    query: StreamingQuery, stop_when: Callable[[], bool] = lambda: False
) -> None:
    """Wait for the query to end, or stop it after the current batch once ``stop_when`` is true."""
    try:
        while not query.awaitTermination(1):
            if stop_when():
                _stop_between_batches(query)
                break
    finally:
        query.stop()


def run_then_drain(
    start_query: Callable[..., StreamingQuery],
    every: str | None,
    drain_when: Callable[[], bool],
) -> None:
    """Run a query until ``drain_when`` is true, then process the remaining backlog and stop.

    Waiting for the stream to go idle instead would block forever while producers keep writing.
    """
    if every:
        finish(start_query(every=every), stop_when=drain_when)
    finish(start_query(every=None))


def _stop_between_batches(query: StreamingQuery) -> None:
    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return None if progress is None else progress.batchId

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        time.sleep(0.02)
    query.stop()


def _get_stream_id(checkpoint: Folder) -> str:
    """Get or create the checkpoint's stream ID, needed as batch IDs reset with a new checkpoint."""
    stream_id_dir = checkpoint / "stream_name"
    if not stream_id_dir.children():
        (stream_id_dir / uuid.uuid4().hex).make()
    return stream_id_dir.children()[0].name
