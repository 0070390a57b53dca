"""Crash-safe, retryable writes to a partitioned Parquet table.

The table remains plain Parquet and is readable by any engine that lists partition directories
recursively, as Spark does. Assumes a single writer.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.operators.parallelism import (
    rebalance_for_write,
    repartition_by_row_count,
)
from spokeflow.sources.folders import Folder, ScratchFolder, require_locations

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ROWS_PER_FILE = 2_000_000

Partition = str | None


class PartitionedTable:
    """A Parquet table with an explicit schema, partitioned by one date or numeric column.

    Partitions are identified by their value as a string, or ``None`` for null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        cluster_by: Sequence[str] = (),
    ):
        require_locations(table=path)
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self.cluster_by = list(cluster_by)
        # Readers would miss new partitions if the root has data files or a file sink metadata log.
        if any(
            c.name.endswith((".parquet", "_spark_metadata"))
            for c in self.folder.children()
        ):
            raise ValueError(
                f"{path} is not a folder of plain partitions; load it into one first"
            )

    def create_if_absent(self) -> None:
        """Create the table directory if needed, so that a new table reads as empty."""
        self.folder.make()

    def read(self) -> DataFrame:
        """Read the full table. Filters on the partition column benefit from partition pruning."""
        return self._scan([self.folder.path])

    def partitions(self) -> list[Partition]:
        """Return the existing partitions using a single directory listing."""
        return self._partitions_under(self.folder)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        return df.agg(self._partition_names()).first()[0]

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        requested = set(partitions)
        existing = [
            partition for partition in self.partitions() if partition in requested
        ]
        return self._scan(
            [self._inside(self.folder, partition).path for partition in existing]
        )

    def read_around(self, df: DataFrame, column: str) -> DataFrame:
        """Read existing rows within the partitions and ``column`` range covered by ``df``.

        ``column`` must be an integer or timestamp. The range filter is pushed down to skip files.
        """
        long_value = F.col(column).cast("long")
        partitions, low, high = df.agg(
            self._partition_names(),
            F.min(long_value),
            # Add 1 because casting a timestamp to long truncates fractional seconds.
            F.max(F.coalesce(F.try_add(long_value, F.lit(1)), long_value)),
        ).first()
        bounds = [
            F.lit(bound).cast(self.schema[column].dataType) for bound in (low, high)
        ]
        return self.read_partitions(partitions).filter(F.col(column).between(*bounds))

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if needed. Missing columns are written as null."""
        self.recover()
        self._writer(df).mode("append").parquet(self.folder.path)

    def append_once(self, df: DataFrame, load_id: str) -> list[Partition]:
        """Append rows idempotently by ``load_id`` and return the load's partitions.

        The load is staged first, then each partition is committed with a single directory move,
        regardless of file count. A retry moves only the remaining partitions, so a replayed
        micro-batch writes no duplicates. A small commit record is retained and survives compaction.
        """
        self.recover()
        attempts_dir = self._attempts(load_id)
        staging = next(
            (
                attempt
                for attempt in attempts_dir.children()
                if _success_marker(attempt).exists()
            ),
            None,
        )
        if staging is None:
            staging = ScratchFolder(attempts_dir, "load")
            self._writer(df).parquet(staging.path)
            (staging / "_PARTITIONS").write_text(
                json.dumps(self._partitions_under(staging))
            )
            _success_marker(staging).make()
        for partition in self._partitions_under(staging):
            target = self._inside(self.folder, partition)
            target = target / staging.name if target.exists() else target
            self._inside(staging, partition).move_to(target)
        return json.loads((staging / "_PARTITIONS").read_text())

    def has_begun(self, load_id: str) -> bool:
        """Return whether ``append_once`` has been attempted for this load."""
        return self._attempts(load_id).exists()

    def added_loads(self, partition: Partition) -> int:
        """Count the loads appended to a partition since it was created or last rewritten."""
        children = self._inside(self.folder, partition).children()
        return sum(child.name.startswith("load-") for child in children)

    def file_counts(self, partitions: Iterable[Partition]) -> DataFrame:
        """Return the number of ``files`` and ``rows`` in each of the given partitions."""
        df = self.read_partitions(partitions).withColumn("file", F.input_file_name())
        counts = F.count_distinct("file").alias("files"), F.count("*").alias("rows")
        return df.groupBy(self.partition_by).agg(*counts)

    def overwrite_partitions(self, df: DataFrame, packed: bool = False) -> None:
        """Dynamically overwrite the partitions in ``df``, which must not read from this table.

        If ``packed`` is set, rows are counted first to minimize the number of output files.
        """
        writer = self._writer(df, packed).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.folder.path)

    def rewrite(
        self,
        partitions: Iterable[Partition],
        transform: Callable[[DataFrame], DataFrame],
        emptied: Iterable[Partition] = (),
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows.

        Spark replaces partitions one at a time, so the overwrite is not atomic. The output is
        therefore fully staged first, which lets ``recover`` complete the swap after a crash.
        ``transform`` may move rows only among ``partitions``; ``emptied`` lists the partitions
        that become empty.
        """
        self.recover()
        existing_df = self.read_partitions(partitions)
        self._require_declared_columns(existing_df)
        staging = ScratchFolder(self.folder / "_staging", "rewrite")
        try:
            self._conformed(transform(existing_df)).write.parquet(
                (staging / "rows").path
            )
            for partition in emptied:
                self._inside(staging / "emptied", partition).make()
        except Exception:
            staging.remove()
            raise
        _success_marker(staging).make()
        self._swap_in(staging)
        staging.remove()

    def recover(self) -> None:
        """Complete any fully staged rewrite that was interrupted during the partition swap."""
        for staging in (self.folder / "_staging").children():
            if _success_marker(staging).exists():
                self._swap_in(staging)

    def _require_declared_columns(self, existing_df: DataFrame) -> None:
        """Raise if a rewrite would drop columns that are not in the schema. Checks one file only."""
        for (file,) in existing_df.select(F.input_file_name()).take(1):
            file_columns = self.spark.read.parquet(unquote(file)).columns
            if undeclared := sorted(set(file_columns) - set(self.schema.names)):
                raise ValueError(
                    f"rewriting {self.folder.path} would drop {undeclared}"
                )

    def _swap_in(self, staging: Folder) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet((staging / "rows").path)
        self.overwrite_partitions(staged_df, packed=True)
        for partition in self._partitions_under(staging / "emptied"):
            empty_df = staged_df.drop(self.partition_by).limit(0)
            empty_df.write.mode("overwrite").parquet(
                self._inside(self.folder, partition).path
            )
        _success_marker(staging).move_to(staging / "_DONE")

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing ones with null."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({field.name if field.name in input_columns else 'NULL'} "
                f"AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            )
        )

    def _writer(self, df: DataFrame, packed: bool = False) -> DataFrameWriter:
        """Build a writer that avoids small files but still splits large partitions across tasks."""
        df = self._conformed(df)
        if self.cluster_by:
            sort_columns = [self.partition_by, *self.cluster_by]
            # Use the source partition ID as a tie-breaker so identical rows can span tasks.
            df = df.withColumn("_origin", F.spark_partition_id())
            df = self._in_ranges(df, *sort_columns, "_origin")
            df = df.drop("_origin").sortWithinPartitions(*sort_columns)
        elif packed:
            df = repartition_by_row_count(df, self.partition_by, ROWS_PER_FILE)
        else:
            df = rebalance_for_write(df, [self.partition_by])
        return df.write.partitionBy(self.partition_by)

    def _in_ranges(self, df: DataFrame, *columns: str) -> DataFrame:
        return df.repartitionByRange(*columns)

    def _partition_names(self) -> Column:
        """Build an aggregate of distinct partition values, using a struct to preserve null."""
        values = F.collect_set(F.struct(self.partition_by))[self.partition_by]
        return values.cast("array<string>")

    def _attempts(self, load_id: str) -> Folder:
        return self.folder / "_loads" / quote(load_id, safe="")

    def _inside(self, parent: Folder, partition: Partition) -> Folder:
        return (
            parent
            / f"{self.partition_by}={NULL_PARTITION if partition is None else partition}"
        )

    def _partitions_under(self, parent: Folder) -> list[Partition]:
        prefix = f"{self.partition_by}="
        names = [child.name for child in parent.children()]
        values = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return [None if value == NULL_PARTITION else value for value in values]


def get_partition_column(spark: SparkSession, path: str) -> str | None:
    """Return a table's partition column, or ``None`` if it has no partitions yet."""
    require_locations(table=path)
    names = (child.name for child in Folder(spark, path).children())
    return next((name.partition("=")[0] for name in names if "=" in name), None)


def _success_marker(folder: Folder) -> Folder:
    """Return the location of the marker indicating that ``folder`` was fully written."""
    return folder / "_READY"
