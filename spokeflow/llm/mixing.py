"""Interleave sources at target weights with Pfair scheduling, using only Spark built-in functions.

Each source is shuffled and split into blocks. At weight ``w``, block ``j`` (zero-based) is released
at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the
released block with the earliest deadline. This keeps every source less than one block from its
target after any number of slots, so a training run can stop at any point.

A source's weight is its document quota divided by the sum of all quotas, so the schedule repeats
after that many documents and only one period is computed. A slot holds as many documents as a full
block. When a quota ends in a partial block, the next scheduled block fills the rest of the slot.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.llm.columns import long_array, null_to_empty, quoted
from spokeflow.llm.pfair import QuotaGroup, Period
from spokeflow.llm.repeats import with_distinct_keys
from spokeflow.operators.joins import join_dimension
from spokeflow.operators.parallelism import get_shuffle_partitions
from spokeflow.operators.running import with_running_totals
from spokeflow.sources.folders import materialize, staged

BLOCK_ROWS = 4


@dataclass(frozen=True)
class Mixture:
    """Target weights as integer shares. Unlisted sources are pooled under the ``others`` share."""

    shares: Mapping[str, int]
    others: int = 0

    def __post_init__(self):
        if any(share < 0 or share != int(share) for share in self.lanes) or not any(
            self.lanes
        ):
            raise ValueError(
                "shares must be whole numbers, none negative and not all zero"
            )

    @property
    def lanes(self) -> list[int]:
        """The shares ordered by source name, followed by the ``others`` share."""
        return [*(self.shares[name] for name in sorted(self.shares)), self.others]

    def lane_of(self, source: Column) -> Column:
        names = F.from_json(F.lit(json.dumps(sorted(self.shares))), "array<string>")
        position = F.zeroifnull(F.array_position(names, source))
        return F.pmod(position - 1, F.lit(len(self.lanes))).cast("int")

    def period(self, block_rows: int) -> Period:
        return Period(
            [QuotaGroup(int(share) * block_rows) for share in self.lanes], block_rows
        )

    def seats(self, spark: SparkSession) -> DataFrame:
        """Return every (``lane``, ``member``) pair in the schedule."""
        return spark.range(0, len(self.lanes), 1, 1).selectExpr(
            "int(id) AS lane", "0L AS member"
        )

    def seated(self, df: DataFrame) -> DataFrame:
        """Add the quota group (``lane``) and ``member`` index of each row's source."""
        return df.withColumns(
            {"lane": self.lane_of(F.col("source")), "member": F.expr("0L")}
        )


@dataclass(frozen=True)
class Quotas:
    """Target weights as per-source document quotas, for any number of sources.

    ``sources`` maps each source to its quota group (``lane``) and its index within that group
    (``member``). Unlisted sources have weight 0.
    """

    sources: DataFrame
    lanes: list[QuotaGroup]

    def period(self, block_rows: int) -> Period:
        return Period([*self.lanes, QuotaGroup(0)], block_rows)

    def seats(self, spark: SparkSession) -> DataFrame:
        """Return every (``lane``, ``member``) pair in the schedule."""
        return self.sources.select("lane", "member")

    def seated(self, df: DataFrame) -> DataFrame:
        """Add the quota group (``lane``) and ``member`` index of each row's source."""
        join_keys = {"unnamed": F.isnull("source"), "name": null_to_empty("source")}
        sources = self.sources.withColumns(join_keys).drop("source")
        joined = join_dimension(df.withColumns(join_keys), sources, list(join_keys))
        return joined.drop(*join_keys).fillna({"lane": len(self.lanes), "member": 0})


def compute_balanced_quotas(
    docs: DataFrame, used: float = 0.8, block_rows: int = BLOCK_ROWS
) -> Quotas:
    """Compute the most uniform quotas that cover fraction ``used`` of the corpus without repeats.

    Following the UniMax rule, small sources are used in full and large ones share a common cap: the
    smallest number of full blocks that reaches the target fraction. Each source gets its own quota,
    and documents with a null source count as one source. Only the distinct source sizes are
    collected to the driver; for ``n`` documents there are fewer than ``sqrt(2 n)`` of them.
    """
    with staged(docs.groupBy("source").agg(F.count("*").alias("rows"))) as sizes:
        size_counts = dict(sizes.groupBy("rows").count().collect()) or {1: 1}

        def count_capped_rows(blocks: int) -> int:
            return sum(
                min(size, blocks * block_rows) * n for size, n in size_counts.items()
            )

        target_rows = min(used, 1) * count_capped_rows(max(size_counts))
        cap = block_rows * bisect_left(
            range(max(size_counts)), target_rows, 1, key=count_capped_rows
        )
        sources_per_quota = Counter()
        for size in sorted(size_counts):
            sources_per_quota[min(size, cap)] += size_counts[size]
        group_id = (
            F.array_position(long_array(sources_per_quota), F.least("rows", F.lit(cap)))
            - 1
        )
        assigned = sizes.select(
            "source", group_id.cast("int").alias("lane"), F.lit(1).alias("seats")
        )
        numbered = with_running_totals(assigned, [F.col("source")], ["seats"], ["lane"])
        sources = materialize(
            numbered.selectExpr("source", "lane", "seats_through - 1 AS member")
        )
    return Quotas(sources, [QuotaGroup(*group) for group in sources_per_quota.items()])


def interleave(
    docs: DataFrame,
    mixture: Mixture | Quotas,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Schedule every document, adding or overwriting the following columns.

    - ``weight``: the source's target fraction of the documents
    - ``block``, ``release``, ``deadline`` and ``slot``: the document's block and its timing
    - ``position``: the contiguous, zero-based index in the mix. The mix ends the first time an
      exhausted source is scheduled, since the weights no longer hold beyond that point. Remaining
      documents have a null position, as do those with weight 0, which are never released.

    Deadline ties are broken by source name or, with ``Quotas``, by smaller quota and then by name.
    In a ``Mixture``, a null source falls under ``others``.

    The other columns only seed the order within a source, so they may be null, empty or long.
    Duplicate rows are scheduled separately. Empty input produces empty output.
    """
    new_columns = ["weight", "block", "release", "deadline", "slot", "position"]
    spark = docs.sparkSession
    period = mixture.period(block_rows)
    source_key = ["lane", "member"]
    keyed = docs.drop(*new_columns).select(
        F.xxhash64(F.lit(seed), F.struct("*").cast("string")).alias("key"),
        F.struct("*").alias("row"),
    )
    keyed = with_distinct_keys(keyed)
    # Slice by key range so that a large source is ranked across all tasks in a deterministic order.
    slice_id = F.shiftright(
        "key", 62 - get_shuffle_partitions(docs).bit_length()
    ).alias("slice")
    assigned = mixture.seated(keyed.select("key", "row.source")).select(
        "key", *source_key, slice_id
    )
    with staged(assigned) as keys, staged(period.turns(spark)) as schedule:
        counts = keys.groupBy(*source_key, "slice").agg(F.count("*").alias("rows"))
        slices = materialize(
            with_running_totals(counts, [F.col("slice")], ["rows"], source_key)
        )
        sizes = slices.select(*source_key, "rows").union(
            mixture.seats(spark).select(*source_key, F.lit(0))
        )
        first_missing = sizes.groupBy(*source_key).agg(F.sum("rows").alias("rank"))
        end = (
            _schedule_documents(first_missing, period, schedule)
            .agg(F.min("position"))
            .first()[0]
        )

        slice_rank = F.row_number().over(
            Window.partitionBy(*source_key, "slice").orderBy("key")
        )
        ranked = keys.withColumn("within", slice_rank).join(
            slices, [*source_key, "slice"]
        )
        ranked = ranked.withColumn("rank", F.expr("rows_through - rows + within - 1"))
        position = F.when(F.col("position") < F.lit(end), F.col("position"))
        scheduled = _schedule_documents(ranked, period, schedule).withColumn(
            "position", position
        )
        scheduled = materialize(scheduled.select("key", *new_columns))
    return keyed.join(scheduled, "key").select("row.*", *new_columns)


def mix(
    docs: DataFrame,
    mixture: Mixture | Quotas,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by ``interleave``, in position order, with the input schema."""
    packed = docs.select("source", F.struct("*").alias("whole"))
    scheduled = interleave(packed, mixture, block_rows, seed).select(
        "position", "whole"
    )
    return (
        scheduled.filter("position IS NOT NULL").orderBy("position").select("whole.*")
    )


def with_stored_position(docs: DataFrame) -> DataFrame:
    """Add or overwrite ``position``, a zero-based index ordered by file path and row index.

    A scan does not preserve file order, so this recovers the order in which a mix was written.
    """
    try:
        docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = materialize(docs)
    row = F.struct(*quoted(docs.drop("position").columns)).alias("row")
    indexed = docs.select(row, docs.metadataColumn("_metadata").alias("at"))
    indexed = indexed.select("row", "at.file_path", "at.row_index")
    with staged(
        indexed.groupBy("file_path").agg(F.expr("max(row_index) + 1 AS rows"))
    ) as files:
        file_offsets = materialize(
            with_running_totals(files, [F.col("file_path")], ["rows"])
        )
    joined = join_dimension(indexed, file_offsets, ["file_path"])
    return joined.selectExpr("row.*", "rows_through - rows + row_index AS position")


def _schedule_documents(
    ranked: DataFrame, period: Period, schedule: DataFrame
) -> DataFrame:
    """Map each document's ``rank`` within its source onto the repeating one-period schedule."""
    size = period.block_rows
    group_id = F.col("lane")
    quota = F.col("quota")
    df = ranked.withColumns(
        {
            "quota": F.nullif(period.quotas[group_id], F.lit(0)),
            "members": period.members[group_id],
        }
    )
    df = df.selectExpr("*", "rank div quota AS lap", f"rank % quota div {size} AS step")
    # Group members supply blocks round-robin. Zero-weight rows fall back to rank to avoid skew.
    block_start = (
        f"step * {size} * members + member * least({size}, quota - step * {size})"
    )
    df = df.withColumn(
        "turn", F.expr(f"coalesce({block_start} + rank % quota % {size}, rank)")
    )
    period_start = F.col("lap") * period.slots
    return df.join(schedule, ["lane", "turn"], "left").withColumns(
        {
            "weight": F.zeroifnull(quota) / period.rows,
            "block": F.expr(f"lap * ((quota + {size - 1}) div {size}) + step"),
            "release": period_start + period.release(F.col("step"), quota),
            "deadline": period_start + period.deadline(F.col("step"), quota),
            "slot": period_start + F.expr(f"offset div {size}"),
            "position": F.expr(f"lap * {period.rows} + offset"),
        }
    )
