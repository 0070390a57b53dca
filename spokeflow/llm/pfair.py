"""Compute one period of an earliest-deadline-first (EDF) schedule in parallel.

The period is split into spans of slots. The schedule never idles, so the backlog at any slot (the
number of released but unscheduled documents) depends only on the weights. The pending documents
are those with the latest deadlines that fit within every backlog since their release. This gives
the exact state at the start of each span, so one task can simulate the span independently.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.columns import explode_range
from spokeflow.llm.columns import let, long_array
from spokeflow.operators.parallelism import get_shuffle_partitions

SPAN_SLOTS = 256


class QuotaGroup(NamedTuple):
    """Sources with the same per-period document ``quota``, and thus equal releases and deadlines."""

    quota: int
    members: int = 1


class Period:
    """One cycle of the schedule, in which every source contributes its quota exactly once."""

    def __init__(self, groups: Sequence[QuotaGroup], block_rows: int):
        self.lanes, self.block_rows = groups, block_rows
        self.rows = sum(group.quota * group.members for group in groups)
        self.slots = -(-self.rows // block_rows)
        self.quotas, self.members = map(long_array, zip(*groups))

    def release(self, block: Column, quota: Column) -> Column:
        """Return the earliest slot in which a source's block can be scheduled."""
        return _div(self._widened(block) * self.rows, quota)

    def deadline(self, block: Column, quota: Column) -> Column:
        """Return the slot before which a source's block must be scheduled."""
        return _div(self._widened(block + 1) * self.rows + quota - 1, quota)

    def turns(self, spark: SparkSession, span_slots: int = SPAN_SLOTS) -> DataFrame:
        """Map each group (``lane``) and document (``turn``) to its row ``offset`` in the period."""
        span = max(span_slots, len(self.lanes))
        num_partitions = min(
            get_shuffle_partitions(spark.range(0)), -(-self.slots // span)
        )
        starts = spark.range(0, self.slots, span, num_partitions).toDF("start")
        spans = (
            self._newest_blocks(starts, span)
            .repartition(num_partitions, "start")
            .groupBy("start")
        )
        spans = spans.agg(
            F.sort_array(F.collect_list("newest"), asc=False).alias("newest")
        )
        runs = self._play(self._progress(F.col("newest")), F.col("start"), span)
        exploded = spans.select(F.inline(runs)).withColumn(
            "step", explode_range(F.col("rows"))
        )
        return exploded.selectExpr(
            "lane", "turn + step AS turn", "offset + step AS offset"
        )

    def _newest_blocks(self, starts: DataFrame, span: int) -> DataFrame:
        """Find each group's last release before each span and the minimum backlog since (``room``)."""

        def build_group(quota: Column, index: Column) -> Column:
            return _named_struct(number=index, quota=quota, members=self.members[index])

        groups = F.filter(
            F.transform(self.quotas, build_group), lambda group: group["quota"] > 0
        )

        def get_backlog(slot: Column) -> Column:
            def add_released_rows(acc: Column, group: Column) -> Column:
                return acc + self._rows_in(group, self._blocks_before(group, slot))

            return F.aggregate("lanes", -slot * self.block_rows, add_released_rows)

        start = F.col("start")
        group = F.col("lane")
        block = F.col("block")
        slots = F.sequence(start - span + 1, start)
        backlogs = F.transform(
            slots, lambda slot: F.when(slot > 0, get_backlog(slot)).otherwise(0)
        )
        df = starts.withColumn("lanes", groups).withColumn("backlogs", backlogs)
        df = df.select("start", "backlogs", F.explode_outer("lanes").alias("lane"))
        df = df.withColumn("block", self._blocks_before(group, start) - 1)
        release = self.release(block, group["quota"])
        since_release = F.slice(
            "backlogs", F.greatest(release - start, F.lit(-span)).cast("int"), span
        )
        df = df.select(
            "start", "lane", "block", F.array_min(since_release).alias("room")
        )
        latest_block = _named_struct(
            deadline=self.deadline(block, group["quota"]),
            lane=group,
            block=block,
            release=release,
            room=F.min("room").over(
                Window.partitionBy("lane.number", "block").orderBy("start")
            ),
        )
        return df.select("start", latest_block.alias("newest"))

    def _progress(self, blocks: Column) -> Column:
        """Derive each group's initial request by allocating the backlog, latest deadline first."""

        def allocate_backlog(state: Column, block: Column) -> Column:
            def get_limit(other: Column, capacity: Column) -> Column:
                return F.when(other["release"] >= block["release"], capacity)

            def update_state(pending: Column) -> Column:
                def deduct(other: Column, capacity: Column) -> Column:
                    return F.coalesce(get_limit(other, capacity) - pending, capacity)

                done = F.array_append(state["done"], released - pending)
                return _named_struct(
                    rooms=F.zip_with(blocks, state["rooms"], deduct), done=done
                )

            released = self._rows_in(block["lane"], block["block"] + 1)
            size = released - self._rows_in(block["lane"], block["block"])
            capacity = F.array_min(F.zip_with(blocks, state["rooms"], get_limit))
            return let(F.least(size, capacity), update_state)

        initial = _named_struct(
            rooms=blocks["room"], done=F.array().cast("array<long>")
        )
        return F.zip_with(
            blocks["lane"],
            F.aggregate(blocks, initial, allocate_backlog)["done"],
            self._claim,
        )

    def _play(self, requests: Column, start: Column, span: int) -> Column:
        """Simulate a span as runs of documents from one group. Runs never cross a slot boundary."""
        end = F.least((start + span) * self.block_rows, F.lit(self.rows))

        def step(state: Column, _: Column) -> Column:
            offset = state["at"]

            def schedule_run(request: Column) -> Column:
                group, done = request["lane"], request["done"]
                run_length = F.least(
                    request["left"], self.block_rows - offset % self.block_rows
                )
                run = _named_struct(
                    lane=group["number"], turn=done, offset=offset, rows=run_length
                )
                others = F.filter(
                    state["claims"], lambda r: r["lane"]["number"] != group["number"]
                )
                return _named_struct(
                    at=offset + run_length,
                    claims=F.array_append(
                        others, self._claim(group, done + run_length)
                    ),
                    runs=F.array_append(state["runs"], run),
                )

            ready = F.filter(
                state["claims"], lambda r: (r["opens"] <= offset) & (r["left"] > 0)
            )
            return F.when(
                offset < end, let(F.array_min(ready), schedule_run)
            ).otherwise(state)

        runs = F.array().cast(
            "array<struct<lane:int, turn:long, offset:long, rows:long>>"
        )
        initial = _named_struct(at=start * self.block_rows, claims=requests, runs=runs)
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(span * self.block_rows)), initial, step
        )["runs"]

    def _claim(self, group: Column, done: Column) -> Column:
        """Build a group's next request after ``done`` documents. Requests run in ascending order."""
        block = _div(done, group["members"] * self.block_rows)
        return _named_struct(
            deadline=self.deadline(block, group["quota"]),
            lane=group,
            opens=self.release(block, group["quota"]) * self.block_rows,
            done=done,
            left=self._rows_in(group, block + 1) - done,
        )

    def _blocks_before(self, group: Column, slot: Column) -> Column:
        return _div(
            self._widened(slot) * group["quota"] + (self.rows - 1), F.lit(self.rows)
        )

    def _rows_in(self, group: Column, num_blocks: Column) -> Column:
        return group["members"] * F.least(group["quota"], num_blocks * self.block_rows)

    def _widened(self, count: Column) -> Column:
        """Upcast ``count`` so that multiplying it by the period length cannot overflow."""
        return count.cast("long" if self.rows < 2**31 else "decimal(19, 0)")


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
