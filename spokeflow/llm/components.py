"""Connected components of a graph that is too large for one machine."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.steps import CheckpointManager


def connected_components(edges: DataFrame, checkpoints: CheckpointManager) -> DataFrame:
    """Assign each ``node`` in the edges ``(a, b)`` a ``label`` unique to its component.

    Uses local contraction: each iteration labels every node with its minimum neighbour under a new
    pseudo-random order, then merges nodes with the same label. The graph shrinks by a constant
    factor per iteration, even if it is one long chain. Edges of high-degree nodes are aggregated
    before the shuffle, and every join is eligible for AQE skew join optimisation.
    """
    edges = checkpoints.save(edges.select("a", "b"))
    label_maps = []
    for iteration in count():
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        neighbours = endpoints.select(
            "node", F.explode(F.array("a", "b")).alias("other")
        )
        min_neighbour = F.min_by("other", F.xxhash64(F.lit(iteration), "other"))
        label_map = checkpoints.save(
            neighbours.groupBy("node").agg(min_neighbour.alias("label"))
        )
        label_maps.append(label_map)
        merged = _relabel_nodes(edges, label_map, "a", "b").filter("a != b")
        undirected = merged.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = checkpoints.save(undirected.distinct())
        if edges.isEmpty():
            break
    labels = label_maps.pop()
    while label_maps:
        labels = _relabel_nodes(label_maps.pop(), labels, "label")
    return checkpoints.save(labels.select("node", "label"))


def _relabel_nodes(df: DataFrame, label_map: DataFrame, *columns: str) -> DataFrame:
    """Replace node ids in ``columns`` with their labels, leaving unmapped ids unchanged."""
    for column in columns:
        df = df.join(
            label_map.selectExpr(f"node AS {column}", "label AS new"), column, "left"
        )
        df = df.withColumn(column, F.coalesce("new", column)).drop("new")
    return df
