"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import Scratch


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges (hi, lo) with hi > lo; loops and nulls go."""
    return (
        edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where(F.col("hi") > F.col("lo"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to its smallest neighbour."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _downward(both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours attach to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    return _downward(moved.union(least.select("hi", "m")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by
    its smallest node.

    Alternating large-star and small-star steps keep the edge count from growing and
    end in one star per component after a logarithmic number of steps. Each step is
    written to the checkpoint folder, so lost executors cost one step at most; the
    only values that reach the driver are a count and a checksum of the edges.
    Nodes without an edge to another node are not listed.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.col("lo") % 1000003)).first())

    tables = Scratch(edges.sparkSession)
    current = tables.write(_downward(edges))
    seen = state(current)
    while seen[0]:
        current = tables.write(_small_star(_large_star(current)))
        tables.clear(keep=1)
        now = state(current)
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return tables.result(current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots))
