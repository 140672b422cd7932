"""Connected components of an edge table by alternating stars.

Each round replaces every edge by edges to the smallest neighbour, first among the larger
neighbours of each vertex and then among the smaller ones, until every component is a star around
its smallest vertex. The number of rounds grows with the logarithm of the longest chain. Only
minima are aggregated, so a vertex with a third of all edges is no burden for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.workspace import rekeyed, written


def _linked_to_least(edges: DataFrame, own: bool) -> DataFrame:
    """Joins each vertex's edges (u, v) to the least of u and its neighbours; `own` adds u itself."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = edges.join(rekeyed(least, "u"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))) if own else moved


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.col("v").cast("decimal(20,0)")), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each id in `edges` (a, b).

    Both columns are longs. Rows with a null end and loops say nothing. Ids without an edge to
    another id are left out; an empty table gives an empty result.
    """
    clean = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    clean = clean.where("u > v")  # greatest and least skip nulls, so a missing end gives u = v
    edges, before = written(clean.distinct(), "components"), None
    while (state := _state(edges)) != before and state[0]:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Larger neighbours of each vertex move to the least vertex around it.
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(rekeyed(least, "u"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = written(larger.where("u != v").distinct(), "components")
        # Each vertex and its smaller neighbours move to the least of them.
        edges = written(_linked_to_least(larger, own=True).where("u != v").distinct(), "components")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
