"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.store import output_folder, save

HUB_EDGES = 100_000
"""Nodes with more edges are hubs. A graph has at most one for each so many edges, so their table is broadcast."""


def _join_least(edges: DataFrame) -> DataFrame:
    """``edges`` (``a``, ``b``) with ``m``, the smallest ``b`` of each ``a``. A hub's edges aren't moved to one task."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    hubs = F.broadcast(least.where(F.col("n") > HUB_EDGES).drop("n"))
    usual = edges.join(hubs, "a", "left_anti").join(least.drop("n"), "a")
    return usual.union(edges.join(hubs, "a"))


def components(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """The smallest node of each node's component: (``node``, ``root``) from edges (``a``, ``b``).

    Alternates two rewirings until nothing changes: every node's larger neighbours move to
    its smallest neighbour, then all its smaller ones do. The number of rounds grows with
    the logarithm of the longest chain. Each round is written under ``spark.checkpoint.dir``
    and never has more edges than the input. Loops and repeated edges don't matter; edges
    with a null are left out; no edges give no rows.
    """
    folder = output_folder(edges.sparkSession, "components", work_dir)
    pair = F.array_sort(F.array("a", "b"))
    links = save(edges.where("a <> b").select(pair[1].alias("a"), pair[0].alias("b")).distinct(), folder, "round-0")
    state, number = None, 0
    while True:
        number += 1
        large = _join_least(links.union(links.select("b", "a"))).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        small = _join_least(large).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = save(small.select("e.*").where("a <> b").distinct(), folder, f"round-{number}")
        row = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if row == state:
            break
        state = row
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
