"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statewright.llm.tables import Workspace


def _star(work: Workspace, links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the least of them: its larger neighbours, or else
    itself and its smaller ones.  A node's least neighbour is found by a combinable minimum
    and written, so that the join back can split a node with very many neighbours."""
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = work.store(links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")))
    moved = links.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return work.store(moved.where("a != b").distinct())


def components(work: Workspace, links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node.

    ``links`` has two integer columns.  Alternating star contraction: the number of passes
    grows with the logarithm of the longest chain, and no component is ever in one task.
    """
    a, b = links.columns
    links = work.store(links.where(f"{a} != {b}").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        links = _star(work, _star(work, links, large=True), large=False)
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    return work.store(links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    ))
