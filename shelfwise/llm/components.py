"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import saved


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Links (node, other) of each node become links from its larger neighbours to its smallest one."""
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    return (links.join(smallest, "node")
            .select("node", "other", F.least("node", "low").alias("low")))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link; root is the smallest node it can reach.

    ``links`` has two columns of one orderable type, without nulls. Each round hangs the larger
    neighbours of every node on its smallest neighbour, then the smaller ones, so links turn into
    stars in a number of rounds that grows with the logarithm of the longest chain. Links never
    multiply, and only their count and checksum reach the driver.
    """
    a, b = links.columns
    state = saved(spark, links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    before = None
    while True:
        check = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if check == before or check[0] == 0:
            return state.select("node", F.col("other").alias("root")).unionByName(
                state.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
        before = check
        both = state.unionByName(state.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_hang_on_smallest(both).where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        hung = _hang_on_smallest(larger)
        state = saved(spark, hung.select("node", F.col("low").alias("other")).unionByName(
            hung.select(F.col("other").alias("node"), F.col("low").alias("other")))
            .where(F.col("node") != F.col("other")).distinct(), "links")
