"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``: the smallest node reachable by ``a``-``b`` links.

    Every round hooks each node's larger neighbours, then its smaller ones, to
    the smallest it knows, until all links point straight at the smallest node.
    Distances shrink quickly, so a long chain takes few rounds.  A round
    only sends pairs of nodes; no neighbourhood is gathered in one place.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = written(edges.where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = written(larger.where("a <> b").distinct(), "links")
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        hooked = down.join(lowest, "a")
        smaller = hooked.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        up = lowest.select("a", F.col("low").alias("b"))
        edges = written(smaller.unionByName(up).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
