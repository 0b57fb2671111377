"""Connected components of a graph whose edges are a DataFrame.

Stars are contracted in turn: every node first links its larger neighbours,
then its smaller ones, to the smallest node it knows. The number of steps grows with
the logarithm of the longest path, each step is a pre-aggregated minimum
and a join that adaptive execution can split, and every step is written to the
checkpoint folder, so a lost executor repeats one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.session import storage_root


def _with_least(edges: DataFrame) -> DataFrame:
    """src, dst, least: each edge with the smallest node among its source and the source's neighbours."""
    least = edges.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
    return edges.join(least, "src")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").union(edges.select(F.col("dst"), F.col("src")))
    return _with_least(both).where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node to the smaller one."""
    known = _with_least(edges)
    return (known.select("src", "least").union(known.where("dst != least").select("dst", "least"))
            .toDF("src", "dst").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: for each node with a link, the smallest node that it reaches.

    ``edges`` has two columns of one ordered type. Loops and repeated edges add
    nothing, edges with a NULL end are ignored, and no edges give no rows.
    """
    storage_root(edges.sparkSession)
    a, b = edges.columns
    stars = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct().checkpoint())
    summary = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        # The edge set has settled when its size and an order-free sum over its edges no longer change.
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == summary:
            return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                stars.select("dst", "dst").distinct())
        summary = now
