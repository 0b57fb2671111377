"""Graph jobs over zone-to-zone trip flows: PageRank and connected components.

Trips are first reduced to weighted edges (one row per zone pair, bounded by
the zone count squared, however many trips there are). The iterations then
run as DataFrame joins and aggregations over those edges; the ranks or labels
are chained lazily and checkpointed to the shared checkpoint folder every few
iterations, where convergence is checked; that keeps lineage short, needs one
job per few iterations, and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.plans.marts import fact_from_dir
from tollgate.session import storage_root

def flow_edges(fact: DataFrame) -> DataFrame:
    """src, dst, w: trips from pickup to dropoff zone, self-loops included; NULL ends drop."""
    return (fact.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
            .groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_iter: int = 1000, check_every: int = 10) -> DataFrame:
    """location_id, rank: the weighted PageRank fixed point, summing to 1.

    The rank of a zone without outgoing trips is spread evenly over all zones,
    as the teleport term is. With both spread evenly, the fixed point is the
    fixed point of the same iteration with that rank simply dropped, scaled to
    sum to 1; so each step is one join and one sum over the edges, with no
    global term. Steps are chained lazily and checkpointed every
    ``check_every`` steps, where the total absolute change is compared with ``tol``.
    """
    storage_root(spark)
    edges = edges.checkpoint(eager=True)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_total"))
    nodes = _nodes(edges).checkpoint(eager=True)
    n = nodes.count()
    transitions = (edges.join(out_w, "src")
                   .select("src", "dst", (F.col("w") / F.col("out_total")).alias("p")).checkpoint(eager=True))
    ranks = nodes.select("id", F.lit(1.0 / n).alias("r")).checkpoint(eager=True)
    teleport = (1.0 - damping) / n
    for i in range(1, max_iter + 1):
        step = (transitions.join(ranks.select(F.col("id").alias("src"), F.col("r").alias("rs")), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rs") * F.col("p")).alias("c")))
        new = (nodes.join(step, "id", "left")
               .select("id", (F.lit(teleport) + damping * F.coalesce("c", F.lit(0.0))).alias("r")))
        if i % check_every == 0:
            new = new.checkpoint(eager=True)
            change = (new.join(ranks.select("id", F.col("r").alias("old")), "id")
                      .agg(F.sum(F.abs(F.col("r") - F.col("old")))).first()[0])
            ranks = new
            if change < tol:
                break
        else:
            ranks = new
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps")
    total = ranks.agg(F.sum("r")).first()[0]
    return ranks.select(F.col("id").cast("int").alias("location_id"), (F.col("r") / F.lit(total)).alias("rank"))


def zone_flow_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagerank(spark, flow_edges(fact_from_dir(spark, data_dir)))


def trip_ends(fact: DataFrame) -> DataFrame:
    """id: every zone at either end of some trip (a NULL end drops, the other end stays)."""
    return (fact.select(F.col("pickup_location_id").alias("id"))
            .union(fact.select(F.col("dropoff_location_id").alias("id")))
            .where(F.col("id").isNotNull()).distinct())


def connected_components(spark: SparkSession, edges: DataFrame, min_weight: int = 20,
                         nodes: DataFrame | None = None) -> DataFrame:
    """location_id, component_id (smallest id reachable), component_size.

    Two distinct zones are linked when their trips, both directions together,
    reach ``min_weight``. Labels spread by repeated minimum over neighbours
    until none changes; each step is checkpointed, as the next one reads it twice.
    ``nodes`` (column ``id``) defaults to the edges' ends.
    """
    storage_root(spark)
    edges = edges.checkpoint(eager=True)
    pair = (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "w")
            .groupBy("a", "b").agg(F.sum("w").alias("w")).where(F.col("w") >= min_weight))
    links = pair.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        pair.select(F.col("b").alias("u"), F.col("a").alias("v")))
    links = links.checkpoint(eager=True)
    labels = (nodes if nodes is not None else _nodes(edges)).select(
        "id", F.col("id").alias("label")).checkpoint(eager=True)
    changed = 1
    while changed:
        spread = (links.join(labels.select(F.col("id").alias("u"), "label"), "u")
                  .groupBy(F.col("v").alias("id")).agg(F.min("label").alias("nl")))
        new = (labels.join(spread, "id", "left")
               .select("id", F.least("label", "nl").alias("label"), (F.col("nl") < F.col("label")).alias("moved"))
               .checkpoint(eager=True))
        changed = new.where("moved").count()
        labels = new.drop("moved")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("id").cast("int").alias("location_id"),
                                              F.col("label").cast("int").alias("component_id"), "component_size")


def zone_connected_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    storage_root(spark)
    # One row for each pair of ends, NULL ones included, so that the fact table is computed once.
    pairs = (fact_from_dir(spark, data_dir).groupBy("pickup_location_id", "dropoff_location_id")
             .agg(F.count(F.lit(1)).alias("w")).checkpoint(eager=True))
    edges = pairs.dropna().toDF("src", "dst", "w")
    return connected_components(spark, edges, nodes=trip_ends(pairs))
