"""Taxi rides that could be saved if trips on the same route that start close together shared a taxi.

On one route, trips sorted by pickup fall into chains whose neighbours start at most five minutes apart. Pairing
neighbours along a chain is best, so a chain of n trips saves n // 2 rides.

Chains are first built within each day. Only a day's first and last chain can go on over midnight, so only
those are put together over all days of a route. A busy route is thus spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.plans.marts import FACT_TRIPS_SQL, staged_trips
from tollgate.plans.occupancy import ONE_TRIP
from tollgate.sources.tables import green_trips, yellow_trips

UNKNOWN_ZONES = (264, 265)
ROUTE = ["pickup_location_id", "dropoff_location_id"]


def _chained(rows: DataFrame, partition: list[str], minutes: int) -> DataFrame:
    """``rows`` with ``chain``: a number that goes up wherever a row starts too long after the end of the one before it."""
    order = Window.partitionBy(*partition).orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("end").over(order) + F.expr(f"INTERVAL {int(minutes)} MINUTES"), F.lit(True))
    return rows.withColumn("new", apart.cast("int")).withColumn("chain", F.sum("new").over(order)).drop("new")


def shared_ride_savings(trips: DataFrame, minutes: int = 5) -> DataFrame:
    """Per route its trips and the most pairs of them that start at most ``minutes`` apart, each trip in one pair.

    Both services count together. Trips from or to an unknown zone are left out.
    """
    days, start = [*ROUTE, "day"], F.col("pickup_datetime")
    known = (trips.where(~F.col(ROUTE[0]).isin(*UNKNOWN_ZONES) & ~F.col(ROUTE[1]).isin(*UNKNOWN_ZONES))
             .select(*ONE_TRIP, F.to_date(start).alias("day")))
    # Sorted once, repeats of a trip follow each other. So no task holds a table of all its trips to find them.
    others = [c for c in ONE_TRIP if c not in ROUTE]
    order = Window.partitionBy(*days).orderBy("pickup_datetime", *[c for c in others if c != "pickup_datetime"])
    before = known.withColumn("before", F.lag(F.struct(*others)).over(order))
    apart = F.coalesce(start > F.col("before.pickup_datetime") + F.expr(f"INTERVAL {int(minutes)} MINUTES"), F.col("before").isNull())
    chains = (before.select(*others, *days, apart.cast("int").alias("new"), (~F.struct(*others).eqNullSafe(F.col("before"))).cast("long").alias("trips"))
              .withColumn("chain", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .select(*days, "chain", "trips", start.alias("start"), start.alias("end")).groupBy(*days, "chain")
              .agg(F.sum("trips").alias("trips"), F.min("start").alias("start"), F.max("end").alias("end"))
              .withColumn("last", F.max("chain").over(Window.partitionBy(*days))))
    at_midnight = (F.col("chain") == 1) | (F.col("chain") == F.col("last"))
    over_days = (_chained(chains.where(at_midnight).drop("chain"), ROUTE, minutes).groupBy(*ROUTE, "chain").agg(F.sum("trips").alias("trips")))
    return (chains.where(~at_midnight).select(*ROUTE, "trips").union(over_days.select(*ROUTE, "trips")).groupBy(*ROUTE)
            .agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("rides_saved")))


def shared_ride_savings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_ride_savings(staged_trips(green_trips(spark, data_dir), yellow_trips(spark, data_dir)))


SHARED_RIDE_SAVINGS_SQL = f"""
WITH t AS (SELECT DISTINCT {', '.join(ONE_TRIP)} FROM ({FACT_TRIPS_SQL})
           WHERE pickup_location_id NOT IN {UNKNOWN_ZONES} AND dropoff_location_id NOT IN {UNKNOWN_ZONES}),
g AS (SELECT *, pickup_datetime - lag(pickup_datetime) OVER r > INTERVAL 5 MINUTE AS apart
      FROM t WINDOW r AS (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_datetime)),
c AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_datetime) AS chain FROM g),
n AS (SELECT pickup_location_id, dropoff_location_id, chain, count(*) AS n FROM c GROUP BY ALL)
SELECT pickup_location_id, dropoff_location_id, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS rides_saved FROM n GROUP BY ALL
"""
