"""Trip counts that show no group of fewer than five trips, as fine in time and place as that allows.

Trips are counted once, by hour and zone. Every coarser level adds up the counts of the groups that were still too small,
so the trips themselves are read and shuffled only for the first level.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.joins import bounded_broadcast
from tollgate.operators.sinks import replace_table
from tollgate.plans.marts import FACT_TRIPS_SQL, staged_trips
from tollgate.plans.occupancy import ONE_TRIP
from tollgate.session import run_folder
from tollgate.sources.tables import green_trips, taxi_zones, yellow_trips

log = logging.getLogger("tollgate.reports")

# Period and kind of area of each level, the finest first.
LEVELS = [("hour", "zone"), ("day", "zone"), ("day", "borough"), ("month", "borough")]
GROUP = ["service_type", "period_start", "pickup_area", "dropoff_area"]
COLUMNS = ["level", *GROUP, "trips"]


def _with_boroughs(groups: DataFrame, zones: DataFrame) -> DataFrame:
    """Areas as boroughs; ``Unknown`` for zones without one or not listed."""
    names = bounded_broadcast(zones.select(F.col("locationid").cast("string").alias("id"), "borough"))
    for area in ("pickup_area", "dropoff_area"):
        groups = groups.join(names, groups[area] == names["id"], "left").withColumn(area, F.coalesce("borough", F.lit("Unknown"))).drop("id", "borough")
    return groups


def publish_private_trip_counts(trips: DataFrame, zones: DataFrame, folder: str, least: int = 5) -> DataFrame:
    """Write the published groups to ``<folder>/trip_counts`` and return them.

    A group of ``least`` trips or more is published at the finest level where it is one; smaller groups pass their trips on to
    the next level. What is still too small at the last level is not published, and its number of trips is logged.
    """
    rest = (trips.select(*ONE_TRIP).distinct()
            .select("service_type", F.col("pickup_datetime").alias("period_start"), F.col("pickup_location_id").cast("string").alias("pickup_area"),
                    F.col("dropoff_location_id").cast("string").alias("dropoff_area"), F.lit(1).cast("bigint").alias("trips")))
    published = []
    for level, (period, area) in enumerate(LEVELS, start=1):
        if area == "borough" and LEVELS[level - 2][1] == "zone":
            rest = _with_boroughs(rest, zones)
        counted = (rest.withColumn("period_start", F.date_trunc(period, F.col("period_start").cast("timestamp_ntz")).cast("timestamp_ntz"))
                   .groupBy(*GROUP).agg(F.sum("trips").alias("trips")))
        # Written once, since both what is published and what is passed on are read from it.
        counted = replace_table(counted, f"{folder}/level_{level}")
        published.append(counted.where(F.col("trips") >= least).select(F.lit(level).alias("level"), *GROUP, "trips"))
        rest = counted.where(F.col("trips") < least)
    log.info("%d trips are left out", rest.agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0])
    out = published[0]
    for part in published[1:]:
        out = out.unionByName(part)
    return replace_table(out, f"{folder}/trip_counts")


def publish_private_trip_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = staged_trips(green_trips(spark, data_dir), yellow_trips(spark, data_dir))
    return publish_private_trip_counts(trips, taxi_zones(spark, data_dir), run_folder(spark, "private-counts"))


def _level_sql(level: int, source: str, period: str, pickup: str, dropoff: str) -> str:
    """Trips of ``source`` with the size of their group at this level."""
    return (f"l{level} AS (SELECT *, count(*) OVER (PARTITION BY service_type, date_trunc('{period}', pickup_datetime), {pickup}, {dropoff}) AS n{level} "
            f"FROM {source})")


PUBLISH_PRIVATE_TRIP_COUNTS_SQL = f"""
WITH t AS (SELECT f.*, coalesce(a.borough, 'Unknown') AS pb, coalesce(b.borough, 'Unknown') AS db, CAST(pickup_location_id AS VARCHAR) AS pz,
               CAST(dropoff_location_id AS VARCHAR) AS dz
           FROM (SELECT DISTINCT {', '.join(ONE_TRIP)} FROM ({FACT_TRIPS_SQL})) f
           LEFT JOIN taxi_zones a ON a.locationid = pickup_location_id LEFT JOIN taxi_zones b ON b.locationid = dropoff_location_id),
{_level_sql(1, "t", "hour", "pz", "dz")},
{_level_sql(2, "l1 WHERE n1 < 5", "day", "pz", "dz")},
{_level_sql(3, "l2 WHERE n2 < 5", "day", "pb", "db")},
{_level_sql(4, "l3 WHERE n3 < 5", "month", "pb", "db")}
SELECT level, service_type, CAST(period AS TIMESTAMP) AS period_start, pickup_area, dropoff_area, count(*) AS trips FROM (
    SELECT 1 AS level, service_type, date_trunc('hour', pickup_datetime) AS period, pz AS pickup_area, dz AS dropoff_area FROM l1 WHERE n1 >= 5
    UNION ALL SELECT 2, service_type, date_trunc('day', pickup_datetime), pz, dz FROM l2 WHERE n2 >= 5
    UNION ALL SELECT 3, service_type, date_trunc('day', pickup_datetime), pb, db FROM l3 WHERE n3 >= 5
    UNION ALL SELECT 4, service_type, date_trunc('month', pickup_datetime), pb, db FROM l4 WHERE n4 >= 5)
GROUP BY ALL
"""
