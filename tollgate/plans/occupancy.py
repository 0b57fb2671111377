"""How many trips are under way at the same time.

Every trip adds one at its pickup and takes one away at its dropoff. Changes are added up per
moment first. The running count is then taken within each day, starting from what the days
before leave over, which is a running sum over one small row for each day. So no task has to walk
through a whole service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.plans.marts import FACT_TRIPS_SQL, staged_trips
from tollgate.sources.tables import green_trips, yellow_trips

# Rows equal in these are one trip, so that a corrected fare counts once.
ONE_TRIP = ["service_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Per service and day on which a trip begins: its trips, the most trips under way at once, and when that was first so.

    A trip is under way from its pickup until just before its dropoff, over midnight too. Trips whose dropoff isn't
    after their pickup don't count. Trips carried over from the day before count from midnight on.
    """
    once = trips.select(*ONE_TRIP).where("dropoff_datetime > pickup_datetime").distinct()
    midnight = F.to_date("pickup_datetime").cast("timestamp_ntz")
    steps = F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")),
        F.struct(midnight.alias("at"), F.lit(0).alias("change"), F.lit(0).alias("begun")))  # so that each day has its midnight
    moments = (once.select("service_type", F.explode(steps).alias("s")).groupBy("service_type", F.col("s.at").alias("at"))
               .agg(F.sum("s.change").alias("change"), F.sum("s.begun").alias("begun")).withColumn("pickup_date", F.to_date("at")))
    within = Window.partitionBy("service_type", "pickup_date").orderBy("at")
    days = (moments.withColumn("level", F.sum("change").over(within))
            .groupBy("service_type", "pickup_date")
            .agg(F.sum("begun").alias("trips"), F.sum("change").alias("left"),
                 F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("peak")))
    before = Window.partitionBy("service_type").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    return (days.withColumn("carried", F.coalesce(F.sum("left").over(before), F.lit(0))).where("trips > 0")
            .select("service_type", "pickup_date", "trips", (F.col("carried") - F.col("peak.below")).alias("peak_trips"),
                    F.col("peak.at").alias("peak_at")))


def peak_trips_in_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest moment of each day. The fact table's own deduplication would not change which trips there are."""
    return peak_trips_in_progress(staged_trips(green_trips(spark, data_dir), yellow_trips(spark, data_dir)))


# Counts the trips under way at every pickup and every midnight by a join.
PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH t AS (SELECT DISTINCT {', '.join(ONE_TRIP)} FROM ({FACT_TRIPS_SQL}) WHERE dropoff_datetime > pickup_datetime),
d AS (SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM t GROUP BY ALL),
m AS (SELECT DISTINCT service_type, pickup_datetime AS moment FROM t UNION SELECT service_type, CAST(pickup_date AS TIMESTAMP) FROM d),
n AS (SELECT m.service_type, m.moment, count(t.pickup_datetime) AS level
      FROM m LEFT JOIN t ON t.service_type = m.service_type AND t.pickup_datetime <= m.moment AND t.dropoff_datetime > m.moment
      GROUP BY ALL),
p AS (SELECT service_type, CAST(moment AS DATE) AS pickup_date, max(level) AS peak_trips, arg_min(moment, (-level, moment)) AS peak_at
      FROM n GROUP BY ALL)
SELECT service_type, pickup_date, trips, peak_trips, peak_at FROM d JOIN p USING (service_type, pickup_date)
"""
