"""Reports over the trip fact table and the raw yellow feed.

Every report is a function from DataFrames to a DataFrame plus a job that
reads a data folder. Aggregations group on small keys (service, day, month,
zone), so each runs as a partial aggregation and one shuffle of already
reduced rows; windows run over those aggregated rows, never over raw trips.
The zone lookup is broadcast after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.expressions import day_start, file_month, month_start, vendor_name
from tollgate.operators.dedup import dedup_min
from tollgate.operators.joins import bounded_broadcast, trips_with_zones
from tollgate.operators.staging import stage_trips, tag_service
from tollgate.plans.marts import FACT_TRIPS_SQL, TRIP_KEY, fact_from_dir
from tollgate.sources.tables import green_trips, taxi_zones, yellow_trips

REVENUE = "decimal(28,3)"


def _minutes(start: str, end: str):
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(60_000_000.0)


def _zone_ids(zones: DataFrame) -> DataFrame:
    return bounded_broadcast(zones.select(F.col("locationid").cast("int").alias("__zid"),
                                          F.col("borough").alias("__borough"),
                                          F.col("zone").alias("__zone")))


# ---------------------------------------------------------------- raw yellow


def daily_dropoff_stats(yellow: DataFrame) -> DataFrame:
    """Trips, largest total and largest party per dropoff day and zone, sorted."""
    return (yellow.groupBy(day_start("tpep_dropoff_datetime").alias("day"), "DOLocationID")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.max("total_amount").alias("max_total_amount"),
                 F.max("passenger_count").alias("max_passenger_count"))
            .orderBy(F.asc_nulls_last("day"), F.asc_nulls_last("DOLocationID")))


def daily_dropoff_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_dropoff_stats(yellow_trips(spark, data_dir))


def trips_with_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_with_zones(yellow_trips(spark, data_dir), taxi_zones(spark, data_dir))


# ---------------------------------------------------------------- fact-based


def daily_pickup_stats(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("service_type", F.to_date("pickup_datetime").alias("pickup_date"), "pickup_location_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").cast(REVENUE).alias("revenue"),
                 F.max("fare_amount").alias("max_fare"),
                 F.avg("passenger_count").cast("double").alias("avg_passengers")))


def hourly_demand_profile(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("service_type",
                         (F.weekday("pickup_datetime") + 1).alias("weekday"),
                         F.hour("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(F.col("fare_amount").cast("double")).alias("avg_fare")))


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(month_start("pickup_datetime").alias("month"), "pickup_location_id", "dropoff_location_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").cast(REVENUE).alias("revenue"),
                 F.avg(F.col("trip_distance").cast("double")).alias("avg_distance")))


def top_routes_per_month(fact: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest routes per service and month, ties sharing a rank and all kept.

    Routes are counted first, so the ranking window sorts one row per route of
    a month, a number bounded by the zone count squared.
    """
    routes = (fact.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
              .groupBy("service_type", month_start("pickup_datetime").alias("month"),
                       "pickup_location_id", "dropoff_location_id")
              .agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("service_type", "month").orderBy(F.desc("trips"))
    return routes.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def borough_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    z = _zone_ids(zones)
    pu = z.select(F.col("__zid").alias("__pu"), F.col("__borough").alias("pickup_borough"))
    do = z.select(F.col("__zid").alias("__do"), F.col("__borough").alias("dropoff_borough"))
    return (fact.join(pu, F.col("pickup_location_id") == F.col("__pu"))
            .join(do, F.col("dropoff_location_id") == F.col("__do"))
            .groupBy("service_type", "pickup_borough", "dropoff_borough")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast(REVENUE).alias("revenue")))


def payment_mix_by_month(fact: DataFrame) -> DataFrame:
    mix = (fact.groupBy("service_type", month_start("pickup_datetime").alias("month"), "payment_type_name")
           .agg(F.count(F.lit(1)).alias("trips"),
                F.sum("total_amount").cast(REVENUE).alias("revenue"),
                F.sum("tip_amount").cast(REVENUE).alias("tips")))
    w = Window.partitionBy("service_type", "month")
    return mix.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def tip_rate_by_zone(fact: DataFrame) -> DataFrame:
    kept = fact.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    return (kept.groupBy("service_type", "pickup_location_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("tip_amount") > 0).alias("tipped"),
                 F.avg(F.col("tip_amount").cast("double") / F.col("fare_amount").cast("double")).alias("avg_tip_rate")))


def trip_duration_stats(fact: DataFrame) -> DataFrame:
    minutes = _minutes("pickup_datetime", "dropoff_datetime")
    kept = F.when(minutes >= 0, minutes)
    return (fact.groupBy("service_type", "pickup_location_id")
            .agg(F.count(kept).alias("trips"),
                 F.count_if(minutes < 0).alias("negative"),
                 F.min(kept).alias("min_minutes"),
                 F.max(kept).alias("max_minutes"),
                 F.avg(kept).alias("avg_minutes")))


def average_speed_by_hour(fact: DataFrame) -> DataFrame:
    kept = fact.where((F.col("trip_distance") > 0) & (F.col("dropoff_datetime") > F.col("pickup_datetime")))
    hours = _minutes("pickup_datetime", "dropoff_datetime") / 60.0
    return (kept.groupBy("service_type", F.hour("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 (F.sum(F.col("trip_distance").cast("double")) / F.sum(hours)).alias("mph")))


def vendor_monthly_share(fact: DataFrame) -> DataFrame:
    counts = (fact.groupBy("service_type", month_start("pickup_datetime").alias("month"), "vendor_id")
              .agg(F.count(F.lit(1)).alias("trips"))
              .select("service_type", "month", "vendor_id", vendor_name("vendor_id").alias("vendor_name"), "trips"))
    w = Window.partitionBy("service_type", "month")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def monthly_revenue_per_location(fact: DataFrame, zones: DataFrame) -> DataFrame:
    z = _zone_ids(zones).select("__zid", F.col("__zone").alias("revenue_zone"))
    return (fact.groupBy("pickup_location_id", "service_type", month_start("pickup_datetime").alias("revenue_month"))
            .agg(F.sum("fare_amount").cast(REVENUE).alias("revenue_monthly_fare"),
                 F.sum("total_amount").cast(REVENUE).alias("revenue_monthly_total_amount"),
                 F.sum("tip_amount").cast(REVENUE).alias("revenue_monthly_tip"),
                 F.count(F.lit(1)).alias("total_monthly_trips"),
                 F.avg(F.col("trip_distance").cast("double")).alias("avg_monthly_trip_distance"))
            .join(z, F.col("pickup_location_id") == F.col("__zid"))
            .select("pickup_location_id", "revenue_zone", "service_type", "revenue_month",
                    "revenue_monthly_fare", "revenue_monthly_total_amount", "revenue_monthly_tip",
                    "total_monthly_trips", "avg_monthly_trip_distance"))


def approx_fare_percentiles_by_zone(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile fare per zone from mergeable quantile sketches."""
    p = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (fact.where(F.col("pickup_location_id").isNotNull())
            .groupBy("service_type", "pickup_location_id")
            .agg(F.count(F.lit(1)).alias("trips"), p.alias("__p"))
            .select("service_type", "pickup_location_id", "trips",
                    F.col("__p")[0].cast("decimal(18,3)").alias("p50"),
                    F.col("__p")[1].cast("decimal(18,3)").alias("p90"),
                    F.col("__p")[2].cast("decimal(18,3)").alias("p99")))


def busiest_day_per_month(fact: DataFrame) -> DataFrame:
    days = (fact.where(F.col("pickup_datetime").isNotNull())
            .groupBy("service_type", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips")))
    # Most trips first, then the earliest date.
    order = F.struct((-F.col("trips")).alias("t"), F.col("pickup_date").alias("d"))
    return (days.groupBy("service_type", F.trunc("pickup_date", "month").alias("month"))
            .agg(F.min_by("pickup_date", order).alias("busiest_date"),
                 F.max("trips").alias("busiest_trips"),
                 F.sum("trips").alias("month_trips")))


def cumulative_trips_by_day(fact: DataFrame) -> DataFrame:
    days = (fact.where(F.col("pickup_datetime").isNotNull())
            .groupBy("service_type", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast(REVENUE).alias("revenue")))
    w = Window.partitionBy("service_type").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("service_type", "pickup_date", "trips", "revenue",
                       F.sum("trips").over(w).alias("cum_trips"),
                       F.sum("revenue").over(w).cast(REVENUE).alias("cum_revenue"))


def _zone_days(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("pickup_location_id").isNotNull() & F.col("pickup_datetime").isNotNull())
            .groupBy("pickup_location_id", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .withColumn("__day", F.unix_date("pickup_date")))


def rolling_7day_trips_per_zone(fact: DataFrame) -> DataFrame:
    """Trips per zone-day and over the seven calendar days ending that day.

    A range frame over the day number counts calendar days, so missing days add zero.
    """
    w = Window.partitionBy("pickup_location_id").orderBy("__day").rangeBetween(-6, 0)
    return _zone_days(fact).select("pickup_location_id", "pickup_date", "trips",
                                   F.sum("trips").over(w).alias("trips_7d"))


def daily_zone_anomalies(fact: DataFrame, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Zone-days far above the zone's previous ``days`` calendar days (missing days count zero)."""
    w = Window.partitionBy("pickup_location_id").orderBy("__day").rangeBetween(-days, -1)
    zd = _zone_days(fact)
    s = F.coalesce(F.sum("trips").over(w), F.lit(0))
    sq = F.coalesce(F.sum(F.col("trips") * F.col("trips")).over(w), F.lit(0))
    stats = zd.select("pickup_location_id", "pickup_date", "trips", s.alias("__s"), sq.alias("__sq"))
    mean = F.col("__s") / float(days)
    # Population variance from exact integer sums.
    var = (F.col("__sq") * days - F.col("__s") * F.col("__s")).cast("double") / float(days * days)
    out = stats.select("pickup_location_id", "pickup_date", "trips", mean.alias("mean_28d"),
                       F.sqrt(F.greatest(var, F.lit(0.0))).alias("std_28d"))
    z = F.when(F.col("std_28d") != 0, (F.col("trips") - F.col("mean_28d")) / F.col("std_28d"))
    return out.withColumn("z", z).withColumn("anomaly", F.col("z") > threshold)


def zone_rank_by_revenue(fact: DataFrame) -> DataFrame:
    rev = (fact.where(F.col("pickup_location_id").isNotNull())
           .groupBy("service_type", month_start("pickup_datetime").alias("month"), "pickup_location_id")
           .agg(F.sum("total_amount").cast(REVENUE).alias("revenue")))
    w = Window.partitionBy("service_type", "month").orderBy(F.desc("revenue"))
    return rev.withColumn("dense_rank", F.dense_rank().over(w).cast("int"))


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Trips per zone and month against the calendar month before (a self-join, not ``lag``)."""
    cur = (fact.where(F.col("pickup_location_id").isNotNull())
           .groupBy("pickup_location_id", month_start("pickup_datetime").alias("month"))
           .agg(F.count(F.lit(1)).alias("trips")))
    prev = cur.select(F.col("pickup_location_id").alias("__z"),
                      F.add_months("month", 1).alias("__m"), F.col("trips").alias("__prev"))
    joined = cur.join(prev, (F.col("pickup_location_id") == F.col("__z")) & (F.col("month") == F.col("__m")), "left")
    prev_trips = F.coalesce(F.col("__prev"), F.lit(0)).cast("bigint")
    return joined.select("pickup_location_id", "month", "trips", prev_trips.alias("prev_trips"),
                         F.when(prev_trips != 0, (F.col("trips") - prev_trips) / prev_trips).alias("growth"))


def monthly_revenue_restatements(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """How each pickup month's trips and revenue grew with each file month that delivered new fact rows.

    A fact row belongs to the earliest file month among the raw rows merged into it. Running totals
    are taken over at most one row for each service, pickup month and file month.
    """
    staged = []
    for service, raw in (("green", green_raw), ("yellow", yellow_raw)):
        number = F.regexp_replace(file_month("source_file"), "-", "").cast("int")
        staged.append(tag_service(stage_trips(raw, service, extra={"file_number": number}), service))
    trips = dedup_min(staged[0].unionByName(staged[1]), TRIP_KEY, ["file_number"])
    month = F.to_date(F.col("file_number").cast("string"), "yyyyMM")
    added = (trips.groupBy("service_type", month_start("pickup_datetime").alias("pickup_month"), month.alias("file_month"))
             .agg(F.count(F.lit(1)).alias("trips_added"), F.sum("total_amount").cast(REVENUE).alias("revenue_added")))
    so_far = (Window.partitionBy("service_type", "pickup_month").orderBy("file_month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return added.select("*", F.sum("trips_added").over(so_far).alias("trips_to_date"),
                        F.sum("revenue_added").over(so_far).cast(REVENUE).alias("revenue_to_date"))


def monthly_revenue_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_restatements(green_trips(spark, data_dir), yellow_trips(spark, data_dir))


def peak_hour_per_zone(fact: DataFrame) -> DataFrame:
    hours = (fact.where(F.col("pickup_location_id").isNotNull())
             .groupBy("service_type", "pickup_location_id", F.hour("pickup_datetime").alias("hour"))
             .agg(F.count(F.lit(1)).alias("n")))
    order = F.struct((-F.col("n")).alias("n"), F.col("hour").alias("h"))
    return (hours.groupBy("service_type", "pickup_location_id")
            .agg(F.min_by("hour", order).cast("int").alias("peak_hour"), F.max("n").alias("peak_trips"),
                 F.sum("n").alias("trips")))


def zone_revenue_share_within_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    z = _zone_ids(zones).select("__zid", F.col("__borough").alias("borough"))
    rev = (fact.join(z, F.col("pickup_location_id") == F.col("__zid"))
           .groupBy(month_start("pickup_datetime").alias("month"), "borough", "pickup_location_id")
           .agg(F.sum("total_amount").cast(REVENUE).alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("month", "borough"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return rev.withColumn("share", share)


def service_share_by_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    z = _zone_ids(zones).select("__zid", F.col("__borough").alias("borough"))
    g = F.count_if(F.col("service_type") == "green")
    y = F.count_if(F.col("service_type") == "yellow")
    return (fact.join(z, F.col("pickup_location_id") == F.col("__zid"))
            .groupBy(month_start("pickup_datetime").alias("month"), "borough")
            .agg(g.alias("green_trips"), y.alias("yellow_trips"))
            .withColumn("green_share", F.col("green_trips") / (F.col("green_trips") + F.col("yellow_trips"))))


def unknown_zone_trips(fact: DataFrame, zones: DataFrame, unknown_ids: tuple[int, ...] = (264, 265)) -> DataFrame:
    ids = _zone_ids(zones).select("__zid")
    pu = ids.select(F.col("__zid").alias("__pu"))
    do = ids.select(F.col("__zid").alias("__do"))
    flagged = (fact.join(pu, F.col("pickup_location_id") == F.col("__pu"), "left")
               .join(do, F.col("dropoff_location_id") == F.col("__do"), "left"))
    unknown = F.col("pickup_location_id").isin(list(unknown_ids)) | F.col("dropoff_location_id").isin(list(unknown_ids))
    unlisted = F.col("__pu").isNull() | F.col("__do").isNull()
    return (flagged.groupBy("service_type", month_start("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.coalesce(unknown, F.lit(False))).alias("unknown_trips"),
                 F.count_if(unlisted).alias("unlisted_trips")))


def stratified_trip_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each fact row independently with probability ``fraction``.

    The draw is a hash of the trip key and the seed, so it does not depend on
    partitioning or task retries, and the same seed keeps the same rows. Every
    stratum (service, month) is thus sampled at the same rate.
    """
    bucket = F.pmod(F.xxhash64(F.col("trip_id"), F.lit(seed)), F.lit(1 << 30))
    return fact.where(bucket < F.lit(int(fraction * (1 << 30))))


def report_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table for reports that aggregate it: none reads the store-and-forward flag, so its
    minimum is pruned from the plan."""
    return fact_from_dir(spark, data_dir)


def _fact_job(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(report_fact(spark, data_dir))
    job.__name__ = report.__name__ + "_job"
    job.__doc__ = f"{report.__name__} over the fact table built from a data folder."
    return job


def _fact_zone_job(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(report_fact(spark, data_dir), taxi_zones(spark, data_dir))
    job.__name__ = report.__name__ + "_job"
    job.__doc__ = f"{report.__name__} over the fact table and zone lookup of a data folder."
    return job


daily_pickup_stats_job = _fact_job(daily_pickup_stats)
hourly_demand_profile_job = _fact_job(hourly_demand_profile)
zone_pair_flows_job = _fact_job(zone_pair_flows)
top_routes_per_month_job = _fact_job(top_routes_per_month)
payment_mix_by_month_job = _fact_job(payment_mix_by_month)
tip_rate_by_zone_job = _fact_job(tip_rate_by_zone)
trip_duration_stats_job = _fact_job(trip_duration_stats)
average_speed_by_hour_job = _fact_job(average_speed_by_hour)
vendor_monthly_share_job = _fact_job(vendor_monthly_share)
approx_fare_percentiles_by_zone_job = _fact_job(approx_fare_percentiles_by_zone)
busiest_day_per_month_job = _fact_job(busiest_day_per_month)
cumulative_trips_by_day_job = _fact_job(cumulative_trips_by_day)
rolling_7day_trips_per_zone_job = _fact_job(rolling_7day_trips_per_zone)
daily_zone_anomalies_job = _fact_job(daily_zone_anomalies)
zone_rank_by_revenue_job = _fact_job(zone_rank_by_revenue)
month_over_month_growth_job = _fact_job(month_over_month_growth)
peak_hour_per_zone_job = _fact_job(peak_hour_per_zone)
def stratified_trip_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of whole fact rows (the only report that reads the store-and-forward flag)."""
    return stratified_trip_sample(fact_from_dir(spark, data_dir))
borough_flows_job = _fact_zone_job(borough_flows)
monthly_revenue_per_location_job = _fact_zone_job(monthly_revenue_per_location)
zone_revenue_share_within_borough_job = _fact_zone_job(zone_revenue_share_within_borough)
service_share_by_borough_job = _fact_zone_job(service_share_by_borough)
unknown_zone_trips_job = _fact_zone_job(unknown_zone_trips)


def _over_fact(body: str) -> str:
    """``body`` with the fact table as a leading common table expression."""
    body = body.lstrip()
    if body.startswith("WITH "):
        return "WITH fact AS (" + FACT_TRIPS_SQL + "),\n" + body[len("WITH "):]
    return "WITH fact AS (" + FACT_TRIPS_SQL + ")\n" + body


# DuckDB SQL for each report, over the raw tables, used to check the Spark plans.
DAILY_DROPOFF_STATS_SQL = """
SELECT CAST(CAST(tpep_dropoff_datetime AS DATE) AS TIMESTAMP) AS day, DOLocationID, count(*) AS count,
    max(total_amount) AS max_total_amount, max(passenger_count) AS max_passenger_count
FROM yellow_tripdata GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""

TRIPS_WITH_ZONES_SQL = """
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
    concat(pu.borough, ' / ', pu.zone) AS pickup_loc, concat(dz.borough, ' / ', dz.zone) AS dropoff_loc
FROM yellow_tripdata t
JOIN taxi_zones pu ON t.PULocationID = pu.locationid
JOIN taxi_zones dz ON t.DOLocationID = dz.locationid
"""

DAILY_PICKUP_STATS_SQL = _over_fact("""
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, pickup_location_id, count(*) AS trips,
    sum(total_amount) AS revenue, max(fare_amount) AS max_fare, avg(passenger_count) AS avg_passengers
FROM fact GROUP BY 1, 2, 3
""")

HOURLY_DEMAND_PROFILE_SQL = _over_fact("""
SELECT service_type, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
    count(*) AS trips, avg(fare_amount) AS avg_fare
FROM fact GROUP BY 1, 2, 3
""")

ZONE_PAIR_FLOWS_SQL = _over_fact("""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, pickup_location_id, dropoff_location_id,
    count(*) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance
FROM fact GROUP BY 1, 2, 3
""")

TOP_ROUTES_PER_MONTH_SQL = _over_fact("""
SELECT * FROM (
    SELECT service_type, month, pickup_location_id, dropoff_location_id, trips,
        CAST(rank() OVER (PARTITION BY service_type, month ORDER BY trips DESC) AS INTEGER) AS rank
    FROM (SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
              pickup_location_id, dropoff_location_id, count(*) AS trips
          FROM fact WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
          GROUP BY 1, 2, 3, 4)
) WHERE rank <= 10
""")

BOROUGH_FLOWS_SQL = _over_fact("""
SELECT service_type, pu.borough AS pickup_borough, dz.borough AS dropoff_borough, count(*) AS trips,
    sum(total_amount) AS revenue
FROM fact JOIN taxi_zones pu ON pickup_location_id = pu.locationid
JOIN taxi_zones dz ON dropoff_location_id = dz.locationid
GROUP BY 1, 2, 3
""")

PAYMENT_MIX_BY_MONTH_SQL = _over_fact("""
SELECT *, trips / sum(trips) OVER (PARTITION BY service_type, month) AS share FROM (
    SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, payment_type_name,
        count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips
    FROM fact GROUP BY 1, 2, 3)
""")

TIP_RATE_BY_ZONE_SQL = _over_fact("""
SELECT service_type, pickup_location_id, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped,
    avg(CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE)) AS avg_tip_rate
FROM fact WHERE payment_type = 1 AND fare_amount > 0 GROUP BY 1, 2
""")

TRIP_DURATION_STATS_SQL = _over_fact("""
SELECT service_type, pickup_location_id,
    count(*) FILTER (WHERE m >= 0) AS trips, count(*) FILTER (WHERE m < 0) AS negative,
    min(m) FILTER (WHERE m >= 0) AS min_minutes, max(m) FILTER (WHERE m >= 0) AS max_minutes,
    avg(m) FILTER (WHERE m >= 0) AS avg_minutes
FROM (SELECT *, epoch_us(dropoff_datetime - pickup_datetime) / 60000000.0 AS m FROM fact)
GROUP BY 1, 2
""")

AVERAGE_SPEED_BY_HOUR_SQL = _over_fact("""
SELECT service_type, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
    sum(CAST(trip_distance AS DOUBLE)) / sum(epoch_us(dropoff_datetime - pickup_datetime) / 3600000000.0) AS mph
FROM fact WHERE trip_distance > 0 AND dropoff_datetime > pickup_datetime GROUP BY 1, 2
""")

VENDOR_MONTHLY_SHARE_SQL = _over_fact("""
SELECT *, trips / sum(trips) OVER (PARTITION BY service_type, month) AS share FROM (
    SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, vendor_id,
        any_value(vendor_name) AS vendor_name, count(*) AS trips
    FROM fact GROUP BY 1, 2, 3)
""")

MONTHLY_REVENUE_PER_LOCATION_SQL = _over_fact("""
SELECT pickup_location_id, any_value(z.zone) AS revenue_zone, service_type,
    CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
    sum(fare_amount) AS revenue_monthly_fare, sum(total_amount) AS revenue_monthly_total_amount,
    sum(tip_amount) AS revenue_monthly_tip, count(*) AS total_monthly_trips,
    avg(trip_distance) AS avg_monthly_trip_distance
FROM fact JOIN taxi_zones z ON pickup_location_id = z.locationid
GROUP BY pickup_location_id, service_type, revenue_month
""")

BUSIEST_DAY_PER_MONTH_SQL = _over_fact("""
SELECT service_type, CAST(date_trunc('month', d) AS DATE) AS month,
    arg_min(d, (-n, d)) AS busiest_date, max(n) AS busiest_trips, sum(n) AS month_trips
FROM (SELECT service_type, CAST(pickup_datetime AS DATE) AS d, count(*) AS n FROM fact
      WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2
""")

CUMULATIVE_TRIPS_BY_DAY_SQL = _over_fact("""
SELECT service_type, pickup_date, trips, revenue,
    sum(trips) OVER (PARTITION BY service_type ORDER BY pickup_date) AS cum_trips,
    sum(revenue) OVER (PARTITION BY service_type ORDER BY pickup_date) AS cum_revenue
FROM (SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
          sum(total_amount) AS revenue
      FROM fact WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
""")

ROLLING_7DAY_TRIPS_PER_ZONE_SQL = _over_fact("""
SELECT a.pickup_location_id, a.pickup_date, a.trips, sum(b.trips) AS trips_7d
FROM (SELECT pickup_location_id, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
      FROM fact WHERE pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1, 2) a
JOIN (SELECT pickup_location_id, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
      FROM fact WHERE pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1, 2) b
  ON a.pickup_location_id = b.pickup_location_id
 AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY 1, 2, 3
""")

ZONE_RANK_BY_REVENUE_SQL = _over_fact("""
SELECT *, CAST(dense_rank() OVER (PARTITION BY service_type, month ORDER BY revenue DESC) AS INTEGER) AS dense_rank
FROM (SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, pickup_location_id,
          sum(total_amount) AS revenue
      FROM fact WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2, 3)
""")

MONTH_OVER_MONTH_GROWTH_SQL = _over_fact("""
WITH m AS (SELECT pickup_location_id, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips
           FROM fact WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2)
SELECT a.pickup_location_id, a.month, a.trips, coalesce(b.trips, 0) AS prev_trips,
    CASE WHEN coalesce(b.trips, 0) <> 0 THEN (a.trips - b.trips) / b.trips END AS growth
FROM m a LEFT JOIN m b ON a.pickup_location_id = b.pickup_location_id AND b.month = a.month - INTERVAL 1 MONTH
""")

PEAK_HOUR_PER_ZONE_SQL = _over_fact("""
SELECT service_type, pickup_location_id, CAST(arg_min(h, (-n, h)) AS INTEGER) AS peak_hour, max(n) AS peak_trips,
    sum(n) AS trips
FROM (SELECT service_type, pickup_location_id, hour(pickup_datetime) AS h, count(*) AS n
      FROM fact WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1, 2
""")

ZONE_REVENUE_SHARE_WITHIN_BOROUGH_SQL = _over_fact("""
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY month, borough) <> 0
    THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month, borough) AS DOUBLE) END AS share
FROM (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, z.borough, pickup_location_id,
          sum(total_amount) AS revenue
      FROM fact JOIN taxi_zones z ON pickup_location_id = z.locationid GROUP BY 1, 2, 3)
""")

SERVICE_SHARE_BY_BOROUGH_SQL = _over_fact("""
SELECT *, green_trips / (green_trips + yellow_trips) AS green_share
FROM (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, z.borough,
          count(*) FILTER (WHERE service_type = 'green') AS green_trips,
          count(*) FILTER (WHERE service_type = 'yellow') AS yellow_trips
      FROM fact JOIN taxi_zones z ON pickup_location_id = z.locationid GROUP BY 1, 2)
""")

UNKNOWN_ZONE_TRIPS_SQL = _over_fact("""
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips,
    count(*) FILTER (WHERE pickup_location_id IN (264, 265) OR dropoff_location_id IN (264, 265)) AS unknown_trips,
    count(*) FILTER (WHERE pickup_location_id NOT IN (SELECT locationid FROM taxi_zones) OR pickup_location_id IS NULL
        OR dropoff_location_id NOT IN (SELECT locationid FROM taxi_zones) OR dropoff_location_id IS NULL) AS unlisted_trips
FROM fact GROUP BY 1, 2
""")

DAILY_ZONE_ANOMALIES_SQL = _over_fact("""
WITH d AS (SELECT pickup_location_id, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
           FROM fact WHERE pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1, 2),
s AS (SELECT a.pickup_location_id, a.pickup_date, a.trips,
          coalesce(sum(b.trips), 0) / 28.0 AS mean_28d,
          sqrt(greatest(coalesce(sum(b.trips * b.trips), 0) / 28.0 - pow(coalesce(sum(b.trips), 0) / 28.0, 2), 0)) AS std_28d
      FROM d a LEFT JOIN d b ON a.pickup_location_id = b.pickup_location_id
          AND b.pickup_date >= a.pickup_date - INTERVAL 28 DAY AND b.pickup_date < a.pickup_date
      GROUP BY 1, 2, 3)
SELECT *, CASE WHEN std_28d <> 0 THEN (trips - mean_28d) / std_28d END AS z,
    CASE WHEN std_28d <> 0 THEN (trips - mean_28d) / std_28d > 3 END AS anomaly
FROM s
""")

MONTHLY_REVENUE_RESTATEMENTS_SQL = """
WITH raw AS (
    SELECT 'green' AS service_type, VendorID, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff, PULocationID,
        DOLocationID, round(passenger_count)::INTEGER AS passengers, trip_distance::DECIMAL(18,3) AS distance,
        fare_amount::DECIMAL(18,3) AS fare, total_amount::DECIMAL(18,3) AS total, source_file FROM green_tripdata
    UNION ALL
    SELECT 'yellow', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
        passenger_count::INTEGER, trip_distance::DECIMAL(18,3), fare_amount::DECIMAL(18,3), total_amount::DECIMAL(18,3),
        source_file FROM yellow_tripdata
), trips AS (
    SELECT * EXCLUDE (source_file), min(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}')) AS file_month
    FROM raw WHERE VendorID IS NOT NULL GROUP BY ALL
), added AS (
    SELECT service_type, CAST(date_trunc('month', pickup) AS DATE) AS pickup_month, CAST(file_month || '-01' AS DATE) AS file_month,
        count(*) AS trips_added, sum(total) AS revenue_added
    FROM trips GROUP BY ALL
)
SELECT *, sum(trips_added) OVER w AS trips_to_date, sum(revenue_added) OVER w AS revenue_to_date
FROM added WINDOW w AS (PARTITION BY service_type, pickup_month ORDER BY file_month)
"""
