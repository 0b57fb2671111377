"""Replacing the published fact table by a new build, with notes on what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.expressions import file_month
from tollgate.operators.releases import publish
from tollgate.plans.marts import FACT_COLUMNS, FACT_TRIPS_POSITIONAL_SQL, FACT_TRIPS_SQL, fact_trips
from tollgate.session import run_folder
from tollgate.sources.tables import green_trips, yellow_trips

LAST_OLD_MONTH = "2020-11"
# Where two trips have one id, these are equal too: the id is made from them to the last digit, or they follow from those.
# Times are not among them, as the id leaves out fractions of a second.
FIXED_BY_ID = ["vendor_id", "vendor_name", "pickup_location_id", "dropoff_location_id", "passenger_count", "trip_distance", "fare_amount", "total_amount"]


def release_notes(old: DataFrame, new: DataFrame, key: str = "trip_id", group: str = "service_type") -> DataFrame:
    """service_type, change, column_name and trips: how many trips were added, removed, or changed in each column.

    NULL equals NULL. A trip counts once for each changed column; what didn't happen has no row. The releases are
    joined once and every column's changes are counted in the same pass.
    """
    columns = [c for c in new.columns if c != key]
    left = old.select(F.col(key).alias("old_key"), *[F.col(c).alias(f"old_{c}") for c in columns])
    both = new.join(left, new[key] == left["old_key"], "full")
    added, removed = F.col("old_key").isNull(), F.col(key).isNull()
    counts = both.groupBy(F.coalesce(group, f"old_{group}").alias(group)).agg(
        F.count_if(added).alias("added"), F.count_if(removed).alias("removed"),
        *[F.count_if(~added & ~removed & ~F.col(c).eqNullSafe(F.col(f"old_{c}"))).alias(f"changed_{c}") for c in columns])
    notes = [("added", None, "added"), ("removed", None, "removed"), *(("changed", c, f"changed_{c}") for c in columns)]
    listed = F.array(*[F.struct(F.lit(change).alias("change"), F.lit(column).cast("string").alias("column_name"), F.col(count).alias("trips"))
                       for change, column, count in notes])
    return counts.select(group, F.explode(listed).alias("note")).select(group, "note.*").where("trips > 0")


def release_fact_trips(green: DataFrame, yellow: DataFrame, table: str) -> DataFrame:
    """Publish the fact table as it used to be built, then the corrected build over all files; return the release notes.

    The old build binds the fee columns by position and ends with the files of ``LAST_OLD_MONTH``. It stays stored, so
    that it can be made current again.
    """
    early = file_month("source_file") <= LAST_OLD_MONTH
    old = publish(fact_trips(green.where(early), yellow.where(early), by_name=False), table)
    new = publish(fact_trips(green, yellow), table)
    return release_notes(*(r.drop(*FIXED_BY_ID).withColumn("trip_id", F.unhex("trip_id")) for r in (old, new)))


def release_fact_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_fact_trips(green_trips(spark, data_dir), yellow_trips(spark, data_dir), f"{run_folder(spark, 'releases')}/fact_trips")


_CHANGES = "\nUNION ALL ".join(
    f"SELECT n.service_type, 'changed' AS change, '{c}' AS column_name FROM n JOIN o USING (trip_id) WHERE n.{c} IS DISTINCT FROM o.{c}"
    for c in FACT_COLUMNS if c != "trip_id")
_EARLY_FACTS_SQL = FACT_TRIPS_POSITIONAL_SQL.replace(
    "WHERE VendorID IS NOT NULL", f"WHERE VendorID IS NOT NULL AND regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}') <= '{LAST_OLD_MONTH}'")
RELEASE_FACT_TRIPS_SQL = f"""
WITH o AS ({_EARLY_FACTS_SQL}), n AS ({FACT_TRIPS_SQL})
SELECT service_type, change, column_name, count(*) AS trips FROM (
    SELECT service_type, 'added' AS change, CAST(NULL AS VARCHAR) AS column_name FROM n WHERE trip_id NOT IN (SELECT trip_id FROM o)
    UNION ALL SELECT service_type, 'removed', NULL FROM o WHERE trip_id NOT IN (SELECT trip_id FROM n)
    UNION ALL {_CHANGES})
GROUP BY ALL
"""
