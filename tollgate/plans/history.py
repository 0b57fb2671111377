"""Every delivered version of a corrected trip, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.expressions import file_month
from tollgate.operators.dedup import dedup_min
from tollgate.operators.sinks import replace_table
from tollgate.operators.staging import stage_trips, tag_service
from tollgate.plans.marts import FACT_TRIPS_SQL, TRIP_KEY, TRIP_MINIMA, label_trips
from tollgate.plans.occupancy import ONE_TRIP
from tollgate.session import run_folder
from tollgate.sources.tables import green_trips, yellow_trips


def trip_version_history(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """One row per fact row: its version number, when it was valid (valid_to: until the next version) and whether it is current.

    Fact rows of the same vendor, times and places are versions of one trip, in the order of the first file month that delivered
    them, then of total and id. A version sent again later changes nothing, so files may be added in any steps.
    Summing the current rows counts each trip once, at its latest fare.
    """
    month = F.regexp_replace(file_month("source_file"), "-", "").cast("int")
    staged = [tag_service(stage_trips(raw, service, extra={"file_number": month}), service) for service, raw in (("green", green_raw), ("yellow", yellow_raw))]
    merged = dedup_min(staged[0].unionByName(staged[1]), TRIP_KEY, [*TRIP_MINIMA, "file_number"])
    facts = label_trips(merged, "file_number").withColumn("valid_from", F.to_date(F.col("file_number").cast("string"), "yyyyMM"))
    # The versions of one trip are few; a window never holds more than those.
    versions = Window.partitionBy(*ONE_TRIP).orderBy("valid_from", "total_amount", "trip_id")
    valid_to = F.lead("valid_from").over(versions)
    return facts.select("trip_id", "service_type", "total_amount", F.row_number().over(versions).alias("version"), "valid_from",
                        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def trip_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as a table and return it."""
    return replace_table(trip_version_history(green_trips(spark, data_dir), yellow_trips(spark, data_dir)), f"{run_folder(spark, 'history')}/trip_versions")


_MONTH_SQL = ", regexp_extract(source_file, '[0-9]{4}-[0-9]{2}') AS file_month"
_FACTS_WITH_MONTH_SQL = (
    FACT_TRIPS_SQL.replace("AS payment_type\n    FROM green_tripdata", f"AS payment_type{_MONTH_SQL}\n    FROM green_tripdata")
    .replace("CAST(payment_type AS INTEGER)\n    FROM yellow_tripdata", f"CAST(payment_type AS INTEGER){_MONTH_SQL}\n    FROM yellow_tripdata")
    .replace("min(payment_type) AS payment_type", "min(payment_type) AS payment_type, min(file_month) AS file_month")
    .replace("payment_type\nFROM dedup", "payment_type, file_month\nFROM dedup"))
TRIP_VERSION_HISTORY_SQL = f"""
SELECT trip_id, service_type, total_amount, row_number() OVER w AS version, CAST(file_month || '-01' AS DATE) AS valid_from,
    lead(CAST(file_month || '-01' AS DATE)) OVER w AS valid_to, row_number() OVER w = count(*) OVER (PARTITION BY {', '.join(ONE_TRIP)}) AS is_current
FROM ({_FACTS_WITH_MONTH_SQL}) WINDOW w AS (PARTITION BY {', '.join(ONE_TRIP)} ORDER BY file_month, total_amount, trip_id)
"""
