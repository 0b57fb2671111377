"""The trip star schema: fact table, zone and vendor dimensions, and their tests.

``fact_trips`` tags and unions the staged feeds, removes repeated trips by a
ten-column key with one grouping (one shuffle), then computes the surrogate
key and labels on the already-deduplicated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.expressions import (
    payment_type_name,
    surrogate_key,
    text_of,
    vendor_name,
)
from tollgate.operators.dedup import dedup_min
from tollgate.operators.quality import Test, quality_report
from tollgate.operators.releases import publish
from tollgate.operators.sinks import replace_table
from tollgate.operators.staging import STAGED_COLUMNS, stage_trips, tag_service, union_trips
from tollgate.session import run_folder, warehouse
from tollgate.sources.tables import green_trips, taxi_zones, yellow_trips

# The ten columns that make two staged rows the same trip, in hashing order.
TRIP_KEY = [
    "service_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
    "dropoff_location_id", "passenger_count", "trip_distance", "fare_amount", "total_amount",
]
# Every other staged column, each reduced to its minimum over a trip's rows.
TRIP_MINIMA = [c for c in STAGED_COLUMNS if c not in TRIP_KEY]

FACT_COLUMNS = ["trip_id", "vendor_name", "payment_type_name", "service_type"] + STAGED_COLUMNS

# Development sample: pickups in the first month of 2019.
DEV_WINDOW = ("2019-01-01 00:00:00", "2019-02-01 00:00:00")


def staged_trips(green_raw: DataFrame, yellow_raw: DataFrame, by_name: bool = True,
                 window: tuple[str, str] | None = None, lenient: bool = False) -> DataFrame:
    """Both feeds staged and tagged with their service, green first."""
    green = tag_service(stage_trips(green_raw, "green", lenient, window), "green")
    yellow = tag_service(stage_trips(yellow_raw, "yellow", lenient, window), "yellow")
    return union_trips(green, yellow, by_name)


def label_trips(deduped: DataFrame, *extra: str) -> DataFrame:
    """Surrogate key and labels, computed after deduplication; ``extra`` columns are kept."""
    key_types = dict((f.name, f.dataType.simpleString()) for f in deduped.schema.fields)
    key_text = [text_of(F.col(c), key_types[c]) for c in TRIP_KEY]
    return deduped.select(
        surrogate_key(key_text).alias("trip_id"),
        vendor_name("vendor_id").alias("vendor_name"),
        payment_type_name("payment_type").alias("payment_type_name"),
        "service_type",
        *STAGED_COLUMNS,
        *extra,
    )


def fact_trips(green_raw: DataFrame, yellow_raw: DataFrame, by_name: bool = True,
               window: tuple[str, str] | None = None, lenient: bool = False) -> DataFrame:
    """One row per distinct trip of both services, with ``trip_id`` and labels.

    ``by_name=False`` unions the staged feeds by position, as older builds did,
    which moves yellow's surcharge into ``ehail_fee``. ``window`` keeps pickups
    in ``[start, end)`` before deduplication.
    """
    staged = staged_trips(green_raw, yellow_raw, by_name, window, lenient)
    return label_trips(dedup_min(staged, TRIP_KEY, TRIP_MINIMA))


def dim_zones(zones: DataFrame) -> DataFrame:
    return zones.select(
        F.col("locationid").cast("int").alias("location_id"),
        F.col("borough").cast("string").alias("borough"),
        F.col("zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def dim_vendors(staged: DataFrame) -> DataFrame:
    """Each distinct vendor id of the staged rows, with its name."""
    return staged.select("vendor_id").distinct().select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))


# The fourteen declared tests of the star schema.
STAR_TESTS = [
    Test("dim_zones", "location_id", "unique"),
    Test("dim_zones", "location_id", "not_null"),
    Test("dim_vendors", "vendor_id", "unique"),
    Test("dim_vendors", "vendor_id", "not_null"),
    Test("fact_trips", "trip_id", "unique"),
    Test("fact_trips", "trip_id", "not_null"),
    Test("fact_trips", "service_type", "accepted_values", ("green", "yellow")),
    Test("fact_trips", "service_type", "not_null"),
    Test("fact_trips", "vendor_id", "not_null"),
    Test("fact_trips", "pickup_location_id", "relationships", parent="dim_zones", parent_field="location_id"),
    Test("fact_trips", "dropoff_location_id", "relationships", parent="dim_zones", parent_field="location_id"),
    Test("fact_trips", "pickup_datetime", "not_null"),
    Test("fact_trips", "total_amount", "not_null"),
    Test("fact_trips", "payment_type", "accepted_values", (1, 2, 3, 4, 5)),
]


def build_star(spark: SparkSession, green_raw: DataFrame, yellow_raw: DataFrame, zones: DataFrame,
               folder: str, window: tuple[str, str] | None = None) -> DataFrame:
    """Write dim_zones, dim_vendors and fact_trips under ``folder``, then test the written tables."""
    staged = staged_trips(green_raw, yellow_raw, True, window)
    zones_t = replace_table(dim_zones(zones), f"{folder}/dim_zones")
    vendors_t = replace_table(dim_vendors(staged), f"{folder}/dim_vendors")
    fact_t = replace_table(label_trips(dedup_min(staged, TRIP_KEY, TRIP_MINIMA)), f"{folder}/fact_trips")
    tables = {"dim_zones": zones_t, "dim_vendors": vendors_t, "fact_trips": fact_t}
    return quality_report(spark, tables, STAR_TESTS)


def fact_from_dir(spark: SparkSession, data_dir: str, by_name: bool = True,
                  window: tuple[str, str] | None = None) -> DataFrame:
    """The fact table computed from a data folder's raw feeds (not written)."""
    return fact_trips(green_trips(spark, data_dir), yellow_trips(spark, data_dir), by_name, window)


def fact_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, fully replace the stored ``fact_trips`` table, and return the stored table.

    Readers of the current release see the old table until the new one is complete.
    """
    return publish(fact_from_dir(spark, data_dir), f"{warehouse(spark)}/fact_trips")


def fact_trips_dev_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_from_dir(spark, data_dir, window=DEV_WINDOW)


def fact_trips_positional_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_from_dir(spark, data_dir, by_name=False)


def build_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema (dim_zones, dim_vendors, fact_trips) to a new folder and test it there."""
    folder = run_folder(spark, "star")
    return build_star(spark, green_trips(spark, data_dir), yellow_trips(spark, data_dir),
                      taxi_zones(spark, data_dir), folder)


# The fact table in DuckDB SQL over the raw tables, used to check the Spark plan.
FACT_TRIPS_SQL = """
WITH staged AS (
    SELECT 'green' AS service_type,
        CAST(VendorID AS INTEGER) AS vendor_id,
        CAST(round(RatecodeID) AS INTEGER) AS rate_code_id,
        CAST(PULocationID AS INTEGER) AS pickup_location_id,
        CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
        lpep_pickup_datetime AS pickup_datetime,
        lpep_dropoff_datetime AS dropoff_datetime,
        store_and_fwd_flag,
        CAST(round(passenger_count) AS INTEGER) AS passenger_count,
        CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
        CAST(round(trip_type) AS INTEGER) AS trip_type,
        CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount,
        CAST(extra AS DECIMAL(18,3)) AS extra,
        CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax,
        CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
        CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
        CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee,
        CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
        CAST(total_amount AS DECIMAL(18,3)) AS total_amount,
        CAST(round(payment_type) AS INTEGER) AS payment_type
    FROM green_tripdata WHERE VendorID IS NOT NULL
    UNION ALL
    SELECT 'yellow',
        CAST(VendorID AS INTEGER), CAST(RatecodeID AS INTEGER), CAST(PULocationID AS INTEGER),
        CAST(DOLocationID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag,
        CAST(passenger_count AS INTEGER), CAST(trip_distance AS DECIMAL(18,3)), 1,
        CAST(fare_amount AS DECIMAL(18,3)), CAST(extra AS DECIMAL(18,3)), CAST(mta_tax AS DECIMAL(18,3)),
        CAST(tip_amount AS DECIMAL(18,3)), CAST(tolls_amount AS DECIMAL(18,3)), CAST(0 AS DECIMAL(18,3)),
        CAST(improvement_surcharge AS DECIMAL(18,3)), CAST(total_amount AS DECIMAL(18,3)),
        CAST(payment_type AS INTEGER)
    FROM yellow_tripdata WHERE VendorID IS NOT NULL
),
dedup AS (
    SELECT service_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
        dropoff_location_id, passenger_count, trip_distance, fare_amount, total_amount,
        min(rate_code_id) AS rate_code_id, min(store_and_fwd_flag) AS store_and_fwd_flag,
        min(trip_type) AS trip_type, min(extra) AS extra, min(mta_tax) AS mta_tax,
        min(tip_amount) AS tip_amount, min(tolls_amount) AS tolls_amount, min(ehail_fee) AS ehail_fee,
        min(improvement_surcharge) AS improvement_surcharge, min(payment_type) AS payment_type
    FROM staged
    GROUP BY service_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
        dropoff_location_id, passenger_count, trip_distance, fare_amount, total_amount
)
SELECT
    md5(concat_ws('-',
        coalesce(service_type, '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(vendor_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
        coalesce(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(pickup_location_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(dropoff_location_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(passenger_count AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(trip_distance AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(fare_amount AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(total_amount AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trip_id,
    CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
        WHEN 4 THEN 'Unknown Vendor' END AS vendor_name,
    CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
        WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_name,
    service_type, vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
    dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type
FROM dedup
"""


# The fourteen data tests over the star schema in DuckDB SQL, used to check the Spark plan.
BUILD_STAR_SQL = "WITH fact AS (" + FACT_TRIPS_SQL + """),
dim_zones AS (SELECT CAST(locationid AS INTEGER) AS location_id FROM taxi_zones),
dim_vendors AS (SELECT DISTINCT vendor_id FROM fact)
SELECT 'dim_zones' AS model, 'location_id' AS column_name, 'unique' AS test,
    (SELECT count(*) FROM (SELECT location_id FROM dim_zones WHERE location_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'dim_zones', 'location_id', 'not_null', (SELECT count(*) FROM dim_zones WHERE location_id IS NULL)
UNION ALL SELECT 'dim_vendors', 'vendor_id', 'unique', (SELECT count(*) FROM (SELECT vendor_id FROM dim_vendors
    WHERE vendor_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_vendors', 'vendor_id', 'not_null', (SELECT count(*) FROM dim_vendors WHERE vendor_id IS NULL)
UNION ALL SELECT 'fact_trips', 'trip_id', 'unique', (SELECT count(*) FROM (SELECT trip_id FROM fact
    WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_trips', 'trip_id', 'not_null', (SELECT count(*) FROM fact WHERE trip_id IS NULL)
UNION ALL SELECT 'fact_trips', 'service_type', 'accepted_values', (SELECT count(DISTINCT service_type) FROM fact
    WHERE service_type NOT IN ('green', 'yellow'))
UNION ALL SELECT 'fact_trips', 'service_type', 'not_null', (SELECT count(*) FROM fact WHERE service_type IS NULL)
UNION ALL SELECT 'fact_trips', 'vendor_id', 'not_null', (SELECT count(*) FROM fact WHERE vendor_id IS NULL)
UNION ALL SELECT 'fact_trips', 'pickup_location_id', 'relationships', (SELECT count(*) FROM fact
    WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT location_id FROM dim_zones))
UNION ALL SELECT 'fact_trips', 'dropoff_location_id', 'relationships', (SELECT count(*) FROM fact
    WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT location_id FROM dim_zones))
UNION ALL SELECT 'fact_trips', 'pickup_datetime', 'not_null', (SELECT count(*) FROM fact WHERE pickup_datetime IS NULL)
UNION ALL SELECT 'fact_trips', 'total_amount', 'not_null', (SELECT count(*) FROM fact WHERE total_amount IS NULL)
UNION ALL SELECT 'fact_trips', 'payment_type', 'accepted_values', (SELECT count(DISTINCT payment_type) FROM fact
    WHERE payment_type NOT IN (1, 2, 3, 4, 5))
"""

# The development build: staged rows restricted to January 2019 pickups before deduplication.
FACT_TRIPS_DEV_WINDOW_SQL = FACT_TRIPS_SQL.replace(
    "FROM staged\n",
    "FROM staged WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2019-02-01'\n")

# The positional build: yellow's improvement surcharge lands in ehail_fee and its 0 e-hail fee in
# improvement_surcharge.
FACT_TRIPS_POSITIONAL_SQL = FACT_TRIPS_SQL.replace(
    "CAST(tolls_amount AS DECIMAL(18,3)), CAST(0 AS DECIMAL(18,3)),\n"
    "        CAST(improvement_surcharge AS DECIMAL(18,3)), CAST(total_amount AS DECIMAL(18,3)),",
    "CAST(tolls_amount AS DECIMAL(18,3)), CAST(improvement_surcharge AS DECIMAL(18,3)),\n"
    "        CAST(0 AS DECIMAL(18,3)), CAST(total_amount AS DECIMAL(18,3)),")
