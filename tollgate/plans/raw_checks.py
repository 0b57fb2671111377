"""Checks over the raw typed trip feeds: lateness, repeats, corrections, domains and sums.

Each check reads both services through one column mapping, so the checks see
a single ``service`` column and common names for the pickup and dropoff times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.expressions import file_month
from tollgate.operators.joins import bounded_broadcast
from tollgate.operators.sinks import replace_table
from tollgate.session import run_folder
from tollgate.sources.tables import green_trips, taxi_zones, yellow_trips

TIMES = {"yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
         "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime")}


def with_service(raw: DataFrame, service: str) -> DataFrame:
    pickup, dropoff = TIMES[service]
    return raw.select(F.lit(service).alias("service"), F.col(pickup).alias("pickup_datetime"),
                      F.col(dropoff).alias("dropoff_datetime"), *[c for c in raw.columns if c not in (pickup, dropoff)])


def both_services(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The named columns of both feeds, with ``service``; columns a feed lacks are NULL."""
    parts = []
    for service, reader in (("yellow", yellow_trips), ("green", green_trips)):
        df = with_service(reader(spark, data_dir), service)
        parts.append(df.select("service", *[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns]))
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def late_rows_report(trips: DataFrame) -> DataFrame:
    fm = file_month("source_file")
    start = F.to_date(F.concat(fm, F.lit("-01"))).cast("timestamp_ntz")
    nxt = F.add_months(F.to_date(F.concat(fm, F.lit("-01"))), 1).cast("timestamp_ntz")
    p = F.col("pickup_datetime")
    return (trips.groupBy("service", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((p >= start) & (p < nxt)).alias("in_month"),
        F.count_if(p < start).alias("before_month"),
        F.count_if(p >= nxt).alias("after_month"),
        F.min(p).alias("min_pickup"), F.max(p).alias("max_pickup"))
        .select("service", "source_file", fm.alias("file_month"), "rows", "in_month", "before_month", "after_month",
                "min_pickup", "max_pickup"))


def late_rows_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rows_report(both_services(spark, data_dir, ["source_file", "pickup_datetime"]))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: rows, distinct rows, repeats, and rows already sent in an earlier month's file.

    Rows are grouped by all their columns (exact, NULL equal to NULL), each
    service on its own columns, first within a file and then across files.
    """
    parts = []
    for service, reader in (("yellow", yellow_trips), ("green", green_trips)):
        raw = reader(spark, data_dir)
        content = [c for c in raw.columns if c != "source_file"]
        per_file = (raw.groupBy(*content, "source_file").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("__fm", F.regexp_replace(file_month("source_file"), "-", "").cast("int")))
        first = per_file.groupBy(*content).agg(F.min("__fm").alias("__first"))
        joined = per_file.join(first, [per_file[c].eqNullSafe(first[c]) for c in content])
        parts.append(joined.groupBy("source_file").agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(F.col("__first") < F.col("__fm"), F.col("n")).otherwise(0)).alias("resent_rows"))
            .select(F.lit(service).alias("service"), "source_file", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeats"),
                    F.col("resent_rows").cast("bigint").alias("resent_rows")))
    return parts[0].unionByName(parts[1])


def fare_corrections(yellow: DataFrame) -> DataFrame:
    keys = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
    return (yellow.groupBy(*keys).agg(
        F.count_distinct("fare_amount").alias("fare_versions"), F.count(F.lit(1)).alias("rows"),
        F.min("fare_amount").alias("min_fare"), F.max("fare_amount").alias("max_fare"),
        F.count_distinct("source_file").alias("files"))
        .where(F.col("fare_versions") >= 2))


def fare_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_corrections(yellow_trips(spark, data_dir))


# Plausibility rules, in the order reasons are listed.
SPAN_START, SPAN_END = "2019-01-01 00:00:00", "2021-01-01 00:00:00"


def implausible_trips(trips: DataFrame, zones: DataFrame, pickup: str = "pickup_datetime",
                      dropoff: str = "dropoff_datetime") -> DataFrame:
    """Every input row with the names of the plausibility rules it breaks (empty if none)."""
    ids = bounded_broadcast(zones.select(F.col("locationid").cast("bigint").alias("__zid")).distinct())
    flagged = (trips.join(ids.withColumnRenamed("__zid", "__pu"), F.col("PULocationID") == F.col("__pu"), "left")
               .join(ids.withColumnRenamed("__zid", "__do"), F.col("DOLocationID") == F.col("__do"), "left"))
    p, d = F.col(pickup), F.col(dropoff)
    rules = [
        ("dropoff_before_pickup", d < p),
        ("pickup_out_of_span", (p < F.lit(SPAN_START).cast("timestamp_ntz")) | (p >= F.lit(SPAN_END).cast("timestamp_ntz"))),
        ("negative_total", F.col("total_amount") < 0),
        ("unknown_zone", F.col("__pu").isNull() | F.col("__do").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))
    return flagged.withColumn("reasons", reasons).drop("__pu", "__do")


def implausible_trips_quarantine(spark: SparkSession, feeds: dict[str, DataFrame], zones: DataFrame, folder: str) -> DataFrame:
    """Write rows breaking a rule to ``folder/quarantine`` and each feed's other rows, unchanged, to ``folder/passed/<service>``.

    ``feeds`` maps a service to its raw feed. The rules are cheap expressions, so each output is its own pass over the
    input rather than a cached copy of the whole input.
    """
    quarantined = []
    for service, raw in feeds.items():
        pickup, dropoff = TIMES[service]
        flagged = implausible_trips(raw, zones, pickup, dropoff)
        quarantined.append(flagged.where(F.size("reasons") > 0).select(
            F.lit(service).alias("service"), "source_file", F.col(pickup).alias("pickup_datetime"),
            F.col(dropoff).alias("dropoff_datetime"), "PULocationID", "DOLocationID", "total_amount", "reasons"))
        replace_table(flagged.where(F.size("reasons") == 0).select(*raw.columns), f"{folder}/passed/{service}")
    return replace_table(reduce(DataFrame.unionByName, quarantined), f"{folder}/quarantine")


def implausible_trips_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = {"yellow": yellow_trips(spark, data_dir), "green": green_trips(spark, data_dir)}
    return implausible_trips_quarantine(spark, feeds, taxi_zones(spark, data_dir), run_folder(spark, "plausibility"))


# Accepted code values of the raw feeds, per column.
DOMAINS = {
    "VendorID": [1, 2, 4],
    "RatecodeID": [1, 2, 3, 4, 5, 6],
    "payment_type": [1, 2, 3, 4, 5, 6],
    "store_and_fwd_flag": ["Y", "N"],
    "trip_type": [1, 2],
}


def _code_text(c: Column, data_type: str) -> Column:
    if data_type in ("double", "float"):
        return F.when(c == F.floor(c), F.floor(c).cast("bigint").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def raw_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for service, reader in (("yellow", yellow_trips), ("green", green_trips)):
        raw = reader(spark, data_dir)
        checked = [c for c in DOMAINS if c in raw.columns]
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in checked:
            col = F.col(c)
            out = col.isNotNull() & ~col.isin(DOMAINS[c])
            aggs += [F.count_if(col.isNull()).alias(f"{c}__nulls"), F.count_if(out).alias(f"{c}__out"),
                     F.array_sort(F.collect_set(F.when(out, _code_text(col, raw.schema[c].dataType.simpleString()))))
                     .alias(f"{c}__bad")]
        wide = raw.agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}__nulls`, `{c}__out`, `{c}__bad`" for c in checked)
        parts.append(wide.selectExpr(
            f"'{service}' AS service", f"stack({len(checked)}, {stack}) AS (column_name, nulls, out_of_domain, distinct_bad)",
            "__rows AS rows").select("service", "column_name", "rows", "nulls", "out_of_domain", "distinct_bad"))
    return parts[0].unionByName(parts[1])


def refunds_report(trips: DataFrame) -> DataFrame:
    neg = F.col("total_amount") < 0
    return (trips.groupBy("service", "VendorID", file_month("source_file").alias("file_month"))
            .agg(F.count_if(neg).alias("refunds"), F.sum(F.when(neg, F.col("total_amount"))).alias("refunded"),
                 F.count(F.lit(1)).alias("__rows"))
            .where(F.col("refunds") > 0)
            .select("service", "VendorID", "file_month", "refunds", "refunded",
                    (F.col("refunds") / F.col("__rows")).alias("share")))


def refunds_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refunds_report(both_services(spark, data_dir, ["VendorID", "source_file", "total_amount"]))


FARE_COMPONENTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                   "congestion_surcharge", "ehail_fee"]


def fare_component_check(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    components = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in FARE_COMPONENTS), F.lit(0.0))
    diff = F.col("total_amount") - F.col("__components")
    return (trips.withColumn("__components", components)
            .where(F.abs(diff) > tolerance)
            .select("service", "source_file", "pickup_datetime", "total_amount",
                    F.round("__components", 2).alias("components"), F.round(diff, 2).alias("difference")))


def fare_component_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_component_check(both_services(spark, data_dir, ["source_file", "pickup_datetime", "total_amount"]
                                              + FARE_COMPONENTS))


TRIP_FINGERPRINT = ["VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
                    "fare_amount", "trip_distance"]


def approx_distinct_trips_per_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct trips per service and file month.

    The sketch is mergeable, so it aggregates partially like a count; the
    hashed value carries each column's NULL flag, keeping NULL apart from any value.
    """
    key = F.xxhash64(*[F.col(c) for c in TRIP_FINGERPRINT], *[F.col(c).isNull() for c in TRIP_FINGERPRINT])
    return (trips.groupBy("service", file_month("source_file").alias("file_month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(key, rsd).alias("approx_trips")))


def approx_distinct_trips_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_trips_per_month(both_services(spark, data_dir, ["source_file"] + TRIP_FINGERPRINT))


def heavy_hitter_routes(yellow: DataFrame, share: float = 0.002) -> DataFrame:
    """Routes carrying at least ``share`` of all rows, with their counts.

    Routes are counted with a partial aggregation, whose size is bounded by
    the number of zone pairs, so the counts are exact and no sketch is needed.
    The row total comes from the Parquet footers.
    """
    n = yellow.count()
    routes = yellow.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("est_rows"))
    return routes.where(F.col("est_rows") >= F.lit(share * n))


def heavy_hitter_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_routes(yellow_trips(spark, data_dir))


def duplicate_rows_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows_report(spark, data_dir)


def raw_domain_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_domain_checks(spark, data_dir)


# ---------------------------------------------------------------- DuckDB SQL of the checks, used to test the plans

_YELLOW_RAW = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
               "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
               "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
               "congestion_surcharge"]
_GREEN_RAW = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID",
              "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
              "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
              "trip_type", "congestion_surcharge"]
_MONTH = r"regexp_extract(source_file, '(\d{4}-\d{2})', 1)"

_BOTH = f"""
    SELECT 'yellow' AS service, source_file, tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime, VendorID, PULocationID, DOLocationID, total_amount,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
        CAST(NULL AS DOUBLE) AS ehail_fee, {_MONTH} AS file_month
    FROM yellow_tripdata
    UNION ALL
    SELECT 'green', source_file, lpep_pickup_datetime, lpep_dropoff_datetime, VendorID, PULocationID,
        DOLocationID, total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, congestion_surcharge, ehail_fee, {_MONTH}
    FROM green_tripdata
"""

LATE_ROWS_REPORT_SQL = f"""
WITH t AS (SELECT *, CAST(file_month || '-01' AS TIMESTAMP) AS s FROM ({_BOTH}))
SELECT service, source_file, any_value(file_month) AS file_month, count(*) AS rows,
    count(*) FILTER (WHERE pickup_datetime >= s AND pickup_datetime < s + INTERVAL 1 MONTH) AS in_month,
    count(*) FILTER (WHERE pickup_datetime < s) AS before_month,
    count(*) FILTER (WHERE pickup_datetime >= s + INTERVAL 1 MONTH) AS after_month,
    min(pickup_datetime) AS min_pickup, max(pickup_datetime) AS max_pickup
FROM t GROUP BY 1, 2
"""


def _duplicates_sql(service: str, table: str, columns: list[str]) -> str:
    content = ", ".join(columns)
    return f"""
    SELECT '{service}' AS service, source_file, sum(n) AS rows, count(*) AS distinct_rows,
        sum(n) - count(*) AS repeats, sum(CASE WHEN first_month < fm THEN n ELSE 0 END) AS resent_rows
    FROM (
        SELECT source_file, fm, n, min(fm) OVER (PARTITION BY {content}) AS first_month
        FROM (SELECT {content}, source_file, {_MONTH} AS fm, count(*) AS n FROM {table}
              GROUP BY ALL)
    ) GROUP BY source_file"""


DUPLICATE_ROWS_REPORT_SQL = (_duplicates_sql("yellow", "yellow_tripdata", _YELLOW_RAW) + "\nUNION ALL\n"
                             + _duplicates_sql("green", "green_tripdata", _GREEN_RAW))

FARE_CORRECTIONS_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
    count(DISTINCT fare_amount) AS fare_versions, count(*) AS rows, min(fare_amount) AS min_fare,
    max(fare_amount) AS max_fare, count(DISTINCT source_file) AS files
FROM yellow_tripdata GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT fare_amount) >= 2
"""

REFUNDS_REPORT_SQL = f"""
SELECT service, VendorID, file_month, count(*) FILTER (WHERE total_amount < 0) AS refunds,
    sum(total_amount) FILTER (WHERE total_amount < 0) AS refunded,
    count(*) FILTER (WHERE total_amount < 0) / count(*) AS share
FROM ({_BOTH}) GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE total_amount < 0) > 0
"""

FARE_COMPONENT_CHECK_SQL = f"""
SELECT service, source_file, pickup_datetime, total_amount, round(c, 2) AS components,
    round(total_amount - c, 2) AS difference
FROM (SELECT *, coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
          + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
          + coalesce(ehail_fee, 0) AS c
      FROM ({_BOTH}))
WHERE abs(total_amount - c) > 0.005
"""

IMPLAUSIBLE_TRIPS_QUARANTINE_SQL = f"""
SELECT service, source_file, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, total_amount,
    list_filter([
        CASE WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup' END,
        CASE WHEN pickup_datetime < TIMESTAMP '2019-01-01' OR pickup_datetime >= TIMESTAMP '2021-01-01'
            THEN 'pickup_out_of_span' END,
        CASE WHEN total_amount < 0 THEN 'negative_total' END,
        CASE WHEN PULocationID IS NULL OR DOLocationID IS NULL
            OR PULocationID NOT IN (SELECT locationid FROM taxi_zones)
            OR DOLocationID NOT IN (SELECT locationid FROM taxi_zones) THEN 'unknown_zone' END
    ], lambda x: x IS NOT NULL) AS reasons
FROM ({_BOTH})
WHERE dropoff_datetime < pickup_datetime OR pickup_datetime < TIMESTAMP '2019-01-01'
    OR pickup_datetime >= TIMESTAMP '2021-01-01' OR total_amount < 0
    OR PULocationID IS NULL OR DOLocationID IS NULL
    OR PULocationID NOT IN (SELECT locationid FROM taxi_zones) OR DOLocationID NOT IN (SELECT locationid FROM taxi_zones)
"""

HEAVY_HITTER_ROUTES_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS est_rows FROM yellow_tripdata GROUP BY 1, 2
HAVING count(*) >= 0.002 * (SELECT count(*) FROM yellow_tripdata)
"""


def _domain_sql(service: str, table: str, column: str, values: list, is_double: bool) -> str:
    listed = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)
    text = (f"CASE WHEN {column} = floor({column}) THEN CAST(CAST({column} AS BIGINT) AS VARCHAR) "
            f"ELSE CAST({column} AS VARCHAR) END") if is_double else f"CAST({column} AS VARCHAR)"
    return f"""
    SELECT '{service}' AS service, '{column}' AS column_name, count(*) AS rows,
        count(*) FILTER (WHERE {column} IS NULL) AS nulls,
        count(*) FILTER (WHERE {column} NOT IN ({listed})) AS out_of_domain,
        coalesce(list_sort(list_distinct(list({text}) FILTER (WHERE {column} NOT IN ({listed})))), []) AS distinct_bad
    FROM {table}"""


RAW_DOMAIN_CHECKS_SQL = "\nUNION ALL\n".join(
    [_domain_sql("yellow", "yellow_tripdata", c, DOMAINS[c], False) for c in DOMAINS if c != "trip_type"]
    + [_domain_sql("green", "green_tripdata", c, DOMAINS[c], c not in ("VendorID", "store_and_fwd_flag"))
       for c in DOMAINS])


def congestion_surcharge_by_month(trips: DataFrame) -> DataFrame:
    """Per service and file month: rows, rows charged a congestion surcharge, rows without one, and the total.

    The surcharge starts partway through the feeds' history (earlier files leave it NULL), so this shows
    when each service began charging it and how much it adds up to.
    """
    c = F.col("congestion_surcharge")
    return (trips.groupBy("service", file_month("source_file").alias("file_month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(c > 0).alias("charged"),
                 F.count_if(c.isNull()).alias("missing"), F.sum(c).alias("surcharge_total")))


def congestion_surcharge_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return congestion_surcharge_by_month(both_services(spark, data_dir, ["source_file", "congestion_surcharge"]))


CONGESTION_SURCHARGE_BY_MONTH_SQL = f"""
SELECT service, file_month, count(*) AS rows, count(*) FILTER (WHERE congestion_surcharge > 0) AS charged,
    count(*) FILTER (WHERE congestion_surcharge IS NULL) AS missing, sum(congestion_surcharge) AS surcharge_total
FROM ({_BOTH}) GROUP BY 1, 2
"""
