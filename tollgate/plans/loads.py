"""Monthly loads of landed trip files into insert-only tables.

Two loaders exist, mirroring the two warehouses the files feed:

* the local load binds fields by header name, keys rows by a seven-column MD5
  hex fingerprint and appends new rows to a plain table;
* the partitioned load binds fields by position, keys rows by a five-column
  16-byte MD5 and appends to a table partitioned by pickup date.

Both append only rows whose fingerprint is not yet in the target, so running a
load twice adds nothing, while copies inside one load all go in. A file that
holds a bad line loads nothing and is reported.

The backfill loads a range of months in one job with the result of loading
them one at a time, oldest first: a row goes in only from the earliest month
(in the range) whose good files hold its fingerprint, with all its copies in
that month. That is one grouping by fingerprint (partial aggregation, one
shuffle) and a join back, instead of one job per month.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.expressions import (
    double_text,
    fingerprint_bytes,
    fingerprint_hex,
    month_range,
    shift_month,
    timestamp_text,
)
from tollgate.operators.joins import bounded_broadcast, new_rows
from tollgate.operators.keyed_tables import merge_by_key
from tollgate.operators.sinks import (
    MergeAudit,
    append_chunks,
    create_if_absent,
    merge_insert_only,
    partition_filter,
    read_table_or_none,
    replace_table,
    write_by_day,
)
from tollgate.session import run_folder
from tollgate.sources import landed_csv as lc
from tollgate.sources.files import landed_lines, scan_parquet_by_name
from tollgate.sources.tables import csv_lines, green_trips, taxi_zones

log = logging.getLogger("tollgate.loads")

MONTH = r"(\d{4}-\d{2})"  # in file names


def _drop_gz(name_col: str = "file_name"):
    return F.regexp_replace(F.col(name_col), r"\.gz$", "")


def local_fingerprint(service: str):
    """MD5 hex of vendor, pickup, dropoff, both zones, fare and distance texts, no separator."""
    return fingerprint_hex([
        F.col("VendorID"), timestamp_text(lc.pickup_column(service)), timestamp_text(lc.dropoff_column(service)),
        F.col("PULocationID"), F.col("DOLocationID"), double_text("fare_amount"), double_text("trip_distance"),
    ])


def partitioned_fingerprint(service: str):
    """16-byte MD5 of vendor, pickup, dropoff and both zone texts, no separator."""
    return fingerprint_bytes([
        F.col("VendorID"), timestamp_text(lc.pickup_column(service)), timestamp_text(lc.dropoff_column(service)),
        F.col("PULocationID"), F.col("DOLocationID"),
    ])


@dataclass
class LoadResult:
    month: str
    failed_files: list[str] = field(default_factory=list)
    audit: MergeAudit | None = None


# ---------------------------------------------------------------- local load


def staged_lines_by_name(lines: DataFrame, service: str) -> DataFrame:
    """Every data line of the files, typed by header name and fingerprinted, with its checks.

    Columns: unique_row_id, filename, the declared columns, then file_name,
    line_bad and missing_columns, from which per-file verdicts are derived.
    """
    parsed = lc.parse_by_name(lines, service)
    columns = lc.DECLARED[service]
    typed = lc.typed(parsed, columns, keep=["file_name", "__line_bad", "__missing"])
    return typed.select(local_fingerprint(service).alias("unique_row_id"), _drop_gz().alias("filename"),
                        *[n for n, _ in columns], F.to_date(lc.pickup_column(service)).alias("pickup_date"),
                        "file_name", F.col("__line_bad").alias("line_bad"),
                        F.col("__missing").alias("missing_columns"))


def verdicts_from_staging(lines: DataFrame, staging: DataFrame, missing_fails: bool = True) -> DataFrame:
    """Per-file verdicts from a staging table's line checks (files with no data line are good)."""
    per_file = staging.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if("line_bad").alias("bad_lines"),
        F.max("missing_columns").alias("missing"))
    files = lines.where(F.col("line_no") == 1).select("file_name").distinct()
    out = files.join(per_file, "file_name", "left").fillna(0, ["data_lines", "bad_lines", "missing"])
    ok = F.col("bad_lines") == 0
    if missing_fails:
        ok = ok & (F.col("missing") == 0)
    return out.withColumn("ok", ok)


def stored_verdicts(lines: DataFrame, staging: DataFrame, target: str, missing_fails: bool = True) -> DataFrame:
    """The verdicts, one small row per file, written to ``<target>_verdicts``, so that a load aggregates its staging table once."""
    return replace_table(verdicts_from_staging(lines, staging, missing_fails), f"{target}_verdicts")


def _failed_files(verdicts: DataFrame) -> list[str]:
    failed = sorted(r.file_name for r in verdicts.where(~F.col("ok")).select("file_name").collect())
    for f in failed:
        log.warning("file %s does not parse; nothing loaded from it", f)
    return failed


def good_part(staging: DataFrame, verdicts: DataFrame) -> DataFrame:
    return staging.join(bounded_broadcast(verdicts.where("ok").select("file_name")), "file_name", "left_semi")


def load_month(spark: SparkSession, lines: DataFrame, target: str, service: str, month: str) -> LoadResult:
    """Stage one service-month by header name and merge it into the table at ``target``.

    The month's lines are parsed once, into the staging table
    ``<target>_staging`` (replaced each load) together with each line's
    checks; file verdicts are read from it, and the merge appends the good
    files' staged rows whose fingerprint is new, logging the counts.

    The target is stored partitioned by pickup date. The pickup text is part
    of the fingerprint, so a known fingerprint can only sit in the batch's own
    pickup days, and the merge reads only those day folders of the target.
    """
    month_lines = lc.files_of(lines, service, month)
    staging = replace_table(staged_lines_by_name(month_lines, service), f"{target}_staging")
    verdicts = stored_verdicts(month_lines, staging, target)
    columns = ["unique_row_id", "filename"] + [n for n, _ in lc.DECLARED[service]] + ["pickup_date"]
    batch = good_part(staging, verdicts).select(*columns)
    audit = merge_insert_only(spark, batch, target, "unique_row_id", ("pickup_date",), "pickup_date")
    log.info("%s %s: rows before %d, added %d, after %d", service, month,
             audit.rows_before, audit.rows_added, audit.rows_after)
    return LoadResult(month, _failed_files(verdicts), audit)


def load_month_job(spark: SparkSession, data_dir: str, service: str = "yellow", month: str = "2019-03") -> DataFrame:
    """From an empty target, load the month before ``month``, then ``month``; return the target."""
    target = f"{run_folder(spark, 'load_month')}/{service}_tripdata"
    lines = csv_lines(spark, data_dir)
    for m in (shift_month(month, -1), month):
        load_month(spark, lines, target, service, m)
    return spark.read.parquet(target).drop("pickup_date")


# ---------------------------------------------------------------- partitioned load


def staged_lines_by_position(lines: DataFrame, service: str) -> DataFrame:
    """Every data line bound by position, typed and fingerprinted, with pickup_date, file_name and line_bad."""
    parsed = lc.parse_by_position(lines, service)
    columns = lc.positional_columns(service)
    typed = lc.typed(parsed, columns, keep=["file_name", "__line_bad"])
    return typed.select(
        partitioned_fingerprint(service).alias("unique_row_id"), _drop_gz().alias("filename"),
        *[n for n, _ in columns], F.to_date(lc.pickup_column(service)).alias("pickup_date"),
        "file_name", F.col("__line_bad").alias("line_bad"), F.lit(0).alias("missing_columns"))


def load_month_partitioned(spark: SparkSession, lines: DataFrame, target: str, service: str,
                           month: str) -> LoadResult:
    """Stage one service-month by position (the month's temporary table) and merge it into ``target``.

    The target is partitioned by pickup date and bucketed by fingerprint. The pickup text is part of the fingerprint, so the
    merge reads only the batch's own days, and shuffles none of them.
    """
    month_lines = lc.files_of(lines, service, month)
    staging = replace_table(staged_lines_by_position(month_lines, service), f"{target}_staging")
    verdicts = stored_verdicts(month_lines, staging, target, missing_fails=False)
    columns = (["unique_row_id", "filename"] + [n for n, _ in lc.positional_columns(service)] + ["pickup_date"])
    audit = merge_by_key(spark, good_part(staging, verdicts).select(*columns), target, "unique_row_id", "pickup_date")
    log.info("%s %s: rows before %d, added %d, after %d", service, month,
             audit.rows_before, audit.rows_added, audit.rows_after)
    return LoadResult(month, _failed_files(verdicts), audit)


def load_month_partitioned_job(spark: SparkSession, data_dir: str, service: str = "yellow",
                               month: str = "2019-03") -> DataFrame:
    target = f"{run_folder(spark, 'load_month_partitioned')}/{service}_tripdata"
    lines = csv_lines(spark, data_dir)
    for m in (shift_month(month, -1), month):
        load_month_partitioned(spark, lines, target, service, m)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- backfill


@dataclass
class BackfillResult:
    table: DataFrame
    audit: DataFrame


def _rows_by_month(table: DataFrame) -> DataFrame:
    """Rows of a loaded table by the month in their file's name; only that column is read."""
    return (table.groupBy("filename").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(F.regexp_extract("filename", MONTH, 1).alias("month")).agg(F.sum("n").alias("n")))


def backfill(spark: SparkSession, lines: DataFrame, target: str, service: str = "yellow",
             start: str = "2019-01", end: str = "2019-12", by_name: bool = False) -> BackfillResult:
    """Load months ``start`` to ``end`` in one job; rerunning after a stop adds nothing.

    Fields are bound by position, or by header name with ``by_name``, as the two monthly loads do.

    The range's lines are parsed once into ``<target>_staging``. Months without files are reported before anything
    is written to the target. The audit, which is also
    logged, has a row for each month: files, failed_files, status (``missing``, ``failed`` or
    ``loaded``) and the target's rows before, added by and after its load, counted in the target itself.
    """
    months = month_range(spark, start, end).select("month")
    month_lines = (lc.files_of(lines, service)
                   .where(F.regexp_extract("file_name", MONTH, 1).between(start, end)))
    staged_lines, declared = ((staged_lines_by_name, lc.DECLARED[service]) if by_name
                              else (staged_lines_by_position, lc.positional_columns(service)))
    staging = replace_table(staged_lines(month_lines, service), f"{target}_staging")
    verdicts = stored_verdicts(month_lines, staging, target, missing_fails=by_name)
    _failed_files(verdicts)
    files = verdicts.groupBy(F.regexp_extract("file_name", MONTH, 1).alias("month")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(~F.col("ok")).alias("failed_files"))
    landed = {r.month: (r.files, r.failed_files) for r in files.collect()}  # one row for each month
    wanted = [r.month for r in months.orderBy("month").collect()]
    for month in wanted:
        if month not in landed:
            log.warning("%s %s: no files have landed", service, month)
    month_number = F.regexp_replace(F.regexp_extract("filename", MONTH, 1), "-", "").cast("int")
    staged = good_part(staging, verdicts).withColumn("__file_month", month_number)
    # Earliest month holding each fingerprint; only that month's copies go in.
    first = staged.groupBy("unique_row_id").agg(F.min("__file_month").alias("__first"))
    columns = ["unique_row_id", "filename", *[n for n, _ in declared], "pickup_date"]
    kept = staged.join(first, "unique_row_id").where(F.col("__file_month") == F.col("__first")).select(*columns)
    held = create_if_absent(spark, kept, target, ["pickup_date"])
    before = _rows_by_month(held).collect()  # one row for each month
    fresh = kept
    if before:
        fresh = new_rows(kept, held.where(partition_filter(staging, "pickup_date")), "unique_row_id", ("pickup_date",))
    write_by_day(fresh, target, "pickup_date", "append")
    table = spark.read.schema(held.schema).parquet(target)

    earlier, now = ({r.month: r.n for r in rows} for rows in (before, _rows_by_month(table).collect()))
    rows, total = [], sum(earlier.values())
    for month in wanted:
        n_files, n_failed = landed.get(month, (0, 0))
        status = "missing" if n_files == 0 else "failed" if n_failed == n_files else "loaded"
        added = now.get(month, 0) - earlier.get(month, 0)
        rows.append((month, n_files, n_failed, status, total, added, total + added))
        total += added
        log.info("%s %s: %d files, %d failed, %s; rows before %d, added %d, after %d", service, *rows[-1])
    return BackfillResult(table, spark.createDataFrame(rows, "month string, files bigint, failed_files bigint, status string, "
                                                             "rows_before bigint, rows_added bigint, rows_after bigint"))


def backfill_months_job(spark: SparkSession, data_dir: str, service: str = "yellow",
                        start: str = "2019-01", end: str = "2019-12") -> DataFrame:
    target = f"{run_folder(spark, 'backfill')}/{service}_tripdata"
    return backfill(spark, csv_lines(spark, data_dir), target, service, start, end).table


def backfill_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the default months into a new table and return the audit of that load."""
    return backfill(spark, csv_lines(spark, data_dir), f"{run_folder(spark, 'backfill')}/yellow_tripdata").audit


def load_landing_folder(spark: SparkSession, landing: str, target: str, service: str = "green") -> DataFrame:
    """Load all monthly gzip CSV files of one service in the folder ``landing``, oldest month first; return the table.

    The files are checked, keyed and merged as ``load_month`` does, in one job for all months. Files of other
    services are ignored. Loading the folder again adds no rows.
    """
    lines = landed_lines(spark, f"{landing.rstrip('/')}/{service}_tripdata_*", f"{target}_lines")
    months = lines.where("line_no = 1").select(F.regexp_extract("file_name", MONTH, 1).alias("m")).agg(F.min("m"), F.max("m")).first()
    return backfill(spark, lines, target, service, *months, by_name=True).table.drop("pickup_date")


# ---------------------------------------------------------------- notebook-style load

# Forced types of the chunked notebook load: codes and counts as 64-bit integers.
NOTEBOOK_TYPES = {
    "VendorID": "bigint", "passenger_count": "bigint", "RatecodeID": "bigint", "PULocationID": "bigint",
    "DOLocationID": "bigint", "payment_type": "bigint", "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz", "store_and_fwd_flag": "string",
}


def _checked_lines(data: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Typed lines bound by header name, with file_name and each line's checks."""
    parsed = lc.by_name(data, columns)
    bad = F.col("__count_bad") | F.col("__bad_column").isNotNull()
    return (lc.typed(parsed.withColumn("line_bad", bad), columns, keep=["file_name", "line_bad", "__missing"])
            .withColumnRenamed("__missing", "missing_columns"))


def notebook_columns() -> list[tuple[str, str]]:
    return [(n, NOTEBOOK_TYPES.get(n, "double")) for n, _ in lc.YELLOW_COLUMNS]


def notebook_load(spark: SparkSession, lines: DataFrame, table: str, month: str = "2020-01",
                  chunk_rows: int = 100_000) -> DataFrame:
    """Replace ``table`` with one month of yellow files, typed as forced, appended in chunks."""
    month_lines = lc.files_of(lines, "yellow", month)
    headers, data = lc.split_lines(month_lines)
    columns = notebook_columns()
    staging = replace_table(_checked_lines(lc.with_layout(data, lc.header_layout(headers, columns)), columns), f"{table}_staging")
    verdicts = stored_verdicts(month_lines, staging, table)
    _failed_files(verdicts)
    out = append_chunks(good_part(staging, verdicts).select(*[n for n, _ in columns]), table, chunk_rows)
    log.info("yellow %s: %d rows in %s", month, out.count(), table)
    return out


def notebook_load_yellow_job(spark: SparkSession, data_dir: str, month: str = "2020-01") -> DataFrame:
    table = f"{run_folder(spark, 'notebook')}/yellow_taxi_data"
    return notebook_load(spark, csv_lines(spark, data_dir), table, month)


# ---------------------------------------------------------------- direct ingest


def ingest_trips_and_zones(spark: SparkSession, trips: DataFrame, zones: DataFrame, schema_dir: str,
                           trips_table: str = "green_taxi", zones_table: str = "zones") -> DataFrame:
    """Replace a trip table and a zone table under ``schema_dir``; one row count per table."""
    t = replace_table(trips, f"{schema_dir}/{trips_table}")
    z = replace_table(zones, f"{schema_dir}/{zones_table}")
    return (t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(trips_table).alias("table_name"), "row_count")
            .unionByName(z.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(zones_table).alias("table_name"), "row_count")))


def ingest_trips_and_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    schema_dir = f"{run_folder(spark, 'ingest')}/prod"
    return ingest_trips_and_zones(spark, green_trips(spark, data_dir), taxi_zones(spark, data_dir), schema_dir)


# ---------------------------------------------------------------- CSV to Parquet conversion


def _extra_columns(headers: DataFrame, data: DataFrame, service: str) -> list[tuple[str, str]]:
    """Columns that headers name beyond the declared ones: doubles if all their values are numbers, else text."""
    declared = F.array(*[F.lit(n) for n, _ in lc.DECLARED[service]])
    extra = headers.withColumn("__extra", F.array_remove(F.array_except("header", declared), "")).where(F.size("__extra") > 0)
    names = [r.name for r in extra.select(F.explode("__extra").alias("name")).distinct().orderBy("name").collect()]
    if not names:
        return []
    layout = lc.header_layout(extra, [(n, "string") for n in names], required=[])
    parsed = lc.by_name(lc.with_layout(data, layout), [(n, "string") for n in names])
    texts = parsed.agg(*[F.count_if(lc.is_bad(F.col(f"`__t_{n}`"), "double")) for n in names]).first()
    return [(n, "string" if bad else "double") for n, bad in zip(names, texts, strict=True)]


def convert_months(spark: SparkSession, lines: DataFrame, out_dir: str, service: str) -> list[str]:
    """Write each month's good files of ``service`` to ``out_dir``, partitioned by file month.

    Months whose partition is already committed are skipped. Columns are those
    of the headers, bound by name: declared ones typed as the local load types
    them, extra ones by their values. Returns the months written.
    """
    existing = read_table_or_none(spark, out_dir)
    done = [] if existing is None else [str(r.file_month) for r in existing.select("file_month").distinct().collect()]
    month = F.regexp_extract("file_name", MONTH, 1)
    service_lines = lc.files_of(lines, service).where(~month.isin(done))
    headers, data = lc.split_lines(service_lines)
    if headers.isEmpty():
        return []
    columns = [*lc.DECLARED[service], *_extra_columns(headers, data, service)]
    layout = lc.header_layout(headers, columns, required=[n for n, _ in lc.DECLARED[service]])
    # Parse once into staging, with each line's checks; verdicts and the conversion read it.
    staging = replace_table(_checked_lines(lc.with_layout(data, layout), columns), f"{out_dir}_staging")
    verdicts = stored_verdicts(service_lines, staging, out_dir)
    _failed_files(verdicts)
    rows = good_part(staging, verdicts).withColumn("file_month", month).drop("file_name", "line_bad", "missing_columns")
    (rows.hint("rebalance", "file_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_month").parquet(out_dir))
    return sorted(r.month for r in verdicts.where("ok").select(month.alias("month")).distinct().collect())


def build_raw_tables(spark: SparkSession, lines: DataFrame, folder: str,
                     services: tuple[str, ...] = ("yellow", "green")) -> DataFrame:
    """Convert every month of each service, then rebuild one raw table per service by column name.

    A column whose type differs between months gets the widest one, text if any month holds text.
    Returns, per service and file month, the rows and columns of the rebuilt raw table.
    """
    parts = []
    for service in services:
        written = convert_months(spark, lines, f"{folder}/parquet/{service}", service)
        log.info("%s: converted months %s", service, ", ".join(written) or "none")
        converted = f"{folder}/parquet/{service}"
        months = [r.file_month for r in spark.read.parquet(converted).select("file_month").distinct().orderBy("file_month").collect()]
        raw = scan_parquet_by_name(spark, [f"{converted}/file_month={m}" for m in months], converted)
        table = replace_table(raw, f"{folder}/raw/{service}_tripdata")
        parts.append(table.groupBy("file_month").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(service).alias("service"), "file_month", "rows",
                             F.lit(len(table.columns) - 1).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_raw_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_raw_tables(spark, csv_lines(spark, data_dir), run_folder(spark, "raw"))


# ---------------------------------------------------------------- DuckDB SQL of the loads, used to test the plans

_SQL_TYPES = {
    "int": ("[+-]?[0-9]+", "INTEGER"), "bigint": ("[+-]?[0-9]+", "BIGINT"),
    "double": (r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", "DOUBLE"),
    lc.WIDE_DECIMAL: (r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", "DECIMAL(38,9)"),
    "timestamp_ntz": ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "TIMESTAMP"),
}


def _typed_sql(service: str, month_like: str, by_header: bool, columns=None) -> str:
    """Typed rows of the good files matching ``month_like``, with file_name and file month."""
    if columns is None:
        columns = lc.DECLARED[service] if by_header else lc.positional_columns(service)
    texts, bads, values = [], [], []
    for i, (name, t) in enumerate(columns, start=1):
        pos = f"list_position(h.header, '{name}')" if by_header else str(i)
        texts.append(f"nullif(CASE WHEN {pos} > 0 THEN d.fields[{pos}] END, '') AS \"t_{name}\"")
        if t == "string":
            values.append(f"\"t_{name}\" AS {name}")
            continue
        shape, sql_type = _SQL_TYPES[t]
        ok = f"regexp_full_match(\"t_{name}\", '{shape}')"
        bads.append(f"(\"t_{name}\" IS NOT NULL AND NOT ({ok} AND TRY_CAST(\"t_{name}\" AS {sql_type}) IS NOT NULL))")
        values.append(f"CASE WHEN {ok} THEN TRY_CAST(\"t_{name}\" AS {sql_type}) END AS {name}")
    declared = ", ".join(f"'{n}'" for n, _ in columns)
    count_bad = "len(d.fields) <> len(h.header)" if by_header else "false"
    missing = (f"len(list_filter([{declared}], lambda c: NOT list_contains(h.header, c)))" if by_header else "0")
    return f"""(
    WITH h AS (SELECT file_name, string_split(line, ',') AS header FROM trip_csv_lines
               WHERE line_no = 1 AND file_name LIKE '{month_like}' ESCAPE '\\'),
    d AS (SELECT file_name, line_no, string_split(line, ',') AS fields FROM trip_csv_lines
          WHERE line_no > 1 AND line <> '' AND file_name LIKE '{month_like}' ESCAPE '\\'),
    p AS (SELECT d.file_name, {count_bad} AS count_bad, {missing} AS missing, {", ".join(texts)}
          FROM d JOIN h USING (file_name)),
    q AS (SELECT *, count_bad OR {" OR ".join(bads)} AS line_bad FROM p),
    good AS (SELECT file_name FROM q GROUP BY 1 HAVING NOT bool_or(line_bad) AND max(missing) = 0)
    SELECT file_name, regexp_extract(file_name, '(\\d{{4}}-\\d{{2}})', 1) AS file_month, {", ".join(values)}
    FROM q WHERE file_name IN (SELECT file_name FROM good))"""


def _pattern(service: str, month: str) -> str:
    return f"{service}\\_tripdata\\_{month}%"


def load_month_sql(service: str = "yellow", month: str = "2019-03") -> str:
    pickup, dropoff = lc.pickup_column(service), lc.dropoff_column(service)
    names = ", ".join(n for n, _ in lc.DECLARED[service])
    key = (f"md5(concat(coalesce(VendorID, ''), coalesce(strftime({pickup}, '%Y-%m-%d %H:%M:%S'), ''), "
           f"coalesce(strftime({dropoff}, '%Y-%m-%d %H:%M:%S'), ''), coalesce(PULocationID, ''), "
           f"coalesce(DOLocationID, ''), coalesce(CAST(fare_amount AS VARCHAR), ''), "
           f"coalesce(CAST(trip_distance AS VARCHAR), '')))")
    prev = shift_month(month, -1)

    def rows(m):
        return (f"SELECT {key} AS unique_row_id, regexp_replace(file_name, '\\.gz$', '') AS filename, {names} "
                f"FROM {_typed_sql(service, _pattern(service, m), True)}")
    return f"""
WITH a AS ({rows(prev)}), b AS ({rows(month)})
SELECT * FROM a UNION ALL SELECT * FROM b WHERE unique_row_id NOT IN (SELECT unique_row_id FROM a)
"""


def _positional_rows_sql(service: str, month_like: str) -> str:
    pickup, dropoff = lc.pickup_column(service), lc.dropoff_column(service)
    names = ", ".join(n for n, _ in lc.positional_columns(service))
    key = (f"unhex(md5(concat(coalesce(VendorID, ''), coalesce(strftime({pickup}, '%Y-%m-%d %H:%M:%S'), ''), "
           f"coalesce(strftime({dropoff}, '%Y-%m-%d %H:%M:%S'), ''), coalesce(PULocationID, ''), "
           f"coalesce(DOLocationID, ''))))")
    return (f"SELECT {key} AS unique_row_id, regexp_replace(file_name, '\\.gz$', '') AS filename, {names}, "
            f"CAST({pickup} AS DATE) AS pickup_date, file_month FROM {_typed_sql(service, month_like, False)}")


def load_month_partitioned_sql(service: str = "yellow", month: str = "2019-03") -> str:
    prev = shift_month(month, -1)
    return f"""
WITH a AS ({_positional_rows_sql(service, _pattern(service, prev))}),
b AS ({_positional_rows_sql(service, _pattern(service, month))})
SELECT * EXCLUDE (file_month) FROM a
UNION ALL SELECT * EXCLUDE (file_month) FROM b WHERE unique_row_id NOT IN (SELECT unique_row_id FROM a)
"""


def backfill_sql(service: str = "yellow", start: str = "2019-01", end: str = "2019-12") -> str:
    return f"""
WITH r AS ({_positional_rows_sql(service, _pattern(service, ''))})
SELECT * EXCLUDE (file_month, first_month) FROM (
    SELECT *, min(file_month) OVER (PARTITION BY unique_row_id) AS first_month FROM r
    WHERE file_month BETWEEN '{start}' AND '{end}')
WHERE file_month = first_month
"""


LOAD_MONTH_SQL = load_month_sql()
LOAD_MONTH_PARTITIONED_SQL = load_month_partitioned_sql()
BACKFILL_MONTHS_SQL = backfill_sql()


def by_name_rows_sql(service: str, last: str = "file_name") -> str:
    """Keyed rows of all good files of a service, with ``last`` (file_name or file_month) as the last column."""
    pickup, dropoff = lc.pickup_column(service), lc.dropoff_column(service)
    names = ", ".join(n for n, _ in lc.DECLARED[service])
    key = (f"md5(concat(coalesce(VendorID, ''), coalesce(strftime({pickup}, '%Y-%m-%d %H:%M:%S'), ''), "
           f"coalesce(strftime({dropoff}, '%Y-%m-%d %H:%M:%S'), ''), coalesce(PULocationID, ''), "
           f"coalesce(DOLocationID, ''), coalesce(CAST(fare_amount AS VARCHAR), ''), "
           f"coalesce(CAST(trip_distance AS VARCHAR), '')))")
    return (f"SELECT {key} AS unique_row_id, regexp_replace(file_name, '\\.gz$', '') AS filename, {names}, "
            f"{last} FROM {_typed_sql(service, _pattern(service, ''), True)}")


def catch_up_sql(service: str = "yellow") -> str:
    """Rows that loading each landed file once, in first-arrival order, leaves in the target."""
    names = ", ".join(n for n, _ in lc.DECLARED[service])
    return f"""
WITH f AS (SELECT file_name, row_number() OVER (ORDER BY min(landed_at), min(arrival_id)) AS ord
           FROM landed_files WHERE service = '{service}' GROUP BY file_name),
r AS (SELECT r.*, f.ord FROM ({by_name_rows_sql(service)}) r JOIN f USING (file_name))
SELECT unique_row_id, filename, {names} FROM (
    SELECT *, min(ord) OVER (PARTITION BY unique_row_id) AS first_ord FROM r)
WHERE ord = first_ord
"""


def load_reconciliation_sql(service: str = "yellow") -> str:
    return f"""
WITH f AS (SELECT file_name, min(landed_at) AS first_landed_at,
               row_number() OVER (ORDER BY min(landed_at), min(arrival_id)) AS ord
           FROM landed_files WHERE service = '{service}' GROUP BY file_name),
r AS (SELECT r.file_name, r.unique_row_id, f.ord FROM ({by_name_rows_sql(service)}) r JOIN f USING (file_name)),
k AS (SELECT file_name, count(*) FILTER (WHERE ord = first_ord) AS rows_added,
          count(*) FILTER (WHERE ord > first_ord) AS rows_known
      FROM (SELECT *, min(ord) OVER (PARTITION BY unique_row_id) AS first_ord FROM r) GROUP BY file_name),
n AS (SELECT file_name, count(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_lines
      FROM trip_csv_lines GROUP BY file_name)
SELECT f.file_name, f.first_landed_at, coalesce(n.data_lines, 0) AS data_lines,
    CASE WHEN f.file_name IN (SELECT DISTINCT file_name FROM r) OR coalesce(n.data_lines, 0) = 0
        THEN 'loaded' ELSE 'failed' END AS status,
    coalesce(k.rows_added, 0) AS rows_added, coalesce(k.rows_known, 0) AS rows_known
FROM f LEFT JOIN n USING (file_name) LEFT JOIN k USING (file_name)
"""


CATCH_UP_LANDED_FILES_SQL = catch_up_sql()
LOAD_RECONCILIATION_SQL = load_reconciliation_sql()


NOTEBOOK_LOAD_YELLOW_SQL = (
    f"SELECT {', '.join(n for n, _ in notebook_columns())} "
    f"FROM {_typed_sql('yellow', _pattern('yellow', '2020-01'), True, notebook_columns())}")

INGEST_TRIPS_AND_ZONES_SQL = """
SELECT 'green_taxi' AS table_name, count(*) AS row_count FROM green_tripdata
UNION ALL SELECT 'zones', count(*) FROM taxi_zones
"""


def backfill_audit_sql(service: str = "yellow", start: str = "2019-01", end: str = "2019-12") -> str:
    """Per month of the range: files, failed files, status and target counts around its load."""
    pattern = _pattern(service, "")
    return f"""
WITH m AS (SELECT strftime(d, '%Y-%m') AS month
           FROM (SELECT unnest(generate_series(DATE '{start}-01', DATE '{end}-01', INTERVAL 1 MONTH)) AS d)),
f AS (SELECT DISTINCT file_name, regexp_extract(file_name, '(\\d{{4}}-\\d{{2}})', 1) AS month FROM trip_csv_lines
      WHERE file_name LIKE '{pattern}' ESCAPE '\\'),
good AS (SELECT DISTINCT file_name FROM {_typed_sql(service, pattern, False)}),
headers_only AS (SELECT file_name FROM trip_csv_lines WHERE file_name LIKE '{pattern}' ESCAPE '\\'
                 GROUP BY file_name HAVING count(*) FILTER (WHERE line_no > 1 AND line <> '') = 0),
added AS (SELECT filename, count(*) AS n FROM ({backfill_sql(service, start, end)}) GROUP BY filename),
per AS (
    SELECT m.month, count(f.file_name) AS files,
        count(f.file_name) FILTER (WHERE f.file_name NOT IN (SELECT file_name FROM good)
                                     AND f.file_name NOT IN (SELECT file_name FROM headers_only)) AS failed_files,
        coalesce(sum(a.n), 0) AS rows_added
    FROM m LEFT JOIN f USING (month) LEFT JOIN added a ON a.filename = regexp_replace(f.file_name, '\\.gz$', '')
    GROUP BY m.month)
SELECT month, files, failed_files,
    CASE WHEN files = 0 THEN 'missing' WHEN failed_files = files THEN 'failed' ELSE 'loaded' END AS status,
    CAST(coalesce(sum(rows_added) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS BIGINT) AS rows_before,
    CAST(rows_added AS BIGINT) AS rows_added,
    CAST(sum(rows_added) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rows_after
FROM per
"""


BACKFILL_AUDIT_SQL = backfill_audit_sql()
