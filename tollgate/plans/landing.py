"""Checks on the landing area: file validation, bad-line quarantine, header drift and arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.expressions import file_month, month_range, service_of
from tollgate.operators.sinks import replace_table
from tollgate.session import run_folder
from tollgate.sources import landed_csv as lc
from tollgate.sources.tables import csv_lines, landed_files

SERVICES = ("yellow", "green")


def _declared_array(service: str):
    return F.array(*[F.lit(n) for n, _ in lc.DECLARED[service]])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_csv_files(lines: DataFrame) -> DataFrame:
    """One verdict per landed file against its service's declared columns and types."""
    parts = []
    for service in SERVICES:
        svc_lines = lc.files_of(lines, service)
        headers, _ = lc.split_lines(svc_lines)
        parsed = lc.parse_by_name(svc_lines, service)
        counts = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"),
                                                 F.count_if("__line_bad").alias("bad_lines"))
        declared = _declared_array(service)
        per_file = (headers.join(counts, "file_name", "left").fillna(0, ["data_lines", "bad_lines"])
                    .select("file_name",
                            F.lit(service).alias("service"),
                            file_month("file_name").alias("file_month"),
                            (F.col("header") == declared).alias("header_in_order"),
                            F.size(F.array_except(declared, F.col("header"))).cast("int").alias("missing_columns"),
                            F.filter("header", lambda h: ~F.array_contains(declared, h)).alias("extra_columns"),
                            F.col("data_lines").cast("bigint").alias("data_lines"),
                            F.col("bad_lines").cast("bigint").alias("bad_lines")))
        parts.append(per_file.withColumn(
            "status", F.when((F.col("missing_columns") == 0) & (F.col("bad_lines") == 0), "ok").otherwise("failed")))
    return _union(parts)


def validate_csv_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed file and store the verdicts as a table."""
    return replace_table(validate_csv_files(csv_lines(spark, data_dir)),
                         f"{run_folder(spark, 'validation')}/file_verdicts")


def quarantine_bad_csv_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be loaded, with the reason and the first offending column."""
    parts = []
    for service in SERVICES:
        parsed = lc.parse_by_name(lc.files_of(lines, service), service)
        parts.append(parsed.where("__line_bad").select(
            "file_name", "line_no", "line",
            F.when(F.col("__count_bad"), "field_count").otherwise("bad_value").alias("reason"),
            F.when(~F.col("__count_bad"), F.col("__bad_column")).alias("column_name")))
    return _union(parts)


def quarantine_bad_csv_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_table(quarantine_bad_csv_lines(csv_lines(spark, data_dir)),
                         f"{run_folder(spark, 'quarantine')}/bad_csv_lines")


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Files grouped by service and exact header, with how the header departs from the declared list."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("header"), service_of("file_name").alias("service"),
        file_month("file_name").alias("month"))
    grouped = headers.groupBy("service", "header").agg(
        F.count(F.lit(1)).alias("files"), F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    parts = []
    for service in SERVICES:
        declared = _declared_array(service)
        names = F.split("header", ",", -1)
        in_declared_order = F.filter(names, lambda h: F.array_contains(declared, h))
        missing = F.filter(declared, lambda d: ~F.array_contains(names, d))
        parts.append(grouped.where(F.col("service") == service).select(
            "service", "header", "files", "first_month", "last_month",
            (names == declared).alias("matches_declared"),
            missing.alias("missing_columns"),
            F.filter(names, lambda h: ~F.array_contains(declared, h)).alias("extra_columns"),
            ((F.size(missing) == 0) & (in_declared_order != declared)).alias("reordered")))
    return _union(parts)


def schema_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_drift_report(csv_lines(spark, data_dir))


def missing_months_check(spark: SparkSession, arrivals: DataFrame, start: str = "2019-01",
                         end: str = "2020-12") -> DataFrame:
    """Per service and month of the range: files landed, their arrivals, and missing or present."""
    spine = month_range(spark, start, end).select(
        F.explode(F.array(*[F.lit(s) for s in SERVICES])).alias("service"), "month")
    landed = (arrivals.select("service", file_month("file_name").alias("month"), "file_name")
              .groupBy("service", "month")
              .agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("arrivals")))
    out = spine.join(landed, ["service", "month"], "left").fillna(0, ["files", "arrivals"])
    return out.select("service", "month", F.col("files").cast("bigint").alias("files"),
                      F.col("arrivals").cast("bigint").alias("arrivals"),
                      F.when(F.col("files") == 0, "missing").otherwise("present").alias("status"))


def missing_months_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_months_check(spark, landed_files(spark, data_dir))


def lag_days(file_month_col, landed_at_col):
    """Whole days from the first day after the file's month to the landing date."""
    month_after = F.add_months(F.to_date(F.concat(file_month_col, F.lit("-01"))), 1)
    return F.datediff(F.to_date(landed_at_col), month_after).cast("int")


def file_arrival_lag(arrivals: DataFrame) -> DataFrame:
    per_file = arrivals.groupBy("file_name").agg(
        F.first("service").alias("service"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"), F.count(F.lit(1)).alias("arrivals"))
    fm = file_month("file_name")
    return per_file.select("file_name", "service", fm.alias("file_month"), "first_landed_at", "last_landed_at",
                           "arrivals", lag_days(fm, F.col("first_landed_at")).alias("lag_days"))


def file_arrival_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_arrival_lag(landed_files(spark, data_dir))


# ---------------------------------------------------------------- DuckDB SQL of the checks, used to test the plans

_SQL_SHAPES = {
    "int": ("[+-]?[0-9]+", "INTEGER"),
    "double": (r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", "DOUBLE"),
    "timestamp_ntz": ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "TIMESTAMP"),
}


def _parsed_lines_sql(service: str) -> str:
    """Data lines of one service with count_bad and bad_column, judged against their file's header."""
    bad_positions = []
    for name, t in lc.DECLARED[service]:
        if t == "string":
            continue
        shape, sql_type = _SQL_SHAPES[t]
        pos = f"list_position(h.header, '{name}')"
        text = f"nullif(CASE WHEN {pos} > 0 THEN d.fields[{pos}] END, '')"
        bad = f"({text} IS NOT NULL AND NOT (regexp_full_match({text}, '{shape}') AND TRY_CAST({text} AS {sql_type}) IS NOT NULL))"
        bad_positions.append(f"CASE WHEN {bad} THEN {pos} END")
    first_bad = f"least({', '.join(bad_positions)})"
    declared = ", ".join(f"'{n}'" for n, _ in lc.DECLARED[service])
    return f"""
    SELECT d.file_name, d.line_no, d.line, len(d.fields) <> len(h.header) AS count_bad,
        h.header[{first_bad}] AS bad_column,
        len(list_filter([{declared}], lambda c: NOT list_contains(h.header, c))) AS missing
    FROM (SELECT file_name, line_no, line, string_split(line, ',') AS fields FROM trip_csv_lines
          WHERE line_no > 1 AND line <> '' AND file_name LIKE '{service}\\_tripdata\\_%' ESCAPE '\\') d
    JOIN (SELECT file_name, string_split(line, ',') AS header FROM trip_csv_lines WHERE line_no = 1) h
      USING (file_name)"""


QUARANTINE_BAD_CSV_LINES_SQL = "\nUNION ALL\n".join(f"""
    SELECT file_name, line_no, line, CASE WHEN count_bad THEN 'field_count' ELSE 'bad_value' END AS reason,
        CASE WHEN NOT count_bad THEN bad_column END AS column_name
    FROM ({_parsed_lines_sql(s)}) WHERE count_bad OR bad_column IS NOT NULL""" for s in SERVICES)


def _validate_sql(service: str) -> str:
    declared = ", ".join(f"'{n}'" for n, _ in lc.DECLARED[service])
    return f"""
    SELECT h.file_name, '{service}' AS service, regexp_extract(h.file_name, '(\\d{{4}}-\\d{{2}})', 1) AS file_month,
        h.header = [{declared}] AS header_in_order,
        CAST(len(list_filter([{declared}], lambda c: NOT list_contains(h.header, c))) AS INTEGER) AS missing_columns,
        list_filter(h.header, lambda c: NOT list_contains([{declared}], c)) AS extra_columns,
        coalesce(p.data_lines, 0) AS data_lines, coalesce(p.bad_lines, 0) AS bad_lines,
        CASE WHEN len(list_filter([{declared}], lambda c: NOT list_contains(h.header, c))) = 0
            AND coalesce(p.bad_lines, 0) = 0 THEN 'ok' ELSE 'failed' END AS status
    FROM (SELECT file_name, string_split(line, ',') AS header FROM trip_csv_lines
          WHERE line_no = 1 AND file_name LIKE '{service}\\_tripdata\\_%' ESCAPE '\\') h
    LEFT JOIN (SELECT file_name, count(*) AS data_lines,
                   count(*) FILTER (WHERE count_bad OR bad_column IS NOT NULL) AS bad_lines
               FROM ({_parsed_lines_sql(service)}) GROUP BY 1) p USING (file_name)"""


VALIDATE_CSV_FILES_SQL = "\nUNION ALL\n".join(_validate_sql(s) for s in SERVICES)


def _drift_sql(service: str) -> str:
    declared = ", ".join(f"'{n}'" for n, _ in lc.DECLARED[service])
    d = f"[{declared}]"
    return f"""
    SELECT service, header, count(*) AS files, min(m) AS first_month, max(m) AS last_month,
        any_value(names) = {d} AS matches_declared,
        list_filter({d}, lambda c: NOT list_contains(any_value(names), c)) AS missing_columns,
        list_filter(any_value(names), lambda c: NOT list_contains({d}, c)) AS extra_columns,
        len(list_filter({d}, lambda c: NOT list_contains(any_value(names), c))) = 0
            AND list_filter(any_value(names), lambda c: list_contains({d}, c)) <> {d} AS reordered
    FROM (SELECT '{service}' AS service, line AS header, string_split(line, ',') AS names,
              regexp_extract(file_name, '(\\d{{4}}-\\d{{2}})', 1) AS m
          FROM trip_csv_lines WHERE line_no = 1 AND file_name LIKE '{service}\\_tripdata\\_%' ESCAPE '\\')
    GROUP BY service, header"""


SCHEMA_DRIFT_REPORT_SQL = "\nUNION ALL\n".join(_drift_sql(s) for s in SERVICES)

MISSING_MONTHS_CHECK_SQL = r"""
SELECT s.service, strftime(m.d, '%Y-%m') AS month, count(DISTINCT l.file_name) AS files, count(l.file_name) AS arrivals,
    CASE WHEN count(l.file_name) = 0 THEN 'missing' ELSE 'present' END AS status
FROM (VALUES ('yellow'), ('green')) s(service)
CROSS JOIN (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2020-12-01', INTERVAL 1 MONTH)) AS d) m
LEFT JOIN landed_files l ON l.service = s.service
    AND regexp_extract(l.file_name, '(\d{4}-\d{2})', 1) = strftime(m.d, '%Y-%m')
GROUP BY 1, 2
"""

FILE_ARRIVAL_LAG_SQL = r"""
SELECT file_name, any_value(service) AS service, regexp_extract(file_name, '(\d{4}-\d{2})', 1) AS file_month,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, count(*) AS arrivals,
    CAST(datediff('day', CAST(regexp_extract(file_name, '(\d{4}-\d{2})', 1) || '-01' AS DATE) + INTERVAL 1 MONTH,
                  CAST(min(landed_at) AS DATE)) AS INTEGER) AS lag_days
FROM landed_files GROUP BY file_name
"""
