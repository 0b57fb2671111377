"""Loading landed CSV files whose columns and types nobody declared.

Columns are bound by each file's header, whatever the order or case of its names. For every file
and column the values are counted that read as each type. These counts add up, so one pass over the
lines gives the type of each file's column alone and of the column over all files.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.expressions import service_of
from tollgate.operators.sinks import replace_table
from tollgate.session import run_folder
from tollgate.sources import landed_csv as lc
from tollgate.sources.tables import csv_lines

log = logging.getLogger("tollgate.loads")

# The types a column may get, in the order they are tried, with the texts that read as each.
SHAPES = {
    "bigint": "^-?[0-9]+$",
    "double": r"^-?[0-9]+(\.[0-9]+)?$",
    "timestamp_ntz": lc.TIMESTAMP_TEXT,
}


def _value(text: Column, kind: str) -> Column:
    """The typed value, NULL where the text doesn't read as the type."""
    return text if kind == "string" else F.when(text.rlike(SHAPES[kind]), text.try_cast(kind))


def _first_fitting(filled: Column, fits: dict[str, Column]) -> Column:
    """The first type that all values fit; text without values or if none fits."""
    kind = F.lit("string")
    for name in reversed(SHAPES):
        kind = F.when((filled > 0) & (fits[name] == filled), name).otherwise(kind)
    return kind


def _bound(lines: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """(headers, data lines with the text of each column, column names) of one service's files."""
    headers, data = lc.split_lines(lines)
    headers = headers.withColumn("header", F.transform("header", F.lower))
    # As many names as the feed's headers have between them, not one for each file.
    names = [r.name for r in headers.select(F.explode("header").alias("name")).where("name != ''").distinct().orderBy("name").collect()]
    layout = lc.header_layout(headers, [(n, "string") for n in names], required=[])
    return headers, lc.by_name(lc.with_layout(data, layout), [(n, "string") for n in names]), names


def load_undeclared(spark: SparkSession, lines: DataFrame, folder: str, service: str) -> DataFrame | None:
    """Load one service's files into ``<folder>/<service>_tripdata`` and report the type of each column.

    Lines whose field count differs from their header's go to ``<folder>/<service>_set_aside``. Returns per column its type, the
    number of values, of files that have it, and of files whose own values give each type; None if the service has no files.
    """
    headers, bound, names = _bound(lc.files_of(lines, service))
    if not names:
        return None
    texts = replace_table(bound.select("file_name", "line_no", F.when(F.col("__count_bad"), F.col("line")).alias("__bad_line"),
                                       *[F.col(f"`__t_{n}`").alias(f"c{k}") for k, n in enumerate(names)]), f"{folder}/{service}_texts")
    aside = replace_table(texts.where("__bad_line IS NOT NULL").select("file_name", "line_no", F.col("__bad_line").alias("line")),
                          f"{folder}/{service}_set_aside")
    log.info("%s: %d lines set aside", service, aside.count())
    good = texts.where("__bad_line IS NULL")

    counts = [F.struct(F.lit(n).alias("column_name"), F.count(f"c{k}").alias("filled"),
                       *[F.count(_value(F.col(f"c{k}"), kind)).alias(kind) for kind in SHAPES]).alias(f"c{k}") for k, n in enumerate(names)]
    per_file = (good.groupBy("file_name").agg(*counts)
                .select("file_name", F.explode(F.array(*[f"c{k}" for k in range(len(names))])).alias("c")).select("file_name", "c.*"))
    present = headers.select("file_name", F.explode(F.array_distinct("header")).alias("column_name")).where("column_name != ''")
    per_file = (present.join(per_file, ["file_name", "column_name"], "left").fillna(0)
                .withColumn("own_type", _first_fitting(F.col("filled"), {kind: F.col(kind) for kind in SHAPES})))

    def files_of_type(kind: str) -> Column:
        return F.count_if((F.col("filled") > 0) & (F.col("own_type") == kind))

    report = per_file.groupBy("column_name").agg(
        _first_fitting(F.sum("filled"), {kind: F.sum(kind) for kind in SHAPES}).alias("column_type"), F.sum("filled").alias("filled"),
        F.count(F.lit(1)).alias("files"), files_of_type("bigint").alias("bigint_files"), files_of_type("double").alias("double_files"),
        files_of_type("timestamp_ntz").alias("timestamp_files"), files_of_type("string").alias("string_files"))
    report = replace_table(report.select(F.lit(service).alias("service"), "*"), f"{folder}/{service}_columns")

    types = {r.column_name: r.column_type for r in report.collect()}  # one row for each column
    replace_table(good.select(*[_value(F.col(f"c{k}"), types[n]).alias(n) for k, n in enumerate(names)]), f"{folder}/{service}_tripdata")
    return report


def load_undeclared_csv(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Load every service's files into a table of its own; one report for all."""
    services = [r.service for r in lines.where("line_no = 1").select(service_of("file_name").alias("service")).distinct().orderBy("service").collect()]
    reports = [r for r in (load_undeclared(spark, lines, folder, s) for s in services) if r is not None]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def load_undeclared_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_undeclared_csv(spark, csv_lines(spark, data_dir), run_folder(spark, "undeclared"))


# Works on one row for each field instead of one for each line.
LOAD_UNDECLARED_CSV_SQL = r"""
WITH h AS (SELECT file_name, string_split(lower(line), ',') AS names FROM trip_csv_lines WHERE line_no = 1),
d AS (SELECT file_name, string_split(line, ',') AS fields FROM trip_csv_lines WHERE line_no > 1 AND line <> ''),
f AS (SELECT file_name, unnest(names) AS column_name, nullif(unnest(fields), '') AS value
      FROM d JOIN h USING (file_name) WHERE len(fields) = len(names)),
t AS (SELECT file_name, column_name, count(value) AS filled,
        count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) AS b,
        count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) AS d,
        count(*) FILTER (WHERE regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                           AND TRY_CAST(value AS TIMESTAMP) IS NOT NULL) AS t
      FROM f GROUP BY ALL),
a AS (SELECT regexp_extract(file_name, '^([a-z]+)_tripdata', 1) AS service, file_name, column_name,
        coalesce(filled, 0) AS filled, coalesce(b, 0) AS b, coalesce(d, 0) AS d, coalesce(t, 0) AS t
      FROM (SELECT file_name, unnest(list_distinct(names)) AS column_name FROM h) LEFT JOIN t USING (file_name, column_name))
SELECT service, column_name,
    CASE WHEN sum(filled) = 0 THEN 'string' WHEN sum(b) = sum(filled) THEN 'bigint' WHEN sum(d) = sum(filled) THEN 'double'
        WHEN sum(t) = sum(filled) THEN 'timestamp_ntz' ELSE 'string' END AS column_type,
    CAST(sum(filled) AS BIGINT) AS filled, count(*) AS files,
    count(*) FILTER (WHERE filled > 0 AND b = filled) AS bigint_files,
    count(*) FILTER (WHERE filled > 0 AND b < filled AND d = filled) AS double_files,
    count(*) FILTER (WHERE filled > 0 AND d < filled AND t = filled) AS timestamp_files,
    count(*) FILTER (WHERE filled > 0 AND d < filled AND t < filled) AS string_files
FROM a GROUP BY ALL
"""
