"""Taking a wrongly loaded month back out of an insert-only trip table.

A load adds only rows whose fingerprint the table doesn't hold yet. A month that should not have been
loaded has therefore kept out later copies of its rows. Withdrawing it removes its rows and brings in,
for each of their fingerprints, all copies of the earliest later month, so that the table is the one that loading
all other months in order would have given.

The pickup time is part of the fingerprint, so only the pickup days of the withdrawn rows can change. These
days are first written in full to a folder of their own, then put into the table day by day. If that is
interrupted, the next withdrawal from the table finishes it.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.sinks import partition_filter, read_table_or_none, replace_table
from tollgate.plans.loads import MONTH, backfill, by_name_rows_sql, good_part, staged_lines_by_name, stored_verdicts
from tollgate.session import run_folder
from tollgate.sources import landed_csv as lc
from tollgate.sources.tables import csv_lines

log = logging.getLogger("tollgate.loads")

STEPS = "correction string, step int"  # of the table of corrections: 0 is written in full, 1 is in the table


@dataclass
class Withdrawal:
    rows_removed: int
    rows_restored: int


def _note(spark: SparkSession, target: str, correction: str, step: int) -> None:
    spark.createDataFrame([(correction, step)], STEPS).coalesce(1).write.mode("append").parquet(f"{target}_corrections")


def _apply(spark: SparkSession, target: str, correction: str) -> None:
    """Replace the days of the correction in the table; days that lost all rows become empty."""
    days = spark.read.parquet(f"{correction}/days")
    rows = spark.read.parquet(f"{correction}/rows").drop("restored")
    (rows.hint("rebalance", "pickup_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("pickup_date").parquet(target))
    emptied = days.join(rows.select("pickup_date").distinct(), days["pickup_date"].eqNullSafe(rows["pickup_date"]), "left_anti")
    for r in emptied.collect():  # pickup days of one month's files
        day = r.pickup_date or "__HIVE_DEFAULT_PARTITION__"
        rows.drop("pickup_date").limit(0).write.mode("overwrite").parquet(f"{target}/pickup_date={day}")
    _note(spark, target, correction, 1)


def _finish_earlier(spark: SparkSession, target: str) -> None:
    steps = read_table_or_none(spark, f"{target}_corrections", STEPS)
    if steps is not None:
        for r in steps.groupBy("correction").agg(F.max("step").alias("step")).where("step = 0").collect():  # one at most
            log.warning("finishing the interrupted correction %s", r.correction)
            _apply(spark, target, r.correction)


def withdraw_month(spark: SparkSession, lines: DataFrame, target: str, service: str, month: str) -> Withdrawal:
    """Take ``month`` out of the table at ``target``, which ``load_month`` or a backfill by name filled.

    ``lines`` holds the files of all loaded months. Returns and logs the number of rows removed and restored. Withdrawing
    a month again, or one that was never loaded, changes nothing.
    """
    _finish_earlier(spark, target)
    table = spark.read.parquet(target)
    from_month = F.regexp_extract("filename", MONTH, 1) == month
    withdrawn = table.where(from_month)
    correction = f"{target}_correction_{uuid.uuid4().hex[:12]}"
    days = replace_table(withdrawn.select("pickup_date").distinct(), f"{correction}/days")
    if days.isEmpty():
        log.info("%s %s: nothing to withdraw", service, month)
        return Withdrawal(0, 0)
    on_days = partition_filter(days, "pickup_date")

    later = lc.files_of(lines, service).where(F.regexp_extract("file_name", MONTH, 1) > month)
    staging = replace_table(staged_lines_by_name(later, service), f"{correction}/staging")
    known = withdrawn.where(on_days).select("unique_row_id").distinct()
    copies = (good_part(staging, stored_verdicts(later, staging, f"{correction}/later")).where(on_days)
              .join(known, "unique_row_id", "left_semi").withColumn("month", F.regexp_extract("file_name", MONTH, 1)))
    first = copies.groupBy("unique_row_id").agg(F.min("month").alias("month"))
    restored = copies.join(first, ["unique_row_id", "month"]).select(*table.columns)

    rows = replace_table(table.where(on_days & ~from_month).withColumn("restored", F.lit(False))
                         .unionByName(restored.withColumn("restored", F.lit(True))), f"{correction}/rows")
    result = Withdrawal(withdrawn.where(on_days).count(), rows.where("restored").count())
    _note(spark, target, correction, 0)
    _apply(spark, target, correction)
    log.info("%s %s: removed %d rows, restored %d", service, month, result.rows_removed, result.rows_restored)
    return result


def undo_month_load_job(spark: SparkSession, data_dir: str, service: str = "yellow", month: str = "2019-03") -> DataFrame:
    """Load all months of a service in order, then withdraw ``month``; return the corrected table."""
    target, lines = f"{run_folder(spark, 'undo')}/{service}_tripdata", csv_lines(spark, data_dir)
    months = lc.files_of(lines, service).select(F.regexp_extract("file_name", MONTH, 1).alias("m")).agg(F.min("m"), F.max("m")).first()
    backfill(spark, lines, target, service, *months, by_name=True)
    withdraw_month(spark, lines, target, service, month)
    return spark.read.parquet(target).drop("pickup_date")


def undo_month_load_sql(service: str = "yellow", month: str = "2019-03") -> str:
    """The rows that loading every month but one in order leaves in the table."""
    return f"""
SELECT * EXCLUDE (file_month, first_month) FROM (
    SELECT *, min(file_month) OVER (PARTITION BY unique_row_id) AS first_month
    FROM ({by_name_rows_sql(service, "file_month")}) WHERE file_month <> '{month}')
WHERE file_month = first_month
"""


UNDO_MONTH_LOAD_SQL = undo_month_load_sql()
