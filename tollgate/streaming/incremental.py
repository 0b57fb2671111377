"""Incremental maintenance of stored tables from streams.

* :func:`fact_trips_incremental` merges each batch of raw rows into the
  stored fact table by the ten-column trip key, taking the minimum of each
  other column, so the table always equals a full rebuild.
* :func:`catch_up_landed_files` loads each landed CSV file once, on its first
  arrival, by the local load's rules, and keeps a ledger of what each file
  added.

Both write per batch only what the batch touches: the fact table is
partitioned by batch id and pickup date, and a batch writes the dates it holds in
full, so that the newest batch of each date counts; the
loaded-trip table and its ledger are partitioned by batch id. A batch
(re)writes only partitions of its own from those of earlier batches, so nothing it needs
is ever overwritten, and a batch replayed after a failure writes the same result again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.operators.dedup import dedup_min
from tollgate.operators.joins import bounded_broadcast
from tollgate.operators.sinks import empty_table, partition_filter, read_table_or_none
from tollgate.plans.loads import good_part, staged_lines_by_name, verdicts_from_staging
from tollgate.plans.marts import FACT_COLUMNS, TRIP_KEY, TRIP_MINIMA, label_trips, staged_trips
from tollgate.session import run_folder
from tollgate.sources import landed_csv as lc
from tollgate.sources.tables import csv_lines
from tollgate.streaming.jobs import read_stream, run_to_end, table_glob

log = logging.getLogger("tollgate.streaming")

DAY = "__pickup_day"
LEDGER = "file_name string, first_landed_at timestamp_ntz, data_lines bigint, status string, rows_added bigint, rows_known bigint"


def _before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What earlier batches wrote to the table."""
    table = read_table_or_none(spark, path)
    return None if table is None else table.where(F.col("batch_id") < batch_id)


def newest_days(table: DataFrame) -> DataFrame:
    """The rows of each pickup day's newest batch (one small row per day is broadcast, read from folder names)."""
    newest = table.groupBy(F.col(DAY).alias("day")).agg(F.max("batch_id").alias("newest"))
    return (table.join(bounded_broadcast(newest), table[DAY].eqNullSafe(newest["day"]) & (table["batch_id"] == newest["newest"]), "left_semi"))


def merge_fact_batch(spark: SparkSession, batch: DataFrame, table: str, batch_id: int) -> None:
    """Merge staged rows with what earlier batches left of their pickup days, as the days' new content."""
    staged = batch.withColumn(DAY, F.to_date("pickup_datetime"))
    existing = _before(spark, table, batch_id)
    merged = dedup_min(batch, TRIP_KEY, TRIP_MINIMA)
    if existing is not None:
        old = newest_days(existing.where(partition_filter(staged, DAY)))
        merged = dedup_min(merged.unionByName(old.select(*merged.columns)), TRIP_KEY, TRIP_MINIMA)
    facts = label_trips(merged).withColumns({DAY: F.to_date("pickup_datetime"), "batch_id": F.lit(batch_id)})
    (facts.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", DAY).parquet(table))


def fact_trips_incremental(spark: SparkSession, green_path: str, yellow_path: str, folder: str) -> DataFrame:
    green = read_stream(spark, green_path)
    yellow = read_stream(spark, yellow_path)
    staged = staged_trips(green, yellow)
    table = f"{folder}/fact_trips"

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_fact_batch(spark, batch, table, batch_id)

    run_to_end(staged.writeStream.foreachBatch(apply), f"{folder}/checkpoint")
    stored = read_table_or_none(spark, table)
    if stored is None:
        return empty_table(spark, label_trips(staged).schema)
    return newest_days(stored).select(*FACT_COLUMNS)


def fact_trips_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_trips_incremental(spark, table_glob(data_dir, "green_tripdata"),
                                  table_glob(data_dir, "yellow_tripdata"), run_folder(spark, "fact-incremental"))


# ---------------------------------------------------------------- catch-up of landed files


def load_arrival_batch(spark: SparkSession, arrivals: DataFrame, lines: DataFrame, service: str,
                       target: str, ledger: str, batch_id: int) -> None:
    """Load the files whose first arrival is in this batch, in arrival order."""
    firsts = arrivals.groupBy("file_name").agg(
        F.min(F.struct("landed_at", "arrival_id")).alias("__first"))
    done = _before(spark, ledger, batch_id)
    if done is not None:
        firsts = firsts.join(done.select("file_name"), "file_name", "left_anti")
    order = Window.orderBy("__first")
    files = firsts.select("file_name", F.col("__first.landed_at").alias("first_landed_at"),
                          F.row_number().over(order).alias("__order"))
    files = files.checkpoint(eager=True)
    if files.isEmpty():
        return
    file_lines = lines.join(bounded_broadcast(files.select("file_name")), "file_name", "left_semi")
    # Parse once, with each line's checks; verdicts and rows both read the result.
    parsed = staged_lines_by_name(file_lines, service).checkpoint(eager=True)
    verdicts = verdicts_from_staging(file_lines, parsed)
    arrived = bounded_broadcast(files.select(F.regexp_replace("file_name", r"\.gz$", "").alias("filename"), "__order"))
    staged = good_part(parsed, verdicts).drop("file_name", "line_bad", "missing_columns").join(arrived, "filename")
    staged = staged.checkpoint(eager=True)
    prior = _before(spark, target, batch_id)
    if prior is not None:
        # A known fingerprint has the same pickup text, so only the batch's pickup days can hold it;
        # the target is sorted by day within its files, so this filter skips most row groups.
        prior = prior.where(partition_filter(staged, "pickup_date"))
        known_ids = prior.select("unique_row_id").distinct().withColumn("__in_target", F.lit(True))
        staged = staged.join(known_ids, "unique_row_id", "left")
    else:
        staged = staged.withColumn("__in_target", F.lit(None).cast("boolean"))
    first = staged.groupBy("unique_row_id").agg(F.min("__order").alias("__first_order"))
    staged = staged.join(first, "unique_row_id").withColumn(
        "__new", F.col("__in_target").isNull() & (F.col("__order") == F.col("__first_order")))
    staged = staged.checkpoint(eager=True)
    columns = ["unique_row_id", "filename"] + [n for n, _ in lc.DECLARED[service]] + ["pickup_date"]
    (staged.where("__new").select(*columns).withColumn("batch_id", F.lit(batch_id))
     .sortWithinPartitions("pickup_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))
    per_file = staged.groupBy("filename").agg(F.count_if("__new").alias("rows_added"),
                                              F.count_if(~F.col("__new")).alias("rows_known"))
    entries = (files.join(verdicts.select("file_name", "data_lines", "ok"), "file_name", "left")
               .join(per_file, F.regexp_replace("file_name", r"\.gz$", "") == F.col("filename"), "left")
               .select("file_name", "first_landed_at",
                       F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
                       F.when(F.coalesce("ok", F.lit(True)), "loaded").otherwise("failed").alias("status"),
                       F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
                       F.coalesce("rows_known", F.lit(0)).cast("bigint").alias("rows_known"),
                       F.lit(batch_id).alias("batch_id")))
    entries = entries.checkpoint(eager=True)
    total = entries.agg(F.count(F.lit(1)), F.count_if(F.col("status") == "failed"), F.sum("rows_added"), F.sum("rows_known")).first()
    log.info("%d files, %d of them failed: %d rows added, %d already known", *total)
    (entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(ledger))


def catch_up_landed_files(spark: SparkSession, arrivals_path: str, lines: DataFrame, folder: str,
                          service: str = "yellow") -> tuple[DataFrame, DataFrame]:
    """(loaded trips, ledger) after loading every landed file of ``service`` once; both empty without arrivals."""
    arrivals = read_stream(spark, arrivals_path).where(F.col("service") == service)
    target, ledger = f"{folder}/trips", f"{folder}/ledger"

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_arrival_batch(spark, batch, lines, service, target, ledger, batch_id)

    run_to_end(arrivals.writeStream.foreachBatch(apply), f"{folder}/checkpoint")
    trips = read_table_or_none(spark, target)
    book = read_table_or_none(spark, ledger)
    if trips is None or book is None:
        columns = staged_lines_by_name(lines, service).drop("file_name", "line_bad", "missing_columns", "pickup_date").schema
        return empty_table(spark, columns), empty_table(spark, LEDGER)
    return trips.drop("batch_id", "pickup_date"), book.drop("batch_id")


def catch_up_landed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, _ = catch_up_landed_files(spark, table_glob(data_dir, "landed_files"), csv_lines(spark, data_dir),
                                     run_folder(spark, "catch-up"))
    return trips


def load_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, ledger = catch_up_landed_files(spark, table_glob(data_dir, "landed_files"), csv_lines(spark, data_dir),
                                      run_folder(spark, "catch-up"))
    return ledger.select("file_name", "first_landed_at", "data_lines", "status", "rows_added", "rows_known")
