"""Streaming jobs stopped and restarted over inputs that arrive in parts.

The inputs are the test folder's own tables, split here into several Parquet
files that land in two rounds; each job runs once per round on the same
checkpoint, and the final table must equal one run over everything.
"""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from oracle import compare, duck
from tollgate.plans import loads, marts
from tollgate.streaming import incremental


def split_table(spark, data_dir, name, out_dir, parts=3):
    """Write the table as ``parts`` files into out_dir/name, the first ``parts - 1`` now; return the last."""
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    folder = os.path.join(out_dir, name)
    for i in range(parts - 1):
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(folder)
    return lambda: df.where(bucket == parts - 1).coalesce(1).write.mode("append").parquet(folder)


def test_fact_table_maintained_incrementally_equals_rebuild(spark, sf001, tmp_path):
    rest_g = split_table(spark, sf001, "green_tripdata", str(tmp_path / "in"))
    rest_y = split_table(spark, sf001, "yellow_tripdata", str(tmp_path / "in"))
    out = str(tmp_path / "out")
    g, y = str(tmp_path / "in" / "green_tripdata"), str(tmp_path / "in" / "yellow_tripdata")
    incremental.fact_trips_incremental(spark, g, y, out)
    rest_g()
    rest_y()
    final = incremental.fact_trips_incremental(spark, g, y, out)
    compare(final, duck(sf001), marts.FACT_TRIPS_SQL)


def test_catch_up_loads_each_file_once_across_restarts(spark, sf001, tmp_path):
    arrivals = spark.read.parquet(os.path.join(sf001, "landed_files.parquet"))
    folder = str(tmp_path / "arrivals")
    cut = arrivals.approxQuantile("arrival_id", [0.5], 0.0)[0]
    arrivals.where(F.col("arrival_id") <= cut).coalesce(1).write.parquet(folder)
    lines = spark.read.parquet(os.path.join(sf001, "trip_csv_lines.parquet"))
    out = str(tmp_path / "out")
    incremental.catch_up_landed_files(spark, folder, lines, out)
    arrivals.where(F.col("arrival_id") > cut).coalesce(1).write.mode("append").parquet(folder)
    trips, ledger = incremental.catch_up_landed_files(spark, folder, lines, out)
    con = duck(sf001)
    compare(trips, con, loads.CATCH_UP_LANDED_FILES_SQL)
    assert ledger.groupBy("file_name").count().where("count > 1").count() == 0


def test_service_without_arrivals_gives_empty_tables(spark, sf0001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf0001, "trip_csv_lines.parquet"))
    arrivals = str(tmp_path / "in")
    spark.read.parquet(os.path.join(sf0001, "landed_files.parquet")).where("service = 'green'").coalesce(1).write.parquet(arrivals)
    trips, ledger = incremental.catch_up_landed_files(spark, arrivals, lines, str(tmp_path / "out"))
    assert (trips.count(), ledger.count()) == (0, 0)
    assert trips.columns[:2] == ["unique_row_id", "filename"] and "pickup_date" not in trips.columns


def test_fact_batch_can_be_repeated_and_never_touches_earlier_ones(spark, sf0001, tmp_path):
    staged = marts.staged_trips(spark.read.parquet(os.path.join(sf0001, "green_tripdata.parquet")), spark.read.parquet(os.path.join(sf0001, "yellow_tripdata.parquet")))
    half, table = F.pmod(F.xxhash64("pickup_datetime", "tip_amount"), F.lit(2)), str(tmp_path / "fact")
    incremental.merge_fact_batch(spark, staged.where(half == 0), table, 0)
    first = set(spark.read.parquet(table).inputFiles())
    for _ in range(2):  # the second run stands for a replay after a failure
        incremental.merge_fact_batch(spark, staged.where(half == 1), table, 1)
    stored = spark.read.parquet(table)
    assert first <= set(stored.inputFiles())
    compare(incremental.newest_days(stored).select(*marts.FACT_COLUMNS), duck(sf0001), marts.FACT_TRIPS_SQL)
