"""The whole warehouse from landed CSV lines: raw tables, star schema, data tests and the revenue report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.sinks import replace_table
from tollgate.plans.loads import build_raw_tables
from tollgate.plans.marts import build_star
from tollgate.plans.reports import monthly_revenue_per_location
from tollgate.session import run_folder
from tollgate.sources.tables import csv_lines, taxi_zones

log = logging.getLogger("tollgate.warehouse")


def build_warehouse(spark: SparkSession, lines: DataFrame, zones: DataFrame, folder: str) -> DataFrame:
    """Build every table under ``folder`` and return the monthly revenue per pickup zone.

    Files that don't parse are reported and left out. The results of the data tests are written to
    ``test_results``; failing tests are logged and stop nothing.
    """
    build_raw_tables(spark, lines, folder)
    green, yellow = (spark.read.parquet(f"{folder}/raw/{service}_tripdata") for service in ("green", "yellow"))
    results = replace_table(build_star(spark, green, yellow, zones, folder), f"{folder}/test_results")
    for r in results.where(F.col("failures") > 0).collect():  # at most one row for each test
        log.warning("data test fails: %s", r.asDict())
    return monthly_revenue_per_location(spark.read.parquet(f"{folder}/fact_trips"), zones)


def build_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_warehouse(spark, csv_lines(spark, data_dir), taxi_zones(spark, data_dir), run_folder(spark, "warehouse"))
