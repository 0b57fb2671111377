"""The whole warehouse built from landed lines."""

from pyspark.sql import functions as F

from tollgate.plans.warehouse import build_warehouse
from tollgate.sources.tables import csv_lines, taxi_zones


def test_warehouse_holds_all_tables_and_its_report_adds_up(spark, sf0001, tmp_path):
    folder = str(tmp_path / "w")
    report = build_warehouse(spark, csv_lines(spark, sf0001), taxi_zones(spark, sf0001), folder)
    tables = {t: spark.read.parquet(f"{folder}/{t}") for t in (
        "raw/green_tripdata", "raw/yellow_tripdata", "dim_zones", "dim_vendors", "fact_trips", "test_results")}
    assert tables["test_results"].count() == 14
    known = tables["fact_trips"].join(tables["dim_zones"], F.col("pickup_location_id") == F.col("location_id"), "left_semi")
    want = known.agg(F.count(F.lit(1)), F.sum("total_amount")).first()
    got = report.agg(F.sum("total_monthly_trips"), F.sum("revenue_monthly_total_amount")).first()
    assert got[0] > 0 and tuple(got) == tuple(want)
    rows = sorted(map(repr, report.collect()))
    again = build_warehouse(spark, csv_lines(spark, sf0001), taxi_zones(spark, sf0001), folder)
    assert sorted(map(repr, again.collect())) == rows
