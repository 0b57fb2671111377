"""Replacing a table release by release."""

import datetime as dt

import pytest

from oracle import compare, duck
from tollgate.operators import releases as r
from tollgate.plans import releases as jobs


def test_readers_keep_the_old_release_until_the_new_one_is_complete(spark, tmp_path):
    table = str(tmp_path / "t")
    with pytest.raises(ValueError):
        r.read_release(spark, table)
    r.publish(spark.range(3), table)
    first = r.current_release(spark, table)
    broken = spark.range(100, 300, numPartitions=8).selectExpr("IF(id = 299, CAST(raise_error('stopped') AS BIGINT), id) AS id")
    with pytest.raises(Exception, match="stopped"):
        r.publish(broken, table)
    assert r.read_release(spark, table).count() == 3
    r.publish(spark.range(5), table)
    assert r.read_release(spark, table).count() == 5
    assert r.make_current(spark, table, first).count() == r.read_release(spark, table).count() == 3
    assert [tuple(x)[::2] for x in r.releases(spark, table).orderBy("number").collect()] == [(1, 3), (2, 5), (3, 3)]
    with pytest.raises(ValueError):
        r.make_current(spark, table, "unknown")


def test_notes_on_small_releases(spark):
    schema = "trip_id string, service_type string, a int, b string"
    old = spark.createDataFrame([("1", "x", 1, "p"), ("2", "x", None, None), ("3", "y", 3, None)], schema)
    new = spark.createDataFrame([("1", "x", 2, "q"), ("2", "x", None, "r"), ("4", "y", 3, None)], schema)
    got = {tuple(n) for n in jobs.release_notes(old, new).collect()}
    assert got == {("x", "changed", "a", 1), ("x", "changed", "b", 2), ("y", "added", None, 1), ("y", "removed", None, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, sf001, folder):
    data = sf001.replace("sf0.01", folder)
    compare(jobs.release_fact_trips_job(spark, data), duck(data), jobs.RELEASE_FACT_TRIPS_SQL)


def test_notes_compare_only_what_an_id_leaves_open(spark, tmp_path, capsys):
    columns = "VendorID bigint, {0}_pickup_datetime timestamp_ntz, {0}_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, RatecodeID bigint, " \
              "store_and_fwd_flag string, PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, mta_tax double, " \
              "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, source_file string"
    at = dt.datetime(2020, 1, 5, 8)

    def trip(zone, tip, month):
        return (1, at, at + dt.timedelta(minutes=9), 1, 2.0, 1, "N", zone, 7, 1, 9.0, 0.0, 0.5, tip, 0.0, 0.0, 12.0, f"yellow_tripdata_{month}-000.parquet")

    yellow = spark.createDataFrame([trip(3, 2.0, "2020-01"), trip(3, 1.0, "2020-12"), trip(4, 2.0, "2020-12"), trip(5, 2.0, "2020-02")], columns.format("tpep"))
    green = spark.createDataFrame([], columns.format("lpep") + ", ehail_fee double, trip_type bigint")
    notes = jobs.release_fact_trips(green, yellow, str(tmp_path / "t"))
    assert {tuple(n) for n in notes.collect()} == {("yellow", "added", None, 1), ("yellow", "changed", "tip_amount", 1)}
    notes.explain()
    plan = capsys.readouterr().out
    assert "tip_amount" in plan and "fare_amount" not in plan and "vendor_name" not in plan
