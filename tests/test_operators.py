"""Staging, deduplication, joins, sinks and data tests on hand-built rows (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from tollgate.operators import quality
from tollgate.operators.dedup import dedup_min
from tollgate.operators.joins import trips_with_zones
from tollgate.operators.sinks import empty_table, merge_insert_only
from tollgate.plans import marts

T0 = dt.datetime(2019, 1, 5, 10, 0, 0)
T1 = dt.datetime(2019, 1, 5, 10, 20, 0)

YELLOW = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
          "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
          "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
          "total_amount double, congestion_surcharge double, source_file string")
GREEN = ("VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
         "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
         "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
         "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
         "total_amount double, payment_type double, trip_type double, congestion_surcharge double, source_file string")


def yellow_row(tip=1.0, payment=2, passengers=1, surcharge=0.3, vendor=2, flag="N"):
    return (vendor, T0, T1, passengers, 2.5, 1, flag, 10, 20, payment, 7.5, 0.5, 0.5, tip, 0.0, surcharge,
            12.3, 2.5, "yellow_tripdata_2019-01-000.parquet")


def test_dedup_takes_each_minimum_and_labels_after(spark):
    yellow = spark.createDataFrame([yellow_row(1.0, 2, flag="Y"), yellow_row(3.0, 1, flag="N")], YELLOW)
    green = spark.createDataFrame([], GREEN)
    fact = marts.fact_trips(green, yellow).collect()
    assert len(fact) == 1
    r = fact[0]
    assert float(r.tip_amount) == 1.0 and r.payment_type == 1 and r.payment_type_name == "Credit card"
    assert r.store_and_fwd_flag == "N" and r.trip_type == 1 and float(r.ehail_fee) == 0.0
    assert str(r.fare_amount) == "7.500"


def test_null_inside_key_groups_and_keeps_a_key(spark):
    yellow = spark.createDataFrame([yellow_row(passengers=None), yellow_row(passengers=None)], YELLOW)
    fact = marts.fact_trips(spark.createDataFrame([], GREEN), yellow).collect()
    assert len(fact) == 1 and fact[0].trip_id is not None and fact[0].passenger_count is None


def test_null_vendor_rows_drop(spark):
    yellow = spark.createDataFrame([yellow_row(vendor=None)], YELLOW)
    assert marts.fact_trips(spark.createDataFrame([], GREEN), yellow).count() == 0


def test_positional_union_swaps_yellow_fees(spark):
    yellow = spark.createDataFrame([yellow_row(surcharge=0.3)], YELLOW)
    green = spark.createDataFrame([], GREEN)
    by_name = marts.fact_trips(green, yellow).first()
    positional = marts.fact_trips(green, yellow, by_name=False).first()
    assert (float(by_name.improvement_surcharge), float(by_name.ehail_fee)) == (0.3, 0.0)
    assert (float(positional.improvement_surcharge), float(positional.ehail_fee)) == (0.0, 0.3)
    assert by_name.trip_id == positional.trip_id


def test_dev_window_keeps_start_drops_end(spark):
    rows = []
    for t in (dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1)):
        r = list(yellow_row())
        r[1] = t
        rows.append(tuple(r))
    yellow = spark.createDataFrame(rows, YELLOW)
    fact = marts.fact_trips(spark.createDataFrame([], GREEN), yellow, window=marts.DEV_WINDOW).collect()
    assert [r.pickup_datetime for r in fact] == [dt.datetime(2019, 1, 1)]


def test_dedup_is_independent_of_partitioning(spark):
    rows = [(i % 7, i % 3, float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, j int, v double")
    a = sorted(dedup_min(df, ["k", "j"], ["v"]).collect())
    b = sorted(dedup_min(df.repartition(13), ["k", "j"], ["v"]).collect())
    assert a == b and len(a) == 21


def test_trips_with_zones_drops_unmatched_and_null(spark):
    trips = spark.createDataFrame(
        [(T0, T1, 5.0, 1, 2), (T0, T1, 6.0, 999, 2), (T0, T1, 7.0, None, 2)],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, total_amount double, "
        "PULocationID bigint, DOLocationID bigint")
    zones = spark.createDataFrame([(1, None, "X", "Z"), (2, "B", "Y", "Z")],
                                  "locationid int, borough string, zone string, service_zone string")
    out = trips_with_zones(trips, zones).collect()
    assert [(r.pickup_loc, r.dropoff_loc) for r in out] == [(" / X", "B / Y")]


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, 6), (1, None), (None, 1), (2, 0)], "id int, pay int")
    assert quality.check_unique(df, "id").collect()[0]["count"] == 2
    assert quality.check_not_null(df, "id").count() == 1
    assert sorted(r.pay for r in quality.check_accepted_values(df, "pay", [1, 2, 3, 4, 5]).collect()) == [0, 6]
    parent = spark.createDataFrame([(1,)], "pid int")
    assert quality.check_relationships(df, "id", parent, "pid").count() == 1


def test_insert_only_merge_keeps_batch_copies_once(spark, tmp_path):
    batch = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    first = merge_insert_only(spark, batch, str(tmp_path / "t"), "k")
    second = merge_insert_only(spark, batch, str(tmp_path / "t"), "k")
    assert (first.rows_added, second.rows_added, second.rows_after) == (3, 0, 3)


def test_text_codes_strict_and_lenient(spark):
    from tollgate.operators.staging import stage_trips

    rows = [(2, T0, T1, 1, 2.5, rate, "N", 10, 20, 1, 7.5, 0.5, 0.5, 1.0, 0.0, 0.3, 9.8, 2.5, "f")
            for rate in ("3.0", "x")]
    yellow = spark.createDataFrame(rows, YELLOW.replace("RatecodeID bigint", "RatecodeID string"))
    lenient = [r.rate_code_id for r in stage_trips(yellow, "yellow", lenient=True).collect()]
    assert lenient == [None, None]
    strict = stage_trips(yellow.where("RatecodeID = '3.0'"), "yellow").first()
    assert strict.rate_code_id == 3
    import pytest
    with pytest.raises(Exception):
        stage_trips(yellow, "yellow").collect()


def test_empty_tables_have_their_columns_and_need_no_python(spark):
    table = empty_table(spark, "`a.b` bigint, t timestamp_ntz, d decimal(18,3), x array<struct<y: binary>>")
    assert table.dtypes == [("a.b", "bigint"), ("t", "timestamp_ntz"), ("d", "decimal(18,3)"), ("x", "array<struct<y:binary>>")]
    assert table.collect() == [] and empty_table(spark, table.schema).schema == table.schema
    assert "ExistingRDD" not in table._jdf.queryExecution().toString()
