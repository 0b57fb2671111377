"""Approximate, sampled and learned results checked against their stated bounds at sf0.01."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from oracle import duck
from tollgate.plans import marts, raw_checks, reports


def test_distinct_trip_estimates_within_five_percent(spark, sf001):
    got = {(r.service, r.file_month): (r.rows, r.approx_trips)
           for r in raw_checks.approx_distinct_trips_per_month_job(spark, sf001).collect()}
    con = duck(sf001)
    exact = {}
    for service, table, p, d in (("yellow", "yellow_tripdata", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
                                 ("green", "green_tripdata", "lpep_pickup_datetime", "lpep_dropoff_datetime")):
        for month, rows, trips in con.sql(
                f"SELECT regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1), count(*), "
                f"count(DISTINCT (VendorID, {p}, {d}, PULocationID, DOLocationID, fare_amount, trip_distance)) "
                f"FROM {table} GROUP BY 1").fetchall():
            exact[(service, month)] = (rows, trips)
    assert set(got) == set(exact)
    for k, (rows, trips) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - trips) <= 0.05 * trips


def test_fare_percentiles_within_rank_tolerance(spark, sf001):
    fact = marts.fact_from_dir(spark, sf001)
    got = reports.approx_fare_percentiles_by_zone(fact).toPandas()
    fares = fact.where(F.col("pickup_location_id").isNotNull()).select(
        "service_type", "pickup_location_id", F.col("fare_amount").cast("double").alias("f")).toPandas()
    groups = {k: np.sort(g.f.values) for k, g in fares.groupby(["service_type", "pickup_location_id"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        values = groups[(r.service_type, r.pickup_location_id)]
        n = len(values)
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(values, float(v), "left") + 1
            hi = np.searchsorted(values, float(v), "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_stratified_sample_is_unchanged_rows_within_bounds(spark, sf001):
    fact = marts.fact_from_dir(spark, sf001).cache()
    sample = reports.stratified_trip_sample(fact, 0.01, seed=11)
    again = reports.stratified_trip_sample(fact, 0.01, seed=11)
    assert sorted(sample.select("trip_id").collect()) == sorted(again.select("trip_id").collect())
    assert sample.subtract(fact).count() == 0
    assert sample.groupBy("trip_id").count().where("count > 1").count() == 0
    month = F.trunc(F.to_date("pickup_datetime"), "month")
    sizes = {(r.service_type, r.m): r.n for r in fact.groupBy("service_type", month.alias("m"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {(r.service_type, r.m): r.n for r in sample.groupBy("service_type", month.alias("m"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    for k, n in sizes.items():
        assert abs(kept.get(k, 0) - n * 0.01) <= 4 * (n * 0.01) ** 0.5 + 1
    fact.unpersist()


def _auc(y, p):
    ranks = pd.Series(p).rank().values
    n1 = y.sum()
    n0 = len(y) - n1
    return (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_heavy_hitters_cover_every_heavy_route(spark, sf001):
    got = {(r.PULocationID, r.DOLocationID): r.est_rows
           for r in raw_checks.heavy_hitter_routes_job(spark, sf001).collect()}
    con = duck(sf001)
    n = con.sql("SELECT count(*) FROM yellow_tripdata").fetchall()[0][0]
    for pu, do, c in con.sql("SELECT PULocationID, DOLocationID, count(*) FROM yellow_tripdata GROUP BY 1, 2").fetchall():
        if c >= 0.002 * n:
            assert abs(got[(pu, do)] - c) <= 0.0005 * n
        if c < 0.0015 * n:
            assert (pu, do) not in got
