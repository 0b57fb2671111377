"""The plausibility check splits each feed without losing rows or columns, and tables are replaced whole."""

from tollgate.operators.sinks import replace_table
from tollgate.plans import raw_checks
from tollgate.sources.tables import green_trips, taxi_zones, yellow_trips


def test_passed_and_quarantined_rows_make_up_each_feed(spark, sf0001, tmp_path):
    feeds = {"yellow": yellow_trips(spark, sf0001), "green": green_trips(spark, sf0001)}
    bad = raw_checks.implausible_trips_quarantine(spark, feeds, taxi_zones(spark, sf0001), str(tmp_path))
    for service, raw in feeds.items():
        passed = spark.read.parquet(f"{tmp_path}/passed/{service}")
        assert passed.dtypes == raw.dtypes
        assert 0 < passed.count() == raw.count() - bad.where(f"service = '{service}'").count()
        assert passed.exceptAll(raw).count() == 0


def test_replaced_table_keeps_no_old_partition(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    replace_table(rows, str(tmp_path / "t"), ["p"])
    assert [r.p for r in replace_table(rows.where("p = 'b'"), str(tmp_path / "t"), ["p"]).collect()] == ["b"]
