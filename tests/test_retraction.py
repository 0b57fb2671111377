"""Withdrawing a loaded month, on small files built here (made up for the tests) and against SQL."""

import logging

import pytest

from oracle import compare, duck
from test_loads import HEADER, line, lines_df
from tollgate.plans import loads, retraction


def files(**bodies):
    return {f"yellow_tripdata_2019-{month[1:]}-000.csv.gz": [HEADER, *body] for month, body in bodies.items()}


def load_all(spark, lines, target, months):
    for month in months:
        loads.load_month(spark, lines, target, "yellow", month)


def stored(spark, target):
    return sorted(map(repr, spark.read.parquet(target).collect()))


def test_withdrawn_rows_leave_and_later_copies_come_in(spark, tmp_path, caplog):
    late, other = line(pickup="2019-01-07 09:00:00"), line(pickup="2019-03-02 09:00:00")
    lines = lines_df(spark, files(
        m01=[line()], m02=[line(), late, late, line(fare="9.00"), line(pickup="2019-02-09 01:00:00")],
        m03=[late, late, late, other], m04=[late, line(fare="9.00"), line(fare="N/A")], m05=[line(fare="9.00")]))
    months = ["2019-01", "2019-02", "2019-03", "2019-04", "2019-05"]
    target, plain = str(tmp_path / "t"), str(tmp_path / "plain")
    load_all(spark, lines, target, months)
    with caplog.at_level(logging.INFO, "tollgate.loads"):
        first = retraction.withdraw_month(spark, lines, target, "yellow", "2019-02")
    assert (first.rows_removed, first.rows_restored) == (4, 4)
    assert "removed 4 rows, restored 4" in caplog.text
    load_all(spark, lines, plain, [m for m in months if m != "2019-02"])
    assert stored(spark, target) == stored(spark, plain)
    for month in ("2019-02", "2018-12"):
        again = retraction.withdraw_month(spark, lines, target, "yellow", month)
        assert (again.rows_removed, again.rows_restored) == (0, 0)
    assert stored(spark, target) == stored(spark, plain)


def test_interrupted_withdrawal_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    lines = lines_df(spark, files(m01=[line(), line(fare="8.00")], m02=[line()]))
    target = str(tmp_path / "t")
    load_all(spark, lines, target, ["2019-01", "2019-02"])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(retraction, "_apply", stop)
        with pytest.raises(KeyboardInterrupt):
            retraction.withdraw_month(spark, lines, target, "yellow", "2019-01")
    assert spark.read.parquet(target).count() == 2
    retraction.withdraw_month(spark, lines, target, "yellow", "2019-01")
    assert [r.filename for r in spark.read.parquet(target).collect()] == ["yellow_tripdata_2019-02-000.csv"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sql(spark, sf0001, folder):
    data = sf0001.replace("sf0.001", folder)
    compare(retraction.undo_month_load_job(spark, data), duck(data), retraction.UNDO_MONTH_LOAD_SQL)
