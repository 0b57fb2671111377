"""Column expressions on small literal inputs (all values made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from tollgate.functions import expressions as ex


def test_double_text_is_plain_and_shortest(spark):
    df = spark.createDataFrame([(12.0,), (1.99,), (12345678.5,), (0.0005,), (-3.25,), (None,)], "x double")
    got = [r[0] for r in df.select(ex.double_text("x")).collect()]
    assert got == ["12.0", "1.99", "12345678.5", "0.0005", "-3.25", None]


def test_timestamp_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 3, 10, 2, 30, 0),)], "t timestamp_ntz")
    assert df.select(ex.timestamp_text("t")).first()[0] == "2019-03-10 02:30:00"


def test_zone_label_reads_null_as_empty(spark):
    df = spark.createDataFrame([(None, "X"), ("B", None), ("B", "Z")], "b string, z string")
    assert [r[0] for r in df.select(ex.zone_label("b", "z")).collect()] == [" / X", "B / ", "B / Z"]


def test_labels_leave_other_codes_null(spark):
    df = spark.createDataFrame([(1,), (4,), (5,), (6,), (None,)], "c int")
    rows = df.select(ex.vendor_name("c"), ex.payment_type_name("c")).collect()
    assert [r[0] for r in rows] == ["Creative Mobile Technologies", "Unknown Vendor", None, None, None]
    assert [r[1] for r in rows] == ["Credit card", "Dispute", "Unknown", "Voided trip", None]


def test_month_range_rolls_over_and_is_empty_when_reversed(spark):
    assert [r.month for r in ex.month_range(spark, "2019-11", "2020-02").collect()] == [
        "2019-11", "2019-12", "2020-01", "2020-02"]
    assert ex.month_range(spark, "2020-02", "2019-11").count() == 0
    assert ex.shift_month("2019-01", -1) == "2018-12"


def test_surrogate_key_text_forms(spark):
    df = spark.createDataFrame([("green", None)], "s string, p int").withColumn(
        "fare", F.lit(7.5).cast("decimal(18,3)"))
    key = df.select(ex.surrogate_key([F.col("s"), F.col("p").cast("string"), F.col("fare").cast("string")])).first()[0]
    import hashlib
    assert key == hashlib.md5(b"green-_dbt_utils_surrogate_key_null_-7.500").hexdigest()


def test_fingerprint_without_separator_collides(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3")], "a string, b string")
    plain = [r[0] for r in df.select(ex.fingerprint_hex([F.col("a"), F.col("b")])).collect()]
    separated = [r[0] for r in df.select(ex.fingerprint_hex([F.col("a"), F.col("b")], "|")).collect()]
    assert plain[0] == plain[1] and separated[0] != separated[1]


def test_strict_and_lenient_casts(spark):
    df = spark.createDataFrame([("3",), ("x",)], "s string")
    assert [r[0] for r in df.select(ex.safe_cast("s", "int", lenient=True)).collect()] == [3, None]
    import pytest
    with pytest.raises(Exception):
        df.select(ex.strict_cast("s", "int")).collect()


def test_double_text_is_plain_and_keeps_every_digit(spark):
    values = {1.5e-13: "0.00000000000015", 0.000123456789012345: "0.000123456789012345", 1e-3: "0.001", 12345678.5: "12345678.5",
              1e7: "10000000.0", 1.7976931348623157e308: "17976931348623157" + "0" * 292 + ".0", 5e-324: "0." + "0" * 323 + "49",
              -2.5e-5: "-0.000025", 0.0: "0.0", 3.25: "3.25"}
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = dict(map(tuple, df.select("v", ex.double_text("v")).collect()))
    assert {v: float(t) for v, t in got.items()} == {v: v for v in values}
    assert {v: t for v, t in got.items() if v != 5e-324} == {v: t for v, t in values.items() if v != 5e-324}
