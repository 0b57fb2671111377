"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Vendor codes and their names, as the trip feeds define them.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown Vendor"}

# Payment type codes and their labels, as the trip feeds define them.
PAYMENT_TYPE_NAMES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Text that stands for NULL inside a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: str | Column, data_type: str) -> Column:
    """Cast that fails the query on bad input, whatever the session's ANSI setting."""
    value = col_of(c)
    cast = value.try_cast(data_type)
    return F.when(value.isNotNull() & cast.isNull(), F.raise_error(F.concat(
        F.lit(f"cannot cast to {data_type}: "), value.cast("string")))).otherwise(cast)


def safe_cast(c: str | Column, data_type: str, lenient: bool = False) -> Column:
    """NULL on bad input when ``lenient``; otherwise the strict cast."""
    return col_of(c).try_cast(data_type) if lenient else strict_cast(c, data_type)


def label(c: str | Column, names: Mapping[int, str]) -> Column:
    """A CASE chain from code to name; codes not listed give NULL."""
    expr = None
    for code, name in names.items():
        expr = F.when(col_of(c) == code, F.lit(name)) if expr is None else expr.when(col_of(c) == code, F.lit(name))
    return expr


def vendor_name(c: str | Column) -> Column:
    return label(c, VENDOR_NAMES)


def payment_type_name(c: str | Column) -> Column:
    return label(c, PAYMENT_TYPE_NAMES)


def timestamp_text(c: str | Column, zone_free: bool = True) -> Column:
    """YYYY-MM-DD HH:MM:SS text of a timestamp.

    A zone-free timestamp is printed as stored, whatever the session time zone
    (formatting through a zoned timestamp would move wall-clock times that fall
    in a daylight-saving gap).
    """
    if zone_free:
        return F.substring(col_of(c).cast("timestamp_ntz").cast("string"), 1, 19)
    return F.date_format(col_of(c), TIMESTAMP_TEXT)


def double_text(c: str | Column) -> Column:
    """Shortest round-trip text of a double, in plain notation, with at least one decimal.

    Spark prints magnitudes from 1e7 up, and below 1e-3, in scientific notation
    (``1.23456785E7``). Its digits are exact, so the point is moved among them and
    zeros are filled in on either side.
    """
    s = col_of(c).cast("string")
    digits = F.regexp_replace(F.regexp_extract(s, r"^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    exponent = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int")
    whole = exponent + 1  # digits before the point
    small = F.concat(F.lit("0."), F.call_function("repeat", F.lit("0"), -whole), digits)
    padded = F.call_function("rpad", digits, F.greatest(whole, F.length(digits)), F.lit("0"))
    tail = F.call_function("substring", padded, whole + 1)
    large = F.concat(F.call_function("left", padded, whole), F.lit("."), F.when(tail == "", "0").otherwise(tail))
    plain = F.concat(F.when(s.startswith("-"), "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))
    return F.when(F.instr(s, "E") > 0, plain).otherwise(s)


def text_of(c: Column, data_type: str) -> Column:
    """Text form of a value for hashing, by its Spark type name."""
    if data_type == "timestamp_ntz":
        return timestamp_text(c)
    if data_type == "timestamp":
        return timestamp_text(c, zone_free=False)
    if data_type in ("double", "float"):
        return double_text(c)
    return c.cast("string")


def fingerprint_hex(cols: Iterable[Column], separator: str = "") -> Column:
    """Lower-case hex MD5 of the columns' texts, NULL as empty text."""
    parts = [F.coalesce(c, F.lit("")) for c in cols]
    return F.md5(F.concat_ws(separator, *parts))


def fingerprint_bytes(cols: Iterable[Column], separator: str = "") -> Column:
    """The same digest as 16 bytes."""
    return F.unhex(fingerprint_hex(cols, separator))


def surrogate_key(cols: Iterable[Column]) -> Column:
    """MD5 hex of the texts joined by '-', NULL written as a fixed marker."""
    parts = [F.coalesce(c, F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def zone_label(borough: str | Column, zone: str | Column) -> Column:
    """'borough / zone' where a NULL part reads as empty text."""
    return F.concat_ws("", col_of(borough), F.lit(" / "), col_of(zone))


def round2(c: str | Column) -> Column:
    """Rounded to two decimal places, half away from zero."""
    return F.round(col_of(c), 2)


def day_start(ts: str | Column) -> Column:
    """Midnight of the timestamp's date, kept zone-free."""
    return F.to_date(col_of(ts)).cast("timestamp_ntz")


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def file_month(name: str | Column) -> Column:
    """The YYYY-MM month written in a landed file name."""
    return F.regexp_extract(col_of(name), r"(\d{4}-\d{2})", 1)


def service_of(name: str | Column) -> Column:
    """The service (yellow, green) at the start of a landed file name."""
    return F.regexp_extract(col_of(name), r"^([a-z]+)_tripdata", 1)


def month_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Months from ``start`` to ``end`` (YYYY-MM, inclusive) as rows; empty if reversed."""
    one = spark.range(1).select(
        F.to_date(F.lit(start + "-01")).alias("a"), F.to_date(F.lit(end + "-01")).alias("b")
    )
    # The sequence never runs backwards (Spark rejects that); a reversed range keeps nothing.
    return (
        one.select(F.explode(F.sequence("a", F.greatest("a", "b"), F.expr("INTERVAL 1 MONTH"))).alias("month_date"),
                   "b")
        .where(F.col("month_date") <= F.col("b"))
        .select(F.date_format("month_date", "yyyy-MM").alias("month"), "month_date")
    )


def shift_month(month: str, delta: int) -> str:
    """YYYY-MM moved by ``delta`` months."""
    y, m = (int(p) for p in month.split("-"))
    index = y * 12 + (m - 1) + delta
    return f"{index // 12:04d}-{index % 12 + 1:02d}"
