"""Landed CSV text: parsing, typing and checking trip files held as lines.

The landing table has one row per physical line (``file_name``, ``line_no``,
``line``). A file's header is its line 1; fields are comma-separated and never
quoted; an empty field is NULL; empty lines are skipped.

Files are parsed in parallel, line by line. The headers (one row per file, so
their number grows with files, not rows) are joined back to the data lines by
file name. A file that holds any bad line loads nothing, which takes a per-file
verdict: one small aggregation by file name, joined back as a semi-join.

Two ways to bind fields to columns are offered, as the two loaders need:
by header name (fields under other names are ignored) and by position (the
header is skipped, surplus trailing fields ignored, missing ones NULL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.expressions import file_month, service_of
from tollgate.operators.joins import bounded_broadcast

# Most files whose header layouts a join will broadcast.
LAYOUT_ROW_LIMIT = 200_000

# Declared columns and their types for the by-name loads, per service, in file order.
YELLOW_COLUMNS = [
    ("VendorID", "string"), ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "int"), ("trip_distance", "double"),
    ("RatecodeID", "string"), ("store_and_fwd_flag", "string"), ("PULocationID", "string"),
    ("DOLocationID", "string"), ("payment_type", "int"), ("fare_amount", "double"), ("extra", "double"),
    ("mta_tax", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
    ("improvement_surcharge", "double"), ("total_amount", "double"), ("congestion_surcharge", "double"),
]
GREEN_COLUMNS = [
    ("VendorID", "string"), ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"), ("RatecodeID", "string"),
    ("PULocationID", "string"), ("DOLocationID", "string"), ("passenger_count", "int"),
    ("trip_distance", "double"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("ehail_fee", "double"),
    ("improvement_surcharge", "double"), ("total_amount", "double"), ("payment_type", "int"),
    ("trip_type", "int"), ("congestion_surcharge", "double"),
]
DECLARED = {"yellow": YELLOW_COLUMNS, "green": GREEN_COLUMNS}

# Types of the positional (warehouse-style) load: 64-bit integers and exact decimals.
WIDE_DECIMAL = "decimal(38,9)"
_POSITIONAL_TYPE = {"int": "bigint", "double": WIDE_DECIMAL}


def positional_columns(service: str) -> list[tuple[str, str]]:
    cols = []
    for name, t in DECLARED[service]:
        if service == "green" and name == "trip_type":
            cols.append((name, "string"))
        else:
            cols.append((name, _POSITIONAL_TYPE.get(t, t)))
    return cols


def pickup_column(service: str) -> str:
    return "tpep_pickup_datetime" if service == "yellow" else "lpep_pickup_datetime"


def dropoff_column(service: str) -> str:
    return "tpep_dropoff_datetime" if service == "yellow" else "lpep_dropoff_datetime"


# Text shapes a field must have for each type: integers are a sign and digits,
# other numbers plain decimals, timestamps YYYY-MM-DD HH:MM:SS.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_value(text: Column, data_type: str) -> Column:
    """The typed value of a field's text, NULL when empty or when it does not parse."""
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(data_type))
    if data_type == "double" or data_type.startswith("decimal"):
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(data_type))
    if data_type.startswith("timestamp"):
        return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
    raise ValueError(f"unsupported type {data_type}")


def is_bad(text: Column, data_type: str) -> Column:
    """True when a non-empty field does not parse as ``data_type``."""
    return text.isNotNull() & parse_value(text, data_type).isNull()


def files_of(lines: DataFrame, service: str | None = None, month: str | None = None) -> DataFrame:
    """Lines of the files of one service and month (either may be left open).

    With a service this is a prefix of the name, which the Parquet scan uses to skip other files' lines.
    """
    name = F.col("file_name")
    if service:
        return lines.where(name.startswith(f"{service}_tripdata_{month or ''}"))
    return lines.where(name.contains(f"_tripdata_{month or ''}"))


def with_layout(data: DataFrame, layout: DataFrame) -> DataFrame:
    """Data lines with their file's header layout, one small row for each file.

    The layout is broadcast after its size is checked, so lines are not shuffled by file.
    """
    return data.join(bounded_broadcast(layout, LAYOUT_ROW_LIMIT), "file_name")


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, data lines): one header row per file, and the non-empty data lines with their fields."""
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", F.split("line", ",", -1).alias("header")))
    data = (lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .select("file_name", "line_no", "line", F.split("line", ",", -1).alias("fields")))
    return headers, data


def field_text(fields: Column, index: Column) -> Column:
    """The field at a 1-based index; NULL when the index is 0 or past the end, or the field is empty."""
    value = F.try_element_at(fields, F.when(index > 0, index))
    return F.when(value != "", value)


def header_layout(headers: DataFrame, columns: Sequence[tuple[str, str]],
                  required: Sequence[str] | None = None) -> DataFrame:
    """Per file: where each column sits in its header (0 if absent), the header width and the number of
    ``required`` columns (default: all of them) it lacks. Computed once per file, not once per line."""
    header = F.col("header")
    names = [n for n, _ in columns]
    needed = names if required is None else list(required)
    return headers.select(
        "file_name",
        F.array(*[F.array_position(header, n).cast("int") for n in names]).alias("__positions"),
        F.size(header).alias("__width"),
        F.size(F.array_except(F.array(*[F.lit(n) for n in needed]), header)).alias("__missing"))


def by_name(data_with_header: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Adds, per declared column, its raw text (``__t_<name>``) found by header name.

    Also adds ``__missing`` (declared names absent from the header),
    ``__count_bad`` (field count differs from the header's) and
    ``__bad_column`` (the first declared column, in header order, whose value
    does not parse; NULL if none). The frame carries either the file's
    ``header`` or its :func:`header_layout` columns.
    """
    layout = "__positions" in data_with_header.columns
    cols = {}
    bad_entries = []
    for i, (name, t) in enumerate(columns):
        pos = F.col("__positions")[i] if layout else F.array_position(F.col("header"), name).cast("int")
        text = field_text(F.col("fields"), pos)
        cols[f"__t_{name}"] = text
        bad_entries.append(F.when(is_bad(text, t), F.struct(pos.alias("pos"), F.lit(name).alias("name"))))
    if not layout:
        names = [n for n, _ in columns]
        cols["__missing"] = F.size(F.array_except(F.array(*[F.lit(n) for n in names]), F.col("header")))
    width = F.col("__width") if layout else F.size("header")
    cols["__count_bad"] = F.size("fields") != width
    cols["__bad_column"] = F.array_min(F.array_compact(F.array(*bad_entries)))["name"]
    return data_with_header.withColumns(cols)


def by_position(data: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Adds, per column, the raw text of the field at its position (``__t_<name>``) and ``__bad_column``."""
    cols = {}
    bad_entries = []
    for i, (name, t) in enumerate(columns, start=1):
        text = field_text(F.col("fields"), F.lit(i))
        cols[f"__t_{name}"] = text
        bad_entries.append(F.when(is_bad(text, t), F.struct(F.lit(i).alias("pos"), F.lit(name).alias("name"))))
    cols["__bad_column"] = F.array_min(F.array_compact(F.array(*bad_entries)))["name"]
    return data.withColumns(cols)


def typed(parsed: DataFrame, columns: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """The declared columns, typed, from a parsed frame (plus ``keep`` columns)."""
    return parsed.select(*keep, *[parse_value(F.col(f"__t_{n}"), t).alias(n) for n, t in columns])


def parse_by_name(lines: DataFrame, service: str) -> DataFrame:
    """Data lines of the service's files bound by header name, with per-line checks.

    Columns: file_name, line_no, line, the raw texts, ``__missing``,
    ``__count_bad``, ``__bad_column`` and ``__line_bad``.
    """
    headers, data = split_lines(lines)
    layout = header_layout(headers, DECLARED[service])
    parsed = by_name(with_layout(data, layout), DECLARED[service])
    return parsed.withColumn("__line_bad", F.col("__count_bad") | F.col("__bad_column").isNotNull())


def parse_by_position(lines: DataFrame, service: str) -> DataFrame:
    _, data = split_lines(lines)
    parsed = by_position(data, positional_columns(service))
    return parsed.withColumn("__line_bad", F.col("__bad_column").isNotNull())


def with_file_parts(df: DataFrame, name_col: str = "file_name") -> DataFrame:
    return df.withColumns({"service": service_of(name_col), "file_month": file_month(name_col)})
