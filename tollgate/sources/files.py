"""Scans of landed files: Parquet, CSV (inferred, typed, by name, positional), JSON and the zone seed.

These read files where they land. Gzip CSV is decoded by the scan itself (it
is not splittable, so parallelism comes from the number of files). Where a
header must be matched by name, or a value checked before it is typed, the
columns are read as text and cast afterwards with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.expressions import strict_cast
from tollgate.operators.joins import bounded_broadcast

SCHEMAS_AT_ONCE = 16
ZONE_SCHEMA = "locationid int, borough string, zone string, service_zone string"


def scan_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """All columns, schema from the files."""
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Plain or gzip CSV with a header; names and types inferred (the delimiter is given, not sniffed)."""
    return spark.read.options(header=True, inferSchema=True, sep=sep).csv(path)


def scan_csv_typed(spark: SparkSession, path: str, overrides: Mapping[str, str], sep: str = ",") -> DataFrame:
    """CSV with types forced for the named columns and inferred for the rest.

    Forced columns are read as text and cast strictly, so a bad value fails the query
    instead of quietly becoming NULL.
    """
    inferred = scan_csv_inferred(spark, path, sep).schema
    fields = [T.StructField(f.name, T.StringType() if f.name in overrides else f.dataType, True) for f in inferred.fields]
    raw = spark.read.options(header=True, sep=sep).schema(T.StructType(fields)).csv(path)
    return raw.withColumns({n: strict_cast(F.col(n), t) for n, t in overrides.items() if n in raw.columns})


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files at ``path`` grouped by their first line, in one job."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"),
                                         F.col("_metadata.file_block_start").alias("block")).where("block = 0")
    headers = lines.groupBy("file").agg(F.min_by("value", "row").alias("header"))
    return {r.header: r.files for r in headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def scan_csv_by_name(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]],
                     sep: str = ",") -> DataFrame:
    """The declared columns picked by each file's own header and cast strictly; a missing column is an error.

    Spark binds the columns of all files in one scan by position, so files are
    scanned in groups that share a header.
    """
    parts = []
    for files in _files_by_header(spark, path).values():
        raw = spark.read.options(header=True, sep=sep, inferSchema=False).csv(files)
        missing = [n for n, _ in columns if n not in raw.columns]
        if missing:
            raise ValueError(f"columns missing from {files[0]}: {', '.join(missing)}")
        parts.append(raw.select(*[strict_cast(F.col(n), t).alias(n) for n, t in columns]))
    return reduce(DataFrame.unionAll, parts)


def landed_lines(spark: SparkSession, path: str, store: str) -> DataFrame:
    """file_name, line_no and line of text files, plain or gzip, as the loads take them.

    Lines are written to the new folder ``store`` first, with their place in the scan, so that files are decoded
    once. ``line_no`` is the line's number in its file; where Spark reads a large plain file in parts, numbers
    after the first part leave gaps but keep the order.
    """
    part = F.col("_metadata.file_block_start")
    spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), part.alias("part"), F.monotonically_increasing_id().alias("row"),
                                 F.col("value").alias("line")).write.mode("overwrite").parquet(store)
    lines = spark.read.parquet(store)
    first = bounded_broadcast(lines.groupBy("file_name", "part").agg(F.min("row").alias("first")))
    return lines.join(first, ["file_name", "part"]).select(
        "file_name", (F.col("part") + F.col("row") - F.col("first") + 1).alias("line_no"), "line")


def scan_csv_external(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]],
                      sep: str = ",") -> DataFrame:
    """Positional schema over CSV files: the header is skipped, surplus fields ignored, missing ones NULL.

    Fields are read as text in permissive mode and cast strictly, so a bad
    value fails the query instead of quietly becoming NULL.
    """
    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in columns])
    raw = spark.read.options(header=True, sep=sep, mode="PERMISSIVE", enforceSchema=True).schema(text_schema).csv(path)
    return raw.select(*[strict_cast(F.col(n), t).alias(n) for n, t in columns])


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        if isinstance(a, (T.FloatType, T.DoubleType, T.DecimalType)) or isinstance(b, (T.FloatType, T.DoubleType,
                                                                                         T.DecimalType)):
            return T.DoubleType()
        return T.LongType()
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    return T.StringType()


def scan_parquet_by_name(spark: SparkSession, paths: Sequence[str], base: str | None = None) -> DataFrame:
    """Many Parquet files aligned by column name; a column a file lacks is NULL.

    Files whose schemas disagree on a column's type (a long in one, a double in
    another) are grouped by schema, each group is cast to the widest type seen
    (text if any file holds text), and the groups are unioned by name. Schemas are read several at a time.
    Paths may be folders whose files agree. Partition columns of folders below ``base`` are kept.
    """
    reader = spark.read if base is None else spark.read.option("basePath", base)
    with ThreadPoolExecutor(SCHEMAS_AT_ONCE) as pool:
        found = list(pool.map(lambda p: reader.parquet(p).schema, paths))
    groups: dict[str, list[str]] = {}
    schemas: dict[str, T.StructType] = {}
    for p, schema in zip(paths, found, strict=True):
        key = schema.json()
        groups.setdefault(key, []).append(p)
        schemas[key] = schema
    target: dict[str, T.DataType] = {}
    order: list[str] = []
    for schema in schemas.values():
        for f in schema.fields:
            if f.name not in target:
                order.append(f.name)
                target[f.name] = f.dataType
            else:
                target[f.name] = _wider(target[f.name], f.dataType)
    out = None
    for key, files in groups.items():
        df = reader.parquet(*files)
        df = df.select(*[F.col(f"`{n}`").cast(target[n]).alias(n) if n in df.columns
                         else F.lit(None).cast(target[n]).alias(n) for n in order])
        out = df if out is None else out.unionByName(df)
    return out


def scan_json_records(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """One row per element of a JSON array file (``multiline``), or per line of JSON Lines."""
    return spark.read.option("multiLine", multiline).json(path)


def unnest_json_envelope(df: DataFrame, column: str, field: str = "products",
                         element: str = "map<string,string>") -> DataFrame:
    """One row per element of the array ``field`` inside a JSON text column (invalid text gives none)."""
    parsed = F.from_json(column, f"struct<{field}: array<{element}>>")
    return df.select("*", F.explode(parsed[field]).alias("element"))


def load_seed(spark: SparkSession, path: str) -> DataFrame:
    """The quoted zone lookup CSV; texts such as NA, N/A and NV stay text (only empty fields are NULL)."""
    return spark.read.options(header=True, quote='"').schema(ZONE_SCHEMA).csv(path)


def row_count(df: DataFrame) -> int:
    """Rows of a table (Parquet answers from its footers without reading the data)."""
    return df.count()


def preview(df: DataFrame, n: int = 100, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` if given (a limit without an order is any ``n`` rows)."""
    return (df.orderBy(*order) if order else df).limit(n)
