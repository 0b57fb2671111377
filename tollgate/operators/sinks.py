"""Table writes on plain Parquet folders.

Without a transactional table format, the operations that a warehouse would do
with ``CREATE OR REPLACE``, ``UPDATE`` or ``MERGE`` become an overwrite, a
projection before the write, and an anti-join followed by an append. Each
append is one Spark job commit, so a job that dies mid-write leaves no files
behind in the table (the committer moves files only on commit).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgate.operators.joins import new_rows


def read_table_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None if there is none.

    With ``schema``, a table that holds no file yet (such as an empty
    partitioned table) reads as empty instead of failing schema inference.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """No rows with the given columns, planned by Spark alone: an empty list of rows would start Python workers."""
    return spark.range(0).select(F.from_json(F.lit(None).cast("string"), schema).alias("row")).select("row.*")


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df``, all partitions included, and return the stored table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def create_if_absent(spark: SparkSession, template: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Create an empty table with ``template``'s schema unless one exists."""
    existing = read_table_or_none(spark, path, template.schema)
    if existing is not None:
        return existing
    writer = template.limit(0).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(template.schema).parquet(path)


def append_chunks(df: DataFrame, path: str, rows: int = 100_000) -> DataFrame:
    """Create the table empty with ``df``'s schema, then append ``df`` in files of ``rows`` rows.

    The chunks are written in parallel by the tasks; the table equals one full load.
    """
    df.limit(0).write.mode("overwrite").parquet(path)
    df.write.mode("append").option("maxRecordsPerFile", rows).parquet(path)
    return df.sparkSession.read.parquet(path)


def with_day(df: DataFrame, ts_col: str, day_col: str = "pickup_date") -> DataFrame:
    return df.withColumn(day_col, F.to_date(F.col(ts_col)))


def write_by_day(df: DataFrame, path: str, day_col: str = "pickup_date", mode: str = "append") -> int:
    """Write partitioned by a stored date column; returns the number of rows written.

    Rows are clustered on the date first (a rebalance), so each task writes few
    day folders instead of one file per day per task. Adaptive execution splits
    a day that holds far more rows than the others across several tasks and
    merges small days, so a hot day does not land in one task.
    """
    counted, written = counting(df.hint("rebalance", day_col))
    counted.write.mode(mode).partitionBy(day_col).parquet(path)
    return written()


def counting(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """``df`` and a function that, once ``df`` was written, returns its number of rows.

    Rows are counted by the tasks that write them, so no second job reads the table.
    """
    rows = Observation()
    return df.observe(rows, F.count(F.lit(1)).alias("rows")), lambda: rows.get.get("rows", 0)


def partition_filter(batch: DataFrame, column: str):
    """A filter on ``column`` keeping only the values the batch holds (NULL included).

    The values are collected first (one per partition folder, such as a day),
    so the filter is a static partition filter on the target's scan: only the
    folders the batch can touch are listed and read. (Dynamic partition pruning
    does not apply to the build side of an anti-join.)
    """
    values = [r[0] for r in batch.select(column).distinct().collect()]
    known = [v for v in values if v is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    if len(known) < len(values):
        cond = cond | F.col(column).isNull()
    return cond


@dataclass
class MergeAudit:
    rows_before: int
    rows_added: int
    rows_after: int


def merge_insert_only(spark: SparkSession, batch: DataFrame, path: str, key: str,
                      extra_keys: tuple[str, ...] = (), partition_by: str | None = None) -> MergeAudit:
    """Append the batch rows whose ``key`` is not yet in the table at ``path``.

    Existing rows are never updated or deleted, and copies inside one batch all
    go in. The count before comes from the Parquet footers, the added rows are counted as they are written.
    """
    target = create_if_absent(spark, batch, path, [partition_by] if partition_by else None)
    before = target.count()
    if before == 0:
        fresh = batch
    else:
        if partition_by:
            target = target.where(partition_filter(batch, partition_by))
        fresh = new_rows(batch, target, key, extra_keys)
    if partition_by:
        added = write_by_day(fresh, path, partition_by, "append")
    else:
        counted, written = counting(fresh)
        counted.write.mode("append").parquet(path)
        added = written()
    return MergeAudit(before, added, before + added)
