"""Tables that are replaced as a whole while readers go on.

Each release is written to a folder of its own below the table. Only when it is complete, one row in
the table's list of releases makes it current. A write that stops halfway leaves no such row, so
readers keep the release before it, and running it again gives the full result. An older
release can be made current again by naming it in a further row. One writer at a time is assumed.

Old releases stay until a clean-up outside this library removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.sinks import counting, empty_table, read_table_or_none

RELEASES = "number int, release string, rows bigint, made_current_at timestamp"


def releases(spark: SparkSession, table: str) -> DataFrame:
    """number, release, rows and made_current_at: which release became current when; the highest number is current now."""
    listed = read_table_or_none(spark, f"{table}/releases", RELEASES)
    return empty_table(spark, RELEASES) if listed is None else listed


def current_release(spark: SparkSession, table: str) -> str | None:
    newest = releases(spark, table).orderBy(F.desc("number")).first()
    return None if newest is None else newest.release


def read_release(spark: SparkSession, table: str, release: str | None = None) -> DataFrame:
    """The named release of the table, by default the current one."""
    release = release or current_release(spark, table)
    if release is None:
        raise ValueError(f"{table} has no release yet")
    return spark.read.parquet(f"{table}/data/{release}")


def make_current(spark: SparkSession, table: str, release: str, rows: int | None = None) -> DataFrame:
    """Let readers see a complete release from now on; returns its rows."""
    known = releases(spark, table).agg(F.max("number").alias("last"), F.max(F.when(F.col("release") == release, F.col("rows"))).alias("rows")).first()
    if rows is None and known.rows is None:
        raise ValueError(f"{table} has no release {release}")
    row = spark.range(1).select(F.lit((known.last or 0) + 1).alias("number"), F.lit(release).alias("release"),
                                F.lit(known.rows if rows is None else rows).cast("bigint").alias("rows"), F.current_timestamp().alias("made_current_at"))
    row.write.mode("append").parquet(f"{table}/releases")  # one file, which appears when the job commits
    return read_release(spark, table, release)


def publish(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a new release of the table, make it current and return it."""
    release = uuid.uuid4().hex[:12]
    counted, written = counting(df)
    counted.write.parquet(f"{table}/data/{release}")
    return make_current(df.sparkSession, table, release, written())
