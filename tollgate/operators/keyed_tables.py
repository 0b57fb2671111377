"""Insert-only merges into tables that are stored bucketed by their key.

A merge must find which keys of a batch the table already holds. Where the table's files are
bucketed by key, only the batch's distinct keys move to meet them; the table, which
keeps growing while batches don't, is never shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.sinks import MergeAudit, counting, create_if_absent, partition_filter, read_table_or_none, replace_table


def keyed_table(spark: SparkSession, path: str, template: DataFrame, key: str, partition_by: str) -> tuple[str, int]:
    """The catalog name and number of buckets of the table at ``path``, which is created empty if there is none.

    A new table gets as many buckets as the session has shuffle partitions. The number is stored in
    ``<path>_buckets``, so that sessions with other settings, or with a catalog of their own, read the files rightly.
    """
    stored = read_table_or_none(spark, f"{path}_buckets")
    if stored is None:
        stored = replace_table(spark.range(1).select(F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))).alias("buckets")), f"{path}_buckets")
    buckets = stored.first().buckets
    create_if_absent(spark, template, path, [partition_by])
    name = "keyed_" + hashlib.md5(path.encode()).hexdigest()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in template.schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (`{partition_by}`) "
              f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    spark.catalog.recoverPartitions(name)  # this catalog may not know of partitions that other sessions wrote
    return name, buckets


def known_keys(batch: DataFrame, target: DataFrame, key: str, buckets: int) -> DataFrame:
    """The batch's distinct keys that ``target``, a table with so many buckets, holds."""
    keys = batch.select(key).distinct().repartition(buckets, key)
    return keys.join(target.select(key), key, "left_semi")


def merge_by_key(spark: SparkSession, batch: DataFrame, path: str, key: str, partition_by: str) -> MergeAudit:
    """Append the batch rows whose ``key`` is not yet in the table at ``path``; copies inside one batch all go in.

    Rows with equal keys must have equal values of ``partition_by``, since only the partitions that the batch touches are
    searched. Known keys are few in a new batch, so adaptive execution broadcasts them and leaves the batch's rows in
    place. Each bucket of a partition is written by one task, or by several if it is far larger than others. NULL keys
    are never known.
    """
    name, buckets = keyed_table(spark, path, batch, key, partition_by)
    target = spark.table(name)
    before = target.count()
    fresh = batch
    if before:
        fresh = batch.join(known_keys(batch, target.where(partition_filter(batch, partition_by)), key, buckets), key, "left_anti")
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    counted, written = counting(fresh.select(*target.columns).withColumn("__bucket", bucket).hint("rebalance", partition_by, "__bucket").drop("__bucket"))
    counted.write.insertInto(name)
    added = written()
    return MergeAudit(before, added, before + added)
