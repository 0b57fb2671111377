"""Merges into bucketed tables, against merging row by row."""

import random

from pyspark.sql import functions as F

from tollgate.operators.keyed_tables import keyed_table, known_keys, merge_by_key

COLUMNS = "k string, v int, day date"


def _batches():
    """Made-up rows whose day follows from their key, with copies, one frequent key and NULLs."""
    rng = random.Random(3)
    for _ in range(3):
        yield [(None if n == 7 else f"k{n}", v, f"2020-01-{n % 4 + 1:02}" if n % 11 else None)
               for v, n in enumerate([*rng.choices(range(60), k=80), *[5] * 40])]


def test_merges_add_exactly_the_unknown_rows(spark, tmp_path):
    path, held = str(tmp_path / "it's"), []
    for partitions, rows in zip((5, 8, 3), _batches()):
        batch = spark.createDataFrame(rows, "k string, v int, d string").select("k", "v", F.to_date("d").alias("day"))
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            audit = merge_by_key(spark, batch, path, "k", "day")
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        known = {r[0] for r in held} - {None}
        fresh = [r for r in rows if r[0] not in known]
        assert (audit.rows_before, audit.rows_added, audit.rows_after) == (len(held), len(fresh), len(held) + len(fresh))
        held += fresh
        stored = spark.read.parquet(path).select("k", "v", F.col("day").cast("string")).collect()
        assert sorted(map(str, map(tuple, stored))) == sorted(map(str, held))


def test_table_opens_in_a_session_with_an_empty_catalog(spark, tmp_path):
    path = str(tmp_path / "t")
    batch = spark.sql("SELECT concat('k', id) AS k, 1 AS v, date'2020-01-01' AS day FROM range(50)")
    merge_by_key(spark, batch, path, "k", "day")
    spark.sql(f"DROP TABLE {keyed_table(spark, path, batch, 'k', 'day')[0]}")
    assert merge_by_key(spark, batch, path, "k", "day").rows_added == 0


def test_merge_shuffles_no_stored_row(spark, tmp_path):
    path = str(tmp_path / "t")
    batch = spark.sql("SELECT concat('k', id) AS k, 1 AS v, date'2020-01-01' AS day FROM range(50)")
    merge_by_key(spark, batch, path, "k", "day")
    name, buckets = keyed_table(spark, path, batch, "k", "day")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = known_keys(batch, spark.table(name), "k", buckets)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored_side = plan[plan.rindex("Sort ["):]
    assert "FileScan parquet" in stored_side and "Bucketed: true" in stored_side and "Exchange" not in stored_side
