"""Joins: size-checked broadcasts, zone labelling and anti-joins for merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.expressions import zone_label

# Largest lookup side, in rows, that a join will broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if it proves to hold at most ``max_rows`` rows, else ``df`` as is.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the join
    stays a shuffle join, which adaptive execution may still turn into a
    broadcast from runtime sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def trips_with_zones(trips: DataFrame, zones: DataFrame, pickup: str = "PULocationID",
                     dropoff: str = "DOLocationID", keep: tuple[str, ...] = (
                         "tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount"),
                     zone_id: str = "locationid") -> DataFrame:
    """Label both trip ends with 'borough / zone' by two inner joins to the lookup.

    Trips whose pickup or dropoff id has no zone (NULL included) drop. The lookup
    is broadcast once its size is checked, so the trips are never shuffled.
    """
    labels = zones.select(F.col(zone_id).alias("__zid"), zone_label("borough", "zone").alias("__label"))
    labels = bounded_broadcast(labels)
    pu = labels.select(F.col("__zid").alias("__pu_id"), F.col("__label").alias("pickup_loc"))
    do = labels.select(F.col("__zid").alias("__do_id"), F.col("__label").alias("dropoff_loc"))
    return (trips.select(*keep, pickup, dropoff)
            .join(pu, F.col(pickup) == F.col("__pu_id"), "inner")
            .join(do, F.col(dropoff) == F.col("__do_id"), "inner")
            .select(*keep, "pickup_loc", "dropoff_loc"))


def new_rows(batch: DataFrame, target: DataFrame, key: str, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target`` (copies inside the batch all kept).

    ``extra_keys`` are columns that equal whenever the key does (such as a
    partition column derived from the key's fields); joining on them as well
    lets the scan of a partitioned target be pruned to the batch's partitions.
    NULL keys in the target match nothing, which is what ``NOT IN`` would give
    when the fingerprint is never NULL.
    """
    cond = [batch[key] == target[key]]
    for k in extra_keys:
        cond.append(batch[k].eqNullSafe(target[k]))
    right = target.select(key, *extra_keys)
    return batch.join(right, cond, "left_anti")
