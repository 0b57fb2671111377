"""Staging of raw trip feeds into the canonical trip columns.

Both services are renamed and typed to the same 19 columns. Green keeps its own
column order; yellow keeps the order its staging has always had, with
``improvement_surcharge`` before the constant ``ehail_fee``. Unioning the two
by name is correct; unioning them by position swaps those two fees on yellow
rows, which :func:`union_trips` can reproduce on request.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.expressions import safe_cast

MONEY = "decimal(18,3)"

# Canonical staged columns in green's order.
STAGED_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
]

# Yellow's staged order: the two fee columns are the other way round.
YELLOW_STAGED_COLUMNS = [
    c for c in STAGED_COLUMNS if c not in ("ehail_fee", "improvement_surcharge", "total_amount", "payment_type")
] + ["improvement_surcharge", "ehail_fee", "total_amount", "payment_type"]

INT_COLUMNS = {
    "vendor_id": "VendorID", "rate_code_id": "RatecodeID", "pickup_location_id": "PULocationID",
    "dropoff_location_id": "DOLocationID", "passenger_count": "passenger_count",
    "payment_type": "payment_type", "trip_type": "trip_type",
}
MONEY_COLUMNS = [
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount",
]
PICKUP = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime"}
DROPOFF = {"green": "lpep_dropoff_datetime", "yellow": "tpep_dropoff_datetime"}


def _to_int(raw: DataFrame, name: str, lenient: bool) -> Column:
    source = raw.schema[name].dataType.simpleString()
    c = F.col(name)
    if source in ("double", "float") or source.startswith("decimal"):
        # Whole numbers stored as doubles; round so 2.9999999 reads as 3.
        c = F.round(c)
    elif source == "string" and not lenient:
        # Text such as '3.0' is a valid code: read it as a number first, then round.
        c = F.round(safe_cast(c, "decimal(38,9)"))
    return safe_cast(c, "int", lenient)


def _to_money(raw: DataFrame, name: str, lenient: bool) -> Column:
    return safe_cast(F.col(name), MONEY, lenient)


def drop_null_vendor(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("VendorID").isNotNull())


def sample_window(df: DataFrame, column: str, start: str, end: str) -> DataFrame:
    """Rows with ``start <= column < end``; NULL drops. Bounds are zone-free timestamps."""
    c = F.col(column)
    return df.where((c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz")))


def tag_service(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn("service_type", F.lit(name))


def stage_trips(raw: DataFrame, service: str, lenient: bool = False,
                window: tuple[str, str] | None = None, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Rename and type one service's raw rows to the staged columns.

    Rows without a vendor drop. ``lenient`` turns bad casts on the rate code,
    trip type and payment type into NULL instead of failing the query.
    ``window`` keeps pickups in ``[start, end)``. ``extra`` adds columns computed from the raw ones.
    """
    kept = drop_null_vendor(raw)
    exprs = {}
    for target, source in INT_COLUMNS.items():
        if service == "yellow" and target == "trip_type":
            exprs[target] = F.lit(1).cast("int")
            continue
        soft = lenient and target in ("rate_code_id", "trip_type", "payment_type")
        exprs[target] = _to_int(kept, source, soft)
    exprs["pickup_datetime"] = F.col(PICKUP[service]).cast("timestamp_ntz")
    exprs["dropoff_datetime"] = F.col(DROPOFF[service]).cast("timestamp_ntz")
    exprs["store_and_fwd_flag"] = F.col("store_and_fwd_flag").cast("string")
    for target in MONEY_COLUMNS:
        if service == "yellow" and target == "ehail_fee":
            exprs[target] = F.lit(0).cast(MONEY)
            continue
        exprs[target] = _to_money(kept, target, False)
    order = YELLOW_STAGED_COLUMNS if service == "yellow" else STAGED_COLUMNS
    staged = kept.select(*[exprs[c].alias(c) for c in order], *[c.alias(n) for n, c in (extra or {}).items()])
    if window is not None:
        staged = sample_window(staged, "pickup_datetime", *window)
    return staged


def union_trips(green: DataFrame, yellow: DataFrame, by_name: bool = True) -> DataFrame:
    """Green rows, then yellow rows; duplicates kept.

    ``by_name=False`` unions by position into green's column order, which puts a
    yellow row's ``improvement_surcharge`` into ``ehail_fee`` and its constant
    0 e-hail fee into ``improvement_surcharge``.
    """
    if by_name:
        return green.unionByName(yellow)
    return green.union(yellow)
