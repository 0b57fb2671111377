"""Deduplication by grouping.

A ``GROUP BY`` on the key with an independent ``min`` of every other column
runs as a partial (map-side) aggregation, one shuffle on the key and a final
aggregation; both sides spill. A window with ``row_number`` would sort every
row of a key in one task instead, which a hot key turns into one huge task.
Note the result can hold a combination of values that no input row had.

Where a text column's minimum is read, Spark aggregates by sorting, since a text
does not fit a hash-aggregation buffer; where it is not read, it is pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_min(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per distinct key (NULL equal to NULL), each value its own minimum."""
    return df.groupBy(*keys).agg(*[F.min(v).alias(v) for v in values])
