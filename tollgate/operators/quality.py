"""Declarative data tests.

Each check returns the offending rows, so a passing test is an empty result.
:func:`quality_report` runs many checks and counts failures with as few passes
over each table as possible: NULL and accepted-value checks of one table share
one aggregation; uniqueness and relationship checks are one aggregation or one
anti-join each.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.joins import bounded_broadcast


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside the list, with counts."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column).count()


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field_name).alias("__parent_key")).distinct()
    keys = bounded_broadcast(keys, 1_000_000)
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


@dataclass
class Test:
    """One declared test: ``kind`` is unique, not_null, accepted_values or relationships."""

    model: str
    column: str
    kind: str
    values: Sequence = field(default_factory=tuple)
    parent: str | None = None
    parent_field: str | None = None


def quality_report(spark: SparkSession, tables: dict[str, DataFrame], tests: Iterable[Test]) -> DataFrame:
    """One row per test with its failure count: model, column_name, test, failures."""
    tests = list(tests)
    by_model: dict[str, list[Test]] = {}
    for t in tests:
        by_model.setdefault(t.model, []).append(t)
    parts: list[DataFrame] = []
    for model, model_tests in by_model.items():
        df = tables[model]
        simple = [t for t in model_tests if t.kind in ("not_null", "accepted_values")]
        if simple:
            aggs = []
            for t in simple:
                c = F.col(t.column)
                if t.kind == "not_null":
                    aggs.append(F.count_if(c.isNull()).alias(f"{t.column}|{t.kind}"))
                else:
                    # Distinct offending values, as the check returns one row per value.
                    aggs.append(F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(t.values)), c))
                                .alias(f"{t.column}|{t.kind}"))
            wide = df.agg(*aggs)
            stack = ", ".join(f"'{t.column}', '{t.kind}', `{t.column}|{t.kind}`" for t in simple)
            parts.append(wide.selectExpr(
                f"'{model}' AS model", f"stack({len(simple)}, {stack}) AS (column_name, test, failures)"))
        for t in model_tests:
            if t.kind == "unique":
                failing = check_unique(df, t.column)
            elif t.kind == "relationships":
                failing = check_relationships(df, t.column, tables[t.parent], t.parent_field)
            else:
                continue
            parts.append(failing.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(model).alias("model"), F.lit(t.column).alias("column_name"),
                F.lit(t.kind).alias("test"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "column_name", "test", F.col("failures").cast("bigint").alias("failures"))
