"""Load-time checks: unique non-NULL keys and declared text widths.

Both are single aggregations with map-side partial aggregation, so they scale
with the table and shuffle at most one row per distinct key value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """A load check failed; the table it guards must not be replaced."""


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that occur more than once, and the NULL key whenever it occurs.

    Columns: table_name, key_value, occurrences.
    """
    counted = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counted.where((F.col("occurrences") > 1) | F.col("key_value").isNull())
    return bad.select(F.lit(table_name).alias("table_name"),
                      F.col("key_value").cast("bigint").alias("key_value"),
                      F.col("occurrences").cast("bigint").alias("occurrences"))


def width_violations(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Per bounded column: rows longer than its width, and the longest length.

    One pass over the table computes every column's counts.  Columns:
    column_name, width, violations, max_length.
    """
    aggs = []
    for name, width in widths.items():
        length = F.length(F.col(name))
        aggs.append(F.count_if(length > width).alias(f"v_{name}"))
        aggs.append(F.max(length).alias(f"m_{name}"))
    row = df.agg(*aggs)
    per_column = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(width).cast("int").alias("width"),
                                    F.col(f"v_{name}").cast("bigint").alias("violations"),
                                    F.col(f"m_{name}").cast("int").alias("max_length"))
                           for name, width in widths.items()])
    return row.select(F.inline(per_column))


def join_counts(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """One row: fact_rows, unmatched_rows, joined_rows and ambiguous_keys of joining the two on ``key``.

    Worked out from the rows per key on each side, so the join itself never
    runs and a key that multiplies rows costs nothing.
    """
    facts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("facts"))
    held = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("held"))
    both = facts.join(held, key, "full")

    def total(x) -> Column:
        return F.coalesce(F.sum(x), F.lit(0)).cast("bigint")

    return both.agg(total("facts").alias("fact_rows"),
                    total(F.when(F.col("held").isNull(), F.col("facts"))).alias("unmatched_rows"),
                    total(F.col("facts") * F.col("held")).alias("joined_rows"),
                    F.count_if((F.col("held") > 1) & F.col(key).isNotNull()).alias("ambiguous_keys"))


def require_no_rows(violations: DataFrame, check: str) -> None:
    """Raise ``CheckFailed`` naming ``check`` when ``violations`` is not empty."""
    found = violations.limit(5).collect()
    if found:
        raise CheckFailed(f"{check} failed: {[r.asDict() for r in found]}")


def require_widths(df: DataFrame, widths: dict[str, int]) -> None:
    """Raise ``CheckFailed`` when any bounded column holds text wider than declared."""
    report = width_violations(df, widths).where(F.col("violations") > 0)
    require_no_rows(report, "width check")
