"""Top-k per group without moving a whole group into one task.

A plain ``row_number() over (partition by g order by ...)`` sorts each group
in one task, so a group holding a third of the rows becomes one huge task.
Here each group is first split into ``salt_buckets`` sub-groups by a hash of
the row's identity; each sub-group keeps its own top k, and the final ranking
per group sees at most ``salt_buckets * k`` rows.  The ordering must be total
(end it with a unique column) for the ranks to be deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    rank_col: str = "rank", salt_cols: list[str] | None = None,
                    salt_buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols``; ``rank_col`` holds the rank."""
    salt_cols = salt_cols or [c for c in df.columns if c not in group_cols]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    candidates = (df.withColumn("_salt", salt)
                  .withColumn("_local_rank", F.row_number().over(local))
                  .where(F.col("_local_rank") <= k)
                  .drop("_salt", "_local_rank"))
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))
