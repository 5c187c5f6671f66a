"""Gap-free ordered surrogate keys computed in parallel.

``row_number() over (order by ...)`` without a partition moves every row to
one task.  Instead:

1. range-partition the rows on the full ordering plus a unique tie column,
   so even a key (or a group of identical rows) holding a third of the table
   is spread over many partitions, and sort within each partition;
2. tag each row with its partition and its position inside it, and cut the
   lineage with a reliable checkpoint so that the counting pass and the
   numbering pass see the very same partitions even after an executor loss;
3. count rows per partition (one small row per partition), turn the counts
   into running offsets, and broadcast that table - its size is bounded by
   the number of partitions, a parameter - back onto the rows.

The key of a row is ``offset(partition) + position + 1``: exactly 1 to N,
in the requested order, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits
TARGET_PARTITION_BYTES = 16 * 1024 * 1024  # of Parquet files, whose rows take over ten times as much when sorted
LARGEST_ESTIMATE = 1 << 56  # Spark stands in exabytes for a size that it does not know


def _estimate(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def key_partitions(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Range partitions for numbering ``df``: its estimated size over ``target_bytes``,
    at least the cluster's default parallelism, so partitions take a few hundred MB of memory
    whatever the table size.  Spark takes a join to be as large as the product of its
    sides, so rows count as no larger than the tables they come from.  Rows that do not
    come from files have no estimate; they get the session's shuffle partitions."""
    spark = df.sparkSession
    plan = df._jdf.queryExecution().optimizedPlan()
    tables = plan.collectLeaves()
    size = min(_estimate(plan), sum(_estimate(tables.apply(i)) for i in range(tables.size())))
    if size > LARGEST_ESTIMATE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(-(-size // target_bytes), spark.sparkContext.defaultParallelism)


def in_small_partitions(df: DataFrame, *columns: str, target_bytes: int = TARGET_PARTITION_BYTES) -> DataFrame:
    """``df`` with rows of equal ``columns`` together, in partitions small enough to be sorted in memory.

    Grouping by these columns, or by more, then needs no further shuffle.
    """
    return df.repartition(key_partitions(df, target_bytes), *columns)


def _ordering(cols: list) -> list[Column]:
    out = []
    for c in cols:
        if isinstance(c, str):
            c = F.col(c)
        out.append(c.asc_nulls_first())
    return out


def with_sequence_key(df: DataFrame, key: str, order_by: list, num_partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering the rows 1 to N in ``order_by`` order (ascending, NULLs first).

    Rows equal in every ordering column are numbered in an arbitrary but
    fixed order.  The result is checkpointed, so it is computed once.
    ``num_partitions`` defaults to ``key_partitions(df)``.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if num_partitions is None:
        num_partitions = key_partitions(df)
    num_partitions = max(1, int(num_partitions))
    ordering = _ordering(order_by)
    tie = "_key_tie"
    ranged = (df.withColumn(tie, F.monotonically_increasing_id())
              .repartitionByRange(num_partitions, *ordering, F.col(tie))
              .sortWithinPartitions(*ordering, F.col(tie))
              .withColumn("_key_part", F.spark_partition_id())
              .withColumn("_key_pos",
                          F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1))
              .drop(tie))
    frozen = ranged.checkpoint(eager=True)
    counts = frozen.groupBy("_key_part").agg(F.count(F.lit(1)).alias("_key_rows"))
    offsets = counts.select(
        "_key_part",
        F.coalesce(F.sum("_key_rows").over(
            Window.orderBy("_key_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_key_offset"))
    keyed = frozen.join(F.broadcast(offsets), "_key_part")
    return (keyed.withColumn(key, (F.col("_key_offset") + F.col("_key_pos") + 1).cast("bigint"))
            .drop("_key_part", "_key_pos", "_key_offset"))
