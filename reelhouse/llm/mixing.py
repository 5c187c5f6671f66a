"""Mix document sources to target weights.

Every source gets a target size: a share of a total budget in proportion to
its weight, but no more than a few times its own size; what a full source
cannot take is shared out again by weight.  A source then contributes whole
passes over its documents, and the rest of its target comes from a weighted
random selection: each document draws an exponential key divided by its
quality weight (Efraimidis and Spirakis), and documents are taken in key
order until their running size meets the target.

All of it is DataFrame expressions.  The running size is kept per slice of
the key range, so only the slice in which a source meets its target is sorted
row by row, and one source may hold most of the table.  Texts are never
shuffled: the selection works on sizes and keys, and a document's fate
follows from its own key and its source's last key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.arrow import small_side, whole_row
from reelhouse.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """Quality weight from 0.1 to 1: the fewer characters are digits, punctuation or symbols, the higher.

    Prose of any script keeps a high weight, with spaces between its words or without.
    """
    others = F.length(F.regexp_replace(text, r"[\p{L}\p{M}\s]+", ""))
    return F.greatest(F.lit(0.1), 1 - 4 * others / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """Targets of sources, given (source, source_size).

    Sources in code point order, null last, take the ``weights`` in turn.
    Together they get ``budget`` times the size of everything, each at most
    ``most`` times its own size: in order of how soon they fill up, a source
    is full if the budget left by fuller ones, shared by weight, exceeds what
    it can take.  Returns (source, source_size, target).
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    everything = Window.partitionBy()
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
               .withColumn("limit", most * F.col("source_size"))
               .withColumn("fills_at", F.col("limit") / F.col("weight"))
               .withColumn("budget", budget * F.sum("source_size").over(everything)))
    level = ((F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    shared = (weighed.withColumn("level", level).withColumn("open", F.col("fills_at") > F.col("level"))
              .withColumn("place", F.row_number().over(filling)))
    first_open = F.min(F.when(F.col("open"), F.struct("place", "level"))).over(everything)["level"]
    return (shared.withColumn("first_level", first_open)
            .select("source", "source_size",
                    F.when(F.col("open"), F.col("weight") * F.col("first_level")).otherwise(F.col("limit")).alias("target")))


def mix_sources(docs: DataFrame, key: str, text: str, source: str, weights: tuple[float, ...] = (5, 2, 1),
                budget: float = 1.5, most: float = 2.0, quality: Column | None = None, slices: int = 256,
                seed: int = 42) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to each document.

    ``copies`` says how often the mix takes the document: whole passes over
    the source and, for selected documents, one more.  ``taken`` is the words
    in all copies.  The selection ends with the document that
    brings the source nearest to its target.  Keys depend only on ``seed``,
    ``key`` and the text, so reruns agree, and rows equal in both are taken or
    left together.  Null texts have size 0; null sources form one source.
    ``quality`` is each document's weight in the selection, ``prose_weight`` by default; documents
    without a positive weight come last.  Slices divide each doubling of the keys into ``slices``
    parts: whatever the weights, none gets more than about a thousandth of the documents of a weight.
    Columns of these names in ``docs`` are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    new = ("size", "source_size", "target", "copies", "taken")
    size = word_count(F.col("text"))
    draw = F.struct(
        (-F.log((F.pmod(F.xxhash64(F.lit(seed), F.col("key")), F.lit(1 << 52)) + 0.5) / (1 << 52))
         / F.col("quality")).alias("at"),
        F.xxhash64(F.lit(seed + 1), F.col("key"), F.col("text")).alias("tie"))
    drawn = (docs.select(whole_row(docs.drop(*new)).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"),
                         F.col(source).alias("source"),
                         F.greatest(prose_weight(F.col(text)) if quality is None else quality, F.lit(1e-6)).alias("quality"))
             .withColumn("size", size).withColumn("draw", draw))
    own_slice = F.floor(F.log2("draw.at") * slices)
    rows = drawn.select("source", "size", "draw").withColumn("slice", own_slice).checkpoint()

    parts = rows.groupBy("source", "slice").agg(F.sum("size").alias("part_size")).checkpoint()
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, budget, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = (targets.withColumn("passes", passes)
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")).checkpoint())
    sides = small_side(targets)

    # the slice in which each source's running size meets the rest of its target
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    meeting = (parts.withColumn("upto", F.sum("part_size").over(running))
               .join(sides.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
               .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("part_size") < F.col("rest")))
               .select("s", F.col("slice").alias("at_slice"), "rest", (F.col("upto") - F.col("part_size")).alias("before")))
    meeting = small_side(meeting.checkpoint())
    inside = Window.partitionBy("s").orderBy("draw")
    last = (rows.join(meeting, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("at_slice")))
            .withColumn("upto", F.col("before") + F.sum("size").over(inside))
            .withColumn("group_size", F.sum("size").over(Window.partitionBy("s", "draw")))
            .where(F.col("upto") - F.col("group_size") / 2 <= F.col("rest"))
            .groupBy("s").agg(F.max("draw").alias("last_draw")))
    cuts = (targets.join(meeting.select(F.col("s").alias("m"), "at_slice"), F.col("source").eqNullSafe(F.col("m")), "left")
            .join(last, F.col("source").eqNullSafe(F.col("s")), "left")
            .select(F.col("source").alias("of"), "source_size", "target", "passes", "at_slice", "last_draw").checkpoint())
    selected = F.coalesce((own_slice < F.col("at_slice")) | (F.col("draw") <= F.col("last_draw")), F.lit(False))
    return (drawn.join(small_side(cuts), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", (F.col("passes") + selected.cast("int")).cast("int"))
            .select("row.*", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))
