"""Running figures: each row beside the count and mean of the rows before it.

The rows of a key are dealt to one partition, sorted by time, and read a batch at
a time with running sums, so the table is shuffled once and no row is repeated on
disk.  The history of a very long key is cut into slices by day, which several
tasks read; a slice begins with the sums of the earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 1 << 20
ENTRIES_AT_ONCE = 1 << 18
_BEFORE = np.iinfo(np.int64).min


class _Subsets:
    """Numbers of all subsets of a row's labels, given as text like ``3,17``; the empty one is 0."""

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {(): 0}
        self.signs = np.zeros(1, np.int64)
        self.known: dict[str, np.ndarray] = {}

    def of(self, labels: str) -> np.ndarray:
        if labels not in self.known:
            subsets: list[tuple] = [()]
            for label in sorted(set(filter(None, labels.split(",")))):
                subsets += [(*s, label) for s in subsets]
            self.known[labels] = np.array([self.numbers.setdefault(s, len(self.numbers)) for s in subsets])
            new = [1 if len(s) % 2 else -1 for s in list(self.numbers)[len(self.signs):]]
            self.signs = np.concatenate([self.signs, np.array(new, np.int64)])
        return self.known[labels]


def _places(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each of the lengths in turn."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class _Sums:
    """Running sums over sorted rows; those of the key read last are kept for the next call."""

    def __init__(self) -> None:
        self.subsets = _Subsets()
        self.key: tuple | None = None
        self.held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]  # subset, time, rows, total

    def add(self, key: np.ndarray, part: np.ndarray, time: np.ndarray, labels: list[np.ndarray], rows: np.ndarray,
            total: np.ndarray) -> list[np.ndarray]:
        """Per row: count and sum of all earlier rows of its key, and of those that share a label with it."""
        lengths = np.array([len(s) for s in labels])
        row = np.repeat(np.arange(len(key)), lengths)
        new = np.concatenate([[(key[0], part[0]) != self.key], (key[1:] != key[:-1]) | (part[1:] != part[:-1])])
        run = np.cumsum(new)  # 0 continues the key held
        held = self.held if not new[0] else [h[:0] for h in self.held]
        before = len(held[0])
        subset = np.concatenate([held[0], *labels])
        of_run = np.concatenate([np.zeros(before, np.int64), run[row]])
        at, count, value = (np.concatenate([h, x[row]]) for h, x in zip(held[1:], (time, rows, total)))
        order = np.lexsort((subset, of_run))  # stable, so times keep rising
        s, r, t = subset[order], of_run[order], at[order]
        group = np.concatenate([[True], (s[1:] != s[:-1]) | (r[1:] != r[:-1])])
        moment = group | np.concatenate([[True], t[1:] != t[:-1]])
        group, moment = (np.maximum.accumulate(np.where(x, np.arange(len(x)), 0)) for x in (group, moment))
        found = []
        for x in (count, value):
            sums = np.concatenate([np.zeros(1, x.dtype), np.cumsum(x[order])])
            earlier = np.empty(len(order), x.dtype)
            earlier[order] = sums[moment] - sums[group]
            earlier = earlier[before:]
            first = np.cumsum(lengths) - lengths  # a row's empty subset comes first
            shared = np.add.reduceat(earlier * self.subsets.signs[subset[before:]], first)
            found += [earlier[first], shared]
        last = of_run == run[-1]
        when = np.where(at[last] == time[-1], time[-1], _BEFORE)
        pairs, place = np.unique(np.stack([when, subset[last]]), axis=1, return_inverse=True)
        place = place.ravel()
        kept = [np.zeros(pairs.shape[1], np.int64), np.zeros(pairs.shape[1])]
        for sums, x in zip(kept, (count, value)):
            np.add.at(sums, place, x[last])
        self.key, self.held = (key[-1], part[-1]), [pairs[1], pairs[0], *kept]
        return found


def _running(columns: list[str], names: tuple[str, str, str]):
    """Reads sorted rows (key, part, time, labels, rows, total, own, then ``columns``); returns columns and figures of own rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _Sums()
        for batch in batches:
            if not batch.num_rows:
                continue
            key, part, rows, total = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 4, 5))
            time = batch.column(2).cast(pa.int64()).fill_null(_BEFORE).to_numpy(zero_copy_only=False)
            coded = batch.column(3).dictionary_encode()
            subsets = [sums.subsets.of(labels) for labels in coded.dictionary.to_pylist()]
            labels = [subsets[code] for code in coded.indices.to_pylist()]
            chunk = np.cumsum([len(s) for s in labels]) // ENTRIES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(key)]
            parts = [sums.add(key[a:b], part[a:b], time[a:b], labels[a:b], rows[a:b], total[a:b]) for a, b in zip(cuts, cuts[1:])]
            count, shared, value, shared_value = (np.concatenate(x) for x in zip(*parts))
            with np.errstate(divide="ignore", invalid="ignore"):
                means = [pa.array(v / n, mask=n == 0) for n, v in ((count, value), (shared, shared_value))]
            out = pa.RecordBatch.from_arrays([*batch.columns[7:], pa.array(count), *means], [*columns, *names])
            yield out.filter(batch.column(6))

    return run


def _slices(rows: DataFrame, key: str, time: str, labels: str, value: str, most: int) -> tuple[DataFrame, DataFrame]:
    """For keys of more than ``most`` rows: the days on which their slices begin, and the sums before each slice."""
    long_keys = rows.groupBy(key).count().where(F.col("count") > most).select(key)
    days = (rows.join(F.broadcast(long_keys), key).groupBy(key, F.to_date(time).alias("_day"), labels)
            .agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_total")))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    counted = days.groupBy(key, "_day").agg(F.sum("_rows").alias("_rows"))
    begins = (counted.select(key, "_day", F.floor(F.coalesce(F.sum("_rows").over(before), F.lit(0)) / most).alias("_slice"))
              .groupBy(key, "_slice").agg(F.min("_day").alias("_begin")))
    starts = begins.groupBy(key).agg(F.array_sort(F.collect_list("_begin")).alias("_starts"))
    number = F.size(F.filter("_starts", lambda begin: begin <= F.col("_day")))
    sums = (days.join(F.broadcast(starts), key).groupBy(key, "_starts", labels, number.alias("_of"))
            .agg(F.sum("_rows").alias("_rows"), F.sum("_total").alias("_total")))
    later = F.explode(F.expr("filter(sequence(1, size(_starts)), part -> part > _of)")).alias("_part")
    carried = (sums.select(key, labels, "_rows", "_total", later).groupBy(key, "_part", labels)
               .agg(F.sum("_rows").alias("_rows"), F.sum("_total").alias("_total")))
    return starts, carried


def with_earlier(rows: DataFrame, key: str, time: str, value: str, names: tuple[str, str, str], labels: str | None = None,
                 source: DataFrame | None = None, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``rows`` with three figures over the rows of the same ``key`` at strictly earlier times.

    ``names`` are those of their number, their mean ``value``, and the mean of those that share one of the
    ``labels`` (comma-separated text) with the row; means are NULL if there are none.  A row that shares several
    labels counts once: by inclusion and exclusion, sums are kept for every subset of a row's labels.  Keys are
    integers; times and values must not be NULL.  The rows per key are counted first, in ``source`` if given: the same
    rows before steps that would be dear to repeat.
    """
    spark = rows.sparkSession
    columns = rows.columns
    label = F.col(labels) if labels else F.lit("")
    source = source or rows
    size = source.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    common = ["_part", "_time", "_labels", "_rows", "_total", "_own"]
    figures = {"_time": F.col(time), "_labels": label, "_rows": F.lit(1).cast("long"), "_total": F.col(value).cast("double"),
               "_own": F.lit(True)}
    if (size[1] or 0) > slice_rows:
        starts, carried = _slices(source.withColumn("_labels", label), key, time, "_labels", value, slice_rows)
        day = F.to_date(time)
        part = F.coalesce(F.size(F.filter("_starts", lambda begin: begin <= day)), F.lit(0))
        given = rows.join(F.broadcast(starts), key, "left").withColumn("_part", F.when(F.col("_starts").isNull(), 0).otherwise(part))
        given = given.withColumns(figures).drop("_starts").unionByName(
            carried.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    else:
        given = rows.withColumns(figures | {"_part": F.lit(0)})
    partitions = max(-(-(size[0] or 0) // slice_rows), spark.sparkContext.defaultParallelism)
    schema = ", ".join([*(f"`{c}` {kind}" for c, kind in rows.dtypes), f"`{names[0]}` long", f"`{names[1]}` double", f"`{names[2]}` double"])
    return (given.repartition(partitions, key, "_part").sortWithinPartitions(key, "_part", "_time")
            .select(F.col(key).alias("_key"), *common, *columns).mapInArrow(_running(columns, names), schema))
