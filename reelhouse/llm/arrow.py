"""Helpers for operators that read text as Arrow batches inside Spark tasks.

Spark splits and shuffles the rows; a task sees one bounded Arrow batch at a
time and works on slices of it, so memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

BROADCAST_ROWS = 200_000
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches of about ``BATCH_BYTES``, so that
    workers that read whole texts stay small; a batch holds 10,000 rows of any length otherwise."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, to carry them past columns of any name; ``row.*`` gives them back."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_computed(df: DataFrame, source: str, fields: str,
                  compute: Callable[[pa.Array], dict], keep: list[str] | None = None) -> DataFrame:
    """``df`` plus the columns ``fields`` (a DDL string) that ``compute`` makes from column ``source``.

    ``compute`` gets an Arrow array and returns one sequence per new column.
    ``keep`` names the input columns to return, all by default; a new column
    replaces an input column of the same name.
    """
    bound_batches(df.sparkSession)
    added = T.StructType.fromDDL(fields)
    names = {f.name.lower() for f in added}
    wanted = {c.lower() for c in (df.columns if keep is None else keep)}
    kept = [f for f in df.schema if f.name.lower() in wanted and f.name.lower() not in names]
    types = [to_arrow_type(f.dataType) for f in added]
    read = free_name(df, "read")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            made = compute(batch.column(len(kept)))
            columns = batch.columns[:len(kept)] + [pa.array(made[f.name], type=t) for f, t in zip(added, types)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + added.names)

    return (df.select(*[F.col(f"`{f.name}`") for f in kept], F.col(source).alias(read))
            .mapInArrow(run, T.StructType(kept + list(added))))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows, end to end, and where each row starts; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(places, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes each; a longer row stands alone."""
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = last


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, end to end, and where each text starts."""
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), starts


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``counts[0]`` numbers, then the same from ``starts[1]``, and so on."""
    total = int(counts.sum())
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(total)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per row range ``starts[i]:starts[i + 1]``; zero for an empty range."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        out[full] = np.add.reduceat(values, starts[:-1][full], axis=0)
    return out
