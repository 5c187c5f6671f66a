"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two places between words (or characters) and written with its
middle last, each part behind a mark.  The places where it may be cut form a
compressed set of offsets: 65,536 offsets share one container, which holds them
as a sorted array, a bitmap or runs, whichever is smallest.  The n-th place is
found by a search over the containers' running totals and a selection inside
one container, so a text of any length needs little memory beside its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import free_name, with_computed

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER = 1 << 16


@dataclass
class ArrayContainer:
    """Few offsets: two bytes each."""
    offsets: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.offsets[rank])


@dataclass
class BitmapContainer:
    """Many scattered offsets: one bit for each possible one, and running totals by 64-bit word."""
    words: np.ndarray
    totals: np.ndarray

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.totals, rank, "right")) - 1
        bits = np.flatnonzero(np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little"))
        return word * 64 + int(bits[rank - self.totals[word]])


@dataclass
class RunContainer:
    """Offsets that follow each other: the start of each run, and running totals."""
    starts: np.ndarray
    totals: np.ndarray

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.totals, rank, "right")) - 1
        return int(self.starts[run]) + rank - int(self.totals[run])


def _container(offsets: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for ascending offsets below 65,536."""
    first = np.flatnonzero(np.diff(offsets, prepend=-2) != 1)  # where runs start
    if 4 * len(first) < min(2 * len(offsets), CONTAINER // 8):
        return RunContainer(offsets[first].astype(np.uint16), first.astype(np.uint32))
    if 2 * len(offsets) <= CONTAINER // 8:
        return ArrayContainer(offsets.astype(np.uint16))
    bits = np.zeros(CONTAINER, bool)
    bits[offsets] = True
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    return BitmapContainer(words, np.cumsum(np.bitwise_count(words), dtype=np.uint32) - np.bitwise_count(words))


class OffsetSet:
    """A set of offsets that finds its n-th member."""

    def __init__(self, offsets: np.ndarray):
        """``offsets`` ascend and differ."""
        edges = np.searchsorted(offsets, np.arange(0, int(offsets[-1]) + CONTAINER + 1, CONTAINER))
        used = np.flatnonzero(np.diff(edges))
        self.keys = used * CONTAINER
        self.totals = edges[used]
        self.size = len(offsets)
        self.containers = [_container(offsets[edges[k]:edges[k + 1]] - k * CONTAINER) for k in used]

    def select(self, rank: int) -> int:
        """The member with ``rank`` smaller ones."""
        at = int(np.searchsorted(self.totals, rank, "right")) - 1
        return int(self.keys[at]) + self.containers[at].select(rank - int(self.totals[at]))


def cut_places(text: str, unit: str = "word") -> OffsetSet:
    """Offsets at which a text may be cut: its start and end, and the end of every word (or character).

    ASCII white space belongs to the word after it; what trails the last word is a unit of its own.
    """
    if unit == "character":
        return OffsetSet(np.arange(len(text) + 1))
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    return OffsetSet(np.concatenate([[0], ends, [len(text)] if len(text) and not inside[-1] else []]).astype(np.int64))


def fill_in_middle(df: DataFrame, key: str, text: str, seed: int = 42, percent: int = 50, percent_suffix_first: int = 80,
                   unit: str = "word", keep: list[str] | None = None) -> DataFrame:
    """``df`` with each text's number of units ``n``, its ``form``, the lengths of its parts and the new ``output``.

    Of all texts, ``percent`` are rearranged; of these, ``percent_suffix_first``
    are written as suffix, prefix, middle (form ``spm``), the others as prefix,
    suffix, middle (``psm``).  Empty texts and those that hold a mark stay as
    they are (``plain``, part lengths null), and null counts as empty.  All
    choices follow from ``seed`` and ``key``, so a rerun makes the same ones, and
    rows with equal keys are drawn alike; a null key counts as an empty one.
    ``keep`` names the input columns to return, all by default; the new columns
    replace those of equal names.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    drawn = free_name(df, "drawn")
    wanted = df.columns if keep is None else keep

    def compute(rows: pa.Array) -> dict:
        out = {name: [] for name in ("n", "form", "prefix_chars", "middle_chars", "output")}
        for row in rows.to_pylist():
            whole = row["text"] or ""
            places = cut_places(whole, unit)
            n = places.size - 1
            form, parts, made = "plain", (None, None), whole
            if whole and row["draw2"] % 100 < percent and not any(m in whole for m in (PREFIX, SUFFIX, MIDDLE)):
                first, last = (places.select(r) for r in sorted((row["draw0"] % (n + 1), row["draw1"] % (n + 1))))
                parts = first, last - first
                prefix, middle, suffix = whole[:first], whole[first:last], whole[last:]
                if row["draw3"] % 100 < percent_suffix_first:
                    form, made = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
                else:
                    form, made = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
            for name, value in zip(out, (n, form, *parts, made)):
                out[name].append(value)
        return out

    rows = df.select(*[F.col(f"`{c}`") for c in wanted], F.struct(F.col(text).alias("text"), *draws).alias(drawn))
    return with_computed(rows, drawn, "n long, form string, prefix_chars long, middle_chars long, output string",
                         compute, keep=wanted)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
