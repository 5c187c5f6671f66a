"""Near-duplicate documents by SimHash.

A fingerprint has a bit set where over half of the text's word shingles have
it set in their hash.  Fingerprints that differ in few bits are linked, and
documents linked directly or through others form a group.

Search for links: each distinct fingerprint is cut into bands, and two
fingerprints within the allowed distance agree on at least two of them, so
they meet under one of the band pairs.  There each carries a table of its
Hamming distances to many reference fingerprints (pivots).  By the triangle
inequality no two of these may differ by more than the allowed distance; the
few pairs left are compared bit by bit.  Each task returns one link per
fingerprint and band pair, not every pair, so crowded bands stay cheap.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import ranges, slices, sums, utf8, whole_row, with_computed
from reelhouse.llm.hashing import words, xxh64
from reelhouse.operators.graph import connected_components
from reelhouse.session import checkpoint_dir

SLICE_BYTES = 1 << 19
PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 16, np.uint64)
CROWD = 1024  # larger groups under one band pair are divided again

_BITS = np.zeros(256, np.uint64)  # bit k of a byte as a one in byte k
for _k in range(8):
    _BITS |= (np.arange(256, dtype=np.uint64) >> np.uint64(_k) & np.uint64(1)) << np.uint64(8 * _k)


def _shingles(of_text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of every shingle, and where each text's shingles start.

    A text with fewer than ``size`` words has one shingle of them all; one without words has none.
    """
    count = np.diff(of_text)
    number = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    first = ranges(of_text[:-1], number)
    last = np.minimum(first + size - 1, np.repeat(of_text[1:] - 1, number))
    return first, last, np.concatenate([[0], np.cumsum(number)])


def _majority(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per range of hashes, the bits set in over half of them."""
    number = np.diff(starts)
    blocks = -(-number // 255)  # up to 255 ones fit a byte of a packed count
    block_of = np.concatenate([[0], np.cumsum(blocks)])
    cuts = np.repeat(starts[:-1], blocks) + 255 * ranges(np.zeros(len(blocks), np.int64), blocks)
    packed = _BITS[hashes.view(np.uint8).reshape(-1, 8)]
    if not len(packed):
        return np.zeros(len(number), np.uint64)
    ones = sums(np.add.reduceat(packed, cuts, axis=0).view(np.uint8).reshape(len(cuts), 64).astype(np.int64), block_of)
    return np.packbits(2 * ones > number[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(docs: DataFrame, text: str, shingle: int = 3, seed: int = 42, keep: list[str] | None = None) -> DataFrame:
    """Add ``simhash``, a 64-bit fingerprint as a long; 0 for a null text or one without words.

    Words are runs of anything but ASCII white space, ASCII letters in lower
    case.  Shingles are ``shingle`` words joined by spaces, repeats included,
    or all words of a shorter text, hashed with XXH64 under ``seed``.
    """
    def compute(texts: pa.Array) -> dict:
        data, starts = utf8(texts)
        out = np.zeros(len(texts), np.uint64)
        for a, b in slices(starts, SLICE_BYTES):
            plain, first, last, of_text = words(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
            begin, end, of_shingle = _shingles(of_text, shingle)
            out[a:b] = _majority(xxh64(plain, first[begin], last[end], seed), of_shingle)
        return {"simhash": out.view(np.int64)}

    return with_computed(docs, text, "simhash long", compute, keep)


def _near(prints: np.ndarray, group_end: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within ``distance`` bits, inside groups given by each row's group end."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, right = [], []
    i, step = np.arange(len(prints)), 1
    while len(i := i[i + step < group_end[i]]):
        near = i
        for pivot in range(len(PIVOTS)):
            near = near[np.abs(table[near, pivot] - table[near + step, pivot]) <= distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= distance]
        left.append(near)
        right.append(near + step)
        step += 1
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _divide(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """``_near`` for one large group: near fingerprints agree on one of ``distance + 1`` parts of the bits that vary."""
    varying = np.flatnonzero(np.unpackbits(np.array([np.bitwise_or.reduce(prints ^ prints[0])]).view(np.uint8), bitorder="little"))
    left, right = [], []
    for part in np.array_split(varying, distance + 1):
        value = prints & np.bitwise_or.reduce(np.uint64(1) << part.astype(np.uint64), initial=np.uint64(0))
        order = np.argsort(value, kind="stable")
        a, b = _near(prints[order], np.searchsorted(value[order], value[order], "right"), distance)
        left.append(order[a])
        right.append(order[b])
    return np.concatenate(left), np.concatenate(right)


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Per item, the smallest item linked to it through the pairs."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, label[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``simhash``) that connect all those within ``distance`` bits.

    Fingerprints that lie within ``distance`` of each other are connected by
    the links, directly or through others; linked ones always belong together.
    """
    bands = distance + 2
    edges = np.linspace(0, 64, bands + 1).astype(int)
    pairs = []
    for number, chosen in enumerate(combinations(range(bands), 2)):
        mask = sum(((1 << int(edges[k + 1] - edges[k])) - 1) << int(edges[k]) for k in chosen)
        mask -= (mask >> 63) << 64
        pairs.append(F.xxhash64(F.lit(number), F.col("simhash").bitwiseAND(F.lit(mask).cast("long"))))

    def link(batches):
        held_key, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def flush(key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
            ends = np.searchsorted(key, key, "right")
            begins = np.searchsorted(key, key, "left")
            crowded = ends - begins > CROWD
            some = np.flatnonzero(~crowded)
            place = np.searchsorted(some, ends[some])
            a, b = _near(value[some], place, distance)
            left, right = [some[a]], [some[b]]
            for begin in np.unique(begins[crowded]):
                a, b = _divide(value[begin:ends[begin]], distance)
                left.append(begin + a)
                right.append(begin + b)
            label = _forest(np.concatenate(left), np.concatenate(right), len(key))
            linked = np.flatnonzero(label != np.arange(len(key)))
            return pa.RecordBatch.from_arrays(
                [pa.array(value[label[linked]].view(np.int64)), pa.array(value[linked].view(np.int64))], ["a", "b"])

        for batch in batches:
            held_key = np.concatenate([held_key, batch.column(0).to_numpy()])
            held = np.concatenate([held, batch.column(1).to_numpy().view(np.uint64)])
            done = int(np.searchsorted(held_key, held_key[-1], "left")) if len(held_key) else 0
            if done:
                yield flush(held_key[:done], held[:done])
                held_key, held = held_key[done:], held[done:]
        if len(held_key):
            yield flush(held_key, held)

    banded = prints.select(F.explode(F.array(*pairs)).alias("band"), "simhash")
    return banded.repartition("band").sortWithinPartitions("band").mapInArrow(link, "a long, b long")


def near_duplicate_groups(prints: DataFrame, key: str, distance: int = 3) -> DataFrame:
    """Add ``component_id`` to rows of (``key``, ``simhash``): the smallest key reachable over near fingerprints.

    Equal fingerprints are near, those of empty texts too.  Rows with a null
    key take part; a group without any key has a null ``component_id``.  A
    ``component_id`` in ``prints`` is replaced.
    """
    checkpoint_dir(prints.sparkSession)
    prints = prints.drop("component_id")
    distinct = prints.groupBy("simhash").agg(F.min(key).alias("first_key"), F.count(F.lit(1)).alias("rows")).checkpoint()
    linked = connected_components(near_links(distinct, distance).checkpoint(), "a", "b")
    member = (distinct.join(linked.withColumnRenamed("vertex", "simhash"), "simhash", "left")
              .withColumn("component", F.coalesce("component", "simhash")).select("simhash", "first_key", "component"))
    lowest = member.groupBy("component").agg(F.min("first_key").alias("component_id"))
    return prints.join(member.join(lowest, "component").select("simhash", "component_id"), "simhash")


def hex_fingerprint(simhash: Column) -> Column:
    return F.lower(F.lpad(F.hex(simhash), 16, "0"))


def one_per_group(docs: DataFrame, key: str, text: str, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest key.

    Rows with equal keys are told apart by their text, null keys come last,
    and of rows equal in both one stays.  Columns are unchanged.
    """
    checkpoint_dir(docs.sparkSession)
    marks = [F.xxhash64(F.lit(n), F.col(key), F.col(text)).alias(f"mark{n}") for n in (1, 2)]
    order = F.struct(F.col(key).isNull(), F.col(key), *marks).alias("order")
    prints = fingerprints(docs.select(order, F.col(text).alias("text")), "text", shingle, keep=["order"]).checkpoint()
    first = near_duplicate_groups(prints, "order", distance).select("component_id.mark1", "component_id.mark2").distinct()
    return (docs.select(whole_row(docs).alias("row"), *marks).join(first, ["mark1", "mark2"], "left_semi")
            .dropDuplicates(["mark1", "mark2"]).select("row.*"))
