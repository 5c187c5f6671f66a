"""Document fingerprints by winnowing, and how much two documents share.

Every run of ``GRAM`` characters is hashed; of each window of ``WINDOW``
successive hashes the smallest is chosen, the rightmost on ties, and kept
with its position.  Two texts that share ``GRAM + WINDOW - 1`` characters in
a row always share a fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import code_points, ranges
from reelhouse.operators.keys import key_partitions

GRAM = 16  # a power of two
WINDOW = 16  # a power of two
BUCKET_BYTES = 16 << 20
MOST_BUCKETS = 20_000  # beyond that, buckets grow instead; a task reads its bucket as a sorted stream
SLICE_CHARS = 1 << 18
_LAST = np.uint64(0xFFFFFFFF)


def winnow(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chosen hashes of all texts, their positions, and where each text's begin.

    A text shorter than a gram is hashed as if filled up; an empty text has no fingerprint.
    """
    codes, starts = code_points([t if len(t) >= GRAM or not t else t.ljust(GRAM, "\0") for t in texts])
    h = codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    factor, length = 0xD6E8FEB86659FD93, 1
    while length < GRAM and len(h) > length:
        h = h[:-length] * np.uint64(factor) + h[length:]
        factor, length = factor * factor % (1 << 64), 2 * length
    size = np.diff(starts)
    grams = np.where(size > 0, size - GRAM + 1, 0)
    at = ranges(starts[:-1], grams)
    place = at - np.repeat(starts[:-1], grams)
    value = h[at] if len(at) else np.zeros(0, np.uint64)
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value & ~_LAST) | (_LAST - place.astype(np.uint64))
    begin = np.cumsum(grams) - grams
    low, length = value, 1
    while length < WINDOW and len(low) > length:
        low, length = np.minimum(low[:-length], low[length:]), 2 * length
    windows = np.maximum(grams - WINDOW + 1, 0)
    chosen = low[ranges(begin, windows)] if windows.any() else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), windows)
    short = np.flatnonzero((grams > 0) & (windows == 0))
    if len(short):  # fewer hashes than a window holds: one window of them all
        part = value[ranges(begin[short], grams[short])]
        least = np.minimum.reduceat(part, np.cumsum(grams[short]) - grams[short])
        chosen, owner = np.concatenate([chosen, least]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        chosen, owner = chosen[order], owner[order]
    new = np.ones(len(chosen), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])
    chosen, owner = chosen[new], owner[new]
    return ((chosen >> np.uint64(32)).astype(np.uint32), (_LAST - (chosen & _LAST)).astype(np.int64),
            np.searchsorted(owner, np.arange(len(texts) + 1)))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Per text, the share of common hashes among all hashes of its two (hashes, begins); 1 for two empty texts."""
    keys = []
    for hashes, begins in (a, b):
        owner = np.repeat(np.arange(len(begins) - 1, dtype=np.uint64), np.diff(begins))
        keys.append(np.unique((owner << np.uint64(32)) | hashes))
    texts = len(a[1]) - 1
    count = [np.bincount((k >> np.uint64(32)).astype(np.int64), minlength=texts)
             for k in (*keys, np.intersect1d(*keys, assume_unique=True))]
    either = count[0] + count[1] - count[2]
    return np.where(either > 0, count[2] / np.maximum(either, 1), 1.0)


def written(hashes: np.ndarray, places: np.ndarray, begins: np.ndarray) -> list[str]:
    """Each text's fingerprint as ``position:hash`` in hexadecimal, comma-joined."""
    words = [f"{p:x}:{h:08x}" for p, h in zip(places.tolist(), hashes.tolist())]
    return [",".join(words[a:b]) for a, b in zip(begins[:-1], begins[1:])]


def _in_key_order(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (bucket, ahead, key, text) sorted so that each row's successor follows it in its bucket.

    Buckets are ranges of the key that begin at keys of the table, one to a task.  The first
    row of a bucket is also sent, marked ``ahead``, to the end of the bucket
    before it, and the first row of all to the end of the last.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("order"),
                       F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    parts = min(key_partitions(docs, BUCKET_BYTES), MOST_BUCKETS)
    shares = [i / parts for i in range(1, parts)] or [0.5]
    found = rows.agg(F.min("order").alias("least"), F.percentile_approx("order", shares, 10 * parts).alias("cuts")).first()
    least = found.least
    cuts = np.array(sorted({c for c in found.cuts or [] if c > least}), np.int64)

    @F.pandas_udf("array<int>")
    def buckets(order: pd.Series) -> pd.Series:
        values = order.to_numpy()
        own = np.searchsorted(cuts, values, "right")
        first = np.isin(values, cuts) | (values == least)
        return pd.Series([[b, b - 1 if b else len(cuts)] if f else [b] for b, f in zip(own.tolist(), first.tolist())])

    return (rows.select(F.posexplode(buckets("order")).alias("ahead", "bucket"), "order", "key", "text")
            .repartitionById(len(cuts) + 1, "bucket")
            .sortWithinPartitions("bucket", "ahead", "order", F.xxhash64("text"))
            .select("bucket", "ahead", "key", "text"))


def fingerprint_edits(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Fingerprint every document and a version of it whose last quarter comes from the next document.

    The next document follows in ascending ``key`` (null first, equal keys by
    text), and the first follows the last.  Returns the key, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``: the likeness of the document's fingerprint to the edited
    text's and to the next document's.  A null text counts as empty.
    """
    kind = docs.schema[key].dataType.simpleString()
    fields = f"""`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,
                 near_edited double, near_next double"""

    def compare(keys: list, texts: list[str]) -> pa.RecordBatch:
        """One row for each text but the last, which only follows."""
        quarter = [len(t) // 4 for t in texts[:-1]]
        edited = [t[:len(t) - q] + after[:q] for t, after, q in zip(texts, texts[1:], quarter)]
        hashes, places, begins = winnow(texts)
        new_hashes, new_places, new_begins = winnow(edited)
        own = hashes[:begins[-2]], begins[:-1]
        after = hashes[begins[1]:], begins[1:] - begins[1]
        return pa.RecordBatch.from_arrays([
            pa.array(keys), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array(written(hashes, places, begins)[:-1]), pa.array(written(new_hashes, new_places, new_begins)),
            pa.array(likeness(own, (new_hashes, new_begins))), pa.array(likeness(own, after))],
            [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, size, here, over = [], [], 0, None, False
        for batch in batches:
            for bucket, ahead, k, t in zip(*(batch.column(i) for i in range(4))):
                bucket, ahead, k, t = bucket.as_py(), ahead.as_py(), k, t.as_py()
                if bucket != here:
                    keys, texts, size, here, over = [], [], 0, bucket, False
                if over:
                    continue
                texts.append(t)
                size += len(t)
                over = bool(ahead)
                if len(texts) > 1 and (over or size > SLICE_CHARS):
                    yield compare([x.as_py() for x in keys], texts)
                    keys, texts, size = [], [t], len(t)
                keys.append(k)

    return _in_key_order(docs, key, text).mapInArrow(run, fields)
