"""XXH64 of many short byte strings at once, and word positions in UTF-8 text."""

from __future__ import annotations

import numpy as np
import xxhash

P1, P2, P3, P4, P5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                     0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))  # the primes of XXH64

_SPACED = np.arange(256, dtype=np.uint8)  # ASCII white space as a space
_SPACED[9:14] = 32
_LOWER = _SPACED.copy()  # and ASCII letters in lower case
_LOWER[65:91] += 32


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of ``data[starts[i]:ends[i]]`` for every i."""
    length = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, np.uint64, padded, 0, (1,))
    four = np.ndarray(len(data) + 1, np.uint32, padded, 0, (1,))
    h = length.astype(np.uint64) + np.uint64(seed) + P5
    for at in (0, 8, 16):
        i = np.flatnonzero(length >= at + 8)
        part = _turn(eight[starts[i] + at] * P2, 31) * P1
        h[i] = _turn(h[i] ^ part, 27) * P1 + P4
    i = np.flatnonzero(length & 4)
    h[i] = _turn(h[i] ^ (four[starts[i] + (length[i] & ~7)].astype(np.uint64) * P1), 23) * P2 + P3
    for left in (1, 2, 3):
        i = np.flatnonzero(length & 3 >= left)
        h[i] = _turn(h[i] ^ (padded[starts[i] + (length[i] & ~3) + left - 1].astype(np.uint64) * P5), 11) * P1
    h ^= h >> np.uint64(33)
    h *= P2
    h ^= h >> np.uint64(29)
    h *= P3
    h ^= h >> np.uint64(32)
    for i in np.flatnonzero(length >= 32):
        h[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes(), seed)
    return h


def words(data: np.ndarray, starts: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts given as bytes end to end: runs of anything but ASCII white space.

    Returns the bytes with one space between the words of a text (and with
    ``lower`` ASCII letters in lower case), where each word starts and ends in them, and the
    place of each text's first word (with the number of words at the end).
    """
    text = (_LOWER if lower else _SPACED)[data]
    inside = text != 32
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = starts[:-1][np.diff(starts) > 0]
    begins[edges] = inside[edges]
    closes[starts[1:][np.diff(starts) > 0] - 1] = inside[starts[1:][np.diff(starts) > 0] - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    of_text = np.searchsorted(first, starts)
    gap = np.ones(len(first), bool)  # whether the word is followed by exactly one space, or ends its text
    gap[:-1] = first[1:] - last[:-1] == 1
    gap[of_text[1:][np.diff(of_text) > 0] - 1] = True
    if not gap.all():
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        place = np.cumsum(kept) - 1
        text, first = text[kept], place[first]
        last = place[last - 1] + 1
    return text, first, last, of_text
