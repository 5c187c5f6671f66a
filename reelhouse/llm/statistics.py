"""Counts over whole texts from which quality is judged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import slices, sums, utf8, with_computed
from reelhouse.llm.hashing import words, xxh64

SLICE_BYTES = 1 << 19
#: Counted kinds of ASCII characters.
CLASSES = {"n_symbols": b"#*$%&|<>", "n_digits": b"0123456789", "n_upper": bytes(range(65, 91)), "n_marks": b"!?"}
COUNTS = ["n_words", "word_chars", "n_lines", "n_dup_lines", "n_repeat_words", *CLASSES]


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal another of the same owner, and which of these are not the group's first in sorted order."""
    key = hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    again, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again | later, later


def count_texts(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of texts given as UTF-8 bytes end to end."""
    texts = len(starts) - 1
    plain, first, last, of_text = words(data, starts, lower=False)
    number = np.diff(of_text)
    out = {"n_words": number}

    inside = (data != 32) & ((data < 9) | (data > 13))
    out["word_chars"] = sums((inside & (data & 0xC0 != 0x80)).astype(np.int64), starts)
    for name, members in CLASSES.items():
        member = np.zeros(256, np.int64)
        member[list(members)] = 1
        out[name] = sums(member[data], starts)

    # lines end at a line break or with their text
    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([starts[:-1], breaks + 1]))
    end = np.sort(np.concatenate([starts[1:], breaks]))
    filled = np.concatenate([[0], np.cumsum(inside)])
    some = filled[end] > filled[np.minimum(begin, end)]
    begin, end = begin[some], end[some]
    line_text = np.searchsorted(starts, begin, "right") - 1
    _, later = _repeated(xxh64(data, begin, end, 0), line_text)
    out["n_lines"] = np.bincount(line_text, minlength=texts)
    out["n_dup_lines"] = np.bincount(line_text[later], minlength=texts)

    word_text = np.repeat(np.arange(texts), number)
    window = np.flatnonzero(word_text[2:] == word_text[:-2])
    again, _ = _repeated(xxh64(plain, first[window], last[window + 2], 0), word_text[window])
    covered = np.zeros(len(word_text), bool)
    for step in range(3):
        covered[window[again] + step] = True
    out["n_repeat_words"] = np.bincount(word_text[covered], minlength=texts)
    return out


def text_statistics(docs: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """Add the ``COUNTS`` of each whole text as longs; all are 0 for a null text.

    Words are runs of anything but ASCII white space.  ``word_chars`` is the
    code points in them, ``n_lines`` the lines that hold a word,
    ``n_dup_lines`` those equal to an earlier line, and ``n_repeat_words`` the
    words in three-word windows that occur twice or more in the text.
    """
    def compute(texts: pa.Array) -> dict:
        data, starts = utf8(texts)
        parts = [count_texts(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]) for a, b in slices(starts, SLICE_BYTES)]
        return {name: np.concatenate([p[name] for p in parts]) for name in COUNTS}

    return with_computed(docs, text, ", ".join(f"{name} long" for name in COUNTS), compute, keep)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def shares() -> dict[str, Column]:
    """Signs of poor text computed from the counts, each from 0 (none) to 1."""
    return {
        "symbols": _share("n_symbols", "word_chars"),
        "digits": _share("n_digits", "word_chars"),
        "capitals": _share("n_upper", "word_chars"),
        "marks": _share("n_marks", "word_chars"),
        "repeated_lines": _share("n_dup_lines", "n_lines"),
        "repeated_words": _share("n_repeat_words", "n_words"),
        "long_words": F.least(F.lit(1.0), _share("word_chars", "n_words") / 50),
    }
