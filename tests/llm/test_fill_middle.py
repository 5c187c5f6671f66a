"""Texts with their middle moved to the end, against a regular expression and a round trip."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm.fill_middle import (ArrayContainer, BitmapContainer, OffsetSet, RunContainer, cut_places, fill_in_middle,
                                       original_text)

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", " \n\t ", "a", "a ", " a", "\U0001F600 \U0001F600", "a\u00a0b c", "has <M> inside", "<P", "x" * 200_000,
       "ab " * 70_000, "é " * 40_000 + "\n"]


def test_offsets_in_every_container():
    rng = np.random.default_rng(1)
    few = np.sort(rng.choice(65_536, 100, replace=False))
    many = np.sort(rng.choice(65_536, 30_000, replace=False)) + 65_536
    run = np.arange(5 * 65_536 - 10, 6 * 65_536 + 5)
    offsets = np.concatenate([few, many, run])
    places = OffsetSet(offsets)
    assert [type(c) for c in places.containers] == [ArrayContainer, BitmapContainer, RunContainer, RunContainer, RunContainer]
    assert [places.select(n) for n in range(len(offsets))] == offsets.tolist()


def test_cut_places_end_words():
    rng = random.Random(2)
    texts = [t for t in ODD if t is not None] + ["".join(rng.choices("ab \n.", k=rng.randint(1, 40))) for _ in range(300)]
    for text in texts:
        places = cut_places(text)
        assert [places.select(n) for n in range(places.size)] == [0] + [m.end() for m in UNIT.finditer(text)]
    assert cut_places("abc", "character").size == 4


def _expected(key, text: str | None) -> tuple:
    """Form and output by the stated draws."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    draw = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    ends = [0] + [m.end() for m in UNIT.finditer(text)]
    if not text or re.search("<[PSM]>", text) or draw[2] % 100 >= 50:
        return len(ends) - 1, "plain", text
    a, b = sorted(ends[d % len(ends)] for d in draw[:2])
    if draw[3] % 100 < 80:
        return len(ends) - 1, "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(ends) - 1, "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("copies", [1, 12])
def test_outputs_and_round_trip(spark, copies):
    rows = [(n if n else None, text) for n, text in enumerate(ODD * copies)]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("form", F.lit("own"))
    made = fill_in_middle(df, "id", "text").withColumn("again", original_text(F.col("output"), F.col("form")))
    got = {r.id: r for r in made.collect()}
    assert len(got) == len(rows)
    for key, text in rows:
        assert (got[key].n, got[key].form, got[key].output) == _expected(key, text)
        assert got[key].again == (text or "") and got[key].text == text


def test_no_texts(spark):
    assert fill_in_middle(spark.createDataFrame([], "id long, text string"), "id", "text").count() == 0
