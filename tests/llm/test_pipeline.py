"""The corpus pipeline, stage by stage, on small and odd documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SAY = {"en": "the cat and dog went to house with their friends before night fell over quiet hills",
       "de": "der hund und die katze gingen mit ihren freunden nach hause bevor es nacht wurde"}
#: Names that the operators give to columns of their own.
CLASHING = ["lang_pred", "score", "simhash", "component_id", "order", "secrets", "size", "source_size", "target", "copies",
            "taken", "draw", "key", "row", "read", "piece", "start", "length", "rank", "sequence_id", "offset", "col"]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    made = [(i, " ".join(rng.choices(SAY[lang].split(), k=rng.randint(20, 60))), lang, rng.choice("abb"))
            for i in range(120) for lang in [rng.choice(["en", "de"])]]
    long = " ".join(rng.choices(SAY["en"].split(), k=30_000))
    secret = made[7][1] + " password = 'abcdefghijkl0'"  # a made-up credential
    return [*made, made[3], made[3], (200, made[4][1], "en", "b"), (201, secret, None, None), (202, long, "en", "a"),
            (203, None, "en", "a"), (204, "", "de", "b"), (205, "12 %% 34", None, "b"), (None, made[9][1] + " x y z", "en", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return made.withColumn("n_chars", F.length("text").cast("long")).repartition(3)


def _texts(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.select("doc_id", "text").collect())


def test_language_stage_keeps_prose(spark, docs, rows):
    kept = _texts(STAGES["language"](spark, docs, ""))
    assert kept == Counter((i, text) for i, text, _, _ in rows if i not in (203, 204, 205))


def test_near_duplicate_stage_keeps_one_of_each_copy(spark, docs, rows):
    kept = _texts(STAGES["near duplicates"](spark, docs, ""))
    assert max(kept.values()) == 1
    assert {i for i, _ in kept} == {r[0] for r in rows} - {200, 201, 204}  # copies of 4, nearly of 7 and, without words, of 203


def test_secret_stage_masks(spark, docs, rows):
    masked = STAGES["secrets"](spark, docs, "")
    kept = _texts(masked)
    assert sum(kept.values()) == len(rows)
    assert kept - _texts(docs) == Counter([(201, rows[7][1] + " [SECRET]'")])
    assert masked.where("n_chars <> length(text)").count() == 0


def test_mix_stage_meets_targets(spark, docs, rows):
    size = Counter()
    for _, text, _, source in rows:
        size[source] += len((text or "").split())
    mixed = Counter()
    for r in STAGES["mix"](spark, docs, "").collect():
        mixed[r.source] += len((r.text or "").split())
    assert abs(sum(mixed.values()) - 1.5 * sum(size.values())) <= 15_100  # half the longest document
    assert all(mixed[s] <= 2 * size[s] + 60 for s in size)


def test_pack_stage_fills_sequences(spark, docs, rows):
    packed = STAGES["pack"](spark, docs, "").collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == Counter(r[0] for r in rows)
    filled = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024


@pytest.mark.parametrize("stage", list(STAGES))
def test_stages_take_any_columns_nulls_and_no_rows(spark, docs, stage):
    wide = docs.select("*", *[F.lit("own").alias(c) for c in CLASHING])
    nothing = docs.select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    for given in (wide, wide.limit(0), nothing):
        got = STAGES[stage](spark, given, "")
        if stage != "pack":
            assert got.dtypes == given.dtypes
        rows = got.collect()
        assert not rows or given is not wide or stage == "pack" or {r[c] for r in rows for c in CLASHING} == {"own"}


def test_run_reads_and_writes_every_stage(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.collect()}
    assert ids and not ids & {200, 203, 204, 205}
