"""Operators that weigh whole tables: mixing, quality, pages and repeated passages."""

from __future__ import annotations

import random
import tracemalloc
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm.blocks import page_blocks
from reelhouse.llm.html_text import BlockLabeller, extract_main_text, fit_block_labeller
from reelhouse.llm.mixing import mix_sources, prose_weight
from reelhouse.llm.passages import matches, repeated_passages, shingle_hashes
from reelhouse.llm.quality_model import fit_rule_ensemble
from reelhouse.llm.quality_rules import binomial_tail, fit_cutoffs, passes, safe_cutoff
from reelhouse.llm.statistics import text_statistics


def _targets(sizes: list[int], weights: tuple[int, ...]) -> list[float]:
    """Shares of 150 % of everything by weight, cut at twice a source's size, the excess shared again."""
    target, full = [0.0] * len(sizes), set()
    while True:
        left = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in full)
        open_ = [i for i in range(len(sizes)) if i not in full]
        for i in open_:
            target[i] = left * weights[i % len(weights)] / sum(weights[j % len(weights)] for j in open_)
        over = {i for i in open_ if target[i] > 2 * sizes[i]}
        if not over:
            return target
        for i in over:
            target[i] = 2 * sizes[i]
        full |= over


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    names = ["a", "b", "é", "\U0001F600", None]
    rows = [(i, "wort " * rng.randint(0, 60), names[0] if i % 3 == 0 else rng.choice(names)) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, "b")], "doc_id long, text string, source string").withColumn("target", F.lit("own"))
    got = mix_sources(docs, "doc_id", "text", "source").cache()
    assert got.count() == len(rows) + 1
    sums = {r.source: r for r in got.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"),
                                                           F.sum("taken").alias("taken"), F.sum("size").alias("own")).collect()}
    want = _targets([sums[n].own for n in names], (5, 2, 1))
    for name, target in zip(names, want):
        assert sums[name].size == sums[name].own and sums[name].target == pytest.approx(target)
        assert abs(sums[name].taken - target) <= 60
    assert got.where("taken > 2 * size or taken <> size * copies").count() == 0
    again = mix_sources(docs.repartition(7), "doc_id", "text", "source")
    assert {(r.doc_id, r.taken) for r in got.collect()} == {(r.doc_id, r.taken) for r in again.collect()}


def test_selection_follows_quality_in_every_script(spark):
    spaced, unspaced = "das ist ein Satz, und noch einer. " * 9, "これは文章です、もう一つあります。" * 9
    weights = spark.createDataFrame([(spaced,), (unspaced,), ("1;2;3;" * 9,), ("",), (None,)], "text string").select(prose_weight(F.col("text")))
    prose, japanese, symbols, _, nothing = (r[0] for r in weights.collect())
    assert min(prose, japanese) > 0.5 and symbols == nothing == 0.1
    # each source must give up half its words, so quality decides which documents stay
    rows = [(i, unspaced if i % 2 else "wort", "ab"[i % 2], (9.0, 1.0, None)[i % 3]) for i in range(12000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double")
    got = mix_sources(docs, "doc_id", "text", "source", weights=(1,), budget=0.5, quality=F.col("score"))
    taken = {(r.source, r.score): r.taken for r in got.groupBy("source", "score").agg(F.sum("taken").alias("taken")).collect()}
    for source in "ab":
        best, fair, unscored = (taken[source, score] for score in (9.0, 1.0, None))
        # 2000 documents each: 1 - exp(-9 t) and 1 - exp(-t) of them come before time t, and 1.5 of 3 parts are taken
        assert best + fair + unscored == 3000 and unscored == 0
        assert best == pytest.approx(1996, abs=20) and fair == pytest.approx(1004, abs=20)


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(empty, "doc_id", "text", "source").count() == 0
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [r.taken for r in mix_sources(blank, "doc_id", "text", "source").collect()] == [0, 0]


def test_cutoffs_keep_their_promise():
    exact = sum(comb(40, k) * 0.1 ** k * 0.9 ** (40 - k) for k in range(3))
    assert binomial_tail(2, 40, 0.1) == pytest.approx(exact)
    good, poor = np.zeros(201, int), np.zeros(201, int)
    good[3], good[150], poor[100] = 2000, 1, 500
    assert safe_cutoff(good, poor, 0.01, 0.001) == 100
    assert safe_cutoff(good // 100, poor, 0.01, 0.001) is None      # too few labels to prove anything
    assert safe_cutoff(good, np.zeros(201, int), 0.01, 0.001) is None  # nothing to catch


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)

    def text(good: bool) -> str:
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(60, 120))]
        return " ".join(words if good else [w + "%%%" for w in words])

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(4000)] + [(-1, None, None), (-2, "", None)]
    return text_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int"), "text").drop("text").cache()


def test_rules_split_good_from_poor(labelled):
    cutoffs = fit_cutoffs(labelled.where("doc_id % 2 = 0 or quality = 1"), "quality")
    assert cutoffs
    kept = {(r.quality, r.kept): r["count"] for r in labelled.withColumn("kept", passes(cutoffs)).groupBy("quality", "kept").count().collect()}
    assert (1, False) not in kept and (0, True) not in kept


def test_rule_ensemble_on_held_out_rows(labelled):
    model = fit_rule_ensemble(labelled.where("doc_id % 3 = 0"), "quality")
    scored = labelled.withColumn("score", model.score())
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert scored.where("doc_id % 3 > 0 and quality <> cast(score >= 0.5 as int)").count() <= 5
    one = fit_rule_ensemble(labelled.where("quality = 1"), "quality")
    assert not one.rules and one.intercept > 0
    assert fit_rule_ensemble(labelled.limit(0), "quality").intercept == 0


def test_blocks_of_broken_pages():
    page = ("<!doctype html><script>'</p>'</script><nav><li>One<li>Two</nav><article class='x'><p>A &amp; b\n <b>c<br>d<p>e"
            "<!-- <p>no</p> --><textarea>typed</textarea></article><p title='a>b'>f <unclosed")
    blocks = page_blocks(page)
    assert [text for _, text in blocks] == ["One", "Two", "A & b c d", "e", "f"]
    assert [path[0][0] for path, _ in blocks] == ["nav", "nav", "article", "article", "p"]
    assert page_blocks("") == [] and page_blocks("plain") == [((), "plain")]


@pytest.mark.parametrize("element", [
    "<svg-icon></svg-icon>", "<button-group></button-group>", "<title-bar/>", "<svg/>", "<svg class='a>b' viewBox=\"0 0 9 9\" />",
    "<svg width='9'><path d='M0'/>no</svg>", "<SVG>no</SVG>", "<button\n>no</button>"])
def test_text_after_custom_and_empty_elements(element):
    assert [text for _, text in page_blocks(f"<p>one</p>{element}<p>two</p>")] == ["one", "two"]


def test_main_text_without_boilerplate(spark):
    rng = random.Random(6)
    say = lambda n: " ".join(rng.choice(["river", "stone", "green", "walks", "under", "the", "of"]) for _ in range(n))
    rows, want = [], {}
    for i in range(300):
        article = [say(rng.randint(5, 40)) for _ in range(rng.randint(1, 6))]
        extra = rng.choice(["<aside><p>%s</p></aside>", "<div class='comments'><p>%s</p></div>", "<form><p>%s</p></form>"]) % say(12)
        rows.append((i, f"<nav><li>Home<li>News</nav><header><p>{say(3)}</header><article>" +
                     "".join(f"<p>{p}</p>" for p in article) + f"</article>{extra}<footer>{say(4)}</footer>"))
        want[i] = "\n\n".join(article)
    pages = spark.createDataFrame([*rows, (-1, None), (-2, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages, "html", fit_block_labeller(pages, "page_id", "html")).collect()}
    assert got.pop(-1) == got.pop(-2) == ""
    assert sum(got[i] == want[i] for i in want) >= 0.98 * len(want)


def test_passages_link_documents(spark):
    rng = random.Random(9)
    say = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    passage, near = say(60), say(120)
    edited = near[:40] + ["other"] + near[41:]
    docs = {i: say(rng.randint(0, 300)) for i in range(60)}
    for i in (3, 11, 20, 41):
        docs[i] = say(50) + passage + say(70)
    docs[5], docs[6] = say(80) + near, edited + say(10)
    docs[50] = docs[51] = say(30)  # equal, but too short
    rows = [(i, " ".join(words)) for i, words in docs.items()] + [(99, None), (100, "")]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    linked = {3}
    for _ in range(4):
        linked |= {x for r in got if {r.doc_id, r.other_id} & linked for x in (r.doc_id, r.other_id)}
    assert linked == {3, 11, 20, 41}
    assert {r.doc_id for r in got} | {r.other_id for r in got} == {3, 5, 6, 11, 20, 41}
    for r in got:
        if r.doc_id in linked:
            assert docs[r.doc_id][r.start:r.start + r.words] == passage == docs[r.other_id][r.other_start:r.other_start + r.other_words]


def _shingles(words: list[str]) -> np.ndarray:
    text = " ".join(words).encode()
    return shingle_hashes(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]


@pytest.mark.parametrize("length", [50, 60, 70])
def test_passage_with_any_word_replaced(length):
    rng = random.Random(length)
    say = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    for place in range(length):
        passage = say(length)
        edited = passage[:place] + ["other"] + passage[place + 1:]
        a, b = _shingles(say(90) + passage + say(70)), _shingles(say(40) + edited + say(80))
        (begin, end, b_begin, b_end, similarity), = matches(a, b, 0.8, 46)
        assert similarity >= 0.8 and end - begin == b_end - b_begin >= 46 and begin - b_begin == 50
        assert 85 <= begin and end <= 90 + length


@pytest.mark.parametrize("between", [20, 150])
def test_every_passage_of_two_documents(between):
    rng = random.Random(between)
    say = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    one, two, three = say(60), say(80), say(60)
    a = say(30) + one + say(between) + two + say(between) + three
    b = say(30) + one + say(between) + two + say(between) + three + say(9)
    second, third = 90 + between, 170 + 2 * between
    want = {(30, 86), (second, second + 76), (third, third + 56)}
    assert {m[:2] for m in matches(_shingles(a), _shingles(b), 0.8, 46)} == want
    swapped = say(30) + two + say(between) + one
    assert {m[:2] for m in matches(_shingles(a), _shingles(swapped), 0.8, 46)} == {(30, 86), (second, second + 76)}


def test_passages_around_a_common_phrase(spark):
    rng = random.Random(5)
    say = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    docs, want = [], set()
    for trial in range(24):
        common, own = say(rng.randint(30, 40)), say(30)
        cut = rng.choice([0, (60 - len(common)) // 2, 60 - len(common)])
        passage = own[:cut] + common + own[cut:60 - len(common)]
        pair = sorted(rng.sample(range(200), 2))
        docs += [say(40) + (passage if i in pair else common) + say(40) for i in range(200)]
        want.add((200 * trial + pair[0], 200 * trial + pair[1]))
    rows = [(i, " ".join(words)) for i, words in enumerate(docs)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert {(r.other_id, r.doc_id) for r in got} == want


def test_every_two_near_copies_meet(spark):
    rng = random.Random(12)
    say = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    passage = say(100)
    docs = [say(30) + passage[:at] + ["other"] + passage[at + 1:] + say(30) for at in range(40, 60)]
    want = {(i, j) for i in range(10) for j in range(10, 20)}  # these have no 50 equal words in a row
    assert all(matches(_shingles(docs[i]), _shingles(docs[j]), 0.8, 46) for i, j in want)
    rows = [(i, " ".join(words)) for i, words in enumerate(docs)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert want <= {(r.other_id, r.doc_id) for r in got}


def test_many_passages_of_two_documents():
    rng = np.random.default_rng(9)
    a, b = (rng.integers(0, 1 << 31, 1200 * 70).astype(np.int32) for _ in range(2))
    for n in range(1200):
        b[n * 70:n * 70 + 50] = a[n * 70:n * 70 + 50]
    found = matches(a, b, 0.8, 46)
    assert sorted((f[0] + 35) // 70 for f in found) == list(range(1200))


PARAGRAPH = "<p>" + "The council met on Tuesday to discuss the new bridge, which will cost more than planned. " * 3 + "</p>"
LAYOUTS = {  # made-up pages, each with a short menu before and a short line after its article
    "a form around the page": "<form id=aspnetForm><div class=menu><a>Home</a></div><div class=content>%s</div><div class=footer>Legal</div></form>",
    "unknown names": "<div class=topnav><a>Home</a><a>News</a></div><div id=maincol>%s</div><div class=bottom>All rights</div>",
    "a layout table": "<table><tr><td><a>Home</a><br><a>News</a></td><td>%s</td></tr></table>",
    "a body that tells of a sidebar": "<body class='has-sidebar'><ul class=nav><li>Home</ul><div class=post>%s</div><div class=sidebar><p>One</p></div></body>",
    "no elements around it": "%s",
}


def test_articles_of_layouts_that_training_never_saw(spark, data_dir):
    known = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    model = fit_block_labeller(known, "page_id", "html")
    pages = spark.createDataFrame([(name, page % (PARAGRAPH * 4)) for name, page in LAYOUTS.items()], "name string, html string")
    got = {r.name: r.text for r in extract_main_text(pages, "html", model).collect()}
    assert got == dict.fromkeys(LAYOUTS, "\n\n".join([PARAGRAPH[3:-5]] * 4))


def test_long_page_needs_bounded_memory():
    page = [((("html",), ("table",), ("td",)), f"cell {n}") for n in range(50_000)]
    tracemalloc.start()
    assert len(BlockLabeller().label([page])) == len(page)
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()
