"""Language identification with naive Bayes over hashed character n-grams.

A text is lower-cased, everything but letters counts as a space, and each run
of one to three characters is hashed to a bucket.  Training counts buckets
per language over a bounded sample of labelled rows; the matrix of smoothed
log probabilities (buckets x languages) is broadcast.  Scoring gathers the
matrix rows of a text's n-grams and sums them, in numpy, for many texts at
once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import code_points, sums, with_computed

UNDETERMINED = "und"
SPACE = 32
SHORT_TEXT_CHANCE = 6.0  # by how much the mean over n n-grams strays, times the root of n
_LETTER = np.full(0x110000, 2, np.uint8)  # 0 no letter, 1 letter, 2 not looked up yet


@dataclass
class LanguageModel:
    """Learned languages, the log probability of each n-gram bucket in each, and its mean over their own texts."""

    languages: list[str]
    log_probability: np.ndarray
    usual: np.ndarray


def _letters(codes: np.ndarray) -> np.ndarray:
    found = _LETTER[codes]
    if (found == 2).any():
        new = np.unique(codes[found == 2])
        _LETTER[new] = [chr(c).isalpha() for c in new]
        found = _LETTER[codes]
    return found == 1


def _ngrams(texts: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every n-gram as an array (positions x 3), where each text starts, and letters per text.

    Two closing spaces keep n-grams of one text from reading the next.
    """
    codes, starts = code_points([f" {t.lower()}  " for t in texts])
    letter = _letters(codes)
    c = np.where(letter, codes, np.uint32(SPACE))
    c1, c2 = np.append(c[1:], np.uint32(SPACE)), np.append(c[2:], np.full(2, SPACE, np.uint32))[:len(c)]
    one = c * np.uint32(0x9E3779B1)
    two = (one ^ (c1 + np.uint32(0x7F4A7C15))) * np.uint32(0x85EBCA6B)
    three = (two ^ (c2 + np.uint32(0x165667B1))) * np.uint32(0xC2B2AE35)
    shift = np.uint32(33 - buckets.bit_length())
    return np.stack([one >> shift, two >> shift, three >> shift], axis=1), starts, sums(letter.astype(np.int64), starts)


def fit_language_model(docs: DataFrame, text: str, language: str, buckets: int = 1 << 15,
                       rows_per_language: int = 2000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from about ``rows_per_language`` different texts of each language, chosen by a hash.

    Repeated texts count once, and rows without text or language teach nothing.  ``buckets`` is a power of
    two.  Each training text counts alike whatever its length, so one long
    text does not shape a language.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(text).alias("code"))
    rows = {r.language: r["count"] for r in known.select("language", "code").distinct().groupBy("language").count().collect()}
    languages = sorted(rows)
    if not languages:
        return LanguageModel([], np.zeros((buckets, 0), np.float32), np.zeros(0))
    share = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(min(1.0, rows_per_language / rows[k])))])
    drawn = (known.where(F.pmod("code", F.lit(1 << 20)) < share[F.col("language")] * (1 << 20))
             .groupBy("language", "code").agg(F.first("text").alias("text")).select("text", "language"))

    def count(batches):
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            texts = batch.column(0).to_pylist()
            for name in sorted(set(names)):
                total = np.zeros(buckets)
                for i in np.flatnonzero(names == name):
                    grams, _, _ = _ngrams([texts[i]], buckets)
                    total += np.bincount(grams.ravel(), minlength=buckets) / grams.size
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
                    ["language", "bucket", "weight"])

    counted = (drawn.mapInArrow(count, "language string, bucket int, weight double")
               .groupBy("language", "bucket").agg(F.sum("weight").alias("weight")).toPandas())
    weight = np.zeros((buckets, len(languages)))
    weight[counted["bucket"], np.searchsorted(languages, counted["language"].to_numpy(str))] = counted["weight"]
    seen = weight / np.maximum(weight.sum(0), 1e-9)
    weight = seen + smoothing / buckets
    table = np.log(weight / weight.sum(0))
    return LanguageModel(languages, table.astype(np.float32), (seen * table).sum(0))


def identify_language(docs: DataFrame, text: str, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score``, the probability that the model gives it, from 0 to 1, and ``strangeness``.

    A text in no learned language still has a likeliest one, often with score 1.
    ``strangeness`` tells: how much lower the mean log probability of its n-grams is
    than in usual texts of ``lang_pred``, less what chance does to short texts.
    All languages count as equally likely beforehand.  A text that is null or
    has no letter gets ``und`` and score 0, as does every text if the model
    has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_probability, model.usual))
    slice_chars = 1 << 18

    def compute(texts: pa.Array) -> dict:
        languages, table, usual = shared.value
        names, scores, strangeness, waiting = [], [], [], []

        def score() -> None:
            grams, starts, letters = _ngrams(waiting, len(table))
            total = np.zeros((len(waiting), len(languages)))
            for n in range(grams.shape[1]):
                total += sums(table[grams[:, n]], starts)
            best, read = total.argmax(1), grams.shape[1] * np.diff(starts)
            strangeness.extend(usual[best] - total.max(1) / read - SHORT_TEXT_CHANCE / np.sqrt(read))
            total -= total.max(1, keepdims=True)
            p = np.exp(total)
            top = p[np.arange(len(best)), best] / p.sum(1)
            names.extend(languages[b] if n else UNDETERMINED for b, n in zip(best, letters))
            scores.extend(np.where(letters > 0, top, 0.0))
            waiting.clear()

        held = 0
        for t in texts:
            t = t.as_py() or ""
            waiting.append(t if languages else "")
            held += len(t)
            if held > slice_chars and languages:
                score()
                held = 0
        if waiting and languages:
            score()
        elif waiting:
            names, scores, strangeness = [UNDETERMINED] * len(waiting), [0.0] * len(waiting), [0.0] * len(waiting)
        return {"lang_pred": names, "score": scores, "strangeness": strangeness}

    return with_computed(docs, text, "lang_pred string, score double, strangeness double", compute, keep)


def recognised(score: float = 0.5, strangeness: float = 1.5) -> Column:
    """Condition on identified rows: a language was found with at least this probability, and the text looks like it.

    At a strangeness of 1.5, n-grams are on average 4.5 times as rare as usual.
    """
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= score) & (F.col("strangeness") <= strangeness)
