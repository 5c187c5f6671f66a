"""Quality rules whose cutoffs keep a promise about good documents.

Every rule rejects texts in which a sign of poor text (a share from 0 to 1)
reaches a cutoff.  Cutoffs are set per stratum of text length from labelled
documents that no rule was designed on.  Starting from the loosest cutoff,
each stricter one is tested: given its false rejections among the labelled
good documents, is a true rate above the allowed one ruled out by the exact
binomial distribution?  The first cutoff that fails ends the search, so the
steps need no correction among themselves; the error level is divided by the
number of rules and strata, and the allowed rate by the number of rules.  With
probability ``1 - error``, no stratum loses more than ``risk`` of its good
documents.  Of the safe cutoffs a rule takes the loosest that still catches
nearly all poor documents that a safe cutoff can catch.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.statistics import shares

STEPS = 200  # cutoffs are multiples of 1 / STEPS
STRATA = (300,)  # word counts at which the next stratum begins


def stratum() -> Column:
    return sum((F.col("n_words") >= least).cast("int") for least in STRATA)


def binomial_tail(successes: int, trials: int, rate: float) -> float:
    """Probability of at most ``successes`` in ``trials`` at ``rate``."""
    if successes >= trials:
        return 1.0
    return min(1.0, sum(exp(lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1)
                            + k * log(rate) + (trials - k) * log1p(-rate)) for k in range(successes + 1)))


def safe_cutoff(good: np.ndarray, poor: np.ndarray, rate: float, error: float, enough: float = 0.99) -> int | None:
    """Cutoff step for one rule and stratum, or None if none is safe or of use.

    ``good`` and ``poor`` count labelled documents by step of the share.
    """
    lost, caught = np.cumsum(good[::-1])[::-1], np.cumsum(poor[::-1])[::-1]
    strictest = None
    for step in range(len(good) - 1, 0, -1):
        if binomial_tail(int(lost[step]), int(good.sum()), rate) > error:
            break
        strictest = step
    if strictest is None or not caught[strictest]:
        return None
    return int(np.flatnonzero(caught >= enough * caught[strictest])[-1])


def fit_cutoffs(labelled: DataFrame, good: str, risk: float = 0.05, error: float = 0.05) -> dict[tuple[int, str], float]:
    """Cutoffs per (stratum, rule) from text statistics with a 0/1 column ``good``; null labels teach nothing.

    Only counts by stratum, rule and step reach the driver.
    """
    signs = shares()
    cells = F.array(*[F.struct(F.lit(name).alias("rule"), F.floor(F.least(share, F.lit(1.0)) * STEPS).cast("int").alias("step"))
                      for name, share in signs.items()])
    counted = (labelled.where(F.col(good).isNotNull())
               .select(stratum().alias("stratum"), F.col(good).cast("int").alias("good"), F.explode(cells).alias("cell"))
               .groupBy("stratum", "good", "cell.rule", "cell.step").count().collect())
    tests = len(signs) * (len(STRATA) + 1)
    tables: dict[tuple[int, str], np.ndarray] = {}
    for r in counted:
        tables.setdefault((r.stratum, r.rule), np.zeros((2, STEPS + 1), np.int64))[r.good, r.step] += r["count"]
    found = {place: safe_cutoff(t[1], t[0], risk / len(signs), error / tests) for place, t in tables.items()}
    return {place: step / STEPS for place, step in sorted(found.items()) if step is not None}


def passes(cutoffs: dict[tuple[int, str], float]) -> Column:
    """Condition on text statistics: no rule of the text's stratum rejects it."""
    signs, fine = shares(), F.lit(True)
    for (place, rule), cutoff in cutoffs.items():
        fine = fine & ~((stratum() == place) & (F.floor(F.least(signs[rule], F.lit(1.0)) * STEPS) >= round(cutoff * STEPS)))
    return fine
