"""Results stay whole and exact when one key or one group of copies holds a third of the rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from reelhouse.plans import analytics, gold, silver


def _ratings(spark):
    # made-up ratings: movie 1 holds a third of the rows, and a third are identical copies
    rows = [(u % 50, 1, 4.0, str(1_500_000_000 + u)) for u in range(600)]
    rows += [(7, 2, 3.5, "1500000000")] * 600
    rows += [(u % 97, 3 + u % 40, 2.0 + (u % 3), str(1_400_000_000 + 3600 * u)) for u in range(600)]
    return rows, spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp string")


def test_summaries_are_exact_under_skew(spark):
    rows, bronze = _ratings(spark)
    times = gold.rating_times(silver.typed_ratings(bronze))
    got = {r.movieId: r.total_rating for r in gold.fact_movie(times).collect()}
    assert got == dict(Counter(m for _, m, _, _ in rows))
    keyed = silver.silver_ratings(bronze, 6)
    assert keyed.agg(F.min("rating_id"), F.max("rating_id"), F.countDistinct("rating_id")).first() == (1, 1800, 1800)


def test_top_movies_and_sessions_are_exact_under_skew(spark):
    rows, bronze = _ratings(spark)
    times = gold.rating_times(silver.typed_ratings(bronze))
    top = analytics.top_movies_per_year(times, k=3).collect()
    per_year = Counter((dt.datetime.fromtimestamp(int(t), dt.timezone.utc).year, m) for _, m, _, t in rows)
    for r in top:
        assert per_year[(r.year, r.movieId)] == r.ratings
    sessions = analytics.user_rating_sessions(times).where(F.col("userId") == 7).collect()
    # user 7's 600 identical copies are one session of 600 ratings plus its own rows on movie 1 and the rest
    assert sum(s.ratings for s in sessions) == sum(1 for u, _, _, _ in rows if u == 7)
