"""Rating history, cohorts, link resolution, joins and recommendations on small and repeated rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from reelhouse.operators.checks import join_counts
from reelhouse.plans.history import rating_history, ratings_as_of, user_cohort_retention

FACTS = "userId long, movieId long, rating double, rating_date timestamp_ntz"
FEED = "event_id long, userId long, movieId long, rating double, rated_at timestamp_ntz, op string"
START = datetime(2018, 1, 1)


def _changes(rng: random.Random) -> tuple[list, list]:
    """Ratings and feed events that often fall on one second; some rows repeat."""
    def when():
        return START + timedelta(seconds=rng.randrange(8))

    facts = [(rng.randrange(3), rng.randrange(3), rng.choice((None, 1.0, 5.5)), rng.choice((None, when(), when()))) for _ in range(60)]
    feed = []
    for n in range(60):
        op = rng.choice(("upsert", "delete"))
        feed.append((n, rng.randrange(3), rng.randrange(3), rng.choice((2.0, 4.0)) if op == "upsert" else None, when(), op))
    return facts + facts[:20], feed + feed[:20]


def test_history_replays_to_the_same_ratings(spark):
    facts, feed = _changes(random.Random(3))
    history = rating_history(spark.createDataFrame(facts, FACTS), spark.createDataFrame(feed, FEED)).checkpoint()
    rows = history.collect()
    assert len({(r.userId, r.movieId, r.valid_from) for r in rows}) == len(rows)
    steps = [(at, 0, -1, (r is not None, r), u, m, r, "upsert") for u, m, r, at in facts if at]
    steps += [(at, 1, event, (r is not None, r), u, m, r, op) for event, u, m, r, at, op in feed]
    for second in range(9):
        moment = START + timedelta(seconds=second)
        held = {}
        for at, _, _, _, user, movie, rating, op in sorted(steps, key=lambda s: (s[0], s[1], s[2], s[3][0], s[3][1] or 0)):
            if at <= moment:
                held.pop((user, movie), None)
                if op == "upsert":
                    held[user, movie] = (rating, at)
        got = {(r.userId, r.movieId): (r.rating, r.rated_at) for r in ratings_as_of(history, str(moment)).collect()}
        assert got == held


def test_cohorts_of_few_users(spark):
    rows = [(1, "2018-01-31"), (1, "2018-01-02"), (1, "2019-02-01"), (2, "2018-01-05"), (3, "2018-02-01"), (4, None), (3, "2018-02-01")]
    facts = spark.createDataFrame(rows, "userId long, day string").select("userId", F.to_timestamp_ntz("day").alias("rating_date"))
    got = {(str(r.cohort_month), r.months_later): (r.cohort_users, r.active_users, r.retention) for r in user_cohort_retention(facts).collect()}
    assert got == {("2018-01-01", 0): (2, 2, 1.0), ("2018-01-01", 13): (2, 1, 0.5), ("2018-02-01", 0): (1, 1, 1.0)}


def test_join_counts_equal_those_of_the_join(spark):
    rng = random.Random(4)
    keys = [None, "a", "A", "b", "c", "d"]
    facts = [rng.choice(keys[:5]) for _ in range(300)]
    rows = ["a", "a", "b", "A", None, None, "d", "d", "d"]
    got = join_counts(spark.createDataFrame([(k,) for k in facts], "k string"), spark.createDataFrame([(k,) for k in rows], "k string"), "k").first()
    held = Counter(r for r in rows if r is not None)
    assert tuple(got) == (300, sum(held[k] == 0 for k in facts), sum(held[k] for k in facts), 2)
    nothing = spark.createDataFrame([], "k string")
    assert tuple(join_counts(nothing, nothing, "k").first()) == (0, 0, 0, 0)
