"""The training table against a plain recount of earlier ratings."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from reelhouse.operators.earlier import with_earlier
from reelhouse.plans.features import rating_training_features

FACTS = "rating_id long, userId long, movieId long, rating double, rating_date timestamp_ntz"
FILMS = {1: ["Drama", "Comedy", "Crime"], 2: ["Drama"], 3: ["Comedy", "Drama"], 4: ["Horror", "Unlisted"], 5: [], 6: None}
IDS = {name: n for n, name in enumerate(["Drama", "Comedy", "Crime", "Horror", "Unlisted"], 10)}


def _mean(ratings: list):
    return pytest.approx(sum(ratings) / len(ratings)) if ratings else None


def test_figures_cover_strictly_earlier_ratings(spark):
    rng = random.Random(6)
    times = [None, *[datetime(2015, 12, 31, 23, 59, 58) + timedelta(seconds=s, days=d) for s in range(4) for d in (0, 1, 400)]]
    rows = [(rng.choice((1, 1, 1, 2)), rng.randrange(1, 8), rng.choice((0.5, 3.0, 4.5, 5.0, 5.5, None)), rng.choice(times)) for _ in range(200)]
    rows = [(n, *row) for n, row in enumerate(rows + rows[:60] + [rows[0]] * 20)]
    movies = [(n, "[" + ", ".join(f"{{'id': {IDS[g]}, 'name': '{g}'}}" for g in names) + "]" if names is not None else None) for n, names in FILMS.items()]
    links = spark.createDataFrame([(n, n) for n in range(1, 8)], "movieId long, tmdbId long")
    catalogue = spark.createDataFrame(movies + [(2, "[{'id': 13, 'name': 'Horror'}]"), (None, movies[0][1])], "id int, genres string")
    genres = {n: set(names or []) - {"Unlisted"} for n, names in FILMS.items()} | {2: {"Drama", "Horror"}, 7: set()}

    def features(given: list) -> dict:
        table = rating_training_features(spark.createDataFrame(given, FACTS), links, catalogue).collect()
        assert len({r.rating_id for r in table}) == len(table)
        return {r.rating_id: tuple(r) for r in table}

    found = features(rows)
    usable = [r for r in rows if r[4] and r[3] and 0.5 <= r[3] <= 5]
    assert set(found) == {r[0] for r in usable}
    for number, user, movie, rating, at in usable:
        before = [r for r in usable if r[4] < at]
        own, same = [r[3] for r in before if r[1] == user], [r[3] for r in before if r[2] == movie]
        alike = [r[3] for r in before if r[1] == user and genres[r[2]] & genres[movie]]
        assert found[number] == (number, user, movie, rating, at, len(own), _mean(own), len(same), _mean(same), _mean(alike))

    moment = datetime(2016, 1, 1)
    earlier = features([r for r in rows if r[4] and r[4] < moment])
    assert earlier == {n: r for n, r in found.items() if r[4] < moment} and earlier
    assert features([]) == {}


def test_a_long_history_is_read_in_slices_with_the_same_figures(spark):
    rng = random.Random(7)
    rows = [(n, rng.choice((1, 1, 1, 2, 3)), datetime(2016, 1, 1) + timedelta(days=rng.randrange(12), seconds=rng.randrange(3)),
             float(rng.randrange(1, 6)), rng.choice(("", "10", "10,11", "11,12", "10,11,12"))) for n in range(300)]
    table = spark.createDataFrame(rows, "n long, key long, at timestamp_ntz, value double, labels string")
    for most in (20, 1000):
        found = {r.n: tuple(r)[5:] for r in with_earlier(table, "key", "at", "value", ("rows", "mean", "alike"), "labels", slice_rows=most).collect()}
        assert len(found) == len(rows)
        for n, key, at, _, labels in rows:
            before = [r for r in rows if r[1] == key and r[2] < at]
            alike = [r[3] for r in before if set(filter(None, r[4].split(","))) & set(labels.split(","))]
            assert found[n] == (len(before), _mean([r[3] for r in before]), _mean(alike))


def test_ratings_are_not_multiplied_on_their_way(spark):
    """A rating is shuffled by movie and by user, and never once for every set of its genres."""
    facts = spark.createDataFrame([(1, 1, 1, 3.0, datetime(2016, 1, 1))], FACTS)
    plan = rating_training_features(facts, spark.createDataFrame([(1, 1)], "movieId long, tmdbId long"),
                                    spark.createDataFrame([(1, None)], "id int, genres string"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2 and "shiftleft" not in plan and "Window" not in plan
