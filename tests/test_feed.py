"""The rating feed merge: restarts, replays and out-of-order batches change nothing."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.plans.layers import Layers
from reelhouse.sources.schemas import RATING_FEED_DDL
from reelhouse.streaming.feed import DailyCounts, EventStore, FeedStream, RatingState


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land(feed, landing, parts):
    """Write the feed as ``parts`` delivery files in arrival order; returns a writer per part."""
    ordered = feed.withColumn("part", F.ntile(parts).over(Window.orderBy("arrived_at", "event_id")))

    def write(i):
        ordered.where(F.col("part") == i + 1).drop("part").coalesce(1).write.parquet(
            os.path.join(landing, f"batch={i:03d}"))
    return write


def test_replay_and_order_do_not_change_the_result(spark, sf001):
    layers = Layers(spark, sf001)
    feed = layers.sources.rating_feed()
    early = feed.where(F.col("arrived_at") < "2018-11-15")
    late = feed.where(F.col("arrived_at") >= "2018-11-15")

    whole = RatingState(spark, _folder())
    whole.initialise(layers.typed_ratings)
    whole.apply(feed)

    shuffled = RatingState(spark, _folder(), compact_after=2)
    shuffled.initialise(layers.typed_ratings)
    for batch in (late, early, feed):
        shuffled.apply(batch)
    assert _rows(shuffled.current()) == _rows(whole.current())
    assert _rows(shuffled.summary()) == _rows(whole.summary())


def _summary_of(ratings: list, events: list) -> dict:
    """The summary per movie after these events, worked out row by row."""
    pairs, best = {}, {}
    for user, movie, rating, seconds in ratings:
        key = (seconds is not None, seconds, rating is not None, rating)
        if (user, movie) not in best or key > best[user, movie]:
            best[user, movie] = key
            pairs[user, movie] = (rating, None if seconds is None else datetime(1970, 1, 1) + timedelta(seconds=seconds))
    for event, user, movie, when, rating, op in sorted(events, key=lambda e: (e[3], e[0])):
        pairs.pop((user, movie), None)
        if op == "upsert":
            pairs[user, movie] = (rating, when)
    out = {}
    for movie in {m for _, m in pairs}:
        rows = [row for (_, m), row in pairs.items() if m == movie]
        known, times = [r for r, _ in rows if r is not None], [t for _, t in rows if t is not None]
        mean = Decimal(sum(known)) / len(known) if known else None
        out[movie] = (len(rows), None if mean is None else float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)),
                      min(times, default=None), max(times, default=None))
    return out


def test_stored_summary_is_renewed_for_the_movies_of_each_batch(spark):
    rng = random.Random(8)
    ratings = [(rng.randrange(30), rng.randrange(9), rng.choice((None, 1.0, 3.5, 5.0)), rng.choice((None, rng.randrange(10**9)))) for _ in range(300)]
    start = datetime(2018, 10, 1)
    events = []
    for n in range(200):
        op = rng.choice(("upsert", "upsert", "delete"))
        events.append((n, rng.randrange(30), rng.randrange(4), start + timedelta(seconds=rng.randrange(90)), rng.choice((0.5, 4.0)) if op == "upsert" else None, op))
    events += [(1000 + u, u, 8, start, None, "delete") for u in range(30)]  # one movie loses all its ratings
    rng.shuffle(events)
    state = RatingState(spark, _folder(), compact_after=3)
    state.initialise(spark.createDataFrame(ratings, "userId long, movieId long, rating double, timestamp long"), with_summary=True)
    ddl = "event_id long, userId long, movieId long, rated_at timestamp_ntz, rating double, op string"
    for start_at, done in ((0, 60), (50, 130), (120, 230)):  # batches overlap: some events are delivered twice
        before = set(state.store.versions("summary"))
        state.apply(spark.createDataFrame(events[start_at:done], ddl))
        assert {r[0]: r[1:] for r in _rows(state.summary())} == _summary_of(ratings, events[:done])
        batch = [v for v in state.store.versions("changes") if v not in before][0]
        assert {r.movieId for r in state.store.read("summary", batch).collect()} == {e[2] for e in events[start_at:done]}


def test_stream_restart_matches_an_uninterrupted_run(spark, sf001):
    layers = Layers(spark, sf001)
    feed = layers.sources.rating_feed()
    landing = _folder()
    write = _land(feed, landing, 4)
    write(0)
    write(1)

    root = _folder()
    state = RatingState(spark, root)
    state.initialise(layers.typed_ratings)
    stream = FeedStream(spark, landing, root, RATING_FEED_DDL, max_files_per_trigger=1)
    stream.ratings_to_state(state).awaitTermination()
    write(2)
    write(3)
    FeedStream(spark, landing, root, RATING_FEED_DDL, max_files_per_trigger=1).ratings_to_state(state).awaitTermination()

    batch = RatingState(spark, _folder())
    batch.initialise(layers.typed_ratings)
    batch.apply(feed)
    assert _rows(state.current()) == _rows(batch.current())


def test_dedup_and_daily_counts_survive_a_restart(spark, sf001):
    feed = Layers(spark, sf001).sources.rating_feed()
    landing = _folder()
    write = _land(feed, landing, 3)
    write(0)
    root = _folder()
    store = EventStore(spark, os.path.join(root, "events"))
    counts = DailyCounts(spark, os.path.join(root, "counts"))
    FeedStream(spark, landing, root, RATING_FEED_DDL).daily_counts(store, counts).awaitTermination()
    write(1)
    write(2)
    FeedStream(spark, landing, root, RATING_FEED_DDL).daily_counts(store, counts).awaitTermination()
    # a replayed batch (the whole feed again) adds nothing
    store.add(feed)
    counts.refresh(store, [r[0] for r in feed.select(F.to_date("rated_at")).distinct().collect()])

    distinct = feed.dropDuplicates(["event_id"])
    assert store.events().count() == distinct.count()
    want = _rows(distinct.groupBy("movieId", F.to_date("rated_at").alias("day")).agg(
        F.count_if(F.col("op") == "upsert"), F.count_if(F.col("op") == "delete")))
    assert _rows(counts.read()) == want


def test_stop_during_a_merge_and_a_movie_without_ratings_left(spark, monkeypatch):
    ratings = spark.createDataFrame([(1, 7, 4.0, 100), (2, 8, 3.0, 100)], "userId long, movieId long, rating double, timestamp long")
    feed = spark.createDataFrame([(1, 1, 7, None, "2018-10-02 00:00:00", "delete", "2018-10-02 00:00:00")],
                                 "event_id long, userId long, movieId long, rating double, rated_at string, op string, arrived_at string")
    feed = feed.withColumns({c: F.to_timestamp_ntz(c) for c in ("rated_at", "arrived_at")})
    state = RatingState(spark, _folder())
    state.initialise(ratings)
    with monkeypatch.context() as stop:
        stop.setattr(state.store, "publish", lambda version: (_ for _ in ()).throw(RuntimeError("stopped")))
        try:
            state.apply(feed)
        except RuntimeError:
            pass
    assert state.current().count() == 2
    state.apply(feed)
    assert [(r.userId, r.movieId) for r in state.current().collect()] == [(2, 8)]
    assert [r.movieId for r in state.summary().collect()] == [8]


def test_empty_stores_have_no_rows(spark):
    assert EventStore(spark, os.path.join(_folder(), "none")).events().count() == 0
    assert DailyCounts(spark, os.path.join(_folder(), "none")).read().count() == 0
