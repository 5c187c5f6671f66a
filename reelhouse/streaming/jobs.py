"""Feed jobs over a folder of raw source tables, run to completion.

Each job starts from the typed silver ratings of ``location`` where needed,
reads ``rating_feed`` (batch or as a stream) and returns the stored result.
State, checkpoints and result tables go to ``root``, from which a later call
resumes, or to a fresh folder under the warehouse folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.layers import Layers
from reelhouse.session import checkpoint_dir, warehouse_dir
from reelhouse.sources.schemas import RATING_FEED_DDL
from reelhouse.sources.sinks import new_folder
from reelhouse.streaming.feed import DailyCounts, EventStore, FeedStream, RatingState


def _root(spark: SparkSession, label: str) -> str:
    checkpoint_dir(spark)
    return os.path.join(warehouse_dir(spark), f"{label}-{new_folder()}")


def _state(spark: SparkSession, location: str, label: str, root: str | None = None, with_summary: bool = False) -> RatingState:
    state = RatingState(spark, root or _root(spark, label))
    if not state.initialised():
        state.initialise(Layers(spark, location).typed_ratings, with_summary)
    return state


def feed_landing(location: str) -> str:
    """Where feed files land: a ``rating_feed`` folder, or ``rating_feed*.parquet`` files."""
    folder = os.path.join(location, "rating_feed")
    if os.path.isdir(folder):
        return folder
    return os.path.join(location, "rating_feed*.parquet")


def _stream(spark: SparkSession, location: str, root: str) -> FeedStream:
    return FeedStream(spark, feed_landing(location), root, RATING_FEED_DDL)


def incremental_ratings_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Current ratings after merging the whole feed into the silver snapshot."""
    state = _state(spark, location, "current_ratings")
    state.apply(Layers(spark, location).sources.rating_feed())
    return state.current()


def incremental_fact_movie(spark: SparkSession, location: str) -> DataFrame:
    """The stored per-movie summary after merging the feed; only the movies in the feed were summarised anew."""
    state = _state(spark, location, "current_ratings", with_summary=True)
    state.apply(Layers(spark, location).sources.rating_feed())
    return state.summary()


def stream_ratings_to_silver(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Current ratings kept up to date by a stream over the feed."""
    state = _state(spark, location, "stream_ratings", root)
    _stream(spark, location, state.root).ratings_to_state(state).awaitTermination()
    return state.current()


def feed_dedup(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Each distinct feed event once, written by a stream."""
    root = root or _root(spark, "feed_dedup")
    store = EventStore(spark, os.path.join(root, "events"))
    _stream(spark, location, root).dedup_events(store).awaitTermination()
    return store.events()


def daily_movie_rating_counts(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Daily upserts and deletes per movie by event time, kept by a stream."""
    root = root or _root(spark, "daily_counts")
    store = EventStore(spark, os.path.join(root, "events"))
    counts = DailyCounts(spark, os.path.join(root, "daily_counts"))
    _stream(spark, location, root).daily_counts(store, counts).awaitTermination()
    return counts.read()
