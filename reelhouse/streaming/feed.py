"""The rating change feed: merging it into current ratings, batch or streaming.

Current ratings are kept as a *state table* with one row per (user, movie)
pair, including tombstones for deleted pairs.  Each row carries the key of
the change that decided it: ``(source, event time, event id)``, where the
snapshot has source 0 and the feed source 1, so a feed event always beats
the snapshot and a later event beats an earlier one.  Merging a batch keeps,
per pair, the row with the greatest key.  That merge is commutative,
associative and idempotent, so

* redelivered events, a batch replayed after a restart, or a feed applied
  twice change nothing;
* late events are applied by event time, whatever order they arrive in;
* a stream that stops and resumes from its checkpoint ends in the same table.

A batch appends its deciding rows as one change set; now and then the change
sets are merged into a new snapshot.  A summary per movie can be kept beside
them: a batch then also stores the new figures of the movies it touches.

The streams keep their state in these tables through ``foreachBatch`` rather
than in watermarked operator state: the current ratings must stay exact for
changes of any age (a watermark would drop a change that is later than it),
daily counts must be final when the stream ends (append-mode windows are only
emitted once the watermark passes them), and a state table sized by the data
scales with the cluster's storage rather than executor memory.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.times import epoch_to_timestamp
from reelhouse.operators.keys import in_small_partitions
from reelhouse.sources.schemas import RATING_FEED_DDL
from reelhouse.sources.sinks import LayerStore

SNAPSHOT_SOURCE = 0
FEED_SOURCE = 1

STATE_COLUMNS = ["userId", "movieId", "rating", "rated_at", "deleted", "src", "ev_at", "ev_id"]


def snapshot_rows(ratings: DataFrame) -> DataFrame:
    """Typed ratings reduced to one row per pair: greatest timestamp, then greatest rating."""
    best = in_small_partitions(ratings, "userId", "movieId").groupBy("userId", "movieId").agg(
        F.max(F.struct(F.col("timestamp"), F.col("rating"))).alias("s"))
    return best.select(
        "userId", "movieId", F.col("s.rating").alias("rating"),
        epoch_to_timestamp("s.timestamp").alias("rated_at"),
        F.lit(False).alias("deleted"), F.lit(SNAPSHOT_SOURCE).alias("src"),
        F.lit(None).cast("timestamp_ntz").alias("ev_at"), F.lit(None).cast("bigint").alias("ev_id"))


def feed_rows(feed: DataFrame) -> DataFrame:
    """Feed events reduced to the deciding event per pair (latest rated_at, then event_id).

    Redelivered copies are identical, so the maximum is the same with or
    without them and no separate de-duplication pass is needed.
    """
    best = in_small_partitions(feed, "userId", "movieId").groupBy("userId", "movieId").agg(
        F.max(F.struct("rated_at", "event_id", "op", "rating")).alias("e"))
    upsert = F.col("e.op") == "upsert"
    return best.select(
        "userId", "movieId",
        F.when(upsert, F.col("e.rating")).alias("rating"),
        F.when(upsert, F.col("e.rated_at")).alias("rated_at"),
        (~upsert).alias("deleted"), F.lit(FEED_SOURCE).alias("src"),
        F.col("e.rated_at").alias("ev_at"), F.col("e.event_id").alias("ev_id"))


def merge_rows(*frames: DataFrame) -> DataFrame:
    """Per pair, the row with the greatest deciding key (source, event time, event id)."""
    rows = frames[0].select(*STATE_COLUMNS)
    for f in frames[1:]:
        rows = rows.unionByName(f.select(*STATE_COLUMNS))
    best = in_small_partitions(rows, "userId", "movieId").groupBy("userId", "movieId").agg(F.max(F.struct(
        "src", "ev_at", "ev_id", "rating", "rated_at", "deleted")).alias("w"))
    return best.select("userId", "movieId", "w.rating", "w.rated_at", "w.deleted", "w.src", "w.ev_at",
                       "w.ev_id")


def current_ratings(state: DataFrame) -> DataFrame:
    """One row per surviving pair: userId, movieId, rating, rated_at."""
    return state.where(~F.col("deleted")).select("userId", "movieId", "rating", "rated_at")


def movie_summary(state: DataFrame) -> DataFrame:
    """Per movie over surviving pairs: pairs, rounded mean rating, first and last rated_at."""
    live = state.where(~F.col("deleted"))
    return live.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("total_rating"),
        F.round(F.avg("rating"), 2).alias("average_rating"),
        F.min("rated_at").alias("earliest_rating"),
        F.max("rated_at").alias("latest_rating"))


COMPACT_AFTER = 16  # change sets that are read besides the snapshot before both become a new snapshot


class RatingState:
    """Current ratings stored under ``root`` as a snapshot and the change sets after it.

    Applying a batch only writes its own deciding rows and publishes them with
    one atomic marker, so a stop at any moment leaves the state before or after
    the batch, never a part.  Readers merge the change sets into the snapshot.
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int = COMPACT_AFTER):
        self.spark = spark
        self.root = root
        self.compact_after = compact_after
        self.store = LayerStore(spark, root, "current_ratings")

    def _snapshot(self) -> str | None:
        return next(reversed(self.store.versions("snapshot")), None)

    def _change_sets(self) -> list[str]:
        """Versions of the change sets after the snapshot, oldest first."""
        snapshot = self._snapshot()
        if snapshot is None:
            raise RuntimeError(f"no current ratings under {self.root}; initialise them first")
        return [v for v in self.store.versions("changes") if v > snapshot]

    def _summarised(self) -> bool:
        return self._snapshot() in self.store.versions("summary")

    def initialised(self) -> bool:
        return self._snapshot() is not None

    def initialise(self, ratings: DataFrame, with_summary: bool = False) -> None:
        """Start from the snapshot of typed silver ratings (replaces any earlier state here).

        ``with_summary`` also stores the summary per movie, and keeps it current from then on.
        """
        version = self.store.begin()
        self.store.write(version, "snapshot", snapshot_rows(ratings))
        if with_summary:
            self.store.write(version, "summary", movie_summary(self.store.read("snapshot", version)))
        self.store.publish(version)

    def _parts(self) -> list[DataFrame]:
        """The snapshot and the change sets after it."""
        return [self.store.read("snapshot", self._snapshot()), *[self.store.read("changes", v) for v in self._change_sets()]]

    def state(self) -> DataFrame:
        parts = self._parts()
        return merge_rows(*parts) if len(parts) > 1 else parts[0]

    def apply(self, feed: DataFrame) -> None:
        """Merge a batch of feed events, and renew the summary of the movies in it."""
        version = self.store.begin()
        parts = self._parts()
        self.store.write(version, "changes", feed_rows(feed))
        if self._summarised():
            changes = self.store.read("changes", version)
            touched = changes.select("movieId").distinct()
            merged = merge_rows(*[part.join(touched, "movieId", "left_semi") for part in (*parts, changes)])
            renewed = touched.join(movie_summary(merged), "movieId", "left").fillna(0, ["total_rating"])
            self.store.write(version, "summary", renewed)
        self.store.publish(version)
        if len(parts) >= self.compact_after:
            self._compact()

    def _compact(self) -> None:
        """Merge the change sets into a new snapshot, and their summaries into one."""
        version = self.store.begin()
        self.store.write(version, "snapshot", self.state())
        if self._summarised():
            self.store.write(version, "summary", self.summary())
        self.store.publish(version)

    def current(self) -> DataFrame:
        return current_ratings(self.state())

    def summary(self) -> DataFrame:
        """Per movie with ratings left: pairs, mean rating, first and last time.

        Read from the stored figures where they are kept: of each movie the latest.
        """
        if not self._summarised():
            return movie_summary(self.state())
        stored = [self.store.read("summary", v).withColumn("version", F.lit(v)) for v in (self._snapshot(), *self._change_sets())]
        figures = ["total_rating", "average_rating", "earliest_rating", "latest_rating"]
        latest = reduce(DataFrame.unionByName, stored).groupBy("movieId").agg(F.max(F.struct("version", *figures)).alias("s"))
        return latest.select("movieId", *[f"s.{f}" for f in figures]).where(F.col("total_rating") > 0)


# ---------------------------------------------------------------- streaming


class FeedStream:
    """Structured Streaming jobs over a folder (or glob) of feed files.

    Every job writes through ``foreachBatch`` into tables whose update is
    idempotent, and saves its progress in ``checkpoint``; a restart resumes
    from the last committed batch, and a batch replayed after a failure
    changes nothing.
    """

    def __init__(self, spark: SparkSession, feed_path: str, root: str, schema: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.feed_path = feed_path
        self.root = root
        self.schema = schema
        self.max_files = max_files_per_trigger

    def read(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self.feed_path)

    def _run(self, name: str, handler, available_now: bool = True):
        query = (self.read().writeStream
                 .foreachBatch(handler)
                 .option("checkpointLocation", os.path.join(self.root, "_checkpoints", name)))
        query = query.trigger(availableNow=True) if available_now else query
        return query.start()

    def ratings_to_state(self, state: RatingState, available_now: bool = True):
        """Keep the current-ratings table (and movie summary) up to date from the feed."""
        return self._run("ratings", lambda batch, _id: state.apply(batch), available_now)

    def dedup_events(self, store: EventStore, available_now: bool = True):
        """Append each distinct event once to the event store."""
        return self._run("dedup", lambda batch, _id: store.add(batch), available_now)

    def daily_counts(self, store: EventStore, counts: DailyCounts, available_now: bool = True):
        """De-duplicate events and keep daily per-movie change counts current."""
        def handle(batch, _id):
            days = store.add(batch)
            counts.refresh(store, days)
        return self._run("daily", handle, available_now)


class EventStore:
    """Distinct feed events, partitioned by event day.

    Adding a batch keeps the events whose id is not yet stored; only the
    partitions of the batch's event days are read, so the cost follows the
    batch, not the history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        from reelhouse.sources.sinks import _jvm_fs
        fs, p = _jvm_fs(self.spark, self.path)
        return bool(fs.exists(p))

    def read(self) -> DataFrame:
        """All events so far, with their day; none before the first batch."""
        if not self.exists():
            return self.spark.createDataFrame([], f"{RATING_FEED_DDL}, day date")
        return self.spark.read.parquet(self.path)

    def add(self, batch: DataFrame) -> list:
        """Store the batch's new events; returns the batch's event days."""
        events = batch.withColumn("day", F.to_date("rated_at")).dropDuplicates(["event_id"])
        days = [r[0] for r in events.select("day").distinct().collect()]
        if not days:
            return []
        if self.exists():
            seen = self.read().where(F.col("day").isin(days)).select("event_id")
            events = events.join(seen, "event_id", "left_anti")
        events.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(self.path)
        return days

    def events(self) -> DataFrame:
        return self.read().select("event_id", "userId", "movieId", "rating", "rated_at", "op", "arrived_at")


class DailyCounts:
    """Per movie and event day: upserts and deletes, recomputed for touched days."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def refresh(self, store: EventStore, days: list) -> None:
        if not days:
            return
        events = store.read().where(F.col("day").isin(days))
        counts = events.groupBy("day", "movieId").agg(
            F.count_if(F.col("op") == "upsert").alias("upserts"),
            F.count_if(F.col("op") == "delete").alias("deletes"))
        (counts.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.path))

    def read(self) -> DataFrame:
        from reelhouse.sources.sinks import _jvm_fs
        fs, path = _jvm_fs(self.spark, self.path)
        if not fs.exists(path):
            return self.spark.createDataFrame([], "movieId bigint, day date, upserts bigint, deletes bigint")
        return self.spark.read.parquet(self.path).select("movieId", "day", "upserts", "deletes")
