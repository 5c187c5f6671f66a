"""Ratings over time: every version of a rating, and how long users stay.

Functions named ``job_*`` take ``(spark, location)``, build silver from the raw
source tables stored under ``location`` and return the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.plans.layers import Layers


def rating_history(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """(userId, movieId, rating, valid_from, valid_to) of every version of a rating.

    A version starts with a rating or an upsert of the feed and holds until the
    pair's next change; ``valid_to`` is NULL while it holds.  A delete only ends
    one.  Of several changes at the same time the feed's counts before the
    ratings', then the larger event_id, then the larger rating.  That choice is
    an aggregate, so repeated rows and redelivered events collapse before the
    shuffle, and the window sees one row per pair and time.
    """
    event = F.lit(None).cast("bigint").alias("event_id")
    changes = facts.where(F.col("rating_date").isNotNull()).select(
        "userId", "movieId", F.col("rating_date").alias("valid_from"), F.lit(0).alias("source"), event, "rating", F.lit(True).alias("upsert"))
    changes = changes.unionByName(feed.select(
        "userId", "movieId", F.col("rated_at").alias("valid_from"), F.lit(1).alias("source"), "event_id", "rating",
        (F.col("op") == "upsert").alias("upsert")))
    counting = changes.groupBy("userId", "movieId", "valid_from").agg(
        F.max(F.struct("source", "event_id", "rating", "upsert")).alias("change"))
    following = Window.partitionBy("userId", "movieId").orderBy("valid_from")
    return (counting.withColumn("valid_to", F.lead("valid_from").over(following)).where("change.upsert")
            .select("userId", "movieId", "change.rating", "valid_from", "valid_to"))


def ratings_as_of(history: DataFrame, moment: str) -> DataFrame:
    """(userId, movieId, rating, rated_at) of the ratings that held at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select("userId", "movieId", "rating", F.col("valid_from").alias("rated_at"))


def user_cohort_retention(facts: DataFrame) -> DataFrame:
    """Per month in which users began to rate and each later month: how many of them rated then.

    A user is first reduced to the set of months with a rating, so the one
    shuffle by user moves at most one small list per user and task.
    """
    months = (facts.where(F.col("rating_date").isNotNull())
              .groupBy("userId").agg(F.collect_set(F.trunc(F.to_date("rating_date"), "month")).alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")))

    def number(column: str):
        return F.year(column) * 12 + F.month(column)

    active = (months.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    users = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_users", users)
            .select("cohort_month", "months_later", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def job_rating_history(spark: SparkSession, location: str) -> DataFrame:
    layers = Layers(spark, location)
    return rating_history(layers.rating_times, layers.sources.rating_feed())


def job_user_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return user_cohort_retention(Layers(spark, location).rating_times)
