"""Training data for rating models: each rating beside what was known just before it.

A figure of a row covers strictly earlier rows only, so a model never learns
from the future, and later ratings never change the figures of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.earlier import with_earlier
from reelhouse.plans.analytics import film_genres, reached_from
from reelhouse.plans.layers import Layers
from reelhouse.sources.sinks import store


def rating_training_features(facts: DataFrame, links: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating from 0.5 to 5 with a known time, beside counts and means over what was rated before it.

    Repeated rows count separately.  Means are NULL where nothing came before.  A movie's genres
    are the curated genres of all catalogue rows that its link leads to; they go to the ratings as one short
    text per movie, so the ratings are shuffled only by movie and by user.
    """
    genres = (reached_from(links, film_genres(movies)).groupBy("movieId")
              .agg(F.array_join(F.array_sort(F.collect_set("genre_id")), ",").alias("genres")))
    usable = (facts.where(F.col("rating").between(0.5, 5) & F.col("rating_date").isNotNull())
              .join(F.broadcast(genres), "movieId", "left").withColumn("genres", F.coalesce("genres", F.lit(""))))
    by_movie = with_earlier(usable, "movieId", "rating_date", "rating", ("movie_ratings", "movie_average", "_"), source=usable).drop("_")
    by_user = with_earlier(by_movie, "userId", "rating_date", "rating", ("user_ratings", "user_average", "user_genre_average"), "genres",
                           source=usable)
    return by_user.select("rating_id", "userId", "movieId", "rating", "rating_date", "user_ratings", "user_average",
                          "movie_ratings", "movie_average", "user_genre_average")


def job_rating_training_features(spark: SparkSession, location: str) -> DataFrame:
    """Writes the training table; returns it."""
    layers = Layers(spark, location)
    return store(rating_training_features(layers.fact_ratings, layers.links, layers.typed_movies), "training/rating_features")
