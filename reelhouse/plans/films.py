"""The film master: one row per film under a key that survives reloads.

``movie_id`` numbers catalogue rows, so it shifts with every load, and films
with repeated rows have several.  ``film_key`` is given to a catalogue id once
and kept in a stored register, from which nothing is ever removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.keys import with_sequence_key
from reelhouse.plans.layers import Layers
from reelhouse.plans.silver import SILVER_MOVIE_COLUMNS
from reelhouse.session import warehouse_dir
from reelhouse.sources.sinks import LayerStore


def one_row_per_film(movies: DataFrame) -> DataFrame:
    """Silver movies with a catalogue id, one row per id, with the number of ``copies``.

    The row with the most votes counts, then the one with the smallest movie_id.
    Only numbers are aggregated; texts join the chosen rows afterwards.
    """
    votes = F.coalesce("vote_count", F.lit(-1))
    chosen = (movies.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct(votes.alias("votes"), (-F.col("movie_id")).alias("first"))).alias("best"))
              .select("copies", (-F.col("best.first")).alias("movie_id")))
    return movies.join(chosen, "movie_id")


class FilmMaster:
    """The master table and the register of film keys, stored under ``root`` and published together.

    A load that stops leaves both as they were, and of two loads at once the second fails, so no key
    is given twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = LayerStore(spark, root, "film_master")

    def load(self, movies: DataFrame) -> DataFrame:
        """Replace the master by the films of ``movies``; known films keep their keys, new ones get unused keys."""
        version = self.store.begin()
        films = one_row_per_film(movies)
        self.store.write(version, "keys", self._with_new_keys(films.select("id")))
        keyed = films.join(self.store.read("keys", version), "id")
        self.store.write(version, "films", keyed.select("film_key", "id", "copies", "movie_id", *[
            c for c in SILVER_MOVIE_COLUMNS if c not in ("id", "movie_id")]))
        self.store.publish(version)
        return self.films()

    def _with_new_keys(self, ids: DataFrame) -> DataFrame:
        """Every key ever given, and keys for the ids without one."""
        if not self.store.exists():
            return with_sequence_key(ids, "film_key", ["id"])
        known = self.keys()
        last = known.agg(F.coalesce(F.max("film_key"), F.lit(0))).first()[0]
        new = with_sequence_key(ids.join(known, "id", "left_anti"), "film_key", ["id"])
        return known.unionByName(new.withColumn("film_key", F.col("film_key") + last))

    def films(self) -> DataFrame:
        return self.store.read("films")

    def keys(self) -> DataFrame:
        """(id, film_key) of every film that was ever loaded."""
        return self.store.read("keys")


def job_film_master(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Loads the catalogue into the film master under ``root``, by default the warehouse folder; returns the master."""
    return FilmMaster(spark, root or os.path.join(warehouse_dir(spark), "films")).load(Layers(spark, location).movies)
