"""What a dashboard reads: one wide table of movies, and the check that the star schema joins well.

Functions named ``job_*`` take ``(spark, location)``, build silver and gold from
the raw source tables stored under ``location`` and return the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.lists import cut, parse_swapped_list
from reelhouse.operators.checks import join_counts
from reelhouse.plans import gold
from reelhouse.plans.layers import Layers
from reelhouse.sources.sinks import store

# (fact, dimension, key) of every join of the star schema.
STAR_JOINS = (
    ("fact_ratings", "dim_user", "userId"),
    ("fact_genre", "dim_movies", "movie_id"),
    ("fact_prod_company", "dim_movies", "movie_id"),
    ("fact_country", "dim_movies", "movie_id"),
    ("fact_language", "dim_movies", "movie_id"),
    ("fact_genre", "dim_genre", "genre_id"),
    ("fact_prod_company", "dim_prod_company", "company_id"),
    ("fact_country", "dim_country", "iso_3166_1"),
    ("fact_language", "dim_language", "iso_639_1"),
)


def star_schema_join_check(read: Callable[[str], DataFrame]) -> DataFrame:
    """Per join of the star schema: fact rows, those without a dimension row, rows of the join, ambiguous keys.

    ``read`` gives a gold object by name, such as ``Warehouse.read_gold``.
    """
    rows = [join_counts(read(fact), read(dimension), key).select(
        F.lit(fact).alias("fact_object"), F.lit(dimension).alias("dimension_object"), F.lit(key).alias("key_column"), "*")
        for fact, dimension, key in STAR_JOINS]
    return reduce(DataFrame.unionByName, rows)


def _listed_names(column: str, wanted: Callable[[Column], Column] = Column.isNotNull) -> Column:
    """The distinct names in a silver list, sorted; empty without any."""
    names = F.transform(parse_swapped_list(column, ["id", "name"]), lambda e: cut(e["name"], 200))
    return F.coalesce(F.array_sort(F.array_distinct(F.filter(names, wanted))), F.array().cast("array<string>"))


def movie_dashboard(movies: DataFrame, links: DataFrame, facts: DataFrame) -> DataFrame:
    """Each silver movie with its genres, companies, countries, languages and rating figures.

    The lists are read and sorted inside the row, so only the rating figures
    need a join: ratings are reduced to a row per rated movie before it.
    """
    per_movie = facts.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total"), F.count("rating").alias("rated"),
        F.max("rating_date").alias("latest_rating"))
    per_film = (links.where(F.col("tmdbId").isNotNull()).join(per_movie, "movieId")
                .groupBy(F.col("tmdbId").alias("film")).agg(
                    F.sum("ratings").alias("ratings"), F.round(F.sum("total") / F.nullif(F.sum("rated"), F.lit(0)), 2).alias("average_rating"),
                    F.max("latest_rating").alias("latest_rating")))
    described = movies.select(
        "movie_id", "id", "title", "original_language", F.year("release_date").alias("release_year"),
        _listed_names("genres", lambda name: gold.is_allowed(name, gold.CURATED_GENRES)).alias("genres"),
        _listed_names("production_companies").alias("companies"), _listed_names("production_countries").alias("countries"),
        _listed_names("spoken_languages").alias("languages"))
    return (described.join(per_film, F.col("id") == F.col("film"), "left").drop("film")
            .withColumn("ratings", F.coalesce("ratings", F.lit(0).cast("bigint"))))


def job_movie_dashboard_extract(spark: SparkSession, location: str) -> DataFrame:
    """Writes the wide movie table and returns it."""
    layers = Layers(spark, location)
    return store(movie_dashboard(layers.movies, layers.links, layers.rating_times), "gold/movie_dashboard")


def job_star_schema_join_check(spark: SparkSession, location: str) -> DataFrame:
    layers = Layers(spark, location)
    lists = {name: getattr(layers, name).checkpoint() for name in ("genres", "companies", "countries", "languages")}
    objects = {
        "fact_ratings": layers.rating_times, "dim_user": gold.dim_user(layers.rating_times), "dim_movies": layers.movies,
        "fact_genre": gold.fact_genre(lists["genres"]), "dim_genre": gold.dim_genre(lists["genres"]),
        "fact_prod_company": gold.fact_prod_company(lists["companies"]), "dim_prod_company": gold.dim_prod_company(lists["companies"]),
        "fact_country": gold.fact_country(lists["countries"]), "dim_country": gold.dim_country(lists["countries"]),
        "fact_language": gold.fact_language(lists["languages"]), "dim_language": gold.dim_language(lists["languages"]),
    }
    return star_schema_join_check(objects.get)
