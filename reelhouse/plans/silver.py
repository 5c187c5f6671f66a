"""Silver layer: every raw cell validated and typed, surrogate keys added.

Silver never drops or merges rows: a rejected cell becomes NULL.  Each
transform returns exactly as many rows as it reads.  The key numberings are
the only steps that shuffle (see ``operators.keys``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import cleanse as C
from reelhouse.operators.keys import with_sequence_key
from reelhouse.sources.schemas import MOVIE_METADATA_COLUMNS, SILVER_DDL, column_names

SILVER_MOVIE_COLUMNS = column_names(SILVER_DDL["movies"])

IDENTIFIER_COLUMNS = ["id", "imdb_id"]
TEXT_COLUMNS = ["title", "original_title", "original_language", "status", "status_groups",
                "homepage", "poster_path", "tagline", "overview"]
NUMBER_COLUMNS = ["adult", "video", "release_date", "runtime", "budget", "revenue",
                  "popularity", "vote_average", "vote_count"]
LIST_COLUMNS = ["spoken_languages", "genres", "production_companies", "production_countries"]


def movie_identifier_rules() -> dict:
    return {"id": C.clean_id("id"), "imdb_id": C.clean_imdb_id("imdb_id")}


def movie_text_rules() -> dict:
    return {
        "title": C.clean_title("title"),
        "original_title": C.clean_title("original_title"),
        "original_language": C.clean_language("original_language"),
        "status": C.clean_status("status"),
        "status_groups": C.status_group("status"),
        "homepage": C.clean_homepage("homepage"),
        "poster_path": C.clean_poster_path("poster_path"),
        "tagline": C.clean_tagline("tagline"),
        "overview": C.clean_overview("overview"),
    }


def movie_number_rules() -> dict:
    return {
        "adult": C.clean_flag("adult"),
        "video": C.clean_flag("video"),
        "release_date": C.clean_date("release_date"),
        "runtime": C.clean_runtime("runtime"),
        "budget": C.clean_money("budget"),
        "revenue": C.clean_money("revenue"),
        "popularity": C.clean_float("popularity"),
        "vote_average": C.clean_vote_average("vote_average"),
        "vote_count": C.clean_vote_count("vote_count"),
    }


def movie_list_rules() -> dict:
    return {c: C.clean_list_shape(c) for c in LIST_COLUMNS}


def movie_rules() -> dict:
    rules = {}
    rules.update(movie_identifier_rules())
    rules.update(movie_text_rules())
    rules.update(movie_number_rules())
    rules.update(movie_list_rules())
    return rules


def with_movie_id(bronze_movies: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Raw catalogue rows numbered 1 to N by the raw id read as a 64-bit integer
    (other text and NULL first), ties broken by the 24 raw columns in order."""
    order = [C.int_text("id", "bigint")] + list(MOVIE_METADATA_COLUMNS)
    return with_sequence_key(bronze_movies, "movie_id", order, num_partitions)


def clean_keyed_movies(keyed: DataFrame) -> DataFrame:
    """Silver movie columns of raw catalogue rows that already carry ``movie_id``."""
    rules = movie_rules()
    cols = [F.col("movie_id")] + [rules[c].alias(c) for c in SILVER_MOVIE_COLUMNS[1:]]
    return keyed.select(*cols)


def typed_movies(bronze_movies: DataFrame) -> DataFrame:
    """Silver movies with a NULL movie_id, where the key is not read: no sort, and pruned columns."""
    return clean_keyed_movies(bronze_movies.withColumn("movie_id", F.lit(None).cast("bigint")))


def silver_movies(bronze_movies: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Typed catalogue: key ``movie_id``, 23 cleaned columns and ``status_groups``."""
    return clean_keyed_movies(with_movie_id(bronze_movies, num_partitions))


def movie_report(bronze_movies: DataFrame, names: list[str], num_partitions: int | None = None) -> DataFrame:
    """``movie_id`` and the named cleaned columns, for the per-group cleansing reports."""
    keyed = with_movie_id(bronze_movies, num_partitions)
    rules = movie_rules()
    return keyed.select("movie_id", *[rules[c].alias(c) for c in names])


def typed_ratings(bronze_ratings: DataFrame) -> DataFrame:
    """Ratings with the epoch text cast to seconds; values are not validated."""
    return bronze_ratings.select("userId", "movieId", "rating",
                                 C.clean_epoch("timestamp").alias("timestamp"))


def silver_ratings(bronze_ratings: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Typed ratings keyed 1 to N by user, movie, cast timestamp and rating."""
    typed = typed_ratings(bronze_ratings)
    keyed = with_sequence_key(typed, "rating_id", ["userId", "movieId", "timestamp", "rating"],
                              num_partitions)
    return keyed.select("rating_id", "userId", "movieId", "rating", "timestamp")


def silver_links(bronze_links: DataFrame) -> DataFrame:
    """The id map copied unchanged; its key is checked before it is stored."""
    return bronze_links.select(F.col("movieId").cast("bigint"), F.col("imdbId").cast("bigint"),
                               F.col("tmdbId").cast("bigint"))


def silver_credits(bronze_credits: DataFrame) -> DataFrame:
    """Cast and crew lists shape-tested, catalogue id validated."""
    return bronze_credits.select(C.clean_list_shape("cast").alias("cast"),
                                 C.clean_list_shape("crew").alias("crew"),
                                 C.clean_id("id").alias("id"))


def silver_keywords(bronze_keywords: DataFrame) -> DataFrame:
    """Catalogue id validated, keyword list shape-tested."""
    kid = F.col("id")
    return bronze_keywords.select(
        F.when(kid.between(1, C.MAX_CATALOGUE_ID), kid).cast("int").alias("id"),
        C.clean_list_shape("keywords").alias("keywords"))
