"""Gold layer: the star schema over silver.

* ``dim_movies`` and ``fact_ratings`` are projections;
* ``dim_user`` and ``fact_movie`` are per-key rating summaries, computed with
  partial aggregation on each side of one shuffle, so a movie holding a tenth
  of all ratings costs no more than any other;
* list extractions unnest catalogue list text into one row per element
  (a ``Generate`` in the scan's stage, no shuffle); dimensions are their
  distinct pairs and bridges their key projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.lists import cut, element_schema, int_field, parse_swapped_list, unnest
from reelhouse.functions.pyliteral import list_literal_as_json, literal_as_json
from reelhouse.functions.times import epoch_to_timestamp, rounded_mean

# Curated genre names kept by the genre extraction (compared ignoring ASCII case
# and trailing spaces).
CURATED_GENRES = (
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama",
    "Family", "Fantasy", "Horror", "Music", "Mystery", "Romance", "Science Fiction",
    "Thriller",
)

DIM_MOVIE_COLUMNS = ["movie_id", "id", "imdb_id", "title", "original_title", "original_language",
                     "adult", "video", "status", "status_groups", "release_year", "homepage",
                     "poster_path", "tagline", "overview"]


def dim_movies(movies: DataFrame) -> DataFrame:
    """Descriptive movie columns plus the release year."""
    with_year = movies.withColumn("release_year", F.year("release_date"))
    return with_year.select(*DIM_MOVIE_COLUMNS)


def fact_ratings(ratings: DataFrame) -> DataFrame:
    """One row per silver rating with epoch seconds turned into a zone-free time."""
    return ratings.select("rating_id", "userId", "movieId", "rating",
                          epoch_to_timestamp("timestamp").alias("rating_date"))


def rating_times(ratings: DataFrame) -> DataFrame:
    """fact_ratings without its key, for summaries that never read rating_id."""
    return ratings.select("userId", "movieId", "rating",
                          epoch_to_timestamp("timestamp").alias("rating_date"))


def rating_summary(facts: DataFrame, key: str, names: tuple[str, str, str, str]) -> DataFrame:
    """Per ``key``: row count, rounded mean rating, first and last rating time."""
    count_name, mean_name, first_name, last_name = names
    return facts.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        rounded_mean("rating").alias(mean_name),
        F.min("rating_date").alias(first_name),
        F.max("rating_date").alias(last_name))


def dim_user(facts: DataFrame) -> DataFrame:
    """Per user: ratings, average_rating, earliest and latest rating time."""
    return rating_summary(facts, "userId", ("ratings", "average_rating", "earliest", "latest"))


def fact_movie(facts: DataFrame) -> DataFrame:
    """Per ratings-side movie: total_rating (a count), average_rating, first and last time."""
    return rating_summary(facts, "movieId",
                          ("total_rating", "average_rating", "earliest_rating", "latest_rating"))


# ---------------------------------------------------------------- list extractions

def company_extracted(movies: DataFrame) -> DataFrame:
    """(movie_id, company_id, company_name) per listed production company."""
    rows = unnest(movies.where(F.col("production_companies").isNotNull()), ["movie_id"],
                  parse_swapped_list("production_companies", ["id", "name"]))
    return rows.select("movie_id", int_field("id").alias("company_id"),
                       cut("name", 200).alias("company_name"))


def is_allowed(text: Column, values) -> Column:
    """Whether ``text``, ignoring case and trailing spaces, is one of ``values``; NULL never is."""
    return F.lower(F.rtrim(text)).isin(*[v.lower() for v in values])


def keep_allowed(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose ``column`` is allowed; the kept text is not normalised."""
    return df.where(is_allowed(F.col(column), values))


def genre_extracted(movies: DataFrame, genres: tuple[str, ...] = CURATED_GENRES) -> DataFrame:
    """(movie_id, genre_id, genre_name) per listed genre among the curated names."""
    rows = unnest(movies.where(F.col("genres").isNotNull()), ["movie_id"],
                  parse_swapped_list("genres", ["id", "name"]))
    named = rows.select("movie_id", int_field("id").alias("genre_id"),
                        cut("name", 200).alias("genre_name"))
    return keep_allowed(named, "genre_name", genres)


def country_extracted(movies: DataFrame) -> DataFrame:
    """(movie_id, iso_3166_1, name) per listed production country; codes cut to 2."""
    rows = unnest(movies.where(F.col("production_countries").isNotNull()), ["movie_id"],
                  parse_swapped_list("production_countries", ["iso_3166_1", "name"]))
    return rows.select("movie_id", cut("iso_3166_1", 2).alias("iso_3166_1"),
                       cut("name", 200).alias("name"))


def language_extracted(movies: DataFrame) -> DataFrame:
    """(movie_id, iso_639_1, name) per listed spoken language; codes cut to 2."""
    rows = unnest(movies.where(F.col("spoken_languages").isNotNull()), ["movie_id"],
                  parse_swapped_list("spoken_languages", ["iso_639_1", "name"]))
    return rows.select("movie_id", cut("iso_639_1", 2).alias("iso_639_1"),
                       cut("name", 200).alias("name"))


def keyword_extracted(keywords: DataFrame) -> DataFrame:
    """(id, keyword_id, keyword_name) per listed keyword; names are not cut."""
    rows = unnest(keywords.where(F.col("keywords").isNotNull()), ["id"],
                  parse_swapped_list("keywords", ["id", "name"]).alias("kw"))
    # inline names the element fields id and name; the catalogue id is selected first.
    return rows.toDF("id", "kw_id", "kw_name").select(
        "id", int_field("kw_id").alias("keyword_id"), F.col("kw_name").alias("keyword_name"))


def distinct_pairs(extracted: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct pairs compared exactly; NULL is a value of its own."""
    return extracted.select(*cols).distinct()


def dim_genre(extracted: DataFrame) -> DataFrame:
    return distinct_pairs(extracted, ["genre_id", "genre_name"])


def fact_genre(extracted: DataFrame) -> DataFrame:
    return extracted.select("movie_id", "genre_id")


def dim_prod_company(extracted: DataFrame) -> DataFrame:
    return distinct_pairs(extracted, ["company_id", "company_name"])


def fact_prod_company(extracted: DataFrame) -> DataFrame:
    return extracted.select("movie_id", "company_id")


def dim_country(extracted: DataFrame) -> DataFrame:
    return distinct_pairs(extracted, ["iso_3166_1", "name"])


def fact_country(extracted: DataFrame) -> DataFrame:
    return extracted.select("movie_id", "iso_3166_1")


def dim_language(extracted: DataFrame) -> DataFrame:
    return distinct_pairs(extracted, ["iso_639_1", "name"])


def fact_language(extracted: DataFrame) -> DataFrame:
    return extracted.select("movie_id", "iso_639_1")


def dim_keyword(extracted: DataFrame) -> DataFrame:
    return distinct_pairs(extracted, ["keyword_id", "keyword_name"])


def fact_keyword(extracted: DataFrame) -> DataFrame:
    return extracted.select("id", "keyword_id")


# ---------------------------------------------------------------- credits

CAST_FIELDS = ["id", "name", "character", "order", "gender"]
CREW_FIELDS = ["id", "name", "department", "job", "gender"]


def _credit_elements(credits: DataFrame, column: str, fields: list[str]) -> DataFrame:
    """One row per element of a credits list, read as a Python literal.

    The outer unnesting keeps the optimizer from adding a filter that would
    parse every list once more; lists without elements are dropped after it.
    """
    elements = F.from_json(list_literal_as_json(column), element_schema(fields))
    rows = credits.where(F.col(column).isNotNull()).select(
        F.col("id").alias("credit_movie_id"), F.posexplode_outer(elements).alias("place", "element"))
    return rows.where(F.col("place").isNotNull()).select("credit_movie_id", "element.*")


def cast_extracted(credits: DataFrame) -> DataFrame:
    """(id, person_id, name, character, cast_order, gender) per credited actor."""
    rows = _credit_elements(credits, "cast", CAST_FIELDS)
    return rows.select(F.col("credit_movie_id").alias("id"),
                       int_field("id", "bigint").alias("person_id"),
                       F.col("name"), F.col("character"),
                       int_field("order", "int").alias("cast_order"),
                       int_field("gender", "int").alias("gender"))


def crew_extracted(credits: DataFrame) -> DataFrame:
    """(id, person_id, name, department, job, gender) per credited crew member."""
    rows = _credit_elements(credits, "crew", CREW_FIELDS)
    return rows.select(F.col("credit_movie_id").alias("id"),
                       int_field("id", "bigint").alias("person_id"),
                       F.col("name"), F.col("department"), F.col("job"),
                       int_field("gender", "int").alias("gender"))


def dim_person(cast: DataFrame, crew: DataFrame) -> DataFrame:
    """Distinct (person_id, name) pairs over cast and crew."""
    return (cast.select("person_id", "name").unionByName(crew.select("person_id", "name"))
            .distinct())


# ---------------------------------------------------------------- collections

COLLECTION_SCHEMA = "struct<`id`: string, `name`: string>"


def collection_extracted(raw_movies: DataFrame, key: str = "movie_id") -> DataFrame:
    """(``key``, collection_id, collection_name) for catalogue rows that belong to a collection.

    Silver drops ``belongs_to_collection``; this reads the raw cell (a Python
    literal dict) of each catalogue row.  Cells that are not such a
    dict emit nothing.
    """
    raw = raw_movies.where(F.col("belongs_to_collection").isNotNull())
    parsed = F.from_json(literal_as_json("belongs_to_collection"), COLLECTION_SCHEMA)
    rows = raw.select(key, parsed.alias("c")).where(F.col("c").isNotNull() & F.col("c.id").isNotNull())
    return rows.select(key, int_field("c.id").alias("collection_id"),
                       cut("c.name", 200).alias("collection_name"))


def dim_collection(extracted: DataFrame) -> DataFrame:
    return distinct_pairs(extracted, ["collection_id", "collection_name"])


def fact_collection(extracted: DataFrame) -> DataFrame:
    return extracted.select("movie_id", "collection_id")
