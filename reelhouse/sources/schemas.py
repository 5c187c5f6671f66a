"""Declared schemas of every raw, bronze, silver and gold table.

Schemas are fixed, never inferred: raw exports are read with these types and
every layer writes exactly these columns in this order.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# The 24 raw catalogue columns, all text, in export order.
MOVIE_METADATA_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
]

BRONZE_DDL = {
    "movie_metadata": ", ".join(f"{c} string" for c in MOVIE_METADATA_COLUMNS),
    "credits": "cast string, crew string, id string",
    "keywords": "id bigint, keywords string",
    "links": "movieId bigint, imdbId bigint, tmdbId bigint",
    "links_small": "movieId bigint, imdbId bigint, tmdbId bigint",
    "ratings": "userId bigint, movieId bigint, rating double, timestamp string",
    "ratings_small": "userId bigint, movieId bigint, rating double, timestamp string",
}

# Tables that arrive as comma-separated exports; the rest arrive as tables.
CSV_SOURCES = ("ratings", "ratings_small", "links", "links_small")
TABLE_SOURCES = ("movie_metadata", "credits", "keywords")

RATING_FEED_DDL = ("event_id bigint, userId bigint, movieId bigint, rating double, "
                   "rated_at timestamp_ntz, op string, arrived_at timestamp_ntz")

SILVER_DDL = {
    "movies": (
        "movie_id bigint, id int, imdb_id string, title string, original_title string, "
        "original_language string, adult boolean, video boolean, status string, "
        "status_groups string, release_date date, runtime int, budget bigint, revenue bigint, "
        "popularity double, vote_average double, vote_count int, homepage string, "
        "poster_path string, tagline string, overview string, spoken_languages string, "
        "genres string, production_companies string, production_countries string"),
    "ratings": "rating_id bigint, userId bigint, movieId bigint, rating double, timestamp bigint",
    "links": "movieId bigint, imdbId bigint, tmdbId bigint",
    "credits": "cast string, crew string, id int",
    "keywords": "id int, keywords string",
}

# Declared widths of the bounded silver movie text columns.
SILVER_MOVIE_WIDTHS = {
    "original_language": 10,
    "imdb_id": 50,
    "status": 50,
    "status_groups": 50,
    "homepage": 255,
    "poster_path": 255,
    "title": 400,
    "original_title": 400,
    "tagline": 400,
}


def schema_of(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType`` (needs an active session)."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL column list (no nested types), without a session."""
    return [part.strip().split(" ", 1)[0].strip("`") for part in ddl.split(",")]
