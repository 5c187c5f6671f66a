"""Silver and gold frames built from one folder of raw source tables.

``Layers`` memoises each frame for the life of the object, so a report that
needs silver movies twice (say, a bridge and the movie attributes) numbers
the catalogue once.  Keyed silver frames are checkpointed by the key
operator, so they are computed once even when read by several jobs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans import gold, silver
from reelhouse.sources.tables import SourceTables


class Layers:
    def __init__(self, spark: SparkSession, location: str, num_partitions: int | None = None):
        self.spark = spark
        self.sources = SourceTables(spark, location)
        self.num_partitions = num_partitions

    # bronze: the raw sources in their declared schemas
    def raw(self, name: str) -> DataFrame:
        return self.sources.raw(name)

    # silver
    @cached_property
    def keyed_catalogue(self) -> DataFrame:
        """Raw catalogue rows with their movie_id (numbered once per object)."""
        return silver.with_movie_id(self.raw("movie_metadata"), self.num_partitions)

    @cached_property
    def movies(self) -> DataFrame:
        return silver.clean_keyed_movies(self.keyed_catalogue)

    @property
    def typed_movies(self) -> DataFrame:
        """Silver movies with a NULL movie_id, for reports that never read the key: no sort, and pruned columns."""
        return silver.typed_movies(self.raw("movie_metadata"))

    @cached_property
    def ratings(self) -> DataFrame:
        return silver.silver_ratings(self.raw("ratings"), self.num_partitions)

    @property
    def typed_ratings(self) -> DataFrame:
        """Typed ratings without the key, for reports that never read rating_id."""
        return silver.typed_ratings(self.raw("ratings"))

    @property
    def links(self) -> DataFrame:
        return silver.silver_links(self.raw("links"))

    @property
    def credits(self) -> DataFrame:
        return silver.silver_credits(self.raw("credits"))

    @property
    def keywords(self) -> DataFrame:
        return silver.silver_keywords(self.raw("keywords"))

    # gold
    @property
    def fact_ratings(self) -> DataFrame:
        return gold.fact_ratings(self.ratings)

    @property
    def rating_times(self) -> DataFrame:
        """fact_ratings without rating_id: the rating summaries never need the key."""
        return gold.rating_times(self.typed_ratings)

    @cached_property
    def genres(self) -> DataFrame:
        return gold.genre_extracted(self.movies)

    @cached_property
    def companies(self) -> DataFrame:
        return gold.company_extracted(self.movies)

    @cached_property
    def countries(self) -> DataFrame:
        return gold.country_extracted(self.movies)

    @cached_property
    def languages(self) -> DataFrame:
        return gold.language_extracted(self.movies)

    @cached_property
    def keyword_rows(self) -> DataFrame:
        return gold.keyword_extracted(self.keywords)

    @cached_property
    def collections(self) -> DataFrame:
        return gold.collection_extracted(self.keyed_catalogue)

    @property
    def collection_members(self) -> DataFrame:
        """Collections by the catalogue id of their films, for reports that never read movie_id."""
        cleaned = self.raw("movie_metadata").withColumn("id", silver.movie_identifier_rules()["id"])
        return gold.collection_extracted(cleaned, "id")

    @cached_property
    def cast(self) -> DataFrame:
        return gold.cast_extracted(self.credits)

    @cached_property
    def crew(self) -> DataFrame:
        return gold.crew_extracted(self.credits)
