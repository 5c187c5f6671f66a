"""The stored warehouse: load bronze, load silver, publish gold, refresh all.

Layout under one root folder (see ``sources.sinks``)::

    <root>/bronze/<version>/<table>    seven raw sources, unchanged
    <root>/silver/<version>/<table>    movies, ratings, links, credits, keywords
    <root>/gold/<version>/<object>     sixteen dimensions, facts and extractions
    <root>/<layer>/_published/<number>

Every load writes a complete new version and publishes it with one atomic
marker only after all of its tables are written and checked, so a stop or
failure at any point leaves the previous version of every layer readable
and a rerun produces the same tables.  Gold is stored like the other layers,
so any session can read it, and is published again whenever silver is
reloaded; the publishing session also gets a temporary view per object.
``dim_movies`` and ``fact_ratings`` only rename and convert silver columns, so
they are not stored twice: a gold version names the silver version that it
was made from, and these two are read from there.

A gold version and its silver version make up a *load*.  Loads are numbered
in order of publishing; ``roll_back`` makes an earlier one current again.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import checks
from reelhouse.plans import gold, silver
from reelhouse.sources.csv import read_delimited
from reelhouse.sources.schemas import BRONZE_DDL, SILVER_MOVIE_WIDTHS
from reelhouse.sources.sinks import LayerStore
from reelhouse.sources.tables import copy_table, read_table, table_path

log = logging.getLogger(__name__)

BRONZE_TABLES = ("ratings_small", "ratings", "links_small", "links", "keywords", "credits", "movie_metadata")
SILVER_SOURCES = ("movie_metadata", "ratings", "links", "credits", "keywords")
SILVER_TABLES = ("movies", "ratings", "links", "credits", "keywords")
GOLD_OBJECTS = ("dim_movies", "dim_user", "fact_ratings", "fact_movie", "vw_genre_extracted", "dim_genre",
                "fact_genre", "vw_company_extracted", "dim_prod_company", "fact_prod_company",
                "vw_country_extracted", "dim_country", "fact_country", "vw_language_extracted",
                "dim_language", "fact_language")
# Gold objects that are read from a silver table instead of being stored.
GOLD_DEFINITIONS = {"dim_movies": ("movies", gold.dim_movies), "fact_ratings": ("ratings", gold.fact_ratings)}
SILVER_SOURCE = "silver_source"  # the table of a gold version that names its silver version


@dataclass
class LoadStep:
    layer: str
    name: str
    rows: int
    seconds: float


STEPS_AT_ONCE = 4  # tables of a load that are written at the same time
LOAD_LOG_DDL = "version string, layer string, object_name string, row_count bigint, seconds double"


def _report(spark: SparkSession, steps: list[LoadStep], name_col: str, with_layer: bool = False) -> DataFrame:
    rows = [((s.layer,) if with_layer else ()) + (s.name, int(s.rows)) for s in steps]
    ddl = (("layer string, " if with_layer else "") + f"{name_col} string, row_count bigint")
    return spark.createDataFrame(rows, ddl)


class Warehouse:
    """One warehouse stored under ``root``; ``name`` prefixes its gold view names."""

    def __init__(self, spark: SparkSession, root: str, name: str = "", num_partitions: int | None = None):
        self.spark = spark
        self.root = root
        self.name = name
        self.num_partitions = num_partitions
        self.bronze = LayerStore(spark, root, "bronze")
        self.silver = LayerStore(spark, root, "silver")
        self.gold = LayerStore(spark, root, "gold")
        self.steps: list[LoadStep] = []
        self._sources: dict[str, str] = {}  # silver versions by the gold version made from them

    # ------------------------------------------------------------ load log

    @property
    def log_path(self) -> str:
        return f"{self.root}/_load_log"

    def _log(self, version: str, steps: list[LoadStep]) -> None:
        """Append rows and seconds of each published step to the load log under the root."""
        rows = [(version, s.layer, s.name, int(s.rows), float(s.seconds)) for s in steps]
        self.spark.createDataFrame(rows, LOAD_LOG_DDL).coalesce(1).write.mode("append").parquet(self.log_path)

    def load_log(self) -> DataFrame:
        """Every published load step: version, layer, object_name, row_count, seconds."""
        return self.spark.read.parquet(self.log_path)

    # ------------------------------------------------------------ empty layers

    def create_tables(self, layer: str) -> str:
        """Publish a version of ``layer`` ('bronze' or 'silver') holding empty tables of the
        declared schemas; returns the version."""
        from reelhouse.sources.schemas import SILVER_DDL, schema_of
        ddl = BRONZE_DDL if layer == "bronze" else SILVER_DDL
        store = self.bronze if layer == "bronze" else self.silver
        version = store.begin()
        for table, cols in ddl.items():
            store.write(version, table, self.spark.createDataFrame([], schema_of(cols)))
        store.publish(version)
        return version

    # ------------------------------------------------------------ bronze

    def _write_counted(self, store: LayerStore, version: str, table: str, df: DataFrame, layer: str) -> LoadStep:
        start = time.monotonic()
        path = store.write(version, table, df)
        # The row count comes from the written files' footers, not a second pass over the data.
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        return LoadStep(layer, table, int(rows), time.monotonic() - start)

    def _run_steps(self, steps: list[Callable[[], LoadStep]]) -> list[LoadStep]:
        """Run independent steps of a load, some at a time, so that small tables don't leave the cluster idle."""
        with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
            done = list(pool.map(lambda step: step(), steps))
        for step in done:
            log.info("%s.%s: %d rows in %.1f s", step.layer, step.name, step.rows, step.seconds)
        self.steps += done
        return done

    def load_bronze(self, csv_sources: dict[str, str] | None = None,
                    table_sources: dict[str, str | DataFrame] | None = None) -> DataFrame:
        """Land raw sources unchanged as a new bronze version.

        ``csv_sources`` maps source names to headed comma-separated exports.
        ``table_sources`` maps names to DataFrames, Parquet paths, or tables of the
        catalogue, with or without their database.  Every source is read with its
        declared schema, columns by name.  An unknown name, a source that is missing or
        lacks a column, or a malformed CSV line fails the load before anything is
        published.  Tables that are not named keep their contents.  Returns
        (table_name, row_count).
        """
        csv_sources = dict(csv_sources or {})
        table_sources = dict(table_sources or {})
        if unknown := sorted({*csv_sources, *table_sources} - set(BRONZE_TABLES)):
            raise ValueError(f"unknown sources {unknown}; known are {list(BRONZE_TABLES)}")
        version = self.bronze.begin()
        frames = {name: self._table_source(name, source) for name, source in table_sources.items()}
        frames |= {name: read_delimited(self.spark, path, BRONZE_DDL[name]) for name, path in csv_sources.items()}
        steps = self._run_steps([partial(self._write_counted, self.bronze, version, name, frames[name], "bronze")
                                 for name in BRONZE_TABLES if name in frames])
        self.bronze.publish(version)
        self._log(version, steps)
        return _report(self.spark, steps, "table_name")

    def _table_source(self, name: str, source: str | DataFrame) -> DataFrame:
        """The source of one bronze table in its declared schema."""
        if isinstance(source, str):
            if "/" not in source and not self.spark.catalog.tableExists(source):
                raise LookupError(f"the source of {name}, table {source}, does not exist")
            frame = self.spark.read.parquet(source) if "/" in source else self.spark.table(source)
        else:
            frame = source
        try:
            return copy_table(frame, BRONZE_DDL[name])
        except ValueError as error:
            raise ValueError(f"{name} cannot be read from {source}: {error}") from error

    # ------------------------------------------------------------ silver

    def load_silver(self) -> DataFrame:
        """Rebuild silver as a new version, publishing it only when every check passes.

        Checks: unique non-NULL links.movieId, declared text widths of movies, and
        unique non-NULL movies.movie_id.  The first two need no keys, so they run
        before any row is numbered.  The first failure raises ``CheckFailed``
        naming it, and nothing is published.
        """
        version = self.silver.begin()
        bronze = {t: self.bronze.read(t) for t in SILVER_SOURCES}
        links = silver.silver_links(bronze["links"])
        checks.require_no_rows(checks.key_violations(links, "movieId", "links"), "links key check")
        checks.require_widths(silver.typed_movies(bronze["movie_metadata"]), SILVER_MOVIE_WIDTHS)
        movies = silver.silver_movies(bronze["movie_metadata"], self.num_partitions)
        checks.require_no_rows(checks.key_violations(movies, "movie_id", "movies"), "movies key check")
        return self._store_silver(version, bronze, movies)

    def store_silver(self) -> DataFrame:
        """Rebuild silver from bronze with every row as it is, for uses that need no checked load."""
        version = self.silver.begin()
        bronze = {t: self.bronze.read(t) for t in SILVER_SOURCES}
        return self._store_silver(version, bronze, silver.silver_movies(bronze["movie_metadata"], self.num_partitions))

    def _store_silver(self, version: str, bronze: dict[str, DataFrame], movies: DataFrame) -> DataFrame:
        tables = {
            "movies": movies,
            "ratings": silver.silver_ratings(bronze["ratings"], self.num_partitions),
            "links": silver.silver_links(bronze["links"]),
            "credits": silver.silver_credits(bronze["credits"]),
            "keywords": silver.silver_keywords(bronze["keywords"]),
        }
        steps = self._run_steps([partial(self._write_counted, self.silver, version, t, tables[t], "silver") for t in SILVER_TABLES])
        self.silver.publish(version)
        self._log(version, steps)
        if self.gold.exists():
            self.publish_gold()
        return _report(self.spark, steps, "table_name")

    # ------------------------------------------------------------ gold

    def view_name(self, obj: str) -> str:
        return f"{self.name}_{obj}" if self.name else obj

    def gold_frames(self, silver_version: str | None = None) -> dict[str, DataFrame]:
        """The sixteen gold objects over a silver version, by default the current one."""
        movies = self.silver.read("movies", silver_version)
        facts = gold.fact_ratings(self.silver.read("ratings", silver_version))
        genres = gold.genre_extracted(movies)
        companies = gold.company_extracted(movies)
        countries = gold.country_extracted(movies)
        languages = gold.language_extracted(movies)
        return {
            "dim_movies": gold.dim_movies(movies),
            "dim_user": gold.dim_user(facts),
            "fact_ratings": facts,
            "fact_movie": gold.fact_movie(facts),
            "vw_genre_extracted": genres,
            "dim_genre": gold.dim_genre(genres),
            "fact_genre": gold.fact_genre(genres),
            "vw_company_extracted": companies,
            "dim_prod_company": gold.dim_prod_company(companies),
            "fact_prod_company": gold.fact_prod_company(companies),
            "vw_country_extracted": countries,
            "dim_country": gold.dim_country(countries),
            "fact_country": gold.fact_country(countries),
            "vw_language_extracted": languages,
            "dim_language": gold.dim_language(languages),
            "fact_language": gold.fact_language(languages),
        }

    def publish_gold(self) -> DataFrame:
        """Store the gold objects over the current silver and report (object_name, row_count).

        Nothing becomes visible before all are written.  While they are, the
        four list extractions are cached, so each list column is parsed once;
        they are catalogue-sized, and a lost block is recomputed from silver.
        """
        version = self.gold.begin()
        source = self.silver.current_version()
        frames = self.gold_frames(source)
        extractions = [frames[k] for k in ("vw_genre_extracted", "vw_company_extracted",
                                           "vw_country_extracted", "vw_language_extracted")]
        for frame in extractions:
            frame.persist()
        try:
            steps = self._run_steps([
                partial(self._counted_definition, obj, source) if obj in GOLD_DEFINITIONS
                else partial(self._write_counted, self.gold, version, obj, frames[obj], "gold") for obj in GOLD_OBJECTS])
        finally:
            for frame in extractions:
                frame.unpersist()
        self.gold.write(version, SILVER_SOURCE, self.spark.range(1).select(F.lit(source).alias("silver_version")))
        self.gold.publish(version)
        self._sources[version] = source
        self._create_views()
        self._log(version, steps)
        return _report(self.spark, steps, "object_name")

    def _counted_definition(self, obj: str, source: str) -> LoadStep:
        """The step of an object that is read from silver: its rows are those of the silver table."""
        start = time.monotonic()
        rows = self.silver.read(GOLD_DEFINITIONS[obj][0], source).count()
        return LoadStep("gold", obj, int(rows), time.monotonic() - start)

    def _create_views(self) -> None:
        with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
            frames = list(pool.map(self.read_gold, GOLD_OBJECTS))
        for obj, frame in zip(GOLD_OBJECTS, frames):
            frame.createOrReplaceTempView(self.view_name(obj))

    # ------------------------------------------------------------ loads

    def loads(self) -> list[int]:
        """Numbers of all loads that readers could get so far, the current one last."""
        return list(self.gold.numbered())

    def _load(self, number: int | None) -> tuple[str, str]:
        """Gold and silver version of a load, by default the current one."""
        known = self.gold.numbered()
        if not known or (number is not None and number not in known):
            raise LookupError(f"{self.root} has no load {number}; it has {list(known)}")
        version = known[number or max(known)]
        if version not in self._sources:
            self._sources[version] = self.gold.read(SILVER_SOURCE, version).first()[0]
        return version, self._sources[version]

    def read_gold(self, obj: str, load: int | None = None) -> DataFrame:
        """A gold object of the current or a given load; any session can read it."""
        version, source = self._load(load)
        if obj in GOLD_DEFINITIONS:
            table, definition = GOLD_DEFINITIONS[obj]
            return definition(self.silver.read(table, source))
        return self.gold.read(obj, version)

    def read_silver(self, table: str, load: int | None = None) -> DataFrame:
        """The silver table that the gold objects of a load were made from."""
        return self.silver.read(table, self._load(load)[1])

    def roll_back(self, load: int) -> int:
        """Make the silver and gold of an earlier load current again; returns the number of this new load.

        Readers of loads switch with one marker, so they get all of it or none;
        later gold is made from the silver tables brought back.  An unknown load
        raises ``LookupError`` and changes nothing.
        """
        version, source = self._load(load)
        self.gold.restore(version)
        if self.silver.current_version() != source:
            self.silver.restore(source)
        self._create_views()
        return self.loads()[-1]

    # ------------------------------------------------------------ all layers

    def refresh(self, csv_sources: dict[str, str] | None = None,
                table_sources: dict[str, str | DataFrame] | None = None) -> DataFrame:
        """Bronze, silver and gold in order; the first failure raises.

        Returns (layer, object_name, row_count) for 7 + 5 + 16 objects.
        """
        if missing := sorted(set(SILVER_SOURCES) - {*(csv_sources or {}), *(table_sources or {})}):
            raise ValueError(f"a refresh needs sources for {missing}")
        self.steps = []
        self.load_bronze(csv_sources, table_sources)
        self.load_silver()
        if not any(s.layer == "gold" for s in self.steps):  # a reload has published it already
            self.publish_gold()
        return _report(self.spark, self.steps, "object_name", with_layer=True)


def table_sources_in(location: str, names=BRONZE_TABLES) -> dict[str, str]:
    """Paths of the named raw source tables stored under ``location``."""
    return {n: table_path(location, n) for n in names}


def land_bronze_table(spark: SparkSession, location: str, name: str, root: str) -> DataFrame:
    """Copy one raw source table unchanged into a new bronze version; returns the bronze table."""
    wh = Warehouse(spark, root)
    wh.load_bronze(table_sources={name: read_table(spark, location, name)})
    return wh.bronze.read(name)


def land_bronze_csv(spark: SparkSession, csv_path: str, name: str, root: str) -> DataFrame:
    """Land one headed CSV export unchanged into a new bronze version; returns the bronze table."""
    wh = Warehouse(spark, root)
    wh.load_bronze(csv_sources={name: csv_path})
    return wh.bronze.read(name)

