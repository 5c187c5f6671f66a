"""Opt-in preparation of raw catalogue exports before they are landed.

Bronze keeps its input unchanged; these jobs exist for teams that want to
repair exports first.  Each is a per-row expression over the catalogue, so
it runs in the scan's stage with no shuffle:

* ``transcode_catalogue`` rewrites quoted, multi-line CSV exports in another
  encoding (UTF-16 by default) for loaders that need it;
* ``scrub_missing`` turns blank and NaN-like cells into NULL and drops rows
  missing a required column;
* ``repair_scalars`` normalises number and date text that silver would
  otherwise reject;
* ``repair_json_lists`` rewrites Python-style list text as strict JSON so that
  lists with apostrophes, ``None`` or escapes survive the gold quote swap;
* ``prepare_source_files`` does all of this in one run over the exported files,
  and sets rows without an id or title aside.

Functions named ``job_*`` take ``(spark, location)`` and apply their step to the
raw catalogue table stored under ``location``.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.pyliteral import literal_as_json
from reelhouse.plans.layers import Layers
from reelhouse.session import checkpoint_dir
from reelhouse.sources.csv import read_quoted, transcode, write_quoted
from reelhouse.sources.schemas import BRONZE_DDL, MOVIE_METADATA_COLUMNS, column_names

# Cell values (trimmed, any case) that mean "missing".
MISSING_WORDS = ("", "nan", "null", "none")
REQUIRED_COLUMNS = ("id", "title")
WHOLE_NUMBER_COLUMNS = ("runtime", "vote_count", "budget", "revenue")
LIST_COLUMNS = ("genres", "production_companies", "production_countries", "spoken_languages",
                "belongs_to_collection")


def transcode_catalogue(spark: SparkSession, source: str, target: str, encoding: str = "UTF-16") -> DataFrame:
    """Rewrite quoted catalogue exports at ``source`` as ``encoding`` CSV at ``target``."""
    return transcode(spark, source, target, BRONZE_DDL["movie_metadata"], encoding)


def empty_placeholders(df: DataFrame, words=MISSING_WORDS, columns=None) -> DataFrame:
    """Cells of ``columns``, by default all, that only say that a value is missing become NULL."""
    lowered = [w.lower() for w in words]
    return df.withColumns({c: F.when(~F.lower(F.trim(F.col(c))).isin(*lowered), F.col(c)) for c in columns or df.columns})


def scrub_missing(df: DataFrame, words=MISSING_WORDS, required=REQUIRED_COLUMNS) -> DataFrame:
    """Placeholder cells become NULL; rows missing a required column are dropped."""
    return empty_placeholders(df, words).dropna(subset=list(required))


def _whole_number(x):
    t = F.trim(x)
    return F.when(t.rlike(r"^[0-9]+\.0+\z"), F.regexp_extract(t, r"^([0-9]+)\.", 1)).otherwise(x)


def _iso_date(x):
    t = F.trim(x)
    us = F.regexp_extract(t, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", 0) != ""
    iso = F.regexp_extract(t, r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", 0) != ""
    year = F.when(us, F.regexp_extract(t, r"/([0-9]{4})\z", 1)).otherwise(F.regexp_extract(t, r"^([0-9]{4})", 1))
    month = F.when(us, F.regexp_extract(t, r"^([0-9]{1,2})/", 1)).otherwise(
        F.regexp_extract(t, r"^[0-9]{4}-([0-9]{1,2})-", 1))
    day = F.when(us, F.regexp_extract(t, r"^[0-9]{1,2}/([0-9]{1,2})/", 1)).otherwise(
        F.regexp_extract(t, r"-([0-9]{1,2})\z", 1))
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    exists = F.date_format(text.try_cast("date"), "yyyy-MM-dd") == text
    return F.when((us | iso) & F.coalesce(exists, F.lit(False)), text).otherwise(x)


def repair_scalars(df: DataFrame) -> DataFrame:
    """'81.0' becomes '81' in whole-number columns; M/D/YYYY and YYYY-M-D dates become ISO."""
    cols = []
    for c in df.columns:
        x = F.col(c)
        if c in WHOLE_NUMBER_COLUMNS:
            x = _whole_number(x)
        elif c == "release_date":
            x = _iso_date(x)
        cols.append(x.alias(c))
    return df.select(*cols)


def repair_json_lists(df: DataFrame, columns=LIST_COLUMNS) -> DataFrame:
    """Python-literal lists of flat dicts (or a flat dict) rewritten as strict JSON.

    Apostrophes are written ``\\u0027`` so the text survives a later quote
    swap; cells that are not such literals stay unchanged.
    """
    cols = []
    for c in df.columns:
        x = F.col(c)
        cols.append((F.coalesce(literal_as_json(x), x) if c in columns else x).alias(c))
    return df.select(*cols)


# ---------------------------------------------------------------- whole exports

# Per exported table: the columns that every usable row has, and the repairs of its cells.
EXPORTS = {
    "movie_metadata": (REQUIRED_COLUMNS, lambda df: repair_scalars(repair_json_lists(df))),
    "credits": (("id",), lambda df: df),
    "keywords": (("id",), lambda df: repair_json_lists(df, ("keywords",))),
}


def prepare_source_files(spark: SparkSession, sources: dict[str, str], target: str, encoding: str = "UTF-16") -> DataFrame:
    """Clean quoted, multi-line exports into ``<target>/clean/<table>``, which ``read_export`` reads for the bronze load.

    ``sources`` maps ``movie_metadata``, ``credits`` and ``keywords`` to their files.  Lists, numbers and
    dates are repaired and placeholders emptied.  Rows that then lack their id, or a movie its title,
    go to ``<target>/rejected/<table>`` with their original text.  Returns per table and column
    the written and rejected rows, and how many cells of written rows were rewritten or emptied.
    ``target`` must be a new folder.
    """
    checkpoint_dir(spark)
    reports = [_prepare_file(spark, name, path, target, encoding) for name, path in sources.items()]
    return reduce(DataFrame.unionByName, reports)


def read_export(spark: SparkSession, target: str, name: str, encoding: str = "UTF-16") -> DataFrame:
    """A table cleaned by ``prepare_source_files`` in its declared types."""
    return read_quoted(spark, os.path.join(target, "clean", name), BRONZE_DDL[name], encoding)


def _prepare_file(spark: SparkSession, name: str, path: str, target: str, encoding: str) -> DataFrame:
    required, repair = EXPORTS[name]
    columns = column_names(BRONZE_DDL[name])
    # Ids are read as text too, so that one that is no number is set aside instead of failing the run.
    given = read_quoted(spark, path, ", ".join(f"`{c}` string" for c in columns))
    cleaned = empty_placeholders(repair(given.withColumn("original", F.struct(*columns))), columns=columns)
    # Stored once: files with line breaks inside their fields can't be split, and list repairs are costly.
    rows = cleaned.repartition(spark.sparkContext.defaultParallelism).checkpoint()
    usable = reduce(Column.__and__, [F.col(c).isNotNull() for c in required])
    write_quoted(rows.where(usable).select(*columns), os.path.join(target, "clean", name), encoding, "errorifexists")
    write_quoted(rows.where(~usable).select("original.*"), os.path.join(target, "rejected", name), encoding, "errorifexists")
    counts = [F.count_if(usable).alias("written_rows"), F.count_if(~usable).alias("rejected_rows")]
    for c in columns:
        before, after = F.col(f"original.{c}"), F.col(c)
        counts.append(F.struct(F.count_if(usable & (before != after)).alias("rewritten_cells"),
                               F.count_if(usable & before.isNotNull() & after.isNull()).alias("emptied_cells")).alias(c))
    per_column = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cells")) for c in columns]))
    return (rows.agg(*counts).select("written_rows", "rejected_rows", per_column.alias("c"))
            .select(F.lit(name).alias("table_name"), "c.column_name", "written_rows", "rejected_rows",
                    "c.cells.rewritten_cells", "c.cells.emptied_cells"))


# ---------------------------------------------------------------- jobs over a source folder


def _catalogue(spark: SparkSession, location: str) -> DataFrame:
    return Layers(spark, location).raw("movie_metadata").select(*MOVIE_METADATA_COLUMNS)


def job_scrub_missing(spark: SparkSession, location: str) -> DataFrame:
    return scrub_missing(_catalogue(spark, location))


def job_repair_scalars(spark: SparkSession, location: str) -> DataFrame:
    return repair_scalars(_catalogue(spark, location))


def job_repair_json_lists(spark: SparkSession, location: str) -> DataFrame:
    return repair_json_lists(_catalogue(spark, location))
