"""Comma-separated exports: strict reads with declared types, and re-encoding.

``read_delimited`` reads a header line plus data lines with the declared
column types, never inferred, no quoting, and an empty field as NULL.  It
fails on the first line whose field count or values do not fit, instead of
skipping the line or turning its cells into NULLs.

``transcode`` reads quoted exports whose fields may hold commas, doubled
quotes and line breaks, and writes them in another encoding (UTF-16 by
default).  NULL is an empty unquoted field and empty text a quoted one, so
the two stay distinct.  Multi-line records make a file
unsplittable, so each source file is read by one task; many files still
read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.schemas import schema_of


def read_delimited(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a headed, unquoted comma-separated export into the declared types; a malformed line fails the read."""
    return (spark.read.schema(schema_of(ddl))
            .option("header", True)
            .option("sep", ",")
            .option("quote", "")
            .option("escape", "")
            .option("nullValue", "")
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8")
            .option("enforceSchema", True)
            .csv(path))


# The CSV reader hands an unquoted empty field over as its null marker and a
# quoted empty field as its empty marker; a null marker that never occurs in
# data keeps the two apart, so NULL and empty text survive a round trip.
_UNQUOTED_EMPTY = "\u0000"


def read_quoted(spark: SparkSession, path: str, ddl: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a headed export whose fields are double-quoted, quotes doubled, line breaks kept."""
    return (spark.read.schema(schema_of(ddl))
            .option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", _UNQUOTED_EMPTY)
            .option("emptyValue", "")
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("encoding", encoding)
            .csv(path))


def write_quoted(df: DataFrame, path: str, encoding: str = "UTF-16", mode: str = "overwrite") -> None:
    """Write a headed export in ``encoding``: NULL as an empty unquoted field, empty
    text as ``""``, and fields holding commas, quotes or line breaks quoted."""
    (df.write.mode(mode)
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("encoding", encoding)
     .csv(path))


def transcode(spark: SparkSession, source: str, target: str, ddl: str,
              encoding: str = "UTF-16", source_encoding: str = "UTF-8") -> DataFrame:
    """Rewrite quoted, multi-line CSV exports in ``encoding``; returns the files read back."""
    write_quoted(read_quoted(spark, source, ddl, source_encoding), target, encoding)
    return read_quoted(spark, target, ddl, encoding)
