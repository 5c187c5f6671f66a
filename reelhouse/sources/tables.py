"""Reading source tables by name and copying them into declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.schemas import BRONZE_DDL, RATING_FEED_DDL, schema_of


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``: ``name.parquet`` if present, else ``name``."""
    candidate = os.path.join(location, f"{name}.parquet")
    if "://" in location or os.path.exists(candidate):
        return candidate
    return os.path.join(location, name)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``location``."""
    return spark.read.parquet(table_path(location, name))


def copy_table(source: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns by name, converted to the declared types.

    Columns already of the right type pass through untouched; others are cast,
    so a source with wider or textual types still lands in the declared shape.
    A source that lacks a column raises ``ValueError`` naming it.
    """
    schema = schema_of(ddl)
    present = dict(source.dtypes)
    known = {c.lower() for c in source.columns}
    if missing := [f.name for f in schema.fields if f.name.lower() not in known]:
        raise ValueError(f"the source lacks the columns {missing}; it has {source.columns}")
    cols = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`")
        if present.get(field.name) != field.dataType.simpleString():
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return source.select(*cols)


class SourceTables:
    """The raw catalogue and rating sources stored as tables under one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def raw(self, name: str) -> DataFrame:
        """A raw source in its declared bronze schema."""
        return copy_table(read_table(self.spark, self.location, name), BRONZE_DDL[name])

    def rating_feed(self) -> DataFrame:
        return copy_table(read_table(self.spark, self.location, "rating_feed"), RATING_FEED_DDL)
