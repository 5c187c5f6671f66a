"""Reports over credited people: actor collaboration components.

Functions named ``job_*`` take ``(spark, location)``, build silver from the raw
source tables stored under ``location`` and return the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.graph import bipartite_components, component_sizes
from reelhouse.plans.layers import Layers


def cast_collaboration_components(cast: DataFrame) -> DataFrame:
    """Actors grouped into connected components of the co-appearance graph.

    Two actors are linked when both appear in the cast of the same non-NULL
    catalogue id; an actor without co-stars is a component of one.
    Columns: person_id, component_id (smallest person_id), component_size.
    """
    people = cast.select("person_id").where(F.col("person_id").isNotNull())
    comps = bipartite_components(cast.select("person_id", "id"), "person_id", "id", vertices=people)
    return component_sizes(comps, "person_id").select(
        "person_id", F.col("component").alias("component_id"), "component_size")


def job_cast_collaboration_components(spark: SparkSession, location: str) -> DataFrame:
    return cast_collaboration_components(Layers(spark, location).cast)
