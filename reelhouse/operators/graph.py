"""Graph operators on DataFrames.

Co-appearance graphs link every two members of a group (every two actors of a
film).  Materialising those pairs is quadratic in the group size, so the
operators here work on the bipartite member-group graph instead: two members
are connected in the co-appearance graph exactly when they are connected
through groups in the bipartite graph.

Connected components hook labels along edges and then follow labels of labels
("pointer jumping"), so the number of rounds grows with the logarithm of the
longest chain, not with its length.  Labels are checkpointed every round, so
lineage stays short and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Per vertex of ``edges`` (pairs ``a``, ``b`` of one ordered type): the smallest vertex reachable.

    Each round sends, over every edge, the label of one end's label to the
    other end and to that end's label, and keeps the smallest per receiver.
    Edges with a NULL end link nothing.  Returns (vertex, component).
    """
    checkpoint_dir(edges.sparkSession)
    known = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("u"), F.col(b).alias("v"))
    links = known.union(known.select("v", "u")).where("u <> v").distinct().checkpoint(eager=True)
    labels = (known.select(F.col("u").alias("vertex")).union(known.select("v")).distinct()
              .withColumn("label", F.col("vertex")).checkpoint(eager=True))
    while True:
        jumped = (labels.join(labels.select(F.col("vertex").alias("label"), F.col("label").alias("root")), "label")
                  .select("vertex", "label", "root"))
        sent = (links.join(jumped.select(F.col("vertex").alias("v"), "root"), "v")
                .join(labels.select(F.col("vertex").alias("u"), "label"), "u")
                .groupBy("u", "label").agg(F.min("root").alias("root")))
        updates = (jumped.select("vertex", F.least("label", "root").alias("label"))
                   .union(sent.select("u", "root"))
                   .union(sent.select("label", "root")))
        new = updates.groupBy("vertex").agg(F.min("label").alias("label")).checkpoint(eager=True)
        moved = new.join(labels.withColumnRenamed("label", "old"), "vertex").where("label <> old").limit(1).count()
        labels = new
        if not moved:
            return labels.withColumnRenamed("label", "component")


def bipartite_components(edges: DataFrame, member: str, group: str, vertices: DataFrame | None = None) -> DataFrame:
    """Per member: ``component`` = smallest member id connected to it through shared groups.

    ``edges`` holds (member, group) rows; NULL groups link nothing.  Every
    member is linked to the smallest member of each of its groups, which
    connects the group with one edge per member.
    ``vertices`` (one ``member`` column) adds members without any group.
    Returns (member, component).
    """
    known = edges.where(F.col(member).isNotNull() & F.col(group).isNotNull()).select(member, group)
    first = known.groupBy(group).agg(F.min(member).alias("first_member"))
    found = connected_components(known.join(first, group), member, "first_member").withColumnRenamed("vertex", member)
    if vertices is None:
        return found
    alone = vertices.select(member).where(F.col(member).isNotNull()).distinct()
    return (alone.join(found, member, "full")
            .select(member, F.coalesce("component", member).alias("component")))


def component_sizes(components: DataFrame, member: str) -> DataFrame:
    """Adds ``component_size`` = members sharing the component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(member, "component", "component_size")
