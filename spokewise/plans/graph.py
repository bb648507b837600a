"""Connected components of a graph held as DataFrames, by minimum-label propagation.

Each vertex starts with its own id as label. Every round, each vertex takes
the smallest label among itself and its neighbours (a join on the edge list
and a min aggregate), then jumps to its new label's own label (pointer
jumping), until no label changes. Labels only ever fall and always name a
vertex of the same component, so the fixed point labels each component with
its smallest id; jumping makes label distances shrink geometrically, so the
number of rounds grows with the logarithm of a component's diameter rather
than with the diameter. Labels are checkpointed to the shared checkpoint
folder every round, so the lineage (and a recomputation after a lost
executor) stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices`` has one column ``id`` (any orderable type, unique); ``edges``
    has ``src`` and ``dst`` (undirected; either direction is enough). Returns
    ``(id, component)``. Needs ``spark.checkpoint.dir`` to be set.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = vertices.select("id", F.col("id").alias("component")).checkpoint()
    while True:
        offered = links.join(labels.withColumnRenamed("id", "dst"), "dst").select(
            F.col("src").alias("id"), F.col("component").alias("offer")
        )
        best = offered.groupBy("id").agg(F.min("offer").alias("offer"))
        stepped = labels.join(best, "id", "left").select(
            "id",
            F.least("component", F.coalesce("offer", "component")).alias("component"),
            F.col("component").alias("_before"),
        )
        parents = stepped.select(F.col("id").alias("component"), F.col("component").alias("_parent"))
        jumped = stepped.join(parents, "component", "left").select(
            "id",
            F.least("component", F.coalesce("_parent", "component")).alias("component"),
            (F.least("component", F.coalesce("_parent", "component")) < F.col("_before")).alias("_changed"),
        )
        updated = jumped.checkpoint()
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels
