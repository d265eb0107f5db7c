"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for all nodes of ``links``.

    ``links`` has two number columns, ``a`` and ``b``; nulls and links to oneself are ignored.
    Each round gives every node its smallest neighbour as parent, passes its other neighbours on
    to that parent, and replaces parents by grandparents.  Paths halve, so the rounds grow with
    the logarithm of the longest path.  Results of a round are written to the checkpoint folder,
    from which joins with a frequent parent can be split over tasks.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def ordered(a, b) -> list:
        return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    links = (links.where("a != b").select(*ordered(F.col("a").cast("bigint"),
                                                   F.col("b").cast("bigint"))).distinct().checkpoint())
    while True:
        parents = links.groupBy("a").agg(F.min("b").alias("parent")).checkpoint()
        others = (
            links.join(parents, "a").where("b != parent").select(*ordered(F.col("b"), F.col("parent")))
        )
        above = parents.select(F.col("a").alias("parent"), F.col("parent").alias("top"))
        raised = parents.join(above, "parent", "left")
        more = others.limit(1).count() or raised.where("top IS NOT NULL").limit(1).count()
        if not more:
            roots = parents.select(F.col("parent").alias("node")).distinct()
            return parents.select(F.col("a").alias("node"), F.col("parent").alias("component")) \
                .unionByName(roots.withColumn("component", F.col("node")))
        raised = raised.select("a", F.coalesce("top", "parent").alias("b"))
        links = raised.unionByName(others).distinct().checkpoint()
