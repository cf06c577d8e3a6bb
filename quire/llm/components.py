"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.sources.landing import land


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``).

    A component is named by its smallest node.  In each pass every node takes the
    smallest name among its neighbours and then that name's own name, so names
    travel along ever longer paths.
    """
    edges = land(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    names = land(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "names")
    while True:
        near = (edges.join(names.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        taken = (names.join(near, "node")
                 .select("node", F.col("component").alias("before"), F.least("component", "near").alias("via")))
        onward = names.select(F.col("node").alias("via"), F.col("component").alias("onward"))
        fresh = land(taken.join(onward, "via").select("node", "before", F.least("via", "onward").alias("component")), "names")
        names = fresh.select("node", "component")
        if fresh.where("before != component").isEmpty():
            return names
