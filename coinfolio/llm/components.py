"""Connected components of a link table, found by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _hang_on_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the node's least neighbour.

    ``links`` run from the larger to the smaller node.  With ``both_ways`` the
    larger neighbours of each node move, otherwise the smaller ones and the node.
    """
    near = links
    if both_ways:
        near = links.union(links.select(F.col("small").alias("large"), F.col("large").alias("small")))
    near = near.select(F.col("large").alias("node"), F.col("small").alias("other"))
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    moved = near.join(least, "node")
    if both_ways:
        moved = moved.where("other > node").select(F.col("other").alias("large"), F.col("least").alias("small"))
    else:
        moved = moved.select(F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(F.col("other"))
                             .alias("large"), F.col("least").alias("small"))
    return moved.where("large > small").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links``, whose columns are two node ids.

    ``component`` is the least id reachable.  Nodes linked only with
    themselves are left out.  Every round halves the longest paths or better
    and is written to the shared folder; nothing is gathered on the driver.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = stored(links.select(F.greatest(a, b).alias("large"), F.least(a, b).alias("small"))
                   .where("large > small").distinct(), "links")
    while True:
        links = stored(_hang_on_least(_hang_on_least(links, True), False), "links")
        # Done when every node hangs on one other, and that on none.
        rows, nodes = links.agg(F.count("*"), F.count_distinct("large")).first()
        if rows == nodes and links.join(links.select(F.col("small").alias("large")), "large", "left_semi").isEmpty():
            return links.select(F.col("large").alias("node"), F.col("small").alias("component")).union(
                links.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct())
