"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salience.plans.workspace import checkpointed


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and it.

    With ``larger_only`` these are the neighbours above the node, else those
    below it and the node itself. The rows of a node seen by very many others
    are split by Spark, as both join sides are dealt anew by ``key``.
    """
    pairs = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger_only:
        pairs = pairs.union(links.select("b", "a"))
    least = pairs.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    sides = [side.withColumn("key", F.xxhash64("node")) for side in (pairs, least)]
    joined = sides[0].join(sides[1], ["key", "node"])
    if larger_only:
        new = joined.filter("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        new = joined.select(F.col("near").alias("a"), F.col("least").alias("b")).union(
            least.select("node", "least")
        )
    return new.filter("a > b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node with a link to another one.

    The component is the smallest node that can be reached. Links point from
    the larger node to the smaller and are rewired in turns until every node
    points at its component: first the larger neighbours of a node to its
    smallest neighbour, then the smaller ones. The number of links never grows
    and the number of turns is logarithmic in the longest chain, so no
    component is ever gathered in one task. Each turn is checkpointed. Rows
    with a null node and links of a node to itself are ignored.
    """
    links = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("real"))
        .filter("real").select("a", "b").distinct().transform(checkpointed)
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        for larger_only in (True, False):
            links = _to_smallest(links, larger_only).transform(checkpointed)
