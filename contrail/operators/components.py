"""Connected components of a graph too large for any one task.

The edge table is rewritten until every node points straight at the smallest
node of its component: in turn, each node hands its larger neighbours, then
its smaller ones, over to the smallest neighbour it knows. The number of
rounds grows with the logarithm of the graph's size, also for long chains, and
no node's neighbours are ever gathered in one row or task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import enable_checkpoints


def _handed_over(links: DataFrame, smaller: bool) -> DataFrame:
    """One half-round over (u, v) links with u > v."""
    if smaller:
        seen = links
    else:
        seen = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = seen.groupBy("u").agg(F.min("v").alias("least"))
    if smaller:
        passed = links.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        passed = passed.unionByName(least.select("u", F.col("least").alias("v")))
    else:
        least = least.select("u", F.least("u", "least").alias("least"))
        passed = seen.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    return passed.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (src, dst).

    ``component`` is the smallest node that can be reached. Edges may repeat,
    run either way or join a node to itself; those with a null end are left out.
    """
    enable_checkpoints(edges.sparkSession)
    known = edges.select("src", "dst").dropna()
    links = known.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint()
    before = None
    while True:
        proper = links.where(F.col("u") != F.col("v"))
        turned = _handed_over(_handed_over(proper, smaller=False), smaller=True).checkpoint()
        state = turned.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if before is None:
            nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
        links = turned
        if state == before:
            break
        before = state
    return nodes.join(links.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
