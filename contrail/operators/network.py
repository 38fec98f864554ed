"""The observed route network: connected components, PageRank and hop distances.

The graph is derived from route_traffic: airports are nodes, observed routes
between two different known airports are edges. Each algorithm iterates
DataFrame joins and aggregates; the per-iteration state (one row per
airport) is checkpointed every few rounds so its lineage stays short and a
lost executor only costs the work since the last checkpoint.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators import components


# Rounds between lineage cuts of the iterated state.
CHECKPOINT_EVERY = 4


def route_edges(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Directed edges src -> dst weighted by distinct flights, both ends known airports."""
    known = airports.select("iata").distinct()
    return (
        routes.where(F.col("origin") != F.col("destination"))
        .join(known.withColumnRenamed("iata", "origin"), "origin", "left_semi")
        .join(known.withColumnRenamed("iata", "destination"), "destination", "left_semi")
        .select(F.col("origin").alias("src"), F.col("destination").alias("dst"), F.col("n_flights").alias("w"))
    )


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    return df.checkpoint() if round_no % CHECKPOINT_EVERY == 0 else df


def connected_components(edges: DataFrame) -> DataFrame:
    """(iata, component_id, component_size) with the smallest iata of each component."""
    found = components.connected_components(edges).withColumnRenamed("node", "iata")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "component").select("iata", F.col("component").alias("component_id"), "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """(iata, score): weighted PageRank; dangling mass is spread evenly over all nodes.

    Rounds go on until the scores change by less than ``tol`` in all. A graph
    without edges has no rows.
    """
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
        .repartition("src")
        .cache()
    )
    nodes = (
        edges.select(F.col("src").alias("iata"))
        .unionByName(edges.select(F.col("dst").alias("iata")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("iata"), F.lit(True).alias("has_out")), "iata", "left")
        .select("iata", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .cache()
    )
    counts = nodes.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("has_out")).alias("dangling")).first()
    n = counts["n"]
    # Score mass on nodes without out-edges, spread evenly next round; one
    # number, returned by the same job that measures convergence.
    if not n:
        return nodes.select("iata", F.lit(0.0).alias("score"))
    dangling = counts["dangling"] / n
    ranks = nodes.select("iata", "has_out", F.lit(1.0 / n).alias("score")).checkpoint()
    held = ranks
    for round_no in count(1):
        received = (
            links.join(ranks.select(F.col("iata").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("iata"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        updated = (
            ranks.select("iata", "has_out", F.col("score").alias("old"))
            .join(received, "iata", "left")
            .select("iata", "has_out", "old", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("score"))
        )
        updated = updated.checkpoint() if round_no % CHECKPOINT_EVERY == 0 else updated.cache()
        summary = updated.agg(
            F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0)).alias("dangling"),
        ).first()
        delta, dangling = summary["delta"], summary["dangling"]
        held.unpersist()
        held = updated
        ranks = updated.drop("old")
        if delta < tol:
            break
    links.unpersist()
    nodes.unpersist()
    return ranks.select("iata", "score")


def hops_from(edges: DataFrame, source: DataFrame) -> DataFrame:
    """(iata, hops): breadth-first search over directed edges from the one-row ``source``.

    Each round expands the frontier by one hop and drops airports already
    reached; it stops when the frontier is empty.
    """
    links = edges.select("src", "dst").distinct().repartition("src").cache()
    reached = source.select("iata", F.lit(0).alias("hops")).checkpoint()
    frontier = reached
    for round_no in count(1):
        step = (
            links.join(frontier.select(F.col("iata").alias("src")), "src")
            .select(F.col("dst").alias("iata"))
            .distinct()
            .join(reached, "iata", "left_anti")
            .select("iata", F.lit(round_no).alias("hops"))
        ).checkpoint()
        if step.limit(1).count() == 0:
            break
        reached = _cut(reached.unionByName(step).cache(), round_no)
        frontier = step
    links.unpersist()
    return reached
