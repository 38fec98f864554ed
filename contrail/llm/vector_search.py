"""Nearest neighbours by inner product, with partitions learned from a neighbour graph.

On a bounded sample, each vector is joined to its nearest ones, and that graph
is cut into parts of equal size that keep neighbours together. A small
classifier learns to tell a vector's part. Every vector is stored in its most
probable part; a query visits the most probable parts and ranks all vectors in
them exactly. How many parts it visits is measured on the sample, so that the
wanted share of true neighbours is found.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import stored

#: The most vectors that the partitions are learned from, and vectors that one task ranks.
SAMPLE = 8_000
BLOCK = 20_000


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
    """Row numbers of the k nearest vectors of each query, without its own row."""
    found = []
    for at in range(0, len(queries), 512):
        near = queries[at : at + 512] @ vectors.T
        near[np.arange(len(near)), own[at : at + 512]] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, levels: int, rounds: int = 12) -> np.ndarray:
    """Cut the neighbour graph into ``2 ** levels`` parts of nearly equal size.

    Starts from halves along the main direction of spread, then moves vectors
    to the part that most of their neighbours are in while there is room.
    """
    n, parts = len(vectors), 1 << levels
    part = np.zeros(n, np.int64)
    for _ in range(levels):
        halved = part * 2
        for p in np.unique(part):
            rows = np.flatnonzero(part == p)
            centred = vectors[rows] - vectors[rows].mean(0)
            direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halved[rows[np.argsort(centred @ direction, kind="stable")[len(rows) // 2 :]]] += 1
        part = halved
    room = math.ceil(1.05 * n / parts)
    source = np.repeat(np.arange(n), graph.shape[1])
    for _ in range(rounds):
        pull = np.zeros((n, parts))
        np.add.at(pull, (source, part[graph.ravel()]), 1.0)
        np.add.at(pull, (graph.ravel(), part[source]), 1.0)
        wish = pull.argmax(1)
        gain = pull.max(1) - pull[np.arange(n), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if sizes[wish[i]] < room:
                sizes[part[i]] -= 1
                sizes[wish[i]] += 1
                part[i], moved = wish[i], moved + 1
        if not moved:
            break
    return part


@dataclass(frozen=True)
class Router:
    """A linear classifier of vectors into parts, and how many parts a query visits."""

    weights: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """The parts of each vector, most probable first."""
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def _trained(vectors: np.ndarray, part: np.ndarray, parts: int, rounds: int = 300) -> np.ndarray:
    """Softmax regression from vectors to parts."""
    inputs = np.hstack([vectors, np.ones((len(vectors), 1))])
    wanted = np.eye(parts)[part]
    weights, speed = np.zeros((inputs.shape[1], parts)), 0.0
    step = 4.0 / max(np.square(inputs).sum(1).mean(), 1e-12)
    for _ in range(rounds):
        odds = inputs @ weights
        chance = np.exp(odds - odds.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        speed = 0.9 * speed - step * (inputs.T @ (chance - wanted) / len(inputs) + 1e-5 * weights)
        weights = weights + speed
    return weights


def learned_router(vectors: np.ndarray, k: int, recall: float, levels: int = 4) -> Router:
    """Learn the parts from a sample, and how many to visit for the wanted ``recall``."""
    n = len(vectors)
    if n < 500:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    vectors = vectors.astype(np.float64)
    graph = _nearest(vectors, vectors, 10, np.arange(n))
    parts = 1 << levels
    router = Router(_trained(vectors, balanced_parts(vectors, graph, levels), parts), parts)
    asked = np.arange(0, n, max(1, n // 1000))
    ranked = router.ranked(vectors)
    true = _nearest(vectors[asked], vectors, min(k, n - 1), asked)
    place = np.argsort(ranked[asked], axis=1)  # how soon each query visits each part
    visit = np.take_along_axis(place, ranked[:, 0][true], axis=1)
    found = [(visit < m).mean() for m in range(1, parts + 1)]
    return Router(router.weights, 1 + int(np.argmax(np.array(found) >= min(recall, 1.0))))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _ranker(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Rank the vectors of one block for the queries that visit it."""

    def ranked(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if not len(queries) or not len(items):
            return pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        asked, ids = queries["vec_id"].to_numpy(), items["vec_id"].to_numpy()
        q = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        v = np.stack(items["vector"].to_numpy()).astype(np.float64)
        best = []
        for at in range(0, len(q), 256):
            near = q[at : at + 256] @ v.T
            near[asked[at : at + 256, None] == ids[None, :]] = -np.inf
            least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -np.inf)
            slack = 1e-9 * np.maximum(1, np.abs(np.where(np.isfinite(least), least, 0)))
            row, item = np.nonzero((near >= (least - slack)[:, None]) & np.isfinite(near))
            score = np.einsum("ij,ij->i", q[at + row], v[item])  # equal vectors get equal scores
            order = np.lexsort((ids[item], -score, row))
            row, item, score = row[order], item[order], score[order]
            first = np.searchsorted(row, row)
            top = np.arange(len(row)) - first < k
            best.append(pd.DataFrame(dict(zip(columns, (asked[at + row[top]], ids[item[top]], score[top]), strict=True))))
        return pd.concat(best, ignore_index=True)

    return ranked


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` nearest other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries.
    Nearness is the inner product in double precision, ties go to the smaller
    ``vec_id``. Null and zero vectors, those with null or non-finite parts, and
    those of another length than most take no part; nor do rows without
    ``vec_id``. Of equal vectors, only the ``k + 1`` smallest ids can be among
    the nearest, so the others are left out of the index without any loss.
    """
    all_ = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    usable = all_.where(_usable(F.col("vector")) & F.col("vec_id").isNotNull())
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head()
    usable = stored(usable.where(F.size("vector") == (sizes["n"] if sizes else 0)), "vectors")
    same = Window.partitionBy("vector").orderBy("vec_id")
    items = stored(usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"), "distinct-vectors")

    drawn = items.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    width = sizes["n"] if sizes else 1
    router = learned_router(np.stack(drawn.to_numpy()) if len(drawn) else np.zeros((0, width)), k, recall)
    blocks = -(-items.count() // (BLOCK * router.weights.shape[1])) or 1

    @F.pandas_udf("array<int>")
    def parts(batch: pd.Series) -> pd.Series:
        return pd.Series(list(router.ranked(np.stack(batch.to_numpy()).astype(np.float64)).astype(np.int32)))

    placed = items.withColumn("part", parts("vector")[0]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    asked = usable.where(is_query).withColumn("part", F.explode(F.slice(parts("vector"), 1, router.visits)))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = asked.groupBy("part", "block").cogroup(placed.groupBy("part", "block"))
    found = found.applyInPandas(_ranker(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
