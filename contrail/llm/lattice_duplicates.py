"""Near-duplicate embeddings, found in cells of the E8 lattice.

The search has three steps, and none of them lists the pairs of a group:

1. Each vector is projected at random to eight dimensions, several times over,
   and each projection is rounded to the nearest point of the E8 lattice. The
   points of one table together name a cell. Similar vectors share the cell of
   some table, or lie so close to its edge that the neighbouring cell, which is
   looked up too, has the other one.
2. Vectors within half the wanted angle of a common centre form a ball. All its
   members are similar to each other, so their links are counted without
   comparing them. A large group of copies becomes one ball or a few.
3. Balls that meet in a cell are compared by their centres, then each member of
   one with the centre of the other. Only members for which the centre doesn't
   settle it are compared one by one.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from contrail.llm.storage import stored
from contrail.llm.text_arrays import mix
from contrail.operators.components import connected_components

#: Lattice points that name a cell, tables, neighbouring cells looked up, and the size of a cell.
#: Unit vectors at a cosine of 0.93 meet with a probability of 0.995 or more, unrelated ones in
#: about one of 500 cases. For groups of millions, take three points, 20 tables and 60 neighbours at 2.2.
POINTS, TABLES, NEIGHBOURS, WIDTH = 2, 12, 36, 2.0
#: Angles closer than this to a limit are settled by comparing the vectors themselves.
MARGIN = 1e-6
ROWS = 256


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: steps from a lattice point to its nearest neighbours."""
    pairs = [
        [a * (k == i) + b * (k == j) for k in range(8)]
        for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)
    ]
    halves = [s for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array([*pairs, *halves], dtype=np.float64)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    nearest = np.rint(points)
    odd = np.flatnonzero(nearest.sum(axis=1) % 2)
    gap = points[odd] - nearest[odd]
    worst = np.abs(gap).argmax(axis=1)
    nearest[odd, worst] += np.where(gap[np.arange(len(odd)), worst] >= 0, 1, -1)
    return nearest


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: whole or half numbers, with an even sum."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = np.square(points - whole).sum(axis=1) <= np.square(points - half).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


class Cells:
    """The random projections for vectors of one length, the same in every task."""

    def __init__(self, width: int):
        rng = np.random.default_rng(width)
        self.axes = rng.normal(size=(width, TABLES * POINTS * 8)) / WIDTH
        self.steps = minimal_vectors()
        self.factors = rng.integers(1 << 62, size=(TABLES, POINTS, 8), dtype=np.int64) * 2 + 1
        # what one step adds to a cell's number, which is linear in its lattice points
        self.moves = np.einsum("tpd,sd->tps", self.factors, (2 * self.steps).astype(np.int64))
        self.salts = mix(np.arange(width, width + TABLES, dtype=np.uint64) << np.uint64(20))

    def of(self, vectors: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's cell in every table, and the neighbouring cells that it lies closest to."""
        n = len(vectors)
        places = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.axes).reshape(-1, 8)
        points = nearest_lattice_points(places)
        numbers = np.einsum("ntpd,tpd->nt", (2 * points).astype(np.int64).reshape(n, TABLES, POINTS, 8), self.factors)
        nearness = ((places - points) @ self.steps.T).reshape(n, -1)
        chosen = np.argpartition(-nearness, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        table = chosen // (POINTS * len(self.steps))
        beside = np.take_along_axis(numbers, table, axis=1) + self.moves.reshape(-1)[chosen]
        key = lambda number, salt: mix(number.astype(np.uint64) ^ mix(groups[:, None] + salt)).view(np.int64)
        return key(numbers, self.salts), key(beside, self.salts[table])


_cells = lru_cache(maxsize=4)(Cells)


def _cell_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(vec_id, label number, vector) to (vec_id, own cells, cells to look up)."""
    lists = lambda cells: pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]), pa.array(cells.ravel()))
    for batch in batches:
        lengths = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            same = batch.take(pa.array(np.flatnonzero(lengths == length)))
            for at in range(0, len(same), ROWS):
                part = same.slice(at, ROWS)
                vectors = part.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(part), -1)
                groups = part.column(1).to_numpy().view(np.uint64)
                own, beside = _cells(int(length)).of(vectors, groups)
                yield pa.RecordBatch.from_arrays([part.column(0), lists(own), lists(np.hstack([own, beside]))], ["vec_id", "own", "looked_up"])


@F.pandas_udf(DoubleType())
def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """The cosine of each pair of vectors, in double precision."""
    if not len(a):
        return pd.Series([], dtype="float64")
    starts = np.concatenate(([0], np.cumsum([len(v) for v in a])[:-1]))
    x, y = (np.concatenate(side.to_numpy()).astype(np.float64) for side in (a, b))
    dot, xx, yy = (np.add.reduceat(product, starts) for product in (x * y, x * x, y * y))
    return pd.Series(dot / np.sqrt(xx) / np.sqrt(yy))


def _angle(a: str, b: str) -> Column:
    return F.acos(F.least(F.greatest(cosine(a, b), F.lit(-1.0)), F.lit(1.0)))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda c: c != 0), F.lit(False))


def _balls(vectors: DataFrame, cells: DataFrame, reach: float) -> DataFrame:
    """(vec_id, ball, off): each vector's ball, named by its centre, and its angle to that centre.

    Centres are the smallest ids of their cells. A vector joins the smallest
    one within ``reach``; without any, it is a ball of its own.
    """
    own = cells.select("vec_id", F.explode("own").alias("cell"))
    centres = own.groupBy("cell").agg(F.min("vec_id").alias("ball"), F.count("vec_id").alias("n")).where("n > 1").drop("n")
    near = own.join(centres, "cell").where("ball < vec_id").select("vec_id", "ball").distinct()
    near = near.join(vectors.select("vec_id", "vector"), "vec_id")
    near = near.join(vectors.select(F.col("vec_id").alias("ball"), F.col("vector").alias("centre")), "ball")
    near = near.select("vec_id", "ball", _angle("vector", "centre").alias("off")).where(F.col("off") <= reach - MARGIN)
    joined = near.groupBy("vec_id").agg(F.min(F.struct("ball", "off")).alias("best"))
    found = vectors.select("vec_id").join(joined, "vec_id", "left")
    return found.select("vec_id", F.coalesce("best.ball", "vec_id").alias("ball"), F.coalesce("best.off", F.lit(0.0)).alias("off"))


def _met(cells: DataFrame, balls: DataFrame) -> DataFrame:
    """(ball, other): balls that meet in a cell, in both directions."""
    placed = cells.join(balls.select("vec_id", "ball"), "vec_id")
    held = placed.select("ball", F.explode("own").alias("cell")).distinct()
    sought = placed.select(F.col("ball").alias("other"), F.explode("looked_up").alias("cell")).distinct()
    met = held.join(sought, "cell").where("ball != other")
    return met.select(F.greatest("ball", "other").alias("ball"), F.least("ball", "other").alias("other")).distinct()


def _counted_links(vectors: DataFrame, cells: DataFrame, balls: DataFrame, least: float) -> DataFrame:
    """(vec_id, ball, other, n): how many members of each other ball a vector is linked with."""
    limit = math.acos(least)
    centres = balls.groupBy("ball").agg(F.max("off").alias("radius"), F.count("vec_id").alias("size"))
    centres = centres.join(vectors.select(F.col("vec_id").alias("ball"), F.col("vector").alias("centre")), "ball")
    centres = stored(centres, "balls")
    others = centres.select(*(F.col(c).alias({"ball": "other"}.get(c, f"other_{c}")) for c in centres.columns))

    pairs = _met(cells, balls).join(centres, "ball").join(others, "other")
    pairs = pairs.where(_angle("centre", "other_centre") <= limit + F.col("radius") + F.col("other_radius") + MARGIN)
    pairs = stored(pairs.select("ball", "other"), "near-balls")
    pairs = pairs.unionByName(pairs.select(F.col("other").alias("ball"), F.col("ball").alias("other")))

    members = balls.join(vectors.select("vec_id", "vector"), "vec_id").select("vec_id", "ball", "vector")
    held = members.join(pairs, "ball").join(others, "other").withColumn("apart", _angle("vector", "other_centre"))
    held = held.where(F.col("apart") <= limit + F.col("other_radius") + MARGIN)
    whole = F.col("apart") + F.col("other_radius") <= limit - MARGIN
    held = stored(held.select("vec_id", "ball", "other", F.when(whole, F.col("other_size")).alias("n")), "held-against-balls")

    open_ = held.where("n is null").join(members.select("vec_id", "vector"), "vec_id")
    each = open_.join(members.select(F.col("ball").alias("other"), F.col("vector").alias("other_vector")), "other")
    each = each.where(cosine("vector", "other_vector") >= least)
    return held.where("n is not null").unionByName(each.groupBy("vec_id", "ball", "other").agg(F.count(F.lit(1)).alias("n")))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per ``vec_id``.

    Vectors of one ``label`` are linked if their cosine is ``least`` or more.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest ``vec_id`` that links lead to, and ``kept`` marks that vector.
    Vectors without label, null and zero ones, and those with null or non-finite
    entries are linked with nothing, nor are vectors of different lengths. Rows
    that repeat a ``vec_id`` are one vector, the smallest usable one; rows
    without ``vec_id`` are all kept, with no component.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    usable = _usable(F.col("vector")) & F.col("label").isNotNull()
    first = F.min(F.struct((~usable).alias("unusable"), "label", "vector")).alias("row")
    known = stored(rows.where("vec_id is not null").groupBy("vec_id").agg(first).select("vec_id", "row.*"), "vectors")
    usable_ones = known.where("not unusable")
    cells = usable_ones.select("vec_id", F.xxhash64("label").alias("group"), "vector").mapInArrow(
        _cell_rows, f"vec_id {known.schema['vec_id'].dataType.simpleString()}, own array<long>, looked_up array<long>"
    )
    cells = stored(cells, "lattice-cells")
    balls = stored(_balls(usable_ones, cells, math.acos(least) / 2), "vectors-in-balls")
    across = stored(_counted_links(usable_ones, cells, balls, least), "links-between-balls")

    sizes = balls.groupBy("ball").agg(F.min("vec_id").alias("first"), F.count("vec_id").alias("size"))
    groups = sizes.join(connected_components(across.select(F.col("ball").alias("src"), F.col("other").alias("dst"))), sizes.ball == F.col("node"), "left")
    groups = groups.select("ball", "first", "size", F.coalesce("component", "ball").alias("group"))
    least_ids = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    groups = groups.join(least_ids, "group").select("ball", "size", "component_id")

    outside = across.groupBy("vec_id").agg(F.sum("n").alias("outside"))
    linked = balls.join(groups, "ball").join(outside, "vec_id", "left")
    linked = linked.select("vec_id", (F.col("size") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links"), "component_id")
    found = known.select("vec_id").join(linked, "vec_id", "left")
    found = found.unionByName(rows.where("vec_id is null").select("vec_id"), allowMissingColumns=True)
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
