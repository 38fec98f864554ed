"""Whitening of embeddings, from exact integer sums over bit planes.

Vector entries are rounded down to 64ths. In each task, every bit of every
dimension becomes a plane: one bit per row, 64 rows to a word. The sum of the
products of two dimensions is then a weighted count of the bits that their
planes have in common, so it is exact in any order of rows and tasks. The
covariance is centred in whole numbers too; only its eigenvectors are not exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored

#: Entries are whole numbers of this part of one, counted from ``OFFSET``.
STEPS = 64
OFFSET = 1_000_000
#: Entries of this size or more do not fit the whole numbers; their vectors are left out.
TOO_LARGE = 2.0**40
#: How many rows are packed into planes at once.
BLOCK = 1 << 14


def whole_steps(vector: Column) -> Column:
    """Each entry as a whole number of 64ths, rounded down; null if one of them is no finite number."""
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False)))
    return F.when(fits & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _table(column: pa.Array) -> np.ndarray:
    """A list column with lists of equal length as a two-dimensional array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def scatter(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums, and sums of products of every two columns, as Python integers."""
    n, width = table.shape
    least = table.min(axis=0)
    lifted = (table - least).astype(np.uint64)
    depth = [int(most).bit_length() for most in lifted.max(axis=0)]
    of = np.repeat(np.arange(width), depth)
    bit = np.concatenate([np.arange(d) for d in depth]).astype(np.uint64)
    flags = np.zeros((len(of), -(-n // 64) * 64), np.uint8)
    flags[:, :n] = ((lifted[:, of] >> bit) & np.uint64(1)).T
    planes = np.packbits(flags, axis=1).view(np.uint64)
    common = np.zeros((len(of), len(of)), np.int64)
    for i, plane in enumerate(planes):
        common[i, i:] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    common += np.triu(common, 1).T
    exact = np.int64 if 2 * max(depth) + n.bit_length() < 62 else object
    weight = np.zeros((width, len(of)), exact)
    weight[of, np.arange(len(of))] = [1 << int(b) for b in bit]
    sums, least = (weight @ common.diagonal().astype(exact)).astype(object), least.astype(object)
    products = (weight @ common.astype(exact) @ weight.T).astype(object)
    products += np.outer(least, sums) + np.outer(sums, least) + n * np.outer(least, least)
    return sums + n * least, products


def _scatter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's part of each sum: of products (a, b), of a column (a, -1), and of rows (-1, -1)."""
    n, sums, products = 0, 0, 0
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            table = _table(batch.column(0).slice(at, BLOCK))
            more, more_products = scatter(table)
            n, sums, products = n + len(table), sums + more, products + more_products
    if n:
        a, b = np.triu_indices(len(sums))
        totals = [Decimal(n), *map(Decimal, sums), *map(Decimal, products[a, b])]
        first = np.concatenate(([-1], np.arange(len(sums)), a)).astype(np.int32)
        second = np.concatenate(([-1], np.full(len(sums), -1), b)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), pa.array(totals, pa.decimal128(38, 0))], ["a", "b", "total"])


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the distinct vectors.

    ``n`` is their number, ``sums`` their sum per dimension (in whole steps),
    ``axes`` one column per component, scaled to unit variance, and
    ``explained`` each component's share of the variance. ``identity_error`` is
    the largest entry of the whitened vectors' covariance minus the identity.
    """

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    explained: tuple[float, ...]
    identity_error: float = 0.0

    def centred(self, table: np.ndarray) -> np.ndarray:
        """``n`` times each row's distance from the mean, exact."""
        safe = self.n * (int(np.abs(table).max(initial=0)) + 1) < 1 << 61
        return table.astype(np.int64 if safe else object) * self.n - np.array(self.sums, dtype=np.int64 if safe else object)

    def applied(self, centred: np.ndarray) -> np.ndarray:
        """The components of rows given by ``centred``."""
        return (centred.astype(np.float64) / self.n) @ self.axes


def _moment_rows(fit: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One task's sums of the whitened vectors (a, -1) and of their products (a, b)."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(fit.explained), len(fit.explained) + 1))
        for batch in batches:
            if len(batch):
                rows = fit.applied(fit.centred(_table(batch.column(0))))
                total += rows.T @ np.hstack([rows, np.ones((len(rows), 1))])
        a, b = np.indices(total.shape).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total.ravel())], ["a", "b", "total"])

    return moments


def fitted(vectors: DataFrame, components: int = 16) -> Whitening:
    """Learn the whitening from the distinct vectors of column ``embedding``.

    Vectors that are null, empty, or hold null, non-finite or far too large
    entries are left out, and so are those of another length than most. Equal
    vectors count once. Components without any variance are left out, so fewer
    than ``components`` may remain, or none in an empty table. The driver gets
    one number for every two dimensions, summed over all tasks.
    """
    steps = vectors.select(whole_steps(F.col("embedding")).alias("x")).where("x is not null")
    distinct = stored(steps.distinct(), "distinct-steps")
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").head()
    if lengths is None:
        return Whitening(0, (), np.zeros((0, 0)), ())
    width = lengths["width"]
    distinct = distinct.where(F.size("x") == width)
    found = distinct.mapInArrow(_scatter_rows, "a int, b int, total decimal(38,0)").groupBy("a", "b").agg(F.sum("total").alias("total"))
    totals = {(r["a"], r["b"]): int(r["total"]) for r in found.collect()}
    n, sums = totals[-1, -1], tuple(totals[a, -1] for a in range(width))
    centred = np.zeros((width, width), object)
    for a in range(width):
        for b in range(a, width):
            centred[a, b] = centred[b, a] = n * totals[a, b] - sums[a] * sums[b]
    values, vectors_ = np.linalg.eigh(centred.astype(np.float64) / n / n)
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > 1e-12 * max(values.max(), 1e-300)][:components]
    axes = vectors_[:, order]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(order))])
    trace = float(sum(centred.diagonal())) / n / n
    fit = Whitening(n, sums, axes / np.sqrt(values[order]), tuple(float(v) / trace for v in values[order]))
    if not order:
        return fit
    moments = np.zeros((len(order), len(order) + 1))
    parts = distinct.mapInArrow(_moment_rows(fit), "a int, b int, total double").groupBy("a", "b").agg(F.sum("total").alias("total"))
    for r in parts.collect():
        moments[r["a"], r["b"]] = r["total"] / n
    error = moments[:, :-1] - np.outer(moments[:, -1], moments[:, -1]) - np.eye(len(order))
    return Whitening(n, sums, fit.axes, fit.explained, float(np.abs(error).max()))


def _exact(totals: np.ndarray) -> pa.Array:
    if totals.dtype == object:
        return pa.array([Decimal(t) for t in totals], pa.decimal128(38, 0))
    return pa.array(totals).cast(pa.decimal128(38, 0))


def whitened(vectors: DataFrame, fit: Whitening, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The ``keep`` columns, ``deviation`` and ``whitened`` of every vector that ``fitted`` would use.

    ``deviation`` is the sum over dimensions of the squares of ``n`` times the
    distance from the mean, exact. ``whitened`` holds the components, that with
    the most variance first. Repeated rows are all kept; other columns play no part.
    """

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            centred = fit.centred(_table(batch.column(batch.num_columns - 1)))
            largest = int(np.abs(centred).max(initial=0))
            wide = centred if largest**2 * centred.shape[1] < 1 << 63 else centred.astype(object)
            rows = fit.applied(centred)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], _exact((wide * wide).sum(axis=1)), lists], [*keep, "deviation", "whitened"]
            )

    rows = vectors.select(*keep, whole_steps(F.col("embedding")).alias("_steps")).where(F.size("_steps") == len(fit.sums))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(applied, ", ".join([*kept, "deviation decimal(38,0)", "whitened array<double>"]))
