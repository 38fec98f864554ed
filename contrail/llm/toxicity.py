"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only confirmed toxic documents carry a label; everything else is unlabelled
text that holds toxic documents too. Treating it as clean would teach the
classifier to excuse those. Non-negative positive-unlabelled learning instead
subtracts the toxic documents' expected share from the unlabelled risk, and
keeps the difference from falling below zero, where it would only measure
overfitting.

The classifier is linear over hashed words and hashed word beginnings, so that
it also knows a word in a form it has not met. Its size is fixed. It is fitted
on a sample of bounded size; all documents are scored, by whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text_arrays import NOT_ALNUM, Texts, text_slices

BUCKET_BITS = 20
#: Words longer than this also count by their first so many bytes.
BEGINNINGS = (4, 5)
#: The most confirmed examples and unlabelled documents that a classifier is fitted on.
MAX_CONFIRMED = 4_000
MAX_UNLABELLED = 16_000


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature numbers of each text in turn, and where each text's begin."""
    starts, ends = texts.spans(NOT_ALNUM)
    at = texts.per_text(starts)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(at)) << np.uint64(BUCKET_BITS)
    shift = np.uint64(64 - BUCKET_BITS)
    parts = [text | (texts.hashes(starts, ends, lower=True) >> shift)]
    for size in BEGINNINGS:
        long = ends - starts > size
        parts.append(text[long] | (~texts.hashes(starts[long], starts[long] + size, lower=True) >> shift))
    found = np.unique(np.concatenate(parts))
    bounds = np.searchsorted(found, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BUCKET_BITS))
    return (found & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int32), bounds


def feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text in the last column by its feature numbers, packed as bytes."""
    for batch in batches:
        packed = []
        for part in text_slices(batch.column(batch.num_columns - 1)):
            found, bounds = features(part)
            packed += [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packed, pa.binary())], [*batch.schema.names[:-1], "features"])


@dataclass(frozen=True)
class Classifier:
    """Weights of the features that tell, and the log-odds of a text without any."""

    columns: np.ndarray
    weights: np.ndarray
    base: float

    def scores(self, texts: Texts) -> np.ndarray:
        """The probability that each text is toxic."""
        table = np.zeros(1 << BUCKET_BITS)
        table[self.columns] = self.weights
        found, bounds = features(texts)
        sums = np.concatenate(([0.0], np.cumsum(table[found])))
        return 1 / (1 + np.exp(-np.clip(self.base + np.diff(sums[bounds]), -50, 50)))


def _table(rows: list[np.ndarray], columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of every entry among the chosen feature numbers."""
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[columns] = np.arange(len(columns), dtype=np.int32)
    at = [place[r] for r in rows]
    at = [p[p >= 0] for p in at]
    row = np.repeat(np.arange(len(rows)), [len(p) for p in at])
    return row, np.concatenate([*at, np.zeros(0, np.int32)])


def fit(confirmed: list[np.ndarray], unlabelled: list[np.ndarray], share: float, rounds: int = 400) -> Classifier:
    """Minimise the non-negative positive-unlabelled risk with sigmoid loss.

    The loss is bounded, so that examples already far on the right side don't
    drive the corrected risk below zero. ``share`` is the part of all documents that is toxic. Features that are no
    more frequent in confirmed examples than elsewhere are left out.
    """
    size = 1 << BUCKET_BITS
    if not confirmed or not unlabelled:
        return Classifier(np.zeros(0, np.int32), np.zeros(0), float(np.log(max(share, 1e-6) / (1 - min(share, 0.5)))))
    seen = np.bincount(np.concatenate(confirmed), minlength=size)
    rate = (np.bincount(np.concatenate(unlabelled), minlength=size) + 0.5) / (len(unlabelled) + 1)
    sure = (seen / len(confirmed) - rate) / np.sqrt(rate / len(confirmed))
    enough = max(2, 0.005 * len(confirmed))
    columns = np.flatnonzero((seen >= enough) & (seen > 2 * rate * len(confirmed)) & (sure > 5)).astype(np.int32)

    n, m = len(confirmed), len(unlabelled)
    own, other = _table(confirmed, columns), _table(unlabelled, columns)
    weights, base = np.zeros(len(columns)), float(np.log(share / (1 - share)))
    speed, moment = np.zeros(len(columns) + 1), np.zeros(len(columns) + 1)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, rounds + 1):
        p = base + np.bincount(own[0], weights[own[1]], minlength=n)
        u = base + np.bincount(other[0], weights[other[1]], minlength=m)
        toxic_p, toxic_u = sigmoid(p), sigmoid(u)
        clean_risk = toxic_u.mean() - share * toxic_p.mean()
        on_toxic = np.concatenate((-share / n * toxic_p * (1 - toxic_p), np.zeros(m)))
        on_clean = np.concatenate((-share / n * toxic_p * (1 - toxic_p), toxic_u * (1 - toxic_u) / m))
        slope = on_toxic + on_clean if clean_risk >= 0 else -on_clean
        grad = np.bincount(own[1], slope[:n][own[0]], minlength=len(columns))
        grad = np.append(grad + np.bincount(other[1], slope[n:][other[0]], minlength=len(columns)) + 1e-4 * weights, slope.sum())
        speed = 0.9 * speed + 0.1 * grad
        moment = 0.99 * moment + 0.01 * grad**2
        change = 0.1 * speed / (1 - 0.9**step) / (np.sqrt(moment / (1 - 0.99**step)) + 1e-8)
        weights, base = weights - change[:-1], base - change[-1]
    return Classifier(columns, weights, float(base))


def fitted(docs: DataFrame, labels: DataFrame, learn_from: Column) -> Classifier:
    """A classifier from the labelled and unlabelled documents that ``learn_from`` allows.

    ``learn_from`` is a condition on ``doc_id``. Of the allowed documents, at
    most ``MAX_CONFIRMED`` confirmed and ``MAX_UNLABELLED`` others are used,
    chosen by a hash of the id. Labels only supply the confirmed examples and
    the share of toxic documents among the labelled ones.
    """
    allowed = docs.where(learn_from & F.col("doc_id").isNotNull()).select("doc_id", F.col("text").cast("string").alias("text"))
    marks = labels.where(learn_from & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    known, toxic = marks.agg(F.count("toxic"), F.count_if(F.col("toxic") == 1)).first()
    share = min(max((toxic + 1) / (known + 2), 1e-4), 0.5)
    drawn = lambda ids, n: ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = drawn(marks.where("toxic = 1").select("doc_id").distinct(), MAX_CONFIRMED).withColumn("confirmed", F.lit(True))
    chosen = chosen.unionByName(drawn(allowed.select("doc_id"), MAX_UNLABELLED).withColumn("confirmed", F.lit(False)))
    sample = allowed.join(F.broadcast(chosen), "doc_id").select("confirmed", "text")
    sample = sample.mapInArrow(feature_batches, "confirmed boolean, features binary")
    sides: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for row in sample.toLocalIterator():
        sides[row["confirmed"]].append(np.frombuffer(row["features"], np.int32))
    return fit(sides[True], sides[False], share)


def score_batches(classifier: Classifier) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the text in the last column by its score."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classifier.scores(part) for part in text_slices(batch.column(batch.num_columns - 1))]
            score = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], [*batch.schema.names[:-1], "score"])

    return scored


def toxicity(docs: DataFrame, classifier: Classifier, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``score``, the probability that the whole ``text`` is toxic.

    One row per input row, with equal scores for equal texts. Null and empty
    texts get the score of a text without any telling word.
    """
    rows = docs.select(*keep, F.col("text").cast("string").alias("text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(score_batches(classifier), f"{kept}, score double")
