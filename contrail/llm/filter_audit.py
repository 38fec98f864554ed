"""How much each text filter removes, in every order that the filters can run in.

Which filters a document fails settles in which orders, and at which step, it is
removed. With the orders in alphabetical order, a document that fails a given set
of filters is removed at a given step in whole runs of neighbouring orders: all
those that begin alike. So each set's number of documents is added where a run
begins and taken off where it ends, and one running sum gives all orders at once.
"""

from __future__ import annotations

import itertools
import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text, each by the condition under which it fails.

    A: under 50 words. B: fewer than 65 % of the words are different. C: over 5 %
    of the characters are capitals A-Z. D: a character of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


@lru_cache
def removal_runs(filters: int) -> tuple[tuple[tuple[int, int, int], ...], ...]:
    """For each set of failed filters (a bit mask): its removals as (step, first order, order after the last)."""

    def runs(failed: int, left: tuple[int, ...], first: int) -> list[tuple[int, int, int]]:
        size, found = math.factorial(len(left) - 1) if left else 0, []
        for i, chosen in enumerate(left):
            at = first + i * size
            if failed >> chosen & 1:
                found.append((filters - len(left), at, at + size))
            else:
                found += runs(failed, left[:i] + left[i + 1 :], at)
        return found

    return tuple(tuple(runs(failed, tuple(range(filters)), 0)) for failed in range(1 << filters))


def audited(counts: pd.DataFrame, names: str) -> pd.DataFrame:
    """All orders and steps of one part, from its (failed, n, good, toxic) rows."""
    orders = np.array(list(itertools.permutations(range(len(names)))))
    by_set = np.zeros((1 << len(names), 3), np.int64)
    by_set[counts["failed"].to_numpy()] = counts[["n", "good", "toxic"]].to_numpy()
    ends = np.zeros((len(names), len(orders) + 1, 3), np.int64)
    for failed, runs in enumerate(removal_runs(len(names))):
        for step, first, after in runs:
            ends[step, first] += by_set[failed]
            ends[step, after] -= by_set[failed]
    removed = ends.cumsum(axis=1)[:, :-1].transpose(1, 0, 2)  # order, step, count

    sets, filters = np.arange(1 << len(names)), range(len(names))
    fails = np.array([by_set[(sets >> f & 1).astype(bool), 0].sum() for f in filters])
    credit = np.array([removed[orders == f, 0].sum() for f in filters])
    alone = by_set[1 << np.arange(len(names)), 0]
    gone = removed[:, :, 0]
    return pd.DataFrame({
        "part": counts["part"].iloc[0],
        "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], len(names)),
        "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
        "kept": (by_set[:, 0].sum() - gone.cumsum(axis=1)).ravel(),
        "removed": gone.ravel(),
        "redundant": (fails[orders] - gone).ravel(),
        "unique_fails": alone[orders].ravel(),
        "good_lost": removed[:, :, 1].ravel(),
        "toxic_lost": removed[:, :, 2].ravel(),
        "shapley": credit[orders].ravel(),
    })


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``source`` of ``docs``, order of the filters and step.

    The filters are those of ``failures`` and E, which fails on a text that a
    smaller ``doc_id`` has too. ``kept`` documents are left after the step,
    ``removed`` go in it, ``redundant`` ones fail its filter but went earlier,
    and ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost``
    count removed documents by their ``labels``, and ``shapley`` sums what the
    filter removes over all orders.

    A null text counts as empty, a null source as ''. Rows that repeat a
    ``doc_id`` count each, and are no copies of each other; a row without
    ``doc_id`` is a copy of none. Without documents there are no rows. Only
    counts per source and set of failed filters, at most 32 a source, meet in one task.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    tests = failures(F.col("text"))
    failed = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests.values())), F.lit(0))
    rows = stored(rows.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed.alias("failed")), "failed-filters")

    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << len(tests)).otherwise(0)
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    judged = rows.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
    counts = judged.groupBy("part", (F.col("failed") + copied).alias("failed")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    names = "".join(tests) + "E"
    return counts.groupBy("part").applyInPandas(lambda part: audited(part, names), AUDIT_SCHEMA)
