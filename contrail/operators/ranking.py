"""Row numbers and running totals within groups that may be too large for one task."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import enable_checkpoints


def _slices(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``df`` in range partitions by (keys, order), numbered in that order, so that no group is too large for a task."""
    enable_checkpoints(df.sparkSession)
    return (
        df.repartitionByRange(*keys, order)
        .sortWithinPartitions(*keys, order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
        .checkpoint()
    )


def running_totals(df: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of its group up to and including each row.

    ``order`` must be unique within a group; null keys are a group of their own.
    Each range partition adds up its own slice of a group, and the sums of the
    earlier slices, one row each, are added to that.
    """
    sliced = _slices(df, keys, order)
    within = Window.partitionBy("_part", *keys).orderBy("_id")
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy("_part", *keys).agg(F.sum(value).alias("_sum"))
    sums = sums.select(
        *(F.col(k).alias(f"_of_{k}") for k in ["_part", *keys]), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in ["_part", *keys]))
    return sliced.withColumn("_within", F.sum(value).over(within)).join(sums, same).select(
        *df.columns, (F.col("_within") + F.col("_before")).alias(name)
    )


def rank_within_groups(df: DataFrame, keys: list[str], order: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... by ``order`` within each group of ``keys``.

    ``order`` must be unique within a group. A plain window would move each
    group into one task. Here the rows are range-partitioned on
    (keys, order), so a large group is cut into contiguous slices across
    partitions; each row's position inside its slice comes from its
    partition-local id, and each slice's offset is the number of rows of the
    same group in earlier partitions, computed on the small table of slices
    (about one row per group plus one per partition). The sliced rows are
    checkpointed so both uses see the same partitioning.
    """
    sliced = _slices(df, keys, order)
    slices = sliced.groupBy("_part", *keys).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "_part", *keys, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return sliced.join(offsets, ["_part", *keys]).select(
        *df.columns, (F.col("_id") - F.col("_first") + F.col("_offset") + 1).cast("int").alias(name)
    )
