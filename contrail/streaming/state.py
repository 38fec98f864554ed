"""Tables of counts that streams keep current: rows are added, and can be taken back.

A table holds one row for each key with the sums of its signed counts, in parts.
An update writes the parts that it touches anew, under the number of its batch,
beside the earlier version. So a batch that stops half-way loses nothing, one
that is repeated changes nothing, and the order of additions and retractions
doesn't matter. A table belongs to one stream checkpoint, whose batches number it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.changes import sign
from contrail.operators.observations import LATEST_STATE_COLUMNS, latest_flight_state
from contrail.sources.tables import table_exists

#: Flights are spread over this many parts by a hash of their id.
FLIGHT_PARTS = 64


def _versions(spark: SparkSession, path: str, before: int | None = None) -> dict[str, int]:
    """The newest version of each part, or the newest before a given one."""
    if not table_exists(spark, path):
        return {}
    stored = spark.read.parquet(path).select("part", "version").distinct()
    stored = stored if before is None else stored.where(F.col("version") < before)
    return {r["part"]: r["version"] for r in stored.groupBy("part").agg(F.max("version").alias("version")).collect()}


def _current(spark: SparkSession, path: str, versions: dict[str, int]) -> DataFrame:
    """The given versions; the filter is on folders, so no other version is read."""
    wanted = [F.struct(F.lit(part).alias("part"), F.lit(version).alias("version")) for part, version in versions.items()]
    return spark.read.parquet(path).where(F.struct("part", F.col("version").cast("int").alias("version")).isin(*wanted))


def add_counts(spark: SparkSession, update: DataFrame, sums: list[str], path: str, version: int) -> None:
    """Add the ``sums`` columns of ``update`` to the table at ``path``; its ``part`` and other columns are the key.

    ``version`` must grow from one update to the next. A key whose counts fall to
    0 stays, so that the part has a row. Parts are a bounded number of buckets or days.
    """
    keys = [c for c in update.columns if c not in sums]
    versions = _versions(spark, path, version)
    if versions:
        touched = {r["part"] for r in update.select("part").distinct().collect()}
        kept = {part: v for part, v in versions.items() if part in touched}
        if kept:
            update = update.unionByName(_current(spark, path, kept).drop("version"))
    merged = update.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums)).withColumn("version", F.lit(version))
    (
        merged.hint("rebalance", "part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part", "version")
        .parquet(path)
    )


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as its latest update left it."""
    return _current(spark, path, _versions(spark, path)).drop("version")


def update_flight_state(spark: SparkSession, changes: DataFrame, path: str, version: int) -> None:
    """Keep each flight's observations; a flight is seen in a few dozen polls at most."""
    part = F.concat(F.lit("p"), F.pmod(F.xxhash64("flight_id"), F.lit(FLIGHT_PARTS)).cast("string"))
    rows = changes.groupBy(part.alias("part"), "flight_id", *LATEST_STATE_COLUMNS).agg(F.sum(sign()).alias("n"))
    add_counts(spark, rows, ["n"], path, version)


def read_flight_state(spark: SparkSession, path: str) -> DataFrame:
    """One row per flight from its newest observation, with its record count."""
    return latest_flight_state(read_counts(spark, path).where("n > 0"))


def update_zone_traffic(spark: SparkSession, changes: DataFrame, path: str, version: int) -> None:
    """Keep the rows and airborne rows of each flight per zone and hour."""
    airborne = F.when(F.col("on_ground") == 0, sign()).otherwise(0)
    cells = changes.groupBy(
        F.date_format("observed_at", "'d'yyyy-MM-dd").alias("part"), "zone_name",
        F.date_trunc("hour", "observed_at").alias("hour_start"), "flight_id",
    ).agg(F.sum(sign()).alias("n"), F.sum(airborne).alias("n_airborne"))
    add_counts(spark, cells, ["n", "n_airborne"], path, version)


def read_zone_traffic(spark: SparkSession, path: str) -> DataFrame:
    """Observations, distinct flights and airborne rows per zone and UTC hour."""
    return read_counts(spark, path).where("n > 0").groupBy("zone_name", "hour_start").agg(
        F.sum("n").alias("n_records"), F.count_distinct("flight_id").alias("n_flights"), F.sum("n_airborne").alias("n_airborne")
    )
