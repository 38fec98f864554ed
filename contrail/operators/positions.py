"""Validation of landed position records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Validation rules in the order they are checked; a record takes the first it breaks.
REASONS = ("blank_id", "missing_time", "bad_on_ground", "bad_latitude", "bad_longitude")


def _outside(c: Column, bound: float) -> Column:
    # NaN compares above every number in Spark, so it fails the upper bound.
    return c.isNull() | (c < -bound) | (c > bound) | F.isnan(c)


def invalid_reason() -> Column:
    """The first rule a record breaks, NULL for a valid record."""
    return (
        F.when(F.col("id").isNull() | (F.col("id") == ""), "blank_id")
        .when(F.col("time").isNull(), "missing_time")
        .when(F.col("on_ground").isNull() | ~F.col("on_ground").isin(0, 1), "bad_on_ground")
        .when(_outside(F.col("latitude"), 90.0), "bad_latitude")
        .when(_outside(F.col("longitude"), 180.0), "bad_longitude")
    )


def valid_records(positions: DataFrame) -> DataFrame:
    """Records passing every rule, repeats still included.

    The range and NULL tests are written as plain comparisons so the Parquet
    scan receives them as pushed filters.
    """
    return positions.where(
        (F.col("id") != "")
        & F.col("time").isNotNull()
        & F.col("on_ground").isin(0, 1)
        & F.col("latitude").between(-90.0, 90.0)
        & F.col("longitude").between(-180.0, 180.0)
        & ~F.isnan("latitude")
        & ~F.isnan("longitude")
    )


def quarantined(positions: DataFrame) -> DataFrame:
    """Invalid records with the reason they were set aside."""
    return positions.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def scan_positions(positions: DataFrame) -> DataFrame:
    """One row per distinct seq among valid records; rows sharing a seq are copies."""
    return (
        valid_records(positions)
        .dropDuplicates(["seq"])
        .select(
            "seq",
            "run_id",
            F.col("id").alias("flight_id"),
            F.timestamp_seconds("time").alias("observed_at"),
            "on_ground",
            "airline_icao",
            "origin_airport_iata",
            "destination_airport_iata",
            "latitude",
            "longitude",
            "landed_at",
        )
    )


def first_record_per_run(positions: DataFrame) -> DataFrame:
    """Valid records, keeping only the lowest seq per (run_id, flight id).

    A flight polled twice in one run counts once. The rank-1 filter lets
    Spark keep only each partition's best row before the shuffle.
    """
    valid = valid_records(positions)
    by_seq = Window.partitionBy("run_id", "id").orderBy("seq")
    return (
        valid.withColumn("_rank", F.row_number().over(by_seq))
        .where(F.col("_rank") == 1)
        .select(
            "run_id",
            "seq",
            F.col("id").alias("flight_id"),
            F.timestamp_seconds("time").alias("observed_at"),
            "on_ground",
            "airline_icao",
            "origin_airport_iata",
            "destination_airport_iata",
            "latitude",
            "longitude",
        )
    )


def quarantine_summary(positions: DataFrame) -> DataFrame:
    """Invalid records per reason: distinct seq and rows including repeats."""
    return (
        quarantined(positions)
        .groupBy("reason")
        .agg(F.count_distinct("seq").alias("n_records"), F.count(F.lit(1)).alias("n_rows"))
    )


def late_landing_report(positions: DataFrame) -> DataFrame:
    """Per run, how late records reached the landing area after their contact time."""
    records = positions.dropDuplicates(["seq"]).select(
        "run_id",
        F.col("time").isNotNull().alias("timed"),
        (F.unix_seconds("landed_at") - F.col("time")).alias("delay_s"),
        (F.unix_micros("landed_at") - F.col("time") * 1_000_000).alias("delay_us"),
        F.trunc(F.timestamp_seconds("time"), "month").alias("contact_month"),
        F.trunc("landed_at", "month").alias("landed_month"),
    )
    return records.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if("timed").alias("n_timed"),
        F.count_if(F.col("timed") & (F.col("delay_us") > 3_600_000_000)).alias("n_late"),
        F.count_if(F.col("timed") & (F.col("contact_month") != F.col("landed_month"))).alias("n_other_month"),
        F.max(F.when(F.col("timed"), F.col("delay_s"))).alias("max_delay_s"),
    )
