"""The snapshot history: legacy CSV lines and feed observations in one analysis shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import calendar
from contrail.functions.text import (
    integer_text,
    manufacturer_of,
    merge_americas,
    null_if_token,
    number_or_zero,
)

# <zone>/<year>/<MonthName>/<day>/<file> after the 'Flights' folder.
_PATH_PATTERN = r"(?:^|/)Flights/([^/]+)/([^/]+)/([^/]+)/([^/]+)/[^/]+$"

CLEAN_COLUMNS = [
    "file_path", "line_no", "year", "month_name", "day", "zone_name", "flight_id", "on_ground",
    "observed_at", "airline", "model", "manufacturer", "distance_km", "departed_at", "arrived_at",
    "origin_continent", "destination_continent",
]

HISTORY_COLUMNS = [
    "source", "file_path", "line_no", "run_id", "seq", "year", "month_name", "day", "zone_name",
    "flight_id", "on_ground", "observed_at", "snapshot_at", "airline", "model", "manufacturer",
    "distance_km", "departed_at", "arrived_at", "origin_continent", "destination_continent",
]


def clean_snapshot_rows(lines: DataFrame) -> DataFrame:
    """Type and clean stored snapshot lines; every line is kept, repeats too.

    A narrow projection: no shuffle, and Parquet reads only the columns used.
    """
    path = F.col("file_path")
    model = null_if_token(F.col("model"))
    return lines.select(
        "file_path",
        "line_no",
        F.regexp_extract(path, _PATH_PATTERN, 2).try_cast("int").alias("year"),
        F.nullif(F.regexp_extract(path, _PATH_PATTERN, 3), F.lit("")).alias("month_name"),
        F.regexp_extract(path, _PATH_PATTERN, 4).try_cast("int").alias("day"),
        F.col("ZoneName").alias("zone_name"),
        F.col("flightid").alias("flight_id"),
        integer_text(F.col("on_ground")).alias("on_ground"),
        calendar.parse_snapshot_time(F.col("time")).alias("observed_at"),
        null_if_token(F.col("airlines")).alias("airline"),
        model.alias("model"),
        manufacturer_of(model).alias("manufacturer"),
        number_or_zero(F.col("distance")).alias("distance_km"),
        calendar.parse_snapshot_time(F.col("depart")).alias("departed_at"),
        calendar.parse_snapshot_time(F.col("arrival")).alias("arrived_at"),
        merge_americas(null_if_token(F.col("origin_continent"))).alias("origin_continent"),
        merge_americas(null_if_token(F.col("destination_continent"))).alias("destination_continent"),
    )


def month_filter(year: int, month: int) -> F.Column:
    """Rows whose snapshot folders name the given month."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1-12, got {month}")
    return (F.col("year") == year) & (F.col("month_name") == calendar.MONTH_NAMES[month - 1])


def feed_history(observations: DataFrame, *keep: str) -> DataFrame:
    """Feed observations cleaned like legacy lines, in the history shape, and their ``keep`` columns."""
    model = null_if_token(F.col("model"))
    snap = F.col("snapshot_at")
    return observations.select(
        F.lit("feed").alias("source"),
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("int").alias("line_no"),
        "run_id",
        "seq",
        F.year(snap).alias("year"),
        calendar.month_name(snap).alias("month_name"),
        F.dayofmonth(snap).alias("day"),
        "zone_name",
        "flight_id",
        "on_ground",
        "observed_at",
        "snapshot_at",
        null_if_token(F.col("airline")).alias("airline"),
        model.alias("model"),
        manufacturer_of(model).alias("manufacturer"),
        F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km"),
        "departed_at",
        "arrived_at",
        merge_americas(null_if_token(F.col("origin_continent"))).alias("origin_continent"),
        merge_americas(null_if_token(F.col("destination_continent"))).alias("destination_continent"),
        *keep,
    )


def union_snapshots(cleaned_lines: DataFrame, observations: DataFrame) -> DataFrame:
    """Legacy lines and feed observations in one history; duplicates kept."""
    legacy = cleaned_lines.select(
        F.lit("legacy").alias("source"),
        "*",
        F.lit(None).cast("string").alias("run_id"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("timestamp").alias("snapshot_at"),
    ).select(*HISTORY_COLUMNS)
    return legacy.unionByName(feed_history(observations).select(*HISTORY_COLUMNS))


def history_keys(cleaned_lines: DataFrame, placed: DataFrame) -> DataFrame:
    """(source, zone, snapshot date, flight) of every legacy line and feed observation.

    ``placed`` needs only run, zone, flight and snapshot time, so the feed
    side skips every lookup.
    """
    snap = F.col("snapshot_at")
    legacy = cleaned_lines.select(
        F.lit("legacy").alias("source"), "zone_name", "year", "month_name", "day", "flight_id"
    )
    feed = placed.select(
        F.lit("feed").alias("source"), "zone_name", F.year(snap).alias("year"),
        calendar.month_name(snap).alias("month_name"), F.dayofmonth(snap).alias("day"), "flight_id",
    )
    return legacy.unionByName(feed)


def history_reconciliation(history: DataFrame) -> DataFrame:
    """Rows and distinct flights per source, per zone and snapshot date."""
    legacy = F.col("source") == "legacy"
    feed = F.col("source") == "feed"
    return history.groupBy("zone_name", "year", "month_name", "day").agg(
        F.count_if(legacy).alias("n_legacy"),
        F.count_if(feed).alias("n_feed"),
        F.count_distinct(F.when(legacy, F.col("flight_id"))).alias("flights_legacy"),
        F.count_distinct(F.when(feed, F.col("flight_id"))).alias("flights_feed"),
    )
