"""Single cleaning and projection steps, each applied to a whole landed table.

The jobs in ``contrail.jobs`` chain these steps; here each is exposed on its
own, taking ``(spark, folder)`` like every job, so a step can be inspected or
tested in isolation on real tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import calendar
from contrail.functions.text import manufacturer_of, merge_americas, null_if_token, number_or_zero
from contrail.landed import Landed
from contrail.operators import dimensions, positions, questions
from contrail.operators.enrich import join_route_airports, with_route_distance
from contrail.operators.observations import with_calendar_keys
from contrail.plans.snapshots import LEGACY_FIELDS, legacy_lines

_LINE_TEXT = ["on_ground", "flightid", "time", "airlines", "model", "distance", "depart", "arrival",
              "origin_continent", "destination_continent", "ZoneName"]


def project_positions(spark: SparkSession, root: str) -> DataFrame:
    """Valid records reduced to ground flag, id, airline code, airports, time and position."""
    return positions.scan_positions(Landed(spark, root).tables.positions).select(
        "seq", "flight_id", "on_ground", "airline_icao", "origin_airport_iata", "destination_airport_iata",
        "observed_at", "latitude", "longitude",
    )


def extract_actual_times(spark: SparkSession, root: str) -> DataFrame:
    """Actual departure and arrival (epoch seconds) of each latest detail document."""
    return Landed(spark, root).details().select("run_id", "flight_id", "departure_epoch", "arrival_epoch")


def extract_model(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft model text of each latest detail document, NULL when the key is absent."""
    return Landed(spark, root).details().select("run_id", "flight_id", "model_text")


def extract_airport_country(spark: SparkSession, root: str) -> DataFrame:
    """Each airport's country name from its nested details."""
    return dimensions.scan_airports(Landed(spark, root).tables.airports).select("iata", "country_name")


def assemble_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Observations as the eleven-column snapshot rows, tagged with run and zone."""
    return legacy_lines(Landed(spark, root).observations()).select("run_id", *LEGACY_FIELDS)


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshot lines with every empty text field as NULL."""
    lines = Landed(spark, root).tables.snapshot_rows
    return lines.select("file_path", "line_no", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in _LINE_TEXT])


def tokens_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshot lines with missing-value tokens as NULL in airline, model and continents."""
    lines = Landed(spark, root).tables.snapshot_rows
    nulled = ("airlines", "model", "origin_continent", "destination_continent")
    return lines.select(
        "file_path", "line_no", *[null_if_token(F.col(c)).alias(c) if c in nulled else F.col(c) for c in _LINE_TEXT]
    )


def cast_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance text as a double; NULL when it is not a number (NaN stays NaN)."""
    lines = Landed(spark, root).tables.snapshot_rows
    return lines.select("file_path", "line_no", "distance", F.col("distance").try_cast("double").alias("distance_km"))


def fill_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Distance as a number, NULL and NaN replaced by 0."""
    lines = Landed(spark, root).tables.snapshot_rows
    return lines.select("file_path", "line_no", number_or_zero(F.col("distance")).alias("distance_km"))


def filter_airborne(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned history rows of flights in the air."""
    return Landed(spark, root).history_lines().where(F.col("on_ground") == 0)


def filter_known(spark: SparkSession, root: str, column: str = "airline") -> DataFrame:
    """Cleaned history rows with a known airline (or another column, e.g. manufacturer)."""
    return Landed(spark, root).history_lines().where(F.col(column).isNotNull())


def filter_regional(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned history rows whose two continents are known and equal."""
    rows = Landed(spark, root).history_lines()
    return rows.where(F.col("origin_continent").isNotNull() & (F.col("origin_continent") == F.col("destination_continent")))


def filter_measured(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned history rows with a non-zero distance."""
    return Landed(spark, root).history_lines().where(F.col("distance_km") != 0)


def epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Contact, actual departure and actual arrival epochs as UTC timestamps, per record."""
    d = Landed(spark, root)
    records = positions.valid_records(d.tables.positions).dropDuplicates(["seq"])
    times = d.details().select("run_id", F.col("flight_id").alias("id"), "departure_epoch", "arrival_epoch")
    return records.join(times, ["run_id", "id"], "left").select(
        "seq",
        F.timestamp_seconds("time").alias("observed_at"),
        F.timestamp_seconds("departure_epoch").alias("departed_at"),
        F.timestamp_seconds("arrival_epoch").alias("arrived_at"),
    )


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Contact, departure and arrival text of stored lines parsed as UTC timestamps."""
    lines = Landed(spark, root).tables.snapshot_rows
    return lines.select(
        "file_path", "line_no",
        *[calendar.parse_snapshot_time(F.col(c)).alias(a) for c, a in
          (("time", "observed_at"), ("depart", "departed_at"), ("arrival", "arrived_at"))],
    )


def merge_continents(spark: SparkSession, root: str) -> DataFrame:
    """Continents of stored lines with North and South America folded into 'America'."""
    lines = Landed(spark, root).tables.snapshot_rows
    return lines.select(
        "file_path", "line_no",
        merge_americas(null_if_token(F.col("origin_continent"))).alias("origin_continent"),
        merge_americas(null_if_token(F.col("destination_continent"))).alias("destination_continent"),
    )


def manufacturer_from_model(spark: SparkSession, root: str) -> DataFrame:
    """Manufacturer of each stored line: the model text before its first space."""
    lines = Landed(spark, root).tables.snapshot_rows
    model = null_if_token(F.col("model"))
    return lines.select("file_path", "line_no", model.alias("model"), manufacturer_of(model).alias("manufacturer"))


def great_circle_km(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle km from each valid record's position to its origin and destination airports."""
    d = Landed(spark, root)
    records = positions.scan_positions(d.tables.positions)
    return with_route_distance(join_route_airports(records, d.airports())).select(
        "seq", "km_to_origin", "km_to_destination"
    )


def time_gap(spark: SparkSession, root: str) -> DataFrame:
    """Departure minus arrival in seconds for each cleaned history row (normally negative)."""
    rows = Landed(spark, root).history_lines()
    return rows.select("file_path", "line_no", "flight_id", questions.gap_seconds().alias("gap_s"))


def calendar_keys(spark: SparkSession, root: str) -> DataFrame:
    """Year, month name, day and stamps of each observation's snapshot time."""
    observations = Landed(spark, root).observations().select("run_id", "seq", "zone_name", "snapshot_at")
    return with_calendar_keys(observations)


__all__ = [
    name for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
]
