"""Lookups that enrich records: zones, details, airline, route continents and distance.

Every lookup is a left join on a unique key, so it never adds or drops rows.
Spark chooses each join from the size of the lookup table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.geo import great_circle_km


def assign_zones(records: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per record and polled zone whose inclusive box contains it.

    The zone list is a handful of boxes, so this range join is a broadcast
    nested-loop join: each task tests its records against every box, no shuffle.
    """
    boxes = zones.select("zone_name", "south", "north", "west", "east")
    inside = (
        F.col("latitude").between(F.col("south"), F.col("north"))
        & F.col("longitude").between(F.col("west"), F.col("east"))
    )
    return records.join(boxes, inside, "inner").drop("south", "north", "west", "east")


def join_details(records: DataFrame, details: DataFrame) -> DataFrame:
    """Actual times and model text from the same run's detail document."""
    parsed = details.select(
        "run_id",
        "flight_id",
        F.lit(True).alias("has_details"),
        F.timestamp_seconds("departure_epoch").alias("departed_at"),
        F.timestamp_seconds("arrival_epoch").alias("arrived_at"),
        F.when(F.col("model_text") != "", F.col("model_text")).alias("model"),
    )
    return records.join(parsed, ["run_id", "flight_id"], "left").withColumn(
        "has_details", F.coalesce(F.col("has_details"), F.lit(False))
    )


def join_airline(records: DataFrame, names: DataFrame) -> DataFrame:
    """Airline name by exact ICAO code; NULL for '' or an unknown code."""
    lookup = names.select(F.col("icao").alias("airline_icao"), F.col("name").alias("airline"))
    return records.join(lookup, "airline_icao", "left")


def _airport_side(airports: DataFrame, side: str) -> DataFrame:
    return airports.select(
        F.col("iata").alias(f"{side}_airport_iata"),
        F.col("continent_name").alias(f"{side}_continent"),
        F.col("latitude").alias(f"{side}_latitude"),
        F.col("longitude").alias(f"{side}_longitude"),
    )


def join_route_airports(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Continent and coordinates of both route airports (exact code match)."""
    return records.join(_airport_side(airports, "origin"), "origin_airport_iata", "left").join(
        _airport_side(airports, "destination"), "destination_airport_iata", "left"
    )


def with_route_distance(records: DataFrame) -> DataFrame:
    """Both legs through the current position and their sum, in km."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        records.withColumn(
            "km_to_origin", great_circle_km(lat, lon, F.col("origin_latitude"), F.col("origin_longitude"))
        )
        .withColumn(
            "km_to_destination",
            great_circle_km(lat, lon, F.col("destination_latitude"), F.col("destination_longitude")),
        )
        .withColumn("distance_km", F.col("km_to_origin") + F.col("km_to_destination"))
    )


def with_direct_distance(records: DataFrame) -> DataFrame:
    """Great-circle km between the route's two airports, and the detour through the position.

    The two-leg distance is never shorter than the direct one (triangle
    inequality on the sphere), so ``detour_km`` is at least zero.
    """
    direct = great_circle_km(
        F.col("origin_latitude"), F.col("origin_longitude"),
        F.col("destination_latitude"), F.col("destination_longitude"),
    )
    return records.withColumn("direct_km", direct).withColumn("detour_km", F.col("distance_km") - F.col("direct_km"))


def with_completed_routes(records: DataFrame, codes: DataFrame, airports: DataFrame) -> DataFrame:
    """Records with blank or unknown airport codes filled in; ``origin_filled`` and ``destination_filled`` tell where.

    ``codes`` holds the known codes of each flight's detail documents (see
    ``route_codes``). A code that ``airports`` (iata) has never changes; one that
    neither the record nor a document knows becomes NULL.
    """
    rows = records.join(codes, "flight_id", "left")
    for side in ("origin", "destination"):
        own, filled = f"{side}_airport_iata", f"{side}_code"
        known = airports.select(F.col("iata").alias(own), F.lit(True).alias("_known")).dropDuplicates([own])
        rows = rows.join(known, own, "left").withColumn(f"{side}_filled", F.col("_known").isNull() & F.col(filled).isNotNull())
        rows = rows.withColumn(own, F.when(F.col("_known"), F.col(own)).otherwise(F.col(filled))).drop("_known", filled)
    return rows
