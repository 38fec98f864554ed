"""Zone, airline, airport and country dimensions, resolved to lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The nine zones the feed is polled for (exact, lower case).
POLLED_ZONES = (
    "northamerica",
    "europe",
    "southamerica",
    "oceania",
    "asia",
    "africa",
    "atlantic",
    "maldives",
    "northatlantic",
)

# Placeholder ICAO codes the feed sends for an unknown operator, both named 'N/A'.
PLACEHOLDER_CODES = ("N/A", "[]")


def zone_catalog(zones: DataFrame) -> DataFrame:
    """The polled zones and their inclusive bounding boxes."""
    return zones.where(F.col("zone_name").isin(*POLLED_ZONES)).select(
        "zone_name", "south", "north", "west", "east"
    )


def airline_placeholders(airlines: DataFrame) -> DataFrame:
    """The directory plus 'N/A' and '[]' entries placed after every real row.

    Coming last in feed order, a real entry with either code still wins.
    """
    last = airlines.agg(F.coalesce(F.max("seq"), F.lit(-1)).alias("last_seq"))
    extra = [
        last.select(
            (F.col("last_seq") + offset).alias("seq"),
            F.lit("N/A").alias("Name"),
            F.lit("N/A").alias("Code"),
            F.lit(code).alias("ICAO"),
        )
        for offset, code in enumerate(PLACEHOLDER_CODES, start=1)
    ]
    result = airlines.select("seq", "Name", "Code", "ICAO")
    for part in extra:
        result = result.unionByName(part)
    return result


def airline_names(directory: DataFrame) -> DataFrame:
    """One name per non-empty ICAO code: the row earliest in feed order wins."""
    return (
        directory.where(F.col("ICAO") != "")
        .groupBy(F.col("ICAO").alias("icao"))
        .agg(F.min_by("Name", "seq").alias("name"), F.min("seq").alias("seq"))
    )


def scan_airports(airports: DataFrame) -> DataFrame:
    """Flatten the nested country and timezone fields, one row per airport."""
    details = F.col("airport.pluginData.details")
    return airports.select(
        "iata",
        "name",
        "latitude",
        "longitude",
        details["position"]["country"]["name"].alias("country_name"),
        details["position"]["country"]["code"].alias("country_code"),
        details["timezone"]["offset"].alias("tz_offset_s"),
    )


def country_continent(airports: DataFrame, countries: DataFrame, continents: DataFrame) -> DataFrame:
    """Airport country name -> alpha-2 code -> continent code -> continent name.

    Matching is exact; every failed or NULL step gives NULL. 'NA' is an
    ordinary code. The country and continent tables are read from files, so
    Spark's size estimate decides whether they are broadcast.
    """
    flat = scan_airports(airports)
    country = countries.select("country_name", "alpha2", "continent_code")
    continent = continents.select("continent_code", "continent_name")
    return (
        flat.join(country, "country_name", "left")
        .join(continent, "continent_code", "left")
        .select("iata", "country_name", "alpha2", "continent_code", "continent_name")
    )


def airport_lookup(airports: DataFrame, countries: DataFrame, continents: DataFrame) -> DataFrame:
    """One row per airport code: continent name and coordinates."""
    flat = scan_airports(airports).select("iata", "latitude", "longitude", "country_name")
    country = countries.select("country_name", "continent_code")
    continent = continents.select("continent_code", "continent_name")
    return (
        flat.where(F.col("iata") != "")
        .join(country, "country_name", "left")
        .join(continent, "continent_code", "left")
        .select("iata", "continent_name", "latitude", "longitude")
    )
