"""Explicit schemas for every input table and the flight detail document.

Nothing is inferred: files are read with these schemas, so a changed or
missing column fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


POSITIONS = _struct(
    ("run_id", StringType()),
    ("seq", LongType()),
    ("id", StringType()),
    ("time", LongType()),
    ("on_ground", IntegerType()),
    ("airline_icao", StringType()),
    ("origin_airport_iata", StringType()),
    ("destination_airport_iata", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("altitude", IntegerType()),
    ("ground_speed", IntegerType()),
    ("heading", IntegerType()),
    ("aircraft_code", StringType()),
    ("registration", StringType()),
    ("callsign", StringType()),
    ("icao_24bit", StringType()),
    ("landed_at", TimestampType()),
)

FLIGHT_DETAILS = _struct(
    ("run_id", StringType()),
    ("flight_id", StringType()),
    ("fetched_at", TimestampType()),
    ("payload", StringType()),
)

SNAPSHOT_ROWS = _struct(
    ("file_path", StringType()),
    ("line_no", IntegerType()),
    ("on_ground", StringType()),
    ("flightid", StringType()),
    ("time", StringType()),
    ("airlines", StringType()),
    ("model", StringType()),
    ("distance", StringType()),
    ("depart", StringType()),
    ("arrival", StringType()),
    ("origin_continent", StringType()),
    ("destination_continent", StringType()),
    ("ZoneName", StringType()),
)

# The eleven text columns of a legacy snapshot CSV file, in file order.
LEGACY_CSV = _struct(*[(f.name, StringType()) for f in SNAPSHOT_ROWS.fields[2:]])

FETCH_ERRORS = _struct(
    ("run_id", StringType()),
    ("zone_name", StringType()),
    ("occurred_at", TimestampType()),
    ("message", StringType()),
)

ZONES = _struct(
    ("zone_name", StringType()),
    ("parent_zone", StringType()),
    ("south", DoubleType()),
    ("north", DoubleType()),
    ("west", DoubleType()),
    ("east", DoubleType()),
)

AIRLINES = _struct(
    ("seq", LongType()),
    ("Name", StringType()),
    ("Code", StringType()),
    ("ICAO", StringType()),
)

AIRPORTS = _struct(
    ("iata", StringType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    (
        "airport",
        _struct(
            (
                "pluginData",
                _struct(
                    (
                        "details",
                        _struct(
                            (
                                "position",
                                _struct(
                                    ("country", _struct(("name", StringType()), ("code", StringType()))),
                                    ("region", _struct(("city", StringType()))),
                                ),
                            ),
                            ("timezone", _struct(("name", StringType()), ("offset", IntegerType()))),
                        ),
                    ),
                ),
            ),
        ),
    ),
)

COUNTRIES = _struct(
    ("country_name", StringType()),
    ("alpha2", StringType()),
    ("continent_code", StringType()),
)

CONTINENTS = _struct(
    ("continent_code", StringType()),
    ("continent_name", StringType()),
)

TABLES = {
    "positions": POSITIONS,
    "flight_details": FLIGHT_DETAILS,
    "snapshot_rows": SNAPSHOT_ROWS,
    "fetch_errors": FETCH_ERRORS,
    "zones": ZONES,
    "airlines": AIRLINES,
    "airports": AIRPORTS,
    "countries": COUNTRIES,
    "continents": CONTINENTS,
}

# Only the parts of the detail document the jobs use; the parser skips other
# keys. Fields are variants, so that one of another type can be told apart.
_TIME_PAIR = _struct(("departure", VariantType()), ("arrival", VariantType()))
DETAIL_DOCUMENTS = ArrayType(_struct(
    ("aircraft", _struct(
        ("registration", VariantType()),
        ("model", _struct(("code", VariantType()), ("text", VariantType()))),
    )),
    ("time", _struct(("scheduled", _TIME_PAIR), ("real", _TIME_PAIR))),
))

_CODED = _struct(("code", _struct(("iata", VariantType()))))
ROUTE_DOCUMENTS = ArrayType(_struct(("airport", _struct(("origin", _CODED), ("destination", _CODED)))))

# One enriched observation: a valid record seen in one polled zone.
OBSERVATIONS = _struct(
    ("run_id", StringType()),
    ("seq", LongType()),
    ("zone_name", StringType()),
    ("flight_id", StringType()),
    ("on_ground", IntegerType()),
    ("observed_at", TimestampType()),
    ("airline", StringType()),
    ("model", StringType()),
    ("distance_km", DoubleType()),
    ("departed_at", TimestampType()),
    ("arrived_at", TimestampType()),
    ("origin_continent", StringType()),
    ("destination_continent", StringType()),
    ("snapshot_at", TimestampType()),
)

OBSERVATION_COLUMNS = [f.name for f in OBSERVATIONS.fields]

__all__ = [
    "AIRLINES", "AIRPORTS", "CONTINENTS", "COUNTRIES", "DETAIL_DOCUMENTS",
    "FETCH_ERRORS", "FLIGHT_DETAILS", "LEGACY_CSV", "OBSERVATIONS", "OBSERVATION_COLUMNS",
    "POSITIONS", "ROUTE_DOCUMENTS", "SNAPSHOT_ROWS", "TABLES", "ZONES",
]
