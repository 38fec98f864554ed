"""The landed inputs under one folder, resolved into the shapes the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import dimensions
from contrail.operators.changes import observations_over_time
from contrail.operators.details import scan_details
from contrail.operators.history import clean_snapshot_rows
from contrail.operators.observations import build_observations, enrich_located, located_records, placed_records
from contrail.sources.tables import Tables


class Landed:
    """Lazy, composable views over the landed tables of one folder.

    Lookups carry no join hint: Spark sends small ones to every task and joins
    larger ones by key, from their size in bytes at run time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = Tables(spark, root)

    def zones(self) -> DataFrame:
        """The polled zone catalogue, a lookup."""
        return dimensions.zone_catalog(self.tables.zones)

    def directory(self) -> DataFrame:
        """The airline directory with its placeholder entries."""
        return dimensions.airline_placeholders(self.tables.airlines)

    def airline_names(self) -> DataFrame:
        """One airline name per ICAO code, a lookup."""
        return dimensions.airline_names(self.directory())

    def airports(self) -> DataFrame:
        """Airport code -> continent and coordinates, a lookup."""
        t = self.tables
        return dimensions.airport_lookup(t.airports, t.countries, t.continents)

    def details(self) -> DataFrame:
        """One parsed detail row per (run, flight)."""
        return scan_details(self.tables.flight_details)

    def observations(self) -> DataFrame:
        """The enriched flight observations."""
        t = self.tables
        return build_observations(t.positions, self.details(), self.zones(), self.airline_names(), self.airports())

    def observations_over_time(self) -> DataFrame:
        """Every observation that there ever was, with the landing dates that added and retracted it."""
        t = self.tables
        return observations_over_time(t.positions, self.details(), self.zones(), self.airline_names(), self.airports())

    def located(self) -> DataFrame:
        """Observation rows before the lookups: ids, times, flags, position and zone."""
        return located_records(self.tables.positions, self.zones())

    def placed(self) -> DataFrame:
        """Observation rows before the lookups, with their snapshot times."""
        return placed_records(self.tables.positions, self.zones())

    def enriched(self) -> DataFrame:
        """Observation rows with every lookup but without snapshot times."""
        return enrich_located(self.located(), self.details(), self.airline_names(), self.airports())

    def history_lines(self) -> DataFrame:
        """The legacy snapshot lines, cleaned."""
        return clean_snapshot_rows(self.tables.snapshot_rows)
