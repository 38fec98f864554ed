"""Read the landed input tables with their explicit schemas."""

from __future__ import annotations

from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from contrail import schemas
from contrail.session import use_utc


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException:
        return False
    return True


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` has run to its end."""
    return _exists(spark, f"{path}/_SUCCESS")


def attempt(spark: SparkSession, path: str) -> tuple[str, bool]:
    """The folder of a finished write to ``path`` and True, or a folder for a new try and False.

    What a stopped write left stays where it is; the next one goes beside it.
    """
    for n in count(1):
        folder = path if n == 1 else f"{path}-{n}"
        if is_finished(spark, folder):
            return folder, True
        if not _exists(spark, folder):
            return folder, False


class Tables:
    """The input tables under one folder, each stored as ``<name>.parquet``.

    A table may be a single Parquet file or a folder of Parquet files. Reads
    are lazy; column pruning and filters reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """Where table ``name`` is stored."""
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Table ``name`` read with its explicit schema."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    @property
    def positions(self) -> DataFrame:
        """The ``positions`` table."""
        return self.read("positions")

    @property
    def flight_details(self) -> DataFrame:
        """The ``flight_details`` table."""
        return self.read("flight_details")

    @property
    def snapshot_rows(self) -> DataFrame:
        """The ``snapshot_rows`` table."""
        return self.read("snapshot_rows")

    @property
    def fetch_errors(self) -> DataFrame:
        """The ``fetch_errors`` table."""
        return self.read("fetch_errors")

    @property
    def zones(self) -> DataFrame:
        """The ``zones`` table."""
        return self.read("zones")

    @property
    def airlines(self) -> DataFrame:
        """The ``airlines`` table."""
        return self.read("airlines")

    @property
    def airports(self) -> DataFrame:
        """The ``airports`` table."""
        return self.read("airports")

    @property
    def countries(self) -> DataFrame:
        """The ``countries`` table."""
        return self.read("countries")

    @property
    def continents(self) -> DataFrame:
        """The ``continents`` table."""
        return self.read("continents")
