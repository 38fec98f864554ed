"""Records and parsed detail documents side by side on storage, for joins that move no data.

Both tables are cut into the same buckets by run and flight, so a join of them
reads each pair of buckets in one task. The documents are parsed once, when they
are stored, rather than by every job that needs them.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.enrich import join_details

KEYS = ["run_id", "flight_id"]


def _name(path: str) -> str:
    """Spark knows the buckets of a table only through its catalogue; this is the table's name there."""
    return f"contrail_{sha256(path.encode()).hexdigest()[:24]}"


def store_bucketed(df: DataFrame, path: str, buckets: int) -> DataFrame:
    """Store ``df`` in the new folder ``path``, one file for each bucket of runs and flights, and read it back."""
    writer = df.repartition(buckets, *KEYS).write.bucketBy(buckets, *KEYS).sortBy(*KEYS)
    writer.option("path", path).saveAsTable(_name(path))
    return df.sparkSession.table(_name(path))


def open_bucketed(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """A table of ``store_bucketed`` in a later session, whose catalogue may not have it yet."""
    if not spark.catalog.tableExists(_name(path)):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        keys = ", ".join(KEYS)
        spark.sql(
            f"CREATE TABLE {_name(path)} ({columns}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return spark.table(_name(path))


def joined_in_buckets(records: DataFrame, details: DataFrame) -> DataFrame:
    """``join_details`` over two stored tables with equal buckets; neither side is shuffled or sent to every task."""
    return join_details(records, details.hint("merge"))
