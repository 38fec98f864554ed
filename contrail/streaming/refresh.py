"""Streams over changes of the history: month-to-date answers, hourly traffic, flight state.

Each takes a stream of change rows, observations with ``change`` = 'add' or
'retract', and keeps a table that equals its batch version after every batch,
also when a late record replaced earlier rows. Changes come from a stored log
(``change_stream``), or from the writes to a history (``start_on_history``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.changes import CHANGE_SCHEMA, sign
from contrail.operators.history import feed_history
from contrail.operators.questions import answers_from_cells, signed_answer_cells, totalled_cells
from contrail.plans.snapshots import COMMIT_SCHEMA, changes_by_writes
from contrail.streaming.state import add_counts, read_counts, update_flight_state, update_zone_traffic

#: Takes (spark, changes, folder of its table, batch number).
Update = Callable[[SparkSession, DataFrame, str, int], None]


def change_stream(spark: SparkSession, log_path: str, max_files: int | None = None) -> DataFrame:
    """A stored change log as a stream: each of its files is read once."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(log_path)


def _started(stream: DataFrame, handler: Callable[[DataFrame, int], None], out_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{out_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start(changes: DataFrame, update: Update, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table in ``out_dir``/table current with a stream of changes; progress is kept beside it."""
    handler = lambda batch, number: update(batch.sparkSession, batch, f"{out_dir}/table", number)
    return _started(changes, handler, out_dir, available_now)


def start_on_history(
    spark: SparkSession, history_path: str, update: Update, out_dir: str, max_writes: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep the table in ``out_dir``/table current with the history at ``history_path``.

    The stream follows the history's finished writes. What a batch of them
    changed is read from the history itself, which still holds the earlier rows.
    """
    reader = spark.readStream.schema(COMMIT_SCHEMA)
    if max_writes:
        reader = reader.option("maxFilesPerTrigger", max_writes)

    def handler(batch: DataFrame, number: int) -> None:
        """Apply what the batch's writes changed."""
        names = [r["write"] for r in batch.collect()]
        update(batch.sparkSession, changes_by_writes(batch.sparkSession, history_path, names), f"{out_dir}/table", number)

    return _started(reader.parquet(f"{history_path}/commits"), handler, out_dir, available_now)


def month_answers(year: int, month: int) -> Update:
    """The update that keeps one month's answers, for ``start`` and ``start_on_history``."""
    return partial(_update_answers, year, month)


def _update_answers(year: int, month: int, spark: SparkSession, changes: DataFrame, path: str, version: int) -> None:
    snap = F.col("snapshot_at")
    in_month = changes.where((F.year(snap) == year) & (F.month(snap) == month))
    signed = [feed_history(in_month.where(F.col("change") == kind)).withColumn("change", F.lit(kind)) for kind in ("add", "retract")]
    cells = signed_answer_cells(signed[0].unionByName(signed[1]), sign())
    add_counts(spark, cells.withColumn("part", F.col("question")), ["n", "rows", "distance_sum"], path, version)


def read_month_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The month's answers as the latest batch left them."""
    return answers_from_cells(totalled_cells(read_counts(spark, f"{out_dir}/table")))


__all__ = [
    "change_stream", "month_answers", "read_month_answers", "start", "start_on_history", "update_flight_state", "update_zone_traffic",
]
