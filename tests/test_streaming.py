"""Incremental jobs end equal to their batch counterparts, across batches and restarts."""

import datetime as dt
import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail import jobs
from contrail.landed import Landed
from contrail.operators.changes import answers_as_of_day, observation_changes, observations_over_time
from contrail.operators.history import feed_history
from contrail.operators.observations import build_observations, latest_flight_state, zone_hourly_traffic
from contrail.operators.questions import answers
from contrail.schemas import OBSERVATION_COLUMNS, OBSERVATIONS
from contrail.streaming import refresh, state
from tests.compare import assert_same_rows


def _land_in_parts(spark, root, landing, parts):
    """Write the positions table as ``parts`` files in landed_at order, one folder per part."""
    positions = Landed(spark, root).tables.positions
    ranked = positions.withColumn("_part", F.ntile(parts).over(Window.orderBy("landed_at", "seq")))
    folders = []
    for i in range(1, parts + 1):
        folder = os.path.join(landing, f"part-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _copy_into(spark, src_folder, landing_dir, name):
    spark.read.parquet(src_folder).coalesce(1).write.parquet(os.path.join(landing_dir, name))


# Made-up records: flight f is polled again in its run, and the first of its records lands last.
LANDED = [
    # seq, flight, minute of contact, latitude, longitude, landing day
    (5, "f", 10, 50.0, 10.0, 1), (5, "f", 10, 50.0, 10.0, 2), (4, "f", 8, 50.0, 10.0, 2), (3, "f", 6, -80.0, 10.0, 4),
    (7, "g", 12, 50.0, 12.0, 1), (9, "h", 14, 50.0, 12.0, 3), (2, "h", 14, None, 12.0, 4), (6, "i", 12, 51.0, 12.0, 4),
]


@pytest.fixture(scope="module")
def late_records(spark, data_dir):
    """The made-up records in the shape of the positions table, with the lookups of the sample tables."""
    d = Landed(spark, f"{data_dir}/sf0.001")
    rows = []
    for seq, flight, minute, latitude, longitude, day in LANDED:
        epoch = int(dt.datetime(2025, 11, 1, 10, minute, tzinfo=dt.timezone.utc).timestamp())
        known = {"run_id": "sched_20251101T0955", "seq": seq, "id": flight, "time": epoch, "on_ground": 0, "latitude": latitude,
                 "longitude": longitude, "landed_at": dt.datetime(2025, 11, day, 12)}
        rows.append(tuple(known.get(name) for name in d.tables.positions.columns))
    positions = spark.createDataFrame(rows, d.tables.positions.schema)
    return positions, (d.details(), d.zones(), d.airline_names(), d.airports())


def _check_changes(positions, lookups):
    """Each date's changes are the difference between the builds before and after it."""
    rows = lambda df: sorted(map(str, df.select(*OBSERVATION_COLUMNS).collect()))
    log = observation_changes(observations_over_time(positions, *lookups)).cache()
    before = []
    for (day,) in positions.select(F.to_date("landed_at")).distinct().orderBy(F.to_date("landed_at")).collect():
        after = rows(build_observations(positions.where(F.to_date("landed_at") <= day), *lookups))
        own = log.where(F.col("batch_date") == day)
        assert rows(own.where("change = 'add'")) == sorted(set(after) - set(before))
        assert rows(own.where("change = 'retract'")) == sorted(set(before) - set(after))
        before = after


def _check_answers(positions, lookups):
    """Each date's answers are those over the build of what had landed by then."""
    found = answers_as_of_day(observations_over_time(positions, *lookups), positions).collect()
    expected = []
    for (day,) in positions.select(F.to_date("landed_at")).distinct().collect():
        then = build_observations(positions.where(F.to_date("landed_at") <= day), *lookups)
        expected += [(day, *r) for r in answers(feed_history(then), "year", "month_name").collect()]
    assert_same_rows(found, expected)


def test_answers_as_of_each_day(spark, late_records, data_dir):
    _check_answers(*late_records)
    d = Landed(spark, f"{data_dir}/odd")
    around = d.tables.positions.where("run_id > 'sched_20251129' and run_id < 'sched_20251202'").cache()
    _check_answers(around, (d.details().cache(), d.zones(), d.airline_names(), d.airports()))


def test_changes_of_late_records(late_records):
    _check_changes(*late_records)


def test_changes_of_landed_days(spark, data_dir):
    d = Landed(spark, f"{data_dir}/odd")
    november = d.tables.positions.where("run_id < 'sched_20251103' and run_id > 'sched'")
    _check_changes(november.cache(), (d.details().cache(), d.zones(), d.airline_names(), d.airports()))


def test_streams_follow_changes_in_any_order_and_after_a_restart(spark, late_records, tmp_root):
    positions, lookups = late_records
    log, out = os.path.join(tmp_root, "log"), os.path.join(tmp_root, "state")
    changes = observation_changes(observations_over_time(positions, *lookups)).cache()
    for day in (4, 1, 3, 2):
        changes.where(F.dayofmonth("batch_date") == day).coalesce(1).write.mode("append").partitionBy("batch_date").parquet(log)
        refresh.start(refresh.change_stream(spark, log, max_files=1), state.update_flight_state, out).awaitTermination()
    expected = latest_flight_state(build_observations(positions, *lookups)).collect()
    assert_same_rows(state.read_flight_state(spark, f"{out}/table").collect(), expected)


def test_counts_survive_a_batch_that_stopped(spark, tmp_root):
    path = os.path.join(tmp_root, "counts")
    add = lambda version, *rows: state.add_counts(spark, spark.createDataFrame(rows, "part string, k int, n long"), ["n"], path, version)
    counts = lambda: {(r.part, r.k): r.n for r in state.read_counts(spark, path).collect()}
    add(0, ("a", 1, 2), ("b", 1, 1))
    add(1, ("a", 1, -2), ("a", 2, 5))
    assert counts() == {("a", 1): 0, ("a", 2): 5, ("b", 1): 1}
    add(1, ("a", 1, -2), ("a", 2, 5))  # the same batch again
    assert counts() == {("a", 1): 0, ("a", 2): 5, ("b", 1): 1}


def test_registered_incremental_jobs_run(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert jobs.incremental_ingest(spark, root).count() == Landed(spark, root).observations().count()
    assert_same_rows(jobs.zone_traffic_stream(spark, root).collect(), jobs.zone_hourly_traffic(spark, root).collect())
    assert_same_rows(jobs.flight_state_stream(spark, root).collect(), jobs.latest_flight_state(spark, root).collect())
