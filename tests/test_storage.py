"""Stored history, legacy CSV export and the text report."""

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from contrail import schemas
from contrail.landed import Landed
from contrail.operators.history import clean_snapshot_rows
from contrail.plans import reports
from tests.compare import assert_same_rows


def _observation(run, seq, zone, when, flight="f1"):
    # Made-up observation rows for the storage tests.
    return (run, seq, zone, flight, 0, when, "Alder Air", "Airbus A320", 1000.0, None, None,
            "Europe", "Europe", when)


def test_report_file_has_one_line_per_answer_in_section_order(spark, data_dir, tmp_root):
    history = Landed(spark, f"{data_dir}/sf0.01").history_lines()
    out = os.path.join(tmp_root, "report")
    run_at = dt.datetime(2026, 1, 2, 7, 5)
    answers = reports.monthly_report(spark, history, 2025, 12, out, run_at).collect()
    [text_file] = glob.glob(os.path.join(out, "20260102", "result202601020705", "part-*"))
    with open(text_file) as handle:
        lines = [line.rstrip("\n") for line in handle]
    assert len(lines) == len(answers)
    assert lines[0].startswith("Airline with the most airborne observations")
    assert lines[-1].startswith("Manufacturer with the most observations")
    longest = [a for a in answers if a.question == "longest_flight"][0]
    assert f"{longest.value / 3600:.2f} hours" in "\n".join(lines)


def test_month_is_taken_from_folders_not_row_times(spark):
    # Made-up snapshot line: a December snapshot holding a row timed in January.
    rows = [("Flights/europe/2025/December/31/flights202512312357.csv", 2, "0", "a1", "2026-01-01 00:03:00",
             "Alder Air", "Airbus A320", "1000.0", "", "", "Europe", "Europe", "europe")]
    lines = spark.createDataFrame(rows, schemas.SNAPSHOT_ROWS)
    month = reports.scan_month(clean_snapshot_rows(lines), 2025, 12).collect()
    assert len(month) == 1 and month[0].observed_at == dt.datetime(2026, 1, 1, 0, 3)


def test_build_and_store_writes_every_output(spark, data_dir, tmp_root):
    from contrail.plans.build import build_and_store, build_summary
    from contrail.operators.positions import quarantine_summary

    root = f"{data_dir}/odd"
    out = os.path.join(tmp_root, "build")
    built = build_and_store(spark, root, out)
    summary = build_summary(spark, root, out).first()
    landed = Landed(spark, root)
    assert built.count() == summary.n_observations
    assert summary.n_observations == landed.observations().count()
    assert summary.n_quarantined == sum(r.n_records for r in quarantine_summary(landed.tables.positions).collect())
    assert 0 < summary.n_unparsable < summary.n_documents
    assert spark.read.parquet(os.path.join(out, "quarantine")).where("reason IS NULL").count() == 0
    statuses = spark.read.parquet(os.path.join(out, "zone_status"))
    assert statuses.where("status = 'failed'").count() == summary.n_failed_zones > 0


def test_every_report_line_names_its_answer(spark, data_dir):
    from contrail.plans.reports import report_lines

    history = Landed(spark, f"{data_dir}/sf0.01").history_lines()
    month = history.where((F.col("year") == 2025) & (F.col("month_name") == "November"))
    from contrail.operators.questions import answers

    rows = answers(month).collect()
    lines = {(r.section, r.line_no): r.line for r in report_lines(spark.createDataFrame(rows)).collect()}
    assert len(lines) == len(rows)
    texts = list(lines.values())
    for r in rows:
        name = r.name if r.name is not None else "unknown"
        matching = [t for t in texts if name in t and (r.group_key is None or r.group_key in t)]
        assert matching, r


def test_joins_between_buckets_move_no_data(spark, data_dir, tmp_root):
    from contrail.operators import enrich, positions
    from contrail.plans import buckets

    landed = Landed(spark, f"{data_dir}/sf0.001")
    records, details = positions.scan_positions(landed.tables.positions), landed.details()
    stored = [buckets.store_bucketed(df, os.path.join(tmp_root, name), 4) for df, name in ((records, "records"), (details, "details"))]
    spark.sql(f"DROP TABLE {buckets._name(os.path.join(tmp_root, 'details'))}")  # as a later session finds it
    stored[1] = buckets.open_bucketed(spark, os.path.join(tmp_root, "details"), 4)
    joined = buckets.joined_in_buckets(*stored)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert_same_rows(joined.collect(), enrich.join_details(records, details).select(*joined.columns).collect())
