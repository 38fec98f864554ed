"""The scheduled build: landed tables -> quarantine, stored history and run status."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.landed import Landed
from contrail.operators.details import payload_health
from contrail.operators.history import union_snapshots
from contrail.operators.observations import zone_run_status
from contrail.operators.positions import quarantine_summary, quarantined
from contrail.functions.calendar import run_date
from contrail.plans.reports import backfill_reports
from contrail.plans.snapshots import read_snapshots, write_snapshots
from contrail.schemas import OBSERVATIONS
from contrail.sources.tables import attempt


def _replace_days(df: DataFrame, path: str) -> None:
    """Write ``df`` by run date, replacing only the run dates it holds."""
    (
        df.hint("rebalance", "run_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(path)
    )


def build_and_store(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Run the whole observation build over the landed tables under ``root``.

    Writes under ``out_dir``; a rerun replaces only the runs (history) and run
    dates (quarantine, status) present in its input:

    - ``quarantine/``: invalid position records with the first rule they break;
    - ``built/``: the enriched observations of this build, in a few large files;
    - ``observations/``: the history, partitioned by zone, snapshot date and run,
      written from those files (a rerun of a run replaces only that run);
    - ``zone_status/``: stored, empty or failed per run and polled zone.

    Returns the observations of this build.
    """
    landed = Landed(spark, root)
    t = landed.tables
    _replace_days(
        quarantined(t.positions).withColumn("run_date", run_date(F.col("run_id"))), f"{out_dir}/quarantine"
    )
    built_path = f"{out_dir}/built/{uuid.uuid4().hex[:12]}"
    landed.observations().write.parquet(built_path)
    built = spark.read.schema(OBSERVATIONS).parquet(built_path)
    write_snapshots(built, f"{out_dir}/observations", t.positions.select("run_id"))
    status = zone_run_status(built, t.positions, t.fetch_errors, landed.zones())
    _replace_days(status.withColumn("run_date", run_date(F.col("run_id"))), f"{out_dir}/zone_status")
    return built


def build_summary(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """One row of counts on the stored build: records quarantined, detail documents
    and how many of them could not be parsed, observations stored, zones failed."""
    t = Landed(spark, root).tables
    health = payload_health(t.flight_details)
    return spark.range(1).select(
        quarantine_summary(t.positions).select(F.coalesce(F.sum("n_records"), F.lit(0))).scalar().alias("n_quarantined"),
        health.select("n_documents").scalar().alias("n_documents"),
        health.select("n_unparsable").scalar().alias("n_unparsable"),
        read_snapshots(spark, f"{out_dir}/observations").select(F.count(F.lit(1))).scalar().alias("n_observations"),
        spark.read.parquet(f"{out_dir}/zone_status").select(F.count_if(F.col("status") == "failed")).scalar().alias("n_failed_zones"),
    )


def extract_and_report(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The whole scheduled chain: build the observations, then answer every month over old and new history.

    ``out_dir`` is the folder of one scheduled run. Its steps are stored there,
    and a run that is started again goes on after the last step that finished:

    - ``build/``: what ``build_and_store`` writes;
    - ``stored/``: the number of observations per zone, once all of that is there;
    - ``reports/answers`` and ``reports/reports``: the answers, and one text report for each month.

    Returns (year, month_name, question, group_key, name, value).
    """
    stored_path, built = attempt(spark, f"{out_dir}/stored")
    if built:
        observations = read_snapshots(spark, f"{out_dir}/build/observations")
    else:
        observations = build_and_store(spark, root, f"{out_dir}/build")
        observations.groupBy("zone_name").count().write.parquet(stored_path)
    history = union_snapshots(Landed(spark, root).history_lines(), observations)
    return backfill_reports(spark, history, f"{out_dir}/reports")
