"""The monthly report: one month of history -> five answers -> a dated text report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.history import month_filter
from contrail.operators.questions import QUESTIONS, answers
from contrail.sources.tables import attempt


class EmptyMonthError(ValueError):
    """The requested month has no stored snapshot rows."""


def scan_month(history: DataFrame, year: int, month: int) -> DataFrame:
    """Rows whose snapshot folders name the month; fails clearly when there are none.

    The month is taken from the storage folders, never from the rows' own
    times. On a partitioned history the filter prunes folders; the emptiness
    check reads at most one row.
    """
    rows = history.where(month_filter(year, month))
    if rows.limit(1).count() == 0:
        raise EmptyMonthError(f"no snapshot rows stored for {year}-{month:02d}")
    return rows


def _section_rank() -> Column:
    rank = F.lit(None).cast("int")
    for i, q in enumerate(QUESTIONS):
        rank = F.when(F.col("question") == q, F.lit(i)).otherwise(rank)
    return rank


def _line_text() -> Column:
    """English wording of one answer row.

    Every line names the answer's group (when it has one), its name or
    'unknown', and its value: counts as integers, mean distances in km and
    the longest duration in hours, both to two decimals.
    """
    q = F.col("question")
    name = F.coalesce(F.col("name"), F.lit("unknown"))
    group = F.coalesce(F.col("group_key"), F.lit("unknown"))
    count = F.col("value").cast("long").cast("string")
    km = F.concat(F.format_string("%.2f", F.col("value")), F.lit(" km"))
    return (
        F.when(q == "top_airline",
               F.concat(F.lit("Airline with the most airborne observations: "), name,
                        F.lit(" ("), count, F.lit(")")))
        .when(q == "top_regional_airline",
              F.concat(F.lit("Leading regional airline in "), group, F.lit(": "), name,
                       F.lit(" ("), count, F.lit(" regional observations)")))
        .when(q == "longest_flight",
              F.concat(F.lit("Longest airborne flight: "), name, F.lit(" ("),
                       F.format_string("%.2f", F.col("value") / 3600.0), F.lit(" hours)")))
        .when(q == "mean_distance_origin",
              F.concat(F.lit("Mean distance of flights from "), group, F.lit(": "), km,
                       F.lit(" (name: "), name, F.lit(")")))
        .when(q == "mean_distance_destination",
              F.concat(F.lit("Mean distance of flights to "), group, F.lit(": "), km,
                       F.lit(" (name: "), name, F.lit(")")))
        .when(q == "top_manufacturer",
              F.concat(F.lit("Manufacturer with the most observations: "), name,
                       F.lit(" ("), count, F.lit(")")))
    )


def report_lines(answer_rows: DataFrame, *keys: str) -> DataFrame:
    """(keys..., section, line_no, line): one line per answer, numbered per section.

    Within a section lines follow group_key then name, NULLs first. The
    window runs over the answers, a few dozen rows per month.
    """
    order = Window.partitionBy(*keys, "question").orderBy(
        F.col("group_key").asc_nulls_first(), F.col("name").asc_nulls_first()
    )
    return answer_rows.select(
        *keys,
        F.col("question").alias("section"),
        F.row_number().over(order).alias("line_no"),
        _line_text().alias("line"),
        _section_rank().alias("_section_rank"),
    )


def write_report(lines: DataFrame, path: str) -> None:
    """Write the lines, in report order, to one text file under ``path``."""
    (
        lines.repartition(1)
        .sortWithinPartitions("_section_rank", "line_no")
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )


def report_path(report_dir: str, run_at: datetime) -> str:
    """``<report_dir>/<yyyyMMdd>/result<yyyyMMddHHmm>``, dated by the report run (UTC)."""
    return f"{report_dir}/{run_at:%Y%m%d}/result{run_at:%Y%m%d%H%M}"


def monthly_report(
    spark: SparkSession, history: DataFrame, year: int, month: int, report_dir: str, run_at: datetime
) -> DataFrame:
    """Answer the five questions for one month and store the report.

    The month is read and cleaned once: every answer comes from a single
    aggregation pass. The answers are stored next to the text report and read
    back, so the report and the returned rows come from one computation. The
    report folder is dated by ``run_at``, the time of the report run; a
    report of the same minute is never written over.
    """
    rows = scan_month(history, year, month)
    answers_path = f"{report_dir}/answers/{year}-{month:02d}-{run_at:%Y%m%d%H%M}"
    answers(rows).write.mode("errorifexists").parquet(answers_path)
    stored = spark.read.parquet(answers_path)
    write_report(report_lines(stored), report_path(report_dir, run_at))
    return stored.select("question", "group_key", "name", "value")


def backfill_reports(spark: SparkSession, history: DataFrame, report_dir: str) -> DataFrame:
    """Answers for every month of the history in one pass, one report per month.

    Months are independent groups of the same aggregation, so the history is
    read and cleaned once; each month's report lands in its own
    ``year=/month_name=`` folder. A backfill that was stopped goes on after its
    last finished step when it is started again with the same ``report_dir``.
    """
    answers_path, answered = attempt(spark, f"{report_dir}/answers")
    if not answered:
        answers(history, "year", "month_name").write.parquet(answers_path)
    stored = spark.read.parquet(answers_path)
    reports_path, reported = attempt(spark, f"{report_dir}/reports")
    if not reported:
        (
            report_lines(stored, "year", "month_name")
            .repartition("year", "month_name")
            .sortWithinPartitions("year", "month_name", "_section_rank", "line_no")
            .select("year", "month_name", "line")
            .write.partitionBy("year", "month_name")
            .text(reports_path)
        )
    return stored.select("year", "month_name", "question", "group_key", "name", "value")
