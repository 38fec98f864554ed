"""How the observations changed as records landed, one batch for each landing date.

A record that lands late can replace the one kept so far of its run and flight,
and can change the time that its run's snapshot is dated by. Both follow from the
dates on which records landed, so the whole log is worked out at once, without
building the observations of every date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.enrich import assign_zones
from contrail.operators.history import feed_history
from contrail.operators.observations import enrich_located
from contrail.operators.positions import valid_records
from contrail.operators.questions import answer_cells, answers_from_cells
from contrail.schemas import OBSERVATION_COLUMNS, OBSERVATIONS
from contrail.session import enable_checkpoints

#: A change log's rows: an observation, added to the history or taken back.
CHANGE_SCHEMA = "batch_date date, change string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATIONS.fields)


def sign() -> F.Column:
    """What a change counts: 1 for an added row, -1 for one taken back."""
    return F.when(F.col("change") == "add", 1).otherwise(-1)


def kept_records(positions: DataFrame) -> DataFrame:
    """Each record that was ever the first of its run and flight, with the dates ``since`` and ``until``.

    ``until`` is the date on which a record with a lower seq landed, or null.
    Copies of a record count from the earliest date.
    """
    landed = Window.partitionBy("run_id", "id").orderBy("since", "seq")
    earlier = F.min("seq").over(landed.rowsBetween(Window.unboundedPreceding, -1))
    valid = valid_records(positions).withColumn("since", F.to_date("landed_at"))
    best = valid.withColumn("earlier", earlier).where(F.col("earlier").isNull() | (F.col("seq") < F.col("earlier")))
    return best.select(
        "run_id", "seq", F.col("id").alias("flight_id"), F.timestamp_seconds("time").alias("observed_at"), "on_ground",
        "airline_icao", "origin_airport_iata", "destination_airport_iata", "latitude", "longitude",
        "since", F.lead("since").over(landed).alias("until"),
    )


def snapshot_times(placed: DataFrame) -> DataFrame:
    """(run_id, zone_name, valid_from, valid_to, snapshot_at): the time that each snapshot was dated by, over time.

    A run lands on a few dates, so only the first record of each pair of dates is looked at.
    """
    snapshot = ["run_id", "zone_name"]
    spans = placed.groupBy(*snapshot, "since", "until").agg(F.min(F.struct("seq", "observed_at")).alias("head"))
    days = spans.select(*snapshot, F.explode(F.array("since", "until")).alias("day")).where("day is not null").distinct()
    there = (F.col("since") <= F.col("day")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    heads = days.join(spans, snapshot).where(there).groupBy(*snapshot, "day").agg(F.min("head").alias("head"))
    by_day = Window.partitionBy(*snapshot).orderBy("day")
    dated = days.join(heads, [*snapshot, "day"], "left").select(*snapshot, "day", F.col("head.observed_at").alias("snapshot_at"))
    changed = F.lag("day").over(by_day).isNull() | ~F.col("snapshot_at").eqNullSafe(F.lag("snapshot_at").over(by_day))
    changed = dated.withColumn("changed", changed).where("changed")
    spans = changed.select(*snapshot, F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to"), "snapshot_at")
    return spans.where("snapshot_at is not null")


def observations_over_time(
    positions: DataFrame, details: DataFrame, zones: DataFrame, airline_names: DataFrame, airports: DataFrame
) -> DataFrame:
    """Every observation that there ever was, with the landing dates ``added`` and, unless it is still there, ``retracted``."""
    placed = assign_zones(kept_records(positions), zones)
    dated = placed.join(snapshot_times(placed), ["run_id", "zone_name"]).where(
        (F.col("valid_to").isNull() | (F.col("since") < F.col("valid_to")))
        & (F.col("until").isNull() | (F.col("valid_from") < F.col("until")))
    )
    enriched = enrich_located(dated, details, airline_names, airports)
    added, retracted = F.greatest("since", "valid_from"), F.least("until", "valid_to")
    return enriched.select(*OBSERVATION_COLUMNS, added.alias("added"), retracted.alias("retracted"))


def observation_changes(over_time: DataFrame) -> DataFrame:
    """Per landing date, the observations that it added to the history and those that it took back.

    Applied to an empty table in the order of ``batch_date``, the changes give
    exactly the observations of all positions. A row that stays the same gives none.
    """
    change = lambda day, name: F.struct(F.col(day).alias("batch_date"), F.lit(name).alias("change"))
    both = F.explode(F.array(change("added", "add"), change("retracted", "retract"))).alias("c")
    return over_time.select(both, *OBSERVATION_COLUMNS).where("c.batch_date is not null").select("c.*", *OBSERVATION_COLUMNS)


def answers_as_of_day(over_time: DataFrame, positions: DataFrame) -> DataFrame:
    """(as_of, year, month_name, question, group_key, name, value): the answers as they stood after each landing date.

    The rows are first added up per answer cell and pair of dates between which
    they were there. A cell's counts on each date are then running totals over
    dates. The longest flight can't be taken back from a total, so the best one
    of each pair of dates is looked at on every date between them.
    """
    enable_checkpoints(positions.sparkSession)
    month, cell = ["year", "month_name"], ["year", "month_name", "question", "k1", "k2"]
    cells = answer_cells(feed_history(over_time, "added", "retracted"), *month, "added", "retracted").checkpoint()
    days = positions.select(F.array_sort(F.collect_set(F.to_date("landed_at")))).scalar()
    sums = ["n", "rows", "distance_sum"]
    step = lambda day, sign: F.struct(F.col(day).alias("as_of"), *((sign * F.col(c)).alias(c) for c in sums))
    steps = cells.select(*cell, F.inline(F.array(step("added", 1), step("retracted", -1)))).where("as_of is not null")
    first = steps.groupBy(*cell).agg(F.min("as_of").alias("first")).withColumn("days", days)
    every = first.select(*cell, F.explode(F.filter("days", lambda d: d >= F.col("first"))).alias("as_of"), *(F.lit(0).alias(c) for c in sums))
    upto = Window.partitionBy(*cell).orderBy("as_of")
    totals = steps.unionByName(every).groupBy(*cell, "as_of").agg(*(F.sum(c).alias(c) for c in sums))
    totals = totals.select(*cell, "as_of", *(F.sum(c).over(upto).alias(c) for c in sums)).where("rows > 0")

    is_longest = F.col("question") == "longest_flight"
    there = lambda d: (d >= F.col("added")) & (F.col("retracted").isNull() | (d < F.col("retracted")))
    best = cells.where(is_longest).withColumn("days", days).select(*cell, "journey", F.explode(F.filter("days", there)).alias("as_of"))
    best = best.groupBy(*cell, "as_of").agg(F.min("journey").alias("journey"))
    of_day = totals.where(~is_longest).unionByName(best, allowMissingColumns=True)
    return answers_from_cells(of_day, "as_of", *month)
