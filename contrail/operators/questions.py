"""The five monthly questions and their inputs, over cleaned history rows.

Each function takes rows in the clean_snapshot_rows shape. The single-answer
functions here state each question plainly; ``answers`` computes all of them
in one pass for the monthly report and its incremental refresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import enable_checkpoints


def _airborne() -> Column:
    return F.col("on_ground") == 0


def _regional() -> Column:
    """Both continents known and equal (Americas already merged)."""
    return F.col("origin_continent").isNotNull() & (F.col("origin_continent") == F.col("destination_continent"))


def _top_one(counts: DataFrame, name: str) -> DataFrame:
    """The row with the largest n; ties to the smallest name (binary order)."""
    return counts.orderBy(F.col("n").desc(), F.col(name).asc()).limit(1)


def airborne_by_airline(rows: DataFrame) -> DataFrame:
    """Question 1 input: airborne rows per named airline."""
    return (
        rows.where(_airborne() & F.col("airline").isNotNull())
        .groupBy("airline")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_airline(rows: DataFrame) -> DataFrame:
    """Question 1: the airline with the most airborne observations."""
    return _top_one(airborne_by_airline(rows), "airline")


def airborne_by_airline_latest(rows: DataFrame) -> DataFrame:
    """Question 1 counting flights: each flight by its newest timed row."""
    newest = F.max_by(
        F.struct("on_ground", "airline"), F.struct("observed_at", "file_path", "line_no")
    )
    latest = rows.where(F.col("observed_at").isNotNull()).groupBy("flight_id").agg(newest.alias("s"))
    return (
        latest.where((F.col("s.on_ground") == 0) & F.col("s.airline").isNotNull())
        .groupBy(F.col("s.airline").alias("airline"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def regional_by_airline(rows: DataFrame, airborne_only: bool = False) -> DataFrame:
    """Question 2 input: regional rows per continent and airline.

    n counts rows with a named airline, so the NULL-airline group has n = 0.
    """
    return (
        rows.where(_regional() & _airborne() if airborne_only else _regional())
        .groupBy(F.col("origin_continent").alias("continent"), "airline")
        .agg(F.count("airline").alias("n"))
    )


def top_regional_airline(rows: DataFrame, airborne_only: bool = False) -> DataFrame:
    """Question 2: per continent every airline tied for the most regional rows.

    The rank runs over the aggregated counts, a few rows per continent.
    """
    by_count = Window.partitionBy("continent").orderBy(F.col("n").desc())
    return (
        regional_by_airline(rows, airborne_only)
        .withColumn("rank", F.rank().over(by_count))
        .where(F.col("rank") == 1)
    )


def gap_seconds() -> Column:
    """Departure minus arrival in whole seconds; NULL when either is unknown."""
    return F.unix_seconds("departed_at") - F.unix_seconds("arrived_at")


def time_gap_counts(rows: DataFrame) -> DataFrame:
    """Airborne rows per value of departure minus arrival (NULL group included)."""
    return rows.where(_airborne()).groupBy(gap_seconds().alias("gap_s")).agg(F.count(F.lit(1)).alias("n"))


def longest_flight(rows: DataFrame) -> DataFrame:
    """Question 3: the airborne flight with the longest actual journey time."""
    timed = rows.where(_airborne() & F.col("departed_at").isNotNull() & F.col("arrived_at").isNotNull())
    best = timed.select(
        "flight_id", (F.unix_seconds("arrived_at") - F.unix_seconds("departed_at")).alias("duration_s")
    )
    return best.orderBy(F.col("duration_s").desc(), F.col("flight_id").asc()).limit(1)


def longest_flight_by_distance(rows: DataFrame) -> DataFrame:
    """Question 3 by distance: the airborne row with the longest measured journey."""
    measured = rows.where(_airborne() & (F.col("distance_km") > 0)).select("flight_id", "distance_km")
    return measured.orderBy(F.col("distance_km").desc(), F.col("flight_id").asc()).limit(1)


def mean_distance_by(rows: DataFrame, column: str) -> DataFrame:
    """Question 4: mean non-zero distance per continent (NULL group included)."""
    return (
        rows.where(F.col("distance_km") != 0)
        .groupBy(F.col(column).alias("continent"))
        .agg(F.avg("distance_km").alias("mean_km"), F.count(F.lit(1)).alias("n"))
    )


def flights_by_manufacturer(rows: DataFrame, airborne_only: bool = False) -> DataFrame:
    """Question 5 input: rows per manufacturer (grounded rows count by default)."""
    keep = F.col("manufacturer").isNotNull()
    if airborne_only:
        keep = keep & _airborne()
    return rows.where(keep).groupBy("manufacturer").agg(F.count(F.lit(1)).alias("n"))


def top_manufacturer(rows: DataFrame, airborne_only: bool = False) -> DataFrame:
    """Question 5: the manufacturer with the most observations."""
    return _top_one(flights_by_manufacturer(rows, airborne_only), "manufacturer")


def column_maxima(rows: DataFrame) -> DataFrame:
    """Each column's maximum taken separately, as the earlier headlines did.

    The name and the count may come from different rows; this reproduces the
    published headline values, not a leader.
    """
    named = lambda source, name, when: F.when(when & name.isNotNull(), F.struct(F.lit(source).alias("source"), name.alias("name")))
    both = F.array(named("airline", F.col("airline"), _airborne()), named("manufacturer", F.col("manufacturer"), F.lit(True)))
    counts = rows.select(F.inline(F.array_compact(both))).groupBy("source", "name").agg(F.count(F.lit(1)).alias("n"))
    of = lambda source, column: F.max(F.when(F.col("source") == source, F.col(column)))
    best = lambda source: F.struct(F.lit(source).alias("source"), of(source, "name").alias("max_name"), of(source, "n").alias("max_n"))
    return counts.agg(F.array(best("airline"), best("manufacturer")).alias("maxima")).select(F.inline("maxima"))


def continent_flow_matrix(rows: DataFrame) -> DataFrame:
    """Rows per origin and destination continent pair, NULLs as their own groups."""
    flows = rows.groupBy("origin_continent", "destination_continent").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_airborne()).alias("n_airborne"),
    )
    return flows.withColumn("regional", F.coalesce(_regional(), F.lit(False)))


def distance_percentiles_approx(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile distance per origin continent.

    With accuracy 10,000 the rank error is at most n / 10,000 per group, and
    each group's sketch has a fixed size.
    """
    q = F.percentile_approx("distance_km", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.where(F.col("distance_km") != 0)
        .groupBy(F.col("origin_continent").alias("continent"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "continent",
            "n",
            F.col("q")[0].alias("p50_km"),
            F.col("q")[1].alias("p90_km"),
            F.col("q")[2].alias("p99_km"),
        )
    )


def monthly_top_airline_trend(rows: DataFrame) -> DataFrame:
    """Question 1 for every month of the history at once."""
    per_airline = rows.groupBy("year", "month_name", F.when(_airborne(), F.col("airline")).alias("airline")).agg(F.count(F.lit(1)).alias("n"))
    named = F.col("airline").isNotNull()
    leader = F.min_by(F.struct("airline", "n"), F.when(named, F.struct((-F.col("n")).alias("neg_n"), F.col("airline"))))
    months = per_airline.groupBy("year", "month_name").agg(
        leader.alias("top"), F.coalesce(F.sum(F.when(named, F.col("n"))), F.lit(0)).alias("n_airborne")
    )
    return months.select("year", "month_name", F.col("top.airline").alias("airline"), F.col("top.n").alias("n"), "n_airborne")


# ---------------------------------------------------------------------------
# All monthly answers in one pass.
#
# Every row contributes to at most six (question, key) cells; the cells are
# exploded and aggregated once, so the month is read and cleaned a single
# time. The aggregated cells are a few rows per airline, continent and
# manufacturer, and the final ranking runs on them alone. The same cells are
# the state of the incremental refresh.

QUESTIONS = (
    "top_airline",
    "top_regional_airline",
    "longest_flight",
    "mean_distance_origin",
    "mean_distance_destination",
    "top_manufacturer",
)


def _cell(question: str, when: Column, key1: Column, key2: Column, count: Column) -> Column:
    return F.when(
        when,
        F.struct(
            F.lit(question).alias("question"),
            key1.cast("string").alias("k1"),
            key2.cast("string").alias("k2"),
            count.cast("long").alias("n"),
        ),
    )


def _contributions(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """One row for each cell ``c`` that a row counts in, with its distance and its journey."""
    none = F.lit(None).cast("string")
    one = F.lit(1)
    timed = _airborne() & F.col("departed_at").isNotNull() & F.col("arrived_at").isNotNull()
    measured = F.col("distance_km") != 0
    cells = F.array(
        _cell("top_airline", _airborne() & F.col("airline").isNotNull(), F.col("airline"), none, one),
        _cell("top_regional_airline", _regional(), F.col("origin_continent"), F.col("airline"),
              F.col("airline").isNotNull().cast("int")),
        _cell("longest_flight", timed, none, none, one),
        _cell("mean_distance_origin", measured, F.col("origin_continent"), none, one),
        _cell("mean_distance_destination", measured, F.col("destination_continent"), none, one),
        _cell("top_manufacturer", F.col("manufacturer").isNotNull(), F.col("manufacturer"), none, one),
    )
    duration = F.unix_seconds("arrived_at") - F.unix_seconds("departed_at")
    return rows.select(
        *keys,
        F.explode(F.filter(cells, lambda c: c.isNotNull())).alias("c"),
        "distance_km",
        F.struct((-duration).alias("neg_duration"), F.col("flight_id")).alias("journey"),
    )


def answer_cells(rows: DataFrame, *keys: str) -> DataFrame:
    """Per (keys, question, k1, k2): counts, distance sums and the best journey."""
    is_longest = F.col("c.question") == "longest_flight"
    return _contributions(rows, *keys).groupBy(
        *keys, F.col("c.question").alias("question"), F.col("c.k1").alias("k1"), F.col("c.k2").alias("k2")
    ).agg(
        F.sum("c.n").alias("n"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("distance_km").alias("distance_sum"),
        F.min(F.when(is_longest, F.col("journey"))).alias("journey"),
    )


def signed_answer_cells(rows: DataFrame, sign: Column) -> DataFrame:
    """Per (question, k1, k2): counts and distance sums, each row counting as ``sign``.

    Unlike those of ``answer_cells``, these can be added up and taken back. So
    each journey has a cell of its own, with the flight and the negative duration.
    """
    is_longest, s = F.col("c.question") == "longest_flight", F.col("sign")
    return _contributions(rows, sign.alias("sign")).groupBy(
        F.col("c.question").alias("question"),
        F.when(is_longest, F.col("journey.flight_id")).otherwise(F.col("c.k1")).alias("k1"),
        F.when(is_longest, F.col("journey.neg_duration").cast("string")).otherwise(F.col("c.k2")).alias("k2"),
    ).agg(F.sum(F.col("c.n") * s).alias("n"), F.sum(s).alias("rows"), F.sum(F.col("distance_km") * s).alias("distance_sum"))


def totalled_cells(signed: DataFrame) -> DataFrame:
    """Summed ``signed_answer_cells`` in the shape of ``answer_cells``; cells without rows are gone."""
    is_longest = F.col("question") == "longest_flight"
    journey = F.when(is_longest, F.struct(F.col("k2").try_cast("long").alias("neg_duration"), F.col("k1").alias("flight_id")))
    cells = signed.where("rows > 0").select(
        "question", "n", "rows", "distance_sum", journey.alias("journey"),
        F.when(~is_longest, F.col("k1")).alias("k1"), F.when(~is_longest, F.col("k2")).alias("k2"),
    )
    return cells.groupBy("question", "k1", "k2").agg(
        F.sum("n").alias("n"), F.sum("rows").alias("rows"), F.sum("distance_sum").alias("distance_sum"), F.min("journey").alias("journey")
    )


def answers_from_cells(cells: DataFrame, *keys: str) -> DataFrame:
    """question, group_key, name, value per answer, from aggregated cells."""
    q = F.col("question")
    leader_order = Window.partitionBy(*keys, "question").orderBy(F.col("n").desc(), F.col("k1").asc())
    regional_order = Window.partitionBy(*keys, "question", "k1").orderBy(F.col("n").desc())
    tops = (
        cells.where(q.isin("top_airline", "top_manufacturer"))
        .withColumn("_r", F.row_number().over(leader_order))
        .where(F.col("_r") == 1)
        .select(*keys, "question", F.lit(None).cast("string").alias("group_key"),
                F.col("k1").alias("name"), F.col("n").cast("double").alias("value"))
    )
    regional = (
        cells.where(q == "top_regional_airline")
        .withColumn("_r", F.rank().over(regional_order))
        .where(F.col("_r") == 1)
        .select(*keys, "question", F.col("k1").alias("group_key"), F.col("k2").alias("name"),
                F.col("n").cast("double").alias("value"))
    )
    longest = cells.where(q == "longest_flight").select(
        *keys, "question", F.lit(None).cast("string").alias("group_key"),
        F.col("journey.flight_id").alias("name"), (-F.col("journey.neg_duration")).cast("double").alias("value"),
    )
    means = cells.where(q.isin("mean_distance_origin", "mean_distance_destination")).select(
        *keys, "question", F.col("k1").alias("group_key"), F.lit(None).cast("string").alias("name"),
        (F.col("distance_sum") / F.col("rows")).alias("value"),
    )
    return tops.unionByName(regional).unionByName(longest).unionByName(means)


def answers(rows: DataFrame, *keys: str) -> DataFrame:
    """All six kinds of monthly answer, per value of ``keys`` (e.g. the month).

    The cells are stored once, so ranking them never reads ``rows`` again.
    """
    enable_checkpoints(rows.sparkSession)
    return answers_from_cells(answer_cells(rows, *keys).checkpoint(), *keys)
