"""Enriched flight observations and the reports computed directly from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import calendar
from contrail.operators.enrich import (
    assign_zones,
    join_airline,
    join_details,
    join_route_airports,
    with_route_distance,
)
from contrail.operators.positions import first_record_per_run
from contrail.operators.ranking import rank_within_groups
from contrail.schemas import OBSERVATION_COLUMNS


def located_records(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Each run's first record of a flight, once per polled zone containing it.

    These are the rows of the observations before any lookup: jobs that need
    only ids, times, flags and zones start here and skip the enrichment.
    """
    return assign_zones(first_record_per_run(positions), zones)


def build_observations(
    positions: DataFrame,
    details: DataFrame,
    zones: DataFrame,
    airline_names: DataFrame,
    airports: DataFrame,
) -> DataFrame:
    """Valid records (lowest seq per run and flight) enriched and placed in zones.

    ``details`` is the parsed detail table (one row per run and flight, see
    ``scan_details``), ``zones`` the polled zone catalogue, ``airline_names`` the resolved
    directory (one name per ICAO code) and ``airports`` the airport lookup
    (code, continent, coordinates).

    Plan: one shuffle of the records on (run_id, flight id) keeps each
    run's first sighting of a flight, with a rank-1 limit applied before the
    shuffle. Zone placement is a broadcast range join. The snapshot time per
    (run, zone) is a partial aggregate over the placed records, taken before
    any lookup so that its branch only re-reads narrow record columns, and
    joined back. The detail documents are deduplicated on the same key as the
    records, and every dimension is a broadcast lookup.
    """
    placed = placed_records(positions, zones)
    return enrich_located(placed, details, airline_names, airports).select(*OBSERVATION_COLUMNS)


def placed_records(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Placed records with the snapshot time of their (run, zone): observations before lookups."""
    located = located_records(positions, zones)
    snapshots = located.groupBy("run_id", "zone_name").agg(
        F.min_by("observed_at", "seq").alias("snapshot_at")
    )
    return located.join(snapshots, ["run_id", "zone_name"], "left")


def enrich_located(located: DataFrame, details: DataFrame, airline_names: DataFrame, airports: DataFrame) -> DataFrame:
    """Placed records with detail fields, airline, route continents and distance.

    Jobs that do not need snapshot times call this on the placed records
    directly: Spark cannot drop a left-outer join it cannot prove unique, so
    leaving the snapshot join out is up to the caller.
    """
    enriched = join_details(located, details)
    enriched = join_airline(enriched, airline_names)
    return with_route_distance(join_route_airports(enriched, airports))


def with_calendar_keys(df: DataFrame, ts: str = "snapshot_at") -> DataFrame:
    """Year, English month name, day and the stamps used in file names."""
    t = F.col(ts)
    return df.select(
        "*",
        F.year(t).alias("year"),
        calendar.month_name(t).alias("month_name"),
        F.dayofmonth(t).alias("day"),
        calendar.ymd(t).alias("ymd"),
        calendar.stamp(t).alias("stamp"),
        calendar.legacy_file_name(t).alias("legacy_file"),
    )


def snapshot_time(observations: DataFrame) -> DataFrame:
    """Each (run, zone) snapshot dated by its lowest-seq row, with calendar keys."""
    snapshots = observations.groupBy("run_id", "zone_name").agg(
        F.min_by("observed_at", "seq").alias("snapshot_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return with_calendar_keys(snapshots)


def cap_per_zone(observations: DataFrame, limit: int | None = 10) -> DataFrame:
    """At most ``limit`` rows per (run, zone), lowest seq first; None keeps all.

    With a limit, Spark applies the rank filter inside each partition before
    the shuffle, so a crowded zone never moves more than ``limit`` rows per
    partition. Without one, every row is ranked by a distributed row number
    that never gathers a zone into one task.
    """
    rows = observations.select("seq", "zone_name", "run_id", "flight_id")
    if limit is None:
        return rank_within_groups(rows, ["run_id", "zone_name"], "seq")
    by_seq = Window.partitionBy("run_id", "zone_name").orderBy("seq")
    return rows.withColumn("rank", F.row_number().over(by_seq)).where(F.col("rank") <= limit)


def zone_overlap_flights(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Records in two polled zones at once, per unordered zone pair.

    ``records`` are the records observations are built from (the first per
    run and flight). Each record's set of zones is computed where it lies,
    against the zone boxes passed as one scalar array (the polled catalogue
    is a handful of boxes), so no record is shuffled; only the pairs, at most
    a few per record, reach the final aggregate.
    """
    boxes = zones.select(F.collect_list(F.struct("zone_name", "south", "north", "west", "east"))).scalar()
    lat, lon = F.col("latitude"), F.col("longitude")
    inside = F.filter("boxes", lambda z: lat.between(z["south"], z["north"]) & lon.between(z["west"], z["east"]))
    per_record = records.select("seq", "flight_id", "latitude", "longitude", boxes.alias("boxes")).select(
        "seq", "flight_id", F.array_sort(F.transform(inside, lambda z: z["zone_name"])).alias("zones")
    )
    pairs = F.flatten(
        F.transform(
            "zones",
            lambda a, i: F.transform(
                F.slice("zones", i + 2, F.size("zones")),
                lambda b: F.struct(a.alias("zone_a"), b.alias("zone_b")),
            ),
        )
    )
    return (
        per_record.where(F.size("zones") > 1)
        .select("seq", "flight_id", F.inline(pairs))
        .groupBy("zone_a", "zone_b")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("flight_id").alias("n_flights"))
    )


def zone_run_status(
    observations: DataFrame, positions: DataFrame, fetch_errors: DataFrame, zones: DataFrame
) -> DataFrame:
    """Per run and polled zone: 'failed', 'ok' or 'empty', with the counts behind it.

    The zone names come in as a scalar subquery (the catalogue is a handful of
    rows), so the run x zone grid is an explode rather than a cross join.
    """
    runs = positions.select("run_id").union(fetch_errors.select("run_id")).distinct()
    zone_names = zones.select(F.array_sort(F.collect_list("zone_name"))).scalar()
    grid = runs.select("run_id", F.explode(zone_names).alias("zone_name"))
    stored = observations.groupBy("run_id", "zone_name").agg(F.count(F.lit(1)).alias("n_records"))
    failed = fetch_errors.groupBy("run_id", "zone_name").agg(F.count(F.lit(1)).alias("n_errors"))
    counted = (
        grid.join(stored, ["run_id", "zone_name"], "left")
        .join(failed, ["run_id", "zone_name"], "left")
        .fillna(0, subset=["n_records", "n_errors"])
    )
    status = (
        F.when(F.col("n_errors") > 0, "failed").when(F.col("n_records") > 0, "ok").otherwise("empty")
    )
    return counted.select("run_id", "zone_name", status.alias("status"), "n_records", "n_errors")


def zone_daily_status_summary(status: DataFrame) -> DataFrame:
    """Runs per zone and run date that stored rows, came back empty or failed."""
    return (
        status.withColumn("day", calendar.run_date(F.col("run_id")))
        .groupBy("zone_name", "day")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.count_if(F.col("status") == "ok").alias("n_ok"),
            F.count_if(F.col("status") == "empty").alias("n_empty"),
            F.count_if(F.col("status") == "failed").alias("n_failed"),
        )
    )


LATEST_STATE_COLUMNS = [
    "seq", "run_id", "observed_at", "zone_name", "on_ground", "airline",
    "model", "departed_at", "arrived_at", "distance_km",
]


def latest_state_order() -> F.Column:
    """Smallest for the newest row: greatest observed_at, then seq, then smallest zone."""
    return F.struct(
        (-F.unix_micros("observed_at")).alias("t"), (-F.col("seq")).alias("s"), F.col("zone_name").alias("z")
    )


def latest_flight_state(observations: DataFrame) -> DataFrame:
    """One row per flight from its newest observation, plus its record count."""
    newest = F.min_by(F.struct(*LATEST_STATE_COLUMNS), latest_state_order())
    return (
        observations.groupBy("flight_id")
        .agg(newest.alias("s"), F.count_distinct("seq").alias("n_records"))
        .select("flight_id", *[F.col(f"s.{c}").alias(c) for c in LATEST_STATE_COLUMNS], "n_records")
    )


def newest_sightings(located: DataFrame) -> DataFrame:
    """The newest placed record of each flight, and the number of its records."""
    newest = F.min_by(F.struct(*located.columns), latest_state_order())
    return (
        located.groupBy("flight_id")
        .agg(newest.alias("newest"), F.count_distinct("seq").alias("n_records"))
        .select("newest.*", "n_records")
    )


def zone_hourly_traffic(observations: DataFrame) -> DataFrame:
    """Rows, distinct flights and airborne rows per zone and UTC hour."""
    return observations.groupBy("zone_name", F.date_trunc("hour", "observed_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("flight_id").alias("n_flights"),
        F.count_if(F.col("on_ground") == 0).alias("n_airborne"),
    )


def airline_daily_activity(observations: DataFrame) -> DataFrame:
    """Distinct flights and records per named airline and UTC day."""
    return (
        observations.where(F.col("airline").isNotNull())
        .groupBy("airline", F.to_date("observed_at").alias("day"))
        .agg(F.count_distinct("flight_id").alias("n_flights"), F.count_distinct("seq").alias("n_records"))
    )


def distinct_flights_approx(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct flights per zone and UTC day.

    A relative standard deviation of 1% keeps estimates well inside 5% while
    each group's sketch stays a few kilobytes, however large the group.
    """
    return observations.groupBy("zone_name", F.to_date("observed_at").alias("day")).agg(
        F.approx_count_distinct("flight_id", rsd).cast("double").alias("approx_flights")
    )


def airline_zone_share(observations: DataFrame) -> DataFrame:
    """Each airline's share of a zone's observations per snapshot month.

    Unnamed operators form their own (NULL) group and count toward the
    zone's total. The share is taken over the aggregated counts, a few rows
    per zone and airline.
    """
    snap = F.col("snapshot_at")
    counts = observations.groupBy(
        F.year(snap).alias("year"), F.month(snap).alias("month"), "zone_name", "airline"
    ).agg(F.count(F.lit(1)).alias("n"))
    zone_total = F.sum("n").over(Window.partitionBy("year", "month", "zone_name"))
    return counts.select("year", "month", "zone_name", "airline", "n", (F.col("n") / zone_total).alias("share"))
