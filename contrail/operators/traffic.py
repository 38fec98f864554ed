"""Route, airport and flight-level reports over valid landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.geo import great_circle_km
from contrail.operators.details import latest_per_flight
from contrail.operators.positions import valid_records
from contrail.operators.ranking import running_totals


def _route_known() -> F.Column:
    return (F.col("origin_airport_iata") != "") & (F.col("destination_airport_iata") != "")


def first_record_per_flight(positions: DataFrame) -> DataFrame:
    """Per flight id, the fields of its lowest-seq valid record (partial aggregate)."""
    first = F.min_by(
        F.struct("seq", "airline_icao", "origin_airport_iata", "destination_airport_iata"), "seq"
    )
    return (
        valid_records(positions)
        .groupBy(F.col("id").alias("flight_id"))
        .agg(first.alias("r"))
        .select("flight_id", "r.*")
    )


def route_traffic(positions: DataFrame) -> DataFrame:
    """Records and distinct flights per (origin, destination) code pair, codes as sent.

    Grouping first by (route, flight) spreads a busy route over many tasks;
    the second aggregate only sums per-flight counts.
    """
    per_flight = (
        valid_records(positions)
        .where(_route_known())
        .groupBy(
            F.col("origin_airport_iata").alias("origin"),
            F.col("destination_airport_iata").alias("destination"),
            "id",
        )
        .agg(F.count_distinct("seq").alias("n"))
    )
    return per_flight.groupBy("origin", "destination").agg(
        F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_flights")
    )


def top_routes(routes: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest routes by distinct flights, ranked 1..k."""
    order = [F.col("n_flights").desc(), F.col("n_records").desc(), F.col("origin").asc(), F.col("destination").asc()]
    best = routes.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "origin", "destination", "n_flights", "n_records",
    )


def busiest_airports(positions: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The k airports touched by the most distinct flights, as origin or destination."""
    known = airports.select("iata").distinct()
    touches = valid_records(positions).select(
        "id", F.explode(F.array("origin_airport_iata", "destination_airport_iata")).alias("iata")
    )
    counts = (
        touches.join(known, "iata", "left_semi")
        .groupBy("iata")
        .agg(F.count_distinct("id").alias("n_flights"))
    )
    order = [F.col("n_flights").desc(), F.col("iata").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "iata", "n_flights")


def airport_daily_departures(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Flights actually departing each origin airport per UTC day."""
    departures = latest_per_flight(details, "departure_epoch").select("flight_id", "departure_epoch")
    origins = first_record_per_flight(positions).where(F.col("origin_airport_iata") != "")
    return (
        departures.join(origins, "flight_id")
        .groupBy(
            F.col("origin_airport_iata").alias("origin"),
            F.to_date(F.timestamp_seconds("departure_epoch")).alias("day"),
        )
        .agg(F.count(F.lit(1)).alias("n_flights"))
    )


def route_duration_stats(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Block time per route from each flight's latest complete detail document."""
    durations = latest_per_flight(details, "departure_epoch", "arrival_epoch").select(
        "flight_id", (F.col("arrival_epoch") - F.col("departure_epoch")).alias("duration_s")
    )
    routes = first_record_per_flight(positions).where(_route_known())
    return (
        durations.join(routes, "flight_id")
        .groupBy(
            F.col("origin_airport_iata").alias("origin"),
            F.col("destination_airport_iata").alias("destination"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.avg("duration_s").alias("mean_duration_s"),
            F.min("duration_s").alias("min_duration_s"),
            F.max("duration_s").alias("max_duration_s"),
        )
    )


def delay_by_airline(positions: DataFrame, details: DataFrame, airline_names: DataFrame) -> DataFrame:
    """Departure delay against schedule per airline, each flight once."""
    delays = latest_per_flight(details, "departure_epoch", "sched_departure_epoch").select(
        "flight_id", (F.col("departure_epoch") - F.col("sched_departure_epoch")).alias("delay_s")
    )
    names = airline_names.select(F.col("icao").alias("airline_icao"), F.col("name").alias("airline"))
    operators = first_record_per_flight(positions).join(names, "airline_icao", "left")
    return (
        delays.join(operators.select("flight_id", "airline"), "flight_id", "left")
        .groupBy("airline")
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.avg("delay_s").alias("mean_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )


def _records_by_flight(positions: DataFrame) -> DataFrame:
    """Valid records, one per seq.

    Copies of a record are dropped with a partial aggregate, so even a record
    repeated a great many times leaves each task as one row before the
    per-flight step shuffles by flight.
    """
    return valid_records(positions).dropDuplicates(["id", "seq"])


def flight_tracks(positions: DataFrame) -> DataFrame:
    """First and last sighting, record and run counts and top altitude per flight."""
    observed = F.timestamp_seconds("time")
    return _records_by_flight(positions).groupBy(F.col("id").alias("flight_id")).agg(
        F.min(observed).alias("first_seen"),
        F.max(observed).alias("last_seen"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_if(F.col("on_ground") == 0).alias("n_airborne"),
        F.max("altitude").alias("max_altitude_ft"),
    )


def speed_anomalies(positions: DataFrame, max_kmh: float = 1500.0) -> DataFrame:
    """Consecutive sightings of a flight implying a ground speed above ``max_kmh``.

    The pairs come from a window over each flight's records. A flight id
    names one flight, seen about once per two-hour poll while it flies, and
    copies are removed map-side first, so each window holds a handful of rows.
    """
    track = Window.partitionBy("id").orderBy("time", "seq")
    pairs = _records_by_flight(positions).select(
        F.col("id").alias("flight_id"),
        F.col("seq").alias("seq_from"),
        F.lead("seq").over(track).alias("seq_to"),
        (F.lead("time").over(track) - F.col("time")).alias("seconds"),
        great_circle_km(
            F.col("latitude"), F.col("longitude"),
            F.lead("latitude").over(track), F.lead("longitude").over(track),
        ).alias("km"),
    )
    moving = pairs.where(F.col("seconds") > 0).withColumn("speed_kmh", F.col("km") / (F.col("seconds") / 3600.0))
    return moving.where(F.col("speed_kmh") > max_kmh)


def unmatched_codes(positions: DataFrame, directory: DataFrame, airports: DataFrame) -> DataFrame:
    """Airline and airport codes the dimensions cannot resolve, with their reach."""
    valid = valid_records(positions)
    known_airlines = directory.select(F.col("ICAO").alias("code")).distinct()
    known_airports = airports.select(F.col("iata").alias("code")).distinct()
    airline_codes = valid.select(F.lit("airline").alias("kind"), F.col("airline_icao").alias("code"), "seq", "id")
    airport_codes = valid.select(
        F.lit("airport").alias("kind"),
        F.explode(F.array_distinct(F.array("origin_airport_iata", "destination_airport_iata"))).alias("code"),
        "seq",
        "id",
    )
    unknown = airline_codes.where(F.col("code") != "").join(known_airlines, "code", "left_anti").unionByName(
        airport_codes.where(F.col("code") != "").join(known_airports, "code", "left_anti")
    )
    return unknown.groupBy("kind", "code").agg(
        F.count_distinct("seq").alias("n_records"), F.count_distinct("id").alias("n_flights")
    )


def fetch_error_summary(fetch_errors: DataFrame) -> DataFrame:
    """Failed zone fetches per zone and UTC day; retries counted apart from runs."""
    return fetch_errors.groupBy("zone_name", F.to_date("occurred_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_errors"),
        F.count_distinct("run_id").alias("n_runs"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )


def flight_times(positions: DataFrame, details: DataFrame) -> DataFrame:
    """(flight_id, airline_icao, departure, arrival): when each flight took place, in epoch seconds.

    Actual times come from the flight's newest detail document that has them;
    without any, the first and last airborne sighting stand in. The airline
    code is that of the flight's lowest-seq record.
    """
    in_air = F.when(F.col("on_ground") == 0, F.col("time"))
    seen = valid_records(positions).groupBy(F.col("id").alias("flight_id")).agg(
        F.min_by("airline_icao", "seq").alias("airline_icao"), F.min(in_air).alias("first_seen"), F.max(in_air).alias("last_seen")
    )
    newest = lambda field: F.max_by(field, F.when(F.col(field).isNotNull(), F.struct("fetched_at", "run_id"))).alias(field)
    known = details.groupBy("flight_id").agg(newest("departure_epoch"), newest("arrival_epoch"))
    return seen.join(known, "flight_id", "left").select(
        "flight_id", "airline_icao", F.coalesce("departure_epoch", "first_seen").alias("departure"),
        F.coalesce("arrival_epoch", "last_seen").alias("arrival"),
    )


def peak_flights_in_progress(flights: DataFrame) -> DataFrame:
    """(airline, n_flights, peak_at): the most flights of each airline in progress at once, and since when.

    ``flights`` has ``airline``, ``departure`` and ``arrival`` in epoch seconds,
    both inclusive; flights that lack one, or arrive before they depart, are left
    out, and flights without airline form one group. Each departure adds one and
    each arrival takes one away in the next second. These steps are added up per
    second before they are shuffled, and then in slices of each airline's time,
    so an airline with most of the flights is spread over many tasks.
    """
    flown = flights.where(F.col("departure") <= F.col("arrival"))
    step = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    steps = flown.select("airline", F.inline(F.array(step(F.col("departure"), 1), step(F.col("arrival") + 1, -1))))
    steps = steps.groupBy("airline", "at").agg(F.sum("change").alias("change"))
    totals = running_totals(steps, ["airline"], "at", "change", "n_flights")
    best = F.max(F.struct("n_flights", (-F.col("at")).alias("neg_at"))).alias("best")
    return totals.groupBy("airline").agg(best).select(
        "airline", "best.n_flights", F.timestamp_seconds(-F.col("best.neg_at")).alias("peak_at")
    )
