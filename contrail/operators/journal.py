"""Reports by flight and aircraft: the flight journal, rotations, landings and filled tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.geo import EARTH_RADIUS_KM, great_circle_km
from contrail.session import enable_checkpoints

JOURNAL_FIELDS = {
    "registration": "registration", "model": "model_text", "sched_departure_at": "sched_departure_epoch",
    "sched_arrival_at": "sched_arrival_epoch", "departed_at": "departure_epoch", "arrived_at": "arrival_epoch",
}
#: Cells for the search of near airports, as chords of a sphere of radius 1: about 320 km, 2,500 km, and everywhere.
CELL_SIZES = (0.05, 0.4, 2.0)
#: Sightings further apart than this are not joined, and the time between filled positions, in seconds.
LONGEST_LEG, FILL_EVERY = 24 * 3600, 600


def flight_journal(records: DataFrame, details: DataFrame) -> DataFrame:
    """One row per flight, with what all its polls together say of it.

    ``records`` have completed route codes and ``airline``; ``details`` are the
    parsed documents of all runs. Each detail comes from the newest document
    that has it, so a later one without it never erases it; airline and route
    come from the first record that has them.
    """
    filled = lambda c: F.col(c).isNotNull() & (F.col(c).cast("string") != "")
    newest = lambda c, name: F.max_by(c, F.when(filled(c), F.struct("fetched_at", "run_id"))).alias(name)
    known = details.groupBy("flight_id").agg(*(newest(c, name) for name, c in JOURNAL_FIELDS.items()))
    first = lambda c, when: F.min_by(c, F.when(when, F.col("seq"))).alias(c)
    codes = ["origin_airport_iata", "destination_airport_iata"]
    seen = records.groupBy("flight_id").agg(
        first("airline", F.col("airline") != "N/A"), *(first(c, F.col(c).isNotNull()) for c in codes),
        F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"),
    )
    times = [F.timestamp_seconds(name).alias(name) for name in JOURNAL_FIELDS if name.endswith("_at")]
    return seen.join(known, "flight_id", "left").select(
        "flight_id", "airline", "registration", "model", *codes, *times, "first_seen", "last_seen"
    )


def aircraft_rotations(journal: DataFrame) -> DataFrame:
    """Each flight with the same aircraft's next one: time on the ground, and delays before and after.

    Flights without registration or departure time take no part. An aircraft
    flies a few times a day, so its flights are a small window.
    """
    flown = journal.where(F.col("registration").isNotNull() & F.col("departed_at").isNotNull())
    order = Window.partitionBy("registration").orderBy("departed_at", "flight_id")
    following = F.struct("flight_id", "departed_at", "sched_departure_at", "origin_airport_iata")
    pairs = flown.withColumn("next", F.lead(following).over(order)).where("next is not null")
    seconds = lambda later, earlier: F.unix_seconds(later) - F.unix_seconds(earlier)
    return pairs.select(
        "registration", "flight_id", F.col("next.flight_id").alias("next_flight_id"),
        seconds("next.departed_at", "arrived_at").alias("turnaround_s"),
        seconds("arrived_at", "sched_arrival_at").alias("arrival_delay_s"),
        seconds("next.departed_at", "next.sched_departure_at").alias("next_departure_delay_s"),
        (F.col("destination_airport_iata") == F.col("next.origin_airport_iata")).alias("same_airport"),
    )


def _on_sphere(latitude: Column, longitude: Column) -> list[Column]:
    """A place as a point of the sphere of radius 1."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def nearest_airports(points: DataFrame, airports: DataFrame, key: str) -> DataFrame:
    """(key, iata, km): the airport nearest to each point, however far; ties go to the smallest code.

    Space is cut into cubes, and each airport is entered in its own and the
    cubes around it. A point looks only into its own cube: an airport found no
    further than a cube's side is the nearest one. Points without one, far from
    all airports, look again in larger cubes.
    """
    enable_checkpoints(points.sparkSession)
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    found, left = None, points.select(key, "latitude", "longitude")
    for size in CELL_SIZES:
        cubes = lambda df: [F.floor(c / size) for c in _on_sphere(df.latitude, df.longitude)]
        placed = airports.select(
            F.col("iata"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
            *(c.alias(f"_{i}") for i, c in enumerate(cubes(airports))),
        )
        for i in range(3):
            placed = placed.withColumn("_step", F.explode(around)).withColumn(f"_{i}", F.col(f"_{i}") + F.col("_step")).drop("_step")
        asked = left.select("*", *(c.alias(f"_{i}") for i, c in enumerate(cubes(left))))
        km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        best = asked.join(placed, ["_0", "_1", "_2"], "left").groupBy(key, "latitude", "longitude").agg(
            F.min(F.when(F.col("iata").isNotNull(), F.struct(km.alias("km"), "iata"))).alias("best")
        ).checkpoint()
        chord = 2 * F.sin(F.col("best.km") / (2 * EARTH_RADIUS_KM))
        settled = F.coalesce(chord <= size * (1 - 1e-9), F.lit(False)) if size < CELL_SIZES[-1] else F.lit(True)
        part = best.where(settled).select(key, "best.iata", "best.km")
        found = part if found is None else found.unionByName(part)
        left = best.where(~settled).drop("best")
    return found


def landed_flights(records: DataFrame) -> DataFrame:
    """(flight_id, latitude, longitude): where each flight stood when last seen, if it had been seen in the air."""
    newest = F.max_by(F.struct("on_ground", "latitude", "longitude"), F.struct("observed_at", "seq")).alias("last")
    seen = records.groupBy("flight_id").agg(newest, F.min("on_ground").alias("least"))
    return seen.where("last.on_ground = 1 and least = 0").select("flight_id", "last.latitude", "last.longitude")


def landing_airports(records: DataFrame, journal: DataFrame, airports: DataFrame) -> DataFrame:
    """Where each landed flight came down, and whether that is another airport than planned."""
    located = airports.where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~F.isnan("latitude") & ~F.isnan("longitude")
    ).select("iata", "latitude", "longitude")
    near = nearest_airports(landed_flights(records), located, "flight_id")
    planned = journal.select("flight_id", F.col("destination_airport_iata").alias("planned_iata"))
    usable = located.select(F.col("iata").alias("planned_iata"), F.lit(True).alias("usable")).distinct()
    both = near.join(planned, "flight_id", "left").join(usable, "planned_iata", "left")
    diverted = F.when(F.col("usable"), F.col("iata") != F.col("planned_iata"))
    return both.select("flight_id", F.col("iata").alias("landed_iata"), "km", "planned_iata", diverted.alias("diverted"))


def fill_tracks(records: DataFrame) -> DataFrame:
    """(flight_id, position_at, latitude, longitude) at every full ten minutes between a flight's sightings.

    Positions follow the shorter great-circle arc at even speed. Sightings more
    than a day apart are not joined. A flight's sightings are a small window.
    """
    at = F.unix_seconds("observed_at")
    place = F.struct("seq", "latitude", "longitude")
    sightings = records.groupBy("flight_id", at.alias("t")).agg(F.max(place).alias("p"))
    order = Window.partitionBy("flight_id").orderBy("t")
    legs = sightings.select("flight_id", "t", "p", F.lead("t").over(order).alias("end"), F.lead("p").over(order).alias("q"))
    goes_on = F.lead("end").over(order) - F.col("end") <= LONGEST_LEG
    legs = legs.withColumn("last", F.when(F.coalesce(goes_on, F.lit(False)), F.col("end") - 1).otherwise(F.col("end")))
    first = F.ceil(F.col("t") / FILL_EVERY) * FILL_EVERY
    legs = legs.where((F.col("end") - F.col("t") <= LONGEST_LEG) & (first <= F.col("last")))

    a, b = (_on_sphere(F.col(f"{side}.latitude"), F.col(f"{side}.longitude")) for side in ("p", "q"))
    legs = legs.select("*", F.array(*a).alias("a"), F.array(*b).alias("b"))
    dot = lambda x, y: sum((F.col(x)[i] * F.col(y)[i] for i in range(1, 3)), F.col(x)[0] * F.col(y)[0])
    legs = legs.withColumn("cos", dot("a", "b"))
    legs = legs.withColumn("side", F.array(*(F.col("b")[i] - F.col("cos") * F.col("a")[i] for i in range(3))))
    legs = legs.withColumn("sin", F.sqrt(dot("side", "side")))
    # between opposite points any direction will do: here, the way over a pole, or along a meridian from one
    lat, lon = F.radians("p.latitude"), F.radians("p.longitude")
    north = F.array(-F.sin(lat) * F.cos(lon), -F.sin(lat) * F.sin(lon), F.cos(lat))
    legs = legs.withColumn("ahead", F.when(F.col("sin") > 1e-12, F.transform("side", lambda c: c / F.col("sin"))).otherwise(north))
    legs = legs.withColumn("arc", F.atan2("sin", "cos"))

    filled = legs.withColumn("now", F.explode(F.sequence(first, F.col("last"), F.lit(FILL_EVERY).cast("long"))))
    turn = F.col("arc") * (F.col("now") - F.col("t")) / (F.col("end") - F.col("t"))
    filled = filled.withColumn("turn", turn)
    x, y, z = (F.col("a")[i] * F.cos("turn") + F.col("ahead")[i] * F.sin("turn") for i in range(3))
    on_arc = F.struct(F.degrees(F.atan2(z, F.sqrt(x * x + y * y))).alias("latitude"), F.degrees(F.atan2(y, x)).alias("longitude"))
    seen = lambda side: F.struct(F.col(f"{side}.latitude").alias("latitude"), F.col(f"{side}.longitude").alias("longitude"))
    point = F.when(F.col("now") == F.col("t"), seen("p")).when(F.col("now") == F.col("end"), seen("q")).otherwise(on_arc)
    return filled.select("flight_id", F.timestamp_seconds("now").alias("position_at"), point.alias("point")).select(
        "flight_id", "position_at", F.round("point.latitude", 6).alias("latitude"), F.round("point.longitude", 6).alias("longitude")
    )


def zone_outages(runs: DataFrame, fetch_errors: DataFrame, zones: DataFrame) -> DataFrame:
    """Chains of two-hour slots in which a zone's polls all failed or no poll ran.

    Slots start at the earliest scheduled run. ``runs`` are all run ids; those
    without a valid time take no part. There are twelve slots a day, so a zone's
    slots are a small window.
    """
    parts = F.regexp_extract("run_id", r"^(sched|manual)_(\d{8}T\d{4})$", 1), F.regexp_extract("run_id", r"^(sched|manual)_(\d{8}T\d{4})$", 2)
    at = F.unix_seconds(F.try_to_timestamp(parts[1], F.lit("yyyyMMdd'T'HHmm")))
    timed = runs.select("run_id").distinct().select("run_id", parts[0].alias("kind"), at.alias("t")).where("t is not null")
    scheduled = F.when(F.col("kind") == "sched", F.col("t"))
    start, end = (timed.select(edge(scheduled)).scalar() for edge in (F.min, F.max))
    slot = F.floor((F.col("t") - F.col("start")) / 7200)
    held = timed.withColumns({"start": start, "end": end}).select("run_id", slot.alias("slot"), F.floor((F.col("end") - F.col("start")) / 7200).alias("slots"))
    held = held.where("slot between 0 and slots").drop("slots")

    names = zones.select(F.array_sort(F.collect_list("zone_name"))).scalar()
    failed = fetch_errors.select("run_id", "zone_name", F.lit(1).alias("failed")).distinct()
    polled = held.select("run_id", "slot", F.explode(names).alias("zone_name")).join(failed, ["run_id", "zone_name"], "left")
    polled = polled.groupBy("zone_name", "slot").agg(F.count_if(F.col("failed").isNull()).alias("good"), F.lit(1).alias("ran"))
    edges = runs.sparkSession.range(1).select(start.alias("start"), end.alias("end")).where("start is not null")
    every = edges.select("start", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("end") - F.col("start")) / 7200))).alias("slot"))
    every = every.select("start", "slot", F.explode(names).alias("zone_name"))
    missed = every.join(polled, ["zone_name", "slot"], "left").where("good is null or good = 0")
    chain = F.col("slot") - F.row_number().over(Window.partitionBy("zone_name").orderBy("slot"))
    begins = lambda number: F.timestamp_seconds(F.col("start") + 7200 * number)
    return missed.withColumn("chain", chain).groupBy("zone_name", "start", "chain").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last"), F.count("ran").alias("n_failed"), F.count_if(F.col("ran").isNull()).alias("n_absent")
    ).select("zone_name", begins(F.col("first")).alias("first_slot"), begins(F.col("last")).alias("last_slot"), "n_failed", "n_absent")
