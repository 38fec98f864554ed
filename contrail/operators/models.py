"""Learned estimates: journey time per flight and hourly zone traffic per day ahead."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.geo import great_circle_km
from contrail.operators.details import latest_per_flight
from contrail.operators.traffic import first_record_per_flight

# Share of flights, by hash of the flight id, held out for evaluation (in tenths).
HOLDOUT_TENTHS = 2

CATEGORICAL = ("airline", "model_code", "origin_continent", "destination_continent")


def completed_flights(
    positions: DataFrame, details: DataFrame, airline_names: DataFrame, airports: DataFrame
) -> DataFrame:
    """One row per flight with an actual departure and arrival, and its features.

    Features: direct great-circle distance between the route's airports,
    airline, aircraft model code and both continents. Label: actual journey
    time in seconds.
    """
    done = latest_per_flight(details, "departure_epoch", "arrival_epoch").select(
        "flight_id", "model_code", (F.col("arrival_epoch") - F.col("departure_epoch")).alias("duration_s")
    )
    first = first_record_per_flight(positions)
    names = airline_names.select(F.col("icao").alias("airline_icao"), F.col("name").alias("airline"))
    places = airports
    origin = places.select(
        F.col("iata").alias("origin_airport_iata"), F.col("continent_name").alias("origin_continent"),
        F.col("latitude").alias("o_lat"), F.col("longitude").alias("o_lon"),
    )
    destination = places.select(
        F.col("iata").alias("destination_airport_iata"), F.col("continent_name").alias("destination_continent"),
        F.col("latitude").alias("d_lat"), F.col("longitude").alias("d_lon"),
    )
    flights = (
        done.where(F.col("duration_s") > 0)
        .join(first, "flight_id")
        .join(names, "airline_icao", "left")
        .join(origin, "origin_airport_iata")
        .join(destination, "destination_airport_iata")
        .withColumn("direct_km", great_circle_km(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon")))
        .where(F.col("direct_km").isNotNull())
    )
    return flights.select(
        "flight_id",
        F.col("origin_airport_iata").alias("origin"),
        F.col("destination_airport_iata").alias("destination"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        "direct_km",
        "duration_s",
        F.when(F.pmod(F.xxhash64("flight_id"), F.lit(10)) < HOLDOUT_TENTHS, "test").otherwise("train").alias("split"),
    )


def flight_duration_model(flights: DataFrame) -> DataFrame:
    """Fit on the training flights; predict every flight.

    A linear model of journey time on distance plus one-hot airline, aircraft
    and continents: cruise speed makes time close to linear in distance, and
    the categories shift it. Unseen categories at prediction time fall into a
    reserved bucket. Training is distributed by MLlib.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=["direct_km", *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="duration_s", regParam=0.1, elasticNetParam=0.0)
    model = Pipeline(stages=[*indexers, encoder, assembler, regression]).fit(flights.where(F.col("split") == "train"))
    return model.transform(flights).select(
        "flight_id", "origin", "destination", *CATEGORICAL, "direct_km", "split",
        F.col("duration_s").alias("actual_s"), F.col("prediction").alias("predicted_s"),
    )


def hourly_counts(observations: DataFrame) -> DataFrame:
    """Observations per zone and UTC hour."""
    return observations.groupBy("zone_name", F.date_trunc("hour", "observed_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


def zone_traffic_forecast(
    hourly: DataFrame, horizon_hours: int = 24, half_life_days: float = 14.0, as_of=None
) -> DataFrame:
    """Forecast observations per zone for each hour of the coming day.

    The forecast for an hour is the zone's weighted mean count at that hour of
    day over the whole history, hours without observations counting as zero. A
    day's weight halves every ``half_life_days`` days. ``as_of`` (a timestamp
    Column) moves the forecast origin back for evaluation; by default it is
    the last observed hour. The hour grid has one row per zone and hour of the
    history, whatever the number of observations.
    """
    last = as_of if as_of is not None else hourly.agg(F.max("hour_start")).scalar()
    start = hourly.agg(F.min("hour_start")).scalar()
    zones = hourly.select("zone_name").distinct()
    grid = zones.select(
        "zone_name", F.explode(F.sequence(start, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    seen = grid.join(hourly.where(F.col("hour_start").between(start, last)), ["zone_name", "hour_start"], "left")
    age_days = (F.unix_timestamp(last) - F.unix_timestamp("hour_start")) / 86_400
    weight = F.pow(F.lit(0.5), age_days / half_life_days)
    profile = seen.groupBy("zone_name", F.hour("hour_start").alias("hour_of_day")).agg(
        (F.sum(weight * F.coalesce("n_records", F.lit(0))) / F.sum(weight)).alias("forecast_records")
    )
    ahead = zones.select(
        "zone_name",
        F.explode(
            F.sequence(last + F.expr("INTERVAL 1 HOUR"), last + F.expr(f"INTERVAL {horizon_hours} HOURS"),
                       F.expr("INTERVAL 1 HOUR"))
        ).alias("hour_start"),
    )
    return ahead.join(profile, (ahead.zone_name == profile.zone_name) & (F.hour(ahead.hour_start) == profile.hour_of_day)) \
        .select(ahead.zone_name, ahead.hour_start, "forecast_records")
