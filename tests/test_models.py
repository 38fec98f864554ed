"""Learned jobs beat naive baselines on held-out data."""

import math

from pyspark.sql import functions as F

from contrail import jobs
from contrail.landed import Landed
from contrail.operators import models


def test_duration_model_beats_mean_on_held_out_flights(spark, data_dir):
    rows = jobs.flight_duration_model(spark, f"{data_dir}/sf0.01").collect()
    train = [r.actual_s for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    assert len(test) > 20 and len(train) > len(test)
    mean = sum(train) / len(train)
    rmse = math.sqrt(sum((r.actual_s - r.predicted_s) ** 2 for r in test) / len(test))
    baseline = math.sqrt(sum((r.actual_s - mean) ** 2 for r in test) / len(test))
    assert rmse < 0.5 * baseline


def test_forecast_beats_flat_mean_on_the_last_day(spark, data_dir):
    observations = Landed(spark, f"{data_dir}/sf0.01").observations()
    hourly = models.hourly_counts(observations).cache()
    last = hourly.agg(F.max("hour_start")).first()[0]
    cutoff = F.lit(last) - F.expr("INTERVAL 24 HOURS")
    history = hourly.where(F.col("hour_start") <= cutoff)
    forecast = {(r.zone_name, r.hour_start): r.forecast_records
                for r in models.zone_traffic_forecast(history, as_of=cutoff).collect()}
    actual = {(r.zone_name, r.hour_start): r.n_records for r in hourly.where(F.col("hour_start") > cutoff).collect()}
    zones = {z for z, _ in forecast}
    flat = {z: sum(v for (zz, _), v in forecast.items() if zz == z) / 24 for z in zones}
    keys = list(forecast)
    assert len(keys) == 24 * len(zones)
    err = sum(abs(forecast[k] - actual.get(k, 0)) for k in keys)
    flat_err = sum(abs(flat[k[0]] - actual.get(k, 0)) for k in keys)
    assert err < flat_err
    hourly.unpersist()
