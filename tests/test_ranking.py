"""The distributed group rank equals a plain window rank, including across partitions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators.ranking import rank_within_groups
from contrail.session import enable_checkpoints


def test_rank_within_groups_matches_window(spark):
    enable_checkpoints(spark)
    # A made-up table with one group holding most rows, so it spans partitions.
    rows = [("hot", i * 3) for i in range(5000)] + [(f"g{i % 7}", i) for i in range(700)] + [("solo", 1)]
    df = spark.createDataFrame(rows, "k string, seq long").repartition(13)
    actual = {(r.k, r.seq): r.rank for r in rank_within_groups(df, ["k"], "seq").collect()}
    window = Window.partitionBy("k").orderBy("seq")
    expected = {(r.k, r.seq): r.rank for r in df.withColumn("rank", F.row_number().over(window)).collect()}
    assert actual == expected


def test_uncapped_rank_per_zone_matches_window(spark, data_dir):
    enable_checkpoints(spark)
    root = f"{data_dir}/sf0.001"
    observations = jobs.build_observations(spark, root)
    window = Window.partitionBy("run_id", "zone_name").orderBy("seq")
    expected = {(r.seq, r.zone_name): r.rank
                for r in observations.withColumn("rank", F.row_number().over(window)).collect()}
    actual = {(r.seq, r.zone_name): r.rank for r in jobs.cap_per_zone(spark, root, None).collect()}
    assert actual == expected
