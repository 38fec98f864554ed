"""Cases that a cap, a loose parser or a non-standard file format would get wrong."""

import csv
import glob

from pyspark.sql import functions as F

from contrail.functions.text import number_or_zero
from contrail.operators import network
from contrail.operators.details import scan_details


def test_long_chain_is_one_component(spark):
    edges = spark.range(1100).select(
        F.format_string("%05d", "id").alias("src"), F.format_string("%05d", F.col("id") + 1).alias("dst")
    )
    found = network.connected_components(edges)
    assert found.groupBy("component_id", "component_size").count().collect() == [("00000", 1101, 1101)]


def test_graph_without_edges_has_no_ranks(spark):
    assert network.pagerank(spark.createDataFrame([], "src string, dst string, w long")).count() == 0


def test_mistyped_detail_fields_are_null(spark):
    # made up: wrong types and text after the document
    payloads = [
        '{"aircraft": {"registration": true, "model": {"code": {"a": 1}, "text": 738}}, "time": {"real": {"departure": "9"}}}',
        '{"aircraft": {"registration": "AB-C", "model": {"code": "B738", "text": "Boeing 737"}}, "time": {"real": {"departure": 9}}}',
        '{"aircraft": {"registration": "AB-C"}} trailing',
        '{"aircraft": 5, "time": {"real": {"departure": 7}}}',
        '{"aircraft": {"registration": "AB-C"',
        '{},{}',
    ]
    rows = [(f"run{i}", "f", p) for i, p in enumerate(payloads)]
    documents = spark.createDataFrame(rows, "run_id string, flight_id string, payload string").withColumn(
        "fetched_at", F.lit("2026-01-01").cast("timestamp")
    )
    found = scan_details(documents).orderBy("run_id").select(
        "payload_ok", "registration", "model_code", "model_text", "departure_epoch"
    ).collect()
    assert [tuple(r) for r in found] == [
        (True, None, None, None, None), (True, "AB-C", "B738", "Boeing 737", 9), (False, None, None, None, None),
        (True, None, None, None, 7), *[(False, None, None, None, None)] * 2,
    ]


def test_only_decimal_numbers_count(spark):
    rows = spark.createDataFrame([("12d",), ("Infinity",), ("NaN",), ("",), (" 1.5 ",), ("-2e3",)], "t string")
    assert [r[0] for r in rows.select(number_or_zero(F.col("t"))).collect()] == [0, 0, 0, 0, 1.5, -2000]


def test_csv_quotes_are_doubled(spark, tmp_root):
    row = ('Say "Hi", Air', "x")
    frame = spark.createDataFrame([row], "a string, b string")
    frame.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{tmp_root}/csv")
    with open(glob.glob(f"{tmp_root}/csv/part-*")[0], newline="", encoding="utf-8") as file:
        assert list(csv.reader(file))[1] == list(row)
