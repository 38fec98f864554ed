"""From raw documents to packed training sequences.

Each stage works on everything that the one before it kept. Its result is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import near_duplicates, quality_votes, secret_scan, sequence_packing, toxicity
from contrail.llm.queries import held_out
from contrail.llm.storage import stored

#: Documents that score this much or more are left out as toxic.
TOXIC_FROM = 0.3


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality rules accept."""
    return quality_votes.good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that a classifier, fitted on the folder's labels, doesn't find toxic."""
    classifier = toxicity.fitted(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out())
    scored = toxicity.toxicity(docs.select(F.struct("*").alias("row"), "text"), classifier, keep=("row",))
    return scored.where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    others = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts, and count the characters anew."""
    clean = secret_scan.without_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return sequence_packing.packed(docs)


STAGES = [
    ("quality rules", drop_poor),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
