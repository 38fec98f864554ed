"""Intermediate tables in the shared folder, so that no executor's loss costs them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from contrail.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
