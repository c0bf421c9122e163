"""Reading the corpus tables, and small helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def doc_texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` as long, the whole ``text`` and the named columns, whatever else ``docs`` holds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)
