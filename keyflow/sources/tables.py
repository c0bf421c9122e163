"""The three inputs of the click-count job, read with fixed schemas.

* the click stream: one row per click event, keyed by user;
* the region changelog: an upsert table where a null region deletes the user's region;
* a raw dump of both topics as binary key/value records.

Schemas are declared, never inferred, so a file with an unexpected column type fails at read
time instead of silently changing a result. ``seq`` is the ingest position shared by the click
stream and the changelog: a larger ``seq`` arrived later. Rows equal in ``seq`` are copies of one
record (the dumps overlap), so every job counts a ``seq`` once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CLICK_SCHEMA = "user_key string, clicks bigint, ts timestamp, seq bigint"
REGION_SCHEMA = "user_key string, region string, ts timestamp, seq bigint"
RECORD_SCHEMA = ("topic string, partition int, offset bigint, key binary, value binary, "
                 "timestamp timestamp")

# Topic names of the raw dump.
CLICK_TOPIC = "web.clickstream.v2"
REGION_TOPIC = "crm.user-region.v1"


def read_clicks(spark: SparkSession, path: str) -> DataFrame:
    """The click stream: ``user_key, clicks, ts, seq``."""
    return spark.read.schema(CLICK_SCHEMA).parquet(path)


def read_region_changes(spark: SparkSession, path: str) -> DataFrame:
    """The region changelog: ``user_key, region, ts, seq``; a null region is a delete."""
    return spark.read.schema(REGION_SCHEMA).parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw topic records: ``topic, partition, offset, key, value, timestamp``."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def read_topic(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
               options: dict[str, str] | None = None, streaming: bool = False) -> DataFrame:
    """Records of a topic, from a Parquet dump (``path``) or a live source such as Kafka.

    Any source whose rows carry ``topic, partition, offset, key, value, timestamp`` works: a
    Kafka source (``fmt="kafka"`` with ``subscribe`` and bootstrap options) yields exactly these
    columns, and dumps are read with the declared schema. The Kafka path needs the connector on
    the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    if fmt == "parquet":
        df = reader.schema(RECORD_SCHEMA).options(**(options or {})).parquet(path)
    else:
        df = reader.format(fmt).options(**(options or {})).load(*([path] if path else []))
    return df.select(*RECORD_COLUMNS)


@dataclass(frozen=True)
class TableSet:
    """A folder holding ``user_clicks``, ``user_regions``, ``topic_records`` and ``topic_arrivals`` as Parquet."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def clicks(self) -> DataFrame:
        return read_clicks(self.spark, self.path("user_clicks"))

    def region_changes(self) -> DataFrame:
        return read_region_changes(self.spark, self.path("user_regions"))

    def records(self) -> DataFrame:
        return read_records(self.spark, self.path("topic_records"))

    def arrivals(self) -> DataFrame:
        """Topic records with the time at which each reached its topic (``arrived``)."""
        return self.spark.read.schema(f"{RECORD_SCHEMA}, arrived timestamp").parquet(self.path("topic_arrivals"))
