"""Shared fixtures: one local session, and helpers that write small tables to a folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from keyflow.session import build_session

BASE_TS = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="keyflow-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def ts(seconds: float) -> dt.datetime:
    return BASE_TS + dt.timedelta(seconds=seconds)


def write_tables(spark, folder: str, clicks: list[tuple] | None = None, regions: list[tuple] | None = None,
                 records: list[tuple] | None = None) -> str:
    """Write small tables as the three Parquet files a job folder holds; return the folder."""
    from keyflow.sources import CLICK_SCHEMA, RECORD_SCHEMA, REGION_SCHEMA

    spark.createDataFrame(clicks or [], CLICK_SCHEMA).write.mode("overwrite").parquet(f"{folder}/user_clicks.parquet")
    spark.createDataFrame(regions or [], REGION_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/user_regions.parquet")
    spark.createDataFrame(records or [], RECORD_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/topic_records.parquet")
    return folder


def as_map(df, key: str, value: str) -> dict:
    return {r[key]: r[value] for r in df.collect()}
