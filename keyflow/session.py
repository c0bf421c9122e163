"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings every keyflow job relies on: UTC timestamps, adaptive execution with skew-join
# splitting, and the RocksDB state store for long-lived keyed state.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "keyflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (the UI stays off)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and stream sources below it, so that every executor
    sees them. Only a local session may go without the setting: it then gets a fresh folder,
    registered as its checkpoint directory. A cluster session without it is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="keyflow-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: ``<work root>/keyflow/<job>/<utc time>-<random>``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/keyflow/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a Parquet table below the work root and read it back.

    For inputs that several branches of a later plan read (hot-key statistics, the ordered pass
    and per-piece totals), so the expensive plan behind them runs once. The written table also
    cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/stage"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
