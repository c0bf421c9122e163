"""Tables that a streaming query writes once per micro-batch, as one folder for each batch.

A batch that is repeated after a failure replaces what its first attempt left unfinished, and writes
nothing if that attempt finished. Spark only goes on to a batch when the one before it is complete, so
a table that holds what a query remembers is read from the folder of the batch before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The batch that holds what a query takes over from a batch job, before its own first batch.
HANDED_OVER = -1


@dataclass(frozen=True)
class BatchTable:
    """A table at ``path`` with the columns of ``schema``, written batch by batch."""

    path: str
    schema: str

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the rows of one batch, unless that has been done in full; returns the written rows."""
        spark = rows.sparkSession
        done = spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder(batch_id)}/_SUCCESS")
        if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
            rows.write.mode("overwrite").parquet(self._folder(batch_id))
        return self.batch(spark, batch_id)

    def _read(self, spark: SparkSession, path: str, schema: str, may_lack: bool) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if not may_lack or exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch. Before its first batch a query has none, unless it took some over."""
        return self._read(spark, self._folder(batch_id), self.schema, batch_id <= HANDED_OVER)

    def batches(self, spark: SparkSession) -> DataFrame:
        """The rows of all batches, with their ``batch_id``."""
        return self._read(spark, self.path, f"{self.schema}, batch_id bigint", True)

    def last(self, spark: SparkSession) -> DataFrame:
        """The rows of the last batch."""
        last = self.batches(spark).agg(F.max("batch_id")).first()[0]
        return self.batch(spark, HANDED_OVER if last is None else last)


def schema_names(schema: str) -> list[str]:
    """The column names of a schema of plain types."""
    return [column.split()[0] for column in schema.split(", ")]
