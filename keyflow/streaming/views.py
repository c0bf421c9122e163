"""Named totals per region that a running job keeps current.

A view is a streaming aggregation over a table that the job writes batch by batch. Its totals are
Spark's streaming state, and they are read through the ``statestore`` source. What the view has taken
in is known from its own checkpoint, so a view that is added to a running job starts with the job's
first batch and covers the whole past.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.validation import default_region
from keyflow.streaming.sinks import BatchTable

COUNT, SUM = "count", "sum"
MEASURES = {COUNT: ("n_records", "bigint"), SUM: ("total_clicks", "decimal(38,0)")}


@dataclass(frozen=True)
class View:
    """Records or clicks per region, kept current from a table of clicks.

    ``clicks`` holds ``region``, ``clicks``, ``violation`` and ``delta``: 1 puts a click into its
    region, -1 takes it out again. Clicks with a violation don't count.
    """

    clicks: BatchTable
    path: str
    measure: str = COUNT

    @property
    def column(self) -> str:
        return MEASURES[self.measure][0]

    @property
    def changes(self) -> BatchTable:
        name, kind = MEASURES[self.measure]
        return BatchTable(f"{self.path}/updates", f"region string, {name} {kind}")

    def refresh(self, spark: SparkSession, send: Callable[[DataFrame, int], None] | None = None) -> None:
        """Take in all batches written since the last call.

        The new total of each region that changed goes to ``changes``, and to ``send`` with a number
        that rises from call to call.
        """
        name, kind = MEASURES[self.measure]
        amount = F.col("clicks").cast(kind) * F.col("delta") if self.measure == SUM else F.col("delta")
        rows = (spark.readStream.schema(f"{self.clicks.schema}, batch_id bigint").parquet(self.clicks.path)
                .where(F.col("violation").isNull()))
        totals = rows.groupBy(default_region("region").alias("region")).agg(F.sum(amount).cast(kind).alias(name), F.sum("delta").alias("_n"))

        def write(updates: DataFrame, number: int) -> None:
            written = self.changes.write(updates.drop("_n"), number)
            if send:
                send(written, number)

        (totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{self.path}/state")
         .trigger(availableNow=True).start().awaitTermination())

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per region with a valid click, as of the last refresh."""
        name, kind = MEASURES[self.measure]
        state = spark.read.format("statestore").load(f"{self.path}/state")
        # The buffers of both sums have the same names, so they are told apart by their places.
        buffers = F.split(F.to_csv("value"), ",")
        return (state.where(F.element_at(buffers, -1).cast("bigint") > 0)
                .select("key.*", buffers[0].cast(kind)).toDF("region", name))

    def updates(self, spark: SparkSession) -> DataFrame:
        """The new total of each region that changed in a batch: ``batch_id, region`` and the total."""
        return self.changes.batches(spark).select("batch_id", "region", self.column)
