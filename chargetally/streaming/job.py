"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chargetally.plans.feeds import Tables
from chargetally.sinks.tables import PartitionedTable


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one shared `folder`.

    After a restart, Spark may replay the last micro-batch with the same epoch ID. Every `store` is
    idempotent: it either overwrites that epoch's output or merges using the epoch ID, so no data is
    lost or double-counted.
    """

    stream_names: ClassVar[tuple[str, ...]] = ("charge_detail",)
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def plan(self, tables: Tables) -> DataFrame:
        """Build the streaming plan from `tables`. Those listed in `stream_names` are streaming DataFrames."""

    @abstractmethod
    def store(self, batch_df: DataFrame, epoch: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def table(
        self, name: str, types: Mapping[str, str], *partition_by: str
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", types, partition_by
        )

    def start(self, tables: Tables, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running at a trigger `interval` such as `10 minutes`."""
        writer = (
            self.plan(tables)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, tables: Tables) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(tables).awaitTermination()
        return self.result()
