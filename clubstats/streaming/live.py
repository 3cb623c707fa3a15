"""Base classes for live tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class LiveTable(ABC):
    """A result table maintained by a streaming query, with its data and checkpoint under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates the result from ``streams``."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint with ``every`` as the trigger interval, or process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._writer(*streams)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.root}/checkpoint")
        )

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        self.start(*streams, every=every).awaitTermination()
        return self.read()


class MicroBatchTable(LiveTable):
    """A live table that keeps its state in stored tables so it can accept arbitrarily late data.

    A watermark would drop late rows, and a state store without one would grow unbounded in
    executor memory. Spark may replay a batch through ``apply`` after a restart; each stored table
    records its last committed batch ID and skips the replay.
    """

    def relevant(self, *streams: DataFrame) -> DataFrame:
        """Select the rows and columns that ``apply`` needs, as one stream. This is pushed down to the scans."""
        [stream] = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the rows selected by ``relevant``."""

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        return self.relevant(*streams).writeStream.foreachBatch(self.apply)

    def _no_rows(self, schema) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)
