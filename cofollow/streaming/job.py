"""Base class and helpers for streaming jobs that merge micro-batches into tables.

When arbitrarily late data must be processed, no watermark can evict state. That state is stored in
Parquet tables rather than on the executors, so it is cheap to retain and available to batch jobs.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cofollow.functions.times import DAY_S, truncate_epoch
from cofollow.scaling.scratch import scratch_space
from cofollow.storage.tables import KeyedTable


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables from a stream."""

    def prepare(self) -> None:
        """Initialize the job's tables if needed. Most jobs start with empty state."""

    @abstractmethod
    def merge(self, batch: DataFrame, label: str) -> None:
        """Merge one micro-batch into the job's tables.

        After a crash the batch is replayed with the same label, possibly with some writes already committed.
        To stay idempotent, pass the label to every write and read any state the batch modifies with ``before=label``.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from ``checkpoint``.

        The query triggers every ``interval``, such as "1 minute". Without one, it processes available data and stops.
        """
        self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self._on_batch)
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )

    def catch_up(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream, checkpoint).awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so include the query ID to keep labels unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_space(batch.sparkSession):
            self.merge(batch, f"batch-{query_id}-{batch_id}")


def write_lookup_table(df: DataFrame, table: KeyedTable) -> None:
    """Overwrite a lookup table, bucketing it if large so that each batch scans only the buckets for its keys."""
    table.replace(df)
    table.prepare_lookups()


def truncate_to_day(epoch_s: Column) -> Column:
    """Return the start of the UTC day in epoch seconds, or 0 if null. Lookups use this ``day`` key to skip old state."""
    return F.coalesce(truncate_epoch(epoch_s, DAY_S), F.lit(0)).alias("day")


def digest(col_name: str) -> Column:
    """Return the SHA-256 ``digest`` of a string column, a fixed-size substitute for its value in stored state."""
    return F.unhex(F.sha2(col_name, 256)).alias("digest")
