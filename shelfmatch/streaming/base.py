"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfmatch.operators.reports import sum_by
from shelfmatch.plans.catalogs import Catalogs
from shelfmatch.sources.lines import stream_lines
from shelfmatch.sources.scratch import landed
from shelfmatch.sources.store import BatchTable
from shelfmatch.sources.tables import stream_table

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A job that merges each micro-batch into tables under ``folder`` with exactly-once semantics.

    Spark replays an uncommitted micro-batch from its checkpoint with the same batch ID and rows, and the
    tables skip batch IDs that are already written. Restarting a job on the same folder therefore
    neither loses nor duplicates data. ``catalogs`` supplies the static reference data.
    """

    # Name of the source table. If None, the source is text files read as ``(file_name, line)`` rows.
    feed: str | None = None
    # Event ID column to deduplicate on, for sources with at-least-once delivery.
    event_id: str | None = None

    def __init__(self, catalogs: Catalogs, folder: str):
        self.spark = catalogs.spark
        self.folder = folder

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or with ``availableNow`` if unset."""
        if self.event_id:
            # Duplicates can arrive arbitrarily late, so there is no watermark and the state retains every ID.
            stream_df = stream_df.dropDuplicates([self.event_id])
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self._on_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def follow(
        self, input_dir: str, interval: str | None = None, files_per_batch: int = 1000
    ) -> DataFrame:
        """Process files arriving in ``input_dir`` until the query terminates, then return the result."""
        # Use a separate session so that the streaming config does not leak into the caller's session.
        session = self.spark.newSession()
        session.conf.set(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        # Every micro-batch opens every state store partition, so use only one partition per core.
        session.conf.set(
            "spark.sql.shuffle.partitions", session.sparkContext.defaultParallelism
        )
        if self.feed:
            stream_df = stream_table(session, input_dir, self.feed, files_per_batch)
        else:
            stream_df = stream_lines(session, input_dir, files_per_batch)
        self.start(stream_df, interval).awaitTermination()
        return self.result()

    def _counts_table(
        self, name: str, key_ddl: str, count_cols: Iterable[str]
    ) -> BatchTable:
        """Return a table that sums ``count_cols`` by key across batches. ``key_ddl`` is the key's name and type."""
        schema = ", ".join([key_ddl, *(f"{column} bigint" for column in count_cols)])
        return BatchTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            lambda df: sum_by(df, key_ddl.split()[0]),
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The streaming session disables adaptive query execution and would rerun the stateful operator
        # on every use of the micro-batch. Staging it to Parquet first avoids both problems.
        with landed(batch_df, self.spark) as staged_df:
            self.merge(staged_df, batch_id)
