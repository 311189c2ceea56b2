"""Result tables in Parquet. Nothing here overwrites or deletes a table that already exists."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def n_bytes(self) -> int:
        statuses = self._fs.globStatus(self._path) or []
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def rename(self, path: str) -> None:
        if not self._fs.rename(self._path, self._to_path(path)):
            raise OSError(f"could not move {self._path} to {path}")

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and read it back, with its partition columns last. Fails if ``path`` exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> None:
    """Idempotently write the result of ``compute``, skipping it if ``path`` already exists.

    The data is written to a hidden temporary directory and committed by renaming it. An interrupted run
    therefore exposes no partial output to readers, and the next run rewrites the table from scratch.
    """
    if Folder(spark, path).exists():
        return
    parent, _, _ = path.rstrip("/").rpartition("/")
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    compute().write.parquet(temp_path)
    Folder(spark, temp_path).rename(path)


class BatchTable:
    """A single-writer, merge-on-read table stored as numbered batches.

    Each batch stores only its own rows, so write cost depends on the size of the change, not of the
    table. ``fold`` merges the rows of several batches at read time, for example by keeping the latest
    row per key or summing counts. A snapshot compacts all batches up to its batch ID, which bounds the
    cost of later reads. Writes are idempotent: rewriting an existing batch is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        snapshot_every: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.fold = fold
        self.snapshot_every = snapshot_every

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        return self._numbers("batch")

    def write(self, batch_id: int, compute: Callable[[], DataFrame]) -> None:
        """Write the result of ``compute`` as batch ``batch_id``. Batch IDs must be non-decreasing."""
        write_once(self.spark, self._folder("batch", batch_id), compute)
        if self.fold and batch_id and batch_id % self.snapshot_every == 0:
            self.snapshot()

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next batch."""
        self.write(max(self.batches(), default=-1) + 1, lambda: df)

    def snapshot(self) -> None:
        """Compact the table's current contents into a single snapshot directory."""
        batch_ids = self.batches()
        if batch_ids:
            write_once(self.spark, self._folder("snapshot", batch_ids[-1]), self.read)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self._read([self._folder("batch", batch_id)])

    def read(
        self, up_to: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch ``up_to`` (default: latest), optionally only the rows matching ``keys``."""
        snapshot_ids = self._numbers("snapshot", up_to)[-1:]
        delta_ids = [
            n
            for n in self._numbers("batch", up_to)
            if n > max(snapshot_ids, default=-1)
        ]
        df = self._read(
            [self._folder("snapshot", n) for n in snapshot_ids]
            + [self._folder("batch", n) for n in delta_ids]
        )
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        return self.fold(df) if self.fold and delta_ids else df

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}-{batch_id:010d}"

    def _numbers(self, kind: str, up_to: int | None = None) -> list[int]:
        name_parts = (
            name.partition("-") for name in Folder(self.spark, self.path).children()
        )
        batch_ids = sorted(
            int(suffix) for prefix, _, suffix in name_parts if prefix == kind
        )
        return [
            batch_id for batch_id in batch_ids if up_to is None or batch_id <= up_to
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
