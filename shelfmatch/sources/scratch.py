"""Intermediate results, persisted to the cluster's shared scratch directory so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shelfmatch.sources.store import Folder, write_table

log = logging.getLogger(__name__)

_staged_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave it unset. It then gets a temporary folder, which goes when it ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_root = tempfile.mkdtemp(prefix="shelfmatch-")
        Folder(spark, scratch_root).delete_on_exit()
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if it is set, otherwise a new scratch path for the job's tables."""
    return output_dir or new_scratch_path(spark, job)


def quarantine_rows(rows: DataFrame, path: str, description: str) -> DataFrame:
    """Write rows that need manual review to ``path``, and log their count if there are any."""
    observed_df, observation = _observe(rows, {})
    quarantined_df = write_table(observed_df, path)
    warn_if_quarantined(_get_observed_metrics(observation)["n_rows"], path, description)
    return quarantined_df


def warn_if_quarantined(n_rows: int, path: str, description: str) -> None:
    if n_rows:
        log.warning("%d %s, listed in %s", n_rows, description, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage and avoid recomputation."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def measure(rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate SQL aggregates over them in the same pass."""
    observed_df, observation = _observe(rows, metrics)
    return materialize(observed_df), _get_observed_metrics(observation)


def stage(
    rows: DataFrame, *partition_by: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``measure``, but write a Parquet staging table that lasts until ``delete_staged`` or application exit.

    Reads of the table benefit from column and partition pruning. Iterative algorithms also stage their
    state: a checkpoint inherits the size estimate of its plan, which joins inflate on every
    iteration, whereas Spark knows the actual size of a table.
    """
    observed_df, observation = _observe(rows, metrics)
    path = new_scratch_path(rows.sparkSession, "stage")
    staged_df = write_table(observed_df, path, *partition_by)
    _staged_folders[staged_df] = Folder(rows.sparkSession, path)
    _staged_folders[staged_df].delete_on_exit()
    return staged_df, _get_observed_metrics(observation)


def delete_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files behind DataFrames returned by ``stage``. They must not be read afterwards."""
    for df in staged_dfs:
        _staged_folders.pop(df).delete()


@contextmanager
def landed(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Write ``rows`` to a temporary Parquet table, yield it as read by ``spark``, and delete it on exit."""
    path = new_scratch_path(spark, "landed")
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        Folder(spark, path).delete()


def _observe(rows: DataFrame, metrics: dict[str, str]) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = (
        expr(f"{sql} AS {name}")
        for name, sql in {"n_rows": "count(*)", **metrics}.items()
    )
    return rows.observe(observation, *metric_exprs), observation


def _get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, always including ``n_rows``. Null aggregates, as on empty input, become 0."""
    return {name: value or 0 for name, value in observation.get.items()}
