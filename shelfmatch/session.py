"""SparkSession factory with settings tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Allow small partitions, since shuffled rows are expensive to process (tokenization, pair scoring).
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their stages, so size the codegen cache to hold all of them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("shelfmatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
