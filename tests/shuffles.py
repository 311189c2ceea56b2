"""Helper for measuring Spark shuffle write bytes."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run ``action`` and return its result and the shuffle bytes it wrote. Requires a local session."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    return action(), get_total_shuffle_bytes() - bytes_before
