"""Helpers for reports with one row per value in a small fixed set, regardless of the input data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, 1, 1).select()


def explode_values(col_name: str, values: Iterable) -> Column:
    """Return a column that explodes each row into one row per item in ``values``."""
    return explode(lit(list(values))).alias(col_name)


def pad_missing_groups(df: DataFrame, col_name: str, values: Iterable) -> DataFrame:
    """Append an otherwise null row for each value, so that grouping by ``col_name`` includes every value."""
    return df.unionByName(
        create_single_row_df(df.sparkSession).select(explode_values(col_name, values)),
        allowMissingColumns=True,
    )


def sum_by(df: DataFrame, key: str) -> DataFrame:
    """Group by ``key`` and sum all other columns, returning 0 where all values are null."""
    sums = (
        expr(f"coalesce(sum({col_name}), 0) AS {col_name}")
        for col_name in df.columns
        if col_name != key
    )
    return df.groupBy(key).agg(*sums)


def in_order(report: DataFrame, *columns: str) -> DataFrame:
    """Sort an aggregated report in one partition. It is too small to need range partitioning or multiple files."""
    return report.coalesce(1).sortWithinPartitions(*columns)
