"""Helpers for running jobs and their reference SQL, and comparing results regardless of row order."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmatch.sources.tables import SCHEMAS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_scores(df: DataFrame) -> dict[tuple, float]:
    """Collect ``similarity`` keyed by the first two columns, asserting that there are no duplicate pairs."""
    rows = df.collect()
    scores = {(row[0], row[1]): row.similarity for row in rows}
    assert len(scores) == len(rows)
    return scores


def run_jobs_concurrently(
    jobs: dict[Hashable, Callable[[], DataFrame]],
) -> dict[Hashable, Future[pa.Table]]:
    """Run jobs in a thread pool, since a single job on tiny tables leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {
            key: pool.submit(lambda job: job().toArrow(), job)
            for key, job in jobs.items()
        }


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Floating-point columns are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    if sort_keys:
        sort_keys += [
            (field.name, "ascending")
            for field in expected.schema
            if pa.types.is_floating(field.type)
        ]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        expected.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_list(expected_col.type):
            actual_col = actual_col.cast(expected_col.type)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-13,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name
