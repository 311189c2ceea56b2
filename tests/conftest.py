from __future__ import annotations

import os

import pytest

from shelfmatch.operators import vectors
from shelfmatch.session import get_session
from tests import samples

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    configs = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # The tests are too short-lived to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.crossJoin.enabled": "false",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_session("local[*,2]", configs)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory that holds the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def folders(spark, data_root, tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: sample data, a copy with nulls and duplicates, edge cases, and empty tables."""
    return {
        "sample": f"{data_root}/sf0.01",
        "odd": f"{data_root}/odd",
        "awkward": samples.write_tables(
            tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
        ),
        "empty": samples.write_tables(tmp_path_factory.mktemp("empty")),
    }
