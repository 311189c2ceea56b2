from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from shelfmatch.operators.reports import sum_by
from shelfmatch.sources import scratch
from shelfmatch.sources.store import BatchTable, write_table
from tests.compare import collect_sorted_rows
from tests.samples import create_df

COUNTS_SCHEMA = "key string, n long"


def test_existing_table_is_never_overwritten(spark, tmp_path):
    stored = write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(5), f"{tmp_path}/table")
    assert stored.count() == 3


def test_batches_are_written_once_and_folded(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        fold=lambda rows: sum_by(rows, "key"),
        snapshot_every=2,
    )
    assert table.read().isEmpty()
    for batch in (0, 1, 1, 2, 2, 3):
        table.write(
            batch, lambda: create_df(spark, [("a", 1), ("b", 10)], COUNTS_SCHEMA)
        )

    assert table.batches() == [0, 1, 2, 3]
    assert collect_sorted_rows(table.read()) == [("a", 4), ("b", 40)]
    assert collect_sorted_rows(table.read(up_to=1)) == [("a", 2), ("b", 20)]
    assert collect_sorted_rows(
        table.read(keys=create_df(spark, [("b",)], "key string"))
    ) == [("b", 40)]
    folders_read = {Path(file).parent.name for file in table.read().inputFiles()}
    assert folders_read == {"snapshot-0000000002", "batch-0000000003"}


def test_measuring_counts_each_row_once(spark):
    for keep in (scratch.measure, scratch.stage):
        rows, size = keep(spark.range(10).repartition(3), total="sum(id)")
        assert (rows.count(), size) == (10, {"n_rows": 10, "total": 45})
        assert keep(spark.range(0), total="sum(id)")[1] == {"n_rows": 0, "total": 0}


def test_released_tables_are_removed(spark):
    staged, _ = scratch.stage(spark.range(3))
    folder = Path(urlparse(staged.inputFiles()[0]).path).parent
    scratch.delete_staged(staged)
    assert not folder.exists()


def test_landed_rows_live_in_the_shared_folder_for_the_block_only(spark):
    with scratch.landed(spark.range(3), spark) as rows:
        folder = Path(urlparse(rows.inputFiles()[0]).path).parent
        assert folder.parent == Path(urlparse(scratch.get_scratch_root(spark)).path)
        assert rows.count() == 3
    assert not folder.exists()


def test_a_cluster_must_name_its_shared_folder():
    def cluster_session(settings):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=chosen.append
        )
        return SimpleNamespace(sparkContext=context, conf=settings)

    chosen = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session({}))
    assert (
        scratch.get_scratch_root(
            cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert chosen == ["hdfs:///shared"]
