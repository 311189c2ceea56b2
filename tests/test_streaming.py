"""Streaming recovery tests: each job writes a batch, fails before committing it, and restarts with a second batch."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmatch import cli, streaming
from shelfmatch.operators import index
from shelfmatch.plans.catalogs import Catalogs
from shelfmatch.sources.tables import SCHEMAS
from tests.compare import collect_sorted_rows
from tests.samples import to_arrow_table, at, create_df, update, write_tables

DAY_1, DAY_2 = date(2025, 3, 1), date(2025, 3, 2)
# The malformed lines are synthetic test data.
LINE_BATCHES = (
    [
        '"id","title","description","manufacturer","price"',
        '"a","the red lamp",,,1',
        "cut",
    ],
    ['"a","the red lamp",,,1', '"b","red desk",,,1', '"c","the",,,1', ""],
)
UPDATE_BATCHES = (
    [
        update(1, "x", "red lamp", 10, 10),
        update(2, "y", None, 10, 10),
        update(3, None, "red lamp", 10, 10),
    ],
    [
        update(1, "x", "red lamp", 10, 10),
        update(4, "x", "oak desk", 5, 30),
        update(5, "y", "the oak desk shiny", 5, 30),
        update(6, "z", "shiny shiny", None, 30),
    ],
)
REQUEST_BATCHES = (
    [(1, "lamp", "x", at(1)), (2, "desk", "x", at(30)), (3, None, "x", at(30))],
    [
        (1, "lamp", "x", at(1)),
        (4, "lamp", "x", at(23.9)),
        (5, "desk", "y", at(2)),
        (6, "lamp", "y", at(24)),
    ],
)


@pytest.fixture(scope="module")
def catalogs(spark, tmp_path_factory):
    def make_product_rows(**titles):
        return [
            (i, product_id, title, None, None, None)
            for i, (product_id, title) in enumerate(titles.items())
        ]

    data_dir = write_tables(
        tmp_path_factory.mktemp("shop"),
        left_products=make_product_rows(lamp="red lamp", desk="oak desk"),
        right_products=make_product_rows(x="red lamp", y="desk"),
        stop_words=[("the",), ("oak",)],
        gold_pairs=[("lamp", "x"), ("desk", "x")],
    )
    return Catalogs(spark, data_dir)


@pytest.fixture
def run(catalogs, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/job"
    input_dir.mkdir()

    def write_input_file(job_cls, filename, rows):
        if job_cls.feed:
            pq.write_table(
                to_arrow_table(rows, SCHEMAS[job_cls.feed]), input_dir / filename
            )
        else:
            (input_dir / filename).write_text("".join(f"{line}\n" for line in rows))

    def fail_and_restart(job_cls, batches):
        class FailingJob(job_cls):
            def merge(self, batch_df, batch_id):
                super().merge(batch_df, batch_id)
                raise RuntimeError("stopped before the commit")

        write_input_file(job_cls, "first", batches[0])
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            FailingJob(catalogs, output_dir).follow(str(input_dir))
        write_input_file(job_cls, "second", batches[1])
        job = job_cls(catalogs, output_dir)
        job.follow(str(input_dir))
        return job

    return fail_and_restart


def test_catalog_ingest(run):
    job = run(streaming.CatalogIngest, LINE_BATCHES)
    assert collect_sorted_rows(job.result()) == [
        ("first", 1, 1, 1),
        ("second", 3, 0, 1),
    ]
    assert collect_sorted_rows(job.records.read(), "id") == [
        ("a",),
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [
        ("first", "cut"),
        ("second", ""),
    ]


def test_dictionary_uses_final_record_count(run):
    dictionary = run(streaming.DictionaryBuilder, LINE_BATCHES).result()
    assert collect_sorted_rows(dictionary) == [
        ("desk", 1, 4),
        ("lamp", 2, 2),
        ("red", 3, 4 / 3),
    ]


def test_every_listing_version_is_matched_once(run):
    match_log = run(streaming.ListingMatches, UPDATE_BATCHES).result()
    assert collect_sorted_rows(match_log, "update_id", "left_id", "right_id") == [
        (1, "lamp", "x"),
        (4, "desk", "x"),
        (5, "desk", "y"),
    ]


def test_late_updates_do_not_overwrite_links_or_restore_deleted_listings(run):
    links = run(streaming.CurrentLinks, UPDATE_BATCHES).result()
    assert collect_sorted_rows(links) == [
        ("x", 1, "lamp", pytest.approx(1)),
        ("z", 6, None, None),
    ]


def test_restarted_job_loads_persisted_index_instead_of_catalogs(
    spark, catalogs, tmp_path, monkeypatch
):
    streaming.CurrentLinks(catalogs, str(tmp_path))
    monkeypatch.setattr(Catalogs, "corpus", None)
    for batch_id, max_keys in enumerate([index.MAX_PUSHED_KEYS, 0]):
        monkeypatch.setattr(index, "MAX_PUSHED_KEYS", max_keys)
        job = streaming.CurrentLinks(catalogs, str(tmp_path))
        updates = create_df(
            spark,
            [update(batch_id, f"new{batch_id}", "red lamp", 1, 1)],
            SCHEMAS["listing_updates"],
        )
        assert collect_sorted_rows(
            job.index.near(job._vectorize(updates, "id")).records, "id"
        ) == [("lamp",)]
        job.merge(updates, batch_id)
    assert collect_sorted_rows(job.result(), "right_id", "left_id") == [
        ("new0", "lamp"),
        ("new1", "lamp"),
    ]


def test_late_updates_are_aggregated_by_event_date(run):
    drift = run(streaming.VocabularyDrift, UPDATE_BATCHES).result()
    assert collect_sorted_rows(drift) == [
        (DAY_1, 3, 1, 5, 1, 0.2),
        (DAY_2, 1, 1, 2, 2, 1),
    ]


def test_late_requests_are_aggregated_by_event_date(run):
    assert collect_sorted_rows(
        run(streaming.RequestQuality, REQUEST_BATCHES).result()
    ) == [(DAY_1, 0, 2, 1, 0, 0), (DAY_2, 1, 0, 0, 1, 1)]


def test_stream_from_the_command_line(spark, catalogs, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "monday.csv").write_text("\n".join(LINE_BATCHES[0]))
    path_args = [
        "--data",
        catalogs.data_dir,
        "--input",
        f"{tmp_path}/inbox",
        "--output",
        f"{tmp_path}/job",
    ]
    cli.main(["stream", "catalog-ingest", *path_args], spark)
    assert "monday.csv" in capsys.readouterr().out
