from __future__ import annotations

import pytest

from shelfmatch.operators.changes import StoredCatalog, StoredDictionary, StoredMatches
from shelfmatch.operators.text import to_records
from shelfmatch.operators.vectors import ANY_TERM, fit_vectors
from shelfmatch.plans import refresh
from shelfmatch.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import make_corpus, create_df, update

INITIAL_LISTINGS = {"a": "red lamp", "b": "oak desk", "c": "wool rug"}
FIRST_UPDATES = [
    update(1, "a", "oak desk", 10, 10),
    update(2, "b", None, 10, 10),
    update(3, None, "no id", 10, 10),
]
LATE_UPDATES = [
    update(4, "a", "stale", 5, 20),
    update(5, "b", "revived", 5, 20),
    update(6, "d", "red lamp", None, 20),
]


@pytest.fixture
def catalog(spark, tmp_path):
    stored_catalog = StoredCatalog(spark, f"{tmp_path}/catalog")
    rows = [
        (0, key, title, None, None, None) for key, title in INITIAL_LISTINGS.items()
    ]
    stored_catalog.create(create_df(spark, rows, SCHEMAS["right_products"]))
    return stored_catalog


def merge(spark, catalog, updates):
    catalog.merge(create_df(spark, updates, SCHEMAS["listing_updates"]))


@pytest.mark.parametrize(
    "batches", [(FIRST_UPDATES, LATE_UPDATES), (LATE_UPDATES, FIRST_UPDATES)]
)
def test_merge_is_idempotent_and_independent_of_batch_order(spark, catalog, batches):
    for updates in (*batches, batches[0]):
        merge(spark, catalog, updates)
    expected = [("a", "oak desk", 1), ("c", "wool rug", None), ("d", "red lamp", 6)]
    assert (
        collect_sorted_rows(catalog.listings(), "id", "title", "update_id") == expected
    )
    assert catalog.versions.batches() == [0, 1, 2]
    assert collect_sorted_rows(catalog.without_id.read(), "update_id") == [(3,)]


def test_downstream_tables_catch_up_on_missed_batches(spark, catalog, tmp_path):
    vector_space = fit_vectors(
        make_corpus(
            spark,
            {"lamp": "red lamp", "desk": "oak desk", "rug": "wool rug"},
            INITIAL_LISTINGS,
        ),
        ANY_TERM,
    )
    matches = StoredMatches(spark, f"{tmp_path}/matches", vector_space, (), 0.5)
    dictionary = StoredDictionary(
        spark, f"{tmp_path}/dictionary", ["wool", "red", "oak"]
    )
    matches.create()
    dictionary.add(0, to_records(catalog.listings()))

    merge(spark, catalog, LATE_UPDATES)
    merge(spark, catalog, [*FIRST_UPDATES, update(7, "e", "desk", 30, 30)])
    for downstream_table in (matches, dictionary) * 2:
        downstream_table.follow(catalog)

    assert collect_sorted_rows(dictionary.read()) == [
        ("desk", 2, 2),
        ("lamp", 1, 4),
        ("rug", 1, 4),
    ]
    assert dict(collect_sorted_rows(matches.read(), "right_id", "left_id")) == {
        "a": "desk",
        "c": "rug",
        "d": "lamp",
        "e": "desk",
    }
    assert dict(collect_sorted_rows(matches.read(up_to=0), "right_id", "left_id")) == {
        "a": "lamp",
        "b": "desk",
        "c": "rug",
    }


def test_idf_refresh_is_idempotent(spark, folders, tmp_path):
    first_run, second_run = (
        refresh.idf_refresh(spark, folders["awkward"], str(tmp_path)).toArrow()
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)
