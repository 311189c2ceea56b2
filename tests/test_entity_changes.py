from __future__ import annotations

from pathlib import Path

from shelfmatch.plans import refresh
from tests.compare import collect_sorted_rows
from tests.samples import products, update, write_tables

LEFT = products(
    lamp="red lamp", desk="oak desk", rug="wool rug", rug2="wool rug", pen="ink pen"
)
RIGHT = products(bundle="red lamp oak desk", pen="ink pen")
DELETE_BUNDLE_UPDATES = [update(1, "bundle", None, 1, 1)]
NEW_BUNDLE_UPDATES = [
    update(2, "set", "oak desk wool rug", 2, 2),
    update(3, "bundle", "red lamp", 0, 2),
]


def test_refresh_splits_and_merges_entities_and_writes_only_changed_mappings(
    spark, tmp_path
):
    def run_refresh(feed_name: str, updates: list[tuple]) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / feed_name,
            left_products=LEFT,
            right_products=RIGHT,
            listing_updates=updates,
        )
        return collect_sorted_rows(
            refresh.entity_table_refresh(
                spark, data_dir, output_dir=f"{tmp_path}/output"
            )
        )

    run_refresh("first", DELETE_BUNDLE_UPDATES)
    for feed_name in ("second", "second again"):
        assert run_refresh(feed_name, DELETE_BUNDLE_UPDATES + NEW_BUNDLE_UPDATES) == [
            ("left", "desk", "left:desk", "left:desk", True, True),
            ("left", "lamp", "left:desk", "left:lamp", True, False),
            ("left", "pen", "left:pen", "left:pen", False, False),
            ("left", "rug", "left:rug", "left:desk", False, True),
            ("left", "rug2", "left:rug2", "left:desk", False, True),
            ("right", "bundle", "left:desk", None, False, False),
            ("right", "pen", "left:pen", "left:pen", False, False),
            ("right", "set", None, "left:desk", False, False),
        ]
    _, *incremental_batches = sorted(
        Path(tmp_path, "output/entities/mapping").glob("batch-*")
    )
    changed_ids = [
        [key for key, in collect_sorted_rows(spark.read.parquet(str(batch)), "id")]
        for batch in incremental_batches
    ]
    assert changed_ids == [["bundle", "lamp"], ["rug", "rug2", "set"]]
