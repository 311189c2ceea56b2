from __future__ import annotations

import random
from datetime import datetime, timezone
from itertools import groupby

from shelfmatch.operators.intervals import NEVER, add_interval_stop
from shelfmatch.plans.refresh import lowest_price_history
from tests.compare import collect_sorted_rows
from tests.samples import create_df, write_tables


def test_interval_ends_at_next_change_for_same_key(spark):
    changes_df = create_df(
        spark, [("a", 5), ("a", -3), ("b", 4)], "key string, start long"
    )
    assert collect_sorted_rows(add_interval_stop(changes_df, "key")) == [
        ("a", -3, 5),
        ("a", 5, NEVER),
        ("b", 4, NEVER),
    ]


def test_price_history_for_single_product(spark, tmp_path):
    def make_timestamp(day: int | None) -> datetime | None:
        return day and datetime(2025, 3, day, tzinfo=timezone.utc)

    def make_update(update_id, listing_id, title, price, changed_day, received_day=20):
        return (
            update_id,
            listing_id,
            title is None,
            title,
            None,
            None,
            price,
            make_timestamp(changed_day),
            make_timestamp(received_day),
        )

    updates = [
        make_update(1, "x", "red lamp unheardof", "9.00", 2),
        make_update(3, "y", "red lamp", "7", 3),
        make_update(2, "y", "red lamp", "1", 3),
        *[make_update(4, "x", None, None, None, received_day=5)] * 2,
        make_update(5, "y", "oak desk", "7", 6),
        make_update(6, "x", "red lamp", "call", 7),
        make_update(7, "x", "red lamp", "8.50", 8),
        make_update(8, None, "red lamp", "2", 9),
    ]
    data_dir = write_tables(
        tmp_path,
        left_products=[(1, "p", "red lamp", None, None, None)],
        right_products=[
            (1, "x", "red lamp", None, None, "9"),
            (2, "z", "oak desk", None, None, "3"),
        ],
        listing_updates=updates,
    )
    lowest_price_history(spark, data_dir, output_dir=f"{tmp_path}/out")
    history_table = (
        spark.read.parquet(f"{tmp_path}/out/history").orderBy("period").toArrow()
    )
    assert [tuple(row.values()) for row in history_table.to_pylist()] == [
        ("p", 1, None, make_timestamp(3), 1, 9),
        ("p", 2, make_timestamp(3), make_timestamp(5), 2, 7),
        ("p", 3, make_timestamp(5), make_timestamp(6), 1, 7),
        ("p", 4, make_timestamp(8), None, 1, 8.5),
    ]
