from __future__ import annotations

from unittest.mock import Mock

from shelfmatch.operators import aliases
from shelfmatch.plans.linking import manufacturer_aliases
from tests.compare import collect_sorted_rows
from tests.samples import write_tables


def listings(*rows: tuple[str, str | None]) -> list[tuple]:
    """Build synthetic listings whose similarity is dominated by the product term rather than the manufacturer."""
    return [
        (n, str(n), f"{product} " * 2_000, None, manufacturer, None)
        for n, (product, manufacturer) in enumerate(rows)
    ]


def test_alias_chains_resolve_to_most_frequent_spelling_and_ties_stay_unresolved(
    spark, tmp_path
):
    rows = listings(
        ("lamp", "acm"),
        ("lamp", "Acme Inc"),
        ("lamp", None),
        ("lamp", " "),
        ("desk", " acme inc "),
        *[("desk", "ACME")] * 3,
        ("rug", "split"),
        *[("rug", "north")] * 2,
        *[("rug", "south")] * 2,
        ("vase", "lonely"),
    )
    manufacturer_aliases(
        spark, write_tables(tmp_path, right_products=rows), output_dir=f"{tmp_path}/out"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/names")) == [
        ("acm", 1, 1, "acme inc", "acme"),
        ("acme", 3, 9, None, "acme"),
        ("acme inc", 2, 4, "acme", "acme"),
        ("lonely", 1, 0, None, "lonely"),
        ("north", 2, 8, None, "north"),
        ("south", 2, 8, None, "south"),
        ("split", 1, 4, None, "split"),
    ]


def test_rare_names_in_duplicate_listings_are_not_compared_pairwise(
    spark, tmp_path, monkeypatch
):
    votes_spy = Mock(wraps=aliases._votes)
    monkeypatch.setattr(aliases, "_votes", votes_spy)
    rows = listings(
        *[("lamp", f"maker{n}") for n in range(100)], *[("lamp", "acme")] * 100
    )
    aliases_df = manufacturer_aliases(
        spark, write_tables(tmp_path, right_products=rows)
    )
    assert collect_sorted_rows(aliases_df, "canonical") == [("acme",)] * 101
    assert votes_spy(*votes_spy.call_args.args).count() <= 3 * 101
