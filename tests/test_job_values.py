"""End-to-end tests of jobs with default settings, checked against hand-computed or brute-force results."""

from __future__ import annotations

import numpy as np
import pytest
from shelfmatch.learning.tokens import find_abbreviations
from shelfmatch.plans import approximate, corpus, linking, sql
from tests import brute_force
from tests.compare import collect_sorted_rows, run_sql, collect_scores
from tests.samples import at, create_df, products, update, write_tables


def run_exact_query(query: str, data_dir: str):
    return run_sql(sql.build_statement(query), data_dir).to_pandas()


def test_bundle_detection_finds_second_product_despite_duplicate_of_first(
    spark, tmp_path
):
    left = products(a="alpha camera zoom", a2="alpha camera zoom", b="beta tripod")
    right = products(
        bundle="alpha alpha camera camera zoom zoom beta tripod",
        single="alpha camera zoom",
    )
    bundles_df = linking.bundle_listings(
        spark, write_tables(tmp_path, left_products=left, right_products=right)
    )
    assert collect_sorted_rows(bundles_df) == [
        pytest.approx(("bundle", "a", "b", 0.6**0.5, 0.4**0.5))
    ]


def test_one_to_one_matches(spark, folders):
    candidates = run_exact_query("FROM scores WHERE rounded >= 0.3", folders["sample"])
    expected = brute_force.match_greedily(
        candidates.set_index(["left_id", "right_id"]).similarity.to_dict()
    )
    assert collect_scores(
        linking.one_to_one_matches(spark, folders["sample"])
    ) == pytest.approx(expected)


def test_best_assignment(spark, tmp_path):
    """Two pairs with a higher total replace the top-scoring pair. The last two products score 0.302 and 0.289."""

    def make_padded_title(word, n_unique_tokens):
        return " ".join([word, word, *(f"{word}{n}" for n in range(n_unique_tokens))])

    left = products(a="red lamp", b="red", c="rug", d="mat")
    right = products(
        u="red lamp",
        v="lamp",
        w=make_padded_title("rug", 10),
        x=make_padded_title("mat", 11),
    )
    links_df = linking.best_assignment(
        spark, write_tables(tmp_path, left_products=left, right_products=right)
    )
    assert collect_scores(links_df) == pytest.approx(
        {("a", "v"): 0.5**0.5, ("b", "u"): 0.5**0.5, ("c", "w"): 11**-0.5}
    )


def test_candidate_counts(spark, folders):
    query = """
        SELECT id, count(token), count(DISTINCT right_id)
        FROM left_records LEFT JOIN shared_tokens ON id = left_id GROUP BY id ORDER BY id
    """
    expected = list(
        run_exact_query(query, folders["sample"]).itertuples(index=False, name=None)
    )
    assert (
        collect_sorted_rows(
            approximate.approx_candidate_count(spark, folders["sample"])
        )
        == expected
    )


def test_abbreviation_preserves_letter_order_and_maps_to_highest_strength_word(spark):
    rows = [
        ("standard", "std", 0.6),
        ("studio", "std", 0.9),
        ("stand", "std", 0.9),
        ("deluxe", "xl", 1.0),
    ]
    variants_df = create_df(
        spark,
        [*rows, ("pro", "proo", 1.0)],
        "left_token string, right_token string, strength double",
    )
    assert collect_sorted_rows(find_abbreviations(variants_df)) == [("std", "stand")]
