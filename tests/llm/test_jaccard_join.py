from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmatch.llm import jaccard_tiles, prefix_tree
from shelfmatch.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from shelfmatch.llm.prefix_tree import SortedSets, match_similar_sets
from tests.llm.corpus import (
    apply_random_edits,
    create_df,
    sort_rows,
    generate_prose,
    words,
)


def brute_force(rows, n, percent):
    def get_shingles(text):
        tokens = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        return {
            " ".join(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, min(len(tokens), 1)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    n_links = Counter()
    components = [{i} for i in range(len(rows))]
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        overlap = len(first & second)
        if overlap and 100 * overlap >= percent * (len(first) + len(second) - overlap):
            n_links.update([a, b])
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    for i, (doc_id, _) in enumerate(rows):
        ids = [
            rows[member][0] for member in components[i] if rows[member][0] is not None
        ]
        yield doc_id, len(shingle_sets[i]), min(ids, default=None), n_links[i]


SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 9)), st.integers(0, 2)).filter(any),
    min_size=1,
    max_size=12,
)


@settings(deadline=None, max_examples=300)
@given(
    SETS_STRATEGY,
    SETS_STRATEGY,
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
    st.sampled_from([1, 23]),
)
def test_prefix_tree_join_matches_all_pairs_comparison(
    indexed, probes, threshold, scale
):
    def to_sorted_sets(side):
        elements = [
            np.array(
                [scale * e + n for e in sorted(shared) for n in range(scale)], np.int64
            )
            for shared, _ in side
        ]
        return SortedSets(
            elements,
            np.array([scale * (len(shared) + n_unique) for shared, n_unique in side]),
        )

    expected = [
        [Fraction(len(a & b), len(a | b) + m + n) >= threshold for b, n in probes]
        for a, m in indexed
    ]
    assert (
        match_similar_sets(
            to_sorted_sets(indexed), to_sorted_sets(probes), threshold
        ).tolist()
        == expected
    )


def test_visits_shared_prefix_once_and_prunes_subtrees_below_threshold(monkeypatch):
    bit_words_spy = Mock(wraps=prefix_tree._bit_words)
    monkeypatch.setattr(prefix_tree, "_bit_words", bit_words_spy)
    indexed = SortedSets(
        [np.array([*range(20), 100 + n]) for n in range(30)], np.full(30, 21)
    )
    probes = SortedSets(
        [np.arange(10), np.arange(10, 20), np.arange(100, 130)], np.array([10, 10, 30])
    )
    assert not match_similar_sets(indexed, probes, Fraction(4, 5)).any()
    assert [call.args[0].tolist() for call in bit_words_spy.call_args_list] == [
        list(range(20))
    ]


def make_mixed_corpus() -> list[tuple]:
    """Build a corpus for deduplication tests.

    Includes near duplicates around the threshold, exact duplicates, a chain of overlapping texts,
    texts that share a passage, and edge cases.
    """
    rng = random.Random(1)
    base = words(rng, 90)
    chain = words(rng, 200)
    passage = generate_prose(rng, 60)
    long_words = words(rng, 30_000)
    texts = [" ".join(apply_random_edits(rng, base, n % 4)) for n in range(70)]
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 130, 4)]
    texts += [f"{generate_prose(rng, n)} {passage}" for n in range(30)] + [
        generate_prose(rng, n) for n in range(30)
    ]
    texts += [f"{generate_prose(rng, n // 3)} {passage}" for n in range(45)]
    texts += [" ".join(long_words), " ".join(apply_random_edits(rng, long_words, 50))]
    texts += [
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO",
        "one two one two one two",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        *rows[:8],
        (None, passage),
        (None, "no id at all"),
        (None, "no id at all"),
        (None, None),
        (3, "other"),
    ]


@pytest.mark.parametrize(
    "n, percent, block_sets", [(4, 85, 512), (5, 80, 6), (1, 50, 25)]
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, n, percent, block_sets
):
    monkeypatch.setattr(jaccard_tiles, "BLOCK_SETS", block_sets)
    rows = make_mixed_corpus()
    docs = create_df(spark, rows).selectExpr(
        "*", "1 AS block", "2 AS n_shingles", "3 AS text_hash"
    )
    result = find_jaccard_components(docs, n, percent / 100, block_bytes=50_000)
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id", "n_links")
    ]
    assert sort_rows(result.collect()) == sort_rows(brute_force(rows, n, percent))


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (n, " ".join(f"{prefix}{i}" for i in range(size + 3)))
        for n, (prefix, size) in enumerate(zip("aabb", (20, 17, 20, 16)))
    ]
    result = find_jaccard_components(create_df(spark, rows), 4, 0.85)
    assert sort_rows(result.collect()) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 20, 2, 0),
        (3, 16, 3, 0),
    ]


@pytest.fixture
def tiles(monkeypatch):
    """Capture the tiles DataFrame of each join that the test runs."""
    captured, make_tiles = [], jaccard_tiles._tiles
    monkeypatch.setattr(
        jaccard_tiles,
        "_tiles",
        lambda *args: captured.append(make_tiles(*args)) or captured[-1],
    )
    return captured


def test_links_texts_differing_by_one_unique_word_without_comparison(spark, tiles):
    base = generate_prose(random.Random(2), 80)
    result = find_jaccard_components(
        create_df(spark, [(n, f"{base} copy{n}") for n in range(400)])
    )
    assert {(row.component_id, row.n_links) for row in result.collect()} == {(0, 399)}
    assert tiles[0].isEmpty()


def test_prunes_texts_with_shared_passage_but_too_many_unique_shingles(spark, tiles):
    passage = generate_prose(random.Random(2), 89)
    rows = [
        (n, " ".join([passage, *(f"own{n}x{i}" for i in range(15))]))
        for n in range(200)
    ]
    assert (
        find_jaccard_components(create_df(spark, rows)).filter("n_links > 0").isEmpty()
    )
    assert tiles[0].isEmpty()


def test_large_near_duplicate_cluster_is_split_into_bounded_tiles(
    spark, tiles, monkeypatch
):
    monkeypatch.setattr(jaccard_tiles, "BLOCK_SETS", 40)
    base = generate_prose(random.Random(2), 80)
    result = find_jaccard_components(
        create_df(
            spark, [(n, f"first{n % 20} {base} last{n // 20}") for n in range(400)]
        )
    )
    assert {(row.component_id, row.n_links) for row in result.collect()} == {(0, 399)}
    assert (
        max(row["count"] for row in tiles[0].groupBy("low", "high").count().collect())
        < 3 * 40
    )


def test_multi_megabyte_texts_are_compared_without_truncation(spark):
    rng = random.Random(4)
    base = words(rng, 450_000)
    rows = list(
        enumerate(
            map(" ".join, [base, base[:-30_000], base[:-90_000] + words(rng, 90_000)])
        )
    )
    assert sort_rows(
        find_jaccard_components(create_df(spark, rows)).collect()
    ) == sort_rows(brute_force(rows, 5, 80))


def test_deduplication_keeps_one_row_per_component(spark):
    rng = random.Random(3)
    a, b, c, d = (generate_prose(rng, 80) for _ in range(4))
    expected = [
        (1, a, "p"),
        (4, b, "p"),
        (None, c, "p"),
        (2, d, "p"),
        (8, None, "p"),
        (9, "", None),
        (9, "", None),
    ]
    duplicates = [
        (2, f"{a} more", "p"),
        (None, a, "p"),
        (4, b, "p"),
        (4, b, "q"),
        (5, b, "p"),
        (None, c, "p"),
    ]
    result = drop_near_duplicates(
        create_df(spark, duplicates + expected, "doc_id long, text string, row string")
    )
    assert result.columns == ["doc_id", "text", "row"]
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_deduplication_tile_rows_scale_linearly_with_cluster_size(
    spark, tiles, monkeypatch
):
    monkeypatch.setattr(jaccard_tiles, "BLOCK_SETS", 20)
    base = generate_prose(random.Random(2), 80)
    result = drop_near_duplicates(
        create_df(
            spark, [(n, f"first{n % 30} {base} last{n // 30}") for n in range(900)]
        )
    )
    assert [row.doc_id for row in result.collect()] == [0]
    assert sum(tiles_df.count() for tiles_df in tiles) <= 4 * 900


@pytest.mark.parametrize("n, percent, block_sets", [(5, 80, 6), (4, 85, 2)])
def test_deduplication_preserves_links_between_components_from_earlier_rounds(
    spark, tiles, monkeypatch, n, percent, block_sets
):
    monkeypatch.setattr(jaccard_tiles, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(jaccard_tiles, "WIDENING", 2)
    rows = list(enumerate(text for _, text in make_mixed_corpus()))
    result = drop_near_duplicates(create_df(spark, rows), n, percent / 100)
    expected_ids = {component for _, _, component, _ in brute_force(rows, n, percent)}
    assert sorted(row.doc_id for row in result.collect()) == sorted(expected_ids)
    assert len(tiles) > 1 and not any(tiles_df.isEmpty() for tiles_df in tiles)


def test_assigns_components_to_near_duplicates_linked_in_later_rounds(
    spark, tiles, monkeypatch
):
    monkeypatch.setattr(jaccard_tiles, "BLOCK_SETS", 10)
    rng = random.Random(5)
    base = words(rng, 150)
    # Draw edits from a small pool, so the copies share them and no similarity bound can prune pairs up front.
    edit_positions = [
        rng.sample(range(0, 150, 6), rng.randint(2, 4)) for _ in range(700)
    ]
    rows = [
        (n, " ".join("new" if i in edited else word for i, word in enumerate(base)))
        for n, edited in enumerate(edit_positions)
    ]
    result = find_jaccard_components(create_df(spark, rows), count_links=False)
    assert sort_rows(result.collect()) == sort_rows(
        row[:3] for row in brute_force(rows, 5, 80)
    )
    assert len(tiles) > 2
