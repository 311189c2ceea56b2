from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmatch.llm import cgk, decontamination
from shelfmatch.llm.decontamination import drop_contaminated, find_leaks
from shelfmatch.llm.leak_index import ItemIndex, compute_piece_sizes
from tests.llm.corpus import (
    apply_random_edits,
    create_df,
    sort_rows,
    generate_prose,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def edit_distances(pattern, text, free_start: bool) -> list[int]:
    """Return the last row of the Levenshtein DP table: the pattern's distance at each end position in the text."""
    row = [0 if free_start else n for n in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def build_item_index(
    items: list[list[str]], max_edit_ratio: float = 0.2, recall: float = 0.99
) -> ItemIndex:
    return ItemIndex(
        pa.table({"item_id": range(len(items)), "text": list(map(" ".join, items))}),
        max_edit_ratio,
        recall,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=9),
    st.lists(st.integers(0, 3), max_size=20),
)
def test_closest_substring_matches_reference_edit_distance(pattern, text):
    distance, start, end = cgk.find_closest_substring(pattern, text)
    assert (
        distance
        == min(edit_distances(pattern, text, True))
        == edit_distances(pattern, text[start:end], False)[-1]
    )


def test_embedding_keeps_similar_sequences_close():
    original, unrelated = np.random.default_rng(1).integers(
        1, 2**64, (2, 60), np.uint64
    )
    embedded = cgk.embed(
        np.array([original, np.roll(original, -1), unrelated]), range(200)
    )
    shifted_distances, unrelated_distances = (
        (embedded[..., 0] != embedded[..., n]).mean(0) for n in (1, 2)
    )
    assert np.median(shifted_distances) < 0.15
    assert unrelated_distances.min() > 0.7


def test_higher_recall_requires_more_walks():
    assert (
        cgk.walks_for_recall(40, 0, 0.99)
        < cgk.walks_for_recall(40, 8, 0.5)
        < cgk.walks_for_recall(40, 8, 0.99)
    )


@pytest.mark.parametrize("sizes", [(5, 16), (17, 64), (65, 400)])
def test_meets_target_recall_at_max_edit_distance(sizes):
    rng = random.Random(sizes[0])
    items = [words(rng, rng.randint(*sizes)) for _ in range(300)]
    texts = [
        [
            *words(rng, n % 40),
            *apply_random_edits(rng, item, len(item) // 5),
            *words(rng, n % 7),
        ]
        for n, item in enumerate(items)
    ]
    results = build_item_index(items).search(pa.array(map(" ".join, texts))).to_pylist()
    assert sum(
        any(leak["item_id"] == n for leak in leaks) for n, leaks in enumerate(results)
    ) >= 0.99 * len(items)
    for text, leaks in list(zip(texts, results))[:30]:
        for leak in leaks:
            item = items[leak["item_id"]]
            assert (
                leak["n_edits"]
                == min(edit_distances(item, text, True))
                <= len(item) // 5
            )


def make_unseen_words(n: int) -> list[str]:
    return [f"new{i}" for i in range(n)]


def edit_every_ten_words(item: list[str], n_removed: int, n_added: int) -> list[str]:
    """Return a copy with consecutive edits in every full ten-word chunk, so that no indexed piece stays intact."""
    chunks = [item[i : i + 10] for i in range(0, len(item), 10)]
    return [
        word
        for chunk in chunks
        for word in (
            chunk[:4] + make_unseen_words(n_added) + chunk[4 + n_removed :]
            if chunk[9:]
            else chunk
        )
    ]


# Each pattern applies up to k edits to an item's word list w.
EDIT_PATTERNS = {
    "block cut": lambda w, k: w[: len(w) // 4] + w[len(w) // 4 + k :],
    "block cut in the middle": lambda w, k: w[: 2 * k] + w[3 * k :],
    "block inserted": lambda w, k: w[: len(w) // 3]
    + make_unseen_words(k)
    + w[len(w) // 3 :],
    "block replaced": lambda w, k: w[: 2 * k] + make_unseen_words(k) + w[3 * k :],
    "opening cut": lambda w, k: w[k:],
    "ending cut": lambda w, k: w[:-k],
    "every fifth deleted": lambda w, k: [
        word for i, word in enumerate(w) if i % 5 != 3
    ],
    "every fifth replaced": lambda w, k: [
        word if i % 5 != 3 else "new" for i, word in enumerate(w)
    ],
    "every fifth followed": lambda w, k: [
        token
        for i, word in enumerate(w)
        for token in [word, *make_unseen_words(i % 5 == 2)]
    ],
    "first half thinned": lambda w, k: w[: 2 * k : 2] + w[2 * k :],
    "second half padded": lambda w, k: w[:-k]
    + [token for word in w[-k:] for token in ("new", word)],
    "short cuts throughout": lambda w, k: edit_every_ten_words(w, 2, 0),
    "short insertions throughout": lambda w, k: edit_every_ten_words(w, 0, 2),
}


def min_edit_distances(items: list[list[str]], texts: list[list[str]]) -> list[int]:
    """Return each item's minimum substring edit distance to its text.

    Vectorizes ``edit_distances`` across items, which must all have the same length.
    """
    width = max(map(len, texts))
    patterns = np.array([list(map(hash, item)) for item in items])
    padded = np.array(
        [list(map(hash, text + [""] * (width - len(text)))) for text in texts]
    )
    row = np.zeros((len(texts), width + 1), int)
    steps = np.arange(width + 1)
    for n, symbols in enumerate(patterns.T, 1):
        best = np.minimum(row[:, :-1] + (padded != symbols[:, None]), row[:, 1:] + 1)
        row = (
            np.minimum.accumulate(np.insert(best, 0, n, axis=1) - steps, axis=1) + steps
        )
    return row.min(1).tolist()


@pytest.mark.parametrize("index_bytes", [2**20, 0], ids=["broadcast", "joined"])
def test_meets_target_recall_for_every_edit_pattern_and_position(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    rng, items, texts, expected = random.Random(7), [], [], {}
    for size in (15, 30, 60, 200):
        originals = [words(rng, size) for _ in range(120)]
        for name, apply_edits in EDIT_PATTERNS.items():
            # Split the copies evenly across four positions: the entire text, its start, its end and its middle.
            copies = [
                words(rng, n & 2 and 20)
                + apply_edits(item, size // 5)
                + words(rng, n & 1 and 20)
                for n, item in enumerate(originals)
            ]
            distances = min_edit_distances(originals, copies)
            assert max(distances) <= size // 5
            expected[size, name] = {
                (len(texts) + n, len(items) + n, distance)
                for n, distance in enumerate(distances)
            }
            texts += copies
        items += originals
    docs, benchmark = ([*enumerate(map(" ".join, rows))] for rows in (texts, items))
    leaks = find_leaks(
        create_df(spark, docs).repartition(8), create_df(spark, benchmark, ITEMS_SCHEMA)
    )
    actual = set(map(tuple, leaks.select("doc_id", "item_id", "n_edits").collect()))
    recalls = {
        case: len(case_leaks & actual) / len(case_leaks)
        for case, case_leaks in expected.items()
    }
    assert {case: recall for case, recall in recalls.items() if recall < 0.99} == {}
    assert actual <= set().union(*expected.values())


@pytest.mark.parametrize("share", [0, 0.05, 0.2, 0.3])
def test_pieces_have_few_distinct_sizes_and_fit_within_item(share):
    n_words = np.arange(1, 3000)
    n_pieces, sizes = compute_piece_sizes(n_words, share)
    assert (0 < sizes).all() and (n_pieces * sizes <= n_words).all()
    assert len(set(sizes)) <= 11


def test_window_pruning_does_not_miss_leaks(monkeypatch):
    rng = random.Random(4)
    items = [words(rng, size) for size in (1, 2, 5, 10, 10, 25, 25)]
    texts = pa.array(
        " ".join(apply_random_edits(rng, item * 2, n % len(item) // 2))
        for item in items
        for n in range(25)
    )
    index = build_item_index(items)
    pruned_result = index.search(texts)
    monkeypatch.setattr(
        index, "_possible_windows", lambda runs, kind, n_words: np.arange(n_words)
    )
    assert pruned_result.to_pylist() == index.search(texts).to_pylist()


@pytest.mark.parametrize("index_bytes", [2**20, 400])
def test_finds_and_drops_leaks_in_edge_case_rows(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    rng = random.Random(5)
    first = words(rng, 20)
    second = words(rng, 30)
    filler = generate_prose(rng, 600_000)
    plain = " ".join(first)
    other = " ".join(second)
    uppercased = ",\n".join(first).upper()
    at_limit, over_limit = (
        " ".join("zz" if 5 <= i < 5 + n else w for i, w in enumerate(first))
        for n in (4, 5)
    )
    items = create_df(
        spark,
        [(1, plain), (1, plain), (None, other), (3, None), (4, ""), (5, "?!")],
        ITEMS_SCHEMA,
    )
    leaked = [
        (1, plain),
        (1, plain),
        (2, f"😀 {uppercased}!"),
        (None, f"{other} {at_limit}"),
        (4, f"{filler} {plain}"),
    ]
    clean = [
        (1, over_limit),
        (None, filler[:900]),
        (6, None),
        (7, ""),
        (8, " ".join(first[:10])),
        (9, " ".join(first[10:])),
    ]
    docs = create_df(spark, leaked + clean).selectExpr(
        "*", "1 AS leaks", "2 AS item_id", "3 AS row"
    )
    assert sort_rows(find_leaks(docs, items).collect()) == sort_rows(
        [
            (1, 1, 0, len(plain), 0),
            (1, 1, 0, len(plain), 0),
            (2, 1, 2, 2 + len(uppercased), 0),
            (None, None, 0, len(other), 0),
            (None, 1, len(other) + 1, len(other) + 1 + len(at_limit), 4),
            (4, 1, len(filler) + 1, len(filler) + 1 + len(plain), 0),
        ]
    )
    assert sort_rows(drop_contaminated(docs, items).collect()) == sort_rows(
        (*row, 1, 2, 3) for row in clean
    )


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            create_df(spark, [(1, "some text")]), create_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
