"""Check the approximate jobs against exact results, within their documented error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfmatch.operators import estimates
from shelfmatch.plans import approximate, quality, sql
from shelfmatch.plans.catalogs import Catalogs
from tests.compare import collect_sorted_rows, run_sql, collect_scores
from tests.samples import write_tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, folders):
    return folders[request.param]


@pytest.fixture(scope="module")
def large(spark, data_root):
    """Return catalogs and their vectors, large enough for estimates to differ from exact counts."""
    catalogs = Catalogs(spark, f"{data_root}/sf0.1")
    return catalogs, catalogs.vectors()


def run_exact_query(query, data_dir):
    return run_sql(sql.build_statement(query), data_dir).to_pandas()


def test_similarity_join_misses_only_borderline_pairs(spark, data_dir):
    exact = (
        run_exact_query("FROM scores WHERE rounded >= 0.1", data_dir)
        .set_index(["left_id", "right_id"])
        .similarity.to_dict()
    )
    actual = collect_scores(approximate.approx_similarity_join(spark, data_dir))
    assert actual == pytest.approx({pair: exact[pair] for pair in actual})
    assert all(score < 0.12 for pair, score in exact.items() if pair not in actual)
    assert len(actual) >= 0.9 * len(exact)


def test_similarity_join_keeps_borderline_pairs_with_many_low_weight_tokens(
    spark, tmp_path
):
    def make_products(side):
        titles = [
            [f"shared{i}x{n}" for n in range(20)]
            + [f"{side}{i}x{n}" for n in range(40)]
            for i in range(50)
        ]
        return [
            (i, f"p{i}", " ".join(title), None, None, None)
            for i, title in enumerate(titles)
        ]

    data_dir = write_tables(
        tmp_path,
        left_products=make_products("left"),
        right_products=make_products("right"),
    )
    actual = collect_scores(approximate.approx_similarity_join(spark, data_dir))
    assert actual == pytest.approx({(f"p{i}", f"p{i}"): 1 / 9 for i in range(50)})


def test_top_matches(spark, data_dir):
    query = "FROM scores QUALIFY row_number() OVER (PARTITION BY right_id ORDER BY similarity DESC) <= 3"
    exact = run_exact_query(query, data_dir)
    actual = approximate.approx_top_matches(spark, data_dir).toPandas()
    exact, actual = (pdf.groupby("right_id").similarity for pdf in (exact, actual))
    assert actual.max().to_dict() == pytest.approx(exact.max().to_dict(), abs=1e-9)
    assert (actual.sum() >= 0.95 * exact.sum()).all()


def test_vocabulary_sizes(spark, data_dir):
    query = """
        SELECT scope, name, count(DISTINCT (side, id)), count(DISTINCT token)
        FROM (SELECT side, id, token, unnest(['all', 'side', 'manufacturer']) AS scope,
                  unnest(['', side, coalesce(manufacturer, '')]) AS name
              FROM records LEFT JOIN counts USING (side, id))
        GROUP BY ALL ORDER BY ALL
    """
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05))
        for row in run_exact_query(query, data_dir).itertuples(index=False)
    ]
    assert (
        collect_sorted_rows(approximate.approx_vocabulary_size(spark, data_dir))
        == expected
    )


def test_frequent_tokens(spark, large):
    data_dir = large[0].data_dir
    exact = run_exact_query("FROM dictionary", data_dir).set_index("token")
    actual = (
        approximate.approx_frequent_tokens(spark, data_dir)
        .toPandas()
        .set_index("token")
        .df_estimate
    )
    assert (
        set(exact.index[exact.idf <= 1 / 0.01])
        <= set(actual.index)
        <= set(exact.index[exact.idf <= 1 / 0.009])
    )
    assert (
        (exact.df[actual.index] - actual)
        .between(0, 0.001 * large[1].dictionary.n_records)
        .all()
    )


def test_candidate_counts(large):
    catalogs, vector_space = large
    query = """
        SELECT id, count(token) AS hits, count(DISTINCT right_id) AS partners
        FROM left_records LEFT JOIN shared_tokens ON id = left_id GROUP BY id ORDER BY id
    """
    exact = run_exact_query(query, catalogs.data_dir)
    actual = (
        estimates.estimate_candidate_counts(vector_space, min_holders=100)
        .orderBy("left_id")
        .toPandas()
    )
    errors = actual.n_candidates_estimate - exact.partners
    assert actual.n_token_hits.equals(exact.hits)
    assert errors.any()
    assert (errors.abs() <= np.maximum(0.1 * exact.partners, 3)).mean() >= 0.95
    assert abs(errors.sum()) <= 0.05 * exact.partners.sum()


def test_score_quantiles(spark, large):
    data_dir = large[0].data_dir
    query = "SELECT similarity, g.left_id IS NOT NULL AS is_gold FROM scores LEFT JOIN gold g USING (left_id, right_id)"
    exact = {
        is_gold: np.sort(group)
        for is_gold, group in run_exact_query(query, data_dir)
        .groupby("is_gold")
        .similarity
    }
    actual = collect_sorted_rows(approximate.approx_score_quantiles(spark, data_dir))
    assert len(actual) == 12
    for is_gold, percentile, value in actual:
        n = len(exact[is_gold])
        lower_bound, upper_bound = exact[is_gold][
            [
                n * (2 * percentile - 1) // 200 - 1,
                math.ceil(n * (2 * percentile + 1) / 200),
            ]
        ]
        assert lower_bound * (1 - 1e-9) <= value <= upper_bound * (1 + 1e-9)


def test_threshold_sweep(spark, large):
    data_dir = large[0].data_dir
    query = """
        SELECT count(*) FILTER (is_gold) AS tp, count(*) FILTER (NOT is_gold) AS fp
        FROM steps LEFT JOIN (FROM labelled WHERE bin > 0) ON bin >= step GROUP BY step ORDER BY step
    """
    exact = run_exact_query(query, data_dir)
    actual = (
        approximate.approx_threshold_sweep(spark, data_dir, error=0.15)
        .orderBy("step")
        .toPandas()
    )
    errors = actual.fp_estimate - exact.fp
    assert actual.tp.equals(exact.tp)
    assert actual.fp_estimate.is_monotonic_decreasing
    assert errors[:9].any() and not errors[9:].any()
    assert (errors.abs() <= 0.1 * exact.fp).all()
    default_sweep = (
        approximate.approx_threshold_sweep(spark, data_dir).orderBy("step").toPandas()
    )
    assert default_sweep.tp.equals(exact.tp)
    assert ((default_sweep.fp_estimate - exact.fp).abs() <= 0.02 * exact.fp).all()


def test_threshold_sweep_samples_at_default_error_bound(spark, tmp_path):
    """Half the synthetic products have pairs scoring well above 0.1; the rest score just above 0.01 and are sampled."""
    rng, products, listings = np.random.default_rng(7), [], []
    for n in range(3_000):
        products += [f"strong{n}", f"weak{n} " + f"own{n} " * 7]
        listings += [f"strong{n}"] * 15 + [f"weak{n} " + f"other{n} " * 2] * int(
            rng.integers(1, 6)
        )
    left, right = (
        [(n, str(n), text, None, None, None) for n, text in enumerate(texts)]
        for texts in (products, listings)
    )
    data_dir = write_tables(tmp_path, left_products=left, right_products=right)
    exact = quality.threshold_sweep(spark, data_dir).orderBy("step").toPandas()
    errors = (
        approximate.approx_threshold_sweep(spark, data_dir)
        .orderBy("step")
        .toPandas()
        .fp_estimate
        - exact.fp
    )
    assert errors[:9].any() and not errors[9:].any()
    assert exact.fp[9] < 0.9 * exact.fp[0]
    assert (errors.abs() <= 0.02 * exact.fp).all()
