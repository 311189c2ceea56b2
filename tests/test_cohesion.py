from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from shelfmatch.operators import cohesion
from shelfmatch.plans import sql
from shelfmatch.plans.linking import cohesive_entities
from tests.compare import collect_sorted_rows, run_sql
from tests.samples import make_skewed_catalogs, write_tables

ALL_SCORES_SQL = """
    SELECT a.side || ':' || a.id AS a, b.side || ':' || b.id AS b, sum(a.unit * b.unit) AS score
    FROM units a JOIN units b USING (token) GROUP BY ALL
"""


def write_catalogs(data_dir, left: dict[str, str], right: dict[str, str]) -> str:
    left, right = (
        [(n, *row, None, None, None) for n, row in enumerate(catalog.items())]
        for catalog in (left, right)
    )
    return write_tables(data_dir, left_products=left, right_products=right)


def assert_locally_optimal(entities, data_dir: str) -> None:
    """Assert that no record move or entity merge improves the clustering, using the full score matrix."""
    entities = (
        entities.selectExpr("side || ':' || id AS label", "*")
        .toPandas()
        .set_index("label")
    )
    assert (
        len(entities)
        == run_sql(sql.build_statement("SELECT id FROM records"), data_dir).num_rows
    )
    pairs = run_sql(sql.build_statement(ALL_SCORES_SQL), data_dir).to_pandas()
    scores = np.zeros((len(entities), len(entities)))
    scores[entities.index.get_indexer(pairs.a), entities.index.get_indexer(pairs.b)] = (
        pairs.score
    )
    np.fill_diagonal(scores, 0.3)
    is_member = entities.entity_id.to_numpy()[:, None] == np.unique(
        entities.entity_id.to_numpy()
    )
    gains = (scores - 0.3) @ is_member
    assert (np.maximum(gains.max(1), 0) - gains[is_member]).max() <= 1e-6
    assert np.triu(is_member.T @ gains, 1).max() <= 1e-6
    for mask in is_member.T:
        assert set(zip(entities.entity_id[mask], entities.entity_size[mask])) == {
            (entities.index[mask].min(), mask.sum())
        }
        assert np.linalg.matrix_power(
            scores[np.ix_(mask, mask)].round(9) >= 0.3, mask.sum()
        ).all()


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_clustering_is_locally_optimal(spark, folders, data):
    assert_locally_optimal(cohesive_entities(spark, folders[data]), folders[data])


def test_component_larger_than_region_converges_over_multiple_rounds(
    spark, tmp_path, monkeypatch
):
    regions_spy = Mock(wraps=cohesion._regions)
    monkeypatch.setattr(cohesion, "_regions", regions_spy)
    monkeypatch.setattr(cohesion, "REGION_ENTITIES", 25)
    left, right = make_skewed_catalogs(seed=2, n_left=30, n_right=40)
    left |= {f"p{n}": f"part{n}" for n in range(150)}
    right |= {f"both{n}": f"part{n} part{n + 1}" for n in range(150)}
    data_dir = write_catalogs(tmp_path, left, right)
    assert_locally_optimal(cohesive_entities(spark, data_dir), data_dir)
    assert 1 < regions_spy.call_count <= 10


def test_bundle_listing_does_not_merge_distinct_products(spark, tmp_path):
    right = {
        f"{product}{n}": product for product in ("lamp", "desk") for n in range(3)
    } | {"set": "lamp lamp desk"}
    data_dir = write_catalogs(tmp_path, {"a": "lamp", "b": "desk", "c": ""}, right)
    cohesive_entities(spark, data_dir, output_dir=f"{tmp_path}/out")
    entity_sizes_df = (
        spark.read.parquet(f"{tmp_path}/out/mapping")
        .select("entity_id", "entity_size")
        .distinct()
    )
    assert collect_sorted_rows(entity_sizes_df) == [
        ("left:a", 5),
        ("left:b", 4),
        ("left:c", 1),
    ]


def test_mutually_dissimilar_records_are_added_only_while_gain_is_positive(
    spark, tmp_path
):
    data_dir = write_catalogs(
        tmp_path, {"a": "lamp"}, {f"r{n}": "lamp " * 10 + f"own{n}" for n in range(20)}
    )
    entities_df = cohesive_entities(spark, data_dir)
    assert_locally_optimal(entities_df, data_dir)
    assert 1 < entities_df.where("id = 'a'").first().entity_size < 10


def test_large_clusters_linked_by_bundles_converge_in_one_round(
    spark, tmp_path, monkeypatch
):
    regions_spy = Mock(wraps=cohesion._regions)
    monkeypatch.setattr(cohesion, "_regions", regions_spy)
    rng = np.random.default_rng(3)
    words = [[f"word{product}_{n}" for n in range(12)] for product in range(12)]
    left = {f"set{n}": " ".join(words[n] + words[n + 1]) for n in range(11)}
    right = {f"r{n}": " ".join(rng.choice(words[n % 12], 5)) for n in range(1_300)}
    data_dir = write_catalogs(tmp_path, left, right)
    assert_locally_optimal(cohesive_entities(spark, data_dir), data_dir)
    assert regions_spy.call_count == 1


def test_local_search_dot_product_count_scales_linearly_with_cluster_size(monkeypatch):
    dot_spy = Mock(wraps=cohesion._dot)
    monkeypatch.setattr(cohesion, "_dot", dot_spy)
    n_nodes = 1_000
    vectors = [{node: 0.6, -1: 0.8} for node in range(n_nodes)]
    region = cohesion._Region(
        vectors,
        [list(vector) for vector in vectors],
        [1] * n_nodes,
        list(range(n_nodes)),
        0.3,
    )
    while region.move_nodes() or region.merge_entities() or region.split_unconnected():
        pass
    assert [entity.n_records for entity in region.entities.values()] == [n_nodes]
    assert dot_spy.call_count < 10 * n_nodes
