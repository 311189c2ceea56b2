from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from shelfmatch.llm import url_filter
from shelfmatch.llm.url_filter import (
    beta_quantile,
    compute_host_reputation,
    classify_urls,
    label_page_quality,
)
from shelfmatch.llm.url_rules import Rule, match_url_rules
from tests.llm.corpus import create_df, sort_rows, generate_prose, write_tables

# All hosts in these tests are fictional.
OUTCOMES_SCHEMA = "url string, is_good boolean"
HOST_PATH_SCHEMA = "host string, path string"


def make_labelled_urls(host: str, n_good: int, n_bad: int) -> list[tuple]:
    return [(f"https://{host}/{n}", n < n_good) for n in range(n_good + n_bad)]


def test_beta_quantiles():
    a = np.array([0.01, 0.5, 1, 3, 50, 1e6])
    assert beta_quantile(a, np.ones(6), 0.05) == pytest.approx(
        0.05 ** (1 / a), abs=1e-4
    )
    assert beta_quantile(np.ones(6), a, 0.05) == pytest.approx(
        1 - 0.95 ** (1 / a), abs=2e-3
    )
    empirical_quantile = np.quantile(
        np.random.default_rng(1).beta(30, 9, 400_000), 0.05
    )
    assert beta_quantile(
        np.array([30.0, 3e9]), np.array([9.0, 1e9]), 0.05
    ) == pytest.approx([empirical_quantile, 0.75], abs=1e-3)


def test_host_reputation_shrinks_toward_domain_and_suffix_priors(spark):
    outcomes = [
        row
        for n in range(50)
        for row in make_labelled_urls(f"h{n}.good.co.uk", 17 + n % 3, 2 - n % 3)
    ]
    outcomes += [
        row
        for n in range(50)
        for row in make_labelled_urls(f"h{n}.spam.co.uk", n % 3, 18)
    ]
    outcomes += [
        row
        for n in range(8)
        for row in make_labelled_urls(f"d{n}.test", 19, 1)
        + make_labelled_urls(f"d{n}.invalid", 1, 19)
    ]
    outcomes += make_labelled_urls("unlucky.good.co.uk", 0, 1) + make_labelled_urls(
        "lucky.spam.co.uk", 1, 0
    )
    outcomes += make_labelled_urls("honest.spam.co.uk", 95, 5) + [
        (None, True),
        ("https://new.test/", None),
    ]
    expected = dict.fromkeys(
        [
            "unlucky.good.co.uk",
            "me@new.good.co.uk.:80",
            "honest.spam.co.uk",
            "new.test",
        ],
        "allow",
    )
    expected |= dict.fromkeys(
        ["lucky.spam.co.uk", "new.spam.co.uk", "new.invalid"], "block"
    )
    pages_df = create_df(
        spark, [(f"http://{host}/",) for host in expected], "url string"
    )
    classified = classify_urls(
        pages_df,
        create_df(spark, outcomes, OUTCOMES_SCHEMA),
        min_good_share=0.45,
        confidence=0.7,
    ).collect()
    assert {row.host: row.verdict for row in classified} == expected
    assert all(
        0 <= row.lower_bound < 1 and 0 < row.reputation < 1 for row in classified
    )


def test_prior_strength_is_recovered_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(2)
    domain_rates = rng.beta(4, 3, 40)
    true_rates = {
        f"h{n}.d{n % 40}.test": rng.beta(
            12 * domain_rates[n % 40], 12 * (1 - domain_rates[n % 40])
        )
        for n in range(1200)
    }
    outcomes = [
        (f"http://{host}", bool(rng.random() < rate))
        for host, rate in true_rates.items()
        for _ in range(rng.integers(1, 20))
    ]
    hosts_df = compute_host_reputation(
        create_df(spark, outcomes, OUTCOMES_SCHEMA)
    ).cache()
    assert (
        9
        < url_filter._estimate_prior_strength(
            hosts_df.selectExpr("domain", "n_labelled AS n", "n_good AS good"), "domain"
        )
        < 16
    )
    rows = hosts_df.collect()
    posterior_mse = np.mean(
        [(row.reputation - true_rates[row.host]) ** 2 for row in rows]
    )
    assert posterior_mse < 0.5 * np.mean(
        [(row.n_good / row.n_labelled - true_rates[row.host]) ** 2 for row in rows]
    )
    assert (
        0.92 < np.mean([true_rates[row.host] >= row.lower_bound for row in rows]) < 0.98
    )
    hosts_df.unpersist()


def test_unlabelled_hosts_get_domain_suffix_and_neutral_reputation(spark):
    expected = [
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("co.uk", "co.uk", "co.uk"),
        ("www.example.co.id", "example.co.id", "co.id"),
        ("www.example.gov.au", "example.gov.au", "gov.au"),
        ("example.com.sg", "example.com.sg", "com.sg"),
        ("docs.example.github.io", "example.github.io", "github.io"),
        ("user:pw@www.example.com:8080", "example.com", "com"),
        ("localhost", "localhost", "localhost"),
        ("192.0.2.7:80", "192.0.2.7", ""),
        ("[::1]", "[::1]", ""),
    ]
    hosts = compute_host_reputation(
        create_df(
            spark, [(f"http://{row[0]}/", None) for row in expected], OUTCOMES_SCHEMA
        )
    ).collect()
    assert sort_rows(row[:3] for row in hosts) == sort_rows(expected)
    assert all(row.reputation == 0.5 > row.lower_bound for row in hosts)


def test_rules_with_missing_fields(spark):
    host_paths_df = create_df(spark, [("a.test", ""), ("", "/")], HOST_PATH_SCHEMA)
    rules = [
        Rule("block", "A.Test", None),
        Rule("allow", None, "/"),
        Rule("allow", "", ""),
    ]
    assert match_url_rules(host_paths_df, rules).collect() == [
        ("a.test", "", "a.test", "block")
    ]
    with pytest.raises(ValueError, match="allow or block"):
        match_url_rules(host_paths_df, [Rule(None, "test", "/")])


def reference_prior_strength(groups: list[list[tuple[float, float]]]) -> float:
    """Compute Kleinman's method-of-moments estimate of prior strength from groups of sibling ``(good, n)`` counts."""
    excess = scale = 0.0
    for group in groups:
        siblings = [(good / n, n, n / (n + 10)) for good, n in group if n]
        total_weight = sum(weight for _, _, weight in siblings)
        mean = sum(rate * weight / total_weight for rate, _, weight in siblings)
        for rate, n, weight in siblings:
            variance = mean * (1 - mean) * weight * (1 - weight / total_weight)
            excess += weight * (rate - mean) ** 2 - variance / n
            scale += variance * (1 - 1 / n)
    return min(max(scale / excess - 1, 1), 1000) if excess > 0 else 1000


def reference_posteriors(
    counts: dict[tuple, tuple[float, float]],
) -> dict[tuple, tuple[float, float]]:
    """Return ``(alpha, beta)`` for each node of one level from its ``(good, n)``, keyed by path from the root."""
    if () in counts:
        good, n = counts[()]
        return {(): (good + 1, n - good + 1)}
    counts_by_parent = defaultdict(list)
    for node, node_counts in counts.items():
        counts_by_parent[node[:-1]].append(node_counts)
    strength = reference_prior_strength(list(counts_by_parent.values()))

    def effective_counts(good: float, n: float) -> np.ndarray:
        return np.array([good, n]) / (1 + (n - 1) / (strength + 1))

    parent_posteriors = reference_posteriors(
        {
            node: sum(effective_counts(*child) for child in children)
            for node, children in counts_by_parent.items()
        }
    )
    posteriors = {}
    for node, (good, n) in counts.items():
        (alpha, beta), (effective_good, effective_n) = parent_posteriors[
            node[:-1]
        ], effective_counts(good, n)
        mean = (alpha - effective_good) / (alpha + beta - effective_n)
        concentration = alpha + beta - effective_n
        # The variance of a child's rate, as a multiple of mean * (1 - mean), by the law of total variance.
        dispersion = 1 / (concentration + 1) + concentration / (concentration + 1) / (
            strength + 1
        )
        posteriors[node] = good + mean * (1 / dispersion - 1), n - good + (1 - mean) * (
            1 / dispersion - 1
        )
    return posteriors


def test_hierarchical_posteriors_match_reference_implementation(spark):
    rng, counts = np.random.default_rng(4), {}
    for suffix, suffix_rate in (("test", 0.8), ("co.uk", 0.5), ("invalid", 0.25)):
        for domain, domain_rate in enumerate(
            rng.beta(8 * suffix_rate, 8 * (1 - suffix_rate), 9)
        ):
            for host, host_rate in enumerate(
                rng.beta(6 * domain_rate, 6 * (1 - domain_rate), rng.integers(1, 7))
            ):
                n = int(rng.choice([0, 1, 4, 30, 200]))
                counts[suffix, f"d{domain}", f"h{host}"] = (
                    int(rng.binomial(n, host_rate)),
                    n,
                )
    nodes_by_hostname = {".".join(node[::-1]): node for node in counts}
    outcomes = [(f"https://{hostname}/", None) for hostname in nodes_by_hostname]
    for hostname, node in nodes_by_hostname.items():
        good, n = counts[node]
        outcomes += make_labelled_urls(hostname, good, n - good)
    expected = reference_posteriors(counts)
    actual = compute_host_reputation(
        create_df(spark, outcomes, OUTCOMES_SCHEMA)
    ).collect()
    assert len(actual) == len(counts)
    for row in actual:
        alpha, beta = expected[nodes_by_hostname[row.host]]
        assert row.reputation == pytest.approx(alpha / (alpha + beta))
        assert row.lower_bound == pytest.approx(
            np.quantile(rng.beta(alpha, beta, 100_000), 0.05), abs=0.01
        )


def test_quality_labels_depend_only_on_page_content(spark):
    text = generate_prose(random.Random(5), 200)
    expected = [
        (f"<html><head><title>x</title></head><p>{text}</p>", True),
        (f"<script>{'1;' * 2_000_000}</script>{text} <unclosed", True),
        (f"<nav>{text}</nav><!-- {text} --><p>Short.</p><script>{text}", False),
        (" ".join(text.split()[:8] * 25), False),
        (text.replace(" ", " ### "), False),
        ("", False),
        (None, None),
    ]
    pages_df = create_df(
        spark,
        [(str(n), html) for n, (html, _) in enumerate(expected)],
        "url string, html string",
    )
    assert sorted(label_page_quality(pages_df).collect()) == [
        (str(n), is_good) for n, (_, is_good) in enumerate(expected)
    ]
