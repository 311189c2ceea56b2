"""Allow or block URLs by rules, and otherwise by the reputation of their host.

A host's reputation is the share of its pages that are good. Few labels say little about that, so the
share is shrunk towards that of the registered domain, the domain's towards that of its public suffix,
and the suffix's towards that of all pages. Each level is a beta-binomial model whose prior strength is
estimated from the labels themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sqrt,
    struct,
    when,
)

from shelfmatch.llm.public_suffixes import (
    COMMON_SUFFIXES,
    SuffixList,
    add_registered_domains,
)
from shelfmatch.llm.url_rules import (
    Rules,
    match_url_rules,
    extract_url_host,
    extract_url_path,
)
from shelfmatch.operators.scaling import materialize_lookup
from shelfmatch.sources.scratch import materialize

# A prior weighs as much as this many labelled pages: at least, at most, and where the labels cannot tell.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

# From the leaves of the hierarchy to its single root.
_HIERARCHY_LEVELS = ["host", "domain", "suffix", "root"]
# Comments, the elements that hold no content of the page's own, other tags, and character references.
_MARKUP_PATTERN = r"(?is)<!--.*?(-->|\z)|<(head|script|style|nav|header|footer|aside)\b.*?(</\2\s*>|\z)|<[^<>]*+>|&#?\w{1,8};"


def label_page_quality(
    pages: DataFrame,
    min_words: int = 50,
    min_letter_share: float = 0.75,
    min_variety: float = 3.0,
) -> DataFrame:
    """``(url, is_good)`` for each ``(url, html)`` row, judged by the page's whole text without markup and menus.

    A page is good if it has ``min_words`` words, letters make up ``min_letter_share`` of them, and it does not
    repeat itself: it has ``min_variety`` times the square root of their number of different ones. A page whose
    ``html`` is null was not fetched and has a null outcome, whereas an empty one is not good.
    """
    text = regexp_replace("html", _MARKUP_PATTERN, " ")
    # Later expressions are not merged into a generator, so the words are found once and not once per use.
    words = explode_outer(array(regexp_extract_all(text, lit(r"\S+"), 0))).alias(
        "words"
    )
    characters = array_join("words", "")
    is_good = (
        (array_size("words") >= min_words)
        & (
            regexp_count(characters, lit(r"[^\p{L}\p{M}]"))
            <= (1 - min_letter_share) * length(characters)
        )
        & (
            array_size(array_distinct("words"))
            >= min_variety * sqrt(array_size("words"))
        )
    )
    return pages.select("url", words).select("url", is_good.alias("is_good"))


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Rules = (),
    min_good_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: SuffixList = COMMON_SUFFIXES,
) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule``, ``verdict``, ``reputation`` and ``lower_bound``.

    ``pages`` has a ``url``, and ``outcomes`` has one ``(url, is_good)`` row per labelled page. The longest
    rule that fits decides, as in ``fitting_rules``. Without one, ``rule`` is null, and a page is
    allowed if its host's share of good pages is at least ``min_good_share`` with probability
    ``confidence``. A host without labels is judged by its domain and suffix.

    A URL that is null or has no host has no reputation and is blocked. So is every page that no rule
    allows if there are no labels at all. A URL may have any length. Other columns and repeated rows are
    kept, and columns with the new names are replaced.
    """
    unlabelled = pages.select("url", lit(None).cast("boolean"))
    hosts = compute_host_reputation(
        outcomes.select("url", "is_good").union(unlabelled), confidence, suffixes
    )
    added = ["host", "path", "rule", "verdict", "reputation", "lower_bound"]
    rows = pages.drop(*added).select(
        struct("*").alias("page"),
        extract_url_host("url").alias("host"),
        extract_url_path("url").alias("path"),
    )
    by_reputation = when(col("lower_bound") >= min_good_share, "allow").otherwise(
        "block"
    )
    return (
        rows.join(
            materialize_lookup(match_url_rules(rows, rules)), ["host", "path"], "left"
        )
        .join(
            materialize_lookup(hosts.select("host", "reputation", "lower_bound")),
            "host",
            "left",
        )
        .withColumn("verdict", coalesce("verdict", by_reputation))
        .select("page.*", *added)
    )


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: SuffixList = COMMON_SUFFIXES,
) -> DataFrame:
    """``(host, domain, suffix, n_labelled, n_good, reputation, lower_bound)`` for each host of ``outcomes``.

    ``outcomes`` has ``(url, is_good)``, with null for a page without a label. Every row is one observation.
    ``reputation`` is the posterior mean of the host's share of good pages, and that share exceeds
    ``lower_bound`` with probability ``confidence``. URLs without a host are left out.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must be in (0, 1)")
    counts = outcomes.groupBy(extract_url_host("url").alias("host")).agg(
        count("is_good").alias("n"), count_if("is_good").alias("good")
    )
    groups = materialize(
        add_registered_domains(counts.filter("host != ''"), suffixes).withColumn(
            "root", lit(0)
        )
    )
    below = []
    for level in range(1, len(_HIERARCHY_LEVELS)):
        strength = _estimate_prior_strength(groups, _HIERARCHY_LEVELS[level])
        # Pages of one group resemble each other, so however many there are, they tell the parent no more
        # than ``strength + 1`` independent pages would. One huge host cannot speak for its whole domain.
        groups = groups.withColumns(
            {"strength": lit(strength), "worth": (strength + 1) / (strength + col("n"))}
        )
        below.append((groups, _HIERARCHY_LEVELS[level]))
        evidence = expr("sum(n * worth) AS n"), expr("sum(good * worth) AS good")
        groups = materialize(groups.groupBy(*_HIERARCHY_LEVELS[level:]).agg(*evidence))

    posterior = groups.selectExpr("root", "good + 1 AS alpha", "n - good + 1 AS beta")
    for groups, parent in reversed(below):
        posterior = _update_posterior(
            groups.join(
                materialize_lookup(posterior.select(parent, "alpha", "beta")), parent
            )
        )

    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    return posterior.select(
        *_HIERARCHY_LEVELS[:-1],
        col("n").alias("n_labelled"),
        col("good").alias("n_good"),
        expr("alpha / (alpha + beta) AS reputation"),
        arrow_udf(lower_bound, "double")("alpha", "beta").alias("lower_bound"),
    )


def _update_posterior(groups: DataFrame) -> DataFrame:
    """Replace the ``alpha`` and ``beta`` of each group's parent by the group's own.

    The prior is what the parent knows apart from this group, so that no label counts twice. It is
    widened by the spread among siblings, and is thus never surer than the parent is.
    """
    others = groups.withColumns(
        {
            "alpha": expr("greatest(alpha - good * worth, 1e-9)"),
            "beta": expr("greatest(beta - (n - good) * worth, 1e-9)"),
        }
    )
    kept = "strength / (strength + alpha + beta + 1)"
    return others.withColumns(
        {
            "alpha": expr(f"good + alpha * {kept}"),
            "beta": expr(f"n - good + beta * {kept}"),
        }
    )


def _estimate_prior_strength(groups: DataFrame, parent: str) -> float:
    """The ``alpha + beta`` of the prior that siblings share, by the method of moments.

    The correlation between two pages of one group is ``1 / (strength + 1)``. It is estimated from how much
    more the shares of siblings differ than chance alone would make them (Kleinman, JASA 1973), with
    weights that level off, so that no large group dominates.
    """
    weight = col("n") / (col("n") + DEFAULT_STRENGTH)
    weighted = groups.filter("n > 0").withColumns({"p": expr("good / n"), "w": weight})
    families = weighted.groupBy(parent).agg(
        expr("sum(w * p) / sum(w) AS share"),
        expr("sum(w * p * p) - pow(sum(w * p), 2) / sum(w) AS spread"),
        expr("sum(w / n) - sum(w * w / n) / sum(w) AS if_independent"),
        expr("sum(w) - sum(w * w) / sum(w) AS if_alike"),
    )
    excess, scale = families.selectExpr(
        "sum(spread - share * (1 - share) * if_independent)",
        "sum(share * (1 - share) * (if_alike - if_independent))",
    ).first()
    if scale is None or scale < 1e-9:
        return DEFAULT_STRENGTH
    return (
        min(max(scale / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Quantiles of beta distributions, to about three decimals.

    The density of the log-odds has one peak and exponential tails. It is integrated on a grid that is
    fine at the peak and widens outwards.
    """
    grid = np.linspace(-8, 8, 1601)
    quantiles = np.empty(len(alpha))
    for start in range(0, len(alpha), 256):
        a = alpha[start : start + 256, None]
        b = beta[start : start + 256, None]
        peak = np.log(a / b)
        width = np.sqrt(1 / a + 1 / b)
        log_odds = peak + width * np.sinh(grid)
        log_density = -a * np.logaddexp(0, -log_odds) - b * np.logaddexp(0, log_odds)
        masses = np.exp(log_density - log_density.max(1, keepdims=True)) * np.cosh(grid)
        below = (masses.cumsum(1) - masses / 2) / masses.sum(1, keepdims=True)
        places = np.array([np.interp(probability, shares, grid) for shares in below])
        quantiles[start : start + 256] = np.exp(
            -np.logaddexp(0, -peak[:, 0] - width[:, 0] * np.sinh(places))
        )
    return quantiles
