"""URL parsing and longest-match lookup against a rule table of any size.

A rule matches a URL if its host is a suffix of the URL's host and its path is a prefix of the URL's path. Both
lookups are equi-joins: a host is joined once per suffix, and a path once per distinct path length among the
rules for those suffixes. This avoids comparing each URL with every rule for its host.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lit,
    regexp_extract,
    translate,
)

from shelfmatch.llm.public_suffixes import count_labels_sql, extract_candidate_suffixes
from shelfmatch.operators.scaling import (
    materialize_lookup,
    broadcast_if_small,
    row_size_sql,
)
from shelfmatch.sources.scratch import measure


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


# A sequence of rules, or a DataFrame with the same three columns.
Rules = Sequence[Rule] | DataFrame


def extract_url_host(url: Column | str) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased, or an empty string if absent."""
    return _ascii_lower(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def extract_url_path(url: Column | str) -> Column:
    """Extract the text after the host up to ``?`` or ``#``, or an empty string if absent."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def match_url_rules(urls_df: DataFrame, rules: Rules) -> DataFrame:
    """Return ``(host, path, rule, verdict)`` for each distinct ``(host, path)`` that matches a rule.

    ``rule`` is the rule's host and path concatenated. The longest match wins; ties go to a block rule, then to the
    lexicographically last rule. A rule without a host matches nothing, and one without a path matches all paths.
    """
    if not isinstance(rules, DataFrame):
        schema = pa.schema(dict.fromkeys(Rule._fields, pa.string()))
        rules = urls_df.sparkSession.createDataFrame(
            pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
        )
    rules = rules.select(
        "verdict",
        _ascii_lower(col("host")).alias("ending"),
        expr("coalesce(path, '') AS beginning"),
    )
    rules, stats = measure(
        rules.filter("ending != ''").distinct(),
        n_bytes=f"sum({row_size_sql(rules)})",
        deepest=f"max({count_labels_sql('ending')})",
        n_valid="count_if(verdict IN ('allow', 'block'))",
    )
    if stats["n_valid"] < stats["n_rows"]:
        raise ValueError("a rule's verdict must be allow or block")
    prefix_lengths = rules.groupBy("ending").agg(
        expr("collect_set(length(beginning)) AS lengths")
    )
    return (
        urls_df.select(
            "host", "path", inline(extract_candidate_suffixes("host", stats["deepest"]))
        )
        .join(materialize_lookup(prefix_lengths), "ending")
        .selectExpr("*", "explode(filter(lengths, n -> n <= length(path))) AS n")
        .selectExpr("host", "path", "ending", "left(path, n) AS beginning")
        .join(broadcast_if_small(rules, stats["n_bytes"]), ["ending", "beginning"])
        .selectExpr("*", "ending || beginning AS rule")
        .groupBy("host", "path")
        .agg(expr("max(struct(length(rule), verdict, rule)) AS best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def _ascii_lower(column: Column) -> Column:
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)
