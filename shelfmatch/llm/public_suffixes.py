"""Extract registered domains by joining hosts to a table of public suffix rules.

A normal rule defines a public suffix (``co.uk``), a wildcard rule makes every direct subdomain a public suffix
(``*.ck``), and an exception rule excludes one of them (``!www.ck``). Every top-level domain is also a suffix.
"""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lower,
    regexp_extract,
    regexp_replace,
    when,
)

from shelfmatch.operators.scaling import broadcast_if_small, row_size_sql
from shelfmatch.sources.scratch import measure

# Country-code TLDs mapped to the second-level labels that are open for registration under them.
_SECOND_LEVEL_DOMAINS = {
    "au br cn eg hk my ng ph pk pl sa sg tr tw ua vn": "com edu gov net org",
    "ar mx pe": "com edu gob net org",
    "id jp ke kr th": "ac co go or",
    "il in uk za": "ac co gov net org",
    "nz": "ac co govt net org",
}
# Country-code TLDs that register under any second-level label, and hosting services with per-customer subdomains.
_WILDCARD_RULES = ("*.bd", "*.ck", "!www.ck", "*.np")
_HOSTING_SUFFIXES = (
    "appspot.com",
    "azurewebsites.net",
    "blogspot.com",
    "cloudfront.net",
    "*.compute.amazonaws.com",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "readthedocs.io",
    "s3.amazonaws.com",
    "vercel.app",
)
# Default rules, used when no suffix list is provided.
COMMON_SUFFIXES = (
    *(
        f"{label}.{country}"
        for countries, labels in _SECOND_LEVEL_DOMAINS.items()
        for country in countries.split()
        for label in labels.split()
    ),
    *_WILDCARD_RULES,
    *_HOSTING_SUFFIXES,
)

# A collection of rule strings, or a DataFrame with a ``rule`` column.
SuffixList = Collection[str] | DataFrame


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file in Public Suffix List format into a ``rule`` column, skipping blank lines and comments."""
    rules_df = spark.read.text(path).select(
        lower(regexp_extract("value", r"^\S*", 0)).alias("rule")
    )
    return rules_df.filter("rule != '' AND NOT startswith(rule, '//')")


def extract_candidate_suffixes(host_col: str, max_labels: int) -> Column:
    """Return a hostname's suffixes of 1 to ``max_labels`` labels as ``array<struct<n_labels, ending>>``."""
    counts_sql = (
        f"sequence(1, greatest(least({count_labels_sql(host_col)}, {max_labels}), 1))"
    )
    return expr(
        f"transform({counts_sql}, n -> struct(n AS n_labels, substring_index({host_col}, '.', -n) AS ending))"
    )


def count_labels_sql(host_col: str) -> str:
    return f"(regexp_count({host_col}, '[.]') + 1)"


def add_registered_domains(
    hosts_df: DataFrame, suffixes: SuffixList = COMMON_SUFFIXES
) -> DataFrame:
    """Add the registered ``domain`` and public ``suffix`` columns. Input rows must be unique by ``host``.

    Exception rules take precedence; otherwise the longest matching rule applies. User info, port and a trailing
    dot are ignored, and internationalized names are compared as written. A host that is itself a public suffix
    is its own domain. An IP address is also its own domain and has an empty suffix.
    """
    if not isinstance(suffixes, DataFrame):
        suffixes = hosts_df.sparkSession.createDataFrame(
            pa.table({"rule": pa.array(suffixes, pa.string())})
        )
    shift_sql = (
        "CASE left(rule, 1) WHEN '*' THEN 1 WHEN '!' THEN -1 ELSE 0 END AS shift"
    )
    rules_df = suffixes.selectExpr(
        "regexp_replace(rule, '^(!|[*][.])', '') AS ending", shift_sql
    )
    rules_df, stats = measure(
        rules_df,
        n_bytes=f"sum({row_size_sql(rules_df)})",
        deepest=f"max({count_labels_sql('ending')})",
    )
    is_ip_address = col("name").rlike(r"^(\[.*\]|[0-9.]+)$")
    return (
        hosts_df.withColumn("name", regexp_replace("host", r"^.*@|\.?(:\d*)?$", ""))
        .select("*", inline(extract_candidate_suffixes("name", stats["deepest"])))
        .join(broadcast_if_small(rules_df, stats["n_bytes"]), "ending", "left")
        .groupBy(*hosts_df.columns, "name")
        .agg(
            expr(
                "coalesce(min(if(shift < 0, n_labels - 1, NULL)), max(n_labels + shift), 1) AS n_suffix"
            )
        )
        .select(
            *hosts_df.columns,
            when(is_ip_address, col("name")).otherwise(
                expr("substring_index(name, '.', -n_suffix - 1)")
            ),
            when(is_ip_address, "").otherwise(
                expr("substring_index(name, '.', -n_suffix)")
            ),
        )
        .toDF(*hosts_df.columns, "domain", "suffix")
    )
