"""Convert catalog rows into a tokenized corpus."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from shelfmatch.functions.text import (
    ASCII_WORD,
    concat_text_columns,
    tokenize_text,
    without_words,
)

TEXT_FIELDS = ("title", "description", "manufacturer")

# Maximum number of stop words to inline in the query plan. Longer lists are joined instead.
MAX_INLINE_WORDS = 10_000
# Spark's English stop word list starts with this many plain words, followed by contractions.
N_DEFAULT_STOPWORDS = 127

StopWords = Collection[str] | DataFrame


def latest_rows(
    rows: DataFrame, keys: Sequence[str] = ("id",), order: str = "row_no"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` (a SQL expression) and dropping null keys.

    Rows that tie on ``order`` must be identical. Superseded rows are dropped before the shuffle.
    """
    latest_values = (
        expr(f"max_by({name}, {order}) AS {name}")
        for name in rows.columns
        if name not in keys
    )
    return rows.dropna(subset=list(keys)).groupBy(*keys).agg(*latest_values)


def to_records(products: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Concatenate ``fields`` into the ``text`` column used for matching."""
    return products.withColumn("text", concat_text_columns(*fields))


def create_corpus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both catalogs, adding a ``side`` column to disambiguate ids that occur in both."""
    return left.selectExpr("'left' AS side", "*").unionByName(
        right.selectExpr("'right' AS side", "*")
    )


def tokenize(
    records: DataFrame, stopwords: StopWords = (), pattern: str = ASCII_WORD
) -> DataFrame:
    """Split ``text`` into a ``tokens`` column, removing stop words and preserving order and duplicates."""
    return remove_stopwords(
        records.withColumn("tokens", tokenize_text("text", pattern)), stopwords
    )


def default_stopwords() -> list[str]:
    """Return the default English stop words. Requires an active Spark session."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")[:N_DEFAULT_STOPWORDS]


def collect_stopwords_if_small(words: DataFrame) -> StopWords:
    """Collect a small stop word table into a set to avoid joins. A large table is returned unchanged."""
    head = words.select("word").dropna().take(MAX_INLINE_WORDS + 1)
    return (
        words if len(head) > MAX_INLINE_WORDS else frozenset(row.word for row in head)
    )


def remove_stopwords(records: DataFrame, stopwords: StopWords) -> DataFrame:
    """Remove the ``tokens`` that exactly match a stop word. Records left without tokens are kept.

    ``stopwords`` is a collection of strings, or a table of any size with a ``word`` column.
    """
    if not isinstance(stopwords, DataFrame):
        return records.withColumn("tokens", without_words("tokens", stopwords))
    keyed_records = records.selectExpr("*", "sha2(to_json(tokens), 256) AS digest")
    matched_stopwords = (
        keyed_records.selectExpr("digest", "explode(array_distinct(tokens)) AS word")
        .join(stopwords, "word", "left_semi")
        .groupBy("digest")
        .agg(expr("collect_set(word) AS found"))
    )
    filtered_tokens = expr(
        "filter(tokens, token -> found IS NULL OR NOT array_contains(found, token))"
    )
    return (
        keyed_records.join(matched_stopwords, "digest", "left")
        .withColumn("tokens", filtered_tokens)
        .select(*records.columns)
    )


def token_counts(corpus: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per record and distinct ``token``, with its ``occurrences`` and the record's ``n_tokens``.

    Counts are computed by run-length encoding each row's sorted token array, which avoids a shuffle.
    """
    run_boundaries = "filter(sequence(0, size(tokens)), i -> NOT (get(tokens, i) <=> get(tokens, i - 1)))"
    return (
        corpus.selectExpr(*keys, "sort_array(tokens) AS tokens")
        .selectExpr("*", f"{run_boundaries} AS limits")
        .selectExpr("*", "posexplode(slice(limits, 2, size(limits))) AS (run, run_end)")
        .selectExpr(
            *keys,
            "tokens[run_end - 1] AS token",
            "bigint(run_end - limits[run]) AS occurrences",
            "size(tokens) AS n_tokens",
        )
    )


def count_tokens(corpus: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count records, records without tokens, token occurrences and postings per group."""
    return corpus.groupBy(*by).agg(
        expr("count(*) AS n_records"),
        expr("count_if(size(tokens) = 0) AS n_tokenless"),
        expr("coalesce(sum(size(tokens)), 0) AS n_tokens"),
        expr("coalesce(sum(size(array_distinct(tokens))), 0) AS n_postings"),
    )


def get_longest_record(corpus: DataFrame, tie_break: str = "id") -> DataFrame:
    """Return the record with the most tokens, adding ``n_tokens``. Ties are broken by the lowest ``tie_break``."""
    with_token_count = corpus.selectExpr("*", "bigint(size(tokens)) AS n_tokens")
    return with_token_count.orderBy(desc("n_tokens"), tie_break).limit(1)
