"""Detect misspellings: words that only sellers use and that are one edit away from a more frequent catalog word.

Two words one edit apart become equal when at most one letter is deleted from each (symmetric delete). Words are
therefore joined on hashes of their deletion variants, and only the matches are compared. Regardless of vocabulary
size, a variant of length n can come from at most 26 * (n + 1) words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmatch.operators.scaling import balanced_join, tasks_for
from shelfmatch.operators.weighting import Dictionary
from shelfmatch.sources.scratch import materialize


def propose_corrections(dictionary: Dictionary, min_letters: int = 4) -> DataFrame:
    """Return ``(token, df, n_candidates, correction, correction_df)`` for each suspected misspelling with a candidate.

    A word is a token of at least ``min_letters`` letters a-z, and is a suspected misspelling if no left record
    contains it. Its candidates are the left catalog's words with a higher ``df`` that are one edit away: an
    insertion, deletion, substitution or adjacent transposition. The most frequent candidate is the correction,
    with ties broken alphabetically.
    """
    words = dictionary.table.filter(
        f"length(token) >= {min_letters} AND token NOT RLIKE '[^a-z]'"
    )
    deletion_keys = materialize(
        _generate_deletion_keys(
            words, tasks_for(words.sparkSession, dictionary.n_bytes)
        )
    )
    unknown_words = deletion_keys.filter("df_left = 0").select("key", "term", "df")
    known_words = deletion_keys.filter("df_left > 0 AND df > 1").selectExpr(
        "key", "term AS correction_term", "df AS correction_df"
    )
    candidates = (
        balanced_join(unknown_words, known_words, ["key"])
        .filter("correction_df > df")
        .drop("key")
        .distinct()
        .join(dictionary.lookup("term", "token"), "term")
        .join(
            dictionary.lookup("term AS correction_term", "token AS correction"),
            "correction_term",
        )
    )
    return (
        _filter_one_edit_apart(candidates)
        .groupBy("token", "df")
        .agg(
            expr("count(*) AS n_candidates"),
            expr("min(struct(-correction_df, correction)).correction AS correction"),
            expr("max(correction_df) AS correction_df"),
        )
    )


def _generate_deletion_keys(words: DataFrame, n_tasks: int) -> DataFrame:
    """Generate a ``key`` row for each word and for each of its distinct single-letter deletions.

    A key is the XOR of one hash per letter and position. Letters after the deleted one shift left by one
    position, so cumulative XORs give all keys of a word in time linear in its length.
    """
    word_window = "PARTITION BY term ORDER BY place"
    full_window = (
        f"OVER ({word_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    running_window = (
        f"OVER ({word_window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    term_columns = ("term", "df", "df_left")
    return (
        words.repartition(n_tasks, "term")
        .selectExpr(*term_columns, "posexplode(split(token, '')) AS (place, letter)")
        .selectExpr(
            "*",
            "xxhash64(letter, place) AS kept",
            "xxhash64(letter, place - 1) AS moved",
        )
        .selectExpr(
            "*",
            f"bit_xor(kept) {full_window} AS own_key",
            f"(bit_xor(moved) {full_window}) ^ (bit_xor(kept ^ moved) {running_window}) ^ kept AS deleted_key",
            f"letter <=> lag(letter) OVER ({word_window}) AS is_repeat",
        )
        .filter("NOT is_repeat")
        .selectExpr(
            *term_columns,
            "explode(if(place = 0, array(own_key, deleted_key), array(deleted_key))) AS key",
        )
    )


def _filter_one_edit_apart(pairs: DataFrame) -> DataFrame:
    """Keep the rows where ``token`` and ``correction`` differ by exactly one edit, checked at the first mismatch."""
    first_mismatch = "array_position(zip_with(split(token, ''), split(correction, ''), (a, b) -> a <=> b), false)"
    edit_conditions = (
        "x = substr(y, 2)",
        "substr(x, 2) = y",
        "substr(x, 2) = substr(y, 2)",
        "reverse(left(x, 2)) || substr(x, 3) = y",
    )
    # Filters cannot be pushed below a generator, so the position is computed once instead of once per reference.
    return (
        pairs.selectExpr("*", f"explode(array(int({first_mismatch}))) AS place")
        .selectExpr("*", "substr(token, place) AS x", "substr(correction, place) AS y")
        .filter(" OR ".join(edit_conditions))
        .select(*pairs.columns)
    )
