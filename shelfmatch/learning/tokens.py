"""Token-count models, represented as DataFrames so they stay distributed at any vocabulary size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, expr, lit

from shelfmatch.operators.scaling import materialize_lookup, balanced_join
from shelfmatch.operators.vectors import SIDES
from shelfmatch.sources.scratch import materialize


def find_token_variants(
    corpus: DataFrame, gold: DataFrame, min_support: int = 2, min_strength: float = 0.5
) -> DataFrame:
    """Pairs of tokens that replace each other in known matches, such as a word and its abbreviation.

    In a match a token is *lost* if only the left record holds it and *gained* if only the right one does.
    ``strength`` is the Dice coefficient of losing ``left_token`` and gaining ``right_token``.
    """
    records = materialize_lookup(corpus.select("side", "id", "tokens"))
    for side in SIDES:
        side_tokens = records.filter(f"side = '{side}'").selectExpr(
            f"id AS {side}_id", f"tokens AS {side}_tokens"
        )
        gold = gold.join(side_tokens, f"{side}_id")
    edits = materialize(
        gold.groupBy(
            expr("sort_array(array_except(left_tokens, right_tokens)) AS lost"),
            expr("sort_array(array_except(right_tokens, left_tokens)) AS gained"),
        )
        .count()
        .selectExpr("monotonically_increasing_id() AS edit", "*")
    )

    def explode_edits(diff_col: str, token_col: str) -> DataFrame:
        """Explode each edit's ``lost`` or ``gained`` tokens, dropping those below ``min_support``."""
        exploded = edits.selectExpr(
            "edit", "count", f"explode({diff_col}) AS {token_col}"
        )
        totals = (
            exploded.groupBy(token_col)
            .agg(expr(f"sum(count) AS n_{diff_col}"))
            .filter(f"n_{diff_col} >= {min_support}")
        )
        return exploded.join(materialize_lookup(totals), token_col)

    return (
        balanced_join(
            explode_edits("lost", "left_token"),
            explode_edits("gained", "right_token").drop("count"),
            ["edit"],
        )
        .filter(f"2 * least(n_lost, n_gained) / (n_lost + n_gained) >= {min_strength}D")
        .groupBy("left_token", "right_token")
        .agg(
            expr("sum(count) AS n_together"),
            expr("max(n_lost) AS n_lost"),
            expr("max(n_gained) AS n_gained"),
        )
        .selectExpr("*", "2 * n_together / (n_lost + n_gained) AS strength")
        .filter(f"n_together >= {min_support} AND strength >= {min_strength}D")
    )


def find_abbreviations(variants: DataFrame) -> DataFrame:
    """Return ``(token, spelled_out)`` for variants whose ``right_token`` is a subsequence of ``left_token``.

    If a token abbreviates several words, the one with the highest ``strength`` is used. Ties break lexicographically.
    """
    matched_length_sql = "aggregate(split(left_token, ''), 0, (n, letter) -> n + int(substr(right_token, n + 1, 1) = letter))"
    return (
        variants.filter(f"{matched_length_sql} = length(right_token)")
        .groupBy(expr("right_token AS token"))
        .agg(expr("min(struct(-strength, left_token)).left_token AS spelled_out"))
    )


def expand_abbreviations(corpus: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Expand each record's ``tokens`` using the ``(token, spelled_out)`` rows in ``abbreviations``.

    Expansion is not recursive, and token order is not preserved. The other columns of ``corpus`` must form a unique key.
    """
    key_cols = [name for name in corpus.columns if name != "tokens"]
    return (
        corpus.selectExpr(*key_cols, "explode_outer(tokens) AS token")
        .join(materialize_lookup(abbreviations), "token", "left")
        .groupBy(*key_cols)
        .agg(expr("collect_list(coalesce(spelled_out, token)) AS tokens"))
    )


def predict_labels(training: DataFrame, records: DataFrame) -> DataFrame:
    """Train on ``(label, tokens)`` rows and return ``(id, predicted)`` for ``(id, tokens)`` records.

    Each token votes for its most frequent label. The vote weight grows steeply with the token's smoothed
    precision, so a single brand name outweighs many generic words. Records with no known tokens fall back to
    the most frequent label overall. Unlike a label-by-feature matrix, this scales to any number of labels.
    """
    top_label_row = (
        training.groupBy("label").count().orderBy(desc("count"), "label").first()
    )
    votes = (
        training.selectExpr("label", "explode(array_distinct(tokens)) AS token")
        .groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(
            expr("min(struct(-count, label)).label AS label"),
            expr("pow(max(count) / (sum(count) + 1), 6) AS vote"),
        )
    )
    top_voted_label = expr(
        "min(if(label IS NULL, NULL, struct(-float(votes), label))).label"
    )
    return (
        records.repartition("id")
        .selectExpr("id", "explode_outer(array_distinct(tokens)) AS token")
        .join(materialize_lookup(votes), "token", "left")
        .groupBy("id", "label")
        .agg(expr("sum(vote) AS votes"))
        .groupBy("id")
        .agg(
            coalesce(
                top_voted_label, lit(top_label_row.label if top_label_row else None)
            ).alias("predicted")
        )
    )
