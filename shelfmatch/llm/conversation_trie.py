"""Build a trie of conversation prefixes and count the tokens that prefix sharing saves in training or serving.

Each node is a distinct prefix of turns, and its *members* are the conversations that start with that prefix. A
node is keyed by its minimum member ID and its depth. The nodes keyed by one conversation's ID form a downward
path, that conversation's *branch*, which ends at its last turn.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, regexp_count

from shelfmatch.llm.centroids import compute_subtree_sums
from shelfmatch.llm.turns import (
    NON_WHITESPACE_PATTERN,
    clean_turns,
    get_conversation_ids,
    number_turns,
)
from shelfmatch.operators.scaling import materialize_lookup
from shelfmatch.sources.scratch import delete_staged, stage

# Maximum number of turns from one conversation in a single window partition.
WINDOW_TURNS = 10_000

_HASH_COLUMNS = ["high", "low"]
_NODE_KEY_COLUMNS = ["conv_id", "depth"]


class Trie(NamedTuple):
    """The nodes of a trie and each conversation's path through them.

    ``nodes`` contains ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_nodes, n_leaves, saved_tokens)``.
    The last three are aggregated over the node's subtree, including the node itself. ``paths`` contains
    ``(member_id, conv_id, depth, is_end)`` for each node and member, where ``is_end`` marks the member's last node.
    """

    nodes: DataFrame
    paths: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
) -> Trie:
    """Build the prefix trie of the conversations in ``(conv_id, turn, role, text)`` rows, with an empty root at depth 0.

    Two turns are equal if their role and full text match, compared by a 128-bit digest. A node saves the tokens of
    its last turn for every member but one. ``n_tokens`` computes the token count from ``role`` and ``text``, and
    defaults to counting tokens delimited by ASCII whitespace. ``conversations`` may list additional ``conv_id``
    values with no turns, which end at the root.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text is treated as empty,
    repeated rows count as separate turns, and rows with a null ``conv_id`` are dropped. Texts and conversations may
    be any length. If there are no conversations, the trie has no root. Other columns are ignored.
    """
    n_tokens = (
        regexp_count("text", lit(f"{NON_WHITESPACE_PATTERN}+"))
        if n_tokens is None
        else n_tokens
    )
    paths_df = _build_prefix_paths(
        clean_turns(turns), conversations, coalesce(n_tokens.cast("long"), lit(0))
    )
    branches_df = paths_df.groupBy("member_id").agg(
        expr("max(depth) AS last_depth"),
        expr("count_if(branch = member_id) AS n_own"),
        # The minimum member ID never decreases along a path, so the largest other branch ID is the parent branch.
        expr("max(if(branch = member_id, NULL, branch)) AS fork"),
    )
    members_df = paths_df.join(materialize_lookup(branches_df), "member_id").selectExpr(
        "*", "last_depth - n_own + 1 AS first_depth"
    )
    nodes_df, _ = stage(
        members_df.groupBy("branch", "depth")
        .agg(
            expr(
                "max(if(branch = member_id, if(depth = first_depth, fork, branch), NULL)) AS parent_branch"
            ),
            expr("count(*) AS n_convs"),
            expr(
                "count_if(depth + 1 BETWEEN first_depth AND last_depth) AS n_children"
            ),
            expr("sum(least(n_own, last_depth - depth + 1)) AS size"),
            expr("(count(*) - 1) * max(n_tokens) AS saved_tokens"),
        )
        .withColumn("n_leaves", expr("bigint(n_children = 0)"))
    )
    ancestors_df = paths_df.filter("branch != member_id").select(
        "member_id", "depth", "branch"
    )
    subtree_totals_df = compute_subtree_sums(
        nodes_df, ancestors_df, ["n_leaves", "saved_tokens"]
    ).selectExpr(
        "branch AS conv_id",
        "depth",
        "parent_branch AS parent_conv_id",
        "n_convs",
        "n_children",
        "size AS n_nodes",
        "n_leaves",
        "saved_tokens",
    )
    is_end_expr = "depth = last_depth AS is_end"
    return Trie(
        subtree_totals_df,
        members_df.selectExpr("member_id", "branch AS conv_id", "depth", is_end_expr),
    )


def deduplicate_prefix_turns(trie: Trie, turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, depth, parent_conv_id, n_convs, role, text)`` rows with each shared prefix stored once.

    ``turns`` must be the rows the trie was built from. Each non-root node is joined to its last turn, which can be
    trained on once with weight ``n_convs``. Nulls and repeated rows are handled as in ``build_prefix_trie``.
    """
    numbered_df = number_turns(clean_turns(turns), "role", "text").withColumnRenamed(
        "position", "depth"
    )
    nodes_df = trie.nodes.select(*_NODE_KEY_COLUMNS, "parent_conv_id", "n_convs")
    return nodes_df.join(numbered_df.hint("merge"), _NODE_KEY_COLUMNS)


def restore_turns(deduplicated_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Rebuild ``(conv_id, turn, role, text)`` rows from the ``deduplicate_prefix_turns`` output and the trie's ``paths``.

    Turns are numbered from 0. Only shared turns are joined; the rest already have their ``conv_id`` and need no shuffle.
    """
    shared_df = materialize_lookup(
        deduplicated_df.filter("n_convs > 1").select(*_NODE_KEY_COLUMNS, "role", "text")
    )
    turn_exprs = ["depth - 1 AS turn", "role", "text"]
    unshared_df = deduplicated_df.filter("n_convs = 1").selectExpr(
        "conv_id", *turn_exprs
    )
    return unshared_df.union(
        paths_df.filter("depth > 0")
        .join(shared_df, _NODE_KEY_COLUMNS)
        .selectExpr("member_id", *turn_exprs)
    )


def _build_prefix_paths(
    turns: DataFrame, conversations: DataFrame | None, n_tokens: Column
) -> DataFrame:
    """Return ``(member_id, depth, branch, n_tokens)`` for every prefix of each conversation, including the empty one.

    A prefix is identified by the XOR of the hashes of its turns, each hashed together with its depth. Unlike a
    hash chain, this can be computed in independent chunks, each of which is then combined with the preceding ones.
    """
    running_window = f"OVER (PARTITION BY conv_id, (position - 1) DIV {WINDOW_TURNS} ORDER BY position)"
    partial_hashes_df, _ = stage(
        number_turns(turns, "digest", n_tokens.alias("n_tokens")).selectExpr(
            "conv_id",
            "position AS depth",
            "n_tokens",
            *(
                f"bit_xor(xxhash64('{hash_col}', position, digest)) {running_window} AS {hash_col}"
                for hash_col in _HASH_COLUMNS
            ),
        )
    )
    preceding_hashes_df = partial_hashes_df.filter(
        f"depth % {WINDOW_TURNS} = 0"
    ).selectExpr(
        "conv_id",
        f"depth DIV {WINDOW_TURNS} AS stretch",
        *(
            f"bit_xor({hash_col}) OVER (PARTITION BY conv_id ORDER BY depth) AS earlier_{hash_col}"
            for hash_col in _HASH_COLUMNS
        ),
    )
    prefixes_df = (
        partial_hashes_df.withColumn("stretch", expr(f"(depth - 1) DIV {WINDOW_TURNS}"))
        .join(materialize_lookup(preceding_hashes_df), ["conv_id", "stretch"], "left")
        .selectExpr(
            *partial_hashes_df.columns[:3],
            *(
                f"{hash_col} ^ coalesce(earlier_{hash_col}, 0) AS {hash_col}"
                for hash_col in _HASH_COLUMNS
            ),
        )
        .union(
            get_conversation_ids(partial_hashes_df, conversations).selectExpr(
                "conv_id", "0L", "0L", "0L", "0L"
            )
        )
    )
    shared_df = (
        prefixes_df.groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("branch"), count("*").alias("n"))
        .filter("n > 1")
    )
    paths_df, _ = stage(
        prefixes_df.join(
            materialize_lookup(shared_df.drop("n")), _HASH_COLUMNS, "left"
        ).selectExpr(
            "conv_id AS member_id",
            "depth",
            "coalesce(branch, conv_id) AS branch",
            "n_tokens",
        )
    )
    delete_staged(partial_hashes_df)
    return paths_df
