"""Detect malformed conversations and repair them with minimum-cost edits.

1. Encode each turn as a symbol for its role and fault, and each conversation as a signature of those symbols.
2. Range-partition the distinct signatures by suffix, so that each task builds and solves its own part of the
   shared-suffix graph from ``repair_automaton``.
3. Join the repair plans back to the conversations. Only then is the text shuffled, once.

Very long conversations are split into segments, starting from the end. Each segment is first summarized for every
possible entry state and tail profile. Chaining the summaries gives each segment's actual boundary states, so it can
be solved independently. The text of these conversations is shuffled twice to avoid collecting it in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    element_at,
    expr,
    first,
    lit,
    reverse,
    right,
    rtrim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from shelfmatch.llm.repair_automaton import (
    AFTER_SYSTEM,
    CLOSING_EDITS,
    EDIT_COSTS,
    START,
    SuffixGraph,
    transfer,
)
from shelfmatch.llm.turns import (
    NON_WHITESPACE_PATTERN,
    clean_turns,
    get_conversation_ids,
    number_turns,
)
from shelfmatch.operators.scaling import materialize_lookup, tasks_for
from shelfmatch.sources.scratch import stage

# Maximum number of turns from one conversation collected into a single row.
TURNS_PER_SEGMENT = 8_192
# Maximum bytes of text from one conversation that a window holds in memory.
WINDOW_BYTES = 32 * 2**20
# A task resets its graph at this size. Signatures are sorted by suffix, so only one path has to be rebuilt.
MAX_GRAPH_NODES = 500_000

FAULT_TYPES = ("blank", "duplicate", "truncated")

_VALID_ROLE_PAIR_PATTERN = "su|ua|au"
_PLAN_KEY_COLUMNS = ["signature", "tail", "entry"]
_PLAN_SCHEMA = pa.schema(
    {
        "signature": pa.string(),
        "tail": pa.int64(),
        "entry": pa.int64(),
        "cost": pa.int64(),
        "edits": pa.list_(pa.string()),
        "states": pa.list_(pa.int8()),
        "offsets": pa.list_(pa.int32()),
    }
)
_TRANSFER_TYPE = pa.struct(
    {"heads": pa.list_(pa.int16()), "exits": pa.list_(pa.list_(pa.int8()))}
)


class RepairResult(NamedTuple):
    """A per-conversation fault report and the repaired turns.

    ``report`` contains ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``. ``turns`` contains
    the repaired ``(conv_id, turn, role, text, edit)`` rows, numbered from 0, and is evaluated lazily.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, conversations: DataFrame | None = None
) -> RepairResult:
    """Repair ``(conv_id, turn, role, text)`` rows so each conversation's roles match ``(system? (user assistant)+)?``.

    Roles are identified by their first letter. Each turn gets the first fault that applies: ``blank`` if it is all
    ASCII whitespace, ``duplicate`` if the same role and text occur earlier in the conversation, and ``truncated`` if
    it does not end in ``.``, ``!`` or ``?``. ``gaps`` counts the missing numbers between the minimum and maximum
    ``turn``, and ``illegal`` counts adjacent role pairs other than system-user, user-assistant and assistant-user.

    A turn can be kept (K) at cost 0, reassigned to user or assistant (R) at cost 2, or deleted (D) at cost 3. Blank
    and duplicate turns must be deleted. Inserting an empty turn (I) costs 2, and retaining a truncated turn costs 1
    extra. ``audit`` is the minimum-cost edit sequence, with ties broken lexicographically.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text is treated as empty,
    repeated rows count as duplicates, and rows with a null ``conv_id`` are dropped. ``conversations`` may list
    additional ``conv_id`` values with no turns, which get zero counts and an empty audit. Texts and conversations
    may be any length. Empty input gives empty results, and other columns are ignored.
    """
    turns = clean_turns(turns)
    diagnosed_df = _detect_faults(turns)
    segments_df, metrics = stage(
        _build_segments(diagnosed_df),
        n_later="count_if(segment > 0)",
        n_bulky="count_if(is_bulky)",
    )
    ids_df = get_conversation_ids(segments_df, conversations)
    if metrics["n_later"]:
        with_boundaries_df = segments_df.join(
            materialize_lookup(_compute_boundary_states(segments_df)),
            ["conv_id", "segment"],
            "left",
        )
        segments_df = with_boundaries_df.fillna({"tail": 0, "entry": START})
    else:
        segments_df = segments_df.selectExpr("*", "0L AS tail", f"{START}L AS entry")
    closing_edits = when(
        col("segment") == 0, lit(list(CLOSING_EDITS))[element_at("states", -1)]
    ).otherwise("")
    planned_df = segments_df.join(
        materialize_lookup(_compute_repair_plans(segments_df)), _PLAN_KEY_COLUMNS
    ).withColumn("closing", closing_edits)
    if not metrics["n_bulky"]:
        return RepairResult(
            _build_report(planned_df, ids_df), _repair_single_segment(turns, planned_df)
        )
    oversized_ids_df = materialize_lookup(
        segments_df.where("is_bulky").select("conv_id").distinct()
    )
    single_segment_df = _repair_single_segment(
        turns.join(oversized_ids_df, "conv_id", "left_anti"), planned_df
    )
    multi_segment_df = _repair_multi_segment(
        *(
            df.join(oversized_ids_df, "conv_id", "left_semi")
            for df in (turns, diagnosed_df, planned_df)
        )
    )
    return RepairResult(
        _build_report(planned_df, ids_df), single_segment_df.union(multi_segment_df)
    )


def _detect_faults(turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, position, turn, initial, digest, n_bytes, fault)``, with positions counted from the end."""
    text_fault = when(~col("text").rlike(NON_WHITESPACE_PATTERN), "blank").when(
        ~right(rtrim("text", lit(" \t\n\x0b\x0c\r")), lit(1)).isin(*".!?"), "truncated"
    )
    n_bytes = expr("bigint(octet_length(role)) + octet_length(text) AS n_bytes")
    columns = [
        "turn",
        "digest",
        expr("rpad(role, 1) AS initial"),
        n_bytes,
        text_fault.alias("flaw"),
    ]
    numbered_df, _ = stage(number_turns(turns, *columns, from_end=True))
    duplicates_df = (
        numbered_df.where("NOT flaw <=> 'blank'")
        .groupBy("conv_id", "digest")
        .agg(F.max("position").alias("earliest"), count("*").alias("n"))
        .where("n > 1")
    )
    return numbered_df.join(
        materialize_lookup(duplicates_df), ["conv_id", "digest"], "left"
    ).selectExpr(
        "* EXCEPT (flaw, earliest, n)",
        "if(position < earliest, 'duplicate', flaw) AS fault",
    )


def _build_segments(diagnosed_df: DataFrame) -> DataFrame:
    """Return one row per ``segment``, numbered from the end, with its ``signature``, role ``initials`` and counts."""
    symbol_expr = "CASE WHEN fault IS NULL THEN role WHEN fault = 'truncated' THEN upper(role) ELSE 'x' END"
    return (
        diagnosed_df.selectExpr(
            "*", "if(initial IN ('s', 'u', 'a'), initial, 'o') AS role"
        )
        .groupBy("conv_id", expr(f"(position - 1) DIV {TURNS_PER_SEGMENT} AS segment"))
        .agg(
            expr(
                f"sort_array(collect_list(struct(position, role, {symbol_expr} AS symbol)), false) AS own"
            ),
            expr("sort_array(collect_set(turn)) AS numbers"),
            expr("sum(n_bytes) AS n_bytes"),
            *(expr(f"count_if(fault = '{fault}') AS {fault}") for fault in FAULT_TYPES),
        )
        .selectExpr(
            "conv_id",
            "segment",
            "array_join(own.symbol, '') AS signature",
            "array_join(own.role, '') AS initials",
            "try_element_at(numbers, 1) AS first_number",
            "try_element_at(numbers, -1) AS last_number",
            "size(numbers) AS n_numbers",
            f"segment > 0 OR n_bytes > {WINDOW_BYTES} AS is_bulky",
            *FAULT_TYPES,
        )
    )


def _compute_boundary_states(segments_df: DataFrame) -> DataFrame:
    """Compute the tail profile and entry state of each segment in multi-segment conversations."""

    def summarize_signatures(signatures: pa.Array) -> pa.Array:
        summaries = map(transfer, signatures.to_pylist())
        return pa.array(
            [(heads.tolist(), exits.tolist()) for heads, exits in summaries],
            _TRANSFER_TYPE,
        )

    def propagate_states(group: pa.Table) -> pa.Table:
        group = group.sort_by("segment")
        tails, entries = [0], [START]
        for heads in group["heads"][:-1]:
            tails.append(heads[tails[-1]].as_py())
        for segment in range(len(group) - 1, 0, -1):
            entries.append(group["exits"][segment][tails[segment]][entries[-1]].as_py())
        return pa.table(
            {
                "conv_id": group["conv_id"],
                "segment": group["segment"],
                "tail": tails,
                "entry": entries[::-1],
            }
        )

    multi_segment_df = segments_df.join(
        materialize_lookup(segments_df.where("segment = 1").select("conv_id")),
        "conv_id",
        "left_semi",
    )
    summary = arrow_udf(summarize_signatures, from_arrow_type(_TRANSFER_TYPE))(
        "signature"
    ).alias("summary")
    n_tasks = segments_df.sparkSession.sparkContext.defaultParallelism
    return (
        multi_segment_df.repartition(n_tasks, "conv_id", "segment")
        .select("conv_id", "segment", summary)
        .select("conv_id", "segment", "summary.*")
        .groupBy("conv_id")
        .applyInArrow(
            propagate_states, "conv_id long, segment long, tail long, entry long"
        )
    )


def _compute_repair_plans(segments_df: DataFrame) -> DataFrame:
    """Compute a repair plan for each distinct plan key. Only the path at a partition boundary is solved twice.

    ``offsets`` holds the number of repaired turns before each original turn, followed by the total.
    """

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = SuffixGraph()
        for batch in batches:
            plans = []
            for signature, tail, entry in zip(
                *(batch[name].to_pylist() for name in _PLAN_KEY_COLUMNS)
            ):
                if len(graph) > max_nodes:
                    graph = SuffixGraph()
                cost, edits, states = graph.plan(graph.add(signature, tail), entry)
                offsets = accumulate(
                    (len(turn_edits) - turn_edits.count("D") for turn_edits in edits),
                    initial=0,
                )
                plans.append((cost, edits, states, list(offsets)))
            yield pa.record_batch(
                [*batch.columns, *map(list, zip(*plans))], _PLAN_SCHEMA
            )

    max_nodes = MAX_GRAPH_NODES
    plan_keys_df, metrics = stage(
        segments_df.select(*_PLAN_KEY_COLUMNS).distinct(),
        n_symbols="sum(length(signature))",
    )
    suffix_order = [col("tail"), reverse("signature")]
    partitioned_df = plan_keys_df.repartitionByRange(
        tasks_for(segments_df.sparkSession, metrics["n_symbols"]), *suffix_order
    )
    return partitioned_df.sortWithinPartitions(*suffix_order).mapInArrow(
        solve_partition, from_arrow_schema(_PLAN_SCHEMA)
    )


def _build_report(planned_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Aggregate segments per conversation. A turn pair spanning two segments counts toward the later turn's segment."""
    segment_window = "OVER (PARTITION BY conv_id ORDER BY segment DESC)"
    return (
        planned_df.selectExpr(
            "conv_id",
            "segment",
            *FAULT_TYPES,
            "first_number",
            "last_number",
            f"n_numbers - if(lag(last_number) {segment_window} = first_number, 1, 0) AS n_numbers",
            f"concat(right(lag(initials, 1, '') {segment_window}, 1), initials) AS initials",
            f"cost + {EDIT_COSTS['I']} * length(closing) AS cost",
            "concat(array_join(edits, ''), closing) AS audit",
        )
        .groupBy("conv_id")
        .agg(
            expr(
                "try_add(try_subtract(max(last_number), min(first_number)), 1 - sum(n_numbers)) AS gaps"
            ),
            *(F.sum(fault).alias(fault) for fault in FAULT_TYPES),
            expr(
                f"sum(length(initials) - 1 - regexp_count(initials, '(?={_VALID_ROLE_PAIR_PATTERN}).')) AS illegal"
            ),
            F.sum("cost").alias("cost"),
            expr(
                "array_join(sort_array(collect_list(struct(segment, audit)), false).audit, '') AS audit"
            ),
        )
        .join(ids_df.hint("merge"), "conv_id", "right")
        .fillna(0)
        .fillna("")
    )


def _repair_single_segment(turns: DataFrame, planned_df: DataFrame) -> DataFrame:
    """Repair single-segment conversations. The join with the plans reuses the partitioning of the numbering window."""
    position_expr = "row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC, role DESC, text DESC) AS position"
    return _apply_edits(
        planned_df.where("segment = 0"),
        turns.selectExpr("*", position_expr),
        ["conv_id"],
    )


def _repair_multi_segment(
    turns: DataFrame, diagnosed_df: DataFrame, planned_df: DataFrame
) -> DataFrame:
    """Repair oversized conversations by segment. Text is joined on digest, which is unique among retainable turns."""
    contents_df = turns.groupBy("conv_id", "digest").agg(
        first("role").alias("role"), first("text").alias("text")
    )
    segmented_turns_df = (
        diagnosed_df.where("fault IS NULL OR fault = 'truncated' OR position = 1")
        .join(contents_df.hint("merge"), ["conv_id", "digest"])
        .selectExpr("*", f"(position - 1) DIV {TURNS_PER_SEGMENT} AS segment")
    )
    return _apply_edits(planned_df, segmented_turns_df, ["conv_id", "segment"])


def _apply_edits(planned_df: DataFrame, turns: DataFrame, keys: list[str]) -> DataFrame:
    """Apply the planned edits to the turn at each ``position``. The final turn also emits the closing insertions."""
    running_window = "OVER (PARTITION BY conv_id ORDER BY segment DESC)"
    plans_df = planned_df.selectExpr(
        *keys,
        "edits",
        "closing",
        "offsets",
        f"sum(element_at(offsets, -1)) {running_window} - element_at(offsets, -1) AS n_before",
        f"max(int(array_contains(states, {AFTER_SYSTEM}))) {running_window} AS n_system",
    )
    return (
        turns.select(*keys, "position", "role", "text")
        .join(plans_df.hint("merge"), keys)
        .selectExpr(
            "*", f"int(size(edits) - 1 - (position - 1) % {TURNS_PER_SEGMENT}) AS at"
        )
        .selectExpr(
            "*",
            "n_before + offsets[at] AS first_turn",
            "edits[at] || if(position = 1, closing, '') AS move",
        )
        .selectExpr("*", "posexplode(regexp_extract_all(move, '[^D]', 0)) AS (n, edit)")
        .selectExpr(
            "conv_id",
            "first_turn + n AS turn",
            "if(edit = 'K', role, if((first_turn + n + n_system) % 2 = 0, 'user', 'assistant')) AS role",
            "if(edit = 'I', '', text) AS text",
            "edit",
        )
    )
