"""Small synthetic texts and tables for testing the corpus operators."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "jé",
    "ki",
    "lo",
    "mu",
    "ña",
    "pö",
    "ri",
    "su",
    "te",
    "vo",
]
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def generate_prose(rng: random.Random, n: int) -> str:
    return " ".join(words(rng, n))


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``original`` with ``n_edits`` random word substitutions, insertions or deletions."""
    edited = list(original)
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited[pos : pos + n_removed] = [f"x{rng.randrange(10**6)}"] * n_added
    return edited


def create_df(spark, rows, schema: str = "doc_id long, text string"):
    """Create a DataFrame via Arrow so that reading it does not need a Python worker."""
    empty_df = spark.createDataFrame([], schema)
    if not rows:
        return empty_df
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(empty_df.schema))
    )


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table in ``SCHEMAS`` to ``folder`` and return its path. Unspecified tables are empty."""
    for name, fields in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(rows_by_table.get(name, []), pa.schema(fields)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _to_arrow_table(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` for a null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def group_conversations(rows, conv_ids=()) -> dict[int, list[tuple]]:
    """Group rows into sorted ``(turn, role, text)`` lists by conversation. A null role or text becomes empty."""
    conversations = {conv_id: [] for conv_id in conv_ids if conv_id is not None}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return conversations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
