"""Schemas and readers for the input tables, each stored in the data directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PRODUCT_FIELDS_DDL = (
    "title string, description string, manufacturer string, price string"
)
_PRODUCTS_SCHEMA = f"row_no bigint, id string, {_PRODUCT_FIELDS_DDL}"
_LINES_SCHEMA = "file_name string, line string"

SCHEMAS = {
    "left_products": _PRODUCTS_SCHEMA,
    "right_products": _PRODUCTS_SCHEMA,
    "watch_products": _PRODUCTS_SCHEMA,
    "left_lines": _LINES_SCHEMA,
    "right_lines": _LINES_SCHEMA,
    "gold_lines": _LINES_SCHEMA,
    "stop_words": "word string",
    "gold_pairs": "left_id string, right_id string",
    "listing_updates": (
        f"update_id bigint, id string, is_deleted boolean, {_PRODUCT_FIELDS_DDL}, "
        "changed_at timestamp, received_at timestamp"
    ),
    "pair_requests": "request_id bigint, left_id string, right_id string, requested_at timestamp",
    "text_pairs": "pair_id bigint, left_text string, right_text string",
    "term_vectors": (
        "row_no bigint, side string, id string, terms array<struct<token string, weight double>>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, using the schema of the table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
