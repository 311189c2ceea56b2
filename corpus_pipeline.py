"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Stages require only ``doc_id`` and ``text``, and all but the last preserve the input
columns, whatever their names. Null values and duplicate rows are allowed, and empty input produces empty
output. Texts are processed whole, so the longest text determines a task's peak memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from shelfmatch.llm import jobs
from shelfmatch.llm.decontamination import drop_contaminated
from shelfmatch.llm.jaccard_join import drop_near_duplicates
from shelfmatch.llm.quality import filter_by_quality
from shelfmatch.llm.secret_scan import redact_secrets, scan_secrets
from shelfmatch.sources.scratch import delete_staged, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is scored as an empty string, and duplicate rows are all kept or all dropped. A long text needs
    about 30 times its size in memory.
    """
    return filter_by_quality(
        docs, jobs.quality_model(spark, docs, sf_dir), jobs.MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Null ids sort last and ties are broken by row content, so exactly one row per group is kept. Texts with no
    words are always kept. A long text needs about 30 times its size in memory.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Texts with no words are kept, and duplicate rows are all kept or all dropped. A long text needs about 15
    times its size in memory.
    """
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``, if present, for the modified texts.

    No rows are dropped, and null text stays null. A long text containing a secret is rebuilt from a character
    array, which needs about 60 times its size in memory.
    """
    redacted = redact_secrets(
        scan_secrets(docs.select(struct("*").alias("row"), "text"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(size("secrets") > 0, length("text")).otherwise(col("row.n_chars")),
        )
    return redacted.select(row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, with a round-trip decoding check.

    Returns one row per input row and drops any extra columns. Null text produces nulls. Long texts are not chunked.
    """
    return jobs.encode_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, passing intermediate results through the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage_fn) in enumerate(STAGES):
        staged_docs, _ = stage(stage_fn(spark, docs, sf_dir))
        if stage_index:
            delete_staged(docs)
        docs = staged_docs
    return docs
