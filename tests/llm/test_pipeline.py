from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.corpus import create_df, sort_rows, generate_prose, write_tables

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(1)
ITEM = generate_prose(RNG, 25)
CLEAN = [generate_prose(RNG, 120) for _ in range(150)]
# The low-quality texts and the credential are synthetic test data.
JUNK_TEXTS = [generate_prose(RNG, 120).replace(" ", "### ") for _ in range(60)]
SECRET = 'token = "hunter22"'


def make_document(doc_id, text):
    return doc_id, text, "en", "web", text and len(text) or 0


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(2)
    dirty_texts = [
        CLEAN[0],
        f"{CLEAN[1]} more",
        f"{generate_prose(rng, 90)} {ITEM}",
        f"{generate_prose(rng, 90)} {SECRET} end",
    ]
    labels = [(n, int(n < len(CLEAN)), 0) for n in range(len(CLEAN + JUNK_TEXTS))]
    documents = [
        make_document(*row) for row in enumerate(CLEAN + JUNK_TEXTS + dirty_texts)
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        labels=labels,
        benchmark=[(1, ITEM)],
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).count() == 0


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, folder, name, apply
):
    long_text = generate_prose(random.Random(3), 50_000)
    rows = [
        (None,) * 5,
        (900, "", None, None, 7),
        make_document(None, CLEAN[5]),
        make_document(901, long_text),
        make_document(902, CLEAN[6]),
    ]
    extra_cols = [
        "score",
        "secrets",
        "row",
        "leaks",
        "ids",
        "n_links",
        "text_hash",
        "block",
    ]
    docs = create_df(spark, [*rows, rows[-1]], DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"'mine' AS {column}" for column in extra_cols)
    )
    result = apply(spark, docs, folder)
    retained_rows = rows if name == "near_duplicates" else [*rows, rows[-1]]
    if name == "encoding":
        expected = [(row[0], row[1] is not None or None) for row in retained_rows]
        assert sort_rows(result.select("doc_id", "round_trip").collect()) == sort_rows(
            expected
        )
    else:
        assert result.dtypes == docs.dtypes
        assert sort_rows(result.collect()) == sort_rows(
            (*row, *["mine"] * len(extra_cols)) for row in retained_rows
        )


def test_redaction_updates_n_chars(spark, folder):
    redacted = corpus_pipeline.redact(
        spark,
        create_df(
            spark, [make_document(1, f"é {SECRET}{SECRET[:-1]}2")], DOCUMENTS_SCHEMA
        ),
        folder,
    )
    assert redacted.collect() == [
        make_document(1, 'é token = "[SECRET]"token = "[SECRET]')
    ]


def test_redaction_does_not_require_n_chars_column(spark, folder):
    assert corpus_pipeline.redact(
        spark, create_df(spark, [(1, SECRET)]), folder
    ).collect() == [(1, 'token = "[SECRET]"')]


def test_each_stage_processes_multi_megabyte_text_without_truncation(spark, folder):
    long_text = generate_prose(random.Random(4), 500_000)

    def run_stage(stage, *texts):
        return dict(
            row[:2]
            for row in stage(
                spark, create_df(spark, list(enumerate(texts, 1_000))), folder
            ).collect()
        )

    labelled_df = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text"
    )
    docs = labelled_df.union(
        create_df(
            spark,
            [
                (1_000, long_text),
                (1_001, long_text[:9_000] + long_text.replace(" ", "### ")),
            ],
        )
    )
    filtered_df = corpus_pipeline.filter_quality(spark, docs, folder).filter(
        "doc_id >= 1000"
    )
    assert filtered_df.select("doc_id").collect() == [(1_000,)]
    assert run_stage(
        corpus_pipeline.deduplicate,
        long_text,
        f"{long_text} more",
        long_text[:1_500_000],
    ).keys() == {1_000, 1_002}
    assert run_stage(
        corpus_pipeline.decontaminate, long_text, f"{long_text} {ITEM}"
    ).keys() == {1_000}
    assert (
        run_stage(corpus_pipeline.redact, f"{long_text} {SECRET}")[1_000].removeprefix(
            long_text
        )
        == ' token = "[SECRET]"'
    )
    assert len(run_stage(corpus_pipeline.encode, long_text)[1_000]) > 500_000


def test_encode_raises_when_tokenizer_dir_is_unset(spark, folder, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        corpus_pipeline.encode(spark, create_df(spark, []), folder)
