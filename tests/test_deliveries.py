"""Tests for the text file jobs, via the Python API and the CLI. The malformed lines are synthetic."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from shelfmatch import cli
from shelfmatch.plans import deliveries
from shelfmatch.plans.deliveries import Delivery
from tests.compare import collect_sorted_rows, collect_scores
from tests.samples import (
    SHOP_GOLD,
    SHOP_LEFT,
    SHOP_RIGHT,
    SHOP_SCORES,
    SHOP_STOP_WORDS,
    create_df,
)

REJECTED_LINES = [
    ("gold", "1.csv", "a1;b1"),
    ("left", "1.csv", '"a7","cut'),
    ("right", "2.csv", ""),
]


@pytest.fixture
def delivery(tmp_path) -> Delivery:
    def make_catalog_lines(texts):
        return [
            '"id","title","description","manufacturer","price"',
            *(f'"{k}","{t}",,,5' for k, t in texts.items()),
        ]

    files = {
        "left/1.csv": [*make_catalog_lines(SHOP_LEFT), '"a7","cut'],
        "right/1.csv": make_catalog_lines(SHOP_RIGHT),
        "right/2.csv": [*make_catalog_lines({}), ""],
        "stop_words": SHOP_STOP_WORDS,
        "gold/1.csv": [
            '"idLeft","idRight"',
            "a1;b1",
            *(f'"{a}","{b}"' for a, b in SHOP_GOLD + SHOP_GOLD[:1]),
        ],
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("".join(f"{line}\n" for line in content))
    return Delivery(
        *(str(tmp_path / name) for name in ("left", "right", "stop_words", "gold"))
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def command(spark, delivery, output):
    """Provide a function that runs a CLI command on the delivery and returns a reader for its output tables."""

    def run_command(name, *options):
        input_args = [
            "--left",
            delivery.left,
            "--right",
            delivery.right,
            "--stop-words",
            delivery.stop_words,
        ]
        cli.main(
            [name, *input_args, "--gold", delivery.gold, "--output", output, *options],
            spark,
        )
        return lambda table_name: spark.read.parquet(f"{output}/{table_name}")

    return run_command


def test_ingest(command):
    read_table = command("ingest")
    assert collect_sorted_rows(read_table("records"))[0] == (
        "left",
        "a1",
        "Photo editor pro  ",
    )
    assert read_table("records").count() == 7
    assert collect_sorted_rows(read_table("quarantine")) == REJECTED_LINES[1:]


def test_ingest_as_csv(command):
    read_table = command("ingest", "--dialect", "csv")
    assert collect_sorted_rows(read_table("records"))[0] == (
        "left",
        "a1",
        "Photo editor pro",
        None,
        None,
        "5",
    )
    assert collect_sorted_rows(read_table("quarantine")) == REJECTED_LINES[1:]


def test_ingest_gold(spark, delivery, output):
    cli.main(["ingest-gold", "--gold", delivery.gold, "--output", output], spark)
    assert collect_sorted_rows(spark.read.parquet(f"{output}/gold")) == [
        (*pair, n) for pair, n in zip(SHOP_GOLD, [2, 1, 1, 1])
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{output}/quarantine"))
        == REJECTED_LINES[:1]
    )


def test_check_reports_every_rejected_line(command, caplog):
    assert collect_sorted_rows(command("check")("quarantine")) == REJECTED_LINES
    assert "3 lines could not be parsed" in caplog.text


def test_idf_histogram_is_written_and_printed(command, capsys):
    histogram_df = command("idf-histogram")("result")
    assert dict(
        collect_sorted_rows(histogram_df.filter("n_tokens > 0"), "bin", "n_tokens")
    ) == {0: 1, 12: 3, 49: 5}
    assert "lower_edge" in capsys.readouterr().out


def test_mean_scores(command):
    assert collect_sorted_rows(command("mean-scores")("result")) == [
        pytest.approx((3, 9, 0.422776052, 0.037902350))
    ]


def test_sweep_reports_unscored_gold_pairs(command):
    read_table = command("sweep")
    assert collect_sorted_rows(
        read_table("result").filter("step IN (10, 30, 100)"), "step", "tp", "fp", "fn"
    ) == [
        (10, 2, 1, 2),
        (30, 1, 1, 3),
        (100, 1, 0, 3),
    ]
    assert collect_sorted_rows(read_table("unscored_gold")) == SHOP_GOLD[2:]
    assert collect_sorted_rows(read_table("quarantine")) == REJECTED_LINES


def test_score_candidates_with_default_stop_words(spark, delivery):
    scores_df = deliveries.score_candidates(spark, replace(delivery, stop_words=None))
    assert collect_scores(scores_df) == pytest.approx(SHOP_SCORES)


def test_score_all_includes_zeros(command):
    expected = {
        (a, b): SHOP_SCORES.get((a, b), 0) for a in SHOP_LEFT for b in SHOP_RIGHT
    }
    assert collect_scores(command("score-all")("result")) == pytest.approx(expected)


def test_score_all_scores_every_row_with_duplicate_id(delivery, command):
    Path(delivery.left, "2.csv").write_text('"a1","Chess trainer",,,5\n' * 2)
    scores_df = command("score-all")("result")
    assert scores_df.count() == 6 * 3
    assert collect_sorted_rows(
        scores_df.filter("left_id = 'a1' AND right_id = 'b3'"), "similarity"
    ) == [(pytest.approx(score),) for score in (0, 1, 1)]


@pytest.mark.parametrize(
    "right_id, expected", [("b1", [0.341121146]), ("b3", [0]), ("unknown", [])]
)
def test_score_pair(command, right_id, expected):
    result_df = command("score-pair", "--left-id", "a2", "--right-id", right_id)(
        "result"
    )
    assert collect_sorted_rows(result_df) == [
        ("a2", right_id, pytest.approx(score)) for score in expected
    ]


def test_score_pairs_from_file(delivery, command):
    read_table = command("score-pair", "--pairs", delivery.gold)
    assert collect_scores(read_table("result")) == pytest.approx(
        {pair: SHOP_SCORES.get(pair, 0) for pair in SHOP_GOLD[:3]}
    )
    assert collect_sorted_rows(
        read_table("quarantine").filter("source = 'pairs'"), "line"
    ) == [("a1;b1",)]


@pytest.mark.parametrize(
    "options", [[], ["--left-id", "a1"], ["--right-id", "b1", "--pairs", "pairs.csv"]]
)
def test_score_pair_requires_either_two_ids_or_path(command, options):
    with pytest.raises(ValueError, match="either"):
        command("score-pair", *options)


def test_score_texts(command):
    result_df = command(
        "score-texts",
        "--left-text",
        "The photo photo album",
        "--right-text",
        "new Album maker",
    )("result")
    assert collect_sorted_rows(result_df) == [
        (1, pytest.approx(SHOP_SCORES["a2", "b2"]))
    ]


def test_score_texts_from_table(spark, tmp_path, command):
    rows = [(1, "The photo photo album", "Album maker"), (2, None, "chess")]
    create_df(
        spark, rows, "pair_id long, left_text string, right_text string"
    ).write.parquet(f"{tmp_path}/texts")
    result_df = command("score-texts", "--pairs", f"{tmp_path}/texts", "--strict")(
        "result"
    )
    assert collect_sorted_rows(result_df) == [
        (1, 0, pytest.approx(SHOP_SCORES["a2", "b2"])),
        (2, 0, 0),
    ]


def test_strict_scoring_fails_on_unknown_token(command):
    with pytest.raises(SparkRuntimeException, match="not in the dictionary: new"):
        command(
            "score-texts",
            "--left-text",
            "album",
            "--right-text",
            "the new album",
            "--strict",
        )


def test_lines_are_read_once(spark, delivery):
    parsed = deliveries._parse_catalogs(spark, delivery)
    Path(delivery.left, "1.csv").write_text("")
    assert (
        collect_sorted_rows(deliveries._get_rejected_lines(parsed))
        == REJECTED_LINES[1:]
    )
    assert deliveries._build_corpus(parsed, delivery).count() == 7


def test_evaluation_requires_gold(spark, delivery):
    with pytest.raises(ValueError, match="known matches"):
        deliveries.report_mean_scores(spark, replace(delivery, gold=None))


def test_table_job_runs_from_cli(spark, folders, output):
    cli.main(
        [
            "run",
            "token_join_load",
            "--data",
            folders["awkward"],
            "--set",
            "top=2",
            "--output",
            output,
        ],
        spark,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/result"), "rank", "token"
    ) == [(1, "w0"), (2, "w3")]
