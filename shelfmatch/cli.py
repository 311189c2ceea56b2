"""Command-line interface: ``python -m shelfmatch --help``."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmatch import streaming
from shelfmatch.plans import TABLE_JOBS, deliveries
from shelfmatch.plans.catalogs import Catalogs
from shelfmatch.session import get_session
from shelfmatch.sources.lines import GOLD_HEADER
from shelfmatch.sources.store import write_table

# These commands write their own output. Results of other commands are written to ``<output>/result``.
INGEST_COMMANDS = {
    "match": deliveries.match_catalogs,
    "ingest": deliveries.ingest_catalogs,
    "check": deliveries.check_delivery,
}
REPORT_COMMANDS = {
    "idf-histogram": deliveries.report_idf_histogram,
    "mean-scores": deliveries.report_mean_scores,
    "score": deliveries.score_candidates,
    "score-all": deliveries.score_all_pairs,
    "score-pair": deliveries.score_id_pairs,
    "score-texts": deliveries.score_texts,
    "sweep": deliveries.report_threshold_sweep,
}
# Command-specific options, forwarded to the job as keyword arguments.
COMMAND_OPTIONS = {
    "match": {
        "threshold": {
            "type": float,
            "default": 0.5,
            "help": "least similarity (default 0.5)",
        }
    },
    "score-pair": {
        "left_id": {"help": "id of the left record"},
        "right_id": {"help": "id of the right record"},
        "pairs": {
            "help": "instead of two ids: text file or folder of id pairs, written like known matches"
        },
    },
    "score-texts": {
        "left_text": {"help": "one text"},
        "right_text": {"help": "the text to compare it with"},
        "pairs": {
            "help": "instead of two texts: Parquet table of pair_id, left_text and right_text"
        },
        "strict": {
            "action": "store_true",
            "help": "fail on a token that the catalogs lack",
        },
    },
}
STREAM_JOBS = {
    "catalog-ingest": streaming.CatalogIngest,
    "idf-dictionary": streaming.DictionaryBuilder,
    "listing-matches": streaming.ListingMatches,
    "current-links": streaming.CurrentLinks,
    "vocabulary-drift": streaming.VocabularyDrift,
    "request-quality": streaming.RequestQuality,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfmatch").setLevel(logging.INFO)
    args.action(spark or get_session(args.master), args).show(args.show, truncate=60)


def _run_ingest_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    delivery = deliveries.Delivery(
        args.left,
        args.right,
        args.stop_words,
        args.gold,
        args.dialect,
        args.gold_header,
    )
    options = {
        name: getattr(args, name) for name in COMMAND_OPTIONS.get(args.command, ())
    }
    if args.command in REPORT_COMMANDS:
        return _write_result(
            REPORT_COMMANDS[args.command](spark, delivery, args.output, **options),
            args.output,
        )
    return INGEST_COMMANDS[args.command](spark, delivery, args.output, **options)


def _ingest_gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return deliveries.ingest_gold(spark, args.gold, args.output, args.gold_header)


def _run_report_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = TABLE_JOBS[args.job]
    options = dict(args.set)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = args.output
    return _write_result(job(spark, args.data, **options), args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = STREAM_JOBS[args.job](
        Catalogs(spark, args.data), args.output, **dict(args.set)
    )
    return job.follow(args.input, args.every)


def _write_result(result: DataFrame, output_dir: str | None) -> DataFrame:
    return write_table(result, f"{output_dir}/result") if output_dir else result


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "'")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfmatch", description="Match product catalogs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, action: Callable, requires_output: bool
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--output",
            required=requires_output,
            help="folder for the tables that the command writes",
        )
        subparser.add_argument(
            "--master", help="Spark master, if not run through spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of rows to print (default 20)"
        )
        subparser.set_defaults(action=action)
        return subparser

    def add_gold_args(subparser: argparse.ArgumentParser, required: bool) -> None:
        subparser.add_argument(
            "--gold", required=required, help="text file or folder of known matches"
        )
        subparser.add_argument(
            "--gold-header",
            default=GOLD_HEADER,
            help="first field of their header lines",
        )

    def add_job_args(
        subparser: argparse.ArgumentParser, jobs: dict[str, Callable]
    ) -> None:
        subparser.add_argument(
            "job", choices=jobs, metavar="job", help="one of the jobs below"
        )
        subparser.add_argument("--data", required=True, help="folder of Parquet tables")
        subparser.add_argument(
            "--set",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="job option",
        )
        subparser.epilog = "jobs:\n" + "\n".join(
            f"  {name:28}{_get_job_summary(job)}" for name, job in jobs.items()
        )

    for name, job in {**INGEST_COMMANDS, **REPORT_COMMANDS}.items():
        subparser = add_command(
            name,
            _get_job_summary(job),
            _run_ingest_command,
            requires_output=name in INGEST_COMMANDS,
        )
        subparser.add_argument(
            "--left", required=True, help="text file or folder of the left catalog"
        )
        subparser.add_argument(
            "--right", required=True, help="text file or folder of the right catalog"
        )
        subparser.add_argument(
            "--stop-words",
            help="text file with one word per line (default: English words)",
        )
        subparser.add_argument(
            "--dialect",
            choices=("line", "csv"),
            default="line",
            help="grammar of catalog lines",
        )
        add_gold_args(subparser, required=name in ("mean-scores", "sweep"))
        for option, settings in COMMAND_OPTIONS.get(name, {}).items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    add_gold_args(
        add_command(
            "ingest-gold",
            _get_job_summary(deliveries.ingest_gold),
            _ingest_gold,
            requires_output=True,
        ),
        required=True,
    )
    add_job_args(
        add_command(
            "run",
            "Run a job on a folder of tables.",
            _run_report_command,
            requires_output=False,
        ),
        TABLE_JOBS,
    )
    subparser = add_command(
        "stream", "Start or resume a streaming job.", _run_stream, requires_output=True
    )
    add_job_args(subparser, STREAM_JOBS)
    subparser.add_argument(
        "--input", required=True, help="folder in which the files arrive"
    )
    subparser.add_argument(
        "--every", help="keep running with this trigger interval, such as '1 minute'"
    )
    return parser
