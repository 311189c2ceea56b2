"""Run one corpus job and write its result: ``python -m shelfmatch.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfmatch.llm import jobs
from shelfmatch.llm.words import TEXT_SPARK_CONF
from shelfmatch.session import get_session
from shelfmatch.sources.store import write_table

JOBS = (
    jobs.nearest_embeddings,
    jobs.target_likeness,
    jobs.near_duplicate_groups,
    jobs.benchmark_leaks,
    jobs.piece_encodings,
    jobs.url_verdicts,
    jobs.document_shards,
    jobs.quality_scores,
    jobs.secret_findings,
    jobs.license_notices,
    jobs.exact_duplicate_groups,
    jobs.unique_documents,
    jobs.conversation_prefixes,
    jobs.conversation_tree,
    jobs.conversation_repairs,
    jobs.repaired_conversations,
)
# Help text for the optional input paths that some jobs accept.
OPTION_HELP = {
    "model_path": "SentencePiece model",
    "rules_path": "Parquet table of (verdict, host, path) rules",
    "suffix_list_path": "text file in the format of the Public Suffix List",
    "templates_path": "folder of whole license texts, each named by its identifier",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        "shelfmatch.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument("--data", required=True, help="folder of Parquet tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not run through spark-submit"
        )
        for name in sorted(OPTION_HELP.keys() & inspect.signature(job).parameters):
            subparser.add_argument(
                f"--{name.replace('_', '-')}", help=OPTION_HELP[name]
            )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    options = {name: value for name, value in vars(args).items() if name in OPTION_HELP}
    result = args.job(
        spark or get_session(args.master, TEXT_SPARK_CONF), args.data, **options
    )
    write_table(result, args.output).show(truncate=60)


if __name__ == "__main__":
    main()
