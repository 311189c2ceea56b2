"""Jobs that read a delivery of raw text files.

Malformed lines never fail a job. They are written to the ``quarantine`` table in the output
directory, and their count is logged.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shelfmatch.functions.scores import scale_threshold
from shelfmatch.operators import evaluation, text
from shelfmatch.operators.overlap import all_pairs_similarity, indexed_similarity
from shelfmatch.operators.reports import create_single_row_df
from shelfmatch.operators.scaling import materialize_lookup
from shelfmatch.operators.similarity import (
    PAIR_KEY,
    score_pairs,
    similarity_join,
    text_pair_similarity,
)
from shelfmatch.operators.vectors import (
    IN_BOTH_CATALOGS,
    VectorSpace,
    apply_dictionary,
    fit_vectors,
)
from shelfmatch.operators.weighting import (
    Dictionary,
    idf_histogram,
    inverse_document_frequencies,
)
from shelfmatch.sources import lines
from shelfmatch.sources.scratch import (
    materialize,
    resolve_output_folder,
    quarantine_rows,
    warn_if_quarantined,
)
from shelfmatch.sources.store import Folder, write_once, write_table

_PARSE_FAILURE_MESSAGE = "lines could not be parsed"


@dataclass(frozen=True)
class Delivery:
    """Input paths (text files or directories) and parsing options.

    If ``stop_words`` is not set, the default English stop words are used.
    """

    left: str
    right: str
    stop_words: str | None = None
    gold: str | None = None
    dialect: str = "line"
    gold_header: str = lines.GOLD_HEADER


def ingest_catalogs(
    spark: SparkSession, delivery: Delivery, output_dir: str | None = None
) -> DataFrame:
    """Load both catalogs into the ``records`` table: id and text to match on, or all five fields for CSV."""
    output_dir = resolve_output_folder(spark, output_dir, "ingest_catalogs")
    parsed_df = _parse_catalogs(spark, delivery)
    _quarantine(_get_rejected_lines(parsed_df), output_dir)
    columns = lines.CATALOG_FIELDS if delivery.dialect == "csv" else ("id", "text")
    return write_table(
        lines.filter_data_lines(parsed_df).select("side", *columns),
        f"{output_dir}/records",
    )


def ingest_gold(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    header: str = lines.GOLD_HEADER,
) -> DataFrame:
    """Load known matches into the table ``gold``: distinct id pairs, each with its number of lines."""
    output_dir = resolve_output_folder(spark, output_dir, "ingest_gold")
    parsed_df = _read_gold(spark, path, header)
    _quarantine(_get_rejected_lines(parsed_df), output_dir)
    pairs_df = (
        lines.filter_data_lines(parsed_df)
        .groupBy(*PAIR_KEY)
        .agg(expr("count(*) AS n_lines"))
    )
    return write_table(pairs_df, f"{output_dir}/gold")


def check_delivery(
    spark: SparkSession, delivery: Delivery, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return all malformed lines, with their source and file name."""
    gold_dfs = [_parse_gold(spark, delivery)] if delivery.gold else []
    rejected_df = _get_rejected_lines(_parse_catalogs(spark, delivery), *gold_dfs)
    return _quarantine(
        rejected_df, resolve_output_folder(spark, output_dir, "check_delivery")
    )


def report_idf_histogram(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str | None = None,
    bins: int = 50,
) -> DataFrame:
    """Return a histogram of token IDF values across both catalogs."""
    parsed_df = _parse_catalogs(spark, delivery)
    _quarantine(
        _get_rejected_lines(parsed_df),
        resolve_output_folder(spark, output_dir, "idf_histogram"),
    )
    return idf_histogram(
        inverse_document_frequencies(_build_corpus(parsed_df, delivery)), bins
    )


def report_mean_scores(
    spark: SparkSession, delivery: Delivery, output_dir: str | None = None
) -> DataFrame:
    """Compare the mean score of the known matches with the mean score of all other pairs."""
    parsed_df = _parse_catalogs(spark, delivery)
    gold_lines_df = _parse_gold(spark, delivery)
    _quarantine(
        _get_rejected_lines(parsed_df, gold_lines_df),
        resolve_output_folder(spark, output_dir, "mean_scores"),
    )
    return evaluation.evaluate_model(
        _build_corpus(parsed_df, delivery), _get_gold_pairs(gold_lines_df)
    )


def score_candidates(
    spark: SparkSession, delivery: Delivery, output_dir: str | None = None
) -> DataFrame:
    """Score every left-right pair that shares a token. Output size is quadratic in catalog size."""
    parsed_df = _parse_catalogs(spark, delivery)
    _quarantine(
        _get_rejected_lines(parsed_df),
        resolve_output_folder(spark, output_dir, "score_candidates"),
    )
    left, right, _ = _vectors(parsed_df, delivery)
    return indexed_similarity(left, right)


def score_all_pairs(
    spark: SparkSession, delivery: Delivery, output_dir: str | None = None
) -> DataFrame:
    """Score the cross join of left and right lines, including zero scores. Intended for a small left catalog.

    Lines with duplicate ids are scored separately, so an id pair can appear more than once.
    """
    parsed_df = _parse_catalogs(spark, delivery)
    _quarantine(
        _get_rejected_lines(parsed_df),
        resolve_output_folder(spark, output_dir, "score_all_pairs"),
    )
    left, right, _ = fit_vectors(_build_corpus(parsed_df, delivery).drop("line"))
    return all_pairs_similarity(left, right)


def score_id_pairs(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str | None = None,
    *,
    left_id: str | None = None,
    right_id: str | None = None,
    pairs: str | None = None,
) -> DataFrame:
    """Score a single id pair, or each distinct id pair read from text files.

    ``pairs`` is a path to files in the gold pair format. Pairs with an unknown id are dropped.
    """
    _validate_pair_arguments(left_id, right_id, pairs)
    parsed_df = _parse_catalogs(spark, delivery)
    if pairs is None:
        pairs_df = _create_literal_row(spark, left_id=left_id, right_id=right_id)
        rejected_df = _get_rejected_lines(parsed_df)
    else:
        pair_lines_df = _read_gold(spark, pairs, delivery.gold_header).withColumn(
            "side", lit("pairs")
        )
        pairs_df = materialize(_get_gold_pairs(pair_lines_df))
        rejected_df = _get_rejected_lines(parsed_df, pair_lines_df)
    _quarantine(rejected_df, resolve_output_folder(spark, output_dir, "score_id_pairs"))
    requested_ids_df = pairs_df.selectExpr(
        "stack(2, 'left', left_id, 'right', right_id) AS (side, id)"
    ).distinct()
    left, right, _ = _vectors(parsed_df, delivery, only=requested_ids_df)
    return score_pairs(pairs_df, left, right).drop("n_shared")


def score_texts(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str | None = None,
    *,
    left_text: str | None = None,
    right_text: str | None = None,
    pairs: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Score a single text pair, or a table of text pairs, using the dictionary fitted on the catalogs.

    ``pairs`` is a path to a Parquet table of ``(pair_id, left_text, right_text)``. Out-of-vocabulary tokens
    are dropped and counted in ``n_unknown``, or fail the job if ``strict`` is set.
    """
    _validate_pair_arguments(left_text, right_text, pairs)
    parsed_df = _parse_catalogs(spark, delivery)
    _quarantine(
        _get_rejected_lines(parsed_df),
        resolve_output_folder(spark, output_dir, "score_texts"),
    )
    idf_lookup = Dictionary.fit(_build_corpus(parsed_df, delivery)).lookup(
        "token", "idf"
    )

    def score_text_pairs(text_pairs_df: DataFrame) -> DataFrame:
        return text_pair_similarity(
            text_pairs_df,
            idf_lookup,
            _load_stopwords(spark, delivery),
            "fail" if strict else "drop",
        )

    if pairs is None:
        return score_text_pairs(
            _create_literal_row(
                spark, pair_id=0, left_text=left_text, right_text=right_text
            )
        ).drop("pair_id")
    return score_text_pairs(spark.read.parquet(pairs))


def report_threshold_sweep(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str | None = None,
    n_thresholds: int = 100,
) -> DataFrame:
    """Return confusion counts, precision, recall and F-measure at evenly spaced thresholds up to 1.

    Gold pairs without a score are written to the ``unscored_gold`` table.
    """
    output_dir = resolve_output_folder(spark, output_dir, "threshold_sweep")
    parsed_df = _parse_catalogs(spark, delivery)
    gold_lines_df = _parse_gold(spark, delivery)
    _quarantine(_get_rejected_lines(parsed_df, gold_lines_df), output_dir)
    left, right, _ = _vectors(parsed_df, delivery)
    gold_df = materialize(_get_gold_pairs(gold_lines_df))
    unscored_df = (
        evaluation.score_gold(gold_df, left, right).filter("missed").select(*PAIR_KEY)
    )
    quarantine_rows(
        unscored_df, f"{output_dir}/unscored_gold", "known matches got no score"
    )
    return evaluation.sweep_thresholds(left, right, gold_df, n_thresholds)


def match_catalogs(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Run the full matching pipeline and write pairs at or above the threshold to the ``matches`` table.

    To resume an interrupted run, rerun with the same output directory: completed tables are skipped.
    Raises ``ValueError`` if the directory belongs to a run with different inputs or settings.
    """
    output_dir = resolve_output_folder(spark, output_dir, "match_catalogs")
    _claim_output_folder(spark, output_dir, delivery, threshold)
    get_parsed_df = cache(lambda: _parse_catalogs(spark, delivery))
    quarantine_path = f"{output_dir}/quarantine"
    matches_path = f"{output_dir}/matches"

    def find_matches() -> DataFrame:
        left, right, _ = _vectors(get_parsed_df(), delivery)
        return similarity_join(left, right, threshold)

    write_once(spark, quarantine_path, lambda: _get_rejected_lines(get_parsed_df()))
    warn_if_quarantined(
        spark.read.parquet(quarantine_path).count(),
        quarantine_path,
        _PARSE_FAILURE_MESSAGE,
    )
    write_once(spark, matches_path, find_matches)
    return spark.read.parquet(matches_path)


def _validate_pair_arguments(
    left: str | None, right: str | None, pairs: str | None
) -> None:
    if any((value is None) == (pairs is None) for value in (left, right)):
        raise ValueError("give either a left and a right value, or a path of pairs")


def _create_literal_row(spark: SparkSession, **values: object) -> DataFrame:
    return materialize(
        create_single_row_df(spark).select(
            *(lit(value).alias(name) for name, value in values.items())
        )
    )


def _claim_output_folder(
    spark: SparkSession, output_dir: str, delivery: Delivery, threshold: float
) -> None:
    """Write the run manifest to the output directory, or verify that an existing manifest matches this run."""
    digests = [
        lines.digest(spark, path)
        for path in (delivery.left, delivery.right, delivery.stop_words)
        if path
    ]
    manifest = json.dumps(
        {
            **asdict(delivery),
            "billionths": scale_threshold(threshold),
            "input_digests": digests,
        }
    )
    manifest_path = f"{output_dir}/run"
    if (
        Folder(spark, manifest_path).exists()
        and (stored_manifest := spark.read.parquet(manifest_path).first().run)
        != manifest
    ):
        raise ValueError(
            f"{output_dir} holds the output of another run: {stored_manifest}"
        )
    write_once(
        spark,
        manifest_path,
        lambda: create_single_row_df(spark).select(lit(manifest).alias("run")),
    )


def _parse_catalogs(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Parse both catalogs and materialize the result, so valid and rejected lines come from a single read."""
    raw_df = text.create_corpus(
        lines.read_lines(spark, delivery.left), lines.read_lines(spark, delivery.right)
    )
    return materialize(lines.parse_products(raw_df, delivery.dialect))


def _parse_gold(spark: SparkSession, delivery: Delivery) -> DataFrame:
    if not delivery.gold:
        raise ValueError("this job needs the files of known matches")
    return _read_gold(spark, delivery.gold, delivery.gold_header)


def _read_gold(spark: SparkSession, path: str, header: str) -> DataFrame:
    return materialize(
        lines.read_gold(spark, path, header).selectExpr("'gold' AS side", "*")
    )


def _get_gold_pairs(parsed_df: DataFrame) -> DataFrame:
    return lines.filter_data_lines(parsed_df).select(*PAIR_KEY).distinct()


def _get_rejected_lines(*parsed_dfs: DataFrame) -> DataFrame:
    rejected_df = reduce(
        DataFrame.union, (lines.filter_rejected_lines(df, "side") for df in parsed_dfs)
    )
    return rejected_df.withColumnRenamed("side", "source")


def _quarantine(rejected_df: DataFrame, output_dir: str) -> DataFrame:
    return quarantine_rows(
        rejected_df, f"{output_dir}/quarantine", _PARSE_FAILURE_MESSAGE
    )


def _load_stopwords(spark: SparkSession, delivery: Delivery) -> text.StopWords:
    if delivery.stop_words:
        return text.collect_stopwords_if_small(
            lines.read_stopwords(spark, delivery.stop_words)
        )
    return text.default_stopwords()


def _build_corpus(parsed_df: DataFrame, delivery: Delivery) -> DataFrame:
    stopwords = _load_stopwords(parsed_df.sparkSession, delivery)
    return text.tokenize(lines.filter_data_lines(parsed_df), stopwords).select(
        "side", "id", "line", "tokens"
    )


def _vectors(
    parsed_df: DataFrame, delivery: Delivery, only: DataFrame | None = None
) -> VectorSpace:
    """Fit the dictionary on all data lines, then vectorize one line per ``(side, id)``.

    Files are unordered, so deduplication keeps the lexicographically greatest line, which is deterministic
    however the input is split. ``only`` optionally restricts vectorization to these distinct ``(side, id)`` keys.
    """
    corpus_df = materialize(_build_corpus(parsed_df, delivery))
    filtered_df = (
        corpus_df
        if only is None
        else corpus_df.join(materialize_lookup(only), ["side", "id"], "left_semi")
    )
    deduplicated_df = text.latest_rows(filtered_df, ["side", "id"], order="line").drop(
        "line"
    )
    return apply_dictionary(
        deduplicated_df, Dictionary.fit(corpus_df), IN_BOTH_CATALOGS
    )
