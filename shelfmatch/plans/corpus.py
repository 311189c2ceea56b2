"""Jobs for catalog profiling, tokenization and TF-IDF vectorization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, xxhash64

from shelfmatch.operators import text, weighting
from shelfmatch.operators.changes import CONTENT_COLUMNS
from shelfmatch.operators.reports import sum_by, pad_missing_groups
from shelfmatch.operators.vectors import SIDES
from shelfmatch.operators.weighting import Dictionary
from shelfmatch.plans.catalogs import Catalogs
from shelfmatch.sources.lines import read_stopwords
from shelfmatch.sources.scratch import materialize, resolve_output_folder
from shelfmatch.sources.store import write_table


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both catalogs before matching: null and duplicate ids, conflicting versions and blank fields."""
    blank_checks = {
        f"blank_{name}": f"coalesce(trim({name}), '') = ''" for name in text.TEXT_FIELDS
    }
    id_stats = (
        Catalogs(spark, data_dir)
        .rows.selectExpr(
            "side",
            "id",
            "row_no",
            f"unhex(sha2(to_json(struct({', '.join(CONTENT_COLUMNS)})), 256)) AS digest",
            *(f"{sql} AS {name}" for name, sql in blank_checks.items()),
        )
        .groupBy("side", "id")
        .agg(
            expr("count(*) AS n"),
            expr("min(digest) != max(digest) AS conflicting"),
            *(expr(f"max_by({name}, row_no) AS {name}") for name in blank_checks),
        )
        .selectExpr("*", "count(*) OVER (PARTITION BY id) > 1 AS shared_ids")
    )
    counts = id_stats.selectExpr(
        "side",
        "n AS n_rows",
        "if(id IS NULL, n, 0) AS n_null_ids",
        "int(id IS NOT NULL) AS n_records",
        "if(id IS NULL, 0, n - 1) AS n_replaced",
        *(
            f"int(id IS NOT NULL AND {flag}) AS n_{flag}"
            for flag in ("conflicting", "shared_ids", *blank_checks)
        ),
    )
    return sum_by(pad_missing_groups(counts, "side", SIDES), "side")


def tokenize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's text used for matching and its tokens, including stop words."""
    rows = Catalogs(spark, data_dir).rows
    return text.tokenize(text.to_records(rows)).select(
        "side", "row_no", "id", "text", "tokens"
    )


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of every record in both catalogs, with stop words removed."""
    return Catalogs(spark, data_dir).corpus()


def stop_word_usage(
    spark: SparkSession, data_dir: str, stop_words: str | None = None
) -> DataFrame:
    """Count the tokens removed and the records affected by each stop word.

    Stop words are read from the text file ``stop_words`` if given, otherwise from the table in ``data_dir``.
    """
    catalogs = Catalogs(spark, data_dir)
    words = (
        read_stopwords(spark, stop_words)
        if stop_words
        else catalogs.table("stop_words")
    )
    counts = text.token_counts(
        text.tokenize(text.to_records(catalogs.records)), keys=()
    )
    return (
        counts.selectExpr("token AS word", "occurrences")
        .join(words, "word", "left_semi")
        .union(words.selectExpr("word", "0L"))
        .groupBy("word")
        .agg(
            expr("sum(occurrences) AS n_removed"),
            expr("count_if(occurrences > 0) AS n_records"),
        )
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, tokens, postings and distinct tokens per catalog and overall."""
    corpus = materialize(Catalogs(spark, data_dir).corpus().drop("id"))
    totals = text.count_tokens(corpus, ["side"]).withColumn(
        "side", expr("explode(array(side, 'both'))")
    )
    vocabulary = Dictionary.fit(corpus).table.selectExpr(
        "stack(3, 'left', int(df_left > 0), 'right', int(df_right > 0), 'both', 1) AS (side, n_distinct)"
    )
    counts = totals.unionByName(vocabulary, allowMissingColumns=True)
    return sum_by(pad_missing_groups(counts, "side", [*SIDES, "both"]), "side")


def biggest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the record with the most tokens in each catalog. Ties go to the earliest loaded record."""
    corpus = Catalogs(spark, data_dir).corpus("row_no")
    left, right = (
        text.get_longest_record(corpus.filter(f"side = '{side}'"), "row_no")
        for side in SIDES
    )
    return left.union(right).select("side", "id", "n_tokens", "tokens")


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's count and relative frequency within each record."""
    return weighting.term_frequencies(Catalogs(spark, data_dir).corpus())


def idf_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit inverse document frequencies on both catalogs and write them to the ``dictionary`` table."""
    idf = weighting.inverse_document_frequencies(Catalogs(spark, data_dir).corpus())
    return write_table(
        idf, f"{resolve_output_folder(spark, output_dir, 'idf_dictionary')}/dictionary"
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every record to a sparse TF-IDF vector, with one row per token."""
    return _compute_tfidf_weights(materialize(Catalogs(spark, data_dir).corpus()))


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of every record's TF-IDF vector. Records without tokens have norm 0."""
    corpus = materialize(Catalogs(spark, data_dir).corpus())
    empty_records = corpus.filter("size(tokens) = 0").select("side", "id")
    return weighting.vector_norms(
        _compute_tfidf_weights(corpus).unionByName(
            empty_records, allowMissingColumns=True
        )
    )


def inverted_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inverted index, with L2-normalized weights, to the ``index`` table.

    The output is range-partitioned by token, so lookups can skip most files using min/max statistics.
    """
    index = weighting.inverted_index(tfidf_weights(spark, data_dir)).select(
        "side", "token", "id", "unit_weight"
    )
    sorted_index = index.repartitionByRange(
        "token", xxhash64("id")
    ).sortWithinPartitions("token")
    return write_table(
        sorted_index,
        f"{resolve_output_folder(spark, output_dir, 'inverted_index')}/index",
    )


def token_join_load(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Rank tokens by the candidate pairs they generate, to estimate join cost and choose additional stop words."""
    tokens = Dictionary.fit(Catalogs(spark, data_dir).corpus()).table
    pair_counts = tokens.selectExpr(
        "token", "df_left", "df_right", "df_left * df_right AS n_pairs"
    ).filter("n_pairs > 0")
    window = "OVER (ORDER BY n_pairs DESC, token)"
    return (
        pair_counts.orderBy(desc("n_pairs"), "token")
        .limit(top)
        .withColumn(
            "share",
            col("n_pairs") / pair_counts.selectExpr("sum(double(n_pairs))").scalar(),
        )
        .selectExpr(
            f"row_number() {window} AS rank",
            "*",
            f"sum(share) {window} AS cumulative_share",
        )
    )


def _compute_tfidf_weights(corpus: DataFrame) -> DataFrame:
    return weighting.tfidf(corpus, Dictionary.fit(corpus).lookup("token", "idf"))
