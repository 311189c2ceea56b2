"""TF-IDF weights in long format, with one row per record and token.

The inverse document frequency is the raw ratio ``N / df``, without log scaling or smoothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shelfmatch.operators.reports import in_order
from shelfmatch.operators.scaling import materialize_lookup, broadcast_if_small
from shelfmatch.operators.text import token_counts
from shelfmatch.sources.scratch import measure

RECORD_KEY = ("side", "id")

# Append a null sentinel token to every record, so the document frequency of null is the record count.
DISTINCT_TOKENS_SQL = "explode(array_append(array_distinct(tokens), NULL)) AS token"

_ENTRY_BYTES_SQL = "sum(octet_length(token) + 48)"
_N_RECORDS_SQL = "bigint(round(max(df * idf)))"


@dataclass(frozen=True)
class Dictionary:
    """The vocabulary of a corpus.

    ``table`` contains ``token``, its numeric id ``term`` used in vectors, ``df`` and ``idf``. A
    fitted dictionary also has ``df_left`` and ``df_right``.
    """

    table: DataFrame
    n_records: int
    n_bytes: int

    @classmethod
    def fit(cls, corpus: DataFrame) -> Dictionary:
        """Compute each token's document frequency in a single pass over a ``(side, tokens)`` corpus."""
        counts = (
            corpus.selectExpr("side", DISTINCT_TOKENS_SQL)
            .groupBy("token")
            .agg(expr("count(*) AS df"), expr("count_if(side = 'left') AS df_left"))
            .selectExpr(
                "*", "df - df_left AS df_right", "monotonically_increasing_id() AS term"
            )
        )
        counts, stats = measure(counts, n_records="max(df)", n_bytes=_ENTRY_BYTES_SQL)
        table = counts.filter("token IS NOT NULL").selectExpr(
            "*", f"{stats['n_records']}L / df AS idf"
        )
        return cls(table, stats["n_records"], stats["n_bytes"])

    @classmethod
    def load(cls, idf_table: DataFrame) -> Dictionary:
        """Load a previously fitted ``(token, df, idf)`` table, assigning new term ids."""
        table, stats = measure(
            idf_table.selectExpr(
                "token", "df", "idf", "monotonically_increasing_id() AS term"
            ),
            n_records=_N_RECORDS_SQL,
            n_bytes=_ENTRY_BYTES_SQL,
        )
        return cls(table, stats["n_records"], stats["n_bytes"])

    @classmethod
    def of(cls, table: DataFrame) -> Dictionary:
        """Wrap the stored ``table`` of another dictionary, preserving its term ids."""
        n_records, n_bytes = table.selectExpr(_N_RECORDS_SQL, _ENTRY_BYTES_SQL).first()
        return cls(table, n_records or 0, n_bytes or 0)

    def restrict(self, corpus: DataFrame) -> Dictionary:
        """Filter the dictionary to the ``tokens`` that occur in ``corpus``."""
        corpus_tokens = materialize_lookup(
            corpus.selectExpr("explode(tokens) AS token").distinct()
        )
        table, stats = measure(
            self.table.join(corpus_tokens, "token", "left_semi"),
            n_bytes=_ENTRY_BYTES_SQL,
        )
        return replace(self, table=table, n_bytes=stats["n_bytes"])

    def with_idf(self, idf_sql: str) -> Dictionary:
        """Return a copy with ``idf`` replaced by a SQL expression such as ``ln(idf)``."""
        return replace(self, table=self.table.withColumn("idf", expr(idf_sql)))

    def lookup(self, *columns: str) -> DataFrame:
        """Select the given SQL expressions as a lookup table, broadcast if the vocabulary is small."""
        return broadcast_if_small(self.table.selectExpr(*columns), self.n_bytes)


def inverse_document_frequencies(corpus: DataFrame) -> DataFrame:
    """Return ``(token, df, idf)`` for a corpus. Records without tokens count towards N."""
    return Dictionary.fit(corpus).table.select("token", "df", "idf")


def term_frequencies(corpus: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Return each token's count ``occurrences`` and relative frequency ``tf`` within its record."""
    return token_counts(corpus, keys).selectExpr(
        *keys, "token", "occurrences", "occurrences / n_tokens AS tf"
    )


def resolve_idf(on_unknown: str) -> Column:
    """Return the ``idf`` column after a left join to a dictionary. Unknown tokens fail the job or yield null."""
    if on_unknown == "drop":
        return col("idf")
    if on_unknown == "fail":
        raise_error_sql = (
            "raise_error(concat('token is not in the dictionary: ', token))"
        )
        return expr(f"if(idf IS NULL AND token IS NOT NULL, {raise_error_sql}, idf)")
    raise ValueError(f"on_unknown must be 'fail' or 'drop', got {on_unknown!r}")


def tfidf(
    corpus: DataFrame,
    idf: DataFrame,
    keys: Sequence[str] = RECORD_KEY,
    on_unknown: str = "fail",
) -> DataFrame:
    """Compute the unnormalized ``weight``, ``tf * idf``, for each record and token."""
    frequencies = term_frequencies(corpus, keys)
    joined = frequencies.join(idf, "token", "inner" if on_unknown == "drop" else "left")
    return joined.select(
        *keys, "token", (col("tf") * resolve_idf(on_unknown)).alias("weight")
    )


def vector_norms(weights: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Compute each vector's entry count ``n_terms`` and L2 ``norm``."""
    return weights.groupBy(*keys).agg(
        expr("count(weight) AS n_terms"),
        expr("sqrt(coalesce(sum(weight * weight), 0)) AS norm"),
    )


def inverted_index(weights: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Return one posting per token and record. Dot products of ``unit_weight`` are cosine similarities."""
    norm_sql = f"sqrt(sum(weight * weight) OVER (PARTITION BY {', '.join(keys)}))"
    return weights.selectExpr(
        "token", *keys, f"coalesce(try_divide(weight, {norm_sql}), 0) AS unit_weight"
    )


def collect_weight_maps(
    weights: DataFrame, keys: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Return one row per record, with its ``weights`` as a map from token to weight."""
    entries_sql = "sort_array(collect_list(struct(token, weight)))"
    return weights.groupBy(*keys).agg(
        expr(f"map_from_entries({entries_sql}) AS weights")
    )


def idf_histogram(idf: DataFrame, bins: int = 50) -> DataFrame:
    """Compute the relative frequency of IDF values in equal-width bins, including empty bins.

    The maximum value falls in the last bin. If all values are equal, they fall in the first bin.
    """
    min_idf, max_idf, n_tokens = idf.selectExpr(
        "min(idf)", "max(idf)", "count(*)"
    ).first()
    min_sql = f"{min_idf or 0.0!r}D"
    range_sql = f"{(max_idf or 0.0) - (min_idf or 0.0)!r}D"
    bin_index_sql = f"coalesce(floor(round(try_divide({bins} * (idf - {min_sql}), {range_sql}), 9)), 0)"
    binned = idf.selectExpr(
        f"int(least({bin_index_sql}, {bins - 1})) AS bin", "1L AS n"
    )
    empty_bins = idf.sparkSession.range(0, bins if n_tokens else 0, 1, 1).selectExpr(
        "int(id)", "0L"
    )
    return (
        binned.union(empty_bins)
        .groupBy("bin")
        .agg(expr("sum(n) AS n_tokens"))
        .selectExpr(
            "bin",
            f"{min_sql} + bin * {range_sql} / {bins} AS lower_edge",
            f"{min_sql} + (bin + 1) * {range_sql} / {bins} AS upper_edge",
            "n_tokens",
            f"try_divide(n_tokens, {n_tokens}L) AS share",
        )
        .transform(in_order, "bin")
    )
