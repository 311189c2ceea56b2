"""Per-field comparison features of record pairs, used as input to match models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from shelfmatch.functions.text import parse_price
from shelfmatch.operators.scaling import materialize_lookup
from shelfmatch.operators.similarity import PAIR_KEY, score_pairs
from shelfmatch.operators.text import TEXT_FIELDS, StopWords, to_records, tokenize
from shelfmatch.operators.vectors import IN_BOTH_CATALOGS, SIDES, apply_dictionary
from shelfmatch.operators.weighting import Dictionary
from shelfmatch.sources.scratch import materialize


def _token_overlap_sql(field: str, denominator_fn: str) -> str:
    """Build SQL for the number of shared distinct tokens divided by the ``least`` or ``greatest`` token count."""
    sizes = f"size(left_{field}), size(right_{field})"
    return f"if(least({sizes}) > 0, size(array_intersect(left_{field}, right_{field})) / {denominator_fn}({sizes}), NULL)"


# Each feature is in [0, 1], or null if the field is missing from either record. Codes are title
# tokens that contain a digit, such as model numbers, sizes and years.
COMPARISON_FEATURES = {
    "title_overlap": _token_overlap_sql("title", "greatest"),
    "title_containment": _token_overlap_sql("title", "least"),
    "description_overlap": _token_overlap_sql("description", "greatest"),
    "description_containment": _token_overlap_sql("description", "least"),
    "manufacturer_containment": _token_overlap_sql("manufacturer", "least"),
    "code_containment": _token_overlap_sql("codes", "least"),
    "price_ratio": "least(left_price / right_price, right_price / left_price)",
}


def compare_fields(
    pairs: DataFrame, records: DataFrame, stopwords: StopWords
) -> DataFrame:
    """Add the ``COMPARISONS`` to ``(left_id, right_id)`` rows. ``records`` holds both sides' products."""
    parsed_records = records.withColumn("price", parse_price().cast("double"))
    for field in TEXT_FIELDS:
        tokenized = tokenize(parsed_records.withColumnRenamed(field, "text"), stopwords)
        parsed_records = tokenized.selectExpr(
            "* EXCEPT (text, tokens)", f"array_distinct(tokens) AS {field}"
        )
    codes_sql = "filter(title, token -> token RLIKE '[0-9]') AS codes"
    parsed_records = materialize_lookup(
        parsed_records.selectExpr("side", "id", *TEXT_FIELDS, "price", codes_sql)
    )
    joined = pairs
    for side in SIDES:
        side_records = parsed_records.filter(f"side = '{side}'").toDF(
            *(f"{side}_{name}" for name in parsed_records.columns)
        )
        joined = joined.join(side_records, f"{side}_id")
    return joined.selectExpr(
        *pairs.columns,
        *(f"{sql} AS {name}" for name, sql in COMPARISON_FEATURES.items()),
    )


def compute_field_cosines(
    pairs: DataFrame, records: DataFrame, stopwords: StopWords
) -> DataFrame:
    """Compute per-field TF-IDF cosine similarity for distinct pairs whose ids both exist in ``records``.

    Each text field is vectorized separately, using a single IDF dictionary fitted on whole records.
    """
    records = materialize(records.select("side", "id", *TEXT_FIELDS))
    dictionary = Dictionary.fit(tokenize(to_records(records), stopwords))
    fields = records.unpivot(["side", "id"], list(TEXT_FIELDS), "field", "text")
    corpus = tokenize(fields, stopwords).selectExpr(
        "side", "struct(id, field) AS id", "tokens"
    )
    left, right, _ = apply_dictionary(corpus, dictionary, IN_BOTH_CATALOGS)
    field_pairs = pairs.select(
        *PAIR_KEY, explode(lit(list(TEXT_FIELDS))).alias("field")
    ).selectExpr(
        *(f"struct({side}_id AS id, field) AS {side}_id" for side in SIDES), "field"
    )
    return (
        score_pairs(field_pairs, left, right)
        .groupBy(expr("left_id.id AS left_id"), expr("right_id.id AS right_id"))
        .agg(
            *(
                expr(f"max(if(field = '{field}', similarity, NULL)) AS {field}")
                for field in TEXT_FIELDS
            )
        )
    )
