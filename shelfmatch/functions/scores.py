"""Column expressions for computing and comparing similarity scores.

Scores are returned unrounded but compared as integers scaled by 1e9. Floating-point sums depend
on summation order, so without rounding two identical texts could fall just short of a
threshold of 1.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor

SCORE_SCALE = 10**9


def billionths(score_col: str = "similarity") -> Column:
    """Scale the score by 1e9 and round it to the nearest integer."""
    return expr(f"floor({score_col} * 1e9 + 0.5D)")


def scale_threshold(threshold: float) -> int:
    """Return the smallest scaled score that meets ``threshold``, which must be in (0, 1]."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, got {threshold}")
    return math.ceil(Decimal(str(threshold)) * SCORE_SCALE)


def meets_threshold(threshold: float, score_col: str = "similarity") -> Column:
    """Return whether the rounded score is at least ``threshold``."""
    return billionths(score_col) >= scale_threshold(threshold)


def score_bin(n_thresholds: int = 100, score_col: str = "similarity") -> Column:
    """Return the bin index: the number of thresholds 1/n, 2/n, ..., 1 that the rounded score meets."""
    return floor(billionths(score_col) * n_thresholds / SCORE_SCALE).cast("int")


def merge_weights_sql(merge_expr: str) -> str:
    """Build SQL that maps each term in ``left_terms`` or ``right_terms`` to the value of ``merge_expr``.

    In ``merge_expr``, ``a`` and ``b`` are the term's ``left_weights`` and ``right_weights`` entries, or null if absent.
    """
    left, right = (
        f"map_from_arrays({side}_terms, {side}_weights)" for side in ("left", "right")
    )
    return f"map_zip_with({left}, {right}, (term, a, b) -> {merge_expr})"


def dot_product() -> Column:
    """Compute the dot product of the sparse vectors ``left_terms, left_weights`` and ``right_terms, right_weights``.

    Per-term lookups are fastest when there are few ``shared_terms``. Otherwise the vectors are merged as maps,
    which takes linear time in their lengths. Both paths sum the same products in the same order.
    """
    left, right = (
        f"{side}_weights[array_position({side}_terms, term) - 1]"
        for side in ("left", "right")
    )
    lookup_sql = f"transform(shared_terms, term -> {left} * {right})"
    merge_sql = f"map_values({merge_weights_sql('coalesce(a * b, 0D)')})"
    products_sql = f"if(size(shared_terms) <= 12, {lookup_sql}, {merge_sql})"
    return expr(f"aggregate({products_sql}, 0D, (total, product) -> total + product)")
