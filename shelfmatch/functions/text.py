"""Column expressions for tokenizing and normalizing product fields."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

# Token patterns, applied to lowercased text. The ASCII pattern matches runs of a-z, 0-9 and underscore, so
# accented letters act as delimiters.
ASCII_WORD = r"\w+"
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}_]+"

# Valid price format: no currency symbol, no thousands separator, at most two decimal places.
PRICE_PATTERN = r"\A *([0-9]{1,9}(\.[0-9]{1,2})?) *\z"


def concat_text_columns(*columns: str) -> Column:
    """Concatenate the columns with single spaces, treating nulls as empty strings."""
    parts = ", ".join(f"coalesce(`{column}`, '')" for column in columns)
    return expr(f"concat_ws(' ', {parts})")


def tokenize_text(text: Column | str, pattern: str = ASCII_WORD) -> Column:
    """Extract all matches of ``pattern`` from the lowercased text, keeping order and duplicates. Never returns null."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(pattern), 0)


def strip_accents(text: Column | str) -> Column:
    """Lowercase the text and replace each accented Latin letter with its base letter."""
    unicode_names = {
        chr(code_point): unicodedata.name(chr(code_point), "")
        for code_point in range(0x2000)
    }
    base_letters = {
        letter: match[1].lower()
        for letter, name in unicode_names.items()
        if (match := re.match("LATIN SMALL LETTER ([A-Z]) WITH ", name))
    }
    without_combining_marks = regexp_replace(lower(text), r"\p{Mn}", "")
    return translate(
        without_combining_marks, "".join(base_letters), "".join(base_letters.values())
    )


def without_words(tokens_col: str, words: Collection[str]) -> Column:
    """Remove ``words`` from the token array. Unlike ``array_except``, this preserves duplicate tokens."""
    if not words:
        return col(tokens_col)
    word_literals = ", ".join(_to_sql_literal(word) for word in sorted(words))
    return expr(f"filter(`{tokens_col}`, token -> token NOT IN ({word_literals}))")


def normalize_manufacturer(manufacturer_col: str = "manufacturer") -> Column:
    """Lowercase and trim the manufacturer, replacing null with an empty string."""
    return expr(f"lower(trim(coalesce(`{manufacturer_col}`, '')))")


def parse_price(price_col: str = "price") -> Column:
    """Parse the price as a decimal, returning null unless it is a plain positive number."""
    amount = regexp_extract(price_col, PRICE_PATTERN, 1).try_cast("decimal(11,2)")
    return when(amount > 0, amount)


def _to_sql_literal(value: str) -> str:
    """Build a SQL string literal, escaping every character except ASCII letters and digits."""
    return (
        "'"
        + "".join(
            c if c.isascii() and c.isalnum() else f"\\U{ord(c):08X}" for c in value
        )
        + "'"
    )
