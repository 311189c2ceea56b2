"""Detect and redact secrets in text using only native Spark expressions.

Regex patterns detect secrets with a known format. Other secrets are detected by entropy: a window slides
over each long run of one character class, and the run is reported if the Shannon entropy of any window
reaches the threshold for that class and no allow-list pattern matches the run. A run shorter than the
window is scored as a whole, against a threshold scaled to its length.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    element_at,
    from_json,
    get,
    greatest,
    least,
    lit,
    log2,
    overlay,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


class SecretPattern(NamedTuple):
    """A regex detector. The secret is capture ``group``, which must end the match and have at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An entropy detector for runs of ``alphabet`` with at least ``min_bits`` of entropy per character in any ``window``.

    A shorter run of ``n >= min_length`` characters is scored as one window. Its entropy is at most ``log2(n)`` bits,
    so the threshold is scaled to ``min_bits * log2(n) / log2(window)``. The shorter the run, the less reliably
    entropy distinguishes keys from identifiers.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    min_length: int = 16


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
# Each threshold is two to three standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)
# High-entropy false positives: numbers, identifiers without digits, paths and UUIDs (short segments
# or plain words between separators), placeholders and alphabet sequences.
ALLOW_LIST = (
    "^[0-9]+$",
    "^[^0-9]+$",
    "^[/_-]*+(?:(?:[A-Za-z0-9]{1,12}+|[A-Za-z]++)(?:[/_-]++|$))++$",
    "(?i:example|placeholder|0123456789|abcdefghij)",
)

# Sums of ``count * log2(count)`` use fixed-point arithmetic with this unit to avoid accumulating rounding errors.
_FIXED_POINT_UNIT = 2.0**-32
_SPANS_TYPE = "array<struct<start int, order int, end int, kind string>>"


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with an array of the ``(kind, start, end)`` spans detected in ``text``.

    Offsets are 0-based code points, and ``end`` is exclusive. Spans are sorted by start, then by detector
    order. Spans of one kind are leftmost, non-overlapping matches, while spans of different kinds may
    overlap. ``allow_list`` suppresses only entropy findings, never pattern matches.

    By default, a pattern's span covers only the secret value, which is what redaction should remove. With
    ``whole_matches`` it covers the full match, so the span of ``password = ...`` starts at the key name.

    Null or empty text has no secrets, and text is never truncated. Other columns and duplicate rows are
    preserved, and an existing ``secrets`` column is overwritten.
    """
    text = coalesce("text", lit(""))
    findings = [
        _find_pattern_spans(text, pattern, order, whole_matches)
        for order, pattern in enumerate(patterns)
    ]
    findings += [
        _find_entropy_spans(text, char_class, allow_list, order)
        for order, char_class in enumerate(classes, len(patterns))
    ]
    spans = sort_array(concat(array().cast(_SPANS_TYPE), *findings))
    secrets = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(scanned_df: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Replace the ``secrets`` spans from ``scan_secrets`` in ``text`` with ``marker``, merging overlapping or adjacent spans.

    Text without secrets, including null text, is left unchanged.
    """
    secrets = col("secrets")

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            selected = transform(sequence(start, end - 1), lambda i: get(characters, i))
            return when(start < end, array_join(selected, "")).otherwise("")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                (i == 0) | (span.start > prev_end),
                concat(slice_text(prev_end, span.start), lit(marker)),
            )

        tail = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(secrets, render_segment), ""), tail)

    # A character array allows random access, whereas each substring call would rescan the text.
    redacted = _evaluate_once(
        split("text", ""),
        lambda characters: _evaluate_once(
            _prefix_scan(secrets.end, greatest),
            lambda max_ends: replace_spans(characters, max_ends),
        ),
    )
    return scanned_df.withColumn(
        "text", when(size(secrets) > 0, redacted).otherwise(col("text"))
    )


def max_window_entropy(
    run: Column, char_class: CharacterClass, enough: float = math.inf
) -> Column:
    """Return the maximum sliding-window entropy of a run, in bits per character. A short run is a single window.

    If ``S`` is the sum of ``count * log2(count)`` over the characters of a window, its entropy is
    ``log2(window) - S / window``. Each step updates two counts and adjusts ``S`` from a lookup table.
    The scan stops early once the entropy exceeds ``enough``.
    """
    if not 0 < char_class.window < 128:
        raise ValueError("a window must have from 1 to 127 characters")
    terms = [
        round(n * math.log2(n) / _FIXED_POINT_UNIT) if n else 0
        for n in range(char_class.window + 1)
    ]
    terms = from_json(lit(str(terms)), "array<long>")
    early_stop_total = (
        (math.log2(char_class.window) - enough - 1e-6)
        * char_class.window
        / _FIXED_POINT_UNIT
    )

    def update_count(window: Column, symbol: Column, delta: int) -> Column:
        # Counts are encoded as the characters of a string, so one can be replaced without rebuilding the rest.
        count = F.ascii(substring(window.counts, symbol, 1))
        counts = overlay(window.counts, char(count + delta), symbol)
        return struct(
            counts.alias("counts"),
            (window.total + terms[count + delta] - terms[count]).alias("total"),
        )

    def find_min_total(symbols: Column) -> Column:
        def track_min(window: Column, min_total: Column) -> Column:
            return _evaluate_once(
                window,
                lambda w: struct(
                    w.alias("window"), least(w.total, min_total).alias("least")
                ),
            )

        def slide_window(acc: Column, step: Column) -> Column:
            next_window = _evaluate_once(
                update_count(acc.window, step.leaving, -1),
                lambda w: update_count(w, step.entering, 1),
            )
            return when(acc.least <= early_stop_total, acc).otherwise(
                track_min(next_window, acc.least)
            )

        empty_window = struct(
            lit("\0" * len(char_class.alphabet)).alias("counts"),
            lit(0).cast("long").alias("total"),
        )
        first_window = aggregate(
            F.slice(symbols, 1, char_class.window),
            empty_window,
            lambda acc, symbol: update_count(acc, symbol, 1),
        )
        steps = transform(
            F.slice(symbols, char_class.window + 1, size(symbols)),
            lambda symbol, i: struct(
                symbol.alias("entering"), symbols[i].alias("leaving")
            ),
        )
        return aggregate(steps, track_min(first_window, lit(None)), slide_window).least

    symbols = transform(
        split(run, ""), lambda character: position(character, lit(char_class.alphabet))
    )
    width = _window_width(run, char_class)
    return F.round(
        log2(width)
        - _evaluate_once(symbols, find_min_total) * (_FIXED_POINT_UNIT / width),
        6,
    )


def _window_width(run: Column, char_class: CharacterClass) -> Column:
    return least(F.length(run), lit(char_class.window))


def _find_pattern_spans(
    text: Column, pattern: SecretPattern, order: int, whole_matches: bool
) -> Column:
    def secret_length(match: Column) -> Column:
        length = F.length(
            regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        return when(
            length >= pattern.min_length, F.length(match) if whole_matches else length
        )

    return _extract_spans(text, pattern.regex, pattern.kind, order, secret_length)


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], order: int
) -> Column:
    def secret_length(run: Column) -> Column:
        is_allowed = (
            run.rlike("|".join(f"(?:{regex})" for regex in allow_list))
            if allow_list
            else lit(False)
        )
        min_bits = char_class.min_bits * (
            log2(_window_width(run, char_class)) / log2(lit(char_class.window))
        )
        return when(
            ~is_allowed
            & (
                max_window_entropy(run, char_class, enough=char_class.min_bits)
                >= min_bits
            ),
            F.length(run),
        )

    min_run_length = min(char_class.min_length, char_class.window)
    return _extract_spans(
        text,
        f"[{re.escape(char_class.alphabet)}]{{{min_run_length},}}",
        char_class.kind,
        order,
        secret_length,
    )


def _extract_spans(
    text: Column,
    regex: str,
    kind: str,
    order: int,
    secret_length: Callable[[Column], Column],
) -> Column:
    """Return a span for the last ``secret_length(match)`` characters of each match, skipping null lengths.

    The end offset of a match is the cumulative length of all gaps and matches up to and including it.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - secret_length(match)
        return struct(
            start.alias("start"),
            lit(order).alias("order"),
            end.alias("end"),
            lit(kind).alias("kind"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            add,
        )
        spans = F.filter(
            zip_with(matches, ends, build_span), lambda span: span.start.isNotNull()
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_TYPE))

    return _evaluate_once(regexp_extract_all(text, lit(regex), 0), locate_matches)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of a non-empty array of non-negative integers, doubling the stride each pass."""

    def scan(initial: Column) -> Column:
        def combine_shifted(acc: Column, step: Column) -> Column:
            shifted = concat(array_repeat(lit(0), F.pow(2, step).cast("int")), acc)
            return zip_with(
                acc, F.slice(shifted, 1, size(acc)), lambda x, y: combine(x, y)
            )

        return aggregate(
            sequence(lit(0), log2(size(initial)).cast("int")), initial, combine_shifted
        )

    return _evaluate_once(values, scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return get(transform(array(value), lambda x: func(x)), 0)
