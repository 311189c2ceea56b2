"""Score documents by how much better a target language model predicts them than a background model.

This is the cross-entropy difference of Moore and Lewis (ACL 2010). The two n-gram models have the
same order, smoothing and vocabulary, so their losses are comparable token by token.
Neither model is pruned, collected or broadcast. Their counts stay distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from shelfmatch.llm.arrays import mix64, hash_ngrams, owners, concat_ranges, sums
from shelfmatch.llm.counting import BLOCK_BYTES, TextBlocks
from shelfmatch.llm.words import tokenize_whitespace

# Special tokens. The end token is the padding appended to each text.
_END, _START, _UNKNOWN = 0, 1, 2
_KEY_BYTES = 6
# Reserved keys aggregated alongside the n-grams: total token count, unknown token count and vocabulary size.
_SUMMARY_KEYS = np.arange(3, dtype=np.uint64) << 64 - 8 * _KEY_BYTES
_SCORE_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    order: int = 2,
    min_count: int = 2,
    prior_weight: float = 200.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, target_loss, background_loss, score)`` for each ``(doc_id, text)`` row.

    The target model is trained on the rows where ``is_target`` is true, the background model on all
    rows. Losses are mean bits per token, and ``score`` is target loss minus background loss, so lower
    scores are closer to the target. Scoring is leave-one-out: a row's own counts are excluded, so
    being part of the target gives it no advantage.

    Texts are lowercased, split on whitespace and terminated with an end token. The vocabulary contains
    the words that occur at least ``min_count`` times in the target; all others map to one unknown token.
    Unigrams use add-one smoothing, and each higher order is smoothed towards the next lower one:
    ``P(w | h) = (count(hw) + prior_weight * P(w | shorter h)) / (count(h) + prior_weight)``.

    A null or empty text is scored on its end token alone. Duplicate rows are counted and returned once
    per occurrence, and null ids are passed through. If there are no target rows, all words are
    unknown. Texts are never truncated and need about thirty times their size in memory. Empty input
    gives an empty result, and other columns are ignored.
    """
    if order < 1 or min_count < 1 or prior_weight <= 0:
        raise ValueError("order, min_count and prior_weight must be positive")
    labeled_docs = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8("text").alias("text"),
        coalesce(is_target, lit(False)).alias("is_target"),
    )
    blocks = TextBlocks(labeled_docs, block_bytes)
    word_counts = blocks.count(_count_words, key_bytes=_KEY_BYTES, mark_first=True)
    ngram_counts = blocks.count(
        partial(_count_ngrams, order=order, min_count=min_count),
        word_counts,
        key_bytes=_KEY_BYTES,
    )
    score_fn = partial(
        _score_block, order=order, min_count=min_count, prior_weight=prior_weight
    )
    return blocks.map(score_fn, _SCORE_SCHEMA, word_counts, ngram_counts)


class _TokenizedBlock:
    """A block's tokens, dictionary-encoded as indices into the sorted distinct ``words``. Index 0 is the end token."""

    def __init__(self, block: pa.Table):
        hashes, self.offsets = tokenize_whitespace(pc.utf8_lower(block["text"])).padded(
            1
        )
        self.words, self.numbers = np.unique(hashes, return_inverse=True)
        self.lengths = np.diff(self.offsets)
        self.in_target = np.repeat(block["is_target"].to_numpy(), self.lengths)

    def counts(self, key_indices: np.ndarray, n_keys: int) -> np.ndarray:
        """Count each key in the target rows and in all rows. The last axis of ``key_indices`` is the token axis."""
        target_counts = np.bincount(
            key_indices[..., self.in_target].ravel(), minlength=n_keys
        )
        return np.column_stack(
            [target_counts, np.bincount(key_indices.ravel(), minlength=n_keys)]
        )

    def ngrams(self, in_vocab: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams (n >= 2) and, for each n, the index of the n-gram ending at each token."""
        n_start_tokens = order - 1
        tokens = np.where(in_vocab, self.words, _UNKNOWN)[self.numbers]
        tokens = mix64(
            np.insert(tokens, np.repeat(self.offsets[:-1], n_start_tokens), _START)
        )
        end_positions = concat_ranges(
            self.offsets[:-1] + n_start_tokens * np.arange(1, len(self.offsets)),
            self.lengths,
        )
        hashes = np.empty((n_start_tokens, len(end_positions)), np.uint64)
        for n in range(2, order + 1):
            hashes[n - 2] = hash_ngrams(tokens, n)[end_positions - n + 1]
        return np.unique(hashes, return_inverse=True)

    def own_counts(self, key_indices: np.ndarray) -> np.ndarray:
        """Return, for each token, the frequency of its key within the same document."""
        _, pair_indices, counts = np.unique(
            owners(self.lengths) << 32 | key_indices,
            return_inverse=True,
            return_counts=True,
        )
        return counts.astype(np.int32)[pair_indices]


def _count_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    tokens = _TokenizedBlock(block)
    return tokens.words, tokens.counts(tokens.numbers, len(tokens.words))


def _known(word_totals: np.ndarray, min_count: int) -> np.ndarray:
    in_vocab = word_totals[:, 0] >= min_count
    in_vocab[_END] = True
    return in_vocab


def _count_ngrams(
    block: pa.Table, word_totals: np.ndarray, order: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    tokens = _TokenizedBlock(block)
    word_totals = word_totals.reshape(-1, 3)
    in_vocab = _known(word_totals, min_count)
    word_counts = tokens.counts(tokens.numbers, len(in_vocab))
    partial_vocab_size = word_totals[in_vocab, 2].sum()
    summary = [
        word_counts.sum(0),
        word_counts[~in_vocab].sum(0),
        [partial_vocab_size, partial_vocab_size],
    ]
    ngrams, ngram_indices = tokens.ngrams(in_vocab, order)
    return np.append(_SUMMARY_KEYS, ngrams), np.vstack(
        [summary, tokens.counts(ngram_indices, len(ngrams))]
    )


def _score_block(
    block: pa.Table,
    word_totals: np.ndarray,
    ngram_totals: np.ndarray,
    order: int,
    min_count: int,
    prior_weight: float,
) -> pa.Table:
    tokens = _TokenizedBlock(block)
    word_totals = word_totals.reshape(-1, 3)
    (n_tokens, n_unknown, vocab_size), ngram_totals = np.split(
        ngram_totals.reshape(-1, 2), [len(_SUMMARY_KEYS)]
    )
    in_vocab = _known(word_totals, min_count)
    unigram_indices = np.where(in_vocab[tokens.numbers], tokens.numbers, len(in_vocab))
    levels = [(np.vstack([word_totals[:, :2], n_unknown]), unigram_indices)]
    levels += [(ngram_totals, indices) for indices in tokens.ngrams(in_vocab, order)[1]]
    doc_counts = [tokens.own_counts(indices) for _, indices in levels]

    def compute_token_losses(
        model_index: int, in_training: np.ndarray | bool
    ) -> np.ndarray:
        counts = (
            totals[indices, model_index] - doc_count * in_training
            for (totals, indices), doc_count in zip(levels, doc_counts)
        )
        n_other_tokens = (
            n_tokens[model_index]
            - np.repeat(tokens.lengths, tokens.lengths) * in_training
        )
        return -np.log2(
            _compute_token_probabilities(
                counts,
                tokens.offsets,
                n_other_tokens,
                vocab_size[model_index] + 1,
                prior_weight,
            )
        )

    target_losses = compute_token_losses(0, tokens.in_target)
    background_losses = compute_token_losses(1, True)
    metrics = {
        "target_loss": target_losses,
        "background_loss": background_losses,
        "score": target_losses - background_losses,
    }
    metrics = {
        name: sums(losses, tokens.offsets) / tokens.lengths
        for name, losses in metrics.items()
    }
    return pa.table({"doc_id": block["doc_id"], "n_tokens": tokens.lengths, **metrics})


def _compute_token_probabilities(
    counts: Iterator[np.ndarray],
    offsets: np.ndarray,
    n_tokens: np.ndarray,
    vocab_size: int,
    prior_weight: float,
) -> np.ndarray:
    """Compute each token's smoothed probability from the counts of the n-grams ending at it, lowest order first."""
    lower_order_counts = next(counts)
    probabilities = (lower_order_counts + 1) / (n_tokens + vocab_size)
    # The context of a first token occurs once per text, so its count equals the end token's.
    n_texts = lower_order_counts[offsets[1:] - 1]
    for ngram_counts in counts:
        context_counts = np.roll(lower_order_counts, 1)
        context_counts[offsets[:-1]] = n_texts
        probabilities = (ngram_counts + prior_weight * probabilities) / (
            context_counts + prior_weight
        )
        lower_order_counts = ngram_counts
    return probabilities
