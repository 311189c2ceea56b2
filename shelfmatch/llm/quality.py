"""A fastText-style quality classifier on subword embeddings (Joulin et al., "Bag of Tricks", 2016).

Words, word bigrams and character n-grams are hashed into an embedding table. A document is represented by
its mean embedding, which a softmax layer maps to the probabilities of poor and good quality. The embeddings
and the layer are trained jointly with stochastic gradient descent.

Mean pooling cannot detect repetition, so two buckets are reserved for it: one for bigrams of two identical
words, and one for bigrams already seen in the same text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from shelfmatch.llm.arrays import (
    flatten_bytes,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    sort_and_flag_distinct,
    sums,
)
from shelfmatch.llm.words import (
    TokenizedTexts,
    map_texts,
    iter_text_slices,
    tokenize_whitespace,
)

CHARACTER_NGRAMS = range(3, 6)

_DOUBLED_WORD, _REPEATED_PAIR = 0, 1
# Fibonacci hashing multiplier: an odd 32-bit integer close to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus a softmax layer over the classes poor and good."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null and empty texts embed as the zero vector."""
        # The layer is linear, so apply it once per embedding instead of once per document mean.
        margins = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        predict = partial(
            _predict_probabilities,
            margins=margins,
            bias=float(self.biases[1] - self.biases[0]),
        )
        return map_texts(text, predict, pa.float64(), _SLICE_BYTES)


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 for each ``text``, overwriting any existing column of that name.

    Null texts are scored as empty. Texts are never truncated, and scoring uses about 30x the text size in
    memory. Other columns and duplicate rows are preserved, and empty input yields an empty result.
    """
    return docs_df.withColumn("score", model.score("text"))


def filter_by_quality(
    docs_df: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, preserving all columns and duplicates."""
    return docs_df.filter(model.score("text") >= min_score)


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 24 * 2**20,
    bucket_bits: int = 20,
    n_dimensions: int = 8,
    n_steps: int = 12_000,
    max_epochs: int = 20,
    learning_rate: float = 0.12,
) -> QualityModel:
    """Train on ``(doc_id, text)`` rows joined to ``(doc_id, label)`` rows, where 0 is poor and 1 is good.

    Training runs on the driver, on a sample of at most ``max_rows`` full texts totalling at most ``max_bytes``.
    The sample is selected and ordered by hash, so training is deterministic. Smaller samples are trained for
    more epochs: enough to reach ``n_steps`` updates, capped at ``max_epochs``.

    Null ids and labels other than 0 and 1 are dropped, null texts are treated as empty, and rows are
    deduplicated. A text with both labels contributes one example for each. With no training examples, every
    score is 0.5. Other columns are ignored.
    """
    sample = _sample_training_data(docs_df, labels_df, max_rows, max_bytes)
    texts = sample["text"].combine_chunks()
    targets = np.eye(2, dtype=np.float32)[sample["label"].to_numpy()]
    n_epochs = min(math.ceil(n_steps / max(len(sample), 1)), max_epochs)
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**bucket_bits, n_dimensions), np.float32)
    biases = np.zeros(2, np.float32)
    weights = rng.normal(0, n_dimensions**-0.5, (n_dimensions, 2)).astype(np.float32)

    epoch_orders = [rng.permutation(len(texts)) for _ in range(n_epochs)]
    # Recompute n-grams each epoch instead of caching them, since they are many times larger than the text.
    bags = (
        bag
        for order in epoch_orders
        for bag in _build_ngram_bags(texts.take(order), bucket_bits)
    )
    lr_schedule = np.linspace(
        learning_rate, 0, n_epochs * len(texts), endpoint=False, dtype=np.float32
    )
    for (buckets, frequencies), target, lr in zip(
        bags, targets[np.concatenate(epoch_orders)], lr_schedule
    ):
        ngram_embeddings = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ ngram_embeddings
        logits = doc_embedding @ weights + biases
        step = lr * (target - np.exp(logits - np.logaddexp(*logits)))
        # Normalize the update so that the change in the mean embedding is independent of text length.
        embeddings[buckets] = ngram_embeddings + np.outer(
            frequencies / (frequencies @ frequencies), weights @ step
        )
        weights += np.outer(doc_embedding, step)
        biases += step
    return QualityModel(embeddings, weights, biases)


def _sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a ``(text, label)`` sample. Selection uses sizes, not texts, so only sampled texts are shuffled."""
    texts_df = docs_df.selectExpr(
        "doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    texts_df = texts_df.withColumn("draw", xxhash64("doc_id", "text"))
    valid_labels_df = (
        labels_df.filter("label IN (0, 1)")
        .selectExpr("doc_id", "int(label) AS label")
        .distinct()
    )
    sizes_df = texts_df.selectExpr(
        "doc_id", "draw", "octet_length(text) AS n_bytes"
    ).filter(col("n_bytes") <= max_bytes)
    candidates_df = (
        sizes_df.join(valid_labels_df, "doc_id")
        .distinct()
        .orderBy("draw", "label")
        .limit(max_rows)
    )
    cumulative_bytes = F.sum("n_bytes").over(Window.orderBy("draw", "label"))
    selected_df = candidates_df.withColumn("total", cumulative_bytes).filter(
        col("total") <= max_bytes
    )
    sample_df = (
        texts_df.join(broadcast(selected_df), ["doc_id", "draw"])
        .select("draw", "label", "text")
        .distinct()
    )
    return sample_df.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])


def _extract_features(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket of every occurrence and the per-text offsets."""
    words = tokenize_whitespace(texts)
    yield (words.hashes >> 64 - bucket_bits).astype(np.uint32), words.offsets
    yield _hash_word_bigrams(words, bucket_bits)

    code_points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    ends = np.cumsum(lengths)
    hashes = np.ones(len(code_points), np.uint32)
    for n in range(1, CHARACTER_NGRAMS.stop):
        next_chars = code_points[n - 1 :]
        hashes ^= hashes >> 15
        hashes[: len(next_chars)] += next_chars
        hashes *= _HASH_MULTIPLIER
        if n in CHARACTER_NGRAMS:
            n_partial = np.minimum(lengths, n - 1)
            yield np.delete(
                hashes, concat_ranges(ends - n_partial, n_partial)
            ) >> 32 - bucket_bits, lengths_to_offsets(lengths - n_partial)


def _hash_word_bigrams(
    words: TokenizedTexts, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(np.diff(words.offsets) - 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    is_doubled = words.hashes[starts] == words.hashes[starts + 1]
    bigram_hashes = np.where(
        is_doubled, _DOUBLED_WORD, hash_ngrams(words.hashes, 2)[starts]
    )
    is_new = sort_and_flag_distinct(bigram_hashes, offsets) | (
        bigram_hashes == _DOUBLED_WORD
    )
    return (
        np.where(is_new, bigram_hashes >> 64 - bucket_bits, _REPEATED_PAIR).astype(
            np.uint32
        ),
        offsets,
    )


def _build_ngram_bags(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct n-gram buckets and their relative frequencies."""
    for batch in iter_text_slices(texts, _SLICE_BYTES):
        buckets_by_type = [
            np.split(buckets, offsets[1:-1])
            for buckets, offsets in _extract_features(batch, bucket_bits)
        ]
        for text_buckets in zip(*buckets_by_type):
            buckets, counts = np.unique(
                np.concatenate(text_buckets), return_counts=True
            )
            yield buckets, (counts / counts.sum()).astype(np.float32)


def _predict_probabilities(
    texts: pa.Array, margins: np.ndarray, bias: float
) -> pa.Array:
    margin_sums = np.zeros(len(texts))
    n_features = np.zeros(len(texts))
    for buckets, offsets in _extract_features(texts, len(margins).bit_length() - 1):
        margin_sums += sums(margins.take(buckets).astype(np.float64), offsets)
        n_features += np.diff(offsets)
    return pa.array(
        np.exp(-np.logaddexp(0, -margin_sums / np.maximum(n_features, 1) - bias))
    )
