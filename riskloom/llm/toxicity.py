"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented by the mean embedding of its words' character n-grams, which a linear softmax layer maps to
a probability. The embeddings and the softmax layer are trained jointly in NumPy. Subwords make the model robust to
misspellings: a misspelled word shares most of its n-grams with the original, so their embeddings are similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from riskloom.llm.arrays import to_list_array, lengths_to_segment_ids
from riskloom.llm.batches import Columns, map_batches, split_batches, apply_text_udf
from riskloom.llm.characters import BREAK, CharacterTables, character_tables, decode
from riskloom.llm.corpus import sanitized_text, with_struct_fields
from riskloom.runtime import materialize

_LONGEST_GRAM, _BUCKET_BITS = 6, 20
_BUCKETS = 2**_BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# The training sample is bounded in size, so its partition count is capped too.
_SAMPLE_TASKS = 8
# Pseudo-count that smooths each n-gram's toxic rate towards the overall rate.
_SMOOTHING_COUNT = 20
_STEP, _VECTOR_STEP, _DECAY = 0.3, 3.0, 1e-3
_BAG_SCHEMA = "size bigint, slots array<int>, counts array<int>"


@dataclass(frozen=True, eq=False)
class SubwordModel:
    """Hashed n-grams, their embeddings and the softmax parameters. Out-of-vocabulary n-grams have a zero embedding."""

    grams: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 6000,
    vocab_size: int = 30_000,
    embedding_dim: int = 8,
    epochs: int = 150,
) -> SubwordModel:
    """Train on the full text of up to ``rows_per_label`` documents for each value of ``labels.toxic``.

    Documents are sampled by hash and reweighted to the original class distribution. Spark extracts the n-grams, and
    the ``vocab_size`` most discriminative ones get embeddings. Per-document counts are collected only for those.

    Labels other than 0 and 1, and labels with a null id or no matching document, are ignored. An id with both labels
    is treated as toxic, and an id with several texts uses the first in sort order. With no labels, every text scores 0.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    deduped_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    class_counts = dict(deduped_labels.groupBy("toxic").count().collect())
    sample = _sample_training_docs(docs, deduped_labels, rows_per_label)
    tables = docs.sparkSession.sparkContext.broadcast(character_tables())

    ngrams, ngram_scores = _select_discriminative_ngrams(sample, tables, vocab_size)
    bag = apply_text_udf(
        lambda texts: _build_ngram_bags(texts, tables.value, ngrams), _BAG_SCHEMA
    )
    bags = with_struct_fields(sample, bag).drop("text").toArrow().sort_by("doc_id")
    if not bags.num_rows:
        return SubwordModel(
            ngrams,
            np.zeros((0, embedding_dim)),
            np.zeros((embedding_dim, 2)),
            np.array([0, -np.inf]),
        )
    targets = bags["toxic"].to_numpy()
    row_weights = (
        np.array([class_counts.get(0, 0), class_counts.get(1, 0)])[targets]
        / np.bincount(targets)[targets]
    )
    return SubwordModel(
        ngrams,
        *_train(
            bags, row_weights / row_weights.sum(), ngram_scores, embedding_dim, epochs
        ),
    )


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability that each document's full text is toxic, without a shuffle.

    Null texts and texts with no words get the score of the zero embedding. The score depends only on the text, so
    identical texts score the same. Empty input returns no rows, and an existing ``score`` column is overwritten.
    """
    # Averaging commutes with the linear layer, so each n-gram's log-odds contribution can be precomputed.
    log_odds = np.zeros(_BUCKETS, np.float32)
    log_odds[model.grams] = model.vectors @ (model.weights[:, 1] - model.weights[:, 0])
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        (character_tables(), log_odds)
    )
    intercept = model.bias[1] - model.bias[0]

    def score(texts: pa.Array) -> Columns:
        tables, ngram_log_odds = broadcast_lookups.value
        log_odds_sum = np.zeros(len(texts))
        num_ngrams = np.zeros(len(texts))
        for ngrams, counts in _extract_subwords(texts, tables):
            log_odds_sum += np.bincount(
                lengths_to_segment_ids(counts), ngram_log_odds[ngrams], len(texts)
            )
            num_ngrams += counts
        return [
            np.exp(
                -np.logaddexp(0, -intercept - log_odds_sum / np.maximum(num_ngrams, 1))
            )
        ]

    return with_struct_fields(docs, apply_text_udf(score, "score double"))


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    class_dfs = [labels.filter(col("toxic") == label) for label in (0, 1)]
    non_toxic, toxic = (
        df.orderBy(xxhash64("doc_id")).limit(rows_per_label) for df in class_dfs
    )
    texts = docs.select("doc_id", sanitized_text())
    labelled = texts.join(broadcast(non_toxic.union(toxic)), "doc_id")
    return materialize(
        labelled.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .coalesce(_SAMPLE_TASKS)
    )


def _extract_subwords(
    texts: pa.Array, tables: CharacterTables
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n from 3 to 6, yield the hashed n-grams of all lowercased words and the n-gram count per text.

    The leading and trailing word boundaries each count as one character.
    """
    char_classes, code_points, text_offsets = decode(texts, tables)
    size = len(code_points)
    in_word = np.pad(char_classes != BREAK, (0, _LONGEST_GRAM))
    code_points = np.pad(code_points, (0, _LONGEST_GRAM)) * in_word
    hashes = (
        (code_points[:size] + 1) * _MULTIPLIER ^ code_points[1 : size + 1]
    ) * _MULTIPLIER
    is_valid = True
    for offset in range(2, _LONGEST_GRAM):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[offset : size + offset]
        ) * _MULTIPLIER
        is_valid = is_valid & in_word[offset - 1 : size + offset - 1]
        starts = np.flatnonzero(is_valid)
        yield hashes[starts] >> (32 - _BUCKET_BITS), np.diff(
            np.searchsorted(starts, text_offsets)
        )


def _count_subwords(
    texts: pa.Array, tables: CharacterTables
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, n-gram hash and occurrence count of each distinct (text, n-gram) pair."""
    pairs = [
        lengths_to_segment_ids(counts) << _BUCKET_BITS | ngrams
        for ngrams, counts in _extract_subwords(texts, tables)
    ]
    unique_pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return unique_pairs >> _BUCKET_BITS, unique_pairs % _BUCKETS, counts


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], tables: Broadcast
) -> Iterator[Columns]:
    doc_counts = np.zeros(_BUCKETS, np.int64)
    toxic_counts = np.zeros(_BUCKETS, np.int64)
    for batch in split_batches(batches):
        row_ids, ngrams, _ = _count_subwords(batch["text"], tables.value)
        np.add.at(doc_counts, ngrams, 1)
        np.add.at(toxic_counts, ngrams[batch["toxic"].to_numpy()[row_ids] == 1], 1)
    seen_ngrams = np.flatnonzero(doc_counts)
    yield seen_ngrams, doc_counts[seen_ngrams], toxic_counts[seen_ngrams]


def _select_discriminative_ngrams(
    sample: DataFrame, tables: Broadcast, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams and their scores: the absolute deviation of the smoothed toxic rate from the base rate."""
    counts = map_batches(
        sample,
        partial(_count_document_frequencies, tables=tables),
        "gram int, texts bigint, toxic bigint",
    )
    # Safe to collect: there is at most one row per hash bucket.
    totals = (
        counts.groupBy("gram")
        .agg(F.sum("texts"), F.sum("toxic"))
        .toArrow()
        .sort_by("gram")
    )
    ngrams, doc_counts, toxic_counts = (column.to_numpy() for column in totals.columns)
    base_rate = toxic_counts.sum() / max(doc_counts.sum(), 1)
    ngram_scores = np.abs(
        (toxic_counts + _SMOOTHING_COUNT * base_rate) / (doc_counts + _SMOOTHING_COUNT)
        - base_rate
    )
    top_indices = np.argsort(-ngram_scores, kind="stable")[:limit]
    return ngrams[top_indices], ngram_scores[top_indices]


def _build_ngram_bags(
    texts: pa.Array, tables: CharacterTables, vocabulary: np.ndarray
) -> Columns:
    """Return each text's total n-gram count, plus the indices and counts of its in-vocabulary n-grams."""
    row_ids, ngrams, counts = _count_subwords(texts, tables)
    vocab_ids = np.full(_BUCKETS, -1, np.int32)
    vocab_ids[vocabulary] = np.arange(len(vocabulary))
    in_vocab = vocab_ids[ngrams] >= 0
    lengths = np.bincount(row_ids[in_vocab], minlength=len(texts))
    sizes = np.bincount(row_ids, counts, len(texts))
    return (
        sizes,
        to_list_array(vocab_ids[ngrams[in_vocab]], lengths),
        to_list_array(counts[in_vocab], lengths),
    )


def _train(
    bags: pa.Table,
    row_weights: np.ndarray,
    ngram_scores: np.ndarray,
    embedding_dim: int,
    epochs: int,
) -> list:
    """Jointly fit the embeddings, weights and bias by minimising weighted cross-entropy with full-batch Adam.

    Only a few percent of a toxic text's words carry the signal. To avoid overfitting to the rest, each embedding's
    learning rate is scaled by the cube of its n-gram's normalised score.
    """
    row_ids = lengths_to_segment_ids(pc.list_value_length(bags["slots"]).to_numpy())
    vocab_ids = pc.list_flatten(bags["slots"]).to_numpy().astype(np.intp)
    freqs = (
        pc.list_flatten(bags["counts"]).to_numpy() / bags["size"].to_numpy()[row_ids]
    )
    targets = bags["toxic"].to_numpy()
    contrast = np.array([-1.0, 1.0])

    embeddings = np.zeros((len(ngram_scores), embedding_dim))
    bias = np.zeros(2)
    weights = np.random.default_rng(0).normal(size=(embedding_dim, 2))
    parameters = [embeddings, weights, bias]
    learning_rates = [
        _VECTOR_STEP * (ngram_scores[:, None] / ngram_scores.max(initial=1e-9)) ** 3,
        _STEP,
        _STEP,
    ]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for epoch in range(1, epochs + 1):
        # A two-class softmax depends only on the difference between the logits.
        direction = weights @ contrast
        log_odds = (
            np.bincount(
                row_ids, freqs * (embeddings @ direction)[vocab_ids], len(targets)
            )
            + bias @ contrast
        )
        errors = row_weights * (np.exp(-np.logaddexp(0, -log_odds)) - targets)
        ngram_grad = np.bincount(vocab_ids, freqs * errors[row_ids], len(ngram_scores))
        grads = [
            np.outer(ngram_grad, direction),
            np.outer(ngram_grad @ embeddings, contrast),
            errors.sum() * contrast,
        ]
        for param, grad, lr, (mean, mean_sq) in zip(
            parameters, grads, learning_rates, moments, strict=True
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            param -= _DECAY * param + lr * mean / (1 - 0.9**epoch) / (
                np.sqrt(mean_sq / (1 - 0.99**epoch)) + 1e-12
            )
    return parameters
