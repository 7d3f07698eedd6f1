"""Score texts with a class-based bigram model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). The most frequent words are clustered
individually. Rare words have too few contexts for that, so they are grouped by suffix and each group is clustered
as one unit, which also gives out-of-vocabulary words a class. In both cases each word keeps its own count, and all
bigrams in the training texts are counted.

The vocabulary grows with the corpus and stays distributed. Only its bounded head is broadcast; the tail is joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from riskloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from riskloom.llm.batches import Columns, map_batches, split_batches, apply_text_udf
from riskloom.llm.corpus import find_heavy_hitters, sanitized_text, with_struct_fields
from riskloom.llm.exchange import (
    CONTEXTS_SCHEMA,
    count_successors,
    run_exchange_clustering,
    merge_contexts,
)
from riskloom.llm.words import hash_words, split_words
from riskloom.runtime import get_shuffle_partitions, store

# Terminates each text and precedes the next. Words are never empty, so it cannot collide with one.
# It is unit 0, the only member of class 0.
END_TOKEN = ""
_ENDING_CHARS, _HEAD_WORDS = 3, 2**18
_COUNTING_BYTES, _SCORING_BYTES = 2**23, 2**22
_PARTIAL_SCORES_SCHEMA = "n_tokens bigint, class_part double, head_part double, n_tail bigint, tail array<struct<word: string, times: int>>"


@dataclass(frozen=True, eq=False)
class ClassBigramModel:
    """A fitted class-based bigram model, returned by ``fit_class_model``.

    ``vocabulary`` holds each training token as ``word``, with its count ``n`` and its suffix group ``ending``.
    ``head`` holds the most frequent tokens, each with its ``unit``. ``classes`` maps units to classes, ``bigrams``
    holds the class bigram counts, and ``class_words`` holds the number of distinct tokens per class.
    """

    vocabulary: DataFrame
    head: pa.Table
    ending_groups: int
    classes: np.ndarray
    bigrams: np.ndarray
    class_words: np.ndarray


def fit_class_model(
    docs: DataFrame,
    class_count: int = 64,
    top_word_count: int = 10_000,
    ending_groups: int = 2048,
    sweeps: int = 3,
) -> ClassBigramModel:
    """Count all tokens and bigrams in a corpus, and cluster the tokens into ``class_count`` classes.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each text. Null texts
    are treated as empty, every row is counted, and ids are ignored. Frequency ties are broken lexicographically.
    """
    if class_count < 2:
        raise ValueError(
            "There must be a class for the end of a text and at least one for words"
        )
    texts = docs.select(sanitized_text())
    counts = map_batches(
        texts,
        partial(_count_words, ending_groups=ending_groups),
        "word string, ending int, n bigint",
    )
    vocabulary = store(counts.groupBy("word", "ending").agg(F.sum("n").alias("n")))

    head = _collect_vocabulary_head(vocabulary)
    top_indices = np.flatnonzero(head["ending"].to_numpy() > 0)[:top_word_count]
    units = head["ending"].to_numpy().copy()
    units[top_indices] = 1 + ending_groups + np.arange(len(top_indices))
    head = head.append_column("unit", pa.array(units))
    unit_count = 1 + ending_groups + len(top_indices)
    words_per_unit, tokens_per_unit = _count_unit_tokens(
        vocabulary, head.take(top_indices), unit_count
    )

    tokens_per_task = max(tokens_per_unit.sum(), 1) / get_shuffle_partitions(
        docs.sparkSession
    )
    salt_buckets = np.ceil(tokens_per_unit / tokens_per_task).astype(np.int32)
    shared = docs.sparkSession.sparkContext.broadcast(
        (head.take(top_indices), salt_buckets)
    )
    successors = map_batches(
        texts,
        partial(_count_unit_bigrams, shared=shared, ending_groups=ending_groups),
        CONTEXTS_SCHEMA,
    )
    initial_classes = np.concatenate(
        [[0], 1 + np.arange(unit_count - 1) % (class_count - 1)]
    )
    classes, bigrams = run_exchange_clustering(
        merge_contexts(successors, unit_count), initial_classes, class_count, sweeps
    )
    return ClassBigramModel(
        vocabulary,
        head,
        ending_groups,
        classes,
        bigrams,
        np.bincount(classes, words_per_unit, class_count),
    )


def score_texts(
    docs: DataFrame, model: ClassBigramModel, smoothing: float = 0.1
) -> DataFrame:
    """Return one row per input row with its ``doc_id`` and the ``score`` and ``perplexity`` of its full text.

    ``score`` is the log10 probability of the text's ``n_tokens`` tokens, of which ``n_known`` were seen in training.
    ``base_score`` is the log10 probability under a unigram model of the ``train_tokens``. ``smoothing`` is added to
    every count, and each class, like the unigram model, reserves one such pseudocount for out-of-vocabulary words.

    - A null or empty text is scored as a single end token. Scores depend only on the text, not the id.
    - A model fitted on an empty corpus gives all classes equal probability.
    - An empty corpus returns no rows. Other columns are ignored, regardless of their names.
    """
    class_tokens = model.bigrams.sum(axis=1)
    transitions = (model.bigrams + smoothing) / (
        class_tokens + smoothing * len(class_tokens)
    )[:, None]
    transition_scores = np.log10(
        transitions / (class_tokens + smoothing * (model.class_words + 1))
    )
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.head, model.classes, transition_scores)
    )
    score_batch = partial(
        _compute_partial_scores,
        shared=shared,
        ending_groups=model.ending_groups,
        smoothing=smoothing,
    )
    partial_scores = with_struct_fields(
        docs.select("doc_id", "text"),
        apply_text_udf(score_batch, _PARTIAL_SCORES_SCHEMA, _SCORING_BYTES),
    )
    partial_scores = store(
        partial_scores.drop("text").withColumn("row", monotonically_increasing_id())
    )

    # Join skew is limited: the head covers all frequent training words, and each text lists a tail word only once.
    # If an out-of-vocabulary word is frequent in the scored texts, adaptive query execution splits its partition.
    counts = model.vocabulary.select("word", "n").hint("shuffle_hash")
    known_tail_words = partial_scores.select("row", inline("tail")).join(counts, "word")
    tail_adjustment = F.sum(col("times") * log10(1 + col("n") / smoothing))
    tail_scores = known_tail_words.groupBy("row").agg(
        F.sum("times").alias("known"), tail_adjustment.alias("lift")
    )
    word_score = (
        col("head_part") + col("n_tail") * math.log10(smoothing) + zeroifnull("lift")
    )
    train_tokens = int(class_tokens.sum())
    unigram_log_normalizer = math.log10(
        train_tokens + smoothing * (model.class_words.sum() + 1)
    )
    scored = (
        partial_scores.drop("tail")
        .join(tail_scores.hint("merge"), "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - col("n_tail") + zeroifnull("known")).alias("n_known"),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            (word_score - col("n_tokens") * unigram_log_normalizer).alias("base_score"),
            (word_score + col("class_part")).alias("score"),
        )
    )
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _collect_vocabulary_head(vocabulary: DataFrame) -> pa.Table:
    """Collect up to ``_HEAD_WORDS`` of the most frequent tokens, ordered by descending count."""
    return (
        find_heavy_hitters(vocabulary, 64 * _HEAD_WORDS)
        .orderBy(desc("n"), "word")
        .limit(_HEAD_WORDS)
        .toArrow()
    )


def _count_unit_tokens(
    vocabulary: DataFrame, top_words: pa.Table, unit_count: int
) -> np.ndarray:
    """Return the distinct and total token counts per unit."""
    counts = np.zeros((unit_count, 2))
    for suffix_group, word_count, token_count in (
        vocabulary.groupBy("ending").agg(count("*"), F.sum("n")).collect()
    ):
        counts[suffix_group] = word_count, token_count
    top_counts = np.column_stack(
        [np.ones(top_words.num_rows), top_words["n"].to_numpy()]
    )
    np.subtract.at(counts, top_words["ending"].to_numpy(), top_counts)
    counts[top_words["unit"].to_numpy()] = top_counts
    return counts.T


def _encode_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary (``END_TOKEN`` last), each token's index into it, and the token count per text."""
    words, lengths = split_words(texts)
    encoded = pc.dictionary_encode(words)
    dictionary = pa.concat_arrays(
        [encoded.dictionary, pa.array([END_TOKEN], words.type)]
    )
    return (
        dictionary,
        np.insert(
            encoded.indices.to_numpy(),
            lengths_to_offsets(lengths)[1:],
            len(dictionary) - 1,
        ),
        lengths + 1,
    )


def _assign_suffix_units(tokens: pa.Array, ending_groups: int) -> np.ndarray:
    """Assign each token to a unit by hashing its suffix. The last token must be ``END_TOKEN``."""
    hashes = hash_words(pc.utf8_slice_codeunits(tokens[:-1], -_ENDING_CHARS))
    return np.append(1 + (hashes % ending_groups).astype(np.int32), np.int32(0))


def _lookup_tokens(
    tokens: pa.Array, vocabulary: pa.Table, ending_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each token's unit and count in ``vocabulary``, defaulting to its suffix unit and a count of 0."""
    matches = vocabulary.select(["unit", "n"]).take(
        pc.index_in(tokens, vocabulary["word"])
    )
    return (
        pc.coalesce(
            matches["unit"], _assign_suffix_units(tokens, ending_groups)
        ).to_numpy(),
        matches["n"].fill_null(0).to_numpy(),
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], ending_groups: int
) -> Iterator[Columns]:
    for batch in split_batches(batches, _COUNTING_BYTES):
        dictionary, token_ids, _ = _encode_tokens(batch["text"])
        yield dictionary, _assign_suffix_units(dictionary, ending_groups), np.bincount(
            token_ids
        )


def _count_unit_bigrams(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, ending_groups: int
) -> Iterator[Columns]:
    top_words, salt_buckets = shared.value
    for batch in split_batches(batches, _COUNTING_BYTES):
        dictionary, token_ids, _ = _encode_tokens(batch["text"])
        units = _lookup_tokens(dictionary, top_words, ending_groups)[0][token_ids]
        yield count_successors(np.roll(units, 1), units, salt_buckets)


def _compute_partial_scores(
    texts: pa.Array, shared: Broadcast, ending_groups: int, smoothing: float
) -> Columns:
    """Compute the score terms that need only the vocabulary head, and list each text's tail words."""
    head, classes, transition_scores = shared.value
    dictionary, token_ids, lengths = _encode_tokens(texts)
    units, counts = _lookup_tokens(dictionary, head, ending_groups)
    token_classes = classes[units][token_ids]
    starts = lengths_to_offsets(lengths)[:-1]
    class_scores = np.add.reduceat(
        transition_scores[np.roll(token_classes, 1), token_classes], starts
    )
    head_scores = np.add.reduceat(
        np.where(counts > 0, np.log10(counts + smoothing), 0)[token_ids], starts
    )
    in_tail = (counts == 0)[token_ids]
    row_indices = lengths_to_segment_ids(lengths)[in_tail]
    pairs, pair_counts = np.unique(
        row_indices << 32 | token_ids[in_tail], return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [dictionary.take(pairs & (2**32 - 1)), pair_counts], ["word", "times"]
    )
    tail = to_list_array(entries, np.bincount(pairs >> 32, minlength=len(lengths)))
    return (
        lengths,
        class_scores,
        head_scores,
        np.bincount(row_indices, minlength=len(lengths)),
        tail,
    )
