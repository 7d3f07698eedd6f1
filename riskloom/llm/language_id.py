"""Compression-based language identification.

Each language has a raw-content zstandard dictionary built from sample text. A text compresses best with the
dictionary that shares the most substrings with it. Predictions with a small margin over the runner-up are rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    substring,
    transform,
    xxhash64,
)

from riskloom.llm.batches import Columns, apply_text_udf
from riskloom.llm.corpus import with_struct_fields
from riskloom.runtime import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_SNIPPETS, _SNIPPET_CHARS = 16, 32
# Compress in independent blocks; otherwise a long text would match against itself instead of the dictionary.
_BLOCK_BYTES = 4096
# Lower levels miss too many dictionary matches.
_COMPRESSION_LEVEL = 6
# Compressors are recreated for each slice of texts. At this size, setup is cheap relative to compression.
_SLICE_BYTES = 2**24
_RESULT_SCHEMA = "lang_pred string, score double, margin double, accepted boolean"


def fit_dictionaries(labelled_docs: DataFrame, excerpts: int = 128) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from up to ``excerpts`` documents, taking about 512 characters from each.

    Documents are sampled by hash, so the result does not depend on partitioning. ``excerpts`` and ``MAX_LANGUAGES``
    bound the data collected and broadcast. Rows with a null language or no letters are ignored, and excerpts are
    deduplicated.
    """
    sample_key = pmod(xxhash64("doc_id", "text"), lit(2**53)) / 2**53
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    keyed_docs = valid_docs.select("lang", "text", sample_key.alias("draw"))

    cutoff = greatest(2 * excerpts / count("*"), F.min("draw"))
    cutoffs = materialize(keyed_docs.groupBy("lang").agg(cutoff.alias("cutoff")))
    if cutoffs.count() > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    sample = (
        keyed_docs.join(broadcast(cutoffs), "lang")
        .filter("draw <= cutoff")
        .withColumn("excerpt", _build_excerpt())
    )
    deduplicated = sample.groupBy("lang", "excerpt").agg(F.min("draw").alias("draw"))
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt"))
    selected = deduplicated.select("lang", rank.alias("place"), "excerpt").filter(
        col("place") <= excerpts
    )

    excerpts_by_language = defaultdict(list)
    for language, _, excerpt in sorted(selected.collect()):
        excerpts_by_language[language].append(excerpt)
    return {
        language: " ".join(texts).lower().encode()
        for language, texts in excerpts_by_language.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict each document's language by compressing its full lower-cased text with every dictionary.

    Adds ``lang_pred``, the language with the smallest compressed size; ``margin``, the relative size reduction over
    the runner-up; ``accepted``, which is false if the margin is below ``min_margin``; and ``score``, the predicted
    language's base-2 softmax over the negated sizes in bytes. Requires no shuffle.

    - Null texts and texts without letters get ``und`` with score and margin 0, as do all texts if there are no
      dictionaries. With a single dictionary, score and margin are 1.
    - Ties resolve to the language that sorts first, with margin 0.
    - Each prediction depends only on the row's text. An empty corpus returns no rows.
    - Input columns with the same names as the four output columns are overwritten.
    """
    dicts_bc = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )
    result = apply_text_udf(
        lambda texts: _identify_batch(texts, dicts_bc.value, min_margin),
        _RESULT_SCHEMA,
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, result)


def _build_excerpt() -> Column:
    """Concatenate short, evenly spaced snippets of a text.

    With one long passage, any text that quotes it would be classified as this language.
    """
    stride = greatest(ceil(length("text") / _SNIPPETS), lit(_SNIPPET_CHARS)).cast("int")
    starts = sequence(lit(1), length("text"), stride)
    return array_join(
        transform(starts, lambda start: substring("text", start, _SNIPPET_CHARS)), ""
    )


def _identify_batch(
    texts: pa.Array, dictionaries: dict[str, bytes], min_margin: float
) -> Columns:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    margins = np.zeros(len(texts))
    is_scorable = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    ) & bool(dictionaries)
    if is_scorable.any():
        lowercase_texts = (
            pc.utf8_lower(texts.filter(is_scorable)).cast(pa.binary()).to_pylist()
        )
        sizes = np.column_stack(
            [
                _compressed_sizes(lowercase_texts, content)
                for content in dictionaries.values()
            ]
        )
        languages[is_scorable] = np.array(list(dictionaries), object)[
            sizes.argmin(axis=1)
        ]
        sizes.sort(axis=1)
        scores[is_scorable] = 1 / np.exp2(sizes[:, :1] - sizes).sum(axis=1)
        margins[is_scorable] = (
            1 - sizes[:, 0] / sizes[:, 1] if len(dictionaries) > 1 else 1
        )
    return languages, scores, margins, is_scorable & (margins >= min_margin)


def _compressed_sizes(texts: list[bytes], dictionary_content: bytes) -> list[int]:
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False
    ).compress
    return [
        sum(
            len(compress(text[start : start + _BLOCK_BYTES]))
            for start in range(0, len(text), _BLOCK_BYTES)
        )
        for text in texts
    ]
