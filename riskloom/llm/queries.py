"""Queries that run each operator on a full source table with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size, zeroifnull

from riskloom.llm.class_model import fit_class_model, score_texts
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.jaccard_join import JaccardJoin
from riskloom.llm.language_id import fit_dictionaries, identify_languages
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import QualityFilter
from riskloom.llm.sharding import write_shards
from riskloom.llm.substring_dedup import remove_repeated_substrings
from riskloom.llm.toxicity import fit_toxicity, score_toxicity
from riskloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from riskloom.operators.frames import literal_rows
from riskloom.runtime import new_scratch_dir
from riskloom.sources.tables import TableSourceLike, as_source

# Crawl policy as (host, path, action) tuples.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
SHARD_COUNT = 64
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"


def benchmark_contamination(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return find_contamination(
        _load_documents(spark, tables), as_source(spark, tables).load("benchmark")
    )


def repeated_substrings(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return each document's coverage by duplicated 200-byte substrings, and a digest of the remaining text."""
    cleaned = remove_repeated_substrings(
        _load_documents(spark, tables).select("doc_id", "text")
    )
    summary_cols = [
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
    return cleaned.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def url_verdicts(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return the applied rule and verdict for each page's URL. URLs that match no rule are allowed."""
    pages = as_source(spark, tables).load("pages").select("page_id", "url")
    rules = literal_rows(spark, URL_RULES, "host string, path string, action string")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def packed_pieces(
    spark: SparkSession, tables: TableSourceLike, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        _load_documents(spark, tables), tokenizer_path(tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def class_model_scores(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return each document's log probability under a class bigram model fitted on a 90% training split."""
    docs = _load_documents(spark, tables)
    held_out = _is_held_out(folds=10, fold=0)
    scores = score_texts(docs, fit_class_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out, *scores.columns[1:])


def toxicity_scores(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return each document's toxicity probability from a model fitted on the labels in the training split."""
    docs = _load_documents(spark, tables).select("doc_id", "text")
    held_out = _is_held_out(folds=4, fold=2)
    scored = score_toxicity(
        docs,
        fit_toxicity(docs, as_source(spark, tables).load("labels").filter(~held_out)),
    )
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_components(
    spark: SparkSession, tables: TableSourceLike
) -> DataFrame:
    """Return each document's near-duplicate component and link count at a Jaccard similarity threshold of 0.8."""
    return JaccardJoin(_load_documents(spark, tables)).components().drop("text_hash")


def document_languages(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Predict each document's language using dictionaries fitted on a 75% training split."""
    docs = _load_documents(spark, tables).select(
        "doc_id", "text", "lang", _is_held_out(folds=4, fold=2)
    )
    predictions = identify_languages(
        docs.drop("lang"), fit_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "accepted"
    )


def document_shards(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Write documents to 64 shards under ``output`` or the shared scratch directory, and return their locations."""
    written = write_shards(
        _load_documents(spark, tables),
        output or new_scratch_dir(spark, "shards"),
        range(SHARD_COUNT),
    )
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return written.select("doc_id", "shard", "slot", n_bytes.alias("n_bytes"))


def quality_verdicts(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return each document's basic text metrics, filter verdict and quality probability."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts = QualityFilter(_load_documents(spark, tables)).verdicts()
    return verdicts.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _load_documents(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    return as_source(spark, tables).load("documents")


def _is_held_out(folds: int, fold: int) -> Column:
    """Flag documents in the held-out fold, assigned by the CRC-32 of ``doc_id``. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )
