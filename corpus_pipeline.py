"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages but the
last preserve the input columns. Every row is treated as a document, even with nulls or a duplicate id; extra columns
pass through regardless of their names; and empty input produces empty output. See each operator's docstring for how
it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from riskloom.llm.decontamination import decontaminate
from riskloom.llm.jaccard_join import JaccardJoin
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import QualityFilter
from riskloom.llm.queries import tokenizer_path
from riskloom.llm.substring_dedup import deduplicate_corpus
from riskloom.runtime import store
from riskloom.sources.tables import as_source


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null, empty and very short ones."""
    return QualityFilter(docs).kept()


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return JaccardJoin(docs).representatives()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, and drop documents that end up empty."""
    return deduplicate_corpus(
        docs, size_column="n_chars" if "n_chars" in docs.columns else None
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontaminate(docs, as_source(spark, sf_dir).load("benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 1024-token sequences, adding a checksum to each segment."""
    return pack_documents(docs, tokenizer_path()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared directory."""
    docs = as_source(spark, sf_dir).load("documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
