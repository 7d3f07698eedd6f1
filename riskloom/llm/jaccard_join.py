"""An exact, size-aware Jaccard similarity self-join on shingle sets.

Small (*light*) sets enumerate the two-element subsets of their rarest shingles and become candidates when they share
a subset. Large (*heavy*) sets have too many subsets, so they scan the inverted lists of individual shingles. The size
boundary between the two minimizes the estimated cost. ``candidates`` generates the candidate groups, ``overlaps``
finds the exact links within each group, and ``components`` computes the connected components. Identical sets are
deduplicated before comparison.
"""

from __future__ import annotations

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    zeroifnull,
)

from riskloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from riskloom.llm.batches import Columns, broadcast, apply_text_udf
from riskloom.llm.candidates import (
    MAX_BOUNDARY,
    SizeClass,
    find_candidate_groups,
    choose_size_boundary,
    prefix_length,
)
from riskloom.llm.components import connected_components
from riskloom.llm.corpus import ROW_KEY, select_keyed_texts, row_key, with_struct_fields
from riskloom.llm.overlaps import find_links
from riskloom.llm.shingles import (
    estimate_document_frequencies,
    fit_shingle_order,
    build_shingle_sets,
)
from riskloom.llm.sketches import sketch_sets
from riskloom.operators.joins import BloomFilter, join_by_unique_key, lookup_join
from riskloom.runtime import materialize, store


class JaccardJoin:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold_pct``.

    Texts are split on ASCII whitespace, and A to Z are lowercased. Shingles are compared by 56-bit hash. ``boundary``
    overrides the cost-based size boundary; it affects performance but never the result.

    - A text with fewer than ``width`` words forms one shingle. Null texts and texts with no words are never linked.
    - Long texts are not truncated, and the threshold is inclusive.
    - Every row is a document, even if its id is null or duplicated, so duplicate rows are linked to each other.
    - An empty corpus returns empty results. Other columns are ignored, regardless of their names.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold_pct: int = 80,
        boundary: int | None = None,
    ):
        if width < 1 or not 1 <= threshold_pct <= 100:
            raise ValueError("width must be positive, and threshold_pct from 1 to 100")
        self.docs = docs
        self.threshold_pct = threshold_pct
        self._texts = select_keyed_texts(docs)
        self._order = broadcast(
            docs.sparkSession, fit_shingle_order(self._texts, width)
        )
        profile = apply_text_udf(
            partial(
                _compute_set_profiles, order=self._order, threshold_pct=threshold_pct
            ),
            "digest binary, n_shingles bigint, prefix array<bigint>, met double, sketch array<bigint>",
        )
        # The generated node ids are nondeterministic, so store the rows to keep them stable.
        nodes = with_struct_fields(self._texts, profile).withColumn(
            "node", monotonically_increasing_id()
        )
        self._rows = store(nodes.drop("text"))
        self.boundary = boundary or choose_size_boundary(
            self._size_classes(), threshold_pct
        )

    def components(self, count_links: bool = True) -> DataFrame:
        """Return each row's key, ``n_shingles``, ``n_links`` and ``component_id``, the lowest id in its component.

        In a large group of near-duplicates, sets close to a representative set skip pairwise comparison. If
        ``count_links`` is false, ``n_links`` is omitted and the allowed distance from that set doubles.
        """
        labeled = self._classified(count_links)
        link_cols = [zeroifnull("n_links").alias("n_links")] if count_links else []
        return labeled.select(
            *ROW_KEY,
            "n_shingles",
            coalesce("leader.doc_id", "doc_id").alias("component_id"),
            *link_cols,
        )

    def representatives(self) -> DataFrame:
        """Deduplicate to one unchanged row per component, keeping the lowest id (nulls last)."""
        linked = self._classified(count_links=False).filter(col("leader").isNotNull())
        is_leader = col("doc_id").eqNullSafe(col("leader.doc_id")) & (
            col("text_hash") == col("leader.text_hash")
        )
        dedup_keys = linked.groupBy(*ROW_KEY, is_leader.alias("leads")).count()
        # Only non-leader rows and duplicated leaders need to be shuffled.
        dedup_keys = store(dedup_keys.filter("NOT leads OR count > 1"))
        keyed_docs = self.docs.select(*row_key(), struct("*").alias("row"))
        bloom_filter = BloomFilter(dedup_keys, ROW_KEY)
        join_key = struct(*ROW_KEY).alias("key")
        joined = (
            bloom_filter.likely(keyed_docs)
            .select(join_key, "row")
            .join(dedup_keys.select(join_key, "leads").hint("merge"), "key", "left")
        )
        # The sort-merge join has already sorted by the key, so deduplicating leaders needs no extra shuffle.
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        deduplicated = joined.withColumn("turn", row_number).filter(
            "leads IS NULL OR (leads AND turn = 1)"
        )
        return (
            bloom_filter.unlisted(keyed_docs)
            .select("row.*")
            .union(deduplicated.select("row.*"))
        )

    def _size_classes(self) -> list[SizeClass]:
        """Collect cost statistics by set size. Subset estimates assume that frequent shingles occur independently."""
        by_size = self._rows.filter("n_shingles > 0").groupBy(
            least("n_shingles", lit(MAX_BOUNDARY))
        )
        size_stats = by_size.agg(
            count("*"), F.sum("met"), F.sum(F.pow("met", 2) / 2)
        ).collect()
        total_sets = sum(row[1] for row in size_stats)
        return [
            SizeClass(size, set_count, postings, posting_pairs / total_sets)
            for size, set_count, postings, posting_pairs in sorted(size_stats)
        ]

    @cached_property
    def _sets(self) -> DataFrame:
        """One row per distinct set, with the ``node`` and key of its first row, its ``copies`` count and ``leader``."""
        first_row_cols = [
            min_by(name, "node").alias(name) for name in (*ROW_KEY, "n_shingles", "met")
        ]
        leader = F.min(struct(col("doc_id").isNull().alias("unnamed"), *ROW_KEY)).alias(
            "leader"
        )
        by_set = self._rows.filter("n_shingles > 0").groupBy("digest")
        return store(
            by_set.agg(
                F.min("node").alias("node"),
                *first_row_cols,
                count("*").alias("copies"),
                leader,
            )
        )

    def _links(self, count_links: bool) -> DataFrame:
        groups = find_candidate_groups(self._rows, self.boundary, self.threshold_pct)
        candidate_sets = materialize(
            join_by_unique_key(self._sets.drop("digest", "leader"), groups, "node")
        )
        members = candidate_sets.select("*", posexplode("hubs").alias("at", "hub"))
        members = members.withColumn("earlier_hubs", F.slice("hubs", 1, "at")).drop(
            "hubs", "at"
        )
        sketches = BloomFilter(candidate_sets, ["node"]).likely(
            self._rows.select("node", "sketch")
        )
        return find_links(
            members, self._texts, self._order, self.threshold_pct, count_links, sketches
        )

    def _classified(self, count_links: bool) -> DataFrame:
        """Return all rows, with the component ``leader`` and ``n_links`` set for those with a link or a duplicate."""
        links = self._links(count_links)
        sets = join_by_unique_key(
            self._sets,
            links.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        sets = sets.withColumn(
            "n_links", zeroifnull("links") + col("copies") - 1
        ).filter("n_links > 0")
        sets = join_by_unique_key(
            sets, connected_components(links.select("node", "root")), "node", "left"
        )
        sets = materialize(
            sets.select(
                "digest", "leader", "n_links", coalesce("root", "node").alias("root")
            )
        )
        leaders = sets.groupBy("root").agg(F.min("leader").alias("leader"))
        labeled_sets = lookup_join(sets.drop("leader"), leaders, ["root"]).drop("root")
        return lookup_join(
            self._rows.select(*ROW_KEY, "n_shingles", "digest"),
            labeled_sets,
            ["digest"],
        )


def _compute_set_profiles(
    texts: pa.Array, order: Broadcast, threshold_pct: int
) -> Columns:
    """Return each set's digest, size, prefix, estimated total length of the prefix's inverted lists, and sketch."""
    shingles, sizes = build_shingle_sets(texts, order.value)
    offsets = lengths_to_offsets(sizes)
    prefix_lengths = prefix_length(sizes, threshold_pct)
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    prefixes = shingles[concat_ranges(offsets[:-1], prefix_lengths)]
    posting_counts = np.bincount(
        lengths_to_segment_ids(prefix_lengths),
        estimate_document_frequencies(prefixes),
        len(sizes),
    )
    return (
        digests,
        sizes,
        to_list_array(prefixes, prefix_lengths),
        posting_counts,
        sketch_sets(shingles, sizes, threshold_pct),
    )
