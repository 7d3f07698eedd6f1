"""Compute exact Jaccard link counts and connectivity within candidate groups, without materialising the pairs.

Each group is split into blocks of bounded size, and each *tile* (a pair of blocks) is compared in one task. In an
oversized group, most members are first marked *settled*, meaning they need not be compared with each other. A set
can be in many groups and tiles, so tiles are pre-filtered with ``sketches`` and a text is shuffled only to the tiles
where it may have a match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, run_offsets
from riskloom.llm.batches import (
    Columns,
    map_batches,
    split_batches,
    align_batches_to_groups,
)
from riskloom.llm.shingles import build_shingle_sets
from riskloom.llm.sketches import max_symmetric_difference, difference_lower_bounds
from riskloom.operators.joins import BloomFilter, lookup_join
from riskloom.runtime import materialize, store

# Target block size: about BLOCK_SETS sets, or fewer if their total shingle count reaches BLOCK_SHINGLES.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 2**19
_TILE_KEYS = ("hub", "left_block", "right_block")
_MEMBER_COLUMNS = ("block", "node", "copies", "earlier_hubs")
_MATRIX_CELLS, _BATCH_BYTES = 2**22, 2**20
# Core expansion stops when more than this fraction of the non-core members remains after an iteration.
_STALL_RATIO = 0.9

CompareFn = Callable[[DataFrame], DataFrame]


def find_links(
    members: DataFrame,
    texts: DataFrame,
    order: Broadcast,
    threshold_pct: int,
    count_links: bool,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return edges from each linked ``node`` to a ``root``. A node's ``links`` sum to its neighbours' ``copies``.

    ``members`` has one row per ``hub`` and ``node``. A pair that shares one of its ``earlier_hubs`` is handled by
    that hub's group, so each link is counted once. If ``count_links`` is false, only the connectivity is accurate.

    Members are joined to ``texts`` on all of its columns except ``text``. ``sketches`` holds the ``sketch`` of each
    ``node``; it reduces the amount of text shuffled and never changes the result.
    """
    join_keys = [name for name in texts.columns if name != "text"]

    def compare(subset: DataFrame, threshold: int) -> DataFrame:
        layout = lay_out_tiles(subset)
        tiles = (
            _assign_tiles(layout, join_keys)
            if sketches is None
            else _build_candidate_tiles(layout, join_keys, sketches, threshold)
        )
        return materialize(
            _link_tiles(_join_texts(store(tiles), texts, join_keys), order, threshold)
        )

    # By the triangle inequality, sets within half the maximum Jaccard distance of a pivot are all pairwise linked.
    core_threshold = (
        math.ceil((100 + threshold_pct) / 2) if count_links else threshold_pct
    )
    settled = _settle(
        members, partial(compare, threshold=core_threshold), widen=not count_links
    )
    flagged = lookup_join(
        members,
        settled.select("hub", "node", lit(True).alias("settled")),
        ["hub", "node"],
    )
    return (
        compare(flagged.fillna({"settled": False}), threshold_pct)
        .unionByName(settled.filter("links > 0"))
        .drop("hub")
    )


def lay_out_tiles(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` in its ``hub``'s group, to be compared with blocks 0 to ``meets - 1``.

    ``settled`` members get separate blocks, numbered after the open ones. Groups with nothing to compare are dropped.
    """
    settled = col("settled")
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    group_sizes = members.groupBy("hub").agg(
        F.count("*").alias("n"),
        _block_count(~settled).alias("open_blocks"),
        _block_count(settled).alias("settled_blocks"),
    )
    node_hash = xxhash64("node")
    block = when(settled, open_blocks + pmod(node_hash, settled_blocks)).otherwise(
        pmod(node_hash, open_blocks)
    )
    tile_count = open_blocks + when(settled, 0).otherwise(settled_blocks)
    with_sizes = lookup_join(
        members,
        group_sizes.filter("n > 1 AND open_blocks > 0").drop("n"),
        ["hub"],
        "inner",
    )
    return with_sizes.select(
        *members.columns, block.alias("block"), tile_count.alias("meets")
    )


def _member_load() -> Column:
    """Return the fraction of a block's capacity that a member uses."""
    return greatest(
        lit(1 / BLOCK_SETS), least(col("n_shingles") / BLOCK_SHINGLES, lit(1.0))
    )


def _block_count(condition: Column) -> Column:
    """Return the number of blocks needed for the group members that satisfy ``condition``."""
    return ceil(F.sum(_member_load() * condition.cast("int")))


def _settle(members: DataFrame, compare: CompareFn, widen: bool) -> DataFrame:
    """Return each group's settled members, with the ``root`` and ``links`` among those members.

    Groups are split by first hub, and only the largest subgroup is considered. If its first hub is an earlier hub,
    that hub handles the whole subgroup. Otherwise, if the subgroup exceeds one block, its *core* is settled: the
    members similar to the pivot (its most representative member) and, with ``widen``, those found to be
    transitively connected to it.
    """
    members = members.withColumn("first_hub", coalesce(get("earlier_hubs", 0), "hub"))
    pivot = max_by("node", struct("met", "node")).alias("pivot")
    subgroups = members.groupBy("hub", "first_hub").agg(
        F.sum(_member_load()).alias("load"), pivot
    )
    largest = subgroups.groupBy("hub").agg(
        F.max(struct("load", "first_hub", "pivot")).alias("part")
    )
    selected = largest.select("hub", "part.*").filter("first_hub < hub OR load > 1")
    subgroup_members = materialize(
        lookup_join(members, selected, ["hub", "first_hub"], "inner")
    )

    settled = subgroup_members.filter("first_hub < hub").selectExpr(
        "hub", "node", "node AS root", "0L AS links"
    )
    oversized = subgroup_members.filter("first_hub = hub")
    if oversized.count():
        pivot_links = compare(
            oversized.withColumn("settled", col("node") != col("pivot"))
        )
        flagged = _add_to_core(oversized.withColumn("in_core", lit(False)), pivot_links)
        core = (_expand_cores(flagged, compare) if widen else flagged).filter("in_core")
        core_stats = core.groupBy("hub").agg(
            F.min("node").alias("root"), F.sum("copies").alias("size")
        )
        core_links = lookup_join(core, core_stats, ["hub"]).selectExpr(
            "hub", "node", "root", "size - copies AS links"
        )
        settled = settled.union(materialize(core_links))
    return settled


def _add_to_core(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Set ``in_core`` for the ``linked`` members, keeping the existing core members."""
    additions = linked.select("hub", "node", lit(True).alias("admitted")).distinct()
    flagged = members.join(additions.hint("merge"), ["hub", "node"], "left")
    return store(
        flagged.withColumn("in_core", coalesce("admitted", "in_core")).drop("admitted")
    )


def _expand_cores(members: DataFrame, compare: CompareFn) -> DataFrame:
    """Iteratively sample one block from each core and add the non-core members linked to any set in it.

    Iteration stops unless the non-core count shrinks geometrically, so the total work is linear. The remaining
    members are later compared with the whole group, which is also linear once they fit in one block.
    """
    in_core = col("in_core")
    prev_remaining = math.inf
    for iteration in count():
        sizes = members.groupBy("hub").agg(
            _block_count(in_core).alias("inside"),
            _block_count(~in_core).alias("outside"),
        )
        active_members = lookup_join(
            members, sizes.filter("inside > 0 AND outside > 1"), ["hub"], "inner"
        )
        remaining = active_members.filter(~in_core).count()
        if not 0 < remaining <= _STALL_RATIO * prev_remaining:
            return members
        is_sampled = pmod(xxhash64(lit(iteration), "node"), col("inside")) == 0
        linked = compare(
            active_members.filter(is_sampled | ~in_core).withColumn("settled", ~in_core)
        )
        members = _add_to_core(members, linked)
        prev_remaining = remaining


def _assign_tiles(members: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Explode each member into one row per tile it belongs to."""
    exploded = members.withColumn("other", explode(sequence(lit(0), col("meets") - 1)))
    block_cols = [
        least("block", "other").alias("left_block"),
        greatest("block", "other").alias("right_block"),
    ]
    return exploded.select(
        "hub", *block_cols, *dict.fromkeys([*_MEMBER_COLUMNS, *extra_cols])
    )


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block", "node"
    )


def _build_candidate_tiles(
    members: DataFrame, key: Sequence[str], sketches: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return one row per member and tile in which the sketches do not rule out a match."""
    tiles = _assign_tiles(
        members.join(sketches.hint("merge"), "node"), [*key, "n_shingles", "sketch"]
    )
    prefilter = partial(_filter_tiles_by_sketch, threshold_pct=threshold_pct)
    return map_batches(
        _partition_by_tile(tiles),
        prefilter,
        tiles.drop("n_shingles", "sketch").schema.toDDL(),
    )


def _join_texts(tiles: DataFrame, texts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join ``text`` onto each tile row, using a Bloom filter to prune unneeded texts before the shuffle."""
    join_key = struct(*key).alias("key")
    pruned_texts = (
        BloomFilter(tiles, key)
        .likely(texts)
        .select(join_key, "text")
        .dropDuplicates(["key"])
    )
    return (
        tiles.select(join_key, *_TILE_KEYS, *_MEMBER_COLUMNS)
        .join(pruned_texts.hint("merge"), "key")
        .drop("key")
    )


def _link_tiles(tiles: DataFrame, order: Broadcast, threshold_pct: int) -> DataFrame:
    """Return each linked node's link count and smallest reachable node, per tile."""
    compare = partial(_compare_tiles, order=order, threshold_pct=threshold_pct)
    return map_batches(
        _partition_by_tile(tiles),
        compare,
        "hub bigint, node bigint, root bigint, links bigint",
    )


def count_overlaps(
    items: np.ndarray, sizes: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set. Counts for self-pairs are not valid.

    ``items`` holds the concatenated sets. Each item's posting list becomes a row of an incidence matrix, so one
    matrix product processes many lists at once. Lists with a single set contribute nothing and are skipped.
    """
    sort_order = np.argsort(items, kind="stable")
    items = items[sort_order]
    set_ids = lengths_to_segment_ids(sizes)[sort_order]
    same_as_prev = np.zeros(len(items) + 1, bool)
    same_as_prev[1:-1] = items[1:] == items[:-1]
    is_shared = same_as_prev[:-1] | same_as_prev[1:]
    list_ids = np.cumsum(~same_as_prev[:-1][is_shared]) - 1
    set_ids = set_ids[is_shared]
    counts = np.zeros((len(sizes[left]), len(sizes[right])), np.int64)
    step = max(1, _MATRIX_CELLS // len(sizes))
    for first_id in range(0, list_ids.max(initial=-1) + 1, step):
        start, stop = np.searchsorted(list_ids, [first_id, first_id + step])
        incidence = np.zeros(
            (list_ids[stop - 1] - first_id + 1, len(sizes)), np.float32
        )
        incidence[list_ids[start:stop] - first_id, set_ids[start:stop]] = 1
        counts += (incidence[:, left].T @ incidence[:, right]).astype(np.int64)
    return counts


def _iter_owned_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, slice, slice, np.ndarray]]:
    """Yield each tile's row slice, left and right slices, and mask of owned pairs (those sharing no earlier hub).

    Tiles with no owned pairs are skipped.
    """
    earlier_hubs = batch["earlier_hubs"].flatten().to_numpy()
    hub_counts = pc.list_value_length(batch["earlier_hubs"]).to_numpy()
    offsets = lengths_to_offsets(hub_counts)
    hub, left_block, right_block, block = (
        batch[name].to_numpy() for name in (*_TILE_KEYS, "block")
    )
    for start, stop in pairwise(run_offsets(hub, left_block, right_block)):
        tile = slice(start, stop)
        left = slice(np.searchsorted(block[tile], left_block[start], side="right"))
        right = slice(np.searchsorted(block[tile], right_block[start]), None)
        owned = (
            count_overlaps(
                earlier_hubs[offsets[start] : offsets[stop]],
                hub_counts[tile],
                left,
                right,
            )
            == 0
        )
        if left_block[start] == right_block[start]:
            owned = np.triu(owned, 1)
        if owned.any():
            yield tile, left, right, owned


def _filter_tiles_by_sketch(
    batches: Iterator[pa.RecordBatch], threshold_pct: int
) -> Iterator[Columns]:
    for batch in align_batches_to_groups(batches, _TILE_KEYS):
        words = batch["sketch"].flatten().to_numpy()
        widths = pc.list_value_length(batch["sketch"]).to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        offsets = lengths_to_offsets(widths)
        has_candidate = np.zeros(len(sizes), bool)
        for tile, left, right, owned in _iter_owned_pairs(batch):
            left_sizes = sizes[tile][left, None]
            right_sizes = sizes[tile][right]
            max_diff = max_symmetric_difference(left_sizes + right_sizes, threshold_pct)
            first, second = pairs = np.nonzero(
                owned & (abs(left_sizes - right_sizes) <= max_diff)
            )
            second = second + right.start
            min_diff = difference_lower_bounds(
                words[offsets[tile.start] : offsets[tile.stop]],
                widths[tile],
                first,
                second,
            )
            is_candidate = min_diff <= max_diff[pairs]
            has_candidate[tile][first[is_candidate]] = has_candidate[tile][
                second[is_candidate]
            ] = True
        yield batch.drop_columns(["n_shingles", "sketch"]).filter(has_candidate).columns


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], order: Broadcast, threshold_pct: int
) -> Iterator[Columns]:
    for batch in align_batches_to_groups(
        split_batches(batches, _BATCH_BYTES), _TILE_KEYS
    ):
        shingles, sizes = build_shingle_sets(batch["text"], order.value)
        offsets = lengths_to_offsets(sizes)
        hub, nodes, copies = (
            batch[name].to_numpy() for name in ("hub", "node", "copies")
        )
        roots, links = nodes.copy(), np.zeros(len(nodes), np.int64)
        for tile, left, right, owned in _iter_owned_pairs(batch):
            intersection = count_overlaps(
                shingles[offsets[tile.start] : offsets[tile.stop]],
                sizes[tile],
                left,
                right,
            )
            union = sizes[tile][left, None] + sizes[tile][right] - intersection
            adjacency = owned & (100 * intersection >= threshold_pct * union)
            links[tile][left] += adjacency @ copies[tile][right]
            links[tile][right] += copies[tile][left] @ adjacency
            _propagate_min_labels(roots[tile], adjacency, left, right)
        yield [column[links > 0] for column in (hub, nodes, roots, links)]


def _propagate_min_labels(
    labels: np.ndarray, adjacency: np.ndarray, left: slice, right: slice
) -> None:
    """Replace each label, in place, with the minimum label in its connected component."""
    sentinel = np.iinfo(labels.dtype).max
    while True:
        prev_labels = labels.copy()
        np.minimum(
            labels[right],
            np.where(adjacency, labels[left, None], sentinel).min(axis=0),
            out=labels[right],
        )
        np.minimum(
            labels[left],
            np.where(adjacency, labels[right], sentinel).min(axis=1),
            out=labels[left],
        )
        if np.array_equal(prev_labels, labels):
            return
