"""Consistent sharding with a Maglev hashing lookup table (Eisenbud et al., "Maglev", NSDI 2016).

Each shard has a preference list: a permutation of the slots in a prime-sized table. Shards claim their next free
slot in round-robin order, so slot counts differ by at most one, and adding or removing a shard reassigns few slots
among the other shards. Each row's key is hashed to a slot, which a broadcast join maps to its shard.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from riskloom.functions import quoted

DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast table, which takes about 40 bytes per slot.
MAX_SLOTS = 2**21


def build_slot_table(shards: Sequence[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Map each slot to a shard. Use at least 100 slots per shard, and keep ``slots`` fixed when shards change."""
    shard_ids = sorted(set(shards))
    if not 1 <= len(shard_ids) <= slots <= MAX_SLOTS:
        raise ValueError(
            f"There must be at least one shard, a slot for each, and at most {MAX_SLOTS} slots"
        )
    if slots < 2 or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be prime, and {slots} is not")
    preferences = {shard: _slot_permutation(shard, slots) for shard in shard_ids}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shard_ids), slots):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on the key: rows with the same key, including null, go to the same shard.
    Text content is ignored, and empty input returns an empty result. Existing ``slot`` or ``shard`` columns
    are overwritten.
    """
    slot_table = pa.table(
        {
            "slot": range(slots),
            "shard": pa.array(build_slot_table(shards, slots), pa.int32()),
        }
    )
    key_col = col(quoted(key))
    # Cast to string so that an integer key has the same hash regardless of its integer type.
    slotted_df = df.withColumn(
        "slot", pmod(xxhash64(key_col.cast("string")), lit(slots))
    ).drop("shard")
    sharded_df = slotted_df.join(
        broadcast(df.sparkSession.createDataFrame(slot_table)), "slot"
    )
    return sharded_df.select(*map(quoted, slotted_df.columns), "shard")


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write Parquet partitions to ``path/shard=<n>`` and return a DataFrame that reads them. ``path`` must not exist.

    A shard that is too large for one task is split across multiple tasks, and therefore multiple files.
    """
    sharded_df = assign_shards(df, shards, key, slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Iterate over slots in a shard's preference order. ``slots`` is prime, so any stride visits each slot once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8], "big")
    stride = 1 + int.from_bytes(digest[8:16], "big") % (slots - 1)
    return ((offset + i * stride) % slots for i in range(slots))
