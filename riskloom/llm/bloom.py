"""Bloom filters and exact filter cascades, built by aggregation and probed with column expressions.

A cascade (Larisch et al., "CRLite", IEEE S&P 2017) starts with a filter of the member keys. The second level stores
the first level's false positives from a known universe, the third stores the members that are false positives of
the second, and so on until a level has no false positives. Membership tests are then exact within that universe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from riskloom.functions.binning import constant_array
from riskloom.runtime import materialize

MAX_FILTER_BITS = 2**28
# Lower than the space-optimal false positive rate of 1/2, so there are fewer levels to build and probe.
_LATER_LEVEL_ERROR_RATE = 1 / 16


def build_bitset(df: DataFrame, positions: list[Column], size: int) -> list[int]:
    """Build a bitset of ``size`` signed 64-bit words, setting the bits at each row's ``positions``."""
    bits_df = df.select(explode(array(*positions)).alias("bit"))
    words = dict(
        bits_df.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .collect()
    )
    return [words.get(index, 0) for index in range(size)]


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set with no false negatives. Each ``seed`` produces different false positives."""

    words: list[int]
    probes: int
    seed: int

    @classmethod
    def build(
        cls, keys_df: DataFrame, count: int, error_rate: float, seed: int
    ) -> BloomFilter:
        """Build a filter from the ``key`` column, sized for ``count`` values."""
        size = math.ceil(-count * math.log(error_rate) / math.log(2) ** 2 / 64)
        if 64 * size > MAX_FILTER_BITS:
            raise ValueError(
                f"A filter of {count} keys would be too large to send to every task; split the list"
            )
        probes = max(1, round(-math.log2(error_rate)))
        return cls(
            build_bitset(keys_df, _bit_positions(col("key"), size, probes, seed), size),
            probes,
            seed,
        )

    def may_contain(self, key: Column) -> Column:
        words = constant_array(self.words, "bigint")
        positions = _bit_positions(key, len(self.words), self.probes, self.seed)
        return reduce(
            and_,
            [getbit(words[shiftright(bit, 6)], bit % 64) == 1 for bit in positions],
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    """A set membership test that is exact for keys in the universe it was built over."""

    levels: list[BloomFilter]

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> BloomFilterCascade:
        """Build a cascade. Both DataFrames need a non-null ``key`` column, which may contain duplicates.

        The first level is sized to produce about as many false positives as there are member keys. The cascade thus
        grows logarithmically with the universe, and those false positives are the only universe rows shuffled.
        """
        included_df = materialize(members_df.select("key").distinct())
        count = included_df.count()
        if not count:
            return cls([])
        universe_size = universe_df.select(approx_count_distinct("key")).first()[0]
        levels = [
            BloomFilter.build(
                included_df, count, count / max(universe_size, 2 * count), seed=0
            )
        ]
        false_pos_df = materialize(
            universe_df.select("key")
            .filter(levels[0].may_contain(col("key")))
            .subtract(included_df)
        )
        while count := false_pos_df.count():
            levels.append(
                BloomFilter.build(
                    false_pos_df, count, _LATER_LEVEL_ERROR_RATE, seed=len(levels)
                )
            )
            included_df, false_pos_df = false_pos_df, materialize(
                included_df.filter(levels[-1].may_contain(col("key")))
            )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Check membership. A key is a member if it passes an odd number of levels before any level rejects it."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_contain(key) & ~is_member
        return is_member


def _bit_positions(key: Column, size: int, probes: int, seed: int) -> list[Column]:
    return [
        pmod(xxhash64(lit(seed), lit(probe), key), lit(64 * size)).cast("int")
        for probe in range(probes)
    ]
