"""Join strategies for large tables and skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from riskloom.functions import quoted
from riskloom.runtime import materialize, get_shuffle_partitions, store

BROADCAST_LIMIT_SETTING = "spark.riskloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the join result.
_HOT_KEY_SAMPLE_FRACTION = 0.01
# A stream can't be sampled for hot keys in advance, so every key is salted across this many partitions.
_STREAM_SALT_COUNT = 16
# Each key sets a few bits in one 64-bit Bloom filter word. Below the word cap, the false positive rate is under 1%.
_SIEVE_WORDS = 2**20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its size, including variable-width columns, is within the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    fixed_bytes = 8 * (len(df.columns) + 2)
    string_exprs = [
        f"string({quoted(field.name)})"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    row_bytes = " + ".join(
        [
            f"{fixed_bytes}L",
            *[f"coalesce(octet_length({expr}), 0)" for expr in string_exprs],
        ]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= limit


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    can_match: Column | None = None,
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's key columns.

    Left rows that fail ``can_match`` skip the lookup and are treated as unmatched.
    """
    # Unlike scalar equality, struct equality treats null fields as equal.
    key = struct(*on)
    left_key = key if can_match is None else when(can_match, key)
    return left.join(
        right.withColumn("_key", key).drop(*on), left_key == col("_key"), how
    ).drop("_key")


def join_by_unique_key(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two large tables. The key is unique on both sides, so there is no skew.

    Without the hint, Spark estimates each side by its compressed size and may broadcast many millions of rows.
    """
    return left.join(right.hint("merge"), key, how)


class Lookup:
    """A table with at most one row per key, materialized and sized once for reuse across joins.

    Within the broadcast limit it is broadcast, so the other side is not shuffled. Above the limit
    both sides are shuffled and hot keys are salted. Keys are compared with null-safe equality.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], *, stored: bool = False):
        self.table = table if stored else materialize(table)
        self.on = list(on)
        self.is_small = fits_broadcast(self.table)

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows``, as the left side, to the lookup table."""
        if self.is_small:
            return null_safe_join(rows, broadcast(self.table), self.on, how)
        return _salted_join(rows, self.table, self.on, how)

    def join_some(self, rows: DataFrame, can_match: Column) -> DataFrame:
        """Left join, looking up only the rows that satisfy ``can_match`` and shuffling them at most once."""
        if self.is_small:
            return null_safe_join(
                rows, broadcast(self.table), self.on, can_match=can_match
            )
        skipped_df = rows.filter(~can_match.eqNullSafe(True))
        return store(self.join(rows.filter(can_match))).unionByName(
            skipped_df, allowMissingColumns=True
        )

    def split(self, rows: DataFrame, *conditions: Column) -> tuple[DataFrame, ...]:
        """Split ``rows`` into matched rows, which are stored, and unmatched rows, shuffling at most once.

        Each condition adds a stored DataFrame of the unmatched rows that satisfy it, without rescanning ``rows``.
        """
        keys_df = self.table.select(*self.on, lit(True).alias("_listed"))
        if self.is_small:
            flagged_df = null_safe_join(rows, broadcast(keys_df), self.on)
            unmatched_df = self.join(rows, "left_anti")
        else:
            flagged_df = store(_salted_join(rows, keys_df, self.on, "left"))
            unmatched_df = flagged_df.filter("_listed IS NULL")
        selected_df = store(flagged_df.filter(reduce(or_, conditions, col("_listed"))))
        # The conditions may select many rows, so store the matches separately to keep them cheap to read.
        matched_df = store(selected_df.filter("_listed")) if conditions else selected_df
        splits = [
            matched_df,
            unmatched_df,
            *[selected_df.filter(isnull("_listed") & cond) for cond in conditions],
        ]
        return tuple(split_df.drop("_listed") for split_df in splits)

    def rework(
        self, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a shuffling ``transform``, which must be a no-op for rows whose key is not in the lookup table.

        If the table can be broadcast, those rows bypass the transform.
        """
        if not self.is_small:
            return transform(rows)
        return self.join(rows, "left_anti").unionByName(
            transform(self.join(rows, "left_semi"))
        )


class BloomFilter:
    """A broadcast Bloom filter of a table's keys, used to prune non-matching rows before a shuffle join.

    Its size is capped, so the false positive rate rises with many millions of keys. The table is scanned twice.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.on = list(on)
        self._size = min(table.count() // _KEYS_PER_WORD + 1, _SIEVE_WORDS)
        self._words = materialize(
            self._placed(table).groupBy("_word").agg(bit_or("_mask").alias("_bits"))
        )

    def likely(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the table, plus any false positives."""
        return self._sifted(rows, passed=True)

    def unlisted(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``likely``: rows whose key is definitely not in the table."""
        return self._sifted(rows, passed=False)

    def _sifted(self, rows: DataFrame, passed: bool) -> DataFrame:
        joined_df = self._placed(rows).join(broadcast(self._words), "_word", "left")
        return joined_df.filter(F.expr("(_bits & _mask) <=> _mask") == passed).drop(
            "_word", "_mask", "_bits"
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add each key's ``_word`` index, from the high 32 bits of its hash, and ``_mask``, from the low 32 bits."""
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(_digest, {6 * bit}) & 63))"
            for bit in range(_BITS_PER_KEY)
        )
        position_cols = {
            "_word": shiftrightunsigned("_digest", 32) % self._size,
            "_mask": F.expr(mask),
        }
        return (
            df.withColumn("_digest", _digest(df, self.on))
            .withColumns(position_cols)
            .drop("_digest")
        )


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a table that has at most one row per key; see ``Lookup``."""
    return Lookup(table, on).join(rows, how)


def join_group_stats(
    rows: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each group's statistics to its rows. If ``by`` is empty, ``stats_df`` must have at most one row."""
    if by:
        return lookup_join(rows, stats_df, by)
    global_stats = stats_df.select(struct(*stats_df.columns)).scalar()
    return rows.withColumn("_figures", global_stats).select(*rows.columns, "_figures.*")


def join_summaries(
    summaries: Mapping[str, DataFrame], on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join summaries on their group keys, suffixing duplicate column names with each summary's name."""
    names = [
        name
        for summary in summaries.values()
        for name in summary.columns
        if name not in on
    ]
    duplicate_names = {name for name in names if names.count(name) > 1}
    renamed_dfs = [
        summary.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in duplicate_names}
        )
        for suffix, summary in summaries.items()
    ]
    return reduce(lambda left, right: left.join(right, list(on), how), renamed_dfs)


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join by salting each hot key of ``rows`` across consecutive partitions and replicating its ``table`` row.

    The salt is a hash of the row and its source partition ID, so a retried task sends it to the same partition.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    left = _with_join_key(rows, on)
    right = _with_join_key(table, on).drop(*on)
    if rows.isStreaming:
        num_salts = lit(min(_STREAM_SALT_COUNT, num_partitions))
    else:
        hot_keys_df = broadcast(_find_hot_keys(left, num_partitions))
        left = left.join(hot_keys_df, "_digest", "left")
        right = right.join(hot_keys_df, "_digest", "left")
        num_salts = coalesce("_salts", lit(1))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        partition_id = F.expr(
            f"int((pmod(_digest, {num_partitions}) + _salt) % {num_partitions})"
        )
        salted_df = df.withColumn("_salt", salt).withColumn("_task", partition_id)
        return salted_df.drop("_salt", "_salts").repartitionById(
            num_partitions, "_task"
        )

    left = repartition_with_salt(
        left, pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    )
    right = repartition_with_salt(right, explode(sequence(lit(0), num_salts - 1)))
    join_keys = ["_digest", "_task", "_key"]
    return left.join(right.hint("merge"), join_keys, how).drop(*join_keys)


def _with_join_key(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add the join key struct (``_key``) and its hash (``_digest``)."""
    return df.withColumns({"_key": struct(*on), "_digest": _digest(df, on)})


def _digest(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, casting integers to bigint so the hash does not depend on their width."""
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    return xxhash64(
        *[col(name).cast("bigint") if name in integer_cols else name for name in on]
    )


def _find_hot_keys(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Return the hash (``_digest``) and salt count (``_salts``) of each hot key, estimated from a sample.

    A key is hot if it exceeds a quarter of an average partition, so there are at most ``4 * num_partitions``.
    """
    key_counts = materialize(
        rows.select("_digest")
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("_digest")
        .count()
    )
    num_salts = ceil(
        col("count") * (4 * num_partitions) / key_counts.select(F.sum("count")).scalar()
    )
    return key_counts.filter(num_salts > 1).select(
        "_digest", least(num_salts, lit(num_partitions)).cast("int").alias("_salts")
    )
