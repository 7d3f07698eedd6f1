"""Duplicate row and key detection, and deduplication. All comparisons are null-safe.

Most rows are unique, so an 8-byte fingerprint is shuffled first and full rows are compared only when their
fingerprints match. Matches are always confirmed on the actual values. Duplicates are pre-aggregated before any
shuffle, so a row that is repeated a billion times is shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from riskloom.functions.ratios import total
from riskloom.operators.counting import count_rows
from riskloom.operators.joins import (
    Lookup,
    BloomFilter,
    join_by_unique_key,
    lookup_join,
    null_safe_join,
)
from riskloom.operators.ordering import add_row_numbers
from riskloom.runtime import computed_once, materialize, store

_FINGERPRINT = "_fingerprint"


class DuplicateRows:
    """Finds rows that are identical in every column except ``key``. All results reuse the same comparison.

    The scan that finds duplicates also stores the rows matching the ``set_apart`` predicate, for separate processing.
    """

    def __init__(self, df: DataFrame, key: str, set_apart: Column | None = None):
        self._df = df
        self._key = key
        self._set_apart = set_apart

    def removed(self) -> DataFrame:
        """Return the deduplicated table, keeping the row with the lowest key in each duplicate group."""
        return self._parts[1].unionByName(self._lowest)

    def rows_set_apart(self) -> DataFrame:
        """Return the deduplicated rows that match ``set_apart``, without rescanning the table."""
        return self._parts[2].unionByName(self._lowest.filter(self._set_apart))

    def surplus(self) -> DataFrame:
        """Return the key, ``copy_no`` (starting at 2) and ``kept_<key>`` of each row dropped by deduplication."""
        return _surplus(self._parts[0], self._sets, self._key)

    def surplus_count(self) -> int:
        """Return the number of rows dropped by deduplication."""
        return self._sets.agg(total(col("_copies") - 1)).first()[0]

    @computed_once
    def _parts(self) -> list[DataFrame]:
        """The rows with a duplicate fingerprint, the remaining rows, and the remaining rows matching ``set_apart``."""
        hashed_df = _with_fingerprint(self._df, _non_key_columns(self._df, self._key))
        predicates = [] if self._set_apart is None else [self._set_apart]
        return [
            part.drop(_FINGERPRINT)
            for part in _duplicate_fingerprints(hashed_df).split(hashed_df, *predicates)
        ]

    @computed_once
    def _sets(self) -> DataFrame:
        return _group_duplicates(self._parts[0], self._key)

    @property
    def _lowest(self) -> DataFrame:
        return self._sets.withColumnRenamed(f"kept_{self._key}", self._key).select(
            *self._df.columns
        )


def find_redundant_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the same result as ``DuplicateRows.surplus`` without storing the unique rows."""
    hashed_df = _with_fingerprint(df, _non_key_columns(df, key))
    candidates = store(
        _duplicate_fingerprints(hashed_df)
        .join(hashed_df, "left_semi")
        .drop(_FINGERPRINT)
    )
    return _surplus(candidates, _group_duplicates(candidates, key), key)


def find_duplicate_combinations(
    df: DataFrame, columns: Sequence[str], variant_col: str
) -> DataFrame:
    """Return the combinations of ``columns`` that occur more than once, with the distinct count of ``variant_col``."""
    hashed_df = _with_fingerprint(df.select(*columns, variant_col), columns)
    candidates = _duplicate_fingerprints(hashed_df).join(hashed_df, "left_semi")
    groups = candidates.groupBy(*columns).agg(
        count("*").alias("n"), count_distinct(variant_col).alias("n_variants")
    )
    return groups.filter("n > 1")


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate (``repeated``) and null (``absent``) keys, with their total and distinct row counts.

    Violations are detected from the key column alone, so the other columns are compared only for the affected rows.
    """
    invalid_keys = count_rows(df, key).filter((col("n") > 1) | isnull(key)).select(key)
    versions = count_rows(
        lookup_join(df, invalid_keys, [key], "left_semi"), *df.columns
    )
    problem = when(isnull(key), "absent").otherwise("repeated")
    return versions.groupBy(key).agg(
        problem.alias("problem"), F.sum("n").alias("n"), count("*").alias("n_versions")
    )


def match_known_records(
    incoming_df: DataFrame, known_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows that match a row of ``known_df`` on every column except ``key``.

    ``key`` must be unique in ``known_df``. The compared columns are replaced by ``n_matches``, ``known_<key>``
    (the lowest matching key) and ``same_<key>`` (whether any match has the same key as the incoming row).
    """
    columns = _non_key_columns(known_df, key)
    known_key_col = f"known_{key}"
    same_key_col = f"same_{key}"
    hashed_dfs = [_with_fingerprint(df, columns) for df in (incoming_df, known_df)]
    bloom_filter = BloomFilter(store(_shared_fingerprints(*hashed_dfs)), [_FINGERPRINT])
    incoming_candidates, known_candidates = (
        store(bloom_filter.likely(df).drop(_FINGERPRINT)) for df in hashed_dfs
    )

    # Each join gets its own shuffle on both sides, which lets Spark split partitions skewed by a hot key.
    groups = store(
        known_candidates.groupBy(*columns).agg(
            count("*").alias("n_matches"), F.min(key).alias(known_key_col)
        )
    )
    matched_df = null_safe_join(
        incoming_candidates, groups.hint("merge"), columns, "inner"
    )
    flagged_df = known_candidates.withColumn(same_key_col, lit(True))
    return (
        null_safe_join(matched_df, flagged_df.hint("merge"), [key, *columns])
        .drop(*columns)
        .fillna({same_key_col: False})
    )


def _group_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate group with its lowest key. Groups get a surrogate ID so only narrow rows are sorted."""
    groups = df.groupBy(*_non_key_columns(df, key)).agg(
        F.min(key).alias(f"kept_{key}"), count("*").alias("_copies")
    )
    return materialize(groups.withColumn("_set", monotonically_increasing_id()))


def _surplus(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    duplicates = (
        Lookup(groups, _non_key_columns(df, key), stored=True)
        .join(df)
        .select("_set", key, f"kept_{key}")
    )
    numbered = add_row_numbers(
        duplicates, [asc_nulls_last(key)], "copy_no", by=["_set"]
    )
    return numbered.filter("copy_no > 1").select(key, "copy_no", f"kept_{key}")


def _non_key_columns(df: DataFrame, key: str) -> list[str]:
    return [name for name in df.columns if name != key]


def _with_fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn(_FINGERPRINT, xxhash64(*columns))


def _shared_fingerprints(left: DataFrame, right: DataFrame) -> DataFrame:
    return join_by_unique_key(
        *[df.select(_FINGERPRINT).distinct() for df in (left, right)], _FINGERPRINT
    )


def _duplicate_fingerprints(df: DataFrame) -> Lookup:
    return Lookup(
        count_rows(df, _FINGERPRINT).filter("n > 1").select(_FINGERPRINT),
        [_FINGERPRINT],
    )
