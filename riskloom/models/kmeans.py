"""K-means on unscaled numeric features and dummy variables, fitted for several values of k at once.

Centroids are stored as a table of ``k``, ``cluster``, ``feature`` and ``mean``, which supports categorical columns of
any cardinality. Each iteration of Lloyd's algorithm is one lookup and one aggregation across all k, repeated until
every clustering converges. Initial centroids come from the best of several runs on a bounded sample
(see ``kmeans_starts``).
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    expr,
    first,
    from_json,
    inline_outer,
    lit,
    map_from_arrays,
    map_from_entries,
    rint,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)

from riskloom.functions.ratios import total
from riskloom.models.indicators import indicator_names, with_parameters
from riskloom.models.kmeans_starts import Sample
from riskloom.operators.frames import literal_rows
from riskloom.operators.joins import Lookup
from riskloom.runtime import materialize, store

# Maximum number of distinct points sampled for initialization. Later iterations use all points.
START_SAMPLE = 10_000
_CONVERGENCE_TOLERANCE = 1e-12
_CENTROIDS_SCHEMA = (
    "array<struct<k: int, cluster: int, norm: double, numbers: array<double>>>"
)


@dataclass(frozen=True)
class Features:
    """Non-null numeric columns (``numbers``) and dummy-encoded columns with their omitted levels (``baselines``)."""

    numbers: Sequence[str]
    baselines: Mapping[str, object]

    @property
    def indicators(self) -> list[Column]:
        return indicator_names(self.baselines)


class Centroids:
    """Centroids for several values of k, backed by a stored ``table`` of feature means and cluster sizes ``n``."""

    def __init__(self, table: DataFrame, features: Features):
        self.table, self._features = table, features
        numbers = array(
            *[total("mean", col("feature") == name) for name in features.numbers]
        ).alias("numbers")
        cluster_stats = table.groupBy("k", "cluster", "n").agg(
            F.sum(F.pow("mean", 2)).alias("norm"), numbers
        )
        self._clusters = sorted(cluster_stats.collect())

    def explained(self) -> dict[int, float]:
        """Return the uncentred sum of squares explained by the centroids for each k."""
        by_k = groupby(self._clusters, key=lambda row: row.k)
        return {k: math.fsum(row.n * row.norm for row in rows) for k, rows in by_k}

    def nearest(self, df: DataFrame) -> DataFrame:
        """Add ``clusters``, a map from each k to the row's nearest cluster. Ties go to the lowest cluster id."""
        if not self._clusters:
            return df.withColumn("clusters", create_map().cast("map<int, int>"))
        centroids = from_json(
            lit(json.dumps([row.asDict() for row in self._clusters])), _CENTROIDS_SCHEMA
        )
        means = map_from_entries(collect_list(struct(struct("k", "cluster"), "mean")))
        ordered_means = transform(
            centroids, lambda c: zeroifnull(col("means")[struct(c.k, c.cluster)])
        )
        table = (
            self.table.groupBy("feature")
            .agg(means.alias("means"))
            .withColumn("means", ordered_means)
        )
        with_means = with_parameters(
            df, self._features.indicators, Lookup(table, ["feature"]), "means"
        )

        def compute_distance(centroid: Column, index: Column) -> Column:
            """Compute squared distance minus the row's squared norm, rounded so summation order doesn't affect ties."""
            dot_product = aggregate(
                "parameters",
                lit(0.0),
                lambda acc, level_means: acc + level_means[index],
            )
            dot_product += sum(
                col(name) * centroid.numbers[i]
                for i, name in enumerate(self._features.numbers)
            )
            rounded = rint((centroid.norm - 2 * dot_product) * 1e10)
            return struct(rounded, centroid.cluster).cast(
                "struct<distance: double, cluster: int>"
            )

        ks = [row.k for row in self._clusters]
        nearest_by_k = {
            k: array_min(F.slice("_distances", ks.index(k) + 1, ks.count(k))).cluster
            for k in ks
        }
        clusters = map_from_arrays(
            lit(list(nearest_by_k)), array(*nearest_by_k.values())
        )
        with_distances = with_means.withColumn(
            "_distances", transform(centroids, compute_distance)
        )
        return with_distances.select(*df.columns, clusters.alias("clusters"))


class Clustering:
    """K-means fitted to a frequency table for each k in ``ks``. Deterministic for a given input and seed.

    Identical rows always share a cluster, so clustering distinct rows weighted by their counts is exact.
    """

    def __init__(
        self,
        counts: DataFrame,
        features: Features,
        ks: Sequence[int],
        n_init: int = 10,
        seed: int = 0,
    ):
        self._features = features
        self.ks = sorted({1, *ks})
        squared_norm = aggregate(
            self._entries(),
            lit(0.0),
            lambda acc, entry: acc + entry.value * entry.value,
        )
        self.n, self._squares = counts.agg(
            total("n"), total(col("n") * squared_norm)
        ).first()

        self.centres = self._centres_of(self._clustered_sample(counts, n_init, seed))
        prev_explained = {}
        while not _has_converged(prev_explained, self.centres.explained()):
            prev_explained = self.centres.explained()
            self._assigned = materialize(self.centres.nearest(counts))
            self.centres = self._centres_of(self._assigned)
        if not self.n:
            self._assigned = self.centres.nearest(counts)

    def clustered(self, k: int) -> DataFrame:
        """Return the frequency table with each row's zero-based ``cluster`` id."""
        return self._assigned.withColumn("cluster", col("clusters")[k]).drop("clusters")

    def costs(self) -> dict[int, float]:
        """Return the within-cluster sum of squares for each k."""
        explained = self.centres.explained()
        return {k: max(0.0, self._squares - explained.get(k, 0.0)) for k in self.ks}

    def elbow(self) -> DataFrame:
        """Return the elbow curve: the ``wcss`` for each k, with the single-cluster cost as ``total_ss``."""
        rows = [(k, self.n, self.costs()[1], cost) for k, cost in self.costs().items()]
        return literal_rows(
            self._assigned.sparkSession,
            rows,
            "k int, n bigint, total_ss double, wcss double",
        )

    def _entries(self) -> Column:
        """Return a row's numeric features and active indicators as an array of (``feature``, ``value``) structs."""
        pairs = [(lit(name), col(name)) for name in self._features.numbers]
        pairs += [(name, lit(1)) for name in self._features.indicators]
        entries = [
            struct(*pair).cast("struct<feature: string, value: double>")
            for pair in pairs
        ]
        return F.filter(array(*entries), lambda entry: entry.feature.isNotNull())

    def _centres_of(self, assigned: DataFrame) -> Centroids:
        members = assigned.select(
            "n",
            self._entries().alias("entries"),
            explode("clusters").alias("k", "cluster"),
        )
        cluster_sizes = members.groupBy("k", "cluster").agg(F.sum("n").alias("n"))
        values = members.select("k", "cluster", "n", inline_outer("entries"))
        sums = values.groupBy("k", "cluster", "feature").agg(
            total(col("n") * col("value")).alias("sum")
        )
        joined = sums.join(broadcast(cluster_sizes), ["k", "cluster"])
        return Centroids(
            store(joined.selectExpr("k", "cluster", "n", "feature", "sum / n AS mean")),
            self._features,
        )

    def _clustered_sample(self, counts: DataFrame, n_init: int, seed: int) -> DataFrame:
        """Draw a priority sample (Duffield, Lund and Thorup, 2007) and add ``clusters`` fitted on that sample only."""
        numeric_cols = self._features.numbers
        indicators = self._features.indicators
        keyed = counts.withColumn(
            "_point",
            xxhash64(to_json(struct(*numeric_cols, *self._features.baselines))),
        )
        feature_aggs = [
            first(column).alias(f"_{i}")
            for i, column in enumerate([*numeric_cols, *indicators])
        ]
        points = keyed.groupBy("_point").agg(F.sum("n").alias("n"), *feature_aggs)
        priority = col("n") * 2.0**53 / (1 + shiftrightunsigned("_point", 11))
        sampled = (
            points.withColumn("priority", priority)
            .orderBy(desc("priority"))
            .limit(START_SAMPLE + 1)
            .toArrow()
        )
        threshold = (
            sampled["priority"][START_SAMPLE].as_py()
            if sampled.num_rows > START_SAMPLE
            else 0
        )
        point_ids, n, *columns, _ = sampled[:START_SAMPLE].columns

        weights = np.maximum(n.to_numpy(), float(threshold))
        codes = [
            pc.dictionary_encode(names.combine_chunks()).indices
            for names in columns[len(numeric_cols) :]
        ]
        sample = Sample(
            columns[: len(numeric_cols)],
            [column.fill_null(-1) for column in codes],
            weights,
        )
        labels = {str(k): sample.best_clusters(k, n_init, seed) for k in self.ks}
        assignments = pa.table(
            {"_point": point_ids, "_scale": weights / n.to_numpy(), **labels}
        )
        lookup = counts.sparkSession.createDataFrame(assignments)
        clusters = map_from_arrays(lit(self.ks), array(*labels).cast("array<int>"))
        return keyed.join(broadcast(lookup), "_point").withColumns(
            {"n": expr("n * _scale"), "clusters": clusters}
        )


def find_elbow_point(costs: Mapping[int, float]) -> int:
    """Return the interior k furthest below the line joining the cost curve's endpoints. Ties go to the smallest k."""
    k_min, *interior_ks, k_max = sorted(costs)
    return max(
        interior_ks,
        key=lambda k: ((k_max - k) * costs[k_min] + (k - k_min) * costs[k_max])
        / (k_max - k_min)
        - costs[k],
    )


def _has_converged(before: Mapping[int, float], after: Mapping[int, float]) -> bool:
    return before.keys() == after.keys() and all(
        math.isclose(before[k], after[k], rel_tol=_CONVERGENCE_TOLERANCE) for k in after
    )
