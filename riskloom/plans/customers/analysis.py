"""Value scoring and k-means segmentation of eligible customers (non-negative, non-outlier balances)."""

from __future__ import annotations

from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, row_number, when

from riskloom.functions.binning import band_number, band_label
from riskloom.functions.ratios import total, weighted_mean
from riskloom.models.kmeans import Centroids, Clustering, Features, find_elbow_point
from riskloom.operators.counting import (
    count_rows,
    group_mode,
    stack_levels,
    materialize_counts,
)
from riskloom.operators.frames import literal_rows
from riskloom.operators.joins import lookup_join
from riskloom.operators.quantiles import (
    DistributionStats,
    compute_box_plot_stats,
    compute_distribution_stats,
    summarize,
)
from riskloom.plans.terms import AGE_GROUPS, BASELINES, age_group_number, products_held
from riskloom.runtime import computed_once, materialize
from riskloom.schemas import DEMOGRAPHIC_COLUMNS

TIERS = ("low", "medium", "high")
# Balance quantiles used as the upper bounds of the low and medium tiers.
TIER_QUANTILES = {"low": 0.33, "medium": 0.66}
SEGMENT_COUNT = 4
ELBOW_RANGE = range(1, 11)

_BASELINES = {"tier": 1, "age_no": 1, **BASELINES}
_PROFILE_COLUMNS = ("total_score", *_BASELINES)
_FEATURES = Features(["total_score"], _BASELINES)


@dataclass(frozen=True)
class BalanceThresholds:
    """Outlier fences and tier upper bounds for balances. All fields are None if there are no customers."""

    lower_fence: float | None
    upper_fence: float | None
    low: float | None
    medium: float | None

    def is_ordinary(self) -> Column:
        return (col("balance") >= 0) & col("balance").between(
            self.lower_fence, self.upper_fence
        )

    def score(self, contacts: DataFrame) -> DataFrame:
        """Filter to eligible contacts and add balance ``tier``, product count, their sum, and age group."""
        tier = band_number("balance", (self.low, self.medium), right_closed=True)
        age_no = age_group_number(right_closed=False)
        return contacts.filter(self.is_ordinary()).withColumns(
            {
                "product_score": products_held(),
                "tier": tier,
                "tier_name": band_label(tier, TIERS),
                "total_score": products_held() + tier,
                "age_no": age_no,
                "age_group": band_label(age_no, AGE_GROUPS),
            }
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        return literal_rows(
            spark, [astuple(self)], ", ".join(f"{name} double" for name in asdict(self))
        )


def assign_segments(
    contacts: DataFrame, thresholds: BalanceThresholds, segment_means: DataFrame
) -> DataFrame:
    """Score eligible contacts and assign each the ``segment`` of the nearest centroid in ``segment_means``."""
    scored = thresholds.score(contacts)
    centroids = Centroids(
        segment_means.withColumnRenamed("segment", "cluster").withColumn("k", lit(0)),
        _FEATURES,
    )
    profiles = centroids.nearest(materialize_counts(scored, *_PROFILE_COLUMNS)).select(
        *_PROFILE_COLUMNS, col("clusters")[0].alias("segment")
    )
    return lookup_join(scored, profiles, _PROFILE_COLUMNS)


class CustomerValueAnalysis:
    """Customer value scores and segments, after excluding negative balances and then balance outliers.

    ``num_segments`` is the number of clusters. If None, it is chosen by the elbow method over k = 1 to 10.
    """

    def __init__(self, contacts: DataFrame, num_segments: int | None = SEGMENT_COUNT):
        if num_segments is not None and num_segments < 1:
            raise ValueError(f"There must be at least one segment, not {num_segments}")
        self._in_credit = contacts.filter(col("balance") >= 0)
        self._segments = num_segments

    @computed_once
    def scale(self) -> BalanceThresholds:
        """Outlier fences of the non-negative balances, and tier cutoffs of the balances within the fences."""
        tier_cutoffs = summarize(
            self._ordinary(self._balances), "balance", quantiles=TIER_QUANTILES
        ).select(*TIER_QUANTILES)
        return BalanceThresholds(
            self._spread.lower_fence, self._spread.upper_fence, *tier_cutoffs.first()
        )

    @computed_once
    def scored(self) -> DataFrame:
        """The eligible customers with their value scores."""
        return self.scale.score(self._in_credit)

    @computed_once
    def segment_count(self) -> int:
        """The number of segments, either as configured or chosen by the elbow method."""
        return self._segments or find_elbow_point(self._clustering.costs())

    @computed_once
    def segmented(self) -> DataFrame:
        """The scored customers with their ``segment``."""
        members = lookup_join(
            self.scored,
            self._segmented_profiles.select(*_PROFILE_COLUMNS, "segment"),
            _PROFILE_COLUMNS,
        )
        return members.select("id", "balance", "tier", "total_score", "segment")

    def balance_box(self) -> DataFrame:
        """Return box plot statistics for the scored customers' balances."""
        return compute_box_plot_stats(self._ordinary(self._balances), "balance")

    def elbow(self) -> DataFrame:
        """Return the within-cluster sum of squares for k = 1 to 10."""
        return self._clustering.elbow().filter(col("k").isin(*ELBOW_RANGE))

    def segment_means(self) -> DataFrame:
        """Return each segment's size and centroid: the ``mean`` of the score and of each dummy variable present."""
        centroids = self._clustering.centres.table.filter(
            col("k") == self.segment_count
        )
        return centroids.join(broadcast(self._segment_numbers()), "cluster").select(
            "segment", "n", "feature", "mean"
        )

    def segment_profiles(self) -> DataFrame:
        """Return each segment's size, mean score, mean and total balance, and the mode of each demographic."""
        profiles = self._segmented_profiles
        segment_stats = profiles.groupBy("segment").agg(
            F.sum("n").alias("n"),
            weighted_mean("total_score").alias("mean_score"),
            (F.sum("total_balance") / F.sum("n")).alias("mean_balance"),
            F.sum("total_balance").alias("total_balance"),
        )
        # Tiers and age groups are single digits, so casting to string preserves their tie-breaking order.
        levels = stack_levels(profiles, list(_BASELINES), keep=["segment", "n"])
        modes = group_mode(levels, "level", ["segment", "column_name"])
        mode_exprs = {
            name: F.max(when(col("column_name") == name, col("mode")))
            for name in _BASELINES
        }
        pivoted_modes = modes.groupBy("segment").agg(
            mode_exprs["tier"].cast("int").alias("top_tier"),
            band_label(mode_exprs["age_no"].cast("int"), AGE_GROUPS).alias(
                "top_age_group"
            ),
            *[mode_exprs[name].alias(f"top_{name}") for name in DEMOGRAPHIC_COLUMNS],
        )
        return segment_stats.join(broadcast(pivoted_modes), "segment")

    def top_segment_composition(self) -> DataFrame:
        """Count customers per demographic level, both overall and in the highest-value segment."""
        profiles = self._segmented_profiles.withColumn(
            "age_group", band_label("age_no", AGE_GROUPS)
        )
        levels = stack_levels(
            profiles, ["age_group", *DEMOGRAPHIC_COLUMNS], ["segment", "n"], "dimension"
        )
        return (
            levels.dropna(subset="level")
            .groupBy("dimension", "level")
            .agg(
                total("n").alias("n_all"),
                total("n", col("segment") == 1).alias("n_top"),
            )
        )

    def segment_scatter(self) -> DataFrame:
        """Count customers by balance, score and segment, to avoid plotting one point per customer."""
        return count_rows(self.segmented, "balance", "total_score", "segment")

    @computed_once
    def _balances(self) -> DataFrame:
        return materialize_counts(self._in_credit, "balance")

    @computed_once
    def _spread(self) -> DistributionStats:
        return compute_distribution_stats(self._balances, "balance")

    def _ordinary(self, df: DataFrame) -> DataFrame:
        return df.filter(self._spread.within_fences("balance"))

    @computed_once
    def _profiles(self) -> DataFrame:
        agg_exprs = [count("*").alias("n"), F.sum("balance").alias("total_balance")]
        return materialize(self.scored.groupBy(*_PROFILE_COLUMNS).agg(*agg_exprs))

    @computed_once
    def _clustering(self) -> Clustering:
        return Clustering(
            self._profiles, _FEATURES, [*ELBOW_RANGE, self._segments or 1]
        )

    def _segment_numbers(self) -> DataFrame:
        """Map each cluster to a segment number by descending mean score, since cluster ids are arbitrary."""
        scores = self._clustering.centres.table.filter(
            f"k = {self.segment_count} AND feature = 'total_score'"
        )
        return scores.select(
            "cluster",
            row_number().over(Window.orderBy(desc("mean"), "cluster")).alias("segment"),
        )

    @computed_once
    def _segmented_profiles(self) -> DataFrame:
        clustered = self._clustering.clustered(self.segment_count)
        return materialize(
            clustered.join(broadcast(self._segment_numbers()), "cluster")
        )
