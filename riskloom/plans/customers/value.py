"""Value scoring and segmentation jobs for eligible customers (non-negative, non-outlier balances)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.operators.encoding import encode_flags
from riskloom.operators.ordering import get_top_group_rows
from riskloom.plans.customers.analysis import (
    SEGMENT_COUNT,
    CustomerValueAnalysis,
    BalanceThresholds,
    assign_segments,
)
from riskloom.runtime import store
from riskloom.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from riskloom.sources.outputs import OutputBuilders, OutputStore
from riskloom.sources.tables import TableSourceLike, read_table


def get_value_report_builders(analysis: CustomerValueAnalysis) -> OutputBuilders:
    """Return the output builders for ``value_segmentation``."""
    return {
        "value_segmentation": lambda: analysis.segmented,
        "segment_elbow": analysis.elbow,
        "ordinary_balance_box": analysis.balance_box,
        "segment_profile": analysis.segment_profiles,
        "top_segment_composition": analysis.top_segment_composition,
        "segment_scatter": analysis.segment_scatter,
    }


def value_segmentation(
    spark: SparkSession,
    tables: TableSourceLike,
    output: str | None = None,
    k: int = SEGMENT_COUNT,
) -> DataFrame:
    """Cluster eligible customers by value score and demographics into ``k`` segments, numbered by descending value.

    Also publishes balance box plot statistics, the elbow curve, segment profiles, the composition
    of the top segment, and customer counts by balance, score and segment.
    """
    builders = get_value_report_builders(
        CustomerValueAnalysis(read_table(spark, tables, "contacts"), k)
    )
    return OutputStore(spark, output).publish(builders).read("value_segmentation")


def elbow_segmentation(
    spark: SparkSession,
    tables: TableSourceLike,
    output: str | None = None,
    k: int | None = None,
) -> DataFrame:
    """Cluster eligible customers into ``k`` segments, choosing ``k`` by the elbow method if it is None.

    Also publishes the elbow curve with the selected ``k`` flagged, segment profiles and the top segment's composition.
    """
    analysis = CustomerValueAnalysis(read_table(spark, tables, "contacts"), k)
    selected_k = lit(analysis.segment_count)
    builders = {
        "elbow_segmentation": lambda: analysis.segmented.select(
            "id", "total_score", selected_k.alias("k"), "segment"
        ),
        "segment_elbow": lambda: analysis.elbow().withColumn(
            "chosen", col("k") == selected_k
        ),
        "segment_profile": analysis.segment_profiles,
        "top_segment_composition": analysis.top_segment_composition,
    }
    return OutputStore(spark, output).publish(builders).read("elbow_segmentation")


def segment_new_contacts(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Assign each contact in the feed to the nearest ``value_segmentation`` segment, without refitting.

    The first run saves the outlier fences, tier cutoffs and centroids in ``output``, and every run uses those values.
    Contacts whose balance is null, negative or outside the fences get a null tier, score and segment.
    """
    analysis = CustomerValueAnalysis(read_table(spark, tables, "contacts"))
    model_store = OutputStore(spark, output, resume=True)
    thresholds = BalanceThresholds(
        *model_store.stage(
            "value_scale", lambda: analysis.scale.as_table(spark)
        ).first()
    )
    segment_means = model_store.stage("segment_means", analysis.segment_means)

    feed = read_table(spark, tables, "contact_feed").select(
        "message_id", *CUSTOMER_COLUMNS
    )
    messages = store(encode_flags(feed, PRODUCT_COLUMNS).distinct())
    segmented = assign_segments(messages, thresholds, segment_means).select(
        "message_id", "id", "tier", "total_score", "segment"
    )
    ineligible = messages.filter(~thresholds.is_ordinary().eqNullSafe(True)).select(
        "message_id", "id"
    )
    all_contacts = segmented.unionByName(ineligible, allowMissingColumns=True)
    return OutputStore(spark, model_store.folder).stage(
        "segment_new_contacts", lambda: all_contacts
    )


def customer_value_score(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return each eligible customer's value score from 1 to 6: balance tier plus number of products held."""
    return CustomerValueAnalysis(read_table(spark, tables, "contacts")).scored.select(
        "id",
        "balance",
        "product_score",
        "tier",
        "tier_name",
        "total_score",
        "age_group",
    )


def top_age_group_members(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return the eligible customers in the age group with the highest mean value score, for offer targeting."""
    scored = CustomerValueAnalysis(read_table(spark, tables, "contacts")).scored
    members = get_top_group_rows(scored, "age_no", "total_score", "group_mean_score")
    return members.select("id", "age_group", "total_score", "group_mean_score")


def segment_elbow(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return the within-cluster sum of squares for k = 1 to 10. Clusters beyond the elbow add little."""
    return CustomerValueAnalysis(read_table(spark, tables, "contacts")).elbow()


def segment_profile(
    spark: SparkSession, tables: TableSourceLike, k: int = SEGMENT_COUNT
) -> DataFrame:
    """Return the size, mean score, balance and demographic modes of each ``value_segmentation`` segment."""
    return CustomerValueAnalysis(
        read_table(spark, tables, "contacts"), k
    ).segment_profiles()


def top_segment_composition(
    spark: SparkSession, tables: TableSourceLike, k: int = SEGMENT_COUNT
) -> DataFrame:
    """Compare demographic counts in the highest-value segment with those of all eligible customers."""
    return CustomerValueAnalysis(
        read_table(spark, tables, "contacts"), k
    ).top_segment_composition()
