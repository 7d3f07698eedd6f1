"""Business definitions shared across reports: outcomes, bands, bins, age groups and product segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from riskloom.functions.binning import FixedWidthBins, bin_number, band_label
from riskloom.operators.rates import Outcome

DEFAULT_OUTCOME = Outcome("in_default", "defaults", "default_pct")
CONVERSION_OUTCOME = Outcome("deposit", "deposits", "conversion_pct")

FOUR_BANDS = ("low", "mid_low", "mid_high", "high")
SIX_BANDS = ("very_low", *FOUR_BANDS, "very_high")

# 100-euro balance bins around zero, where default risk changes fastest.
RISK_BINS = FixedWidthBins(-1700, 500)
WIDER_RISK_BINS = FixedWidthBins(-1600, 900)

# Bin edges and labels for the five age groups.
AGE_EDGES = (18, 30, 40, 50, 60, 100)
AGE_GROUPS = ("18-30", "31-40", "41-50", "51-60", "60+")

SEGMENTS = ("neither", "loan_only", "mortgage_only", "both", "uncategorised")

# Reference category for each demographic column, omitted from dummy encoding.
BASELINES = {"job": "admin.", "marital": "divorced", "education": "primary"}

# Sort keys for finding a contact's latest message: change timestamp, with message id as the tiebreaker.
MESSAGE_VERSION_COLUMNS = ("changed_at", "message_id")


def age_group_number(*, right_closed: bool) -> Column:
    """Return the age group (1 to 5) or null. Bins are right-closed in uptake reports and left-closed in scoring."""
    return bin_number("age", AGE_EDGES, right_closed=right_closed)


def segment_number() -> Column:
    """Return the 1-based index into ``SEGMENTS`` for a customer's mortgage and loan flags."""
    housing, loan = col("housing"), col("loan")
    return when(housing.isin(0, 1) & loan.isin(0, 1), 1 + loan + 2 * housing).otherwise(
        len(SEGMENTS)
    )


def segment_name() -> Column:
    """Map ``segment_no`` to its segment name."""
    return band_label("segment_no", SEGMENTS).alias("segment")


def products_held() -> Column:
    """Count the products a customer holds among mortgage, personal loan and term deposit."""
    return col("housing").cast("int") + col("loan") + col("deposit")
