"""The three cleaning recipes. Imputation order matters because each rule runs on the previous rule's output."""

from __future__ import annotations

from dataclasses import dataclass

from riskloom.operators.imputation import Fill, floored_median, mode, rounded_mean

MARITAL_MODE = Fill("marital", mode, ("job",))
MEDIAN_AGE = Fill("age", floored_median, ("job", "marital"))
MEAN_AGE = Fill("age", rounded_mean, ("job", "marital"))
EDUCATION_MODE = Fill("education", mode, ("job", "marital"))
HOUSING_MODE = Fill("housing", mode, ("age", "job", "education", "marital"), loose=True)
HOUSING_FALLBACK_MODE = Fill("housing", mode, ("age", "job", "marital"), loose=True)
IN_DEFAULT_MODE = Fill(
    "in_default", mode, ("job", "marital", "housing", "loan"), loose=True
)


@dataclass(frozen=True)
class Recipe:
    """Cleaning configuration: audits to run on the raw data, whether to deduplicate, and imputation rules."""

    audits: tuple[str, ...]
    removes_copies: bool
    fills: tuple[Fill, ...]


BASIC = Recipe(
    audits=("duplicate_rows",),
    removes_copies=False,
    fills=(MARITAL_MODE, MEDIAN_AGE, EDUCATION_MODE),
)
DEDUP = Recipe(
    audits=("column_profile", "duplicate_rows"),
    removes_copies=True,
    fills=(MEDIAN_AGE, MARITAL_MODE, EDUCATION_MODE, HOUSING_MODE),
)
BACKOFF = Recipe(
    audits=("column_profile", "key_violations"),
    removes_copies=False,
    fills=(
        MEAN_AGE,
        MARITAL_MODE,
        EDUCATION_MODE,
        HOUSING_MODE,
        HOUSING_FALLBACK_MODE,
        IN_DEFAULT_MODE,
    ),
)
RECIPES = {"basic": BASIC, "dedup": DEDUP, "backoff": BACKOFF}


def get_recipe(name: str) -> Recipe:
    """Look up a recipe in ``RECIPES``, raising ``ValueError`` if the name is unknown."""
    if name not in RECIPES:
        raise ValueError(
            f"There is no cleaning recipe called {name}; choose from {', '.join(RECIPES)}"
        )
    return RECIPES[name]
