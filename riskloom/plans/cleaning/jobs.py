"""Data cleaning jobs. Each publishes its audits and previews first, and the ``contacts`` table last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.operators.audits import (
    count_flag_spellings,
    has_padding,
    find_padded_rows,
    profile_columns,
)
from riskloom.operators.counting import materialize_counts
from riskloom.operators.duplicates import (
    DuplicateRows,
    find_key_violations,
    find_redundant_duplicates,
)
from riskloom.operators.encoding import encode_flags
from riskloom.operators.frames import literal_rows
from riskloom.operators.imputation import FillPlan, required_columns, has_missing_target
from riskloom.plans.cleaning.recipes import BACKOFF, BASIC, DEDUP, Recipe
from riskloom.runtime import computed_once, store
from riskloom.schemas import DEMOGRAPHIC_COLUMNS, FLAG_COLUMNS
from riskloom.sources.backups import back_up_once
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import TableSourceLike, read_table


class CleaningPipeline:
    """Apply a cleaning recipe to one raw batch, skipping results that already exist in ``outputs``.

    Excluding audits, the input is scanned three times: to build a frequency table, to extract the few rows with
    missing values or whitespace padding, and to write the remaining rows. Only the extracted rows are imputed,
    once, and reports read either those rows or the frequency table. When deduplication is enabled, duplicate
    detection extracts those rows in the same pass, which saves a scan.
    """

    def __init__(self, raw: DataFrame, recipe: Recipe, outputs: OutputStore):
        self._raw = raw
        self._recipe = recipe
        self._outputs = outputs
        self._copies = DuplicateRows(raw, "id", set_apart=self._is_irregular)
        already_deduplicated = (
            outputs.resume and outputs.table("distinct_contacts").latest() is not None
        )
        self._searches_copies = recipe.removes_copies and not already_deduplicated

    def run(self) -> DataFrame:
        """Publish all outputs and return the persisted clean table."""
        audits = {
            "column_profile": lambda: profile_columns(self._raw),
            "duplicate_rows": self._surplus,
            "key_violations": lambda: find_key_violations(self._raw, "id"),
        }
        self._outputs.publish(
            {
                **{name: audits[name] for name in self._recipe.audits},
                "fill_preview": self._preview,
                "cleaning_steps": self._steps,
                "whitespace_rows": lambda: find_padded_rows(self._filled).select(
                    "id", *DEMOGRAPHIC_COLUMNS, "padded_columns"
                ),
                "flag_combinations": lambda: count_flag_spellings(
                    self._plan.on(self._counts).apply(), FLAG_COLUMNS
                ),
            }
        )
        return self._outputs.stage("contacts", self._clean)

    @computed_once
    def _kept(self) -> DataFrame:
        if not self._recipe.removes_copies:
            return self._raw
        return self._outputs.stage("distinct_contacts", self._copies.removed)

    @computed_once
    def _counts(self) -> DataFrame:
        return materialize_counts(
            self._kept,
            *dict.fromkeys([*required_columns(self._recipe.fills), *FLAG_COLUMNS]),
        )

    @computed_once
    def _plan(self) -> FillPlan:
        return FillPlan(self._kept, self._recipe.fills, counts=self._counts)

    @property
    def _is_irregular(self) -> Column:
        return (
            has_missing_target(self._recipe.fills) | has_padding(self._raw)
        ).eqNullSafe(True)

    @computed_once
    def _irregular(self) -> DataFrame:
        if self._searches_copies:
            return self._copies.rows_set_apart()
        return store(self._kept.filter(self._is_irregular))

    @computed_once
    def _filled(self) -> DataFrame:
        return store(self._plan.on(self._irregular).apply())

    def _clean(self) -> DataFrame:
        return encode_flags(
            self._kept.filter(~self._is_irregular).unionByName(self._filled),
            FLAG_COLUMNS,
        )

    def _surplus(self) -> DataFrame:
        return (
            self._copies.surplus()
            if self._recipe.removes_copies
            else find_redundant_duplicates(self._raw, "id")
        )

    def _preview(self) -> DataFrame:
        preview = self._plan.on(self._irregular).preview()
        return preview.select(
            "id", "job", "marital", "step_no", "column_name", "rule", "proposed"
        )

    def _steps(self) -> DataFrame:
        imputation_steps = self._plan.summary()
        if not self._recipe.removes_copies:
            return imputation_steps
        dedup_step = (0, None, "remove copies", self._copies.surplus_count(), None)
        return literal_rows(
            imputation_steps.sparkSession, [dedup_step], imputation_steps.schema
        ).unionByName(imputation_steps)


def clean_basic(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Impute marital status, age and education from similar customers, and encode the flags.

    Duplicate contacts are reported but not removed.
    """
    return CleaningPipeline(
        read_table(spark, tables, "contacts_raw"), BASIC, OutputStore(spark, output)
    ).run()


def clean_dedup(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Deduplicate contacts, impute age, marital status, education and mortgage status, and encode the flags.

    Deduplication runs first so that repeated contacts do not bias the imputed values.
    """
    return CleaningPipeline(
        read_table(spark, tables, "contacts_raw"), DEDUP, OutputStore(spark, output)
    ).run()


def clean_backoff(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Back up the raw data, audit its primary key, impute five columns in six steps, and encode the flags.

    If mortgage status cannot be imputed from its peer group, fall back to a broader group that ignores education.
    """
    outputs = OutputStore(spark, output)
    raw = back_up_once(
        read_table(spark, tables, "contacts_raw"), outputs.table("backup")
    )
    return CleaningPipeline(raw, BACKOFF, outputs).run()
