"""Compare star schema builds by content; their surrogate keys are expected to differ."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import SourceError
from starmart.operators.compare import COPIES, compare_row_counts, symmetric_difference
from starmart.operators.frames import union_all
from starmart.operators.numbering import with_global_row_number
from starmart.plans import dimensions, models
from starmart.plans.facts import with_date_keys
from starmart.plans.mart import (
    ROWS_METADATA_KEY,
    STAGING_METADATA_KEY,
    StagedMart,
    StoredMart,
)
from starmart.plans.schema import (
    DATE_ROLES,
    DIM_CUSTOMER,
    MEMBER_DIMENSIONS,
    MONTH_KEY,
    Dimension,
    Fact,
)
from starmart.scratch import materialize
from starmart.sources.staging import Staging
from starmart.sources.store import Snapshot, TableStore

# The columns to select from each fact.
ColumnsByFact = dict[Fact, Sequence[str]]


@dataclass(frozen=True)
class Builds:
    """Staging and its two builds, each read as is if stored and otherwise derived from staging."""

    staging: Staging
    warehouse: Snapshot | None = None
    models: Snapshot | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        warehouse: str | None = None,
        models: str | None = None,
    ) -> "Builds":
        """Open ``folder`` as staging, or as a stored build whose metadata has the staging path."""

        def load_snapshot(location: str | None) -> Snapshot | None:
            snapshot = TableStore(spark, location).snapshot() if location else None
            if snapshot and not snapshot.tables:
                raise SourceError(f"{location} holds no published build")
            return snapshot

        metadata = TableStore(spark, folder).snapshot().notes
        if ROWS_METADATA_KEY in metadata:
            warehouse = warehouse or folder
        elif STAGING_METADATA_KEY in metadata:
            models = models or folder
        staging = Staging.open(spark, metadata.get(STAGING_METADATA_KEY, folder))
        return cls(staging, load_snapshot(warehouse), load_snapshot(models))

    def members(self, dimension: Dimension) -> tuple[DataFrame, ...]:
        """Return a dimension's members from the main and model builds, without surrogate keys."""
        return tuple(
            (
                snapshot.read(dimension.name).drop(dimension.key)
                if snapshot
                else builder(self.staging)
            )
            for snapshot, builder in (
                (self.warehouse, dimensions.DIMENSION_BUILDERS[dimension]),
                (self.models, models.MEMBERS[dimension]),
            )
        )

    def main_facts(self, fact_columns: ColumnsByFact) -> dict[Fact, DataFrame]:
        """Return the main build's facts, resolving orders only once when deriving several."""
        mart = (
            StoredMart(self.warehouse) if self.warehouse else StagedMart(self.staging)
        )
        if not self.warehouse and len(fact_columns) > 1:
            mart = mart.resolved(
                [
                    r
                    for r in DATE_ROLES
                    if f"{r}_date" in _required_order_columns(fact_columns)
                ]
            )
        return {
            fact: mart.facts(fact, columns) for fact, columns in fact_columns.items()
        }

    def model_facts(self, fact_columns: ColumnsByFact) -> dict[Fact, DataFrame]:
        """Return the model build's facts, resolving orders only once when deriving several.

        Derived rows record their multiplicity in ``copies``.
        """
        if self.models:
            return {
                fact: StoredMart(self.models).facts(fact, fact_columns[fact])
                for fact in fact_columns
            }
        order_counts = models.count_order_matches(
            self.staging, _required_order_columns(fact_columns)
        )
        order_counts = (
            materialize(order_counts) if len(fact_columns) > 1 else order_counts
        )
        return {
            fact: models.build_counted_fact(self.staging, fact, order_counts).select(
                *columns, COPIES
            )
            for fact, columns in fact_columns.items()
        }


def _required_order_columns(fact_columns: ColumnsByFact) -> list[str]:
    return sorted(
        {
            c
            for fact in fact_columns
            for c in fact_columns[fact]
            if c not in fact.source.columns
        }
    )


def diff_dimensions(builds: Builds) -> DataFrame:
    """Return the members present in only one build, using a common schema for all dimensions."""
    differences = []
    for dimension in MEMBER_DIMENSIONS:
        main_df, model_df = builds.members(dimension)
        business_id, first_attribute, second_attribute, *weight_columns = (
            main_df.columns
        )
        differences.append(
            symmetric_difference(
                main_df, model_df, sides=("main_only", "model_only")
            ).selectExpr(
                f"'{dimension.name}' AS table_name",
                "side",
                f"{business_id} AS business_id",
                f"{first_attribute} AS attribute_1",
                f"{second_attribute} AS attribute_2",
                f"int({weight_columns[0] if weight_columns else 'NULL'}) AS weight_g",
            )
        )
    return union_all(differences)


def diff_fact(builds: Builds, fact: Fact) -> DataFrame:
    """Return the rows of ``fact`` whose counts differ between the main and model builds."""
    generated_columns = {MONTH_KEY, *(dimension.key for dimension in MEMBER_DIMENSIONS)}
    columns = [
        name.removesuffix("_key")
        for name in fact.schema.names
        if name not in generated_columns
    ]
    main_df, model_df = (
        get_facts({fact: columns})[fact]
        for get_facts in (builds.main_facts, builds.model_facts)
    )
    diff_df = compare_row_counts(main_df, model_df).filter("left_count <> right_count")
    column_renames = {"left_count": "main_count", "right_count": "model_count"}
    return with_date_keys(diff_df).withColumnsRenamed(column_renames)


def customer_key_drift(old_staging: Staging, new_staging: Staging) -> DataFrame:
    """Compare each person's sequential surrogate key across two builds, using one sort for both."""
    old_ids, new_ids = (
        dimensions.get_member_ids(staging, DIM_CUSTOMER)
        for staging in (old_staging, new_staging)
    )
    numbered_df = with_global_row_number(
        compare_row_counts(old_ids, new_ids),
        ["customer_unique_id"],
        "position",
        running_totals={"old_so_far": "left_count", "new_so_far": "right_count"},
    )
    return numbered_df.selectExpr(
        "customer_unique_id",
        "IF(left_count > 0, old_so_far, NULL) AS old_key",
        "IF(right_count > 0, new_so_far, NULL) AS new_key",
        """CASE WHEN left_count = 0 THEN 'added' WHEN right_count = 0 THEN 'removed'
                WHEN old_so_far = new_so_far THEN 'kept' ELSE 'moved' END AS status""",
    )
