"""Update the star schema incrementally as exports arrive.

After a run, the tables match a full rebuild from all landed exports, with two exceptions:
surrogate keys never change, and dimension members are never deleted.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.dates import month_key
from starmart.functions.measures import AMOUNT_TYPE, total
from starmart.jobs.incremental import (
    get_affected_customers,
    detect_dimension_changes,
    get_purchase_months,
)
from starmart.jobs.landing import land_new_files
from starmart.jobs.runs import MAX_RETRIES, Run, Step, run_steps
from starmart.jobs.warehouse import LOAD_REPORT, STATISTICS, create_schema, validate
from starmart.operators.compare import classify_changes
from starmart.operators.frames import (
    filter_partitions,
    create_literal_df,
    named_columns,
    union_all,
)
from starmart.operators.joins import lookup
from starmart.operators.series import build_calendar
from starmart.plans import dimensions, facts
from starmart.plans.conformed import get_current_lines, get_orders_with_person
from starmart.plans.mart import ROWS_METADATA_KEY, STAGING_METADATA_KEY, StoredMart
from starmart.plans.schema import (
    CALENDAR_SPAN,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    FACTS,
    MEMBER_DIMENSIONS,
    MONTH_KEY,
    Dimension,
    Fact,
)
from starmart.quality.profiles import union_profiles
from starmart.session import broadcasts_up_to
from starmart.settings import Settings
from starmart.sources.catalog import register_views
from starmart.sources.exports import read_exports
from starmart.sources.staging import (
    CUSTOMERS,
    ITEMS,
    MONTHLY_SOURCES,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
    Staging,
)
from starmart.sources.store import Snapshot, TableStore, Transaction

# Metadata key for the last merged staging version, committed together with the star schema.
MERGED_NOTE = "merged_staging_version"

# A run has dozens of joins, many of them concurrent, and each collects its own broadcast table on
# the driver. That is worthwhile for the IDs of a small batch; larger tables are shuffled.
BROADCAST_BYTES = 512 * 2**10

_TABLES = (*DIMENSIONS, *FACTS)
_ACTIONS = ("inserted", "updated", "deleted")
_KEY_SUM_TYPE = "decimal(38, 0)"


class WarehouseUpdate:
    """Incremental job that lands new exports, merges them into the star schema and validates it.

    Every run starts from persisted state, so it can run in a new Spark application. An instance
    that is run repeatedly also deletes the files that it wrote and has since replaced.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.staging = TableStore(spark, settings.location("staging"))
        self.warehouse = TableStore(spark, settings.location("warehouse"))

    def run(self, before: str | None = None, start_at: str | None = None) -> Run:
        """Run ``land``, ``merge``, ``free`` and ``validate``, optionally resuming at ``start_at``.

        With ``before``, only exports whose path sorts before it are landed; the rest are deferred.
        """
        steps = [
            Step("land", partial(self._land, before), MAX_RETRIES),
            Step("merge", self._merge, MAX_RETRIES),
            Step("free", self._free, MAX_RETRIES),
            Step("validate", self._validate),
        ]
        with broadcasts_up_to(self.spark, BROADCAST_BYTES):
            return run_steps(self.spark, self.settings, "update", steps, start_at)

    def _land(self, before: str | None) -> None:
        exports = read_exports(self.spark, self.settings.location("exports"))
        land_new_files(
            exports.filter(F.col("file_path") < before) if before else exports,
            self.staging,
        )

    def _merge(self) -> DataFrame:
        change_counts = merge(self.staging, self.warehouse)
        return report(self.warehouse.snapshot(), change_counts)

    def _free(self) -> None:
        """Delete replaced files, first repointing the views so SQL users read the new version."""
        if database := self.settings.catalog_database:
            register_views(
                self.warehouse.snapshot(), database, [table.name for table in _TABLES]
            )
        self.warehouse.free_replaced()

    def _validate(self) -> DataFrame:
        staging = Staging.of_version(self.staging.snapshot())
        return validate(staging, StoredMart(self.warehouse.snapshot()))


def merge(staging_store: TableStore, warehouse_store: TableStore) -> dict[str, Counter]:
    """Atomically merge the data landed since the last merge into all six tables.

    Returns row counts per table and action, or an empty dict if the warehouse is up to date. A full
    comparison with staging runs only on the first merge, or after another job overwrites staging.
    """
    latest_snapshot = staging_store.snapshot()
    staging = Staging.of_version(latest_snapshot)
    create_schema(warehouse_store)
    with warehouse_store.transaction() as load:
        is_same_staging = load.notes.get(STAGING_METADATA_KEY) == staging.location()
        merged_snapshot = staging_store.snapshot(
            load.notes.get(MERGED_NOTE, 0) if is_same_staging else 0
        )
        if merged_snapshot.version == latest_snapshot.version:
            return {}
        is_append_only = merged_snapshot.version > 0 and latest_snapshot.extends(
            merged_snapshot
        )
        batch = (
            Staging.of_version(latest_snapshot.added_since(merged_snapshot))
            if is_append_only
            else None
        )
        change_counts = _Merge(load, staging, batch).apply()
        for stale_table in (LOAD_REPORT, STATISTICS):
            load.tables.pop(stale_table, None)
        previous_counts = Counter(load.notes.get(ROWS_METADATA_KEY))
        load.notes |= {
            ROWS_METADATA_KEY: {
                t: previous_counts[t] + n["inserted"] - n["deleted"]
                for t, n in change_counts.items()
            },
            STAGING_METADATA_KEY: staging.location(),
            MERGED_NOTE: latest_snapshot.version,
        }
    return change_counts


def report(star: Snapshot, change_counts: dict[str, Counter]) -> DataFrame:
    """Return each table's row count, change counts, surrogate key sum and measure total.

    Metrics are collected eagerly, so the report stays valid after this version's files are deleted.
    """

    def compute_metrics(table: Dimension | Fact) -> DataFrame:
        df = star.read(table.name)
        action_counts = change_counts.get(table.name, Counter())
        key_exprs = [
            f"{d.key}::{_KEY_SUM_TYPE}"
            for d in MEMBER_DIMENSIONS
            if d.key in df.columns
        ]
        return df.agg(
            *named_columns(
                row_count="count(*)",
                **{action: f"{action_counts[action]}L" for action in _ACTIONS},
                key_total=total(" + ".join(["0", *key_exprs]), _KEY_SUM_TYPE),
                measure_total=(
                    total(table.measure) if table in FACTS else f"NULL::{AMOUNT_TYPE}"
                ),
            )
        )

    metrics_df = union_profiles(
        {table.name: compute_metrics(table) for table in _TABLES}
    )
    return create_literal_df(star.spark, metrics_df.collect(), metrics_df.schema)


@dataclass(frozen=True)
class _Merge:
    """A single merge. ``batch`` holds the new ``staging`` rows; if None, all rows are compared."""

    load: Transaction
    staging: Staging
    batch: Staging | None

    def apply(self) -> dict[str, Counter]:
        """Merge the dimensions, then the facts, and return row counts per table and action."""
        spark = self.load.spark
        previous_dims = {
            dimension: self.load.read(dimension.name) for dimension in MEMBER_DIMENSIONS
        }
        dimension_tasks = [
            partial(self._merge_members, dimension) for dimension in MEMBER_DIMENSIONS
        ]
        affected_ids_df, *table_counts = run_concurrently(
            spark,
            [
                partial(self._touched_orders, previous_dims),
                self._merge_days,
                *dimension_tasks,
            ],
        )
        scope = self.staging
        if affected_ids_df is not None:
            scope = scope.of_orders(affected_ids_df)
            scope = scope.of_customers(
                self.load.pin(scope[ORDERS][["customer_id"]].distinct())
            )
        orders_df = self.load.pin(get_orders_with_person(scope))
        fact_tasks = [
            partial(self._merge_fact, fact, scope, orders_df, affected_ids_df)
            for fact in FACTS
        ]
        table_counts += run_concurrently(spark, fact_tasks)
        return {
            table.name: counts
            for table, counts in zip(_TABLES, table_counts, strict=True)
        }

    def _merge_days(self) -> Counter:
        target_df = self.load.read(DIM_DATE.name)
        missing_df = build_calendar(self.load.spark, CALENDAR_SPAN).join(
            target_df, DIM_DATE.key, "left_anti"
        )
        if missing_count := missing_df.count():
            self.load.append(DIM_DATE.name, missing_df)
        return Counter(inserted=missing_count)

    def _merge_members(self, dimension: Dimension) -> Counter:
        changes_df = self.load.pin(
            detect_dimension_changes(self.load, dimension, *self._members(dimension))
        )
        action_counts = Counter(dict(changes_df.groupBy("action").count().collect()))
        if action_counts["updated"]:
            updated_keys_df = changes_df.filter("action = 'updated'").select(
                dimension.key
            )
            self.load.replace_keys(dimension.name, updated_keys_df, changes_df)
        elif action_counts["inserted"]:
            self.load.append(dimension.name, changes_df)
        return action_counts

    def _members(self, dimension: Dimension) -> tuple[DataFrame, DataFrame | None]:
        """Return the dimension members that the batch may affect, and their natural keys."""
        if self.batch is None:
            return dimensions.DIMENSION_BUILDERS[dimension](self.staging), None
        if dimension is DIM_CUSTOMER:
            return get_affected_customers(self.load, self.staging, self.batch)
        source = PRODUCTS if dimension is DIM_PRODUCT else SELLERS
        affected_df = self.batch[source]
        if dimension is DIM_PRODUCT:
            categories_df = self.batch.ids(TRANSLATIONS)
            retranslated_df = lookup(
                self.staging[source], categories_df, TRANSLATIONS.id, "left_semi"
            )
            affected_df = affected_df.unionByName(retranslated_df)
        affected_ids_df = self.load.pin(affected_df.select(source.id).distinct())
        filtered_staging = self.staging.changed(
            lambda _, df: lookup(df, affected_ids_df, source.id, "left_semi"), [source]
        )
        return (
            dimensions.DIMENSION_BUILDERS[dimension](filtered_staging),
            affected_ids_df,
        )

    def _touched_orders(
        self, previous_dims: dict[Dimension, DataFrame]
    ) -> DataFrame | None:
        """Return the IDs of the orders affected by the batch.

        An order is affected if the batch references it directly, or contains its customer or one
        of its late-arriving products or sellers.
        """
        if self.batch is None:
            return None
        affected_dfs = [self.batch[source] for source in MONTHLY_SOURCES]
        customer_ids_df = self.batch.ids(CUSTOMERS)
        affected_dfs.append(
            lookup(self.staging[ORDERS], customer_ids_df, CUSTOMERS.id, "left_semi")
        )
        for dimension, source in ((DIM_PRODUCT, PRODUCTS), (DIM_SELLER, SELLERS)):
            new_ids_df = self.batch.ids(source).join(
                previous_dims[dimension], source.id, "left_anti"
            )
            affected_dfs.append(
                lookup(
                    self.staging[ITEMS],
                    self.load.pin(new_ids_df),
                    source.id,
                    "left_semi",
                )
            )
        return self.load.pin(
            union_all(df.select("order_id") for df in affected_dfs).distinct()
        )

    def _merge_fact(
        self,
        fact: Fact,
        scope: Staging,
        orders_df: DataFrame,
        affected_ids_df: DataFrame | None,
    ) -> Counter:
        """Merge ``fact``, rewriting only the month partitions with inserts, updates or deletes."""
        merge_key = fact.source.key
        target_df = self.load.read(fact.name)
        source_df = facts.FACT_BUILDERS[fact](
            get_current_lines(scope, fact.source), orders_df, self.load.read
        )
        affected_df = target_df
        if affected_ids_df is not None:
            pruned_df = filter_partitions(
                target_df, get_purchase_months(scope).drop("order_id")
            )
            affected_df = lookup(pruned_df, affected_ids_df, "order_id", "left_semi")
        diff_df = classify_changes(affected_df, source_df, merge_key)
        changes_df = self.load.pin(diff_df.filter("action <> 'unchanged'"))

        new_month = F.when(F.col("action") != "deleted", month_key("purchase_date_key"))
        action_counts, affected_months = Counter(), set()
        for action, *month_keys, row_count in (
            changes_df.groupBy("action", MONTH_KEY, new_month).count().collect()
        ):
            action_counts[action] += row_count
            affected_months.update(month for month in month_keys if month is not None)
        if affected_months:
            existing_df = target_df.filter(F.col(MONTH_KEY).isin(affected_months)).drop(
                MONTH_KEY
            )
            unchanged_df = lookup(
                existing_df, changes_df.select(*merge_key), merge_key, "left_anti"
            )
            merged_df = unchanged_df.unionByName(
                changes_df.filter("action <> 'deleted'").select(unchanged_df.columns)
            )
            clustered_df = facts.cluster_fact_rows(
                facts.rebalance_by_month(merged_df), fact.cluster_by
            )
            self.load.replace_partitions(
                fact.name, clustered_df, sorted(affected_months)
            )
        return action_counts
