"""Batch job entry points. Each reads a folder of input tables and returns its output or a summary.

``target`` is the output location. If it is omitted, the job writes under the shared checkpoint
folder, and the tables last until the application ends.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import total
from starmart.jobs import incremental, landing, models, upkeep, warehouse, weather
from starmart.jobs.runs import Step, run_steps
from starmart.jobs.update import WarehouseUpdate
from starmart.operators.frames import named_columns, union_all
from starmart.plans.mart import open_mart
from starmart.plans.schema import DIM_CUSTOMER, FACT_ITEMS, MONTH_KEY
from starmart.quality.assertions import require_all_passed, evaluate_assertions
from starmart.quality.suites import MODEL_TESTS, WAREHOUSE_CONSTRAINTS
from starmart.scratch import create_session_folder
from starmart.settings import Settings
from starmart.sources import exports, raw_zone
from starmart.sources.exports import EXPORTS_TABLE, read_exports_from_folder
from starmart.sources.files import resolve_files_location
from starmart.sources.staging import (
    INCREMENT_MONTH,
    ITEMS,
    REVIEWS,
    SOURCE_FILE,
    Staging,
)
from starmart.sources.store import TableStore, open_store
from starmart.sources.weather import read_deliveries_from_folder


def land_csv_exports(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Land all CSV exports as staging tables; return file, row and null counts per table."""
    return landing.land(
        read_exports_from_folder(spark, folder), open_store(spark, target)
    )


def land_review_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records from the review exports, preserving free text verbatim."""
    files_df = exports.select_csv_files(read_exports_from_folder(spark, folder))
    review_files_df = files_df.filter(files_df.source_name == REVIEWS.name)
    records_df = exports.records(
        review_files_df, {name: name for name in REVIEWS.columns}
    )
    return records_df.withColumnRenamed(SOURCE_FILE, "source_file")


def raw_zone_upload(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Copy all CSV exports to the raw zone; return verified object and byte counts per table."""
    raw_zone_path = target or create_session_folder(spark, "raw")
    prefix = Settings.from_session(spark).raw_prefix
    return raw_zone.summarise_receipts(
        raw_zone.upload(read_exports_from_folder(spark, folder), raw_zone_path, prefix)
    )


def warehouse_full_run(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Land, create, load and validate; return the five blocking checks' metrics, pass or fail."""
    exports_path = resolve_files_location(spark, folder, EXPORTS_TABLE)
    settings = Settings.attended(spark, target, exports=exports_path)
    return warehouse.run_warehouse(spark, settings).report


def warehouse_incremental_run(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[str] = ("2018-01", "2018-05"),
    target: str | None = None,
) -> DataFrame:
    """Load a warehouse incrementally; return change counts and control totals per run and table.

    Each run ingests the new exports whose path sorts before the next value in ``cutoffs``, and a
    final run ingests the rest. A failed check is recorded but does not stop later runs.
    """
    exports_path = resolve_files_location(spark, folder, EXPORTS_TABLE)
    job = WarehouseUpdate(spark, Settings.attended(spark, target, exports=exports_path))
    return union_all(
        job.run(cutoff).reports["merge"].selectExpr(f"{run_number} AS run_number", "*")
        for run_number, cutoff in enumerate([*cutoffs, None], 1)
    )


def fact_statistics_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Analyse both stored fact tables and return the column statistics available to the planner.

    ``folder`` is either a loaded warehouse or a staging area from which one is built first.
    """
    star = TableStore(spark, folder).snapshot()
    if FACT_ITEMS.name not in star.tables:
        star = warehouse.rebuild(Staging.open(spark, folder), open_store(spark, target))
    database = Settings.from_session(spark, catalog_database=database).catalog_database
    return upkeep.refresh_statistics(star, database)


def warehouse_rebuild(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the star schema from staging; return row count, max key and measure total per table.

    The tables are registered and analysed in ``database``, which defaults to the setting
    ``catalog_database``. With ``strict``, an invalid cast fails the load instead of producing null.
    """
    staging = Staging.open(spark, folder, verify=True)
    database = Settings.from_session(spark, catalog_database=database).catalog_database
    input_staging = staging.strict() if strict else staging
    store = open_store(spark, target)
    return warehouse.summarize_star(
        warehouse.rebuild(input_staging, store, database=database)
    )


def warehouse_validation_gate(
    spark: SparkSession,
    folder: str,
    loaded: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run the five blocking checks of facts against staging; any failure fails the recorded run.

    Facts are read from the warehouse at ``loaded`` if given, and derived from staging otherwise.
    """
    staging = Staging.open(spark, folder)
    mart = open_mart(spark, loaded or folder)
    step = Step("validate", lambda: warehouse.validate(staging, mart))
    return run_steps(
        spark, Settings.attended(spark, target), "validation", [step]
    ).report


def warehouse_constraint_check(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild the star schema and check its primary, unique and foreign keys.

    Parquet does not enforce these constraints itself.
    """
    star = warehouse.rebuild(
        Staging.open(spark, folder, verify=True), open_store(spark, target)
    )
    return evaluate_assertions(WAREHOUSE_CONSTRAINTS, star)


def model_full_run(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Land the exports, then build and test the models; return a row per model, even if skipped."""
    exports_path = resolve_files_location(spark, folder, EXPORTS_TABLE)
    settings = Settings.attended(spark, target, exports=exports_path)
    return models.run_models(spark, settings).report


def model_tables_build(
    spark: SparkSession, folder: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Materialize the six unconstrained models; return each one's row count and measure total.

    With ``strict``, a value that is blank or cannot be cast fails the build.
    """
    staging = Staging.open(spark, folder)
    store = open_store(spark, target)
    models.build_models(staging.strict(allow_blank=False) if strict else staging, store)
    summary_df = warehouse.summarize_star(store.snapshot())
    return summary_df.selectExpr("table_name AS model", "row_count", "measure_total")


def model_test_suite(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Materialize all models and run every declared test, skipping none; return a row per test."""
    settings = Settings.attended(spark, target)
    store = TableStore(spark, settings.location("models"))

    def build() -> None:
        models.build_models(Staging.open(spark, folder), store)

    test_step = Step(
        "test",
        lambda: require_all_passed(evaluate_assertions(MODEL_TESTS, store.snapshot())),
    )
    return run_steps(
        spark, settings, "model_tests", [Step("build", build), test_step]
    ).report


def weather_hourly_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load all weather deliveries and return the resulting hourly table."""
    return weather.load_all(
        read_deliveries_from_folder(spark, folder), open_store(spark, target)
    )


def weather_load_newest_file(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the latest weather file for each site and return the hourly rows from those files."""
    return weather.load_newest(
        read_deliveries_from_folder(spark, folder), open_store(spark, target)
    )


def payments_insert_absent(
    spark: SparkSession,
    folder: str,
    since: str = INCREMENT_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Load the payments exported before ``since``, then insert only later ones with new keys."""
    staging = Staging.open(spark, folder)
    store = open_store(spark, target)
    incremental.start_payments(staging.before(since), store)
    incremental.insert_payments(staging.since(since), store)
    return store.read(incremental.PAYMENT_LEDGER)


def dim_customer_merge(
    spark: SparkSession,
    folder: str,
    since: str = INCREMENT_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Load the customer dimension from exports before ``since``, then merge in later orders."""
    staging = Staging.open(spark, folder)
    store = open_store(spark, target)
    incremental.start_customers(staging.before(since), store)
    incremental.merge_customers(staging, staging.since(since), store)
    return incremental.with_last_action(
        store.snapshot(), DIM_CUSTOMER.name, [DIM_CUSTOMER.key]
    )


def fact_items_incremental_merge(
    spark: SparkSession,
    folder: str,
    since: str = INCREMENT_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Load the item fact from exports before ``since``, then merge in later orders and items."""
    staging = Staging.open(spark, folder)
    store = open_store(spark, target)
    incremental.start_item_facts(staging.before(since), store)
    incremental.merge_item_facts(staging, staging.since(since), store)
    merged_df = incremental.with_last_action(
        store.snapshot(), incremental.ITEM_FACTS, ITEMS.key
    )
    return merged_df.drop(MONTH_KEY)


def fact_month_reload(
    spark: SparkSession,
    folder: str,
    since: str = INCREMENT_MONTH,
    months: Sequence[int] = (201711, 201712),
    target: str | None = None,
) -> DataFrame:
    """Load the item fact from exports before ``since``, backfill ``months`` and total by month."""
    staging = Staging.open(spark, folder)
    store = open_store(spark, target)
    incremental.start_item_facts(staging.before(since), store)
    incremental.reload_months(staging, store, months)
    return (
        store.read(incremental.ITEM_FACTS)
        .groupBy(MONTH_KEY)
        .agg(
            *named_columns(
                item_count="count(*)",
                order_count="count(DISTINCT order_id)",
                price_total=total("price"),
            )
        )
        .withColumn("reloaded", F.col(MONTH_KEY).isin(*months))
    )
