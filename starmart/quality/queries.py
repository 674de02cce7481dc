"""Entry points for the data quality reports, each run on a folder of staging tables.

Build audits accept ``warehouse`` and ``models`` stores and inspect the tables persisted there.
``folder`` may also be such a store. Any build that is not provided is derived from staging.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.concurrency import run_concurrently
from starmart.operators.frames import create_literal_df, union_all
from starmart.plans.mart import ROWS_METADATA_KEY, StagedMart, StoredMart, open_mart
from starmart.plans.schema import DIM_PRODUCT, FACT_ITEMS, FACT_PAYMENTS, FACTS
from starmart.quality import builds, profiles, reconciliation, rejects, sources
from starmart.quality.builds import Builds
from starmart.quality.profiles import union_profiles
from starmart.quality.suites import UNTRANSLATED_CONDITION
from starmart.settings import Settings
from starmart.sources import raw_zone, weather
from starmart.sources.exports import read_exports_from_folder
from starmart.sources.staging import (
    ALL_SOURCES,
    CUSTOMERS,
    INCREMENT_MONTH,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SOURCE_FILE,
    Staging,
)
from starmart.sources.store import open_store


def staging_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, blanks and null tokens in every staging column."""
    staging = Staging.open(spark, folder)
    return union_profiles(
        {
            s.table: profiles.profile_missing_values(staging[s], s.columns)
            for s in ALL_SOURCES
        }
    )


def staging_cast_audit(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Report values that fail to cast or would be rounded. ``strict`` raises on cast failures."""
    return profiles.audit_casts(Staging.open(spark, folder), strict=strict)


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct id counts in the large staging tables, as a cheap initial check."""
    id_columns = {
        ORDERS: ["order_id", "customer_id"],
        ITEMS: ["order_id", "product_id", "seller_id"],
        PAYMENTS: ["order_id"],
        REVIEWS: ["review_id", "order_id"],
        CUSTOMERS: ["customer_unique_id"],
    }
    staging = Staging.open(spark, folder)
    return union_profiles(
        {
            s.table: profiles.profile_cardinality(staging[s], id_columns[s])
            for s in id_columns
        }
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find skewed join keys: sellers, products and orders with over 1% of the staged items."""
    items = Staging.open(spark, folder)[ITEMS]
    return profiles.find_heavy_hitters(items, ["seller_id", "product_id", "order_id"])


def source_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the natural keys of staged orders, items and payments are unique."""
    return sources.check_key_uniqueness(Staging.open(spark, folder))


def source_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicates from updated rows."""
    return sources.find_duplicate_keys(Staging.open(spark, folder))


def source_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged foreign keys with no matching customer, product, seller or order."""
    return sources.find_orphan_keys(Staging.open(spark, folder))


def source_information_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count multi-location persons, incomplete products and orders with multiple payments."""
    return sources.compute_informational_metrics(Staging.open(spark, folder))


def multi_location_persons(spark: SparkSession, folder: str) -> DataFrame:
    """List persons with multiple delivery locations, by state then city count, descending."""
    persons = sources.multi_location_persons(Staging.open(spark, folder)[CUSTOMERS])
    return persons.orderBy("state_count", "city_count", ascending=False)


def item_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Measure item arrival and update delays in months, to size the reload lookback window."""
    return sources.item_arrival_delay(Staging.open(spark, folder))


def order_timeline_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find approvals, shipments and deliveries dated before an earlier step of their order."""
    return sources.find_out_of_order_steps(Staging.open(spark, folder))


def export_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each CSV export's header against the declared columns of its source."""
    return sources.check_headers(read_exports_from_folder(spark, folder))


def raw_zone_reconciliation(
    spark: SparkSession, folder: str, zone: str | None = None
) -> DataFrame:
    """Reconcile CSV exports with the object listing to find missing, corrupt and orphaned objects.

    The listing comes from the raw ``zone`` if given, else the folder's ``stored_objects`` table.
    """
    listing = raw_zone.list_objects(spark, zone or f"{folder}/stored_objects.parquet")
    prefix = Settings.from_session(spark).raw_prefix
    return raw_zone.reconcile_objects(
        read_exports_from_folder(spark, folder), listing, prefix
    )


def weather_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every weather file and report the shape and null counts of the valid ones."""
    return weather.audit(weather.read_deliveries_from_folder(spark, folder))


def weather_missed_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date ranges in which a site's daily fetch produced no valid file."""
    return weather.find_missed_fetches(
        weather.read_deliveries_from_folder(spark, folder)
    )


def untranslated_products(spark: SparkSession, folder: str) -> DataFrame:
    """List products whose category is known but has no English translation."""
    products, _ = Builds.open(spark, folder).members(DIM_PRODUCT)
    return products.filter(UNTRANSLATED_CONDITION).select(
        "product_id", "product_category_name"
    )


def fact_reconciliation(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Reconcile both builds' fact tables with staging on row counts, duplicate keys and amounts."""
    build_pair = Builds.open(spark, folder, warehouse, models)
    columns_by_fact = {fact: [*fact.source.key, fact.measure] for fact in FACTS}
    main_facts, model_facts = run_concurrently(
        spark,
        [
            partial(build_pair.main_facts, columns_by_fact),
            partial(build_pair.model_facts, columns_by_fact),
        ],
    )
    return union_all(
        reconciliation.reconcile_fact(
            build_pair.staging,
            fact,
            {"main": main_facts[fact], "model": model_facts[fact]},
        )
        for fact in FACTS
    )


def fact_load_rejects(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine items and payments rejected by the fact load and list them with the reason."""
    with open_store(spark, target).transaction() as txn:
        quarantined = txn.replace(
            "quarantine", rejects.quarantine(Staging.open(spark, folder))
        )
    return quarantined.selectExpr(
        "table_name",
        "order_id",
        "coalesce(order_item_id, payment_sequential) AS sequence_text",
        f"{SOURCE_FILE} AS source_file",
        "reason",
    )


def calendar_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the calendar covers every date role of both fact tables."""
    return reconciliation.check_calendar_coverage(open_mart(spark, folder))


def volume_baseline_check(
    spark: SparkSession,
    folder: str,
    since: str | None = None,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Store an earlier load's row counts as a baseline and compare the current counts with it.

    The baseline is computed from the exports before ``since``. If ``since`` is omitted, a stored
    warehouse is compared with the counts recorded when it was loaded.
    """
    build_pair = Builds.open(spark, folder, warehouse)
    if build_pair.warehouse and not since:
        recorded_counts = list(
            build_pair.warehouse.notes.get(ROWS_METADATA_KEY, {}).items()
        )
        baseline = create_literal_df(
            spark, recorded_counts, "table_name string, row_count bigint"
        )
    else:
        baseline = reconciliation.count_mart_rows(
            StagedMart(build_pair.staging.before(since or INCREMENT_MONTH))
        )
    with open_store(spark, target).transaction() as txn:
        expectations = txn.replace("volume_expectations", baseline)
    current_mart = (
        StoredMart(build_pair.warehouse)
        if build_pair.warehouse
        else StagedMart(build_pair.staging)
    )
    return reconciliation.compare_row_counts(
        expectations, reconciliation.count_mart_rows(current_mart)
    )


def compare_dimension_builds(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Return dimension rows present in only one of the two builds."""
    return builds.diff_dimensions(Builds.open(spark, folder, warehouse, models))


def compare_fact_builds(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Return item fact rows whose occurrence counts differ between the two builds."""
    return builds.diff_fact(Builds.open(spark, folder, warehouse, models), FACT_ITEMS)


def compare_payment_builds(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Return payment fact rows whose occurrence counts differ between the two builds."""
    return builds.diff_fact(
        Builds.open(spark, folder, warehouse, models), FACT_PAYMENTS
    )


def surrogate_key_drift(
    spark: SparkSession, folder: str, since: str = INCREMENT_MONTH
) -> DataFrame:
    """Find customers whose gapless key changes when exports from ``since`` onward are added."""
    staging = Staging.open(spark, folder)
    return builds.customer_key_drift(staging.before(since), staging)
