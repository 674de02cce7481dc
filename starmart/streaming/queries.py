"""Queries that backfill a streaming job from a folder of tables and return its final state.

The input is replayed in several batches, with a job restart between them. ``target`` is the path of
a new store for the job's tables. If it is omitted, the tables last until the application ends.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.weather import HOURLY_TABLE
from starmart.operators.frames import create_literal_df, named_columns, union_all
from starmart.sources.exports import read_exports_from_folder
from starmart.sources.staging import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    SOURCE_FILE,
    Staging,
)
from starmart.sources.store import open_store
from starmart.sources.weather import MEASURES, read_deliveries_from_folder
from starmart.streaming import alerts, files, items, orders
from starmart.streaming.backfill import backfill, export_date

_RECEIVED = "unix_date(date(received_at))"


def stream_export_landing(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load incoming CSV exports into staging and return the record count per file."""
    exports = read_exports_from_folder(spark, folder)
    store = open_store(spark, target)
    snapshot = backfill(files.land_exports, [exports], store, export_date("file_path"))
    lineage_dfs = [
        create_literal_df(spark, [], "source_file string, table_name string")
    ]
    for table in snapshot.tables:
        lineage_columns = named_columns(
            source_file=SOURCE_FILE, table_name=F.lit(table)
        )
        lineage_dfs.append(snapshot.read(table).select(*lineage_columns))
    return (
        union_all(lineage_dfs)
        .groupBy("source_file", "table_name")
        .agg(*named_columns(row_count="count(*)"))
    )


def stream_weather_ingest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest weather files into the hourly table and return one summary row per loaded file."""
    deliveries = read_deliveries_from_folder(spark, folder)
    store = open_store(spark, target)
    snapshot = backfill(files.ingest_weather, [deliveries], store, _RECEIVED)
    aggregations = named_columns(
        loaded_at="max(loaded_at)",
        row_count="count(*)",
        first_hour="min(observed_at)",
        last_hour="max(observed_at)",
        max_temperature_c="max(temperature_c)",
    )
    return snapshot.read(HOURLY_TABLE).groupBy("source_file").agg(*aggregations)


def stream_weather_latest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the latest reading per site and hour, upserted batch by batch."""
    deliveries = read_deliveries_from_folder(spark, folder)
    store = open_store(spark, target)
    snapshot = backfill(files.track_latest_weather, [deliveries], store, _RECEIVED)
    readings = files.LATEST_READINGS.read(snapshot)
    return readings.selectExpr(
        "site", "observed_at", *MEASURES, "source_file", "loaded_at"
    )


def stream_order_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the current state of every order, upserted batch by batch."""
    staging = Staging.open(spark, folder)
    store = open_store(spark, target)
    return orders.get_order_states(
        backfill(orders.upsert_orders, [staging[ORDERS]], store)
    )


def stream_customer_location(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the delivery location of each unique customer's latest order in the stream."""
    staging = Staging.open(spark, folder)
    store = open_store(spark, target)
    job = partial(orders.track_locations, customers=staging.current(CUSTOMERS))
    locations = orders.LOCATIONS.read(backfill(job, [staging[ORDERS]], store))
    return locations.withColumnRenamed("purchased_at", "last_purchase_at")


def stream_daily_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Count distinct orders per purchase date without double-counting duplicates or corrections."""
    staging = Staging.open(spark, folder)
    store = open_store(spark, target)
    return backfill(orders.count_daily_orders, [staging[ORDERS]], store).read(
        orders.DAILY_ORDERS
    )


def stream_order_payment_match(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Match orders to payments in any arrival order, keeping unmatched rows from both sides."""
    staging = Staging.open(spark, folder)
    store = open_store(spark, target)
    snapshot = backfill(
        orders.match_payments, [staging[ORDERS], staging[PAYMENTS]], store
    )
    return orders.payment_matches(snapshot)


def stream_overdue_alerts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return alerts for orders not delivered by their estimated date, and when each was cleared."""
    staging = Staging.open(spark, folder)
    store = open_store(spark, target)
    return alerts.overdue_alerts(
        backfill(alerts.alert_overdue, [staging[ORDERS]], store)
    )


def stream_monthly_sales(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return items sold and sales per month, accounting for duplicates and corrections."""
    staging = Staging.open(spark, folder)
    store = open_store(spark, target)
    snapshot = backfill(
        partial(items.track_monthly_sales, staging=staging), [staging[ITEMS]], store
    )
    return snapshot.read(items.MONTHLY_SALES).filter("item_count > 0")


def stream_item_quality(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid items and return validation failure counts per export file."""
    staging = Staging.open(spark, folder)
    store = open_store(spark, target)
    snapshot = backfill(
        partial(items.check_items, staging=staging), [staging[ITEMS]], store
    )
    return snapshot.read(items.FAULT_COUNTS).withColumnRenamed(
        SOURCE_FILE, "source_file"
    )
