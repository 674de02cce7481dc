"""Streaming jobs for orders, which may be duplicated, corrected or months late.

Late rows must not be dropped, so there are no watermarks. Jobs never look up keys in their stored
tables: each batch is either merged directly or combined with its keys' history in the state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.casts import read_money, read_time
from starmart.functions.dates import is_late
from starmart.functions.measures import total
from starmart.operators.frames import named_columns
from starmart.operators.ranking import first_per_key
from starmart.plans.conformed import cast_orders, with_person
from starmart.plans.dimensions import deliveries, latest_purchase_first
from starmart.sources.staging import (
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    PAYMENTS,
    SOURCE_FILE,
    filter_valid_keys,
    deduplication_order,
)
from starmart.sources.store import Snapshot, TableStore, Transaction
from starmart.streaming.sinks import KeyedTable, create_store_writer
from starmart.streaming.state import create_stateful_store_writer

# Order timestamps are omitted because they only break ties between rows with the same status.
_ATTRIBUTES_THROUGH_STATUS = ("customer_id", "order_status")

CURRENT_ORDERS = KeyedTable(
    "orders", ORDERS.key, deduplication_order(ORDERS.attributes)
)
LOCATIONS = KeyedTable(
    "customer_locations", ["customer_unique_id"], latest_purchase_first()
)
MATCHED_PARTS = KeyedTable("matched_parts", ["order_id", "part"])
DAILY_ORDERS = "daily_orders"

# Payments per state store entry. Orders with more payments are split into additional parts.
PAYMENTS_PER_PART = 64


def upsert_orders(orders: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert each order's current row. Values stay strings, since deduplication sorts on them."""
    return create_store_writer(
        filter_valid_keys(orders, ORDERS), store, "upsert_orders", CURRENT_ORDERS.upsert
    )


def get_order_states(snapshot: Snapshot) -> DataFrame:
    """Return the orders stored by :func:`upsert_orders` with parsed timestamps and ``is_late``."""
    return CURRENT_ORDERS.read(snapshot).select(
        "order_id",
        "customer_id",
        "order_status",
        *named_columns(
            purchased_at=read_time(ORDER_TIMESTAMP_COLUMNS["purchase"]),
            delivered_at=read_time(ORDER_TIMESTAMP_COLUMNS["delivered"]),
            estimated_at=read_time(ORDER_TIMESTAMP_COLUMNS["estimated_delivery"]),
            is_late=is_late("delivered_at", "estimated_at"),
            source_file=SOURCE_FILE,
        ),
    )


def track_locations(
    orders: DataFrame, store: TableStore, customers: DataFrame
) -> DataStreamWriter:
    """Upsert the customer record from each unique customer's latest purchase."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        customer_orders_df = with_person(cast_orders(batch_df, ["purchase"]), customers)
        LOCATIONS.upsert(txn, deliveries(customer_orders_df))

    return create_store_writer(orders, store, "track_locations", process_batch)


def count_daily_orders(orders: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain the distinct order count and the first and last purchase time per purchase date.

    Spark's state store tracks the orders already counted for each date. Every row contributes to
    the first and last purchase times, but each order is counted only once per date.
    """
    purchases_df = (
        orders.select(
            "order_id",
            *named_columns(purchased_at=read_time(ORDER_TIMESTAMP_COLUMNS["purchase"])),
        )
        .dropna()
        .selectExpr("*", "date(purchased_at) AS purchase_date")
    )
    distinct_orders_df = purchases_df.drop("purchased_at").dropDuplicates()
    daily_df = (
        purchases_df.drop("order_id")
        .unionByName(distinct_orders_df, allowMissingColumns=True)
        .groupBy("purchase_date")
        .agg(
            *named_columns(
                order_count="count(order_id)",
                first_purchase_at="min(purchased_at)",
                last_purchase_at="max(purchased_at)",
            )
        )
    )

    def process_batch(txn: Transaction, complete_df: DataFrame) -> None:
        txn.replace(DAILY_ORDERS, complete_df)

    return create_store_writer(
        daily_df, store, "daily_orders", process_batch
    ).outputMode("complete")


def match_payments(
    orders: DataFrame, payments: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Track, per order id, whether both the order and its payments arrived, and the total paid.

    A stream-stream join cannot retract a corrected payment. Instead, both streams are unioned into
    shared state, and matches are recomputed for the orders in each batch.
    """
    orders = filter_valid_keys(orders, ORDERS).select(
        *ORDERS.key, *_ATTRIBUTES_THROUGH_STATUS, SOURCE_FILE
    )
    combined_df = orders.unionByName(
        filter_valid_keys(payments, PAYMENTS), allowMissingColumns=True
    ).withColumn(
        "part", F.expr(f"coalesce({PAYMENTS.sequence} DIV {PAYMENTS_PER_PART}, 0)")
    )
    aggregations = named_columns(
        has_order=f"any({PAYMENTS.sequence} IS NULL)",
        order_status="max(order_status)",
        payment_count=f"count({PAYMENTS.sequence})",
        paid_total=total("value"),
    )

    def process_batch(txn: Transaction, history_df: DataFrame) -> None:
        sort_order = deduplication_order(
            [*_ATTRIBUTES_THROUGH_STATUS, *PAYMENTS.attributes]
        )
        current_df = first_per_key(history_df, PAYMENTS.key, sort_order)
        grouped = current_df.withColumn("value", read_money("payment_value")).groupBy(
            MATCHED_PARTS.keys
        )
        MATCHED_PARTS.upsert(txn, grouped.agg(*aggregations))

    return create_stateful_store_writer(
        combined_df, MATCHED_PARTS.keys, store, "match_payments", process_batch
    )


def payment_matches(snapshot: Snapshot) -> DataFrame:
    """Return one row per order stored by :func:`match_payments`, with its ``match_state``."""
    match_state_expr = """CASE WHEN sum(payment_count) = 0 THEN 'order_only'
        WHEN any(has_order) THEN 'matched' ELSE 'payment_only' END"""
    return (
        MATCHED_PARTS.read(snapshot)
        .groupBy("order_id")
        .agg(
            *named_columns(
                match_state=match_state_expr,
                order_status="max(order_status)",
                payment_count="sum(payment_count)",
                paid_total=total("paid_total"),
            )
        )
    )
