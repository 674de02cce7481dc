"""Streaming jobs for order items."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmart.concurrency import run_concurrently
from starmart.functions.casts import is_unparseable, read_integer, read_money
from starmart.functions.dates import DateRange, month_start
from starmart.functions.measures import AMOUNT_TYPE
from starmart.operators.frames import named_columns, union_all
from starmart.operators.joins import lookup
from starmart.operators.ranking import first_per_key
from starmart.plans.mart import StagedMart
from starmart.reports.sales import REPORT_MONTHS
from starmart.scratch import materialize
from starmart.sources.staging import (
    ITEMS,
    PRODUCTS,
    SELLERS,
    SOURCE_FILE,
    Staging,
    filter_valid_keys,
    deduplication_order,
)
from starmart.sources.store import TableStore, Transaction
from starmart.streaming.sinks import (
    KeyedTable,
    update_running_totals,
    create_store_writer,
)
from starmart.streaming.state import create_stateful_store_writer

CURRENT_ITEMS = KeyedTable("items", ITEMS.key, deduplication_order(ITEMS.attributes))
MONTHLY_SALES = "monthly_sales"
FAULT_COUNTS = "item_faults"
QUARANTINE = "item_quarantine"

FAULTS = ("bad_key", "bad_price", "unknown_product", "unknown_seller")


def _with_catalogue_flags(items: DataFrame, staging: Staging) -> DataFrame:
    for flag, source in {
        "unknown_seller": SELLERS,
        "unknown_product": PRODUCTS,
    }.items():
        known_ids_df = staging.ids(source).selectExpr("*", "true AS _listed")
        items = lookup(items, known_ids_df, source.id, "left").selectExpr(
            "* EXCEPT (_listed)", f"_listed IS NULL AS {flag}"
        )
    return items


def track_monthly_sales(
    items: DataFrame,
    store: TableStore,
    staging: Staging,
    months: DateRange = REPORT_MONTHS,
) -> DataStreamWriter:
    """Incrementally aggregate sales by purchase month. Other staging tables are read at startup.

    When a correction replaces an item's current row, the old row is subtracted from the totals and
    the new one is added. Items are stored even if they have no matching order. If the orders or the
    catalogue have changed since the last start, the totals are first recomputed from the stored
    items, so an item that arrived before its order is counted from then on.
    """
    sold_orders = StagedMart(staging).sold().purchased_in(months).orders()
    order_months = materialize(
        sold_orders.select(
            "order_id", *named_columns(month=month_start("purchase_date"))
        )
    )

    def compute_sales_deltas(signed_df: DataFrame) -> DataFrame:
        flagged_df = _with_catalogue_flags(signed_df, staging)
        valid_df = flagged_df.filter("NOT (unknown_seller OR unknown_product)")
        measures = named_columns(
            item_count="sign",
            sales=(read_money("price") * signed_df.sign).cast(AMOUNT_TYPE),
        )
        return (
            lookup(valid_df, order_months, "order_id")
            .select("month", *measures)
            .fillna(0)
        )

    def deduplicate_with_sign(df: DataFrame, sign: int) -> DataFrame:
        current_df = first_per_key(df, ITEMS.key, CURRENT_ITEMS.order)
        return current_df.selectExpr("*", f"{sign}L AS sign")

    def process_batch(txn: Transaction, history_df: DataFrame) -> None:
        deltas_df = compute_sales_deltas(
            deduplicate_with_sign(history_df, +1).union(
                deduplicate_with_sign(history_df.filter("NOT is_new"), -1)
            )
        )
        run_concurrently(
            txn.spark,
            [
                lambda: update_running_totals(txn, MONTHLY_SALES, deltas_df, "month"),
                lambda: CURRENT_ITEMS.upsert(
                    txn, history_df.filter("is_new").drop("is_new")
                ),
            ],
        )
        txn.notes["basis"] = lookup_fingerprint

    lookup_fingerprint = _fingerprint(
        order_months, staging.ids(PRODUCTS), staging.ids(SELLERS)
    )
    with store.transaction() as txn:
        if txn.notes.get("basis", lookup_fingerprint) != lookup_fingerprint:
            del txn.tables[MONTHLY_SALES]
            stored_items_df = CURRENT_ITEMS.read(txn).selectExpr("*", "1L AS sign")
            update_running_totals(
                txn, MONTHLY_SALES, compute_sales_deltas(stored_items_df), "month"
            )
            txn.notes["basis"] = lookup_fingerprint
    keyed_df = filter_valid_keys(items, ITEMS)
    return create_stateful_store_writer(
        keyed_df, ITEMS.key, store, "track_monthly_sales", process_batch
    )


def _fingerprint(*tables: DataFrame) -> str:
    """Return a checksum of the tables' rows for change detection."""
    hashes = (df.selectExpr(f"xxhash64({i}, *) AS hash") for i, df in enumerate(tables))
    return str(union_all(hashes).selectExpr("sum(hash::decimal(20, 0))").first()[0])


def check_items(
    items: DataFrame, store: TableStore, staging: Staging
) -> DataStreamWriter:
    """Count validation failures per export file and quarantine bad rows with a flag per check."""
    flags = named_columns(
        bad_key=items.order_id.isNull() | read_integer("order_item_id").isNull(),
        bad_price=is_unparseable(read_money, "price"),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        invalid_df = _with_catalogue_flags(batch_df, staging).filter(
            " OR ".join(FAULTS)
        )
        failure_counts_df = txn.append(QUARANTINE, invalid_df).selectExpr(
            SOURCE_FILE,
            *(f"bigint({flag}) AS {flag}_rows" for flag in FAULTS),
            "1L AS faulty_rows",
        )
        row_counts_df = batch_df.selectExpr(SOURCE_FILE, "1L AS row_count")
        counts_df = row_counts_df.unionByName(
            failure_counts_df, allowMissingColumns=True
        ).fillna(0)
        update_running_totals(txn, FAULT_COUNTS, counts_df, SOURCE_FILE)

    return create_store_writer(
        items.select("*", *flags), store, "check_items", process_batch, compact=True
    )
