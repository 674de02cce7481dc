"""Rejection reasons for staged items and payments. Every staged row is either loaded or rejected."""

from pyspark.sql import DataFrame

from starmart.functions.casts import read_integer
from starmart.operators.joins import lookup
from starmart.operators.ranking import mark_first_per_key
from starmart.sources.staging import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    SOURCE_FILE,
    Source,
    Staging,
    deduplication_order,
)


def _get_orders_with_person_flag(staging: Staging) -> DataFrame:
    """Return every current order, flagged by whether it resolves to a ``customer_unique_id``."""
    orders = staging.current(ORDERS, ["customer_id"])
    return lookup(orders, staging.current(CUSTOMERS), "customer_id", "left").selectExpr(
        "order_id", "customer_unique_id IS NOT NULL AS _has_person"
    )


def find_rejected_rows(staging: Staging, source: Source) -> DataFrame:
    """Return rejected items or payments with all source columns and the first matching ``reason``."""
    df = mark_first_per_key(
        staging[source].withColumn("_sequence", read_integer(source.sequence)),
        [source.id, "_sequence"],
        deduplication_order([*source.attributes, source.sequence]),
        flag="_current",
    )
    df = lookup(df, _get_orders_with_person_flag(staging), "order_id", "left")
    reject_rules = {
        "bad_key": "order_id IS NULL OR _sequence IS NULL",
        "superseded": "NOT _current",
        "no_order": "_has_person IS NULL",
        "no_person": "NOT _has_person",
    }
    if source is ITEMS:
        for reason, parent in {"no_product": PRODUCTS, "no_seller": SELLERS}.items():
            parent_ids = staging.ids(parent).selectExpr(
                "*", f"true AS _in_{parent.name}"
            )
            df = lookup(df, parent_ids, parent.id, "left")
            reject_rules[reason] = f"_in_{parent.name} IS NULL"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in reject_rules.items()
    )
    classified = df.selectExpr(
        *source.columns, SOURCE_FILE, f"CASE {when_clauses} END AS reason"
    )
    return classified.filter("reason IS NOT NULL")


def quarantine(staging: Staging) -> DataFrame:
    """Union the rejected items and payments, keeping all columns of both sources."""
    items, payments = (
        find_rejected_rows(staging, source).selectExpr(
            f"'{source.table}' AS table_name", "*"
        )
        for source in (ITEMS, PAYMENTS)
    )
    return items.unionByName(payments, allowMissingColumns=True)
