"""Conformed layer between raw staging and the star schema: typed orders, items and payments."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.casts import read_time
from starmart.operators.frames import with_columns_no_inline
from starmart.operators.joins import lookup
from starmart.plans.schema import DATE_ROLES
from starmart.scratch import Materialiser
from starmart.sources.staging import (
    CUSTOMERS,
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Source,
    Staging,
)

# Orders with these statuses remain in the fact tables but do not count as sales.
UNSOLD_STATUSES = ("canceled", "unavailable")


def is_sold() -> Column:
    """Return a predicate for orders that count as sales; a null status yields null (not sold)."""
    return F.expr(f"order_status NOT IN {UNSOLD_STATUSES}")


def cast_source_columns(df: DataFrame, source: Source) -> DataFrame:
    """Apply the source's parsers to its columns that are present in ``df`` and still strings."""
    string_columns = {column for column, dtype in df.dtypes if dtype == "string"}
    return df.withColumns(
        {c: parse(c) for c, parse in source.readers.items() if c in string_columns}
    )


def get_current_lines(
    staging: Staging, source: Source, required_columns: Sequence[str] | None = None
) -> DataFrame:
    """The current items, payments or reviews, typed; unreadable values are null."""
    return cast_source_columns(staging.current(source, required_columns), source)


def get_lines_with_valid_references(
    staging: Staging, source: Source, materialize: Materialiser
) -> DataFrame:
    """Return current lines whose product and seller are staged, if the source references them.

    Orphan ids are computed first. As long as they are few enough to broadcast, the check does not
    shuffle the lines, regardless of the size of the product and seller tables.
    """
    parent_sources = [
        parent for parent in (PRODUCTS, SELLERS) if parent.id in source.attributes
    ]

    def find_orphan_ids(parent: Source) -> DataFrame:
        referenced_ids = staging[source].select(parent.id).dropna().distinct()
        return materialize(
            referenced_ids.join(staging.ids(parent), parent.id, "left_anti")
        )

    lines = get_current_lines(staging, source)
    orphan_ids = run_concurrently(
        staging.spark, [partial(find_orphan_ids, parent) for parent in parent_sources]
    )
    for parent, ids in zip(parent_sources, orphan_ids, strict=True):
        lines = lookup(
            lines.filter(f"{parent.id} IS NOT NULL"), ids, parent.id, "left_anti"
        )
    return lines


def cast_orders(df: DataFrame, roles: Sequence[str] = DATE_ROLES) -> DataFrame:
    """Parse order timestamps into ``<role>_date`` columns; purchase also gets ``purchased_at``."""
    if roles:
        df = with_columns_no_inline(
            df,
            **{f"_{role}": read_time(ORDER_TIMESTAMP_COLUMNS[role]) for role in roles},
        )
    time_exprs = [f"date(_{role}) AS {role}_date" for role in roles]
    if "purchase" in roles:
        time_exprs.append("_purchase AS purchased_at")
    return df.selectExpr("order_id", "customer_id", "order_status", *time_exprs)


def get_current_orders(
    staging: Staging, roles: Sequence[str] = DATE_ROLES
) -> DataFrame:
    """Return one typed row per order. Requesting fewer date roles shuffles fewer columns."""
    required_columns = [
        "order_status",
        *(ORDER_TIMESTAMP_COLUMNS[role] for role in roles),
    ]
    return cast_orders(staging.current(ORDERS, required_columns), roles)


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner-join orders to customers, adding ``customer_unique_id`` and the delivery location."""
    addresses = customers.selectExpr(
        "customer_id",
        "customer_unique_id",
        "customer_city AS delivery_city",
        "customer_state AS delivery_state",
    )
    return lookup(orders, addresses, "customer_id")


def with_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join like :func:`with_customer`, but only to customers with a ``customer_unique_id``."""
    return with_customer(orders, customers.filter("customer_unique_id IS NOT NULL"))


def get_orders_with_person(
    staging: Staging, roles: Sequence[str] = DATE_ROLES
) -> DataFrame:
    """Return the current orders placed by a known person. Only these produce fact rows."""
    return with_person(get_current_orders(staging, roles), staging.current(CUSTOMERS))
