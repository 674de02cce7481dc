"""Build fact tables by joining typed lines to their orders and dimension surrogate keys.

Items, payments and reviews have separate fact tables, because joining them would cause fan-out.
Unmatched lines are dropped; ``starmart.quality.rejects`` reports them with a reason.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starmart.functions.dates import date_key, month_key
from starmart.functions.text import is_blank
from starmart.operators.frames import named_columns
from starmart.operators.joins import lookup
from starmart.plans.schema import (
    DATE_ROLES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ITEMS,
    FACT_PAYMENTS,
    MONTH_KEY,
    Dimension,
    Fact,
)
from starmart.sources.store import TableReader

# A function that joins lines to their orders on a key column, such as ``lookup``.
Join = Callable[[DataFrame, DataFrame, str], DataFrame]


def with_dimension_key(
    df: DataFrame, dimension: Dimension, tables: TableReader
) -> DataFrame:
    """Look up the dimension's surrogate key by business id, dropping unmatched rows."""
    keys = tables(dimension.name).selectExpr(dimension.business_id, dimension.key)
    return lookup(df, keys, dimension.business_id)


def with_date_keys(df: DataFrame) -> DataFrame:
    """Replace each ``<role>_date`` column in ``df`` with ``<role>_date_key``."""
    date_columns = {f"{role}_date" for role in DATE_ROLES}
    return df.select(
        *(date_key(c).alias(f"{c}_key") if c in date_columns else c for c in df.columns)
    )


def resolve_order_keys(
    orders: DataFrame, tables: TableReader, roles: Sequence[str] = DATE_ROLES
) -> DataFrame:
    """Return each order's id, customer key, status and date keys.

    The result can be reused as the ``orders`` argument of several fact builders.
    """
    if DIM_CUSTOMER.key not in orders.columns:
        orders = with_dimension_key(with_date_keys(orders), DIM_CUSTOMER, tables)
    return orders.selectExpr(
        "order_id",
        "customer_key",
        "order_status",
        *(f"{role}_date_key" for role in roles),
    )


def _with_order(
    lines: DataFrame,
    orders: DataFrame,
    tables: TableReader,
    roles: Sequence[str],
    join: Join = lookup,
) -> DataFrame:
    """Join lines to their orders, resolving keys once per order before the join fans out."""
    return join(lines, resolve_order_keys(orders, tables, roles), "order_id")


def _select_fact_columns(df: DataFrame, fact: Fact) -> DataFrame:
    return df.selectExpr(*(name for name in fact.schema.names if name != MONTH_KEY))


def item_fact(
    items: DataFrame, orders: DataFrame, tables: TableReader, join: Join = lookup
) -> DataFrame:
    """Return one row per item with a matching order (any status), person, product and seller."""
    keyed_items = with_dimension_key(
        with_dimension_key(items, DIM_SELLER, tables), DIM_PRODUCT, tables
    )
    joined = _with_order(keyed_items, orders, tables, FACT_ITEMS.date_roles, join)
    return _select_fact_columns(joined, FACT_ITEMS)


def payment_fact(
    payments: DataFrame, orders: DataFrame, tables: TableReader, join: Join = lookup
) -> DataFrame:
    """Return one row per payment with a matching order and person, even if it has no items."""
    joined = _with_order(payments, orders, tables, FACT_PAYMENTS.date_roles, join)
    return _select_fact_columns(joined, FACT_PAYMENTS)


def build_review_fact(
    reviews: DataFrame, orders: DataFrame, tables: TableReader
) -> DataFrame:
    """Return one row per review with a matching order and person.

    The comment text is dropped before the join.
    """
    projected_reviews = reviews.select(
        "review_id",
        "order_id",
        "review_score",
        *named_columns(
            review_date_key=date_key("review_created_at"),
            has_comment=~is_blank("review_comment"),
        ),
    )
    return _with_order(projected_reviews, orders, tables, ["purchase"]).selectExpr(
        "review_id",
        "order_id",
        "customer_key",
        "purchase_date_key",
        "review_date_key",
        "review_score",
        "has_comment",
    )


FACT_BUILDERS = {FACT_ITEMS: item_fact, FACT_PAYMENTS: payment_fact}


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Add the month key and rebalance for writing, splitting large months and merging small ones."""
    return df.withColumn(MONTH_KEY, month_key("purchase_date_key")).hint(
        "rebalance", MONTH_KEY
    )


def cluster_fact_rows(df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    """Sort the output of :func:`rebalance_by_month` for data skipping, in place of indexes.

    A filter on the purchase date prunes month partitions, and one on ``cluster_by`` skips row
    groups within them.
    """
    return df.sortWithinPartitions(MONTH_KEY, *cluster_by)
