"""Build individual star schema tables from a folder of staging tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.concurrency import run_concurrently
from starmart.plans import dimensions, facts
from starmart.plans.conformed import get_current_lines, get_orders_with_person
from starmart.plans.dimensions import assign_surrogate_keys
from starmart.plans.schema import (
    DATE_ROLES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    Dimension,
)
from starmart.scratch import materialize
from starmart.sources.staging import ITEMS, PAYMENTS, REVIEWS, Staging
from starmart.sources.store import TableReader


def dim_date_extended(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar extended with out-of-range order dates, so that all date keys resolve."""
    return dimensions.build_extended_calendar(Staging.open(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per person with an order, using the location of their latest order."""
    return assign_surrogate_keys(
        dimensions.persons(Staging.open(spark, folder)), DIM_CUSTOMER
    )


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per product, with its English category and its weight in whole grams."""
    return assign_surrogate_keys(
        dimensions.products(Staging.open(spark, folder)), DIM_PRODUCT
    )


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per seller, with consecutive surrogate keys."""
    return assign_surrogate_keys(
        dimensions.sellers(Staging.open(spark, folder)), DIM_SELLER
    )


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return SCD Type 2 history: one row per person and period with the same order location."""
    return dimensions.build_location_history(Staging.open(spark, folder))


def stable_hash_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return surrogate keys for persons, products and sellers that are stable across reloads."""
    return dimensions.build_stable_keys(Staging.open(spark, folder))


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order item: three dimension keys, five date keys and decimal amounts."""
    staging = Staging.open(spark, folder)
    orders, key_tables = _build_orders_and_keys(
        staging, DATE_ROLES, DIM_PRODUCT, DIM_SELLER
    )
    return facts.item_fact(get_current_lines(staging, ITEMS), orders, key_tables)


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per payment, kept separate from the items to avoid join fan-out."""
    staging = Staging.open(spark, folder)
    orders, key_tables = _build_orders_and_keys(staging, ["purchase"])
    return facts.payment_fact(get_current_lines(staging, PAYMENTS), orders, key_tables)


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per review, with its score and whether it has a comment."""
    staging = Staging.open(spark, folder)
    orders, key_tables = _build_orders_and_keys(staging, ["purchase"])
    return facts.build_review_fact(
        get_current_lines(staging, REVIEWS), orders, key_tables
    )


def _build_orders_and_keys(
    staging: Staging, date_roles: Sequence[str], *extra_dims: Dimension
) -> tuple[DataFrame, TableReader]:
    """Return orders with person IDs, and surrogate key lookups for customers and ``extra_dims``.

    A standalone fact needs no dimension attributes, so keys are assigned to the business IDs alone.
    """
    key_tables: dict[str, DataFrame] = {}

    def assign_keys(dimension: Dimension, ids: DataFrame) -> None:
        key_tables[dimension.name] = assign_surrogate_keys(ids, dimension)

    def resolve_orders() -> DataFrame:
        orders = materialize(get_orders_with_person(staging, date_roles))
        assign_keys(DIM_CUSTOMER, orders.select(DIM_CUSTOMER.business_id).distinct())
        return orders

    key_tasks = [
        partial(assign_keys, dim, dimensions.get_member_ids(staging, dim))
        for dim in extra_dims
    ]
    orders, *_ = run_concurrently(staging.spark, [resolve_orders, *key_tasks])
    return orders, key_tables.__getitem__
