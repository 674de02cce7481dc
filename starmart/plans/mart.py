"""Query layer for reports: facts with business ids and dates, from a warehouse or from staging.

A report requests the columns it needs, and only those are computed:

* order: ``order_id``, ``order_status``, ``<role>_date``, ``customer_unique_id``, ``delivery_state``
* person: ``customer_city``, ``customer_state`` (delivery location of the person's latest order)
* item: ``order_item_id``, ``price``, ``freight_value``
* product: ``product_id``, ``category`` (in English), ``product_weight_g``
* seller: ``seller_id``, ``seller_city``, ``seller_state``
* payment: ``payment_sequential``, ``payment_type``, ``payment_installments``, ``payment_value``

The star schema stores neither ``delivery_state`` nor the status of a payment's order; reports that
need these must run on staging.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from starmart.errors import SourceError
from starmart.functions.dates import DateRange, date_from_key
from starmart.operators.compare import COPIES
from starmart.operators.frames import named_columns
from starmart.operators.joins import lookup
from starmart.plans import dimensions
from starmart.plans.conformed import get_current_lines, is_sold, get_orders_with_person
from starmart.plans.schema import (
    DATE_ROLES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ITEMS,
    FACT_PAYMENTS,
    MEMBER_DIMENSIONS,
    MONTH_KEY,
    Dimension,
    Fact,
)
from starmart.scratch import materialize
from starmart.sources.staging import Staging
from starmart.sources.store import Snapshot, TableStore

# Metadata published with a build's tables: the staging location and each table's row count.
STAGING_METADATA_KEY = "staging"
ROWS_METADATA_KEY = "rows"

DIMENSION_ATTRIBUTES = {
    DIM_CUSTOMER: {"customer_city", "customer_state"},
    DIM_PRODUCT: {"category", "product_weight_g"},
    DIM_SELLER: {"seller_city", "seller_state"},
}


def _aggregate_to_grain(
    df: DataFrame, grain: Sequence[str], measures: dict
) -> DataFrame:
    return (
        df.groupBy(*grain).agg(*named_columns(**measures))
        if measures
        else df[grain].distinct()
    )


@dataclass(frozen=True, kw_only=True)
class Mart(ABC):
    """Query interface over the facts; :meth:`sold` and :meth:`purchased_in` filter the orders."""

    only_sold: bool = False
    purchases: DateRange | None = None

    def sold(self) -> Self:
        return replace(self, only_sold=True)

    def purchased_in(self, date_range: DateRange) -> Self:
        return replace(self, purchases=date_range)

    def items(self, *columns: str) -> DataFrame:
        """Return the requested columns for each item fact row."""
        return self.facts(FACT_ITEMS, columns)

    def items_per_order(self, *columns: str, **measures: Column | str) -> DataFrame:
        """Aggregate items by order and any requested product or seller columns."""
        return self._per_order(FACT_ITEMS, columns, measures)

    def payments_per_order(self, *columns: str, **measures: Column | str) -> DataFrame:
        """Aggregate payments by order and any requested payment columns."""
        return self._per_order(FACT_PAYMENTS, columns, measures)

    def members(self, dimension: Dimension) -> DataFrame:
        """Return all members of a dimension, ignoring the order filters."""
        df = self._members(dimension)
        return df.withColumnRenamed("product_category_name_english", "category")

    @abstractmethod
    def ids(self, dimension: Dimension) -> DataFrame:
        """Return only the business ids of :meth:`members`."""

    @abstractmethod
    def facts(self, fact: Fact, columns: Sequence[str]) -> DataFrame:
        """Return the requested columns at the grain of ``fact``."""

    @abstractmethod
    def counted(self, fact: Fact, order_columns: Sequence[str] = ()) -> DataFrame:
        """Return order columns like :meth:`facts`, with each row weighted by a ``copies`` count."""

    @abstractmethod
    def _per_order(
        self, fact: Fact, columns: Sequence[str], measures: dict
    ) -> DataFrame: ...

    @abstractmethod
    def _members(self, dimension: Dimension) -> DataFrame: ...


@dataclass(frozen=True)
class StagedMart(Mart):
    """Derives the facts from staging on the fly, without assigning surrogate keys."""

    staging: Staging
    resolved_orders: DataFrame | None = None

    def resolved(self, roles: Sequence[str] = DATE_ROLES) -> Self:
        """Return a copy with orders materialized for these date roles, for reuse across facts."""
        return replace(
            self,
            resolved_orders=materialize(get_orders_with_person(self.staging, roles)),
        )

    def ids(self, dimension: Dimension) -> DataFrame:
        return dimensions.get_member_ids(self.staging, dimension)

    def facts(self, fact: Fact, columns: Sequence[str]) -> DataFrame:
        joined = lookup(self._lines(fact, columns), self.orders(*columns), "order_id")
        return joined.selectExpr(*columns)

    def counted(self, fact: Fact, order_columns: Sequence[str] = ()) -> DataFrame:
        counts = _aggregate_to_grain(
            self._lines(fact, []), ["order_id"], {COPIES: "count(*)"}
        )
        return counts.join(self.orders(*order_columns), "order_id").select(
            *order_columns, COPIES
        )

    def orders(self, *columns: str) -> DataFrame:
        """Return the filtered orders, with or without lines, with at least the given columns."""
        required_columns = (
            {*columns, "purchase_date"} if self.purchases else set(columns)
        )
        orders = self.resolved_orders
        if orders is None:
            orders = get_orders_with_person(
                self.staging, [r for r in DATE_ROLES if f"{r}_date" in required_columns]
            )
        if self.only_sold:
            orders = orders.filter(is_sold())
        if self.purchases:
            orders = orders.filter(self.purchases.holds("purchase_date"))
        if DIMENSION_ATTRIBUTES[DIM_CUSTOMER].intersection(columns):
            orders = lookup(orders, self.members(DIM_CUSTOMER), "customer_unique_id")
        return orders

    def _per_order(
        self, fact: Fact, columns: Sequence[str], measures: dict
    ) -> DataFrame:
        measure_inputs = fact.source.attributes if measures else ()
        lines = self._lines(fact, [*columns, *measure_inputs])
        orders = self.orders(*columns)
        line_columns = [column for column in columns if column in lines.columns]
        summary = _aggregate_to_grain(lines, ["order_id", *line_columns], measures)
        joined = (
            lookup(summary, orders, "order_id")
            if line_columns
            else summary.join(orders, "order_id")
        )
        return joined.selectExpr("order_id", *columns, *measures)

    def _lines(self, fact: Fact, columns: Sequence[str]) -> DataFrame:
        lines = get_current_lines(
            self.staging, fact.source, [*columns, "product_id", "seller_id"]
        )
        if fact is FACT_ITEMS:
            for dimension in (DIM_SELLER, DIM_PRODUCT):
                requested_attributes = DIMENSION_ATTRIBUTES[dimension].intersection(
                    columns
                )
                dimension_df = (
                    self.members(dimension)
                    if requested_attributes
                    else self.ids(dimension)
                )
                lines = lookup(lines, dimension_df, dimension.business_id)
        return lines

    def _members(self, dimension: Dimension) -> DataFrame:
        return dimensions.DIMENSION_BUILDERS[dimension](self.staging)


@dataclass(frozen=True)
class StoredMart(Mart):
    """Reads a published star schema, pruning month partitions and joining only needed dimensions."""

    star: Snapshot

    def ids(self, dimension: Dimension) -> DataFrame:
        return self._members(dimension).select(dimension.business_id)

    def facts(self, fact: Fact, columns: Sequence[str]) -> DataFrame:
        return self._described(fact, columns).selectExpr(*columns)

    def counted(self, fact: Fact, order_columns: Sequence[str] = ()) -> DataFrame:
        return self._described(fact, order_columns).selectExpr(
            *order_columns, f"1L AS {COPIES}"
        )

    def _per_order(
        self, fact: Fact, columns: Sequence[str], measures: dict
    ) -> DataFrame:
        return _aggregate_to_grain(
            self._described(fact, columns), ["order_id", *columns], measures
        )

    def _described(self, fact: Fact, columns: Sequence[str]) -> DataFrame:
        df = self.star.read(fact.name)
        if self.purchases:
            df = df.filter(self.purchases.holds_month_key(MONTH_KEY))
            df = df.filter(self.purchases.holds_date_key("purchase_date_key"))
        for dimension in MEMBER_DIMENSIONS:
            if {dimension.business_id, *DIMENSION_ATTRIBUTES[dimension]}.intersection(
                columns
            ):
                df = lookup(df, self.members(dimension), dimension.key)
        date_columns = {
            f"{role}_date": date_from_key(f"{role}_date_key")
            for role in fact.date_roles
        }
        df = df.withColumns(date_columns)
        required_columns = (
            {*columns, "order_status"} if self.only_sold else set(columns)
        )
        if missing_columns := required_columns.difference(df.columns):
            raise SourceError(
                f"{fact.name} does not keep {sorted(missing_columns)}; run this on staging"
            )
        return df.filter(is_sold()) if self.only_sold else df

    def _members(self, dimension: Dimension) -> DataFrame:
        return self.star.read(dimension.name)


def open_mart(spark: SparkSession, folder: str) -> Mart:
    """Open a mart over ``folder``, which holds either a published warehouse or staging tables."""
    snapshot = TableStore(spark, folder).snapshot()
    if FACT_ITEMS.name in snapshot.tables:
        return StoredMart(snapshot)
    return StagedMart(Staging.open(spark, folder))
