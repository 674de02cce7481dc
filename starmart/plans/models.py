"""Alternative build of the star schema as unconstrained models over all staged rows.

The main build deduplicates rows and applies fallbacks for empty strings. The models do neither, so
staging data quality issues propagate to them, where declared tests and build diffs detect them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from starmart.operators.compare import COPIES
from starmart.operators.frames import named_columns
from starmart.operators.joins import fan_out, lookup
from starmart.operators.series import build_calendar
from starmart.plans import facts
from starmart.plans.conformed import (
    cast_source_columns,
    cast_orders,
    with_customer,
    with_person,
)
from starmart.plans.dimensions import (
    enrich_products,
    assign_surrogate_keys,
    get_latest_person_locations,
)
from starmart.plans.schema import (
    CALENDAR_SPAN,
    DATE_ROLES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ITEMS,
    FACT_PAYMENTS,
    Dimension,
    Fact,
)
from starmart.sources.staging import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
    Staging,
)
from starmart.sources.store import TableReader


def persons(staging: Staging) -> DataFrame:
    """Return each person's latest location.

    Undated orders rank as the latest, and customers with no person ID collapse into one member.
    """
    orders = with_customer(
        cast_orders(staging[ORDERS], ["purchase"]), staging[CUSTOMERS]
    )
    return get_latest_person_locations(orders, undated_first=True)


def products(staging: Staging) -> DataFrame:
    """Return one row per product row and matching translation row, preserving empty names."""
    translations = staging[TRANSLATIONS].selectExpr(*TRANSLATIONS.columns)
    return enrich_products(staging[PRODUCTS], translations, "product_category_name")


def sellers(staging: Staging) -> DataFrame:
    return staging[SELLERS].selectExpr(*SELLERS.columns)


MEMBERS = {DIM_CUSTOMER: persons, DIM_PRODUCT: products, DIM_SELLER: sellers}


def _prepare_orders(staging: Staging, date_roles: Sequence[str]) -> DataFrame:
    return with_person(cast_orders(staging[ORDERS], date_roles), staging[CUSTOMERS])


@dataclass(frozen=True)
class Model:
    """A table definition: its name, build function and upstream model dependencies."""

    name: str
    build: Callable[[Staging, TableReader], DataFrame]
    depends_on: tuple[str, ...] = ()


def _dimension_model(dimension: Dimension) -> Model:
    return Model(
        dimension.name,
        lambda staging, _: assign_surrogate_keys(
            MEMBERS[dimension](staging), dimension
        ),
    )


def _fact_model(fact: Fact, *dimensions: Dimension) -> Model:
    def build(staging: Staging, tables: TableReader) -> DataFrame:
        lines = cast_source_columns(staging[fact.source], fact.source)
        join = partial(fan_out, crowded=staging.crowded_orders)
        return facts.FACT_BUILDERS[fact](
            lines, _prepare_orders(staging, fact.date_roles), tables, join
        )

    return Model(fact.name, build, tuple(dimension.name for dimension in dimensions))


MODELS = (
    Model(
        DIM_DATE.name, lambda staging, _: build_calendar(staging.spark, CALENDAR_SPAN)
    ),
    _dimension_model(DIM_CUSTOMER),
    _dimension_model(DIM_PRODUCT),
    _dimension_model(DIM_SELLER),
    _fact_model(FACT_ITEMS, DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER),
    _fact_model(FACT_PAYMENTS, DIM_CUSTOMER),
)


def count_order_matches(staging: Staging, columns: Sequence[str] = ()) -> DataFrame:
    """Count the order rows eligible for fact joins, grouped by ``order_id`` and ``columns``."""
    date_roles = [role for role in DATE_ROLES if f"{role}_date" in columns]
    return _count_matches(_prepare_orders(staging, date_roles), "order_id", *columns)


def _count_matches(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(*named_columns(_matches="count(*)"))


def build_counted_fact(
    staging: Staging, fact: Fact, order_counts: DataFrame
) -> DataFrame:
    """Build a fact model without surrogate keys, representing join fan-out as a ``copies`` count.

    ``order_counts`` comes from :func:`count_order_matches`. Duplicate products and sellers are also
    aggregated before the joins, so audit cost scales with staging size regardless of fan-out.
    """
    lookup_dfs = [order_counts]
    if fact is FACT_ITEMS:
        members_by_key = {
            "seller_id": sellers(staging),
            "product_id": products(staging),
        }
        lookup_dfs[:0] = [
            _count_matches(members, key) for key, members in members_by_key.items()
        ]
    fact_df = cast_source_columns(staging[fact.source], fact.source).selectExpr(
        "*", f"1L AS {COPIES}"
    )
    for match_counts in lookup_dfs:
        fact_df = lookup(fact_df, match_counts, match_counts.columns[0]).selectExpr(
            f"* EXCEPT ({COPIES}, _matches)", f"{COPIES} * _matches AS {COPIES}"
        )
    return fact_df
