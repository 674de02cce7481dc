"""Build the customer, product, seller and date dimensions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.casts import read_rounded_integer
from starmart.functions.dates import DateRange
from starmart.functions.text import null_if_empty, coalesce_or_unknown
from starmart.operators.frames import named_columns, union_all
from starmart.operators.history import build_scd2_versions
from starmart.operators.joins import lookup
from starmart.operators.keys import hash_key, require_unique_keys, with_sequential_key
from starmart.operators.ranking import first_per_key
from starmart.operators.series import build_calendar, with_calendar_attributes
from starmart.plans.conformed import get_current_orders, get_orders_with_person
from starmart.plans.schema import (
    CALENDAR_SPAN,
    DATE_ROLES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    Dimension,
)
from starmart.scratch import materialize
from starmart.sources.staging import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
    Staging,
)

# English names for the two categories known to be missing from the translation table.
CATEGORY_OVERRIDES = {
    "pc_gamer": "pc_gamer",
    "portateis_cozinha_e_preparadores_de_alimentos": "portable_kitchen_food_preparers",
}

LOCATION = ("customer_city", "customer_state")


def deliveries(orders: DataFrame) -> DataFrame:
    """Select each order's customer ids, delivery location and purchase timestamp."""
    return orders.selectExpr(
        "customer_unique_id",
        "customer_id",
        "delivery_city AS customer_city",
        "delivery_state AS customer_state",
        "purchased_at",
    )


def latest_purchase_first(undated_first: bool = False) -> list[str]:
    """Return the sort order for :func:`deliveries` that ranks a person's current location first.

    Ties are broken by lowest customer id. Null timestamps sort last unless ``undated_first``.
    """
    latest_first = f"purchased_at DESC NULLS {'FIRST' if undated_first else 'LAST'}"
    return [latest_first, "customer_id", *LOCATION]


def get_latest_person_locations(
    orders: DataFrame, undated_first: bool = False
) -> DataFrame:
    """Return one row per person with the delivery location of their latest order."""
    order_by = latest_purchase_first(undated_first)
    latest = first_per_key(deliveries(orders), ["customer_unique_id"], order_by)
    return latest.selectExpr("customer_unique_id", *LOCATION)


def persons(staging: Staging) -> DataFrame:
    """Return every person with a current order, along with their latest location."""
    return get_latest_person_locations(get_orders_with_person(staging, ["purchase"]))


def enrich_products(
    df: DataFrame,
    translations: DataFrame,
    category: Column | str,
    overrides: Mapping[str, str] = CATEGORY_OVERRIDES,
) -> DataFrame:
    """Round product weights to whole grams and add the English category name.

    The name comes from ``translations``, falling back to ``overrides`` and then to unknown.
    """
    override_map = F.create_map(
        *(F.lit(text) for pair in overrides.items() for text in pair)
    )
    return lookup(df, translations, "product_category_name", "left").select(
        "product_id",
        *named_columns(
            product_category_name=coalesce_or_unknown(category),
            product_category_name_english=coalesce_or_unknown(
                "product_category_name_english",
                F.try_element_at(override_map, "product_category_name"),
            ),
            product_weight_g=read_rounded_integer("product_weight_g"),
        ),
    )


def products(
    staging: Staging, overrides: Mapping[str, str] = CATEGORY_OVERRIDES
) -> DataFrame:
    """Return one row per product.

    Empty category names count as missing. A category with several translations uses the maximum.
    """
    translations = (
        staging[TRANSLATIONS]
        .filter("product_category_name_english <> ''")
        .groupBy("product_category_name")
        .agg(
            *named_columns(
                product_category_name_english="max(product_category_name_english)"
            )
        )
    )
    category = null_if_empty("product_category_name")
    return enrich_products(staging.current(PRODUCTS), translations, category, overrides)


def sellers(staging: Staging) -> DataFrame:
    """Return one row per seller, including sellers with no sales."""
    return staging.current(SELLERS).selectExpr(*SELLERS.columns)


DIMENSION_BUILDERS = {DIM_CUSTOMER: persons, DIM_PRODUCT: products, DIM_SELLER: sellers}


def get_member_ids(staging: Staging, dimension: Dimension) -> DataFrame:
    """Return a dimension's business ids without computing its attributes."""
    if dimension is DIM_CUSTOMER:
        buyer_ids = (
            staging.current(ORDERS, ["customer_id"]).select("customer_id").distinct()
        )
        customers_with_orders = staging.current(CUSTOMERS).join(
            buyer_ids, "customer_id"
        )
        return customers_with_orders.select("customer_unique_id").dropna().distinct()
    return staging.ids({DIM_PRODUCT: PRODUCTS, DIM_SELLER: SELLERS}[dimension])


def assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, folder: str | None = None
) -> DataFrame:
    """Add gapless surrogate keys to dimension members, materializing sorted rows in ``folder``."""
    return with_sequential_key(members, dimension.business_id, dimension.key, folder)


def build_extended_calendar(
    staging: Staging, date_range: DateRange = CALENDAR_SPAN
) -> DataFrame:
    """Build a calendar for ``date_range`` plus any current order dates outside it.

    The additional dates are flagged with ``is_extension``.
    """
    dates = F.array(*(f"{role}_date" for role in DATE_ROLES))
    order_dates = get_current_orders(staging).select(
        F.explode(dates).alias("full_date")
    )
    extension = with_calendar_attributes(
        order_dates.filter(~date_range.holds("full_date")).distinct()
    )
    calendar = build_calendar(staging.spark, date_range).unionByName(extension)
    return calendar.withColumn("is_extension", ~date_range.holds("full_date"))


def build_location_history(staging: Staging) -> DataFrame:
    """Build SCD2 location history per person. The first order to a new location starts a version."""
    dated_deliveries = deliveries(get_orders_with_person(staging, ["purchase"])).filter(
        "purchased_at IS NOT NULL"
    )
    observations = first_per_key(
        dated_deliveries, ["customer_unique_id", "purchased_at"], ["customer_id"]
    )
    return build_scd2_versions(
        observations, "customer_unique_id", "purchased_at", LOCATION
    )


def build_stable_keys(staging: Staging) -> DataFrame:
    """Build a hash key per dimension member, independent of other rows. Raise on a collision."""
    members = union_all(
        get_member_ids(staging, dimension).selectExpr(
            f"'{dimension.name.removeprefix('dim_')}' AS dimension",
            f"{dimension.business_id} AS business_id",
        )
        for dimension in DIMENSION_BUILDERS
    )
    keys = materialize(
        members.withColumn("stable_key", hash_key("dimension", "business_id"))
    )
    require_unique_keys(keys, "dimension", "stable_key")
    return keys
