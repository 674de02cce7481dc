"""Product reports: sales concentration and market basket analysis."""

from pyspark.sql import DataFrame

from starmart.functions.measures import AMOUNT_TYPE, percent, total
from starmart.operators.baskets import (
    find_frequent_pairs,
    find_spanning_edges,
    with_degrees,
)
from starmart.operators.components import connected_components
from starmart.operators.frames import named_columns
from starmart.operators.joins import lookup
from starmart.operators.numbering import with_global_row_number
from starmart.plans.mart import Mart
from starmart.plans.schema import DIM_PRODUCT


def sales_concentration(mart: Mart) -> DataFrame:
    """Rank sold products by descending sales, with cumulative sales and percent of the total."""
    product_sales = (
        mart.sold()
        .items("product_id", "price")
        .filter("price IS NOT NULL")
        .groupBy("product_id")
        .agg(*named_columns(sales=total("price")))
    )
    sort_order = [product_sales.sales.desc(), "product_id"]
    ranked = with_global_row_number(
        product_sales, sort_order, "position", running_totals={"reached": "sales"}
    )
    return ranked.withColumn("whole", ranked.agg(total("sales")).scalar()).select(
        "product_id",
        "sales",
        "position",
        *named_columns(
            cumulative_sales=f"CAST(reached AS {AMOUNT_TYPE})",
            cumulative_percent=percent("reached", "whole"),
        ),
    )


def _build_baskets(mart: Mart) -> DataFrame:
    return with_degrees(
        mart.sold().items_per_order("product_id").toDF("basket", "member")
    )


def co_purchased_pairs(mart: Mart) -> DataFrame:
    """Find product pairs in at least two sold orders. ``lift`` > 1 means more often than chance."""
    baskets = _build_baskets(mart)
    order_count = baskets.selectExpr("count(DISTINCT basket)").scalar()
    return (
        find_frequent_pairs(baskets)
        .toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn("orders", order_count)
        .selectExpr(
            "* EXCEPT (orders)",
            "double(pair_orders) * orders / (double(orders_a) * orders_b) AS lift",
        )
    )


def find_product_families(mart: Mart) -> DataFrame:
    """Group all products into families: the connected components of :func:`co_purchased_pairs`."""
    components = connected_components(find_spanning_edges(_build_baskets(mart))).toDF(
        "product_id", "family_id"
    )
    non_root_counts = components.groupBy("family_id").agg(
        *named_columns(others="count(*)")
    )
    product_families = (
        mart.ids(DIM_PRODUCT)
        .join(components, "product_id", "left")
        .selectExpr("product_id", "coalesce(family_id, product_id) AS family_id")
    )
    return lookup(product_families, non_root_counts, "family_id", "left").selectExpr(
        "product_id", "family_id", "1 + coalesce(others, 0) AS family_size"
    )
