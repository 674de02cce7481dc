"""Sales reports over time. Sales are the item prices of sold orders, excluding freight."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import DateRange, month_start
from starmart.functions.measures import AMOUNT_TYPE, percent, total
from starmart.operators.frames import named_columns
from starmart.operators.ranking import top_k_per_group
from starmart.operators.series import (
    build_calendar,
    fill_missing_months,
    with_calendar_role,
)
from starmart.plans.mart import Mart
from starmart.plans.schema import CALENDAR_SPAN, DATE_ROLES

# The months with complete data; the shop's first and last months are partial.
REPORT_MONTHS = DateRange(date(2017, 1, 1), date(2018, 8, 31))

ROLE_DATES = tuple(f"{role}_date" for role in DATE_ROLES)

# Calendar level -> (grouping expression, date format of the period label).
ROLLUP_LEVELS = {
    "year": ("year(purchase_date)", "yyyy"),
    "quarter": ("trunc(purchase_date, 'quarter')", "yyyy-'Q'Q"),
    "month": ("trunc(purchase_date, 'month')", "yyyy-MM"),
    "weekday": ("weekday(purchase_date)", "EEEE"),
}


def monthly_sales_series(mart: Mart, months: DateRange, *group_cols: str) -> DataFrame:
    """Return ``sales`` and ``previous_sales`` for every month, overall or per group with sales."""
    items = (
        mart.sold().purchased_in(months).items(*group_cols, "purchase_date", "price")
    )
    by_month = items.groupBy(
        *group_cols, *named_columns(month=month_start("purchase_date"))
    )
    series = fill_missing_months(
        by_month.agg(*named_columns(sales=total("price"))), "sales", months, group_cols
    )
    return series.select(
        "*",
        *named_columns(
            absolute_change=f"CAST(sales - previous_sales AS {AMOUNT_TYPE})",
            percent_change=percent("sales - previous_sales", "previous_sales"),
        ),
    )


def _aggregate_yearly_sales(mart: Mart, *group_cols: str) -> DataFrame:
    """Aggregate ``item_count`` and ``sales`` by purchase year and group, excluding null prices."""
    items = (
        mart.sold()
        .purchased_in(CALENDAR_SPAN)
        .items(*group_cols, "purchase_date", "price")
    )
    return (
        items.filter("price IS NOT NULL")
        .groupBy(*named_columns(year="year(purchase_date)"), *group_cols)
        .agg(*named_columns(item_count="count(*)", sales=total("price")))
    )


def top_categories(mart: Mart, k: int = 5) -> DataFrame:
    """Return the top ``k`` categories by sales per year, with ties, sorted by year, rank and name."""
    sales = _aggregate_yearly_sales(mart, "category").drop("item_count")
    return top_k_per_group(sales, ["year"], "sales", k).orderBy(
        "year", "position", "category"
    )


def top_products(mart: Mart, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by sales per seller and year, with ties."""
    sales = _aggregate_yearly_sales(mart, "seller_id", "product_id")
    product_sales = sales.selectExpr(
        "seller_id", "year", "product_id", "item_count", "sales"
    )
    return top_k_per_group(product_sales, ["seller_id", "year"], "sales", k)


def calendar_rollup(mart: Mart) -> DataFrame:
    """Aggregate items, orders, exact distinct buyers and amounts, overall and per calendar level."""
    orders = (
        mart.sold()
        .purchased_in(CALENDAR_SPAN)
        .items_per_order(
            "customer_unique_id",
            "purchase_date",
            items="count(*)",
            sales="sum(price)",
            freight="sum(freight_value)",
        )
        .selectExpr(
            "*",
            *(
                f"{group_expr} AS {level}"
                for level, (group_expr, _) in ROLLUP_LEVELS.items()
            ),
        )
    )
    measures = {
        "item_count": "sum(items)",
        "order_count": "count(*)",
        "buyer_count": "count(DISTINCT customer_unique_id)",
        "sales": total("sales"),
        "freight": total("freight"),
    }
    periods = orders.groupingSets(
        [[], *([level] for level in ROLLUP_LEVELS)], *ROLLUP_LEVELS
    ).agg(*named_columns(first_day="min(purchase_date)", **measures))
    labels = (
        F.when(
            periods[level].isNotNull(),
            F.array(F.lit(level), F.date_format("first_day", fmt)),
        )
        for level, (_, fmt) in ROLLUP_LEVELS.items()
    )
    labelled = periods.withColumn("label", F.coalesce(*labels, F.lit(["all", "all"])))
    return labelled.selectExpr("label[0] AS level", "label[1] AS period", *measures)


def items_by_date_role(mart: Mart) -> DataFrame:
    """Count the items purchased, approved, shipped, delivered and due on each calendar day."""
    count_cols = (
        "purchased_items",
        "approved_items",
        "shipped_items",
        "delivered_items",
        "due_items",
    )
    orders = mart.items_per_order(*ROLE_DATES, items="count(*)")
    daily_counts = (
        orders.select(
            "items", F.posexplode(F.array(*ROLE_DATES)).alias("role", "full_date")
        )
        .filter(CALENDAR_SPAN.holds("full_date"))
        .groupBy("full_date")
        .agg(
            *named_columns(
                **{
                    c: f"sum(items) FILTER (WHERE role = {i})"
                    for i, c in enumerate(count_cols)
                }
            )
        )
    )
    return (
        build_calendar(orders.sparkSession, CALENDAR_SPAN)
        .join(F.broadcast(daily_counts), "full_date", "left")
        .selectExpr(
            "full_date", "is_weekend", *(f"coalesce({c}, 0) AS {c}" for c in count_cols)
        )
    )


def denormalise_items(mart: Mart) -> DataFrame:
    """Return each item with customer location, category, seller state and a column per date role."""
    item_cols = ["order_id", "order_item_id", "order_status", "price"]
    dimension_cols = ["customer_city", "customer_state", "category", "seller_state"]
    calendar_cols = {
        "purchase_week": "week_of_year",
        "approved_day_name": "day_name",
        "shipped_is_weekend": "is_weekend",
        "delivered_day": "full_date",
        "estimated_date": "full_date",
    }
    items = mart.items(*item_cols, *dimension_cols, *ROLE_DATES)
    for role_date, (alias, attribute) in zip(
        ROLE_DATES, calendar_cols.items(), strict=True
    ):
        items = with_calendar_role(
            items, CALENDAR_SPAN, role_date, **{alias: attribute}
        )
    wide_df = items.selectExpr(*item_cols, *dimension_cols, *calendar_cols)
    return wide_df.withColumnRenamed("delivered_day", "delivered_date")
