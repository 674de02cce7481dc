"""Forecast category sales top-down: fit a trend to total sales and allocate it by recent share.

Monthly sales in a single category are too sparse to fit a separate trend.
"""

from collections.abc import Mapping
from datetime import date
from itertools import combinations
from statistics import median

from pyspark.sql import DataFrame

from starmart.functions.dates import DateRange, month_start, calendar_months_between
from starmart.functions.measures import total
from starmart.operators.frames import named_columns
from starmart.plans.mart import Mart
from starmart.scratch import materialize

HISTORY = DateRange(date(2017, 1, 1), date(2018, 5, 31))
HORIZON = DateRange(date(2018, 6, 1), date(2018, 8, 31))

# Exponential decay factor: the weight of a month's shares relative to the following month's.
SHARE_DECAY = 0.9


def fit_theil_sen_trend(totals: Mapping[int, float]) -> tuple[float, float]:
    """Return the intercept and slope of the Theil-Sen line, which is robust to an outlier month."""
    slopes = [(totals[b] - totals[a]) / (b - a) for a, b in combinations(totals, 2)]
    slope = median(slopes or [0.0])
    return (
        median([value - slope * offset for offset, value in totals.items()] or [0.0]),
        slope,
    )


def forecast(
    mart: Mart, history: DateRange = HISTORY, horizon: DateRange = HORIZON
) -> DataFrame:
    """Return monthly forecast and actual sales over ``horizon`` per category sold in ``history``."""
    sales_mart = mart.sold().purchased_in(DateRange(history.first, horizon.last))
    month_offset = calendar_months_between(f"DATE '{history.last}'", "month")
    monthly_sales = materialize(
        sales_mart.items("category", "purchase_date", "price")
        .groupBy("category", *named_columns(month=month_start("purchase_date")))
        .agg(*named_columns(actual_sales=total("price")))
    )
    historical_sales = monthly_sales.filter(history.holds("month")).select(
        "category",
        *named_columns(step=month_offset, sales="greatest(double(actual_sales), 0)"),
    )
    shop_sales = historical_sales.groupBy("step").agg(
        *named_columns(shop_sales="sum(sales)")
    )
    # Safe to collect: one row per month of history, regardless of data volume.
    totals = {
        row.step: row.shop_sales for row in shop_sales.collect() if row.shop_sales
    }
    intercept, slope = fit_theil_sen_trend(totals)
    weight_expr = f"pow({SHARE_DECAY}, -step) / {sum(SHARE_DECAY**-offset for offset in totals) or 1}D"
    months_expr = f"explode(sequence(DATE '{horizon.first}', DATE '{horizon.last}', INTERVAL 1 MONTH))"
    return (
        historical_sales.join(shop_sales, "step")
        .groupBy("category")
        .agg(
            *named_columns(
                share=f"coalesce(sum(try_divide(sales, shop_sales) * {weight_expr}), 0)"
            )
        )
        .selectExpr("*", f"{months_expr} AS month")
        .join(monthly_sales, ["category", "month"], "left")
        .withColumn("step", month_offset)
        .selectExpr(
            "category",
            "month",
            "coalesce(actual_sales, 0) AS actual_sales",
            f"share * greatest({intercept}D + {slope}D * step, 0) AS forecast_sales",
        )
    )
