"""Report entry points. Each runs on a folder of input tables or on a store loaded from them."""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.weather import HOURLY_TABLE, get_latest_readings
from starmart.plans.mart import open_mart
from starmart.reports import (
    buyers,
    deliveries,
    estimates,
    payments,
    products,
    sales,
    weather,
)
from starmart.reports.sales import REPORT_MONTHS
from starmart.scratch import materialize
from starmart.sources import weather as feed
from starmart.sources.staging import Staging
from starmart.sources.store import TableStore, open_store


def monthly_sales_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and month-over-month change per report month, including months with no sales."""
    return sales.monthly_sales_series(open_mart(spark, folder), REPORT_MONTHS).orderBy(
        "month"
    )


def seller_monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled monthly sales and month-over-month percent change for each seller."""
    series = sales.monthly_sales_series(
        open_mart(spark, folder), REPORT_MONTHS, "seller_id"
    )
    return series.drop("absolute_change")


def top_categories_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-selling categories of each year; ties share a rank."""
    return sales.top_categories(open_mart(spark, folder))


def top_products_per_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's five best-selling products of each year; ties share a rank."""
    return sales.top_products(open_mart(spark, folder))


def sales_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales, orders and buyers overall and by year, quarter, month and weekday."""
    return sales.calendar_rollup(open_mart(spark, folder))


def daily_items_by_date_role(spark: SparkSession, folder: str) -> DataFrame:
    """Count items per calendar day for each of the five date roles."""
    return sales.items_by_date_role(open_mart(spark, folder))


def item_sales_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalise the star schema to one wide row per item, for tools that cannot join."""
    return sales.denormalise_items(open_mart(spark, folder))


def late_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of orders delivered after their estimated delivery date."""
    return deliveries.late_rate(open_mart(spark, folder))


def late_rate_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late delivery rate by seller state and customer state. Requires staging tables."""
    return deliveries.late_rate_by_route(open_mart(spark, folder))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per seller with sales, buyers, cancellations and on-time performance."""
    return deliveries.seller_scorecard(open_mart(spark, folder))


def delivery_stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return approval, handling and transit durations in days, per purchase month."""
    return deliveries.stage_durations(open_mart(spark, folder))


def open_orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count undelivered and overdue orders at the end of every calendar day."""
    return deliveries.open_orders(open_mart(spark, folder))


def review_score_by_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise review scores by delivery delay. Requires staging tables."""
    return deliveries.review_scores(Staging.open(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly buyer retention for each first-purchase-month cohort."""
    return buyers.cohort_retention(open_mart(spark, folder))


def sales_by_state_then_and_now(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales by historical and current (SCD type 1) customer state. Requires staging tables."""
    return buyers.sales_by_state(open_mart(spark, folder))


def product_sales_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by sales, with cumulative shares."""
    return products.sales_concentration(open_mart(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return products.co_purchased_pairs(open_mart(spark, folder))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components in the graph of repeatedly co-purchased products."""
    return products.find_product_families(open_mart(spark, folder))


def order_drill_across(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile billed and paid amounts, with one row per order in either fact table."""
    return payments.order_balances(open_mart(spark, folder))


def fan_out_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much a direct join of items and payments would inflate row counts and amounts."""
    return payments.join_fan_out_impact(open_mart(spark, folder))


def payment_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly share of paid value and installments by payment type. Requires staging tables."""
    return payments.monthly_payment_mix(open_mart(spark, folder))


def payment_allocation_to_items(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate payments to items, exact to the cent, so they can be summed by product or seller."""
    return payments.allocate_payments_to_items(open_mart(spark, folder))


def approx_buyers_by_period(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per category and period from monthly sketches saved to a store."""
    sketches = estimates.monthly_buyer_sketches(open_mart(spark, folder))
    with open_store(spark, target).transaction() as txn:
        stored_sketches = txn.replace(estimates.BUYER_SKETCHES, sketches)
    return estimates.buyers_by_period(stored_sketches)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of the prices in each category."""
    return estimates.price_quantiles(open_mart(spark, folder))


def weather_hourly_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently loaded reading for each site and hour."""
    store = TableStore(spark, folder)
    if store.latest_version():
        return get_latest_readings(store)
    return feed.latest_readings(feed.read_deliveries_from_folder(spark, folder))


def weather_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the latest readings per site and local day."""
    return weather.daily_summary(weather_hourly_latest(spark, folder))


def weather_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps in each site's hourly temperature readings."""
    return weather.coverage_gaps(weather_hourly_latest(spark, folder))


def weather_revisions_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise temperature revisions by forecast lead time in days."""
    store = TableStore(spark, folder)
    if store.latest_version():
        return weather.revisions_by_lead(
            store.read(HOURLY_TABLE), get_latest_readings(store)
        )
    loads = materialize(
        feed.get_latest_valid_loads(feed.read_deliveries_from_folder(spark, folder))
    )
    latest_readings = feed.get_latest_per_hour(feed.get_candidate_hourly_rows(loads))
    return weather.revisions_by_lead(feed.explode_hourly_rows(loads), latest_readings)


def daily_sales_with_weather(
    spark: SparkSession, folder: str, weather_folder: str | None = None
) -> DataFrame:
    """Join daily sales to daily weather aggregated across all sites."""
    latest_readings = weather_hourly_latest(spark, weather_folder or folder)
    return weather.sales_with_weather(open_mart(spark, folder), latest_readings)
