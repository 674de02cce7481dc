"""Weather reports.

``latest_readings`` has one row per site and hour; ``all_readings`` has the rows of every load.
"""

from pyspark.sql import DataFrame

from starmart.functions.measures import total
from starmart.operators.frames import named_columns
from starmart.operators.joins import lookup
from starmart.plans.mart import Mart
from starmart.sources.weather import HOUR_KEY


def daily_summary(latest_readings: DataFrame) -> DataFrame:
    """Aggregate temperature, humidity and precipitation per site and local day."""
    return latest_readings.groupBy(
        "site", *named_columns(local_date="date(observed_at)")
    ).agg(
        *named_columns(
            hour_count="count(*)",
            min_temperature_c="min(temperature_c)",
            max_temperature_c="max(temperature_c)",
            mean_temperature_c="avg(temperature_c)",
            mean_humidity_pct="avg(humidity_pct)",
            precipitation_mm="sum(precipitation_mm)",
            rainy_hours="count_if(precipitation_mm > 0)",
        )
    )


def coverage_gaps(latest_readings: DataFrame) -> DataFrame:
    """Find ranges of missing wall-clock hours between each site's consecutive temperature readings.

    Each day's covered hours are packed into a bitmask, so the window function that finds the
    previous covered hour processes only one row per site and day.
    """
    daily_coverage = (
        latest_readings.filter("temperature_c IS NOT NULL")
        .groupBy("site", *named_columns(midnight="unix_date(date(observed_at)) * 24L"))
        .agg(*named_columns(bits="bit_or(shiftleft(1, hour(observed_at)))"))
        .selectExpr(
            "site",
            "midnight",
            "filter(sequence(midnight, midnight + 23), (hour, n) -> getbit(bits, n) = 1) AS hours",
        )
        .selectExpr(
            "*",
            "lag(array_max(hours)) OVER (PARTITION BY site ORDER BY midnight) AS eve",
        )
    )
    epoch = "TIMESTAMP_NTZ '1970-01-01'"
    return (
        daily_coverage.selectExpr("*", "posexplode(hours) AS (n, hour)")
        .selectExpr("site", "hour", "IF(n = 0, eve, hours[n - 1]) AS previous")
        .filter("hour - previous > 1")
        .selectExpr(
            "site",
            f"timestampadd(HOUR, previous + 1, {epoch}) AS gap_start",
            f"timestampadd(HOUR, hour - 1, {epoch}) AS gap_end",
            "hour - previous - 1 AS missing_hours",
        )
    )


def revisions_by_lead(all_readings: DataFrame, latest_readings: DataFrame) -> DataFrame:
    """Compare each hour's earlier temperatures with its latest, grouped by forecast lead days."""
    final_temperatures = latest_readings.filter("temperature_c IS NOT NULL").selectExpr(
        *HOUR_KEY,
        "struct(source_file, entry_index) AS final_entry",
        "temperature_c AS final_c",
    )
    fetch_date_expr = (
        "to_date(left(substring_index(source_file, '_', -1), 8), 'yyyyMMdd')"
    )
    return (
        lookup(
            all_readings.filter("temperature_c IS NOT NULL"),
            final_temperatures,
            HOUR_KEY,
        )
        .filter("struct(source_file, entry_index) <> final_entry")
        .selectExpr(
            f"datediff(date(observed_at), {fetch_date_expr}) AS lead_days",
            "abs(temperature_c - final_c) AS change",
        )
        .groupBy("lead_days")
        .agg(
            *named_columns(
                entry_count="count(*)",
                changed_count="count_if(change > 0)",
                mean_abs_change="avg(change)",
                max_abs_change="max(change)",
            )
        )
    )


def sales_with_weather(mart: Mart, latest_readings: DataFrame) -> DataFrame:
    """Add sales to each day with weather data. Both sides are aggregated by day before the join."""
    site_weather = latest_readings.groupBy(
        *named_columns(full_date="date(observed_at)"), "site"
    ).agg(
        *named_columns(
            rainy="any(precipitation_mm > 0)",
            degrees="sum(temperature_c)",
            readings="count(temperature_c)",
        )
    )
    daily_weather = site_weather.groupBy("full_date").agg(
        *named_columns(
            site_count="count(*)",
            rainy_sites="count_if(rainy)",
            mean_temperature_c="try_divide(sum(degrees), sum(readings))",
        )
    )
    daily_sales = (
        mart.sold()
        .items_per_order("purchase_date", price="sum(price)")
        .groupBy(*named_columns(full_date="purchase_date"))
        .agg(*named_columns(order_count="count(*)", sales=total("price")))
    )
    return daily_weather.join(daily_sales, "full_date", "left").fillna(
        0, ["order_count", "sales"]
    )
