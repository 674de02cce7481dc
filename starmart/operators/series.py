"""Calendars and gap-filled time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import DateRange, date_key
from starmart.operators.frames import named_columns


def build_calendar(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Build a calendar with one row per day.

    Weeks and weekdays follow ISO numbering (Monday is 1); ``year`` is the calendar year.
    """
    days = spark.range(0, date_range.days, numPartitions=1)
    return with_calendar_attributes(
        days.selectExpr(f"DATE '{date_range.first}' + int(id) AS full_date")
    )


def with_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Derive the calendar columns from ``full_date``."""
    return dates.select(
        *named_columns(
            date_key=date_key("full_date"),
            full_date="full_date",
            year="year(full_date)",
            quarter="quarter(full_date)",
            month="month(full_date)",
            day="day(full_date)",
            week_of_year="weekofyear(full_date)",
            day_of_week="weekday(full_date) + 1",
            day_name="date_format(full_date, 'EEEE')",
            is_weekend="weekday(full_date) >= 5",
        )
    )


def with_calendar_role(
    rows: DataFrame, date_range: DateRange, date_col: str, **attributes: str
) -> DataFrame:
    """Join the calendar on ``date_col``; ``attributes`` maps output names to calendar columns.

    Rows whose date is null or outside ``date_range`` are kept with null attributes. The broadcast
    side has one row per day of the range, regardless of data volume.
    """
    calendar = build_calendar(rows.sparkSession, date_range).select(
        *named_columns(**{date_col: "full_date"}, **attributes)
    )
    return rows.join(F.broadcast(calendar), date_col, "left")


def fill_missing_months(
    totals: DataFrame, measure: str, date_range: DateRange, group_by: Sequence[str] = ()
) -> DataFrame:
    """Fill each group's missing months in ``date_range`` with 0 and add ``previous_<measure>``.

    ``totals`` must have at most one row per group and ``month`` of the range, which bounds the map
    holding a group's series. Without ``group_by``, all months appear even if ``totals`` is empty.
    """
    first_month = f"DATE '{date_range.first.replace(day=1)}'"
    months = f"sequence({first_month}, DATE '{date_range.last}', INTERVAL 1 MONTH)"
    previous_value = "coalesce(_series[add_months(month, -1)], 0)"
    return (
        totals.groupBy(*group_by)
        .agg(
            *named_columns(
                _series=f"map_from_entries(collect_list(struct(month, {measure})))"
            )
        )
        .selectExpr("*", f"explode({months}) AS month")
        .selectExpr(
            *group_by,
            "month",
            f"coalesce(_series[month], 0) AS {measure}",
            f"IF(month > {first_month}, {previous_value}, NULL) AS previous_{measure}",
        )
    )
