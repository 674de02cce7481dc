"""Date ranges, integer date keys and day-precision comparisons."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def holds(self, column: str) -> Column:
        return F.expr(f"{column} BETWEEN DATE '{self.first}' AND DATE '{self.last}'")

    def holds_date_key(self, column: str) -> Column:
        """Build a range predicate on a YYYYMMDD key, for data skipping with Parquet statistics."""
        return F.expr(f"{column} BETWEEN {self.first:%Y%m%d} AND {self.last:%Y%m%d}")

    def holds_month_key(self, column: str) -> Column:
        """Build a predicate for YYYYMM keys that overlap the range, for partition pruning."""
        return F.expr(f"{column} BETWEEN {self.first:%Y%m} AND {self.last:%Y%m}")


def date_key(column: str) -> Column:
    """Convert a date to an integer YYYYMMDD key."""
    return F.expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def date_from_key(column: str) -> Column:
    """Convert a YYYYMMDD key to a date."""
    return F.expr(
        f"make_date({column} DIV 10000, {column} DIV 100 % 100, {column} % 100)"
    )


def month_key(date_key_column: str) -> Column:
    """Convert a date key to a YYYYMM key, or 0 if it is null."""
    return F.expr(f"coalesce(int({date_key_column} DIV 100), 0)")


def month_start(column: str) -> Column:
    return F.trunc(column, "month")


def calendar_months_between(start: str, end: str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return F.expr(f"(year({end}) - year({start})) * 12 + month({end}) - month({start})")


def is_late(
    delivered: str = "delivered_date", due: str = "estimated_delivery_date"
) -> Column:
    """Return true if delivered after the due date (same day is on time); null if either is null."""
    return F.expr(f"date({delivered}) > date({due})")
