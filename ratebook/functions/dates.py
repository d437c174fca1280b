"""Date helpers. Timestamps are timezone-naive, and no result depends on the session time zone."""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_date_sentinel() -> Column:
    """Return the sentinel for an unbounded interval start, earlier than any valid input date."""
    return F.expr("make_date(-9999, 1, 1)")


def max_date_sentinel() -> Column:
    """Return the sentinel for an unbounded interval end, later than any valid input date."""
    return F.expr("make_date(99999, 1, 1)")


def timestamp_to_date(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def start_of_day(day: str | date) -> Column:
    """Return the midnight timestamp for a date column or date literal."""
    return (F.col(day) if isinstance(day, str) else F.lit(day)).cast("timestamp_ntz")


def month_index(day: str | date) -> Column:
    """Return the number of months since year 0 for a column or date literal. Consecutive months differ by 1."""
    date_col = timestamp_to_date(day) if isinstance(day, str) else F.lit(day)
    return F.year(date_col) * 12 + F.month(date_col) - 1


def format_month_index(index: Column) -> Column:
    """Format a `month_index` value as yyyy-mm."""
    year = (index / 12).cast("int")
    month = index % 12 + 1
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
    )


def billing_day(registration_date_col: str, month_start: Column) -> Column:
    """Return a property's billing date in a month: its registration day of month, clamped to the month end."""
    return F.least(
        F.date_add(month_start, F.dayofmonth(registration_date_col) - 1),
        F.last_day(month_start),
    )


def explode_days(first_day: date, last_day: date) -> Column:
    """Generate one row per day in an inclusive date range."""
    validate_date_range(first_day, last_day)
    return F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))


def explode_months(first_day: date, last_day: date) -> Column:
    """Generate one row with the first day of each month that overlaps a date range."""
    validate_date_range(first_day, last_day)
    return F.explode(
        F.sequence(
            F.lit(first_day.replace(day=1)), F.lit(last_day), F.expr("INTERVAL 1 MONTH")
        )
    )


def validate_date_range(first_day: date, last_day: date) -> None:
    """Refuse a range that ends before it starts."""
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )


def month_bounds(day: date) -> tuple[date, date]:
    """Return the first and last day of the month containing `day`."""
    return day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])


def previous_month_start(day: date) -> date:
    """Return the first day of the previous month, a lower bound on the start of any billing period ending on `day`."""
    return (day.replace(day=1) - timedelta(days=1)).replace(day=1)


def consecutive_month_bounds(day: date, num_months: int) -> list[tuple[date, date]]:
    """Return the `month_bounds` of `num_months` consecutive months, starting with the month containing `day`."""
    if num_months < 1:
        raise ValueError("there must be at least one month")
    months = [month_bounds(day)]
    while len(months) < num_months:
        months.append(month_bounds(months[-1][1] + timedelta(days=1)))
    return months
