"""Exact decimal arithmetic for money and volumes. Rounding is HALF_UP (ties round away from zero)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.schemas import MEASURE_TOTAL, MONEY_TOTAL


def or_zero(amount: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(amount, F.lit(0))


def round_to_cents(amount: Column, sql_type: str = MONEY_TOTAL) -> Column:
    """Round an amount to the nearest cent and cast it to `sql_type`."""
    return F.round(amount, 2).cast(sql_type)


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the amounts matching an optional condition and round to the nearest cent. Returns 0 if there are none."""
    return round_to_cents(_sum_or_zero(amount, where))


def sum_volume(volume_m3: Column | str, where: Column | None = None) -> Column:
    """Sum the volumes matching an optional condition. Returns 0 if there are none."""
    return _sum_or_zero(volume_m3, where).cast(MEASURE_TOTAL)


def _sum_or_zero(value: Column | str, where: Column | None) -> Column:
    column = F.col(value) if isinstance(value, str) else value
    return or_zero(F.sum(column if where is None else F.when(where, column)))
