"""Predicates and derived columns for invoices and their line items."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.amounts import or_zero


def is_pending() -> Column:
    """Check whether the invoice is awaiting payment, regardless of its due date."""
    return F.col("status") == codes.PENDING


def is_overdue(as_of: date) -> Column:
    """Check whether the invoice is pending and was due strictly before `as_of`."""
    return is_pending() & (F.col("due_date") < as_of)


def is_not_voided() -> Column:
    """Check that the invoice has not been voided."""
    return F.col("status") != codes.VOID


def is_collectable() -> Column:
    """Check that the invoice has not been voided and has a positive total."""
    return is_not_voided() & (F.col("total") > 0)


def line_quantity(line: Column) -> Column:
    """Return the line item's quantity, defaulting to 1 if null."""
    return F.coalesce(line["quantity"], F.lit(1))


def line_subtotal(line: Column) -> Column:
    """Return quantity times unit price, without rounding. A null price is treated as 0."""
    return line_quantity(line) * or_zero(line["unit_price"])
