"""Billing calendar, invoice generation, and validation of stored invoices."""

import operator
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.amounts import round_to_cents, sum_money, or_zero, sum_volume
from ratebook.functions.dates import (
    billing_day,
    explode_months,
    start_of_day,
    previous_month_start,
    month_index,
    format_month_index,
)
from ratebook.functions.invoices import is_pending, line_subtotal
from ratebook.operators.consumption import (
    aggregate_daily_consumption,
    get_movements_since,
)
from ratebook.operators.keyed import anti_join
from ratebook.operators.tariffs import charge_amounts
from ratebook.schemas import MEASURE, MONEY, MONEY_TOTAL, TABLES
from ratebook.sources.scratch import materialize

INVOICE_KEY = ("property_id", "issue_date")

# Upper bound on the length of a billing period.
_MAX_BILLING_PERIOD = timedelta(days=31)


def generate_billing_days(
    properties: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per property and billing day in the range, on or after the property's registration date.

    Adds `issue_date` and `previous_billing_day`, the billing day of the previous month.
    """
    month = F.col("month_start")
    return (
        properties.withColumn("month_start", explode_months(first_day, last_day))
        .withColumn("issue_date", billing_day("registered_on", month))
        .withColumn(
            "previous_billing_day",
            billing_day("registered_on", F.add_months(month, -1)),
        )
        .filter(
            F.col("issue_date").between(first_day, last_day)
            & (F.col("issue_date") >= F.col("registered_on"))
        )
        .drop("month_start")
    )


def filter_unbilled(
    billing_days: DataFrame, invoices: DataFrame, first_day: date
) -> DataFrame:
    """Return the billing days that have no invoice yet. All billing days must be on or after `first_day`."""
    return billing_days.join(
        invoices.filter(F.col("issue_date") >= first_day),
        list(INVOICE_KEY),
        "left_anti",
    )


def with_period_m3(
    billing_days: DataFrame, movements: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Add the `m3` consumed since the previous billing day. All billing days must be within the range.

    Only movements for the relevant properties and periods are sorted. Both sides of the join then
    have at most one row per property and calendar day, so no property can skew it.
    """
    movements_to_date = movements.filter(
        F.col("moved_at") < start_of_day(last_day + timedelta(days=1))
    )
    start = max(first_day - _MAX_BILLING_PERIOD, previous_month_start(first_day))
    recent = get_movements_since(
        movements_to_date.join(billing_days, "property_id", "left_semi"),
        start_of_day(start),
    )
    daily_consumption = aggregate_daily_consumption(
        materialize(recent)
    ).withColumnRenamed("property_id", "used_by")
    in_period = F.expr(
        "used_by = property_id AND day > previous_billing_day AND day <= issue_date"
    )
    return (
        billing_days.join(daily_consumption, in_period, "left")
        .groupBy(*billing_days.columns)
        .agg(sum_volume("m3").alias("m3"))
    )


def with_charges(billing_days: DataFrame, charges: DataFrame) -> DataFrame:
    """Add `charged`, the codes of the property's active recurring charges, to each billing day.

    If `charges` has `since` and `until` columns, a charge applies only within the interval [since, until).
    """
    active = charges.filter(
        F.col("active") & F.col("code").isin(*codes.RECURRING_CHARGES)
    ).groupBy("property_id")
    if "since" not in charges.columns:
        return billing_days.join(
            active.agg(F.collect_set("code").alias("charged")), "property_id", "left"
        )
    spans = active.agg(F.expr("collect_set(struct(code, since, until)) AS spans"))
    effective_codes = "filter(spans, span -> span.since <= issue_date AND issue_date < span.until).code"
    return (
        billing_days.join(spans, "property_id", "left")
        .withColumn("charged", F.expr(effective_codes))
        .drop("spans")
    )


def has_billable_lines() -> Column:
    """Return true if a billing day has at least one charge to invoice, regardless of its volume.

    Requires the billing terms and the `charged` column from `with_charges`.
    """
    return F.coalesce(*_active_charge_amounts(F.lit(0)).values()).isNotNull()


def build_draft_invoices(billing_days: DataFrame) -> DataFrame:
    """Build a pending invoice, without an id, for each billing day.

    Requires the billing terms, `m3` and the `charged` column from `with_charges`. Each applicable
    charge produces one line item, so an invoice may have none.
    """
    amounts = _active_charge_amounts(F.col("m3"))
    lines = [
        F.when(F.isnotnull(code), build_invoice_line(code, F.col(code)))
        for code in amounts
    ]
    return billing_days.withColumns(amounts).select(
        *INVOICE_KEY,
        "parcel",
        F.date_add("issue_date", "due_days").alias("due_date"),
        F.lit(codes.PENDING).alias("status"),
        "m3",
        reduce(operator.add, map(or_zero, amounts)).cast(MONEY).alias("total"),
        F.array_compact(F.array(*lines))
        .cast(TABLES["invoices"]["line_items"])
        .alias("line_items"),
    )


def build_invoice_line(code: str, price: Column) -> Column:
    """Build a line item struct with a quantity of 1 and the given unit price."""
    quantity = F.lit(1).cast(MEASURE).alias("quantity")
    return F.struct(
        F.lit(code).alias("code"), quantity, price.cast(MONEY).alias("unit_price")
    )


def with_extra_lines(
    invoices: DataFrame, extras: DataFrame, code: str, price: str
) -> DataFrame:
    """Append a line item for each extra matching an invoice's property and issue date, and update the total."""
    lines = F.sort_array(F.collect_list(build_invoice_line(code, F.col(price))))
    extras_by_invoice = extras.groupBy(*INVOICE_KEY).agg(
        F.sum(price).alias("extra"), lines.alias("extra_lines")
    )
    return (
        invoices.join(extras_by_invoice, list(INVOICE_KEY), "left")
        .withColumn("total", (F.col("total") + or_zero("extra")).cast(MONEY))
        .withColumn(
            "line_items",
            F.coalesce(F.concat("line_items", "extra_lines"), "line_items"),
        )
        .drop("extra", "extra_lines")
    )


def _active_charge_amounts(m3: Column) -> dict[str, Column]:
    return {
        code: F.when(F.array_contains("charged", code), amount)
        for code, amount in charge_amounts(m3).items()
    }


def find_billing_calendar_issues(
    properties: DataFrame, invoices: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find billing days in the range with no invoice ('missing') and invoices issued on other days ('off_cycle')."""
    registrations = properties.select("property_id", "registered_on")
    issued = invoices.filter(F.col("issue_date").between(first_day, last_day)).select(
        *INVOICE_KEY, "invoice_id"
    )
    missing = anti_join(
        generate_billing_days(registrations, first_day, last_day), issued, INVOICE_KEY
    )
    issue_date = F.col("issue_date")
    on_cycle = issue_date == billing_day("registered_on", F.trunc(issue_date, "month"))
    off_cycle = issued.join(registrations, "property_id").filter(
        ~on_cycle | (issue_date < F.col("registered_on"))
    )
    return (
        off_cycle.select(
            *INVOICE_KEY, F.lit("off_cycle").alias("finding"), "invoice_id"
        )
        .unionByName(
            missing.select(*INVOICE_KEY, F.lit("missing").alias("finding")),
            allowMissingColumns=True,
        )
        .withColumnRenamed("issue_date", "on_date")
    )


def find_total_mismatches(invoices: DataFrame) -> DataFrame:
    """Find invoices whose total differs from the sum of their line items.

    Line items are nested in the invoice row, so no shuffle is needed.
    """
    return (
        invoices.select(
            "invoice_id",
            "total",
            round_to_cents(or_zero(_sum_line_subtotals(F.col("line_items")))).alias(
                "lines_total"
            ),
            or_zero(F.array_size(F.array_compact("line_items"))).alias("line_count"),
        )
        .withColumn("difference", F.expr("total - lines_total").cast(MONEY_TOTAL))
        .filter("difference != 0")
    )


def aggregate_revenue_by_concept(
    invoices: DataFrame, properties: DataFrame
) -> DataFrame:
    """Aggregate billed, paid and pending amounts by month, zone and charge code.

    Each invoice is counted only at its first line with a given code. This allows a plain count, which
    unlike a distinct count is partially aggregated before the shuffle.
    """
    line_codes = F.transform(
        "line_items",
        lambda line: F.when(
            line.isNotNull(), F.coalesce(line["code"], F.lit("(none)"))
        ),
    )
    return (
        invoices.filter(F.col("status").isin(codes.PENDING, codes.PAID))
        .withColumns({"month": month_index("issue_date"), "codes": line_codes})
        .join(properties.select("property_id", "zone_name"), "property_id")
        .selectExpr(
            "month",
            "zone_name",
            "status",
            "codes",
            "posexplode(line_items) AS (index, line)",
        )
        .filter("line IS NOT NULL")
        .groupBy("month", "zone_name", F.get("codes", "index").alias("code"), "status")
        .agg(
            F.expr(
                "count_if(array_position(codes, codes[index]) = index + 1) AS invoices"
            ),
            F.sum(line_subtotal(F.col("line"))).alias("amount"),
        )
        .groupBy(format_month_index(F.col("month")).alias("month"), "zone_name", "code")
        .agg(
            F.sum("invoices").alias("invoice_count"),
            sum_money("amount").alias("billed"),
            sum_money("amount", ~is_pending()).alias("paid"),
            sum_money("amount", is_pending()).alias("pending"),
        )
    )


def _sum_line_subtotals(lines: Column) -> Column:
    sum_type = "decimal(36,5)"
    return F.aggregate(
        lines,
        F.lit(0).cast(sum_type),
        lambda acc, line: (acc + line_subtotal(line)).cast(sum_type),
    )
