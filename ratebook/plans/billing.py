"""Jobs that issue and validate invoices."""

from collections.abc import Callable
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.amounts import sum_money
from ratebook.functions.dates import (
    previous_month_start,
    month_bounds,
    consecutive_month_bounds,
)
from ratebook.operators import billing, fees, matching
from ratebook.operators.arrears import unbilled_interest
from ratebook.operators.keyed import with_exists_flag, union_all
from ratebook.operators.numbering import with_new_ids
from ratebook.operators.tariffs import DEFAULT_TARIFFS, Tariffs
from ratebook.plans import arrears, defaults, history
from ratebook.plans.terms import (
    STANDING_TERMS,
    DatedTerms,
    Terms,
    last_edition_terms,
    stated_terms,
    terms_history,
)
from ratebook.plans.water import WaterBooks, opening_of
from ratebook.session import run_concurrently
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import TableSource, Warehouse
from ratebook.sources.writes import Append, Replace, Write

Period = tuple[date, date]


def emit_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = defaults.EMISSION_START,
    last_day: date = defaults.HISTORY_END,
    tariffs: Tariffs = DEFAULT_TARIFFS,
    due_days: int = defaults.DUE_DAYS,
) -> DataFrame:
    """Issue monthly invoices and their line items for every billing day in a date range, and return the invoices.

    All days are billed in a single pass. Properties already invoiced on their billing day are
    skipped, so the job is idempotent and safe to rerun after an interruption.
    """
    return _emit_period_invoices(
        Warehouse(spark, data_dir, out_dir),
        (first_day, last_day),
        Terms(tariffs, due_days),
    )


def emit_invoices_at_dated_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = defaults.EMISSION_START,
    last_day: date = defaults.HISTORY_END,
    terms: Terms = STANDING_TERMS,
) -> DataFrame:
    """Issue invoices like `emit_invoices`, pricing each with the catalog edition in effect on its issue date.

    Runs in a single pass regardless of the number of editions. `terms` provides defaults for values no edition sets.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    dated_terms = DatedTerms(
        terms_history(stated_terms(warehouse.read("xml_files")), terms),
        first_day,
        last_day,
    )
    return _emit_period_invoices(warehouse, (first_day, last_day), dated_terms)


def bill_month_from_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: date = defaults.AS_OF,
    tariffs: Tariffs = DEFAULT_TARIFFS,
    due_days: int = defaults.DUE_DAYS,
) -> DataFrame:
    """Partition the history by month if needed, then bill the month containing `month` like `emit_invoices`.

    Partition pruning lets this and all later billing jobs skip movement files older than the previous month.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    period = month_bounds(month)
    if warehouse.includes_input("meter_movements"):
        history.partition_history(
            spark, data_dir, warehouse.out.uri, next_billing_day=period[0]
        )
        warehouse = Warehouse(spark, data_dir, warehouse.out.uri)
        warehouse.commit(*opening_of(warehouse))
    return _emit_period_invoices(warehouse, period, Terms(tariffs, due_days))


def bill_month_from_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: date = defaults.HISTORY_END,
) -> DataFrame:
    """Bill the month containing `month` using the catalog terms in effect, and return the line items.

    Fails before writing anything if the catalog is missing a value required for billing.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    period = month_bounds(month)
    terms = last_edition_terms(stated_terms(warehouse.read("xml_files")), *period)
    issued, writes = _prepare_invoice_writes(
        warehouse, _get_unbilled_days(warehouse, period), period, terms
    )
    warehouse.commit(*writes)
    return issued.select("*", F.inline("line_items")).selectExpr(
        "property_id",
        "code",
        "issue_date",
        "due_date",
        "unit_price AS amount",
        "total AS invoice_total",
    )


def bill_reconnection_fees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: date = defaults.AS_OF,
    fee: Decimal = defaults.RECONNECTION_FEE,
    billed_from: date = defaults.BILLING_START,
    tariffs: Tariffs = DEFAULT_TARIFFS,
    due_days: int = defaults.DUE_DAYS,
) -> DataFrame:
    """Bill each reconnection fee once, as a line item on the property's invoice for the month containing `month`.

    First issues the reconnection orders due on the first of that month. Fees recorded by an earlier job are kept;
    the rest default to `fee`. `billed_fees` maps each fee to its invoice, and `deferred_fees` lists those deferred
    to a later month. Run this before the month's other billing jobs. Returns every reconnection with its outcome.
    """
    period = month_bounds(month)
    output_uri = Warehouse(spark, data_dir, out_dir).out.uri
    arrears.issue_reconnection_orders(
        spark, data_dir, output_uri, as_of=period[0], fee=fee
    )
    warehouse = Warehouse(spark, data_dir, output_uri)
    read = warehouse.read
    billing_days = _get_unbilled_days(warehouse, period)
    reconnections = fees.reconnections(
        read("service_orders"), read("reconnection_fees"), fee
    )
    outcomes = materialize(
        fees.review(
            reconnections,
            read("billed_fees"),
            read("invoices"),
            billing_days,
            billed_from,
        )
    )
    billable_fees = outcomes.filter("outcome = 'billed'")
    join_keys = list(billing.INVOICE_KEY)
    with_fees = partial(
        billing.with_extra_lines,
        extras=billable_fees,
        code=codes.RECONNECTION,
        price="fee",
    )
    issued, writes = _prepare_invoice_writes(
        warehouse,
        billing_days.join(billable_fees, join_keys, "left_semi"),
        period,
        Terms(tariffs, due_days),
        with_fees,
    )
    invoiced = outcomes.join(
        issued.selectExpr(*join_keys, "invoice_id", "total AS invoice_total"),
        join_keys,
        "left",
    )
    warehouse.commit(
        *writes,
        Append("billed_fees", invoiced.filter("outcome = 'billed'")),
        Replace(
            "deferred_fees",
            outcomes.filter("outcome = 'deferred'").select(*fees.RECONNECTION, "fee"),
        ),
    )
    return invoiced.selectExpr(
        "property_id",
        "ordered_on AS reconnected_on",
        "outcome",
        "issue_date",
        "if(outcome = 'billed', fee, NULL) AS fee",
        "invoice_total",
    )


def bill_late_interest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: date = defaults.AS_OF,
    months: int = 2,
    monthly_rate: Decimal = defaults.MONTHLY_INTEREST_RATE,
    tariffs: Tariffs = DEFAULT_TARIFFS,
    due_days: int = defaults.DUE_DAYS,
) -> DataFrame:
    """Bill `months` consecutive months from `month`, adding each property's accrued late interest to its invoice.

    Each overdue invoice produces one line item, net of interest already billed for it. `billed_interest` records each
    line item with its overdue invoice and billed-through date. Interest does not compound. Each month is committed
    separately and builds on the previous month's commit. Returns the new invoices with their interest.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    terms = Terms(tariffs, due_days, monthly_interest_rate=monthly_rate)
    return union_all(
        [
            _bill_with_interest(warehouse, period, terms)
            for period in consecutive_month_bounds(month, months)
        ]
    )


def billing_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.BILLING_START,
    last_day: date = defaults.HISTORY_END,
) -> DataFrame:
    """Count the properties due for billing and those not yet invoiced, for each billing day in a date range."""
    read = Warehouse(spark, data_dir).read
    billing_days = billing.generate_billing_days(
        read("properties"), first_day, last_day
    )
    return (
        with_exists_flag(billing_days, read("invoices"), billing.INVOICE_KEY, "billed")
        .groupBy(F.col("issue_date").alias("billing_day"))
        .agg(
            F.count("*").alias("properties_due"),
            F.count_if(~F.col("billed")).alias("properties_unbilled"),
        )
    )


def billing_calendar_check(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.BILLING_START,
    last_day: date = defaults.HISTORY_END,
) -> DataFrame:
    """Reconcile invoices against the billing calendar to find skipped months and off-cycle invoices."""
    read = Warehouse(spark, data_dir).read
    return billing.find_billing_calendar_issues(
        read("properties"), read("invoices"), first_day, last_day
    )


def invoice_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each invoice's total from its line items and return the mismatches."""
    return billing.find_total_mismatches(Warehouse(spark, data_dir).read("invoices"))


def revenue_by_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed, paid and pending amounts by charge concept, zone and month."""
    read = Warehouse(spark, data_dir).read
    return billing.aggregate_revenue_by_concept(read("invoices"), read("properties"))


def assign_invoice_ids(source: TableSource, drafts: DataFrame) -> DataFrame:
    """Assign new invoice IDs in issue date order, dropping drafts that have no line items."""
    sort_cols = ["issue_date", "property_id"]
    has_line_items = F.size("line_items") > 0
    return with_new_ids(
        drafts,
        "invoice_id",
        source.taken_ids("invoice_id"),
        sort_cols,
        where=has_line_items,
    ).filter(has_line_items)


def build_period_drafts(
    billing_days: DataFrame,
    charges: DataFrame,
    movements: DataFrame,
    period: Period,
    terms: Terms | DatedTerms,
) -> DataFrame:
    """Build a draft invoice for each billing day from its month's consumption and the terms in effect that day."""
    metered = billing.with_charges(
        billing.with_period_m3(billing_days, movements, *period), charges
    )
    return billing.build_draft_invoices(terms.on(metered, F.col("issue_date")))


def _get_unbilled_days(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return each property's billing days in `period` that have no invoice yet."""
    billing_days = billing.generate_billing_days(warehouse.read("properties"), *period)
    return materialize(
        billing.filter_unbilled(billing_days, warehouse.read("invoices"), period[0])
    )


def _prepare_invoice_writes(
    warehouse: Warehouse,
    billing_days: DataFrame,
    period: Period,
    terms: Terms | DatedTerms,
    transform_drafts: Callable[[DataFrame], DataFrame] = lambda drafts: drafts,
) -> tuple[DataFrame, list[Write]]:
    """Return the invoices for `billing_days` and the writes that persist them to the warehouse."""

    def build_invoices() -> DataFrame:
        movements = history.movements_from(warehouse, previous_month_start(period[0]))
        drafts = build_period_drafts(
            billing_days, warehouse.read("property_charges"), movements, period, terms
        )
        return assign_invoice_ids(warehouse, transform_drafts(drafts))

    issued, water_ledger = run_concurrently(
        warehouse.spark,
        build_invoices,
        lambda: WaterBooks(warehouse, warehouse.read("properties")),
    )
    return issued, water_ledger.issuing(issued, period[1])


def _emit_period_invoices(
    warehouse: Warehouse, period: Period, terms: Terms | DatedTerms
) -> DataFrame:
    issued, writes = _prepare_invoice_writes(
        warehouse, _get_unbilled_days(warehouse, period), period, terms
    )
    warehouse.commit(*writes)
    line_count = F.array_size("line_items").alias("line_count")
    return issued.select(
        "property_id",
        "issue_date",
        "invoice_id",
        "due_date",
        "status",
        "m3",
        line_count,
        "total",
    )


def _bill_with_interest(
    warehouse: Warehouse, period: Period, terms: Terms
) -> DataFrame:
    read = warehouse.read
    join_keys = list(billing.INVOICE_KEY)
    billing_days = _get_unbilled_days(warehouse, period)
    balances = matching.stored_balances(
        read("invoices"), read("payment_applications"), read("payments")
    )
    unpaid_invoices = read("invoices").join(balances, "invoice_id", "left_semi")
    interest_lines = materialize(
        unbilled_interest(
            terms.on(billing_days, F.col("issue_date")),
            unpaid_invoices,
            read("billed_interest"),
        )
    )
    with_interest = partial(
        billing.with_extra_lines,
        extras=interest_lines,
        code=codes.INTEREST,
        price="interest",
    )
    issued, writes = _prepare_invoice_writes(
        warehouse, billing_days, period, terms, with_interest
    )
    issued_with_interest = issued.join(interest_lines, join_keys, "left")
    billed_interest = issued_with_interest.filter("interest IS NOT NULL").withColumn(
        "billed_through", F.col("issue_date")
    )
    warehouse.commit(*writes, Append("billed_interest", billed_interest))
    return (
        issued_with_interest.groupBy(*join_keys, "due_date", "total")
        .agg(
            F.count("interest").alias("interest_lines"),
            sum_money("interest").alias("interest"),
        )
        .select(*join_keys, "due_date", "interest_lines", "interest", "total")
    )
