"""Idempotent payment loading and reconciliation of stored payments against invoices."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.amounts import or_zero
from ratebook.functions.dates import (
    timestamp_to_date,
    start_of_day,
    month_index,
    format_month_index,
)
from ratebook.functions.invoices import is_pending
from ratebook.functions.payments import payment_channel
from ratebook.functions.text import first_matching_label
from ratebook.operators.bloom import bloom_semi_join, bloom_prefilter
from ratebook.operators.keyed import (
    LOAD_ORDER,
    anti_join,
    with_exists_flag,
    union_all,
    with_group_aggregates,
    filter_to_batch_date_range,
)
from ratebook.operators.numbering import with_new_ids
from ratebook.operators.properties import with_parcel, with_property_id
from ratebook.operators.timeline import Timeline, running_count, running_sum
from ratebook.schemas import MONEY_TOTAL
from ratebook.sources.ids import TakenIds
from ratebook.sources.scratch import materialize

# Deduplication keys for payments. Null receipt references compare as equal.
_STAGED_DEDUP_KEY = ("parcel", "op_date", "receipt_ref")
_STORED_DEDUP_KEY = ("property_id", "op_date", "receipt_ref")

# 2^14 buckets per distinct-count sketch: 0.8% standard error in at most 16 KB.
_SKETCH_PRECISION = 14


def classify_staged_payments(
    staged: DataFrame, properties: DataFrame, payments: DataFrame
) -> DataFrame:
    """Label each staged payment with an `outcome`: 'invalid', 'unknown_parcel', 'stored', 'repeat' or 'inserted'."""
    first_valid_row_id = F.min(F.when(_is_valid(), F.col("row_id")))
    enriched_df = with_property_id(
        with_group_aggregates(
            staged, _STAGED_DEDUP_KEY, staged, first_row=first_valid_row_id
        ),
        properties,
    )
    outcome_conditions = {
        "invalid": ~_is_valid(),
        "unknown_parcel": F.isnull("property_id"),
        "stored": F.col("is_stored"),
        "repeat": F.col("row_id") != F.col("first_row"),
    }
    flagged_df = with_exists_flag(
        enriched_df,
        _get_stored_dedup_keys(payments, staged),
        _STORED_DEDUP_KEY,
        "is_stored",
    )
    return flagged_df.select(
        *staged.columns,
        "property_id",
        first_matching_label(outcome_conditions, "inserted").alias("outcome"),
    )


def new_payments(
    staged: DataFrame, properties: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return only the payments that `classify_staged_payments` labels 'inserted', deduplicating in one aggregation."""
    deduplicated_df = (
        staged.filter(_is_valid())
        .groupBy(*_STAGED_DEDUP_KEY)
        .agg(F.min(F.struct("row_id", "amount", "medium")).alias("first"))
        .select(*_STAGED_DEDUP_KEY, "first.*")
        .join(properties.select("parcel", "property_id"), "parcel")
    )
    return anti_join(
        deduplicated_df, _get_stored_dedup_keys(payments, staged), _STORED_DEDUP_KEY
    )


def assign_payment_ids(
    payments: DataFrame, taken_ids: TakenIds, where: Column | None = None
) -> DataFrame:
    """Assign ids to new payments (see `with_new_ids`) and set `paid_at` to the start of their `op_date`."""
    payments_with_ids = with_new_ids(
        payments, "payment_id", taken_ids, LOAD_ORDER, where
    )
    return payments_with_ids.withColumn("paid_at", start_of_day("op_date"))


def _is_valid() -> Column:
    return F.expr(
        "op_date IS NOT NULL AND medium IS NOT NULL AND (amount IS NULL OR amount > 0)"
    )


def _get_stored_dedup_keys(payments: DataFrame, staged: DataFrame) -> DataFrame:
    in_range_df = filter_to_batch_date_range(
        payments, "paid_at", staged, F.col("op_date")
    ).withColumn("op_date", timestamp_to_date("paid_at"))
    return bloom_prefilter(in_range_df, staged, ["op_date", "receipt_ref"])


def mark_paid(invoices: DataFrame, settled: DataFrame) -> DataFrame:
    """Return the pending invoices, marking those in `settled` as paid. `settled` must be unique on `invoice_id`."""
    status_updates = settled.select("invoice_id", F.lit(codes.PAID).alias("new_status"))
    joined_df = invoices.filter(is_pending()).join(status_updates, "invoice_id", "left")
    return joined_df.withColumn("status", F.coalesce("new_status", "status")).drop(
        "new_status"
    )


def with_matching_order(payments: DataFrame) -> DataFrame:
    """Add `op_date` and `row_id`, the sort keys used when matching stored payments to invoices."""
    return payments.selectExpr("*", "date(paid_at) AS op_date", "payment_id AS row_id")


def compute_credit_balances(payments: DataFrame, applications: DataFrame) -> DataFrame:
    """Return payments that have a property and are not fully applied, with the unapplied balance as `amount`."""
    balances = _with_applied_difference(
        payments.filter("property_id IS NOT NULL"), applications, "payment_id", "amount"
    )
    return balances.filter("difference > 0").selectExpr(
        "payment_id", "property_id", "paid_at", "difference AS amount"
    )


def with_payment_timestamp(applications: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the payment's `paid_at` to each application, dropping applications with no stored payment."""
    return applications.join(payments.select("payment_id", "paid_at"), "payment_id")


def aggregate_daily_applications(
    applications: DataFrame, payments: DataFrame
) -> DataFrame:
    """Sum applications into `applied`, with at most one row per invoice and calendar day (`paid_on`)."""
    return (
        with_payment_timestamp(applications, payments)
        .groupBy("invoice_id", timestamp_to_date("paid_at").alias("paid_on"))
        .agg(F.sum("applied_amount").alias("applied"))
    )


def compute_cumulative_applications(
    applications: DataFrame, payments: DataFrame
) -> DataFrame:
    """Extend `aggregate_daily_applications` with `applied_so_far`, the invoice's running total through that day."""
    running_total = F.sum("applied").over(
        Window.partitionBy("invoice_id").orderBy("paid_on")
    )
    return aggregate_daily_applications(applications, payments).withColumn(
        "applied_so_far", running_total
    )


def get_invoices_owed_since(
    invoices: DataFrame,
    applications: DataFrame,
    payments: DataFrame,
    postings: DataFrame,
    first_day: date,
) -> DataFrame:
    """Return the invoices that may have been outstanding on or after `first_day`.

    `settled_on` is the date payments covered the total. For a paid invoice that is never fully covered, it is the
    last payment date. Unsettled invoices have the `balance` remaining after all stored payments, regardless of date.
    Invoices that were paid off earlier or have nothing due are excluded. So are those whose balance was paid by a
    posting, even if a stored partial payment is dated later.
    """
    recent_applications = materialize(
        bloom_semi_join(
            applications,
            payments.filter(F.col("paid_at") >= start_of_day(first_day)),
            ["payment_id"],
        )
    )
    is_paid = F.col("status") == codes.PAID
    headers = invoices.drop("line_items")
    closing_postings = bloom_prefilter(
        postings.filter("closes_invoice AND channel != 'stored'"),
        recent_applications,
        ["invoice_id"],
    )
    recently_paid = bloom_semi_join(
        headers.filter(is_paid), recent_applications, ["invoice_id"]
    ).join(closing_postings, "invoice_id", "left_anti")
    candidates = materialize(headers.filter(is_pending()).unionByName(recently_paid))
    candidate_applications = bloom_prefilter(applications, candidates, ["invoice_id"])
    covered_on = F.expr("min(paid_on) FILTER (WHERE applied_so_far >= total)")
    balance = (F.col("total") - or_zero(F.sum("applied"))).cast(MONEY_TOTAL)
    return (
        candidates.join(
            compute_cumulative_applications(
                candidate_applications,
                bloom_prefilter(payments, candidate_applications, ["payment_id"]),
            ),
            "invoice_id",
            "left",
        )
        .groupBy(*candidates.columns)
        .agg(
            F.coalesce(covered_on, F.when(is_paid, F.max("paid_on"))).alias(
                "settled_on"
            ),
            balance.alias("balance"),
        )
        .filter("settled_on IS NOT NULL OR balance > 0")
    )


def compute_settlements(
    invoices: DataFrame, applications: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the applied amount, balance, new status and settlement timestamp of each pending invoice."""
    pending_invoices = invoices.filter(is_pending()).select(
        "invoice_id", "property_id", "total"
    )
    applied_by_timestamp = (
        with_payment_timestamp(
            applications.join(pending_invoices.drop("property_id"), "invoice_id"),
            payments,
        )
        .groupBy("invoice_id", "total", "paid_at")
        .agg(F.sum("applied_amount").alias("amount"))
    )
    applied_by_invoice = (
        Timeline(
            applied_by_timestamp, ["invoice_id"], ["paid_at"], sized_like=applications
        )
        .add(so_far=running_sum(F.col("amount")))
        .rows()
        .groupBy("invoice_id")
        .agg(
            F.sum("amount").alias("applied"),
            F.expr("min(paid_at) FILTER (WHERE so_far >= total) AS covered_at"),
        )
    )
    applied = or_zero("applied")
    is_covered = applied >= F.col("total")
    return pending_invoices.join(applied_by_invoice, "invoice_id", "left").select(
        *pending_invoices.columns,
        applied.cast(MONEY_TOTAL).alias("applied"),
        (F.col("total") - applied).cast(MONEY_TOTAL).alias("balance"),
        F.when(is_covered, codes.PAID).otherwise(codes.PENDING).alias("new_status"),
        F.when(is_covered, F.col("covered_at")).alias("settled_at"),
    )


def trace_payment_applications(
    applications: DataFrame, payments: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return each application of a stored payment to a stored invoice, numbered in payment order per invoice."""
    joined_df = with_payment_timestamp(applications, payments).join(
        invoices.select("invoice_id", "total", "due_date"), "invoice_id"
    )
    sequenced_df = (
        Timeline(
            joined_df,
            ["invoice_id"],
            ["paid_at", "payment_id"],
            sized_like=applications,
        )
        .add(payment_no=running_count(), so_far=running_sum(F.col("applied_amount")))
        .rows()
    )
    return with_group_aggregates(
        sequenced_df, ["payment_id"], applications, invoices_covered=F.count("*")
    ).select(
        "invoice_id",
        "payment_id",
        "paid_at",
        "applied_amount",
        F.col("payment_no").cast("int"),
        F.expr("total - so_far").cast(MONEY_TOTAL).alias("remaining"),
        "invoices_covered",
        F.datediff(timestamp_to_date("paid_at"), "due_date").alias("days_after_due"),
    )


def with_application_summary(
    payments: DataFrame, applications: DataFrame, properties: DataFrame
) -> DataFrame:
    """Add each payment's parcel, invoice count, first invoice id, and applied and unapplied amounts."""
    totals = applications.groupBy("payment_id").agg(
        F.count("*").alias("invoice_count"),
        F.sum("applied_amount").alias("applied"),
        F.min("invoice_id").alias("first_invoice_id"),
    )
    return (
        with_parcel(payments, properties, "left")
        .join(totals, "payment_id", "left")
        .withColumns(
            {
                "invoice_count": or_zero("invoice_count"),
                "applied": or_zero("applied").cast(MONEY_TOTAL),
            }
        )
        .withColumn("unapplied", F.expr("amount - applied").cast(MONEY_TOTAL))
    )


def find_payment_discrepancies(
    payments: DataFrame, applications: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Reconcile payments, applications and invoice statuses, returning one row per discrepancy."""
    difference = F.col("difference")
    payment_findings = _select_findings(
        _with_applied_difference(payments, applications, "payment_id", "amount"),
        "payment_id",
        payment_unapplied=difference > 0,
        payment_overapplied=difference < 0,
    )
    invoice_findings = _select_findings(
        _with_applied_difference(invoices, applications, "invoice_id", "total"),
        "invoice_id",
        invoice_overpaid=difference < 0,
        paid_not_covered=(F.col("status") == codes.PAID) & (difference > 0),
        covered_still_pending=is_pending() & (difference <= 0),
    )
    keyed_payments = payments.dropna(subset=["property_id", "receipt_ref"]).selectExpr(
        "payment_id",
        "property_id",
        "date(paid_at) AS paid_on",
        "receipt_ref",
        "amount AS difference",
    )
    payments_with_first_id = with_group_aggregates(
        keyed_payments,
        keyed_payments.columns[1:],
        keyed_payments,
        first_id=F.min("payment_id"),
    )
    duplicate_findings = _select_findings(
        payments_with_first_id,
        "payment_id",
        payment_repeated=F.expr("payment_id > first_id"),
    )
    return union_all([payment_findings, invoice_findings, duplicate_findings])


def _with_applied_difference(
    df: DataFrame, applications: DataFrame, id_column: str, amount_column: str
) -> DataFrame:
    applied_totals = applications.groupBy(id_column).agg(
        F.sum("applied_amount").alias("applied")
    )
    return df.join(applied_totals, id_column, "left").withColumn(
        "difference", F.col(amount_column) - or_zero("applied")
    )


def _select_findings(df: DataFrame, id_column: str, **conditions: Column) -> DataFrame:
    finding = F.explode(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return df.select(
        finding.alias("finding"),
        F.col(id_column).alias("subject_id"),
        F.col("difference").cast(MONEY_TOTAL),
    ).filter("finding IS NOT NULL")


def estimate_paying_properties(payments: DataFrame) -> DataFrame:
    """Count payments per month and channel, and estimate distinct paying properties per month and to date.

    A single pass builds a HyperLogLog sketch per month and channel. The all-channel and cumulative
    estimates merge those sketches instead of rescanning the payments.
    """
    cumulative_window = Window.partitionBy("channel").orderBy("month")
    return (
        payments.filter("property_id IS NOT NULL")
        .groupBy(
            month_index("paid_at").alias("month"), payment_channel().alias("channel")
        )
        .agg(
            F.count("*").alias("payments"),
            F.hll_sketch_agg("property_id", _SKETCH_PRECISION).alias("sketch"),
        )
        .withColumn("channel", F.explode(F.array("channel", F.lit("all"))))
        .groupBy("month", "channel")
        .agg(
            F.sum("payments").alias("payment_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .withColumn("properties_in_month", F.hll_sketch_estimate("sketch"))
        .withColumn(
            "properties_to_date",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)),
        )
        .withColumn("month", format_month_index(F.col("month")))
        .drop("sketch")
    )
