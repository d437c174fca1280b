"""Pipelines that chain several jobs on one warehouse. Each step commits independently and is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.amounts import sum_money
from ratebook.functions.invoices import is_pending
from ratebook.operators.keyed import with_exists_flag, union_all
from ratebook.operators.payments import with_payment_timestamp
from ratebook.operators.properties import with_parcel
from ratebook.operators.timeline import Timeline, running_count
from ratebook.plans import billing, ingest, payments
from ratebook.schemas import MONEY_TOTAL
from ratebook.sources.warehouse import Warehouse
from ratebook.streaming import payments as payment_streams
from ratebook.streaming.runner import CATCH_UP, Pace

_CHANNEL_AMOUNTS = {
    "portal": "portal_amount",
    "amount": "allocated_amount",
    "feed": "feed_amount",
}


def apply_loaded_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the feed, issue invoices, then match the payments that have no amount.

    Returns those payments, numbered per parcel in feed order, with the invoice each one settled.
    """
    output_uri = Warehouse(spark, data_dir, out_dir).out.uri
    ingest.feed_ingest_range(spark, data_dir, output_uri)
    issued = billing.emit_invoices(spark, data_dir, output_uri)
    matched = payments.match_loaded_payments(spark, data_dir, output_uri)
    read = Warehouse(spark, output_uri).read
    numbered = (
        Timeline(matched, ["property_id"], ["op_date", "payment_id"])
        .add(payment_no=running_count())
        .rows()
    )
    settled = (
        read("invoices")
        .select("invoice_id", "issue_date")
        .join(matched, "invoice_id", "left_semi")
    )
    return (
        with_parcel(numbered, read("properties"))
        .join(
            with_exists_flag(settled, issued, ["invoice_id"], "new_invoice"),
            "invoice_id",
            "left",
        )
        .selectExpr(
            "parcel",
            "int(payment_no) AS payment_no",
            "op_date",
            "receipt_ref",
            "if(invoice_id IS NULL, 'unapplied', 'applied') AS outcome",
            "issue_date",
            "new_invoice",
            "applied_amount",
        )
    )


def apply_payment_credits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate staged payment amounts, issue invoices, then apply each property's credits to its open invoices."""
    output_uri = Warehouse(spark, data_dir, out_dir).out.uri
    payments.allocate_payment_amounts(spark, data_dir, output_uri)
    billing.emit_invoices(spark, data_dir, output_uri)
    return payments.use_payment_credits(spark, data_dir, output_uri)


def collections_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP
) -> DataFrame:
    """Post payments from each channel in order: stored, portal, amount-based, then feed.

    An invoice closed by one channel is skipped by later ones. Reads back the committed tables and returns
    every initially pending invoice with the amount paid per channel and the channel that closed it.
    """
    pending = Warehouse(spark, data_dir).read("invoices").filter(is_pending())
    output_uri = Warehouse(spark, data_dir, out_dir).out.uri
    payments.settle_invoices(spark, data_dir, output_uri)
    payment_streams.stream_portal_payments(spark, data_dir, output_uri, pace=pace)
    payments.allocate_payment_amounts(spark, data_dir, output_uri)
    payments.process_feed_payments(spark, data_dir, output_uri)

    read = Warehouse(spark, output_uri).read
    channel = F.col("channel")
    entries = union_all(
        [
            read("postings"),
            with_payment_timestamp(read("payment_applications"), read("payments")),
        ]
    )
    return (
        union_all([entries, read("invoices").select("invoice_id", "status")])
        .join(pending.select("invoice_id", "property_id", "total"), "invoice_id")
        .groupBy("invoice_id", "property_id", "total")
        .agg(
            sum_money("applied_amount", channel.isNull()).alias("applied"),
            *(
                sum_money("applied_amount", channel == name).alias(column)
                for name, column in _CHANNEL_AMOUNTS.items()
            ),
            F.max(F.when(F.col("closes_invoice"), channel)).alias("closed_by"),
            F.max("status").alias("new_status"),
        )
        .select(
            "invoice_id",
            "property_id",
            "total",
            F.expr(" - ".join(["applied", *_CHANNEL_AMOUNTS.values()]))
            .cast(MONEY_TOTAL)
            .alias("stored_amount"),
            *_CHANNEL_AMOUNTS.values(),
            F.expr("total - applied").cast(MONEY_TOTAL).alias("balance"),
            "closed_by",
            "new_status",
        )
    )
