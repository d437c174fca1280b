"""End-to-end billing cycle, from XML feed files to invoices, payments, interest and service orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.amounts import or_zero
from ratebook.functions.dates import validate_date_range
from ratebook.operators import billing, daybook, matching, payments
from ratebook.plans import defaults
from ratebook.plans.billing import assign_invoice_ids, build_period_drafts
from ratebook.plans.day_run import DayRun, Deliveries, open_days
from ratebook.plans.ingest import merge_feed, parsed_feed
from ratebook.plans.terms import (
    STANDING_TERMS,
    DatedTerms,
    Terms,
    stated_terms,
    terms_history,
)
from ratebook.schemas import conform_to_schema
from ratebook.session import run_concurrently
from ratebook.sources import feed
from ratebook.sources.scratch import materialize, scratch_scope
from ratebook.sources.warehouse import EmptyWarehouse, Warehouse
from ratebook.sources.writes import Replace, quarantine


def daily_operations_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = defaults.FEED_START,
    last_day: date = defaults.FEED_END,
    days_per_commit: int = 366,
    terms: Terms = STANDING_TERMS,
    use_catalog: bool = True,
) -> DataFrame:
    """Run the daily cycle for a date range: merge the feed, bill, collect, accrue interest, disconnect and reconnect.

    Each batch of up to `days_per_commit` days is processed in one pass and closed by one commit. Apart from ids, the
    output matches running each day separately. An invoice uses the property and its charges as of the issue date,
    bills all consumption still unbilled on that date, and includes fees for earlier reconnections. Existing payments
    apply from their payment dates. Remaining balances are then paid from credit, portal requests and feed payments,
    in that order.

    A catalog version takes effect on the day it is received; `terms` is the fallback when there is none or
    `use_catalog` is false. Interest per invoice is written for each month end and for `last_day`.

    A new run resumes after the last closed day, and first ingests late-arriving data for closed days.
    Returns the day book for the range; `account_days` has the same metrics per property.
    """
    validate_date_range(first_day, last_day)
    if days_per_commit < 1:
        raise ValueError("days_per_commit must be at least 1")
    warehouse = Warehouse(spark, data_dir, out_dir)
    opened_on, resume_day = open_days(warehouse, first_day)
    if not opened_on <= first_day <= resume_day:
        raise ValueError(
            f"days are closed in order: the range must start between {opened_on} and {resume_day}"
        )
    if resume_day <= last_day:
        xml_files = warehouse.read("xml_files")
        history = terms_history(
            stated_terms(xml_files.filter(F.lit(use_catalog))), terms
        )
        (records, ingest_writes), dated_terms = run_concurrently(
            spark,
            lambda: parsed_feed(warehouse, xml_files),
            lambda: DatedTerms(history, resume_day, last_day),
        )
        deliveries = Deliveries(
            records, xml_files, warehouse.read_or_empty("payment_requests")
        )
        for offset in range(0, (last_day - resume_day).days + 1, days_per_commit):
            batch_range = resume_day + timedelta(offset), min(
                resume_day + timedelta(offset + days_per_commit - 1), last_day
            )
            with scratch_scope(spark):
                warehouse.commit(
                    *DayRun(
                        warehouse, deliveries, dated_terms, opened_on, *batch_range
                    ).writes(),
                    *ingest_writes,
                )
            ingest_writes = []
    return (
        warehouse.read("day_book")
        .filter(F.col("op_date").between(first_day, last_day))
        .orderBy("op_date")
    )


def feed_account_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = defaults.EMISSION_START,
    last_day: date = defaults.HISTORY_END,
    terms: Terms = STANDING_TERMS,
) -> DataFrame:
    """Replay the feed into empty tables: load it, bill a date range, match payments and return account summaries.

    Accounts are evaluated as of the day after the range. Output tables are written under `replay/`, overwriting
    any previous replay; their counterparts in the warehouse are neither read nor modified.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    empty_warehouse = EmptyWarehouse(spark)
    all_records = materialize(feed.read_records(warehouse.read("xml_files")))
    records = all_records.filter(
        F.col("section").isin(feed.PROPERTIES, feed.MOVEMENTS, feed.PAYMENTS)
    )
    merge = merge_feed(empty_warehouse, records, all_records)
    billing_days = materialize(
        billing.generate_billing_days(merge.properties, first_day, last_day)
    )
    drafts = build_period_drafts(
        billing_days,
        merge.new_charges,
        merge.new_movements,
        (first_day, last_day),
        terms,
    )
    invoices = assign_invoice_ids(empty_warehouse, drafts)
    payment_matches = materialize(matching.settle_oldest(merge.new_payments, invoices))
    applications = payment_matches.filter("invoice_id IS NOT NULL")
    tables = {
        "properties": merge.properties,
        "invoices": payments.mark_paid(invoices, applications),
        "payments": payment_matches.withColumn("amount", or_zero("applied_amount")),
        "payment_applications": applications,
    }
    warehouse.commit(
        *(
            Replace(f"replay/{name}", conform_to_schema(df, name))
            for name, df in tables.items()
        ),
        quarantine("feed", feed.invalid_records(all_records)),
        quarantine("replay", merge.rejected),
    )
    return daybook.accounts(
        merge.properties, invoices, payment_matches, as_of=last_day + timedelta(days=1)
    )
