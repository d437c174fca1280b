"""Jobs for unpaid invoices: arrears reports, late interest, and water disconnection and reconnection."""

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.dates import timestamp_to_date, start_of_day
from ratebook.functions.invoices import is_overdue
from ratebook.operators import arrears, consumption, receivables, service
from ratebook.operators.bloom import bloom_prefilter
from ratebook.plans import defaults, history, merges
from ratebook.plans.copies import read_bucketed_tables
from ratebook.plans.terms import (
    STANDING_TERMS,
    DatedTerms,
    Terms,
    stated_terms,
    terms_history,
)
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import Warehouse
from ratebook.sources.writes import Append, Replace


def arrears_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and pending invoices for each parcel with at least one pending invoice, sorted by parcel."""
    invoices, properties = read_bucketed_tables(
        Warehouse(spark, data_dir), "property_id", "invoices", "properties"
    )
    return arrears.pending_counts(invoices, properties).orderBy("parcel")


def overdue_count_by_parcel(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = defaults.AS_OF,
    watch_list: Collection[str] = defaults.WATCHED_PARCELS,
) -> DataFrame:
    """Count each parcel's overdue invoices as of `cutoff` and flag parcels in `watch_list`, sorted by parcel."""
    invoices, properties = read_bucketed_tables(
        Warehouse(spark, data_dir), "property_id", "invoices", "properties"
    )
    return arrears.overdue_counts(invoices, properties, cutoff, watch_list).orderBy(
        "parcel"
    )


def parcel_invoice_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    parcels: Collection[str] = defaults.WATCHED_PARCELS,
) -> DataFrame:
    """Return all invoices for the given parcels, sorted by parcel and issue date."""
    read = Warehouse(spark, data_dir).read
    return arrears.invoices_of_parcels(
        read("invoices"), read("properties"), parcels
    ).orderBy("parcel", "issue_date")


def arrears_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Build an aging report of pending debt by zone and land use, with zone subtotals and a grand total."""
    invoices, properties = read_bucketed_tables(
        Warehouse(spark, data_dir), "property_id", "invoices", "properties"
    )
    return arrears.aging(invoices, properties, as_of)


def top_debtors_by_zone(
    spark: SparkSession, data_dir: str, *, as_of: date = defaults.AS_OF, top: int = 15
) -> DataFrame:
    """Rank the owners with the most overdue debt in each zone."""
    read = Warehouse(spark, data_dir).read
    return arrears.top_debtors(
        read("invoices"),
        read("properties"),
        read("ownerships"),
        read("persons"),
        as_of,
        top,
    )


def process_late_interest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
    monthly_rate: Decimal = defaults.MONTHLY_INTEREST_RATE,
) -> DataFrame:
    """Compute interest on every overdue invoice as of the given date and overwrite `late_interest/<date>`."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = f"late_interest/{as_of}"
    warehouse.commit(
        Replace(
            table,
            arrears.late_interest(warehouse.read("invoices"), as_of, monthly_rate),
        )
    )
    return warehouse.read(table)


def late_interest_at_dated_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = defaults.AS_OF,
    terms: Terms = STANDING_TERMS,
) -> DataFrame:
    """Compute interest on every overdue invoice, using the rate of the catalog edition in effect on each day."""
    read = Warehouse(spark, data_dir).read
    (min_due_date,) = (
        read("invoices").filter(is_overdue(as_of)).agg(F.min("due_date")).first()
    )
    dated_terms = DatedTerms(
        terms_history(stated_terms(read("xml_files")), terms),
        min_due_date or as_of,
        as_of,
    )
    return arrears.interest_at_dated_rates(read("invoices"), dated_terms.spans, as_of)


def issue_cut_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
    grace_days: int = defaults.GRACE_DAYS,
) -> DataFrame:
    """Issue and return water disconnection orders for properties with an invoice unpaid past the grace period."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    read = warehouse.read
    orders = materialize(
        service.cut_orders(
            read("invoices"),
            read("properties"),
            read("property_charges"),
            read("service_orders"),
            as_of,
            grace_days,
        )
    )
    warehouse.commit(
        Append("service_orders", service.as_service_orders(orders)),
        Replace(
            "properties",
            service.set_water_status(
                read("properties"), orders, F.lit(codes.WATER_DISCONNECTED)
            ),
        ),
    )
    return orders


def issue_reconnection_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
    fee: Decimal = defaults.RECONNECTION_FEE,
) -> DataFrame:
    """Issue and return reconnection orders for disconnected properties with no remaining overdue invoices.

    Also closes their disconnection orders and records the fee in `reconnection_fees`.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    read = warehouse.read
    orders = materialize(
        service.reconnection_orders(
            read("invoices"), read("properties"), read("service_orders"), as_of, fee
        )
    )
    warehouse.commit(
        Replace(
            "service_orders",
            service.close_cuts(read("service_orders"), orders).union(
                service.as_service_orders(orders)
            ),
        ),
        Replace(
            "properties",
            service.set_water_status(
                read("properties"), orders, F.lit(codes.WATER_ACTIVE)
            ),
        ),
        Append("reconnection_fees", orders),
    )
    return orders


def complete_service_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = defaults.FEED_END,
    reconnect_on: date = defaults.AS_OF,
) -> DataFrame:
    """Issue reconnection orders due on `reconnect_on`, merge staged movements, then run `close_reconnection_orders`."""
    output_uri = Warehouse(spark, data_dir, out_dir).out.uri
    issue_reconnection_orders(spark, data_dir, output_uri, as_of=reconnect_on)
    merges.merge_movements(spark, data_dir, output_uri)
    return close_reconnection_orders(spark, data_dir, output_uri, as_of=as_of)


def close_reconnection_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = defaults.FEED_END,
) -> DataFrame:
    """Close open reconnection orders that are confirmed by meter data or superseded by a later disconnection.

    Returns every order that was open at the start of the run, with its outcome and number of days open.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    orders = warehouse.read("service_orders")
    open_orders = orders.filter(service.is_open_reconnection())
    first_day = (
        open_orders.agg(F.min(timestamp_to_date("ordered_at"))).first()[0] or as_of
    )
    movements = bloom_prefilter(
        history.movements_from(warehouse, first_day), open_orders, ["property_id"]
    )
    deltas = consumption.with_deltas(
        materialize(consumption.get_movements_since(movements, start_of_day(first_day)))
    )
    outcomes = materialize(service.reconnection_outcomes(orders, deltas, as_of))
    warehouse.commit(
        Replace("service_orders", service.close_reconnections(orders, outcomes))
    )
    return outcomes


def service_cut_history(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = defaults.AS_OF,
    grace_days: int = defaults.GRACE_DAYS,
) -> DataFrame:
    """Replay the daily disconnection and reconnection rules over the full invoice and payment history."""
    read = Warehouse(spark, data_dir).read
    return service.cut_history(
        read("property_charges"),
        read("invoices"),
        read("payment_applications"),
        read("payments"),
        as_of,
        grace_days,
    )


def water_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List properties whose water status is stale relative to their service orders, or that were disconnected twice."""
    read = Warehouse(spark, data_dir).read
    return service.stale_water_statuses(read("properties"), read("service_orders"))


def account_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each property's statement of invoices and payments, with a running balance."""
    read = Warehouse(spark, data_dir).read
    return receivables.ledger(read("invoices"), read("payments"))


def daily_receivables(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.BILLING_START,
    last_day: date = defaults.HISTORY_END,
) -> DataFrame:
    """Reconstruct end-of-day open and overdue receivables for each zone."""
    read = Warehouse(spark, data_dir).read
    return receivables.zone_receivables(
        read("invoices"),
        read("payment_applications"),
        read("payments"),
        read("properties"),
        first_day,
        last_day,
    )


def collection_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each monthly billing cohort was collected, and how quickly."""
    read = Warehouse(spark, data_dir).read
    return receivables.cohorts(
        read("invoices"), read("payment_applications"), read("payments")
    )
