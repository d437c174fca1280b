"""Jobs that maintain each property's two water counters: cumulative consumption and cumulative billed volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.dates import month_bounds, consecutive_month_bounds
from ratebook.operators import billing, consumption, ledger
from ratebook.operators.tariffs import DEFAULT_TARIFFS, Tariffs
from ratebook.plans import defaults, merges
from ratebook.plans.billing import (
    bill_reconnection_fees,
    emit_invoices,
    assign_invoice_ids,
)
from ratebook.plans.terms import Terms
from ratebook.plans.water import WaterBooks, opening_of
from ratebook.schemas import MEASURE_TOTAL
from ratebook.sources.warehouse import Warehouse
from ratebook.sources.writes import Replace


def unbilled_consumption(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each property's water counters (current and as of its last invoice) and return its unbilled volume.

    Overwrites `metered_properties` with the properties and both counters. Billed volume is inferred from invoice dates
    only. Initializes the water ledger if it is missing; from then on, the ledger tracks each invoice's actual volume.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    read = warehouse.read
    metered_properties = consumption.with_consumption_counters(
        read("properties"), read("invoices"), read("meter_movements")
    )
    warehouse.commit(
        Replace("metered_properties", metered_properties), *opening_of(warehouse)
    )
    return read("metered_properties").select(
        "property_id",
        "parcel",
        "accumulated_m3",
        "last_issue_date",
        "m3_at_last_invoice",
        "unbilled_m3",
    )


def bill_from_water_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: date = defaults.AS_OF,
    tariffs: Tariffs = DEFAULT_TARIFFS,
    due_days: int = defaults.DUE_DAYS,
) -> DataFrame:
    """Merge staged movements, update the water counters, and bill their difference in the month containing `month`.

    Skipped months and late-arriving readings carry over to the next invoice, and nothing is billed twice regardless of
    which jobs issued earlier invoices. New deltas and those changed by late-arriving readings are written to
    `movement_deltas`. Returns every property with its counters.
    """
    warehouse, (first_day, last_day) = Warehouse(
        spark, data_dir, out_dir
    ), month_bounds(month)
    warehouse.commit(*opening_of(warehouse))
    merges.merge_movements(spark, data_dir, warehouse.out.uri)
    warehouse = Warehouse(spark, data_dir, warehouse.out.uri)
    read = warehouse.read
    water_ledger = WaterBooks(warehouse, warehouse.read("properties"))

    last_billed = water_ledger.counters.select(
        "property_id", F.col("last_issue_date").alias("billed_through")
    )
    billing_days = billing.generate_billing_days(
        read("properties"), first_day, last_day
    ).join(last_billed, "property_id")
    billing_days = water_ledger.with_unbilled_m3(
        billing_days.filter("(issue_date > billed_through) IS NOT FALSE"), first_day
    )
    billing_days = Terms(tariffs, due_days).on(
        billing.with_charges(billing_days, read("property_charges")),
        F.col("issue_date"),
    )
    issued = assign_invoice_ids(warehouse, billing.build_draft_invoices(billing_days))
    warehouse.commit(*water_ledger.issuing(issued, last_day))
    return (
        ledger.after_entries(water_ledger.counters, issued)
        .join(issued, "property_id", "left")
        .selectExpr(
            "property_id",
            "opening_m3",
            "accumulated_m3",
            "issue_date",
            "m3 AS billed_m3",
            "total",
            "m3_at_last_invoice",
            f"CAST(accumulated_m3 - m3_at_last_invoice AS {MEASURE_TOTAL}) AS unbilled_m3",
        )
    )


def billed_water_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: date = defaults.AS_OF,
) -> DataFrame:
    """Backfill invoices, bill `month` with its fees and the next month from the counters, and return the water ledger.

    Four separate job runs issue these invoices. Each records its billed volumes in the shared ledger, so the last run
    bills exactly the remaining volume.
    """
    output_uri, (this_month, next_month) = Warehouse(
        spark, data_dir, out_dir
    ).out.uri, consecutive_month_bounds(month, 2)
    emit_invoices(spark, data_dir, output_uri)
    bill_reconnection_fees(spark, data_dir, output_uri, month=month)
    emit_invoices(
        spark, data_dir, output_uri, first_day=this_month[0], last_day=this_month[1]
    )
    bill_from_water_counters(spark, data_dir, output_uri, month=next_month[0])
    read = Warehouse(spark, output_uri).read
    return ledger.statement(
        read("water_ledger"), read("water_counters"), read("invoices")
    )
