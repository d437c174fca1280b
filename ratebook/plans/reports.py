"""Administrator reports and data exports for downstream systems."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.amounts import round_to_cents, sum_volume
from ratebook.functions.dates import month_index, format_month_index
from ratebook.functions.payments import is_web_payment
from ratebook.operators import arrears, consumption, payments
from ratebook.operators.keyed import union_all
from ratebook.plans import defaults
from ratebook.schemas import conform_to_schema
from ratebook.sources.warehouse import Warehouse
from ratebook.sources.writes import Replace


def report_arrears(
    spark: SparkSession, data_dir: str, *, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Report each parcel's outstanding balance and how long it has been owed."""
    read = Warehouse(spark, data_dir).read
    return arrears.arrears_report(read("invoices"), read("properties"), as_of)


def report_feed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments received through the feed, with their applied and unapplied amounts."""
    read = Warehouse(spark, data_dir).read
    feed_payments = read("payments").filter(~is_web_payment())
    return payments.with_application_summary(
        feed_payments, read("payment_applications"), read("properties")
    ).select(
        "payment_id",
        "parcel",
        "paid_at",
        "amount",
        "medium",
        "receipt_ref",
        "invoice_count",
        "applied",
        "unapplied",
    )


def report_web_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments made through the portal, with a summary of the invoices they were applied to."""
    read = Warehouse(spark, data_dir).read
    web_payments = read("payments").filter(is_web_payment())
    return payments.with_application_summary(
        web_payments, read("payment_applications"), read("properties")
    ).select(
        "payment_id",
        "parcel",
        "paid_at",
        "amount",
        "receipt_ref",
        "invoice_count",
        "applied",
        "first_invoice_id",
    )


def report_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly water consumption per parcel."""
    read = Warehouse(spark, data_dir).read
    return consumption.build_consumption_report(
        read("meter_movements"), read("properties")
    )


class Report(NamedTuple):
    """A report's job and the column summed as a control total to reconcile its export."""

    job: Callable[[SparkSession, str], DataFrame]
    control_column: str


REPORTS = {
    "morosidad": Report(report_arrears, "pending_amount"),
    "pagosxml": Report(report_feed_payments, "amount"),
    "pagosweb": Report(report_web_payments, "amount"),
    "consumo": Report(report_consumption, "consumption_m3"),
}


def report(spark: SparkSession, data_dir: str, *, name: str | None = None) -> DataFrame:
    """Run a report by name. Raises `ValueError` if the name is missing or unknown."""
    if name not in REPORTS:
        raise ValueError(
            f"the report name must be one of {', '.join(REPORTS)}, not {name!r}"
        )
    return REPORTS[name].job(spark, data_dir)


def export_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every report as JSON Lines to `reports/<name>`, with its column names in `_columns.json`.

    Returns each report's column names, row count and control total, read back from the written files.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    tables = {name: f"reports/{name}" for name in REPORTS}
    warehouse.commit(
        *(
            Replace(
                table, report(spark, warehouse.location, name=name), file_format="json"
            )
            for name, table in tables.items()
        )
    )
    summaries = []
    for name, table in tables.items():
        exported = warehouse.read(table)
        summaries.append(
            exported.agg(
                F.lit(name).alias("report_name"),
                F.lit(",".join(exported.columns)).alias("column_names"),
                F.count("*").alias("row_count"),
                sum_volume(REPORTS[name].control_column).alias("control_total"),
            )
        )
    return union_all(summaries)


class BaseTable(NamedTuple):
    """Publish settings for a table: the date column for monthly partitions, control total column and null defaults."""

    month_of: str | None = None
    control_column: str | None = None
    defaults: dict[str, str | bool] | None = None


BASE_TABLES = {
    "meter_movements": BaseTable(month_of="moved_at"),
    "invoice_lines": BaseTable(month_of="issue_date", control_column="subtotal"),
    "invoices": BaseTable(month_of="issue_date", control_column="total"),
    "payments": BaseTable(month_of="paid_at", control_column="amount"),
    "audit_log": BaseTable(month_of="changed_at"),
    "payment_applications": BaseTable(control_column="applied_amount"),
    "persons": BaseTable(),
    "portal_users": BaseTable(),
    "user_properties": BaseTable(),
    "properties": BaseTable(),
    "ownerships": BaseTable(),
    "meters": BaseTable(defaults={"active": True}),
    "property_charges": BaseTable(defaults={"active": True}),
    "service_orders": BaseTable(defaults={"status": codes.ORDER_OPEN}),
}


def publish_base_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the warehouse data as fourteen flat tables under `base/`, with the fact tables partitioned by month.

    Returns the row count and control total per table and month, read back from the written files.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    warehouse.commit(
        *(
            _build_publish_write(warehouse, name, config)
            for name, config in BASE_TABLES.items()
        )
    )
    published = union_all(
        warehouse.read(f"base/{name}").select(
            F.lit(name).alias("table_name"),
            "month" if config.month_of else F.lit("all").alias("month"),
            (
                F.col(config.control_column) if config.control_column else F.lit(None)
            ).alias("amount"),
        )
        for name, config in BASE_TABLES.items()
    )
    return published.groupBy("table_name", "month").agg(
        F.count("*").alias("row_count"),
        round_to_cents(F.sum("amount")).alias("control_total"),
    )


def _build_publish_write(warehouse: Warehouse, name: str, config: BaseTable) -> Replace:
    df = (
        conform_to_schema(warehouse.read(name), name)
        .drop("line_items")
        .fillna(config.defaults or {})
    )
    if not config.month_of:
        return Replace(f"base/{name}", df)
    # Rebalance by month to avoid small files and to split skewed months across multiple tasks.
    rebalanced = df.withColumn(
        "month", format_month_index(month_index(config.month_of))
    ).hint("rebalance", "month")
    return Replace(f"base/{name}", rebalanced, partition_by=["month"])
