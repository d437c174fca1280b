"""Jobs that compute consumption from meter movements and detect anomalies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import consumption, service
from ratebook.plans import defaults
from ratebook.sources.warehouse import Warehouse


def movement_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter movement's delta and its property's running total in cubic metres."""
    return consumption.compute_running_totals(
        Warehouse(spark, data_dir).read("meter_movements")
    )


def reading_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumption between a meter's consecutive readings, including adjustments, and flag negative values."""
    return consumption.compute_consumption_between_readings(
        Warehouse(spark, data_dir).read("meter_movements")
    )


def invoice_period_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each invoice, compute the property's water consumption since the previous invoice."""
    read = Warehouse(spark, data_dir).read
    return consumption.compute_consumption_between_invoices(
        read("invoices"), read("meter_movements")
    )


def missed_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = defaults.METERING_START,
    last_day: date = defaults.HISTORY_END,
) -> DataFrame:
    """Find gaps of consecutive months in which an active meter has no reading."""
    read = Warehouse(spark, data_dir).read
    return consumption.find_reading_gaps(
        read("properties"),
        read("meters"),
        read("meter_movements"),
        history_start,
        last_day,
    )


def consumption_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: int = 3,
    lookback_months: int = 6,
    min_months: int = 3,
) -> DataFrame:
    """Flag months in which a property's consumption far exceeds its baseline, suggesting a leak or misreading."""
    return consumption.detect_consumption_spikes(
        Warehouse(spark, data_dir).read("meter_movements"),
        factor,
        lookback_months,
        min_months,
    )


def consumption_while_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties with metered consumption after their water was disconnected."""
    read = Warehouse(spark, data_dir).read
    return consumption.find_consumption_after_cut(
        service.open_cuts(read("service_orders")),
        read("properties"),
        read("meter_movements"),
    )


def consumption_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly consumption percentiles by land use, to evaluate the volume included in the tariff."""
    read = Warehouse(spark, data_dir).read
    return consumption.compute_percentiles_by_land_use(
        read("meter_movements"), read("properties")
    )
