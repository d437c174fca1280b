"""Jobs that fit models to payment and consumption history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratebook.models import forecast, late_payment, segments
from ratebook.operators.consumption import aggregate_monthly_consumption
from ratebook.plans import defaults
from ratebook.sources.warehouse import Warehouse


def late_payment_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    split_on: date = defaults.EMISSION_START,
    known_through: date = defaults.HISTORY_END,
) -> DataFrame:
    """Predict the probability of late payment for each invoice issued on or after `split_on`.

    The model is trained on invoices issued and due before that date. `was_late` is the ground-truth
    label, available for invoices due by `known_through`.
    """
    read = Warehouse(spark, data_dir).read
    labeled_invoices = late_payment.label_late_invoices(
        read("invoices"), read("payment_applications"), read("payments"), known_through
    )
    return late_payment.score_invoices(labeled_invoices, read("properties"), split_on)


def consumption_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = defaults.HISTORY_END,
    min_history_months: int = 6,
) -> DataFrame:
    """Forecast each property's consumption for the month containing the date `month`, using only earlier months."""
    read = Warehouse(spark, data_dir).read
    monthly = aggregate_monthly_consumption(read("meter_movements"))
    return forecast.forecast_month(
        monthly, read("properties"), month, min_history_months
    )


def consumption_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    year_start: date = defaults.BILLING_START,
    segment_count: int = 4,
) -> DataFrame:
    """Segment properties by their seasonal consumption pattern."""
    monthly = aggregate_monthly_consumption(
        Warehouse(spark, data_dir).read("meter_movements")
    )
    return segments.with_segments(
        segments.compute_quarterly_shares(monthly, year_start), segment_count
    )
