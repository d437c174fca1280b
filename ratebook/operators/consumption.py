"""Compute water consumption from meter movements.

A reading's delta is its value minus the meter's previous reading. A credit's delta is its negated
volume and a debit's delta is its volume. Negative deltas and duplicate movements are included as is.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.amounts import or_zero, sum_volume
from ratebook.functions.dates import timestamp_to_date, month_index, format_month_index
from ratebook.functions.text import first_matching_label, normalize_text
from ratebook.operators.keyed import get_latest_per_key, lookup_join, union_all
from ratebook.operators.meters import METER_KEY
from ratebook.operators.properties import with_parcel
from ratebook.operators.timeline import Timeline, running_last, running_sum
from ratebook.schemas import MEASURE_TOTAL
from ratebook.sources.scratch import materialize

MOVEMENT_ORDER = ("moved_at", "movement_id")
DELTA_COLUMNS = (*METER_KEY, *MOVEMENT_ORDER, "type_code", "m3")

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def is_reading() -> Column:
    """Return true if the movement is a meter reading."""
    return F.col("type_code") == codes.READING


def adjustment_m3() -> Column:
    """Return the signed volume of a credit or debit, or null for other movements."""
    type_code, m3 = F.col("type_code"), F.col("m3")
    return F.when(type_code == codes.CREDIT, -m3).when(type_code == codes.DEBIT, m3)


def sortable_reading() -> Column:
    """Return a reading as a struct that sorts chronologically, or null for other movements."""
    return F.when(is_reading(), F.struct(*MOVEMENT_ORDER, "m3"))


def with_deltas(movements: DataFrame) -> DataFrame:
    """Add each movement's `delta`, which is null for a meter's first reading."""
    delta = F.when(is_reading(), F.col("m3") - F.col("previous_m3")).otherwise(
        adjustment_m3()
    )
    return (
        Timeline(movements, METER_KEY, MOVEMENT_ORDER)
        .add(previous_m3=running_last(F.when(is_reading(), F.col("m3"))).before())
        .rows()
        .withColumn("delta", delta)
        .drop("previous_m3")
    )


def get_last_readings_before(movements: DataFrame, cutoff: Column) -> DataFrame:
    """Return each meter's last reading before `cutoff`."""
    prior_readings = movements.select(*DELTA_COLUMNS).filter(
        (F.col("moved_at") < cutoff) & is_reading()
    )
    return get_latest_per_key(prior_readings, METER_KEY, MOVEMENT_ORDER)


def get_movements_since(movements: DataFrame, cutoff: Column) -> DataFrame:
    """Return movements at or after `cutoff`, plus each meter's last prior reading, which their deltas depend on."""
    recent = movements.select(*DELTA_COLUMNS).filter(F.col("moved_at") >= cutoff)
    return recent.unionByName(get_last_readings_before(movements, cutoff))


def compute_changed_deltas(
    movements: DataFrame, is_new: Column, since: Column
) -> DataFrame:
    """Return new movements and the readings whose delta they change, with `delta` and `previous_delta`.

    All new movements must be at or after `since`.
    """
    affected = movements.join(
        movements.filter(is_new).select(*METER_KEY).distinct(),
        list(METER_KEY),
        "left_semi",
    )
    recent = materialize(get_movements_since(affected, since))
    old_deltas = with_deltas(recent.filter(~is_new)).selectExpr(
        "movement_id", "delta AS previous_delta"
    )
    new_deltas = with_deltas(recent).join(old_deltas, "movement_id", "left")
    return new_deltas.filter(is_new | F.expr("delta IS DISTINCT FROM previous_delta"))


def aggregate_daily_consumption(movements: DataFrame) -> DataFrame:
    """Sum deltas into `m3` per property and `day`, omitting days with no delta."""
    return _aggregate_consumption(movements, timestamp_to_date("moved_at").alias("day"))


def aggregate_monthly_consumption(movements: DataFrame) -> DataFrame:
    """Sum deltas into `m3` per property and `month_no` (see `month_index`), omitting months with no delta."""
    return _aggregate_consumption(movements, month_index("moved_at").alias("month_no"))


def _aggregate_consumption(movements: DataFrame, period: Column) -> DataFrame:
    deltas = with_deltas(movements).filter("delta IS NOT NULL")
    return deltas.groupBy("property_id", period).agg(sum_volume("delta").alias("m3"))


def compute_running_totals(movements: DataFrame) -> DataFrame:
    """Compute each movement's delta and the inclusive running total across all of its property's meters."""
    deltas = with_deltas(movements).select(
        "movement_id", *METER_KEY, "moved_at", "delta"
    )
    return (
        Timeline(deltas, ["property_id"], MOVEMENT_ORDER, sized_like=movements)
        .add(accumulated_m3=running_sum(F.col("delta")))
        .rows()
        .withColumn("delta", F.col("delta").cast(MEASURE_TOTAL))
        .withColumn("accumulated_m3", or_zero("accumulated_m3").cast(MEASURE_TOTAL))
    )


def compute_consumption_between_readings(movements: DataFrame) -> DataFrame:
    """For each reading, compute the metered volume since the previous reading plus any adjustments in between."""
    metered = F.col("m3") - F.col("previous.m3")
    adjustment = F.col("adjusted") - F.col("previous.adjusted")
    verdict_rules = {
        "first": F.isnull("previous"),
        "negative": metered + adjustment < 0,
    }
    # An adjustment with the same timestamp as a reading belongs to the period that the reading closes.
    order_by = ["moved_at", "is_reading", "movement_id"]
    return (
        Timeline(movements.withColumn("is_reading", is_reading()), METER_KEY, order_by)
        .add(adjusted=running_sum(or_zero(adjustment_m3())))
        .add(
            previous=running_last(
                F.when(is_reading(), F.struct("moved_at", "m3", "adjusted"))
            ).before()
        )
        .rows()
        .filter("is_reading")
        .select(
            "movement_id",
            *METER_KEY,
            "moved_at",
            F.col("previous.moved_at").alias("previous_at"),
            metered.cast(MEASURE_TOTAL).alias("metered_m3"),
            adjustment.cast(MEASURE_TOTAL).alias("adjustment_m3"),
            (metered + adjustment).cast(MEASURE_TOTAL).alias("consumption_m3"),
            first_matching_label(verdict_rules, otherwise="ok").alias("verdict"),
        )
    )


def compute_consumption_between_invoices(
    invoices: DataFrame, movements: DataFrame
) -> DataFrame:
    """For each invoice, compute its property's cumulative volume through the issue date and since the prior invoice."""
    issued = invoices.select(
        "property_id", F.col("issue_date").alias("day"), "invoice_id"
    )
    is_invoice = F.isnotnull("invoice_id")
    accumulated = F.col("accumulated")
    return (
        # Consumption rows have a null invoice id, so they sort before an invoice on the same day.
        Timeline(
            union_all([issued, aggregate_daily_consumption(movements)]),
            ["property_id"],
            ["day", "invoice_id"],
            invoices,
        )
        .add(accumulated=running_sum(or_zero("m3")))
        .add(
            previous=running_last(
                F.when(is_invoice, F.struct("day", "accumulated"))
            ).before()
        )
        .rows()
        .filter(is_invoice)
        .select(
            "invoice_id",
            "property_id",
            F.col("day").alias("issue_date"),
            F.col("previous.day").alias("previous_issue_date"),
            accumulated.cast(MEASURE_TOTAL).alias("accumulated_m3"),
            (accumulated - F.col("previous.accumulated"))
            .cast(MEASURE_TOTAL)
            .alias("period_m3"),
        )
    )


def with_consumption_counters(
    properties: DataFrame, invoices: DataFrame, movements: DataFrame
) -> DataFrame:
    """Add each property's cumulative volume, both current and as of its last invoice, and the unbilled difference."""
    last_invoices = invoices.groupBy("property_id").agg(
        F.max("issue_date").alias("last_issue_date")
    )
    return (
        properties.join(last_invoices, "property_id", "left")
        .join(aggregate_daily_consumption(movements), "property_id", "left")
        .groupBy(*properties.columns, "last_issue_date")
        .agg(
            sum_volume("m3").alias("accumulated_m3"),
            sum_volume("m3", F.col("day") <= F.col("last_issue_date")).alias(
                "m3_at_last_invoice"
            ),
        )
        .withColumn(
            "unbilled_m3",
            F.expr("accumulated_m3 - m3_at_last_invoice").cast(MEASURE_TOTAL),
        )
    )


def build_consumption_report(movements: DataFrame, properties: DataFrame) -> DataFrame:
    """Report the reading count, metered volume, credits, debits and net consumption per parcel and month."""
    type_code = F.col("type_code")
    monthly_totals = (
        with_deltas(movements.filter(type_code.isin(*codes.MOVEMENT_LABELS)))
        .groupBy("property_id", month_index("moved_at").alias("month_no"))
        .agg(
            F.count_if(is_reading()).alias("readings"),
            sum_volume("delta", is_reading()).alias("metered_m3"),
            sum_volume("m3", type_code == codes.CREDIT).alias("credit_m3"),
            sum_volume("m3", type_code == codes.DEBIT).alias("debit_m3"),
        )
    )
    return with_parcel(monthly_totals, properties).select(
        "parcel",
        format_month_index(F.col("month_no")).alias("month"),
        "readings",
        "metered_m3",
        "credit_m3",
        "debit_m3",
        F.expr("metered_m3 + debit_m3 - credit_m3")
        .cast(MEASURE_TOTAL)
        .alias("consumption_m3"),
    )


def find_reading_gaps(
    properties: DataFrame,
    meters: DataFrame,
    movements: DataFrame,
    history_start: date,
    last_day: date,
) -> DataFrame:
    """Find ranges of consecutive months, through the month of `last_day`, in which an active meter has no reading.

    Readings are expected from a meter's first reading onward. For a meter that was never read, they are
    expected from `history_start` or its property's registration date, whichever is later.
    """
    active_meters = (
        meters.filter("active AND meter_serial IS NOT NULL")
        .join(properties.select("property_id", "registered_on"), "property_id")
        .groupBy(*METER_KEY)
        .agg(
            F.greatest(
                F.min(month_index("registered_on")), month_index(history_start)
            ).alias("expected_from")
        )
    )
    reading_months = (
        movements.filter(is_reading())
        .select(*METER_KEY, month_index("moved_at").alias("read_in"))
        .distinct()
        .withColumn(
            "next_read_in",
            F.lead("read_in").over(Window.partitionBy(*METER_KEY).orderBy("read_in")),
        )
    )
    gap_start = F.coalesce(F.col("read_in") + 1, "expected_from")
    gap_end = F.least(F.col("next_read_in") - 1, month_index(last_day))
    return (
        active_meters.join(reading_months, list(METER_KEY), "left")
        .filter(gap_start <= gap_end)
        .select(
            *METER_KEY,
            format_month_index(gap_start).alias("first_month"),
            format_month_index(gap_end).alias("last_month"),
            (gap_end - gap_start + 1).alias("months_missed"),
            (gap_end == month_index(last_day)).alias("ongoing"),
        )
    )


def detect_consumption_spikes(
    movements: DataFrame, factor: int, lookback_months: int, min_months: int
) -> DataFrame:
    """Find months in which a property's consumption exceeds `factor` times its median over the lookback window."""
    lookback_window = (
        Window.partitionBy("property_id")
        .orderBy("month_no")
        .rangeBetween(-lookback_months, -1)
    )
    month_count = F.array_size("recent")
    lower_median = F.get(F.sort_array("recent"), ((month_count - 1) / 2).cast("int"))
    return (
        aggregate_monthly_consumption(movements)
        .withColumn("recent", F.collect_list("m3").over(lookback_window))
        .select(
            "property_id",
            format_month_index(F.col("month_no")).alias("month"),
            F.col("m3").alias("consumption_m3"),
            lower_median.alias("usual_m3"),
            month_count.alias("months_used"),
        )
        .filter(F.col("months_used") >= min_months)
        .filter(
            (F.col("usual_m3") > 0)
            & (F.col("consumption_m3") > factor * F.col("usual_m3"))
        )
    )


def find_consumption_after_cut(
    cuts: DataFrame, properties: DataFrame, movements: DataFrame
) -> DataFrame:
    """Find properties with positive metered consumption between their first and last readings after `cut_at`."""
    by_property = (
        lookup_join(movements.filter(is_reading()), cuts, ["property_id"], "inner")
        .filter("moved_at > cut_at")
        .groupBy(*METER_KEY, "cut_at")
        .agg(
            F.count("*").alias("readings"),
            F.min(sortable_reading()).alias("first"),
            F.max(sortable_reading()).alias("last"),
        )
        .groupBy("property_id", "cut_at")
        .agg(
            F.sum("readings").alias("readings"),
            F.max("last.moved_at").alias("last_read_at"),
            sum_volume(F.col("last.m3") - F.col("first.m3")).alias("m3_since_cut"),
        )
        .filter("m3_since_cut > 0")
    )
    return with_parcel(by_property, properties).select(
        "property_id", "parcel", "cut_at", "readings", "last_read_at", "m3_since_cut"
    )


def compute_percentiles_by_land_use(
    movements: DataFrame, properties: DataFrame
) -> DataFrame:
    """Approximate the p50, p90 and p99 of monthly consumption per land use, using mergeable sketches."""
    quantiles = {"p50_m3": 0.5, "p90_m3": 0.9, "p99_m3": 0.99}
    return (
        aggregate_monthly_consumption(movements)
        .join(
            properties.select(
                "property_id", normalize_text("land_use").alias("land_use")
            ),
            "property_id",
        )
        .groupBy("land_use", "month_no")
        .agg(
            F.count("*").alias("property_count"),
            F.percentile_approx(
                "m3", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .select(
            "land_use",
            format_month_index(F.col("month_no")).alias("month"),
            "property_count",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def meter_totals(movements: DataFrame) -> DataFrame:
    """Aggregate each meter's movement count, last reading and cumulative volume, in batch or streaming mode.

    Reading deltas sum to the last reading minus the first, so the aggregation state per meter has a
    fixed size and does not depend on arrival order.
    """
    first = F.min(sortable_reading())
    last = F.max(sortable_reading())
    return movements.groupBy(*METER_KEY).agg(
        F.count("*").alias("movements"),
        last["moved_at"].alias("last_read_at"),
        last["m3"].alias("last_reading_m3"),
        (or_zero(last["m3"] - first["m3"]) + sum_volume(adjustment_m3()))
        .cast(MEASURE_TOTAL)
        .alias("accumulated_m3"),
    )
