"""Tariffs: charge pricing and comparison of catalogue editions."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.amounts import round_to_cents, sum_money
from ratebook.functions.text import first_matching_label, normalize_text, try_parse
from ratebook.operators.charges import with_water_service
from ratebook.operators.numbering import with_row_numbers
from ratebook.schemas import MONEY, MONEY_TOTAL
from ratebook.sources import catalog

# Tariff fields used as divisors of amounts or month counts.
DIVISOR_FIELDS = ("licence_months", "tax_months", "garbage_step_m2", "parks_months")


@dataclass(frozen=True)
class Tariffs:
    """The prices of the five recurring charges. The defaults are the standard municipal tariffs."""

    water_minimum: Decimal = Decimal(5000)
    water_included_m3: Decimal = Decimal(30)
    water_extra_m3_price: Decimal = Decimal(1000)
    licence_fee: Decimal = Decimal(150000)
    licence_months: int = 6
    tax_rate: Decimal = Decimal("0.01")
    tax_months: int = 12
    garbage_minimum: Decimal = Decimal(150)
    garbage_included_m2: Decimal = Decimal(400)
    garbage_step_m2: Decimal = Decimal(75)
    garbage_step_price: Decimal = Decimal(300)
    parks_fee: Decimal = Decimal(2000)
    parks_months: int = 1

    def __post_init__(self) -> None:
        if missing := [name for name, value in vars(self).items() if value is None]:
            raise ValueError(f"tariff values are missing: {', '.join(missing)}")
        for divisor in DIVISOR_FIELDS:
            if getattr(self, divisor) <= 0:
                raise ValueError(f"the tariff value {divisor} must be above 0")


DEFAULT_TARIFFS = Tariffs()


def charge_amounts(m3: Column) -> dict[str, Column]:
    """Return each charge's invoice amount for water volume `m3`, rounded to cents; null in months when it is not due.

    Requires `area_m2`, `fiscal_value`, `registered_on`, `issue_date`, and a column for each `Tariffs` field.
    """
    months_registered = "(year(issue_date) - year(registered_on)) * 12 + month(issue_date) - month(registered_on)"
    garbage_steps = "CAST(ceil(greatest(coalesce(area_m2, 0) - garbage_included_m2, 0) / garbage_step_m2) AS dec(16))"
    amounts = {
        codes.WATER: water_amount(
            m3,
            *map(F.col, ("water_minimum", "water_included_m3", "water_extra_m3_price")),
        ),
        codes.LICENCE: F.expr(
            f"if(({months_registered}) % licence_months = 0, licence_fee, NULL)"
        ),
        codes.TAX: F.expr("coalesce(fiscal_value, 0) * tax_rate / tax_months"),
        codes.GARBAGE: F.expr(
            f"{garbage_steps} * garbage_step_price + garbage_minimum"
        ),
        codes.PARKS: F.expr(
            f"if(({months_registered}) % parks_months = 0, parks_fee, NULL)"
        ),
    }
    return {code: round_to_cents(amount, MONEY) for code, amount in amounts.items()}


def water_amount(
    m3: Column, minimum: Column, included_m3: Column, extra_m3_price: Column
) -> Column:
    """Return the minimum charge plus the prorated price of any volume above `included_m3`, rounded to cents."""
    # Cast to a narrower decimal so the multiplication does not lose precision.
    extra_m3 = F.greatest(m3 - included_m3, F.lit(0)).cast("decimal(18,6)")
    return round_to_cents(minimum + extra_m3 * extra_m3_price)


def build_tariff_table(editions: DataFrame) -> DataFrame:
    """Return the tariffs of every edition, with `is_current` flagging those of the latest edition."""
    latest_file_id = editions.agg(
        F.max_by("file_id", F.struct(*catalog.EDITION_ORDER))
    ).scalar()
    return catalog.tariff_rows(editions).withColumn(
        "is_current", F.col("file_id") == latest_file_id
    )


def diff_editions(editions: DataFrame) -> DataFrame:
    """Return one row per concept attribute changed since the previous edition. 0.5 and 0.50 compare as equal."""
    old_concepts = F.col("previous.concepts")
    new_concepts = F.col("concepts")
    concept_id = F.col("concept_id")
    old = F.col("old")
    new = F.col("new")
    attributes = [
        F.struct(
            F.lit(attribute).alias("attribute"),
            try_parse(old[f"_{attribute}"], "string").alias("old_value"),
            try_parse(new[f"_{attribute}"], "string").alias("new_value"),
        )
        for attribute in catalog.CONCEPT_ATTRIBUTES
    ]
    old_number, new_number = (
        try_parse(F.col(column), "decimal(38,18)")
        for column in ("old_value", "new_value")
    )
    is_numerically_equal = F.when(
        F.col("attribute") != "nombre", old_number == new_number
    )
    return (
        _with_previous_edition(editions.select(*catalog.EDITION_ORDER, "concepts"))
        .filter("previous IS NOT NULL")
        .withColumn(
            "concept_id",
            F.explode(
                F.array_union(
                    catalog.entry_ids(old_concepts), catalog.entry_ids(new_concepts)
                )
            ),
        )
        .withColumn("old", catalog.entry_with_id(old_concepts, concept_id))
        .withColumn("new", catalog.entry_with_id(new_concepts, concept_id))
        .select(
            F.col("file_id").alias("new_file_id"),
            F.col("previous.file_id").alias("old_file_id"),
            "concept_id",
            F.inline(F.array(*attributes)),
            first_matching_label(
                {"added": old.isNull(), "removed": new.isNull()}, "changed"
            ).alias("change_kind"),
        )
        .filter(~F.coalesce(is_numerically_equal, F.expr("old_value <=> new_value")))
    )


def compute_water_revenue_by_edition(
    editions: DataFrame,
    monthly_consumption: DataFrame,
    properties: DataFrame,
    charges: DataFrame,
) -> DataFrame:
    """Reprice the monthly consumption of properties with water service under each edition.

    Bills with the same land use and volume cost the same, so each distinct volume is priced once per edition.
    """
    price_columns = ("min_amount", "included_m3", "extra_m3_price")
    water_tariffs = (
        catalog.tariff_rows(editions, "received_at")
        .filter(F.col("code") == codes.WATER)
        .dropna(subset=price_columns)
    )
    tariffs_with_previous = _with_previous_edition(
        water_tariffs.select(*catalog.EDITION_ORDER, *price_columns)
    )
    serviced_properties = with_water_service(properties, charges).select(
        "property_id", normalize_text("land_use").alias("land_use")
    )
    bill_counts = (
        monthly_consumption.join(serviced_properties, "property_id")
        .groupBy("land_use", "m3")
        .agg(F.count("*").alias("bills"))
    )
    all_editions = tariffs_with_previous.agg(
        F.collect_list(F.struct("file_id", *price_columns, "previous"))
    ).scalar()
    bills, m3 = F.col("bills"), F.col("m3")
    price = water_amount(m3, *map(F.col, price_columns))
    previous_price = water_amount(
        m3, *(F.col("previous")[name] for name in price_columns)
    )
    return (
        bill_counts.withColumn("editions", all_editions)
        .select(*bill_counts.columns, F.inline("editions"))
        .groupBy("file_id", "land_use")
        .agg(
            F.sum(bills).alias("bills"),
            F.sum(F.when(m3 > F.col("included_m3"), bills).otherwise(0)).alias(
                "bills_above_minimum"
            ),
            sum_money(price * bills).alias("amount"),
            F.max(price - previous_price).cast(MONEY_TOTAL).alias("largest_increase"),
        )
    )


def _with_previous_edition(editions: DataFrame) -> DataFrame:
    """Add a 1-based `edition_no` and a `previous` struct holding the preceding edition's row."""
    numbered_df = with_row_numbers(editions, "edition_no", catalog.EDITION_ORDER)
    previous_df = numbered_df.select(
        F.expr("edition_no + 1 AS successor"),
        F.struct(*editions.columns).alias("previous"),
    )
    return numbered_df.join(previous_df, F.expr("edition_no = successor"), "left").drop(
        "successor"
    )
