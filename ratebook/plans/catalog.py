"""Jobs that load and compare editions of the XML catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators import consumption, tariffs
from ratebook.plans.terms import STANDING_TERMS, Terms, stated_terms, terms_history
from ratebook.sources import catalog
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import Warehouse
from ratebook.sources.writes import Replace, quarantine


def catalog_load_tariffs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every catalog edition into the `tariffs` table and flag the current edition.

    The current edition is the latest well-formed one. Malformed files go to `quarantine/catalog`.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    files = _load_catalog_files(warehouse)
    warehouse.commit(
        Replace("tariffs", tariffs.build_tariff_table(catalog.editions(files))),
        quarantine("catalog", catalog.bad_files(files)),
    )
    return warehouse.read("tariffs")


def catalog_load_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    terms: Terms = STANDING_TERMS
) -> DataFrame:
    """Load the prices and deadlines of every catalog edition into the `terms` table, with their effective dates.

    Each row is valid from `valid_from` until `valid_to`. The first row has no start date and the last has no end date.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    warehouse.commit(
        Replace(
            "terms", terms_history(stated_terms(warehouse.read("xml_files")), terms)
        )
    )
    return warehouse.read("terms")


def catalog_load_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every edition's parameters, code lists and charge periods into lookup tables.

    Overwrites `system_parameters`, `code_lists` and `charge_periods`, and returns the rows of all three.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    entries = materialize(
        catalog.lookup_rows(
            catalog.editions(catalog.read_catalog_files(warehouse.read("xml_files")))
        )
    )
    is_parameter = F.col("list_name") == catalog.PARAMETER_LIST
    is_period = F.col("list_name") == catalog.PERIOD_LIST
    periods = entries.filter(is_period).withColumnRenamed("int_value", "period_months")
    warehouse.commit(
        Replace(
            "system_parameters",
            entries.filter(is_parameter).select("file_id", "entry_name", "int_value"),
        ),
        Replace(
            "code_lists",
            entries.filter(~is_parameter & ~is_period).drop("int_value", "period_days"),
        ),
        Replace("charge_periods", periods.drop("list_name")),
    )
    return entries


def tariff_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tariff attributes added, removed or changed between consecutive editions."""
    return tariffs.diff_editions(
        catalog.editions(_load_catalog_files(Warehouse(spark, data_dir)))
    )


def tariff_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice the full consumption history under each edition's water tariff, grouped by land use."""
    warehouse = Warehouse(spark, data_dir)
    return tariffs.compute_water_revenue_by_edition(
        catalog.editions(_load_catalog_files(warehouse)),
        consumption.aggregate_monthly_consumption(warehouse.read("meter_movements")),
        warehouse.read("properties"),
        warehouse.read("property_charges"),
    )


def _load_catalog_files(warehouse: Warehouse) -> DataFrame:
    """Parse and materialize the catalog files, a small subset of `xml_files`, to avoid rescanning the whole table."""
    return materialize(catalog.read_catalog_files(warehouse.read("xml_files")))
