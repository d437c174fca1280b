"""Jobs that analyze persons and property ownership."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import ownership, persons
from ratebook.operators.keyed import only
from ratebook.plans import defaults
from ratebook.sources.warehouse import Warehouse


def person_holdings(
    spark: SparkSession, data_dir: str, *, person_id: int | None = None
) -> DataFrame:
    """List each person's current properties with the ownership start date and co-owner count."""
    read = Warehouse(spark, data_dir).read
    return only(
        ownership.holdings(read("persons"), read("ownerships"), read("properties")),
        "person_id",
        person_id,
    )


def owner_at_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the property's owners as of each invoice's issue date, and whether any of them is still an owner."""
    read = Warehouse(spark, data_dir).read
    return ownership.owners_at_issue(read("invoices"), read("ownerships"))


def ownership_gaps(
    spark: SparkSession, data_dir: str, *, last_day: date = defaults.HISTORY_END
) -> DataFrame:
    """Find the date ranges in which a property had no recorded owner."""
    read = Warehouse(spark, data_dir).read
    return ownership.gaps(read("properties"), read("ownerships"), last_day)


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of properties linked by shared owners, and sum each component's debt."""
    read = Warehouse(spark, data_dir).read
    return ownership.linked_groups(
        read("ownerships"), read("properties"), read("invoices")
    )


def duplicate_persons(
    spark: SparkSession, data_dir: str, *, max_edits: int = 3, max_holders: int = 20
) -> DataFrame:
    """Find likely duplicate persons registered under different identity documents.

    Duplicates share an email or phone and have names within edit distance `max_edits`. A contact shared by more
    than `max_holders` persons is treated as a placeholder and is not used for matching.
    """
    return persons.likely_duplicates(
        Warehouse(spark, data_dir).read("persons"), max_edits, max_holders
    )
