"""Idempotent jobs that each merge one kind of staged row into its target table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.operators import (
    audit,
    charges,
    meters,
    ownership,
    payments,
    persons,
    properties,
)
from ratebook.operators.keyed import (
    anti_join,
    with_exists_flag,
    select_staged_kind,
    upsert,
)
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import Warehouse
from ratebook.sources.writes import Append, Replace, quarantine


def merge_persons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staged persons by identity document and return every person with their merge outcome.

    Also writes `quarantine/persons`, `checks/repeated_documents` and a preview of the result in
    `checks/first_persons`.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged = select_staged_kind(warehouse.read("staged_rows"), "person")
    existing = warehouse.read("persons")
    changes, rejected = persons.person_changes(
        staged, existing, warehouse.taken_ids("person_id")
    )
    merged = upsert(existing, changes, "person_id")
    warehouse.commit(
        Replace("persons", merged),
        quarantine("persons", rejected),
        Replace("checks/repeated_documents", persons.repeated_documents(staged)),
        Replace("checks/first_persons", persons.first_by_id(merged)),
    )
    return merged.select(
        "document", "person_id", "full_name", "email", "phone1", "phone2", "outcome"
    )


def merge_properties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staged properties by parcel, assign default charges to new ones and write each change to the audit log.

    Rows that predate their parcel's removal are quarantined. Returns every property with its merge outcome and,
    for new properties, the assigned charge codes.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged = select_staged_kind(warehouse.read("staged_rows"), "property")
    existing = warehouse.read("properties")
    staged, stale = properties.reject_removed_properties(
        staged, warehouse.read("removed_parcels")
    )
    audit_log = warehouse.read_or_empty("audit_log")
    changes, rejected = properties.build_property_changes(
        staged, existing, audit_log, warehouse.taken_ids("property_id")
    )
    merged = upsert(existing, changes, "property_id")
    is_new = F.col("outcome") == "inserted"
    audit_rows = audit.new_log_rows(
        properties.build_property_audit_entries(changes), audit_log
    )
    warehouse.commit(
        Replace("properties", merged),
        Append("property_charges", charges.default_charges(changes.filter(is_new))),
        Append("audit_log", audit_rows),
        quarantine("properties", rejected.unionByName(stale)),
    )
    new_charges = F.when(
        is_new, F.array_join(F.sort_array(charges.default_codes()), ",")
    ).otherwise("")
    return merged.select(
        "parcel", *merged.drop("parcel").columns, new_charges.alias("new_charges")
    )


def merge_ownership(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge staged associate and dissociate events into the ownership intervals and return all intervals."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    merged, rejected = ownership.merge_events(
        select_staged_kind(warehouse.read("staged_rows"), "ownership"),
        warehouse.read("ownerships"),
        warehouse.read("properties"),
        warehouse.read("persons"),
    )
    warehouse.commit(Replace("ownerships", merged), quarantine("ownership", rejected))
    return merged


def merge_tax_charge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert staged property tax charges for properties that don't have one, and return the new charges."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged = select_staged_kind(warehouse.read("staged_rows"), "charge")
    new_charges = materialize(
        charges.new_tax_charges(
            staged, warehouse.read("properties"), warehouse.read("property_charges")
        )
    )
    warehouse.commit(Append("property_charges", new_charges))
    return new_charges.select("property_id", "parcel", "code", "active", "staged_count")


def merge_meters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert staged meters that are not yet registered to their property.

    Returns the new meters. `listed_elsewhere` flags serial numbers already registered to another property.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged = select_staged_kind(warehouse.read("staged_rows"), "meter")
    existing = warehouse.read("meters")
    new_meters, rejected = meters.find_new_meters(
        staged, warehouse.read("properties"), existing
    )
    new_meters = materialize(
        with_exists_flag(
            new_meters,
            existing.dropna(subset="meter_serial"),
            ["meter_serial"],
            "listed_elsewhere",
        )
    )
    warehouse.commit(
        Append("meters", new_meters.withColumn("listed_on", F.lit(None))),
        quarantine("meters", rejected),
    )
    return new_meters.select(
        "row_id", "property_id", "meter_serial", "active", "listed_elsewhere"
    )


def merge_movements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append staged readings and adjustments in date order and return the new movements.

    Each row fans out to every meter on its parcel that has no existing movement at the start of that day.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged = select_staged_kind(warehouse.read("staged_rows"), "movement")
    candidates, rejected = meters.expand_movements_to_meters(
        staged, warehouse.read("properties"), warehouse.read("meters")
    )
    existing = warehouse.scan("meter_movements")
    used_ids = warehouse.taken_ids("movement_id")
    new_movements = meters.new_movements(candidates, existing, staged, used_ids)
    warehouse.commit(
        Append("meter_movements", new_movements), quarantine("movements", rejected)
    )
    return new_movements


def merge_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load staged payments, deduplicated by parcel, date and receipt, and return each staged row with its outcome.

    A missing amount stays null until `match_loaded_payments` matches the payment.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged = select_staged_kind(warehouse.read("staged_rows"), "payment")
    existing = warehouse.scan("payments")
    outcome = F.col("outcome")
    classified = payments.classify_staged_payments(
        staged, warehouse.read("properties"), existing
    )
    classified = payments.assign_payment_ids(
        classified, warehouse.taken_ids("payment_id"), where=outcome == "inserted"
    )
    warehouse.commit(
        Append("payments", classified.filter(outcome == "inserted")),
        quarantine(
            "payments", classified.filter(outcome.isin("invalid", "unknown_parcel"))
        ),
    )
    return classified.select(
        "row_id",
        "property_id",
        "op_date",
        "amount",
        "medium",
        "receipt_ref",
        "outcome",
        "payment_id",
    )


def assign_default_charges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    known_concepts: Collection[str] = tuple(codes.CHARGE_CONCEPTS.values()),
) -> DataFrame:
    """Backfill each property's missing default charges based on its land use, and return the new charges.

    An inactive charge counts as present. Fails before writing if a default charge is not in `known_concepts`.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    expected_charges = charges.default_charges(
        warehouse.read("properties"), known_concepts
    )
    new_charges = materialize(
        anti_join(expected_charges, warehouse.read("property_charges"), charges.CHARGE)
    )
    warehouse.commit(Append("property_charges", new_charges))
    return new_charges


def apply_charge_associations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Activate or deactivate charges based on staged events, and return every charge with its outcome."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged = select_staged_kind(warehouse.read("staged_rows"), "charge")
    charge_states, rejected = charges.apply_associations(
        staged, warehouse.read("properties"), warehouse.read("property_charges")
    )
    warehouse.commit(
        Replace("property_charges", charge_states), quarantine("charges", rejected)
    )
    return charge_states
