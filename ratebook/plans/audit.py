"""Jobs that capture changes in the audit log and query its history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import audit, persons, properties
from ratebook.operators.keyed import select_staged_kind
from ratebook.plans import defaults
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import Warehouse
from ratebook.sources.writes import Append


def capture_property_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log staged property inserts, updates and deletes, with before and after images.

    Returns one entry per changed parcel. Entries already in the log are not appended again.
    `merge_properties` assigns a new parcel the same ID that is logged here.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged = warehouse.read("staged_rows")
    existing = warehouse.read("properties")
    accepted = properties.reject_removed_properties(
        select_staged_kind(staged, "property"), warehouse.read("removed_parcels")
    ).accepted
    changes = properties.build_property_changes_with_removals(
        accepted, select_staged_kind(staged, "removal"), existing
    )
    audit_log = warehouse.read_or_empty("audit_log")
    used_ids = warehouse.taken_ids("property_id")
    changes = properties.with_property_ids(changes, existing, audit_log, used_ids)
    return _get_audit_entries(
        warehouse, properties.build_property_audit_entries(changes)
    )


def capture_person_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log staged person inserts and updates, with before and after images, skipping no-op updates.

    Run this before `merge_persons`. Entries already in the log are not appended again.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged = select_staged_kind(warehouse.read("staged_rows"), "person")
    existing = warehouse.read("persons")
    changes = persons.person_changes(
        staged, existing, warehouse.taken_ids("person_id")
    ).accepted
    images = audit.differing_images(
        existing.join(changes, "person_id", "left_semi"), changes, audit.PERSON_IMAGE
    )
    return _get_audit_entries(
        warehouse,
        materialize(
            audit.audit_entries(images.join(changes, "person_id"), audit.PERSON_IMAGE)
        ),
    )


def audit_report(
    spark: SparkSession,
    data_dir: str,
    *,
    entity: str | None = audit.PROPERTY_IMAGE.entity,
    first_day: date | None = defaults.AUDIT_START,
    last_day: date | None = defaults.AUDIT_END,
) -> DataFrame:
    """Return audit log entries filtered by entity and date range. Null or empty filters are ignored."""
    return audit.filter_log(
        Warehouse(spark, data_dir).read("audit_log"), entity, first_day, last_day
    ).select(
        "audit_id",
        "changed_at",
        "entity",
        "entity_key",
        "changed_by",
        "client_ip",
        "change_kind",
        "json_before",
        "json_after",
    )


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the before and after images of logged updates into one row per changed field."""
    return audit.field_changes(Warehouse(spark, data_dir).read("audit_log"))


def audit_property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 history of each property's parcel, zone and land use from the audit log."""
    audit_log = Warehouse(spark, data_dir).read("audit_log")
    return audit.versions(
        audit_log, audit.PROPERTY_IMAGE, ("parcel", "zone_name", "land_use")
    )


def audit_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the audit log: changes whose before image differs from the row's last logged state."""
    return audit.chain_breaks(Warehouse(spark, data_dir).read("audit_log"))


def _get_audit_entries(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    warehouse.commit(
        Append(
            "audit_log",
            audit.new_log_rows(entries, warehouse.read_or_empty("audit_log")),
        )
    )
    return entries
