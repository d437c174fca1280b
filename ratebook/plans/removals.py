"""Cascade-delete properties, archiving every deleted row."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.amounts import sum_money, or_zero
from ratebook.functions.invoices import is_pending
from ratebook.functions.text import first_matching_label
from ratebook.operators import audit, properties
from ratebook.operators.keyed import select_staged_kind, validate_rows, union_all
from ratebook.session import run_concurrently
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import Warehouse, get_affected_partitions
from ratebook.sources.writes import (
    Append,
    OverwritePartitions,
    Replace,
    Write,
    quarantine,
)

# Table -> join keys that link its rows to a removed property.
_JOIN_KEYS = {
    "properties": ["property_id"],
    "meters": ["property_id"],
    "property_charges": ["property_id"],
    "service_orders": ["property_id"],
    "ownerships": ["property_id"],
    "meter_movements": ["property_id"],
    "invoices": ["property_id"],
    "payments": ["property_id"],
    "user_properties": ["parcel"],
    "invoice_lines": ["invoice_id"],
    "payment_applications": ["invoice_id", "payment_id"],
}


def apply_property_removals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete properties whose latest staged change is a removal, and archive them with all dependent rows.

    The rows, including unpaid invoices, move to `archive/<table>` in the same commit that logs the deletions. Removals
    of unknown parcels go to `quarantine/removals`. Tombstones in `removed_parcels` prevent older rows from recreating
    a parcel. Returns each parcel staged for removal with a summary of its archived rows.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged = warehouse.read("staged_rows")
    existing = warehouse.read("properties")
    requests = select_staged_kind(staged, "removal")
    changes = properties.build_property_changes_with_removals(
        select_staged_kind(staged, "property"), requests, existing
    )
    removed = materialize(changes.filter("removed"))
    requests = properties.with_property_id(requests, existing)
    property_lookups = {
        "property_id": removed,
        "parcel": removed.select("parcel", "property_id"),
    }
    for join_key, table in {"invoice_id": "invoices", "payment_id": "payments"}.items():
        child_rows = warehouse.read(table).join(removed, "property_id", "left_semi")
        property_lookups[join_key] = materialize(
            child_rows.select(join_key, "property_id")
        )
    audit_rows = audit.new_log_rows(
        properties.build_property_audit_entries(removed),
        warehouse.read_or_empty("audit_log"),
    )
    rejected = validate_rows(
        requests,
        missing_value=F.isnull("parcel"),
        unknown_parcel=F.isnull("property_id"),
    ).rejected
    write_pairs = run_concurrently(
        spark,
        *(
            partial(_build_archive_writes, warehouse, table, property_lookups)
            for table in _JOIN_KEYS
        ),
    )
    archive_writes, delete_writes = zip(*write_pairs, strict=True)
    warehouse.commit(
        *archive_writes,
        *filter(None, delete_writes),
        Append("audit_log", audit_rows),
        Append("removed_parcels", removed),
        quarantine("removals", rejected),
    )
    archived_counts = _count_archived_rows(warehouse, property_lookups)
    outcomes = {
        "unknown_parcel": F.isnull("property_id"),
        "superseded": F.isnull("users"),
    }
    return (
        requests.filter("parcel IS NOT NULL")
        .select("parcel", "property_id")
        .distinct()
        .join(archived_counts, "property_id", "left")
        .select(
            "parcel",
            "property_id",
            first_matching_label(outcomes, otherwise="removed").alias("outcome"),
            *(or_zero(column).alias(column) for column in archived_counts.columns[1:]),
        )
    )


def _build_archive_writes(
    warehouse: Warehouse, table: str, owners: dict[str, DataFrame]
) -> tuple[Write, Write | None]:
    """Return one write that archives a table's removed rows and one that deletes them (None if no rows match)."""
    retained, removed_dfs = warehouse.read(table), []
    for join_key in _JOIN_KEYS[table]:
        removed_dfs.append(retained.join(owners[join_key], join_key, "left_semi"))
        retained = retained.join(owners[join_key], join_key, "left_anti")
    removed = materialize(union_all(removed_dfs))
    archive_write = Append(f"archive/{table}", removed)
    if removed.isEmpty():
        return archive_write, None
    if table != "meter_movements":
        return archive_write, Replace(table, retained)
    months = get_affected_partitions(table, removed)
    partition_rows = warehouse.scan(table).filter(F.col("month").isin(months))
    return archive_write, OverwritePartitions(
        table,
        partition_rows.join(owners["property_id"], "property_id", "left_anti"),
        months,
    )


def _count_archived_rows(
    warehouse: Warehouse, owners: dict[str, DataFrame]
) -> DataFrame:
    """Return the archived row counts and pending invoice amount for each property."""

    def read_archive_with_property_id(table: str, join_key: str) -> DataFrame:
        return warehouse.read(f"archive/{table}").join(owners[join_key], join_key)

    applications = union_all(
        read_archive_with_property_id("payment_applications", join_key)
        for join_key in _JOIN_KEYS["payment_applications"]
    )
    archived_dfs = {
        "ownerships": warehouse.read("archive/ownerships"),
        "movements": warehouse.read("archive/meter_movements"),
        "invoices": warehouse.read("archive/invoices"),
        "payments": warehouse.read("archive/payments"),
        "applications": applications.distinct(),
        "users": read_archive_with_property_id("user_properties", "parcel").distinct(),
    }
    indicator_dfs = [
        df.select("property_id", F.lit(1).alias(name))
        for name, df in archived_dfs.items()
    ]
    pending_invoices = (
        archived_dfs["invoices"].filter(is_pending()).select("property_id", "total")
    )
    return (
        union_all(
            [
                *indicator_dfs,
                pending_invoices,
                owners["property_id"].select("property_id"),
            ]
        )
        .groupBy("property_id")
        .agg(
            *(F.count(name).alias(name) for name in archived_dfs),
            sum_money("total").alias("pending_amount"),
        )
    )
