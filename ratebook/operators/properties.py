"""Property upserts keyed by parcel, and the audit log entries for each change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.dates import min_date_sentinel, max_date_sentinel
from ratebook.operators.audit import PROPERTY_IMAGE, audit_entries
from ratebook.operators.keyed import (
    LOAD_ORDER,
    SESSION_COLUMNS,
    ValidationResult,
    any_null,
    get_latest_per_key,
    validate_rows,
)
from ratebook.operators.numbering import with_new_ids
from ratebook.schemas import STAGED_KINDS
from ratebook.sources.ids import TakenIds

_REQUIRED, _OPTIONAL = STAGED_KINDS["property"]


def with_property_id(rows: DataFrame, properties: DataFrame) -> DataFrame:
    """Look up `property_id` by parcel; null if no property matches."""
    return rows.join(properties.select("parcel", "property_id"), "parcel", "left")


def with_parcel(
    rows: DataFrame, properties: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up `parcel` by property id."""
    return rows.join(properties.select("property_id", "parcel"), "property_id", how)


def reject_removed_properties(
    staged: DataFrame, removed_parcels: DataFrame
) -> ValidationResult:
    """Reject staged properties that precede their parcel's removal, so that they do not recreate it.

    Feed rows are not part of the `staged_rows` load order, so they are compared by date only. Those dated
    on the day of the removal are treated as preceding it.
    """
    has_comparable_row_ids = (
        staged.schema["row_id"].dataType == removed_parcels.schema["row_id"].dataType
    )
    sort_key = F.struct(*(LOAD_ORDER if has_comparable_row_ids else ["op_date"]))
    latest_removals = removed_parcels.groupBy("parcel").agg(
        F.max(sort_key).alias("removal")
    )
    result = validate_rows(
        staged.join(latest_removals, "parcel", "left"),
        removed_since=sort_key <= F.col("removal"),
    )
    return ValidationResult(*(df.drop("removal") for df in result))


def build_property_changes(
    staged: DataFrame, properties: DataFrame, audit_log: DataFrame, taken_ids: TakenIds
) -> ValidationResult:
    """Build the property row to upsert for each staged parcel, with `outcome` 'inserted' or 'updated'.

    The latest staged row per parcel is used. An existing property keeps its id and water status. The rows
    also include the columns that `build_property_audit_entries` needs.
    """
    valid_df, rejected_df = validate_rows(staged, missing_value=any_null(*_REQUIRED))
    changes = _classify_changes(
        valid_df.withColumn("removed", F.lit(False)), properties
    )
    return ValidationResult(
        with_property_ids(changes, properties, audit_log, taken_ids), rejected_df
    )


def build_property_changes_with_removals(
    staged: DataFrame, removals: DataFrame, properties: DataFrame
) -> DataFrame:
    """Like `build_property_changes` without id assignment, but an existing parcel's latest row may also delete it."""
    upserts = staged.filter(~any_null(*_REQUIRED)).withColumn("removed", F.lit(False))
    deletes = removals.filter("parcel IS NOT NULL").withColumn("removed", F.lit(True))
    return _classify_changes(
        upserts.unionByName(deletes, allowMissingColumns=True), properties
    )


def with_property_ids(
    changes: DataFrame, properties: DataFrame, audit_log: DataFrame, taken_ids: TakenIds
) -> DataFrame:
    """Assign an id to each inserted parcel, reusing the audit log's id if the same insert is already logged."""
    change_kind = F.col("change_kind")
    entity_key = F.col("entity_key").try_cast("bigint")
    property_log = audit_log.filter(
        F.col("entity") == PROPERTY_IMAGE.entity
    ).withColumn("property_id", entity_key)
    used_ids = properties.select("property_id").union(
        property_log.filter(change_kind == codes.DELETE).select("property_id")
    )
    logged_inserts = (
        property_log.filter(change_kind == codes.INSERT)
        .join(used_ids, "property_id", "left_anti")
        .groupBy(
            F.get_json_object("json_after", "$.Finca").alias("parcel"),
            F.col("changed_at").alias("loaded_at"),
        )
        .agg(F.max("property_id").alias("logged_id"))
    )
    resolved_df = changes.join(logged_inserts, ["parcel", "loaded_at"], "left")
    resolved_df = resolved_df.withColumn(
        "property_id", F.coalesce("property_id", "logged_id")
    ).drop("logged_id")
    return with_new_ids(
        resolved_df, "property_id", taken_ids, ["row_id"], where=F.isnull("property_id")
    )


def build_property_audit_entries(changes: DataFrame) -> DataFrame:
    """Build one audit entry per change, including no-op updates."""
    images = changes.withColumn(
        "json_after", F.when(~F.col("removed"), PROPERTY_IMAGE.json())
    )
    return audit_entries(images, PROPERTY_IMAGE)


def build_daily_audit_entries(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the audit entries that a day-by-day merge of `staged` would log, given the whole batch's net `changes`."""
    previous_image = F.lag("json_after").over(
        Window.partitionBy("parcel").orderBy("op_date")
    )
    images = (
        get_latest_per_key(staged, ["parcel", "op_date"], ["row_id"])
        .join(changes.select("parcel", "property_id", "json_before"), "parcel")
        .withColumn("json_after", PROPERTY_IMAGE.json())
        .withColumns(
            {
                "json_before": F.coalesce(previous_image, "json_before"),
                "earliness": -F.unix_date("op_date"),
            }
        )
    )
    # The log records each after-image once per delivery, so deduplicate across days and keep the earliest.
    return audit_entries(
        get_latest_per_key(
            images, ["parcel", "loaded_at", "json_after"], ["earliness"]
        ),
        PROPERTY_IMAGE,
    )


def build_daily_property_versions(
    stored: DataFrame, staged: DataFrame, merged: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 history of each property's billing attributes, from `valid_from` up to `valid_to`.

    The initial version comes from `stored`. Each day adds at most one version, from that day's latest staged row.
    """
    billing_columns = ["parcel", "registered_on", "area_m2", "fiscal_value"]
    daily_changes = get_latest_per_key(
        staged.select(*billing_columns, *LOAD_ORDER), ["parcel", "op_date"], ["row_id"]
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("parcel").orderBy("valid_from")
    )
    return (
        stored.select(*billing_columns, min_date_sentinel().alias("valid_from"))
        .union(daily_changes.select(*billing_columns, "op_date"))
        .withColumn("valid_to", F.coalesce(next_valid_from, max_date_sentinel()))
        .transform(with_property_id, merged)
    )


def _classify_changes(staged: DataFrame, properties: DataFrame) -> DataFrame:
    existing_df = properties.select(
        "parcel",
        "property_id",
        "water_status",
        PROPERTY_IMAGE.json().alias("json_before"),
    )
    is_new = F.isnull("property_id")
    incoming_df = staged.select(
        *_REQUIRED, *_OPTIONAL, *LOAD_ORDER, *SESSION_COLUMNS, "removed"
    )
    return (
        get_latest_per_key(incoming_df, ["parcel"], LOAD_ORDER)
        .join(existing_df, "parcel", "left")
        .filter(~(is_new & F.col("removed")))
        .withColumn(
            "outcome",
            F.when(is_new, "inserted")
            .when(F.col("removed"), "removed")
            .otherwise("updated"),
        )
        .withColumn(
            "water_status", F.coalesce("water_status", F.lit(codes.WATER_ACTIVE))
        )
    )
