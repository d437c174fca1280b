"""Data quality jobs that validate tables against the data model's constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.dates import timestamp_to_date
from ratebook.operators import quality
from ratebook.operators.keyed import select_staged_kind
from ratebook.operators.quality import DomainRule, ForeignKey, UniqueKey
from ratebook.schemas import STAGED_KINDS, TEXT_WIDTHS
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import Warehouse
from ratebook.sources.writes import Replace


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows that are missing a value required by their target table."""
    required_columns = {
        kind: columns.required for kind, columns in STAGED_KINDS.items()
    }
    return quality.count_missing_values(
        Warehouse(spark, data_dir).read("staged_rows"), required_columns
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged text values that exceed their target column's maximum length."""
    return quality.find_overlong_text(
        Warehouse(spark, data_dir).read("staged_rows"), TEXT_WIDTHS
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys that violate the data model's uniqueness constraints."""
    read = Warehouse(spark, data_dir).read
    staged = read("staged_rows")
    movements = read("meter_movements").withColumn("day", timestamp_to_date("moved_at"))
    return quality.find_duplicate_keys(
        [
            UniqueKey(
                "staged_person", select_staged_kind(staged, "person"), ["document"]
            ),
            UniqueKey(
                "staged_property", select_staged_kind(staged, "property"), ["parcel"]
            ),
            UniqueKey(
                "staged_charge",
                select_staged_kind(staged, "charge"),
                ["parcel", "charge_code"],
            ),
            UniqueKey(
                "staged_payment",
                select_staged_kind(staged, "payment"),
                ["parcel", "op_date", "receipt_ref"],
            ),
            UniqueKey(
                "open_ownership",
                read("ownerships").filter("end_date IS NULL"),
                ["property_id", "person_id"],
            ),
            UniqueKey(
                "meter_serial",
                read("meters").filter("meter_serial IS NOT NULL"),
                ["meter_serial"],
            ),
            UniqueKey(
                "movement_day", movements, ["property_id", "meter_serial", "day"]
            ),
        ]
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count orphan rows per foreign key and write them to `checks/orphans`.

    A staged row may also reference a property or person that exists only in staging.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    read = warehouse.read
    properties = read("properties")
    persons = read("persons")
    staged = read("staged_rows")
    property_ids = properties.select("property_id")
    person_ids = persons.select("person_id")
    parcels = properties.select("parcel")
    documents = persons.select("document")

    def build_foreign_key(
        table: str, column: str, parent_keys: DataFrame
    ) -> ForeignKey:
        return ForeignKey(f"{table}.{column}", read(table), column, parent_keys)

    foreign_keys = [
        build_foreign_key("ownerships", "property_id", property_ids),
        build_foreign_key("meter_movements", "property_id", property_ids),
        build_foreign_key("invoices", "property_id", property_ids),
        build_foreign_key("payments", "property_id", property_ids),
        build_foreign_key("ownerships", "person_id", person_ids),
        build_foreign_key("portal_users", "person_id", person_ids),
        build_foreign_key(
            "payment_applications", "payment_id", read("payments").select("payment_id")
        ),
        build_foreign_key(
            "payment_applications", "invoice_id", read("invoices").select("invoice_id")
        ),
        ForeignKey("portal_users.parcels", read("user_properties"), "parcel", parcels),
        build_foreign_key(
            "staged_rows",
            "parcel",
            parcels.union(select_staged_kind(staged, "property").select("parcel")),
        ),
        build_foreign_key(
            "staged_rows",
            "document",
            documents.union(select_staged_kind(staged, "person").select("document")),
        ),
    ]
    missing_key_counts = materialize(quality.count_rows_by_missing_key(foreign_keys))
    warehouse.commit(
        Replace(
            "checks/orphans", quality.find_orphan_rows(foreign_keys, missing_key_counts)
        )
    )
    return quality.summarize_foreign_keys(foreign_keys, missing_key_counts)


def check_domains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count rows that violate allowed-value or date-order rules and write them to `checks/domain_violations`."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    read = warehouse.read
    staged = read("staged_rows")
    associations = staged.filter(F.col("row_kind").isin("ownership", "charge"))

    def build_enum_rule(
        name: str, df: DataFrame, column: str, *allowed: str | int
    ) -> DomainRule:
        return DomainRule(name, df, column, F.col(column).isin(*allowed))

    rules = [
        build_enum_rule(
            "user_role", read("portal_users"), "user_role", *codes.USER_ROLES
        ),
        build_enum_rule(
            "movement_label",
            read("meter_movements"),
            "type_label",
            *codes.MOVEMENT_LABELS.values(),
        ),
        build_enum_rule(
            "movement_code",
            select_staged_kind(staged, "movement"),
            "type_code",
            *codes.MOVEMENT_LABELS,
        ),
        build_enum_rule(
            "association_code",
            associations,
            "type_code",
            codes.ASSOCIATE,
            codes.DISSOCIATE,
        ),
        build_enum_rule(
            "order_kind",
            read("service_orders"),
            "kind",
            codes.DISCONNECTION,
            codes.RECONNECTION,
        ),
        build_enum_rule(
            "audit_action",
            read("audit_log"),
            "change_kind",
            codes.INSERT,
            codes.UPDATE,
            codes.DELETE,
        ),
        build_enum_rule(
            "invoice_status", read("invoices"), "status", codes.PENDING, codes.PAID
        ),
        DomainRule(
            "ownership_dates",
            read("ownerships"),
            "end_date",
            F.col("end_date") > F.col("start_date"),
        ),
    ]
    warehouse.commit(
        Replace("checks/domain_violations", quality.domain_violations(rules))
    )
    return quality.summarize_domain_violations(rules)
