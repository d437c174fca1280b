"""Explicit schemas for the stored tables. Readers never infer a schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratebook import codes

MONEY = "decimal(16,2)"
MONEY_TOTAL = "decimal(26,2)"
MEASURE = "decimal(12,3)"
MEASURE_TOTAL = "decimal(22,3)"
TARIFF_VALUE = "decimal(18,6)"

# Source tables in the input directory. A job fails if a table it requires is missing.
INPUT_TABLES: dict[str, dict[str, str]] = {
    "xml_files": {
        "file_id": "bigint",
        "file_kind": "string",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "staged_rows": {
        "row_id": "bigint",
        "row_kind": "string",
        "op_date": "date",
        "loaded_at": "timestamp_ntz",
        "loaded_by": "string",
        "client_ip": "string",
        "document": "string",
        "full_name": "string",
        "email": "string",
        "phone": "string",
        "parcel": "string",
        "zone_name": "string",
        "land_use": "string",
        "registered_on": "date",
        "area_m2": MEASURE,
        "fiscal_value": MONEY,
        "meter_serial": "string",
        "charge_code": "string",
        "type_code": "int",
        "m3": MEASURE,
        "amount": MONEY,
        "medium": "string",
        "receipt_ref": "string",
    },
    "payment_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "user_id": "bigint",
        "invoice_id": "bigint",
        "medium": "string",
        "receipt_ref": "string",
    },
    "persons": {
        "person_id": "bigint",
        "document": "string",
        "full_name": "string",
        "email": "string",
        "phone1": "string",
        "phone2": "string",
    },
    "portal_users": {
        "user_id": "bigint",
        "person_id": "bigint",
        "login": "string",
        "user_role": "string",
    },
    "user_properties": {"user_id": "bigint", "parcel": "string"},
    "properties": {
        "property_id": "bigint",
        "parcel": "string",
        "zone_name": "string",
        "land_use": "string",
        "registered_on": "date",
        "area_m2": MEASURE,
        "fiscal_value": MONEY,
        "water_status": "string",
    },
    # listed_on is the date the feed assigned the meter to the property; null for pre-existing meters.
    "meters": {
        "property_id": "bigint",
        "meter_serial": "string",
        "active": "boolean",
        "listed_on": "date",
    },
    "property_charges": {
        "property_id": "bigint",
        "code": "string",
        "active": "boolean",
    },
    # closed_at is populated only for reconnections closed by this library's jobs.
    "service_orders": {
        "property_id": "bigint",
        "kind": "string",
        "ordered_at": "timestamp_ntz",
        "status": "string",
        "closed_at": "timestamp_ntz",
    },
    "ownerships": {
        "property_id": "bigint",
        "person_id": "bigint",
        "start_date": "date",
        "end_date": "date",
    },
    "meter_movements": {
        "movement_id": "bigint",
        "property_id": "bigint",
        "meter_serial": "string",
        "moved_at": "timestamp_ntz",
        "type_code": "int",
        "type_label": "string",
        "m3": MEASURE,
    },
    "invoices": {
        "invoice_id": "bigint",
        "property_id": "bigint",
        "issue_date": "date",
        "due_date": "date",
        "status": "string",
        "total": MONEY,
        "line_items": f"array<struct<code: string, quantity: {MEASURE}, unit_price: {MONEY}>>",
    },
    "invoice_lines": {
        "invoice_id": "bigint",
        "issue_date": "date",
        "code": "string",
        "quantity": MEASURE,
        "unit_price": MONEY,
        "subtotal": "decimal(29,5)",
    },
    "payments": {
        "payment_id": "bigint",
        "property_id": "bigint",
        "paid_at": "timestamp_ntz",
        "amount": MONEY,
        "medium": "string",
        "receipt_ref": "string",
    },
    "payment_applications": {
        "payment_id": "bigint",
        "invoice_id": "bigint",
        "applied_amount": MONEY,
    },
    "audit_log": {
        "audit_id": "bigint",
        "entity": "string",
        "entity_key": "string",
        "change_kind": "string",
        "changed_at": "timestamp_ntz",
        "changed_by": "string",
        "client_ip": "string",
        "json_before": "string",
        "json_after": "string",
    },
}

# Tables populated by jobs. They are treated as empty until first written.
JOB_TABLES: dict[str, dict[str, str]] = {
    "unapplied_payments": {
        "payment_id": "bigint",
        "property_id": "bigint",
        "paid_at": "timestamp_ntz",
        "receipt_ref": "string",
    },
    "payment_credits": {
        "payment_id": "bigint",
        "property_id": "bigint",
        "credit": MONEY,
    },
    "postings": {
        "invoice_id": "bigint",
        "channel": "string",
        "applied_amount": MONEY,
        "closes_invoice": "boolean",
    },
    "portal_payments": {
        "payment_id": "bigint",
        "invoice_id": "bigint",
        "property_id": "bigint",
        "amount": MONEY,
        "request_id": "bigint",
        "user_id": "bigint",
        "medium": "string",
        "receipt_ref": "string",
    },
    "reconnection_fees": {"property_id": "bigint", "ordered_on": "date", "fee": MONEY},
    "billed_fees": {
        "property_id": "bigint",
        "ordered_on": "date",
        "fee": MONEY,
        "invoice_id": "bigint",
    },
    "metered_properties": INPUT_TABLES["properties"]
    | {
        "last_issue_date": "date",
        "accumulated_m3": MEASURE_TOTAL,
        "m3_at_last_invoice": MEASURE_TOTAL,
        "unbilled_m3": MEASURE_TOTAL,
    },
    # A row with a null invoice_id is the property's opening balance: all previously billed consumption.
    "water_ledger": {
        "property_id": "bigint",
        "issue_date": "date",
        "invoice_id": "bigint",
        "m3": MEASURE_TOTAL,
    },
    "water_counters": {
        "property_id": "bigint",
        "opened_on": "date",
        "last_issue_date": "date",
        "accumulated_m3": MEASURE_TOTAL,
        "m3_at_last_invoice": MEASURE_TOTAL,
    },
    "billed_interest": {
        "invoice_id": "bigint",
        "overdue_invoice_id": "bigint",
        "billed_through": "date",
        "interest": MONEY,
    },
    "removed_parcels": {"parcel": "string", "op_date": "date", "row_id": "bigint"},
    "answered_requests": {"request_id": "bigint"},
    "received_requests": INPUT_TABLES["payment_requests"],
    "parsed_files": {"file_id": "bigint"},
    "daily_files": {"file_id": "bigint"},
    "daily_collections": {
        "paid_on": "date",
        "zone_name": "string",
        "channel": "string",
        "payment_count": "bigint",
        "amount": MONEY_TOTAL,
    },
    "request_log": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "user_id": "bigint",
        "invoice_id": "bigint",
    },
    "request_sessions": {
        "user_id": "bigint",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "request_count": "bigint",
        "invoice_count": "bigint",
    },
}

TABLES = INPUT_TABLES | JOB_TABLES

# Partition value for mutable rows: pending invoices and payments whose amount is still null.
OPEN = "open"


def month_of(column: str) -> str:
    """Return the SQL expression for the month partition (yyyy-mm) of a date or timestamp column."""
    return f"coalesce(left(string(date({column})), 7), 'none')"


# Table -> partition column -> SQL expression. Jobs overwrite only the affected partitions of the first column.
# Tables upserted by streaming jobs supply their own `bucket` column, since the bucket count scales with table size.
PARTITIONS = {
    "invoices": {"state": f"if(status = '{codes.PENDING}', '{OPEN}', 'closed')"},
    "payments": {
        "state": f"if(amount IS NULL, '{OPEN}', 'closed')",
        "month": month_of("paid_at"),
    },
    "meter_movements": {"month": month_of("moved_at")},
    "distinct_movements": {"month": month_of("moved_at")},
    "request_sessions": {"day": "string(date(first_at))"},
    "feed/movements": {"month": month_of("op_date")},
    "feed/payments": {"month": month_of("op_date")},
} | dict.fromkeys(
    [
        "feed/persons",
        "feed/properties",
        "feed/ownership",
        "feed/charges",
        "meter_totals",
        "audit_mirror",
    ],
    {"bucket": "bucket"},
)

# ID column -> the table where it is the primary key, followed by the tables where it is a foreign key.
ID_COLUMNS = {
    "person_id": ("persons", "ownerships", "portal_users"),
    "property_id": (
        "properties",
        "ownerships",
        "meter_movements",
        "invoices",
        "payments",
    ),
    "movement_id": ("meter_movements",),
    "invoice_id": ("invoices", "payment_applications"),
    "payment_id": ("payments", "payment_applications"),
}


class StagedColumns(NamedTuple):
    """Required and optional columns for one kind of staged row."""

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()


STAGED_KINDS = {
    "person": StagedColumns(("document", "full_name"), ("email", "phone")),
    "property": StagedColumns(
        ("parcel", "zone_name", "land_use", "registered_on"),
        ("area_m2", "fiscal_value"),
    ),
    "removal": StagedColumns(("parcel",)),
    "ownership": StagedColumns(("parcel", "document", "op_date", "type_code")),
    "charge": StagedColumns(("parcel", "charge_code", "type_code")),
    "meter": StagedColumns(("parcel",), ("meter_serial",)),
    "movement": StagedColumns(("parcel", "op_date", "type_code", "m3")),
    "payment": StagedColumns(
        ("parcel", "op_date", "medium"), ("amount", "receipt_ref")
    ),
}

# Maximum length, in code points, of each staged text column in its target table.
TEXT_WIDTHS = {
    "document": 32,
    "full_name": 64,
    "email": 100,
    "phone": 20,
    "parcel": 32,
    "zone_name": 32,
    "land_use": 32,
    "meter_serial": 64,
    "charge_code": 32,
    "medium": 32,
    "receipt_ref": 64,
}


def get_schema_ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in TABLES[table].items())


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's declared columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {sql_type}) {name}"
            for name, sql_type in TABLES[table].items()
        )
    )
