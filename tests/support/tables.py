"""Helpers for writing and reading input tables without Spark."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratebook.schemas import INPUT_TABLES, MEASURE, MONEY

_MONEY = pa.decimal128(16, 2)
_MEASURE = pa.decimal128(12, 3)
_MOMENT = pa.timestamp("us")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": _MOMENT,
    MONEY: _MONEY,
    MEASURE: _MEASURE,
}
_ARRAY_COLUMNS = {
    "portal_users": {"parcels": pa.string()},
    "properties": {
        "meters": pa.struct({"serial": pa.string(), "active": pa.bool_()}),
        "charges": pa.struct({"code": pa.string(), "active": pa.bool_()}),
        "service_orders": pa.struct(
            {"kind": pa.string(), "ordered_at": _MOMENT, "status": pa.string()}
        ),
    },
    "invoices": {
        "line_items": pa.struct(
            {"code": pa.string(), "quantity": _MEASURE, "unit_price": _MONEY}
        )
    },
}
_NESTED_TABLES = {
    "user_properties",
    "meters",
    "property_charges",
    "service_orders",
    "invoice_lines",
}
TOP_LEVEL_TABLES = [table for table in INPUT_TABLES if table not in _NESTED_TABLES]


def write_tables(directory: Path, **rows: list[dict]) -> str:
    """Write all input tables, empty unless rows are given. Omitted columns are null."""
    directory.mkdir(parents=True, exist_ok=True)
    for table in TOP_LEVEL_TABLES:
        write_rows(directory / f"{table}.parquet", table, rows.pop(table, []))
    assert not rows, f"not input tables: {list(rows)}"
    return str(directory)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of an input table to a single Parquet file."""
    scalar_fields = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in INPUT_TABLES[table].items()
        if sql_type in _ARROW_TYPES
    }
    array_fields = {
        name: pa.list_(element_type)
        for name, element_type in _ARRAY_COLUMNS.get(table, {}).items()
    }
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(scalar_fields | array_fields)), path
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def non_null_entries(values: list | None) -> list:
    """Return the non-null elements of an array value."""
    return [value for value in values or [] if value is not None]


def make_property(property_id: int, *charge_codes: str, **overrides) -> dict:
    """Build a residential property row with the given active charges."""
    return {
        "property_id": property_id,
        "parcel": f"P-{property_id}",
        "zone_name": "residencial",
        "land_use": "residencial",
        "registered_on": date(2020, 1, 10),
        "water_status": "ACTIVO",
        "charges": [{"code": code, "active": True} for code in charge_codes],
    } | overrides


def make_invoice(
    invoice_id: int,
    property_id: int,
    issued_on: str,
    due_on: str,
    total: str = "100",
    **overrides,
) -> dict:
    """Build a pending invoice row."""
    return {
        "invoice_id": invoice_id,
        "property_id": property_id,
        "issue_date": date.fromisoformat(issued_on),
        "due_date": date.fromisoformat(due_on),
        "status": "PENDIENTE",
        "total": Decimal(total),
    } | overrides


def make_staged_row(row_id: int, kind: str, day: str | None, **overrides) -> dict:
    """Build a staged row of the given kind."""
    op_date = date.fromisoformat(day) if day else None
    return {
        "row_id": row_id,
        "row_kind": kind,
        "op_date": op_date,
        "loaded_at": datetime(2025, 11, 1),
    } | overrides


def make_xml_file(file_id: int, body: str, kind: str = "operations") -> dict:
    """Build an xml_files row. Higher IDs get a later received_at."""
    return {
        "file_id": file_id,
        "file_kind": kind,
        "received_at": datetime(2025, 11, 1, 0, file_id),
        "body": body,
    }


def make_payment(
    payment_id: int, property_id: int, timestamp: str, amount: str, **overrides
) -> dict:
    """Build a payment row."""
    paid_at = datetime.fromisoformat(timestamp)
    return {
        "payment_id": payment_id,
        "property_id": property_id,
        "paid_at": paid_at,
        "amount": Decimal(amount),
    } | overrides


def make_application(payment_id: int, invoice_id: int, amount: str) -> dict:
    """Build a row recording the amount of a payment applied to an invoice."""
    return {
        "payment_id": payment_id,
        "invoice_id": invoice_id,
        "applied_amount": Decimal(amount),
    }


def make_movement(
    movement_id: int, moved_at: str, m3: int, type_code: int = 1, property_id: int = 1
) -> dict:
    """Build a movement row for meter A. The default type is a reading."""
    values = {
        "moved_at": datetime.fromisoformat(moved_at),
        "type_code": type_code,
        "type_label": "",
        "m3": Decimal(m3),
    }
    return {
        "movement_id": movement_id,
        "property_id": property_id,
        "meter_serial": "A",
    } | values


def make_service_order(kind: str, ordered_at: str, status: str = "ABIERTA") -> dict:
    """Build an element of a property's service_orders array."""
    return {
        "kind": kind,
        "ordered_at": datetime.fromisoformat(ordered_at),
        "status": status,
    }


def make_feed_file(file_id: int, sections_by_day: dict[str, str]) -> dict:
    """Build an operations file with one FechaOperacion element per day."""
    day_elements = (
        f'<FechaOperacion fecha="{day}">{sections}</FechaOperacion>'
        for day, sections in sections_by_day.items()
    )
    return make_xml_file(file_id, f"<Operaciones>{''.join(day_elements)}</Operaciones>")
