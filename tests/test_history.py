"""Test that billing a month prunes older partitions. Files that must not be read are deliberately corrupted."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from ratebook.operators.payments import classify_staged_payments
from ratebook.plans import billing, counters
from tests.support.compare import collect_sorted_tuples
from tests.support.faults import corrupt_files
from tests.support.tables import (
    make_movement,
    make_payment,
    make_property,
    make_staged_row,
    write_rows,
    write_tables,
)

# Parcel 1's meter is read monthly. Parcel 2's meter is read only in January and November.
READINGS = [
    make_movement(month, f"2025-{month:02d}-05", month**2 * 2) for month in range(1, 13)
]
READINGS += [
    make_movement(20, "2025-01-01", 5, property_id=2),
    make_movement(21, "2025-11-05", 95, property_id=2),
]
PROPERTIES = [
    make_property(property_id, "AGUA", meters=[{"serial": "A"}])
    for property_id in (1, 2)
]
NOVEMBER = {"first_day": date(2025, 11, 1), "last_day": date(2025, 11, 30)}


@pytest.fixture
def flat_dir(tmp_path) -> str:
    staged_rows = [
        make_staged_row(
            1, "movement", "2025-03-01", parcel="P-2", type_code=1, m3=Decimal(45)
        ),
        make_staged_row(2, "payment", "2025-11-02", parcel="P-1", medium="Efectivo"),
    ]
    payments = [
        make_payment(month, 1, f"2025-{month:02d}-02", "10") for month in range(1, 12)
    ]
    tables = {
        "properties": PROPERTIES,
        "meter_movements": READINGS,
        "payments": payments,
        "staged_rows": staged_rows,
    }
    return write_tables(tmp_path / "in", **tables)


def list_files_before_october(root_dir: str) -> list[Path]:
    return list(Path(root_dir).glob("**/month=2025-0?/*.parquet"))


def test_month_partitioned_input_is_pruned_without_copying(spark, tmp_path, out_dir):
    data_dir = tmp_path / "in"
    for reading in READINGS:
        partition_dir = (
            data_dir / "meter_movements.parquet" / f"month={reading['moved_at']:%Y-%m}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        write_rows(
            partition_dir / f"{reading['movement_id']}.parquet",
            "meter_movements",
            [reading],
        )
    for table, rows in {
        "properties": PROPERTIES,
        "invoices": [],
        "payment_applications": [],
    }.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    billing.emit_invoices(spark, str(data_dir), out_dir)
    assert corrupt_files(list_files_before_october(str(data_dir))) == 10
    assert collect_sorted_tuples(
        billing.emit_invoices(spark, str(data_dir), out_dir, **NOVEMBER), "m3"
    ) == [(42,), (90,)]
