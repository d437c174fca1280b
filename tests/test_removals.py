"""Test property removal and the consistency of the audit log with the properties table."""

import json
from datetime import date

from ratebook.plans import audit, billing, merges
from ratebook.plans.removals import apply_property_removals
from ratebook.sources.warehouse import Warehouse
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.tables import (
    make_movement,
    make_payment,
    make_property,
    make_staged_row,
    make_application,
    make_invoice,
    write_tables,
)

PROPERTY_ATTRIBUTES = {
    "zone_name": "bosque",
    "land_use": "agricola",
    "registered_on": date(2025, 10, 1),
}


def test_removed_property_is_archived_audited_once_and_excluded_from_billing(
    spark, tmp_path, out_dir
):
    parcels = ["P-1", "P-2", "?"]
    removals = [
        make_staged_row(row_id, "removal", "2025-11-01", parcel=parcel)
        for row_id, parcel in enumerate(parcels)
    ]
    updates = [
        make_staged_row(
            row_id,
            "property",
            "2025-11-02",
            parcel=f"P-{row_id - 4}",
            **PROPERTY_ATTRIBUTES,
        )
        for row_id in (5, 7)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        properties=[make_property(1, "AGUA"), make_property(2, "AGUA")],
        meter_movements=[
            make_movement(1, "2025-05-01", 5, property_id=2),
            make_movement(2, "2025-05-01", 5, property_id=8),
        ],
        invoices=[make_invoice(i, i, "2025-05-10", "2025-05-25") for i in (1, 2)],
        payments=[make_payment(i, i, "2025-06-01", "20") for i in (1, 2)],
        payment_applications=[
            make_application(payment_id, invoice_id, "10")
            for payment_id in (1, 2)
            for invoice_id in (1, 2)
        ],
        portal_users=[{"user_id": 1, "person_id": 1, "parcels": ["P-2", "P-1", "P-2"]}],
        staged_rows=removals + updates,
    )
    audit.capture_property_changes(spark, data_dir, out_dir)
    merges.merge_properties(spark, data_dir, out_dir)
    assert collect_sorted_tuples(apply_property_removals(spark, data_dir, out_dir)) == [
        ("?", None, "unknown_parcel", 0, 0, 0, 0, 0, 0, 0),
        ("P-1", 1, "superseded", 0, 0, 0, 0, 0, 0, 0),
        ("P-2", 2, "removed", 0, 1, 1, 1, 3, 1, 100),
    ]
    apply_property_removals(spark, data_dir, out_dir)

    read = Warehouse(spark, out_dir).read
    assert (
        collect_sorted_tuples(read("payment_applications")),
        read("archive/payment_applications").count(),
    ) == ([(1, 1, 10)], 3)
    assert collect_sorted_tuples(read("user_properties")) == [(1, "P-1")]
    audit_entries = collect_sorted_tuples(
        read("audit_log"), "entity_key", "change_kind", "json_after"
    )
    assert [entry[:2] for entry in audit_entries] == [
        ("1", "UPDATE"),
        ("2", "DELETE"),
        ("9", "INSERT"),
    ]
    replayed_rows = [
        tuple(json.loads(after_image).values())[:4]
        for *_, after_image in audit_entries
        if after_image
    ]
    assert replayed_rows == collect_sorted_tuples(
        read("properties"), "property_id", "parcel", "zone_name", "land_use"
    )
    assert {
        row["property_id"]
        for row in collect_dicts(billing.emit_invoices(spark, data_dir, out_dir))
    } == {1, 9}
