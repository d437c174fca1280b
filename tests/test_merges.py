"""Test the output, quarantined rows and idempotency of the merge jobs."""

import pytest

from ratebook.plans import audit, merges
from ratebook.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_same_rows,
    query,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.plain_books import DEFAULT_CHARGES, ReferenceWarehouse
from tests.support.tables import read_rows


@pytest.mark.parametrize(
    ("job", "table", "quarantined", "reasons"),
    [
        (merges.merge_persons, "persons", "persons", "missing_value too_long"),
        (merges.merge_properties, "properties", "properties", "missing_value"),
        (
            merges.apply_charge_associations,
            "property_charges",
            "charges",
            "unknown_parcel unknown_code unknown_type",
        ),
        (
            merges.merge_ownership,
            "ownerships",
            "ownership",
            "missing_value unknown_type unknown_parcel unknown_document outdated",
        ),
    ],
)
def test_overwrite_merge_quarantines_invalid_rows_and_is_idempotent(
    spark, sample_dir, out_dir, job, table, quarantined, reasons
):
    result_df = job(spark, sample_dir, out_dir)
    read = Warehouse(spark, out_dir).read
    merged_rows = collect_dicts(result_df, *read(table).columns)
    audit_count = read("audit_log").count()
    assert_same_rows(read(table), merged_rows)
    actual_reasons = {
        reason
        for (reason,) in collect_sorted_tuples(
            read(f"quarantine/{quarantined}"), "reason"
        )
    }
    assert actual_reasons and actual_reasons <= set(reasons.split())

    job(spark, sample_dir, out_dir)
    read = Warehouse(spark, out_dir).read
    assert_same_rows(read(table), merged_rows)
    assert read("audit_log").count() == audit_count


@pytest.mark.parametrize(
    ("job", "table", "is_added"),
    [
        (merges.merge_tax_charge, "property_charges", "true"),
        (merges.assign_default_charges, "property_charges", "true"),
        (merges.merge_meters, "meters", "true"),
        (merges.merge_movements, "meter_movements", "true"),
        (merges.merge_payments, "payments", "outcome = 'inserted'"),
        (audit.capture_property_changes, "audit_log", "true"),
        (audit.capture_person_changes, "audit_log", "true"),
    ],
)
def test_append_merge_is_idempotent(spark, town_dir, out_dir, job, table, is_added):
    added_df = job(spark, town_dir, out_dir).filter(is_added)
    existing_df = Warehouse(spark, town_dir).read(table)
    columns = [column for column in existing_df.columns if column in added_df.columns]
    new_rows = collect_dicts(added_df, *columns)
    assert new_rows
    job(spark, town_dir, out_dir)
    assert_same_rows(
        Warehouse(spark, out_dir).read(table).select(*columns),
        collect_dicts(existing_df, *columns) + new_rows,
    )


def test_ownership_events_are_applied_in_order(spark, data_dir):
    reference = ReferenceWarehouse(data_dir)
    staged_rows = read_rows(data_dir, "staged_rows")
    events = (
        row for row in staged_rows if row["row_kind"] == "ownership" and row["op_date"]
    )
    for event in sorted(events, key=lambda row: (row["op_date"], row["row_id"])):
        reference.apply_ownership_event(event)
    intervals = (row for rows in reference.ownerships.values() for row in rows)
    expected = [
        row
        for row in intervals
        if not row["end_date"] or row["end_date"] > row["start_date"]
    ]
    assert {row["outcome"] for row in expected} == {"inserted", "closed", "kept"}
    assert_same_rows(merges.merge_ownership(spark, data_dir), expected)


def test_merge_persons_writes_data_quality_checks(spark, town_dir, out_dir):
    merges.merge_persons(spark, town_dir, out_dir)
    read = Warehouse(spark, out_dir).read
    duplicates_sql = """
        SELECT document, count(*) AS staged_count FROM staged_rows
        WHERE row_kind = 'person' AND document IS NOT NULL GROUP BY document HAVING staged_count > 1
    """
    assert_same_rows(read("checks/repeated_documents"), query(town_dir, duplicates_sql))
    assert collect_sorted_tuples(read("checks/first_persons"), "person_id") == [
        (person_id,) for person_id in range(1, 16)
    ]


def test_merge_properties_assigns_default_charges_and_audits_changes(
    spark, town_dir, out_dir
):
    changed_rows = collect_dicts(
        merges.merge_properties(spark, town_dir, out_dir).filter("outcome != 'kept'")
    )
    read_before = Warehouse(spark, town_dir).read
    read_after = Warehouse(spark, out_dir).read
    expected_charges = [
        {"property_id": row["property_id"], "code": code, "active": True}
        for row in changed_rows
        if row["outcome"] == "inserted"
        for code in DEFAULT_CHARGES.get(
            row["land_use"].strip().lower(), ["BASURA", "IMPUESTO"]
        )
    ]
    assert_same_rows(
        read_after("property_charges").exceptAll(read_before("property_charges")),
        expected_charges,
    )
    audit_entries = collect_sorted_tuples(
        read_after("audit_log").exceptAll(read_before("audit_log")),
        "entity_key",
        "change_kind",
    )
    change_kinds = {"inserted": "INSERT", "updated": "UPDATE"}
    assert audit_entries == sorted(
        (str(row["property_id"]), change_kinds[row["outcome"]]) for row in changed_rows
    )


def test_invalid_movements_are_quarantined_with_reason(spark, town_dir, out_dir):
    merges.merge_movements(spark, town_dir, out_dir)
    reasons = collect_sorted_tuples(
        Warehouse(spark, out_dir)
        .read("quarantine/movements")
        .select("reason")
        .distinct()
    )
    assert reasons == [
        ("bad_code",),
        ("missing_value",),
        ("no_meter",),
        ("unknown_parcel",),
    ]


def test_unknown_default_charge_fails_before_writing(spark, town_dir, out_dir):
    with pytest.raises(ValueError, match="PARQUES"):
        merges.assign_default_charges(
            spark, town_dir, out_dir, known_concepts=["AGUA", "BASURA", "IMPUESTO"]
        )
    assert Warehouse(spark, town_dir, out_dir).folders() == {}
