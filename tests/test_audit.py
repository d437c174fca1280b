"""Tests for writing and reading the audit log. All persons and malformed row images are synthetic."""

import json
from datetime import date, datetime
from ratebook.plans import audit
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import make_staged_row, write_tables


def write_audit_log(directory, *changes: tuple[str, str | None, str | None]) -> str:
    """Write an audit log of changes to one row, timestamped just before midnight on consecutive days of June 2025."""
    rows = [
        {
            "audit_id": day,
            "entity": "Pago",
            "entity_key": "1",
            "changed_at": datetime(2025, 6, day, 23, 59, 59),
        }
        | dict(zip(("change_kind", "json_before", "json_after"), change, strict=True))
        for day, change in enumerate(changes, 1)
    ]
    return write_tables(directory, audit_log=rows)


def test_audit_report_filters_are_optional(spark, tmp_path):
    data_dir = write_audit_log(tmp_path, *[("UPDATE", "{}", "{}")] * 3)

    def get_audit_ids(entity, first_day, last_day) -> list[int]:
        report_df = audit.audit_report(
            spark, data_dir, entity=entity, first_day=first_day, last_day=last_day
        )
        return [
            audit_id for (audit_id,) in collect_sorted_tuples(report_df, "audit_id")
        ]

    assert get_audit_ids(None, None, None) == [1, 2, 3]
    assert get_audit_ids("", date(2025, 6, 2), None) == [2, 3]
    assert get_audit_ids("Pago", None, date(2025, 6, 2)) == [1, 2]
    assert get_audit_ids("pago", None, None) == []


def test_field_changes_preserve_number_formatting(spark, tmp_path):
    data_dir = write_audit_log(
        tmp_path,
        (
            "UPDATE",
            '{"a": 1.50, "b": "x\\"1", "c": 7}',
            '{"c": "7", "a": 1.5, "b": "x\\"1", "d": -1e3}',
        ),
        ("UPDATE", '{"a": 007}', '{"a": 8}'),
    )
    changes = collect_sorted_tuples(
        audit.audit_field_changes(spark, data_dir),
        "field_name",
        "old_value",
        "new_value",
    )
    assert changes == [("a", "1.50", "1.5"), ("d", None, "-1e3")]


def test_row_image_must_be_a_single_json_object(spark, tmp_path):
    invalid_images = [
        '{"a":1},"x":2',
        '{"a":1}}]junk',
        '{"a":1}]junk',
        '{"a":1},{"end":"0"}',
        '{"a":1}{',
        '[{"a":1}]',
        "null",
    ]
    data_dir = write_audit_log(
        tmp_path,
        *(("UPDATE", '{"a":0}', image) for image in [*invalid_images, ' {"a":2} '])
    )
    assert collect_sorted_tuples(
        audit.audit_field_changes(spark, data_dir), "new_value"
    ) == [("2",)]


def test_detects_audit_chain_breaks(spark, tmp_path):
    data_dir = write_audit_log(
        tmp_path,
        ("UPDATE", '{"a":0}', '{"a":1,"b":2}'),
        ("UPDATE", '{"b": 2, "a": 1}', '{"a":2}'),
        ("UPDATE", '{"a":3}', '{"a":4'),
        ("DELETE", '{"a":9}', None),
        ("UPDATE", '{"a":9}', '{"a":5}'),
        ("INSERT", None, '{"a":5}'),
    )
    breaks = collect_sorted_tuples(
        audit.audit_chain_breaks(spark, data_dir),
        "audit_id",
        "previous_audit_id",
        "finding",
    )
    assert breaks == [
        (3, 2, "images_differ"),
        (5, 4, "changed_after_delete"),
        (6, 5, "inserted_twice"),
    ]


def test_person_change_capture_skips_unchanged_rows(spark, tmp_path):
    names_by_document = {"1": "Same", "2": "Renamed", "3": "Añadida"}
    data_dir = write_tables(
        tmp_path,
        persons=[
            {"person_id": person_id, "document": str(person_id), "full_name": "Same"}
            for person_id in (1, 2)
        ],
        staged_rows=[
            make_staged_row(int(key), "person", None, document=key, full_name=name)
            for key, name in names_by_document.items()
        ],
    )
    entries = collect_sorted_tuples(
        audit.capture_person_changes(spark, data_dir),
        "entity_key",
        "change_kind",
        "json_after",
    )
    assert [
        (key, kind, json.loads(image)["Nombre"]) for key, kind, image in entries
    ] == [
        ("2", "UPDATE", "Renamed"),
        ("3", "INSERT", "Añadida"),
    ]
