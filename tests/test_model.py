"""Test data model enforcement and the rejection of commits that violate constraints."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ratebook.plans import merges, model
from ratebook.plans.model import enforce_data_model
from ratebook.sources.warehouse import Warehouse
from ratebook.sources.writes import ConstraintViolation, Replace
from tests.support.compare import count_spark_jobs, collect_sorted_tuples
from tests.support.tables import (
    make_payment,
    make_property,
    make_staged_row,
    make_application,
    make_invoice,
    make_service_order,
    write_tables,
)


@pytest.fixture
def flawed_dir(tmp_path) -> str:
    """Create invalid data. Property 2's unknown service order kind cascades to its invoice and a payment application."""
    base_ownership = {"property_id": 1, "person_id": 1}
    return write_tables(
        tmp_path / "in",
        persons=[
            {"person_id": 1, "document": "1", "full_name": "ñ" * 64},
            {"person_id": 2, "document": "2" * 33},
        ],
        properties=[
            make_property(1, "AGUA"),
            make_property(
                2, "AGUA", service_orders=[make_service_order("corte", "2025-01-01")]
            ),
        ],
        ownerships=[
            base_ownership | {"start_date": date(year, 1, 1)} for year in (2020, 2021)
        ],
        invoices=[make_invoice(i, i, "2025-05-10", "2025-05-25") for i in (1, 2, 3)],
        payments=[
            make_payment(1, None, "2025-06-01", "20"),
            make_payment(2, 1, "2025-06-01", "20", medium="m" * 33),
        ],
        payment_applications=[
            make_application(*pair, "10") for pair in [(1, 1), (1, 2), (2, 9)]
        ],
        staged_rows=[
            make_staged_row(
                1,
                "payment",
                "2025-11-02",
                parcel="P-1",
                medium="Efectivo",
                receipt_ref="r" * 65,
            )
        ],
    )


def test_rejections_cascade_to_child_rows_and_rerun_is_idempotent(
    spark, flawed_dir, out_dir, tmp_path
):
    expected = {
        "invoices": "accepted orphan parent_refused",
        "ownerships": "accepted repeated",
        "payment_applications": "accepted orphan parent_refused",
        "payments": "accepted too_long",
        "persons": "accepted missing",
        "properties": "accepted bad_value",
    }
    for _ in range(2):
        actual = collect_sorted_tuples(
            enforce_data_model(spark, flawed_dir, out_dir, keep_enforcing=True)
        )
        assert actual == [
            (table, verdict, 1)
            for table, verdicts in expected.items()
            for verdict in verdicts.split()
        ]
    warehouse = Warehouse(spark, out_dir)
    assert collect_sorted_tuples(
        warehouse.read("quarantine/model/property_charges")
    ) == [(2, "AGUA", True, "bad_value")]
    assert warehouse.taken_ids("invoice_id").highest() == 3
    revalidated_df = enforce_data_model(spark, out_dir, str(tmp_path / "again"))
    assert collect_sorted_tuples(revalidated_df) == [
        (table, "accepted", 1) for table in expected
    ]

    with pytest.raises(ConstraintViolation) as exc_info:
        merges.merge_payments(spark, flawed_dir, out_dir)
    assert (exc_info.value.table, exc_info.value.violations) == (
        "payments",
        {"too_long": 1},
    )
    assert Warehouse(spark, out_dir).folders() == warehouse.folders()


def test_violation_missed_by_validation_aborts_entire_commit(
    spark, flawed_dir, out_dir, monkeypatch
):
    def accept_all_rows(warehouse, table, _):
        return warehouse.read(table).withColumn("verdict", F.lit("accepted"))

    monkeypatch.setattr(model, "_judged", accept_all_rows)
    with pytest.raises(ConstraintViolation, match="persons"):
        enforce_data_model(spark, flawed_dir, out_dir)
    assert Warehouse(spark, flawed_dir, out_dir).folders() == {}


def test_constraint_checks_do_not_trigger_extra_scan(spark, flawed_dir, out_dir):
    warehouse = Warehouse(spark, flawed_dir, out_dir)
    checks = {"numbers": {"negative": "id < 0"}}
    assert (
        count_spark_jobs(
            spark,
            lambda: warehouse.commit(Replace("numbers", spark.range(9)), checks=checks),
        )
        == 1
    )
    with pytest.raises(ConstraintViolation, match="'negative': 2"):
        warehouse.commit(Replace("numbers", spark.range(-2, 3)), checks=checks)
    assert warehouse.read("numbers").count() == 9
