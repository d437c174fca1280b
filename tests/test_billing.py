"""Tests for issuing invoices. The catalog XML is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from ratebook.operators import consumption
from ratebook.operators.tariffs import Tariffs
from ratebook.plans import billing, counters
from ratebook.sources.warehouse import Warehouse
from tests.support import plain_xml
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.faults import SimulatedCrash, crash_before_commit
from tests.support.plain_books import ReferenceWarehouse, days
from tests.support.tables import (
    make_movement,
    make_property,
    make_staged_row,
    make_invoice,
    make_service_order,
    make_xml_file,
    write_tables,
)


def test_billing_dates_clamp_to_month_end_and_terms_are_configurable(spark, tmp_path):
    month_end_property = make_property(
        1, "PARQUES", "PATENTE", registered_on=date(2024, 1, 31)
    )
    invoices_df = billing.emit_invoices(
        spark,
        write_tables(tmp_path, properties=[month_end_property, make_property(2)]),
        first_day=date(2023, 12, 1),
        last_day=date(2024, 5, 30),
        tariffs=Tariffs(
            parks_fee=Decimal("1.005"), licence_fee=Decimal(50), licence_months=3
        ),
        due_days=1,
    )
    assert collect_sorted_tuples(
        invoices_df, "invoice_id", "issue_date", "due_date", "total"
    ) == [
        (1, date(2024, 1, 31), date(2024, 2, 1), Decimal("51.01")),
        (2, date(2024, 2, 29), date(2024, 3, 1), Decimal("1.01")),
        (3, date(2024, 3, 31), date(2024, 4, 1), Decimal("1.01")),
        (4, date(2024, 4, 30), date(2024, 5, 1), Decimal("51.01")),
    ]


def test_monthly_billing_uses_latest_well_formed_catalog(spark, data_dir):
    _, root = plain_xml.editions(data_dir)[-1]
    tariffs_by_id = {row["concept_id"]: row for row in plain_xml.tariff_rows(root)}
    water, licence, tax, garbage, parks = (
        tariffs_by_id[concept_id] for concept_id in range(1, 6)
    )
    tariffs = Tariffs(
        *(water["min_amount"], water["included_m3"], water["extra_m3_price"]),
        *(licence["fixed_amount"], licence["period_months"]),
        *(tax["rate"], tax["period_months"]),
        *(
            garbage["min_amount"],
            garbage["included_m2"],
            garbage["step_m2"],
            garbage["fixed_amount"],
        ),
        *(parks["fixed_amount"], parks["period_months"]),
    )
    reference = ReferenceWarehouse(data_dir)
    due_days = int(root.findtext("*/DiasVencimientoFactura"))
    expected = [
        {
            column: invoice[column]
            for column in ("property_id", "issue_date", "due_date")
        }
        | {"code": code, "amount": amount, "invoice_total": invoice["total"]}
        for day in days(date(2025, 10, 1), date(2025, 10, 31))
        for invoice in reference.issue(day, tariffs, due_days)
        for code, amount in invoice["lines"].items()
    ]
    assert_same_rows(billing.bill_month_from_catalog(spark, data_dir), expected)


def test_incomplete_catalog_fails_before_any_write(spark, tmp_path, out_dir):
    catalog = make_xml_file(
        1, '<Catalogos><CCs><CC id="1" ValorMinimo="10"/></CCs></Catalogos>', "catalog"
    )
    data_dir = write_tables(
        tmp_path / "in", properties=[make_property(1, "AGUA")], xml_files=[catalog]
    )
    with pytest.raises(ValueError, match="water_included_m3"):
        billing.bill_month_from_catalog(spark, data_dir, out_dir)
    assert Warehouse(spark, data_dir, out_dir).folders() == {}


def test_delta_window_includes_only_one_prior_reading_per_meter(
    spark, tmp_path, out_dir, monkeypatch
):
    """Only the initial load of the water counters needs the full history."""
    history = [
        make_movement(month, f"2025-{month:02d}-05", month**2 * 2)
        for month in range(1, 12)
    ]
    other_movements = [
        make_movement(20, "2025-03-01", 5, type_code=3),
        make_movement(21, "2025-10-05", 9, property_id=2),
    ]
    data_dir = write_tables(
        tmp_path,
        properties=[make_property(1, "AGUA")],
        meter_movements=history + other_movements,
    )
    counters.unbilled_consumption(spark, data_dir, out_dir)
    window_inputs = []
    original_with_deltas = consumption.with_deltas
    monkeypatch.setattr(
        consumption,
        "with_deltas",
        lambda df: window_inputs.append(df) or original_with_deltas(df),
    )
    invoices_df = billing.emit_invoices(
        spark,
        data_dir,
        out_dir,
        first_day=date(2025, 10, 10),
        last_day=date(2025, 10, 10),
    )
    assert collect_sorted_tuples(invoices_df, "m3", "total") == [(38, 13000)]
    assert [collect_sorted_tuples(df, "movement_id") for df in window_inputs] == [
        [(9,), (10,)]
    ]


def test_counters_bill_skipped_months_and_late_readings_once(spark, tmp_path, out_dir):
    readings = {"2025-07-05": 100, "2025-08-05": 110, "2025-10-05": 150}
    staged_readings = {"2025-09-05": 120, "2025-11-10": 160, "2025-11-11": 167}
    data_dir = write_tables(
        tmp_path / "in",
        properties=[
            make_property(1, "AGUA", meters=[{"serial": "A"}]),
            make_property(2, "AGUA"),
            make_property(3),
        ],
        meter_movements=[
            make_movement(movement_id, *reading)
            for movement_id, reading in enumerate(readings.items())
        ],
        invoices=[
            make_invoice(1, 1, "2025-08-10", "2025-08-25"),
            make_invoice(2, 2, "2025-11-12", "2025-11-27"),
        ],
        staged_rows=[
            make_staged_row(
                m3, "movement", day, parcel="P-1", type_code=1, m3=Decimal(m3)
            )
            for day, m3 in staged_readings.items()
        ],
    )
    with crash_before_commit(number=3), pytest.raises(SimulatedCrash):
        counters.bill_from_water_counters(spark, data_dir, out_dir)
    assert collect_sorted_tuples(
        counters.bill_from_water_counters(spark, data_dir, out_dir)
    ) == [
        (1, 50, 67, date(2025, 11, 10), 50, 25000, 60, 7),
        (2, 0, 0, None, None, None, 0, 0),
        (3, 0, 0, None, None, None, 0, 0),
    ]
    december_df = counters.bill_from_water_counters(
        spark, data_dir, out_dir, month=date(2025, 12, 1)
    )
    assert collect_sorted_tuples(december_df)[0] == (
        1,
        67,
        67,
        date(2025, 12, 10),
        7,
        5000,
        67,
        0,
    )
    deltas = collect_sorted_tuples(
        Warehouse(spark, out_dir).read("movement_deltas"),
        "m3",
        "previous_delta",
        "delta",
    )
    assert deltas == [(120, None, 10), (150, 40, 30), (160, None, 10), (167, None, 7)]


def test_each_reconnection_fee_is_billed_once(spark, tmp_path, out_dir):
    order_timestamps = [
        "2024-10-31",
        "2025-03-01",
        "2025-05-01 08:00",
        "2025-05-01 09:00",
        "2025-11-20",
    ]
    fee_line_items = [{"code": "RECONEXION", "unit_price": Decimal(1)}]
    data_dir = write_tables(
        tmp_path / "in",
        properties=[
            make_property(
                1,
                "PARQUES",
                service_orders=[
                    make_service_order("RECONEXION", ts) for ts in order_timestamps
                ],
            ),
            make_property(
                2,
                service_orders=[
                    make_service_order("CORTE", "2025-09-01"),
                    make_service_order("RECONEXION", "2025-02-01"),
                ],
            ),
        ],
        invoices=[
            make_invoice(
                1,
                1,
                "2025-03-10",
                "2025-03-25",
                status="PAGADO",
                line_items=fee_line_items,
            )
        ],
    )
    assert collect_sorted_tuples(
        billing.bill_reconnection_fees(spark, data_dir, out_dir)
    ) == [
        (1, date(2024, 10, 31), "too_old", None, None, None),
        (1, date(2025, 3, 1), "already_billed", None, None, None),
        (1, date(2025, 5, 1), "billed", date(2025, 11, 10), 30000, 32000),
        (1, date(2025, 11, 20), "deferred", None, None, None),
        (2, date(2025, 2, 1), "billed", date(2025, 11, 10), 30000, 60000),
        (2, date(2025, 11, 1), "billed", date(2025, 11, 10), 30000, 60000),
    ]
    december_df = billing.bill_reconnection_fees(
        spark, data_dir, out_dir, month=date(2025, 12, 1)
    )
    assert collect_sorted_tuples(
        december_df.filter("outcome = 'billed'"), "reconnected_on"
    ) == [(date(2025, 11, 20),)]
    lines_df = Warehouse(spark, out_dir).read("invoice_lines").filter("invoice_id > 1")
    assert collect_sorted_tuples(lines_df.groupBy("invoice_id").sum("subtotal")) == [
        (2, 32000),
        (3, 60000),
        (4, 32000),
    ]


def test_rejects_invalid_billing_parameters(spark, town_dir):
    with pytest.raises(ValueError, match="tax_months"):
        Tariffs(tax_months=0)
    with pytest.raises(ValueError, match="before it starts"):
        billing.emit_invoices(
            spark, town_dir, first_day=date(2025, 2, 1), last_day=date(2025, 1, 1)
        )
