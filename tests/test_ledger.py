"""Test ledger invariants in any job order: billed plus unbilled water equals consumption; interest is billed once."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from ratebook.plans import billing, counters
from ratebook.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_tuples
from tests.support.faults import SimulatedCrash, crash_after_commit, crash_before_commit
from tests.support.tables import (
    make_movement,
    make_payment,
    make_property,
    make_staged_row,
    make_application,
    make_invoice,
    make_service_order,
    write_tables,
)

BILLING_FUNCTIONS = {
    "period": partial(
        billing.emit_invoices, first_day=date(2025, 11, 1), last_day=date(2025, 11, 30)
    ),
    "fees": partial(billing.bill_reconnection_fees, month=date(2025, 10, 1)),
    "counters": partial(counters.bill_from_water_counters, month=date(2025, 12, 1)),
}


@pytest.fixture
def behind_dir(tmp_path) -> str:
    """Create a parcel that uses 100 m3 a month and was last billed in June, with a 7 m3 debit for May still staged."""
    service_orders = [make_service_order("RECONEXION", "2025-09-20")]
    return write_tables(
        tmp_path / "in",
        properties=[
            make_property(
                1, "AGUA", meters=[{"serial": "A"}], service_orders=service_orders
            )
        ],
        meter_movements=[
            make_movement(month, f"2025-{month:02d}-05", 100 * month)
            for month in range(5, 13)
        ],
        invoices=[make_invoice(1, 1, "2025-06-10", "2025-06-25", status="PAGADO")],
        staged_rows=[
            make_staged_row(
                1, "movement", "2025-05-20", parcel="P-1", type_code=3, m3=Decimal(7)
            )
        ],
    )


@pytest.mark.parametrize(
    ("order", "volumes"),
    [
        (["fees", "period", "counters"], [100, 100, 100, 407, 0]),
        (["counters", "period"], [100, 100, 607, -100]),
    ],
)
def test_counter_billing_bills_exactly_the_unbilled_volume(
    spark, behind_dir, out_dir, order, volumes
):
    for job_name in order:
        BILLING_FUNCTIONS[job_name](spark, behind_dir, out_dir)
    counters.bill_from_water_counters(
        spark, behind_dir, out_dir, month=date(2026, 1, 1)
    )
    read = Warehouse(spark, out_dir).read
    assert [
        m3 for _, m3 in collect_sorted_tuples(read("water_ledger"), "issue_date", "m3")
    ] == volumes
    assert collect_sorted_tuples(
        read("water_counters"), "accumulated_m3", "m3_at_last_invoice"
    ) == [(707, 707)]


def test_rerun_after_crash_does_not_duplicate_or_modify_entries(
    spark, behind_dir, out_dir
):
    with crash_after_commit(), pytest.raises(SimulatedCrash):
        counters.billed_water_ledger(spark, behind_dir, out_dir)
    committed_dirs = Warehouse(spark, out_dir).folders()["water_ledger"]
    ledger_df = counters.billed_water_ledger(spark, behind_dir, out_dir)
    assert Warehouse(spark, out_dir).folders()["water_ledger"][:1] == committed_dirs
    assert collect_sorted_tuples(
        ledger_df, "entry_no", "m3", "total", "unbilled_m3"
    ) == [
        (0, 100, None, 607),
        *((month, 100, 75000, 607 - 100 * month) for month in range(1, 5)),
        (5, 100, 105000, 107),
        (6, 107, 82000, 0),
    ]


def test_interest_is_billed_once_and_does_not_compound(spark, tmp_path, out_dir):
    """Parcel 1's partly paid 7,500 invoice accrues 10 a day. Parcel 2 has no charges and its invoice is fully paid."""
    data_dir = write_tables(
        tmp_path / "in",
        properties=[make_property(1, "BASURA"), make_property(2)],
        invoices=[
            make_invoice(i, i, "2025-10-10", "2025-10-31", "7500") for i in (1, 2)
        ],
        payments=[make_payment(1, 1, "2025-10-20", "8000")],
        payment_applications=[
            make_application(1, 1, "500"),
            make_application(1, 2, "7500"),
        ],
    )
    with crash_before_commit(number=2), pytest.raises(SimulatedCrash):
        billing.bill_late_interest(spark, data_dir, out_dir)
    december_df = billing.bill_late_interest(spark, data_dir, out_dir)
    assert collect_sorted_tuples(december_df) == [
        (1, date(2025, 12, 10), date(2025, 12, 25), 2, 303, 453)
    ]
    read = Warehouse(spark, out_dir).read
    assert collect_sorted_tuples(read("billed_interest")) == [
        (3, 1, date(2025, 11, 10), 100),
        (4, 1, date(2025, 12, 10), 300),
        (4, 3, date(2025, 12, 10), 3),
    ]
    assert collect_sorted_tuples(
        read("invoice_lines").groupBy("invoice_id").sum("subtotal")
    ) == [(3, 250), (4, 453)]
