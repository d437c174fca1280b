"""Tests for late interest, service cuts and reconnections."""

from datetime import date, datetime
from decimal import Decimal

from ratebook.plans import arrears
from ratebook.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.plain_books import ReferenceWarehouse, applications_by_invoice, days
from tests.support.tables import (
    make_movement,
    make_property,
    make_invoice,
    make_service_order,
    write_tables,
)

AS_OF = date(2025, 11, 1)


def settled_on(invoice: dict, applications: list[dict]) -> date:
    def total_paid_as_of(day: date) -> Decimal:
        return sum(
            row["applied_amount"] for row in applications if row["paid_on"] <= day
        )

    return min(
        (
            row["paid_on"]
            for row in applications
            if total_paid_as_of(row["paid_on"]) >= invoice["total"]
        ),
        default=date.max,
    )


def test_service_cut_history_matches_daily_simulation(spark, data_dir):
    reference, applications, expected = (
        ReferenceWarehouse(data_dir),
        applications_by_invoice(data_dir),
        [],
    )
    for row in reference.properties.values():
        if {"code": "AGUA", "active": True} not in row["charges"]:
            continue
        invoices = (
            invoice
            for invoice in reference.invoices[row["property_id"]]
            if invoice["total"] > 0 and invoice["status"] != "ANULADA"
        )
        debt_intervals, cut = [
            (
                invoice["due_date"],
                settled_on(invoice, applications[invoice["invoice_id"]]),
            )
            for invoice in invoices
        ], None
        for day in days(date(2024, 9, 1), AS_OF):
            days_late = max(
                (
                    (day - due_date).days
                    for due_date, settled_date in debt_intervals
                    if day < settled_date
                ),
                default=0,
            )
            if cut is None and days_late > 10:
                cut = {
                    "property_id": row["property_id"],
                    "cut_on": day,
                    "reconnected_on": None,
                }
                expected.append(cut)
            elif cut and days_late <= 0:
                cut["reconnected_on"], cut = day, None
    expected = [
        cut | {"days_cut": ((cut["reconnected_on"] or AS_OF) - cut["cut_on"]).days}
        for cut in expected
    ]
    assert_same_rows(arrears.service_cut_history(spark, data_dir), expected)


def test_late_interest_rerun_overwrites_only_its_date_partition(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path / "in",
        invoices=[make_invoice(1, 1, "2024-02-13", "2024-02-28", "3000")],
    )
    for day, rate in [(1, "0.04"), (2, "0.04"), (1, "0.1")]:
        arrears.process_late_interest(
            spark,
            data_dir,
            out_dir,
            as_of=date(2024, 3, day),
            monthly_rate=Decimal(rate),
        )
    read_table = Warehouse(spark, out_dir).read
    assert collect_sorted_tuples(
        read_table("late_interest/2024-03-01"), "days_late", "interest"
    ) == [(2, 20)]
    assert collect_sorted_tuples(
        read_table("late_interest/2024-03-02"), "days_late", "interest"
    ) == [(3, 12)]


def test_reports_are_sorted_by_parcel(spark, sample_dir):
    for job in (arrears.arrears_summary, arrears.overdue_count_by_parcel):
        parcels = [row["parcel"] for row in collect_dicts(job(spark, sample_dir))]
        assert parcels == sorted(parcels)
    detail_rows = collect_dicts(
        arrears.parcel_invoice_detail(
            spark, sample_dir, parcels=["F-0100", "F-0002", "no such parcel"]
        )
    )
    assert detail_rows == sorted(
        detail_rows, key=lambda row: (row["parcel"], row["issue_date"])
    )
    assert {row["parcel"] for row in detail_rows} == {"F-0100", "F-0002"}


def test_overdue_count_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(arrears.overdue_count_by_parcel(spark, sample_dir))
    assert "EqualTo(status,PENDIENTE)" in plan and "LessThan(due_date" in plan
    assert "line_items" not in plan


def test_reconnection_order_is_closed_once_by_consumption_or_later_cut(
    spark, tmp_path, out_dir
):
    """The meter reading is unchanged until 10 March, when a cut is also ordered.

    The May order stays open because no event follows it by the as-of date.
    """
    reconnections = [
        make_service_order("RECONEXION", day)
        for day in ("2025-01-10", "2025-03-01", "2025-03-01", "2025-05-01")
    ]
    cuts = [
        make_service_order("CORTE", day, "CERRADA")
        for day in ("2025-01-10", "2025-02-01", "2025-03-10")
    ]
    readings = {"2024-12-05": 7, "2025-01-20": 7, "2025-03-10": 8, "2025-11-29": 9}
    data_dir = write_tables(
        tmp_path / "in",
        properties=[make_property(1, service_orders=reconnections + cuts)],
        meter_movements=[
            make_movement(movement_id, *reading)
            for movement_id, reading in enumerate(readings.items())
        ],
    )
    columns = ["ordered_at", "outcome", "days_open"]
    first_run, second_run = (
        collect_sorted_tuples(
            arrears.close_reconnection_orders(spark, data_dir, out_dir), *columns
        )
        for _ in range(2)
    )
    assert [row[1:] for row in first_run] == [
        ("superseded", 22),
        ("completed", 9),
        ("waiting", 211),
    ]
    assert second_run == first_run[2:]
    closed_df = (
        Warehouse(spark, out_dir).read("service_orders").filter("closed_at IS NOT NULL")
    )
    expected_closed_at = [
        datetime(2025, 2, 1),
        datetime(2025, 3, 10),
        datetime(2025, 3, 10),
    ]
    assert collect_sorted_tuples(closed_df, "kind", "status", "closed_at") == [
        ("RECONEXION", "CERRADA", ts) for ts in expected_closed_at
    ]
