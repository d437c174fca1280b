"""Test three days of the daily cycle against hand-calculated results. The inline XML is synthetic.

Parcel 1 has an unpaid invoice that an existing payment settles on 2 June. Parcel 2 was disconnected on the morning of
2 June and has no debt. Parcel 3 is two days overdue on 1 June. Parcels 1 and 3 are both billed on 3 June.
"""

from datetime import date, datetime

import pytest

from ratebook.plans.cycle import daily_operations_run
from ratebook.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.tables import (
    make_feed_file,
    make_movement,
    make_payment,
    make_property,
    make_application,
    make_invoice,
    make_service_order,
    make_xml_file,
    write_tables,
)

LAST_DAY = date(2025, 6, 3)
UPDATED_CATALOG_XML = (
    "<Catalogos><ParametrosSistema><DiasGraciaCorta>2</DiasGraciaCorta></ParametrosSistema>"
    '<CCs><CC id="1" ValorMinimo="7000"/><CC id="6" ValorFijo="900"/></CCs></Catalogos>'
)


def property_xml(land_use_id: int) -> str:
    attributes = f'numeroFinca="P-3" tipoUsoId="{land_use_id}" tipoZonaId="1" fechaRegistro="2020-01-03"'
    return f"<Propiedades><Propiedad {attributes}/></Propiedades>"


def concept_association_xml(concept_id: int, association_type: int) -> str:
    return f'<CCPropiedad><Movimiento numeroFinca="P-3" idCC="{concept_id}" tipoAsociacionId="{association_type}"/></CCPropiedad>'


@pytest.fixture(scope="module")
def june_dir(tmp_path_factory) -> str:
    xml_by_day = {
        "2025-06-01": property_xml(2),
        "2025-06-02": property_xml(3) + concept_association_xml(5, 2),
        "2025-06-03": concept_association_xml(4, 1),
    }
    catalog_file = make_xml_file(2, UPDATED_CATALOG_XML, "catalog") | {
        "received_at": datetime(2025, 6, 3)
    }
    return write_tables(
        tmp_path_factory.mktemp("june"),
        properties=[
            make_property(1, "AGUA", registered_on=date(2020, 1, 3)),
            make_property(
                2,
                "AGUA",
                water_status="CORTADO",
                service_orders=[make_service_order("CORTE", "2025-06-02 09:00")],
            ),
            make_property(3, "AGUA", "PARQUES", registered_on=date(2020, 1, 3)),
        ],
        invoices=[
            make_invoice(1, 1, "2025-04-03", "2025-04-18", "300", status="PAGADO"),
            make_invoice(2, 3, "2025-05-15", "2025-05-30", "1500"),
        ],
        payments=[make_payment(1, 1, "2025-06-02 15:00", "300")],
        payment_applications=[make_application(1, 1, "300")],
        xml_files=[make_feed_file(1, xml_by_day), catalog_file],
    )


@pytest.fixture(scope="module")
def books(spark, june_dir, tmp_path_factory) -> Warehouse:
    out_dir = str(tmp_path_factory.mktemp("books"))
    daily_operations_run(spark, june_dir, out_dir, last_day=LAST_DAY)
    return Warehouse(spark, out_dir)


def test_existing_payments_and_disconnections_use_event_dates_and_catalog_update_shortens_grace_period(
    books,
):
    daily_summary = collect_sorted_tuples(
        books.read("day_book"), "op_date", "overdue_amount", "cuts", "reconnections"
    )
    assert [row[1:] for row in daily_summary] == [
        (1800, 1, 0),
        (1500, 0, 1),
        (1500, 1, 1),
    ]
    assert collect_sorted_tuples(books.read("service_orders").drop("closed_at")) == [
        (1, "CORTE", datetime(2025, 6, 1), "CERRADA"),
        (1, "RECONEXION", datetime(2025, 6, 2), "ABIERTA"),
        (2, "CORTE", datetime(2025, 6, 2, 9), "CERRADA"),
        (2, "RECONEXION", datetime(2025, 6, 3), "ABIERTA"),
        (3, "CORTE", datetime(2025, 6, 3), "ABIERTA"),
    ]


def test_invoices_reflect_catalog_version_charge_events_and_reconnection_fee(books):
    assert collect_sorted_tuples(
        books.read("reconnection_fees"), "property_id", "fee"
    ) == [(1, 30000), (2, 900)]
    assert collect_sorted_tuples(
        books.read("billed_fees"), "property_id", "invoice_id"
    ) == [(1, 3)]
    lines = collect_sorted_tuples(
        books.read("invoice_lines"), "invoice_id", "code", "subtotal"
    )
    assert lines == [
        (3, "AGUA", 7000),
        (3, "RECONEXION", 30000),
        (4, "AGUA", 7000),
        (4, "BASURA", 150),
    ]


def assert_same_tables(actual: Warehouse, expected: Warehouse) -> None:
    assert actual.folders().keys() == expected.folders().keys()
    for table in expected.folders():
        assert_same_rows(
            actual.read(table).drop("line_items"),
            collect_dicts(expected.read(table).drop("line_items")),
        )


def test_daily_commits_match_single_commit(spark, june_dir, books, out_dir):
    daily_operations_run(spark, june_dir, out_dir, last_day=LAST_DAY, days_per_commit=1)
    assert books.read("audit_log").count() == 2
    assert_same_tables(Warehouse(spark, out_dir), books)


def test_weekly_commits_match_single_commit(spark, june_dir, tmp_path):
    weekly_dir = str(tmp_path / "weekly")
    single_commit_dir = str(tmp_path / "at_once")
    daily_operations_run(
        spark, june_dir, weekly_dir, last_day=date(2025, 6, 12), days_per_commit=7
    )
    daily_operations_run(spark, june_dir, single_commit_dir, last_day=date(2025, 6, 12))
    assert_same_tables(
        Warehouse(spark, weekly_dir), Warehouse(spark, single_commit_dir)
    )


def test_credit_and_portal_payments_prevent_disconnection_without_overpaying_and_unbilled_water_is_billed(
    spark, tmp_path, out_dir
):
    """Each parcel has a 100 invoice due in May: 1 has credit, 2 pays via the portal, 3 has partly paid, 4 never pays."""
    base_request = {
        "received_at": datetime(2025, 6, 3, 9),
        "user_id": 1,
        "invoice_id": 2,
    }
    data_dir = write_tables(
        tmp_path / "in",
        properties=[make_property(property_id, "AGUA") for property_id in range(1, 5)],
        invoices=[make_invoice(i, i, "2025-03-10", "2025-05-25") for i in range(1, 5)],
        meter_movements=[
            make_movement(month, f"2025-0{month}-05", 20 * month)
            for month in range(3, 7)
        ],
        payments=[
            make_payment(1, 1, "2025-01-01", "600"),
            make_payment(2, 3, "2025-05-01", "30"),
        ],
        payment_applications=[make_application(2, 3, "30")],
        portal_users=[{"user_id": 1, "person_id": 1, "parcels": ["P-2"]}],
        payment_requests=[
            base_request | {"request_id": request_id} for request_id in (1, 2)
        ],
        xml_files=[
            make_feed_file(
                1,
                {
                    "2025-06-02": '<Pagos><Pago numeroFinca="P-3" tipoMedioPagoId="1"/></Pagos>'
                },
            )
        ],
    )
    daily_operations_run(spark, data_dir, out_dir, last_day=date(2025, 6, 12))
    read = Warehouse(spark, out_dir).read
    assert collect_sorted_tuples(read("service_orders"), "property_id", "kind") == [
        (4, "CORTE")
    ]
    assert collect_sorted_tuples(
        read("water_ledger").filter("invoice_id = 5"), "m3"
    ) == [(60,)]
    assert collect_sorted_tuples(read("postings")) == [
        (1, "credit", 100, True),
        (2, "portal", 100, True),
        (3, "feed", 70, True),
        (5, "credit", 500, False),
    ]
    assert collect_sorted_tuples(read("payment_applications")) == [
        (1, 1, 100),
        (1, 5, 500),
        (2, 3, 30),
        (3, 3, 70),
        (4, 2, 100),
    ]
    assert collect_sorted_tuples(
        read("quarantine/daily_requests"), "request_id", "outcome"
    ) == [(2, "not_pending")]
