"""End-to-end test of one synthetic summer for 15 parcels, run job by job and checked against hand-computed values.

Parcel n is registered on day 2n - 1 of June and its meter is read on that day each month. All owners
pay in June, before any invoice exists. Four owners miss the July payment, and two of those also miss August.
"""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from ratebook.plans import arrears, collections
from ratebook.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import make_xml_file, write_tables

SKIPPED_BY_MONTH = {6: (), 7: (3, 7, 11, 14), 8: (7, 14)}


def operation_date_xml(month: int, day: int, section_tag: str, record: str) -> str:
    return f'<FechaOperacion fecha="{date(2025, month, day)}"><{section_tag}><{record}/></{section_tag}></FechaOperacion>'


def movement(meter_number: int, month: int, day: int, type_code: int, m3: int) -> str:
    record = f'Lectura numeroMedidor="M{meter_number}" tipoMovimientoId="{type_code}" valor="{m3}"'
    return operation_date_xml(month, day, "LecturasMedidor", record)


def build_summer_feed() -> str:
    elements = [movement(2, 6, 20, type_code=3, m3=25)]
    for number in range(1, 16):
        parcel_attr = f'numeroFinca="F-{number:04d}"'
        day = 2 * number - 1
        property_attrs = f'tipoUsoId="1" tipoZonaId="1" valorFiscal="1200000" fechaRegistro="{date(2025, 6, day)}"'
        elements.append(
            operation_date_xml(
                6,
                1,
                "Propiedades",
                f'Propiedad {parcel_attr} numeroMedidor="M{number}" {property_attrs}',
            )
        )
        for month, skipped_parcels in SKIPPED_BY_MONTH.items():
            elements.append(movement(number, month, day, type_code=1, m3=10 * month))
            if number not in skipped_parcels:
                elements.append(
                    operation_date_xml(
                        month,
                        15 if day < 15 else 30,
                        "Pagos",
                        f'Pago {parcel_attr} tipoMedioPagoId="1"',
                    )
                )
    return f"<Operaciones>{''.join(elements)}</Operaciones>"


@pytest.fixture(scope="module")
def summer(spark, tmp_path_factory) -> tuple[str, DataFrame]:
    data_dir = write_tables(
        tmp_path_factory.mktemp("summer"),
        xml_files=[make_xml_file(1, build_summer_feed())],
    )
    out_dir = str(tmp_path_factory.mktemp("books"))
    return out_dir, collections.apply_loaded_payments(spark, data_dir, out_dir)


@pytest.fixture
def books_dir(summer) -> str:
    return summer[0]


def test_applied_payments_reference_settled_invoice(summer):
    columns = (
        "payment_no",
        "op_date",
        "outcome",
        "issue_date",
        "new_invoice",
        "applied_amount",
    )
    assert collect_sorted_tuples(summer[1].filter("parcel = 'F-0002'"), *columns) == [
        (1, date(2025, 6, 15), "unapplied", None, None, None),
        (2, date(2025, 7, 15), "applied", date(2025, 7, 3), True, 13150),
        (3, date(2025, 8, 15), "applied", date(2025, 8, 3), True, 8150),
    ]


def test_issues_sixty_invoices_with_one_excess_water_charge(spark, books_dir):
    # Water 5000, tax 1000, garbage 150 and parks 2000; a debit adjustment raises one month's usage to 35 m3.
    counts_by_total_df = (
        Warehouse(spark, books_dir).read("invoices").groupBy("total").count()
    )
    assert collect_sorted_tuples(counts_by_total_df) == [(8150, 59), (13150, 1)]


def test_june_payments_stay_unapplied(spark, books_dir):
    read_table = Warehouse(spark, books_dir).read
    assert (
        read_table("unapplied_payments").count(),
        read_table("payment_applications").count(),
    ) == (15, 24)


def test_arrears_reflect_missed_payments(spark, books_dir):
    unpaid_counts = {"F-0003": 3, "F-0007": 4, "F-0011": 3, "F-0014": 4}
    parcels = [f"F-{number:04d}" for number in range(1, 16)]
    assert collect_sorted_tuples(arrears.arrears_summary(spark, books_dir)) == [
        (parcel, 4, unpaid_counts.get(parcel, 2)) for parcel in parcels
    ]
    watch_list_df = arrears.overdue_count_by_parcel(spark, books_dir).filter(
        "on_watch_list"
    )
    assert collect_sorted_tuples(watch_list_df, "parcel", "overdue_count") == [
        ("F-0007", 4),
        ("F-0013", 1),
    ]
