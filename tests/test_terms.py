"""Tests for effective-dated prices and deadlines, using synthetic catalog XML."""

from datetime import date, datetime
from decimal import Decimal
from ratebook.plans import arrears, billing, catalog
from tests.support.compare import collect_sorted_tuples
from tests.support.plain_books import days
from tests.support.tables import (
    make_property,
    make_invoice,
    make_xml_file,
    write_tables,
)


def a_catalog_file(file_id: int, received_at: str, concepts_xml: str) -> dict:
    body = f"<Catalogos><CCs>{concepts_xml}</CCs></Catalogos>"
    return make_xml_file(file_id, body, "catalog") | {
        "received_at": datetime.fromisoformat(received_at)
    }


CATALOG_FILES = [
    a_catalog_file(1, "2025-08-10 08:00", '<CC id="1" ValorMinimo="1"/>'),
    a_catalog_file(
        2,
        "2025-08-10 23:00",
        '<CC id="1" ValorMinimo="7000"/><CC id="7" ValorPorcentual="0.09"/>',
    ),
    a_catalog_file(3, "2025-09-11", '<CC id="4" ValorTramosM2="0"/>'),
    a_catalog_file(4, "2025-10-01", '<CC id="1" ValorMinimo="cut off'),
]


def test_invoices_and_interest_use_effective_catalog_version(spark, tmp_path):
    """Version 2 is effective from 10 August to 10 September. Version 3 has no valid values; version 4 is truncated."""
    data_dir = write_tables(
        tmp_path,
        properties=[make_property(1, "AGUA", "BASURA", area_m2=Decimal(401))],
        invoices=[make_invoice(1, 1, "2025-06-10", "2025-08-04", "3000")],
        xml_files=CATALOG_FILES,
    )
    invoices_df = billing.emit_invoices_at_dated_terms(spark, data_dir)
    assert [
        total for _, total in collect_sorted_tuples(invoices_df, "issue_date", "total")
    ] == [5450, 7450, 7450, 5450]
    interest_df = arrears.late_interest_at_dated_rates(
        spark, data_dir, as_of=date(2025, 9, 12)
    )
    assert collect_sorted_tuples(
        interest_df, "days_late", "rates_applied", "interest"
    ) == [(39, 2, (5 + 2) * 4 + 32 * 9)]
