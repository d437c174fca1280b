"""Test the single-pass billing cycle against a day-by-day reference implementation. The inline XML is synthetic."""

from collections import Counter
from datetime import date
from functools import partial

import pytest

from ratebook.plans.cycle import daily_operations_run, feed_account_replay
from ratebook.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.plain_books import ReferenceWarehouse, days
from tests.support.plain_xml import get_valid_records
from tests.support.tables import (
    make_property,
    make_invoice,
    make_xml_file,
    write_rows,
    write_tables,
)

run_without_catalog = partial(daily_operations_run, use_catalog=False)


def test_late_arriving_file_is_ingested_on_next_run(spark, tmp_path, out_dir):
    def make_operations_file(
        file_id: int, day: str, name: str, extra_xml: str = ""
    ) -> dict:
        person_xml = (
            f'<Personas><Persona valorDocumento="7" nombre="{name}"/></Personas>'
        )
        return make_xml_file(
            file_id,
            f'<Operaciones><FechaOperacion fecha="{day}">{person_xml}{extra_xml}</FechaOperacion></Operaciones>',
        )

    on_time_file = make_operations_file(1, "2025-06-03", "Newer Name")
    late_file = make_operations_file(
        2,
        "2025-06-02",
        "Older Name",
        '<Pagos><Pago numeroFinca="P-1" tipoMedioPagoId="1"/></Pagos>',
    )
    data_dir = write_tables(
        tmp_path / "in",
        properties=[make_property(1, "AGUA")],
        invoices=[make_invoice(1, 1, "2025-04-10", "2025-04-25")],
        xml_files=[on_time_file],
    )
    daily_operations_run(spark, data_dir, out_dir, last_day=date(2025, 6, 3))
    write_rows(
        tmp_path / "in" / "xml_files.parquet", "xml_files", [on_time_file, late_file]
    )
    daily_summary_df = daily_operations_run(
        spark, data_dir, out_dir, last_day=date(2025, 6, 4)
    )

    daily_counts = [
        row[1:]
        for row in collect_sorted_tuples(
            daily_summary_df, "op_date", "cuts", "payments_applied", "reconnections"
        )
    ]
    assert daily_counts == [(1, 0, 0), (0, 0, 0), (0, 0, 0), (0, 1, 1)]
    assert collect_sorted_tuples(
        Warehouse(spark, out_dir).read("persons"), "full_name"
    ) == [("Newer Name",)]


def test_replay_from_empty_tables(spark, data_dir, out_dir):
    reference = ReferenceWarehouse()
    payments = reference.merge(get_valid_records(data_dir))
    issued_invoices = [
        invoice
        for day in days(date(2025, 7, 1), date(2025, 10, 31))
        for invoice in reference.issue(day)
    ]
    unapplied_counts = Counter(
        payment["parcel"]
        for payment in payments
        if not reference.settle_oldest(payment)
    )
    expected = [
        {
            "parcel": parcel,
            "registered_on": row["registered_on"],
            "invoices": len(reference.invoices[parcel]),
            "paid": sum("paid_on" in invoice for invoice in reference.invoices[parcel]),
            "paid_late": sum(
                invoice.get("paid_on", date.min) > invoice["due_date"]
                for invoice in reference.invoices[parcel]
            ),
            "pending": len(reference.pending(parcel)),
            "overdue": sum(
                invoice["due_date"] < date(2025, 11, 1)
                for invoice in reference.pending(parcel)
            ),
            "unapplied_payments": unapplied_counts[parcel],
        }
        for parcel, row in reference.properties.items()
    ]
    assert_same_rows(feed_account_replay(spark, data_dir, out_dir), expected)

    read = Warehouse(spark, out_dir).read
    columns = ("issue_date", "total", "status")
    written_invoices = collect_dicts(read("replay/invoices"), *columns)
    assert_same_rows(
        written_invoices,
        [
            {column: invoice[column] for column in columns}
            for invoice in issued_invoices
        ],
    )
    assert read("replay/payments").count() == len(payments)
    assert (
        read("replay/payment_applications").count()
        == len(payments) - unapplied_counts.total()
    )
