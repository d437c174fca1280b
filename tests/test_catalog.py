"""Test the catalog jobs against catalog versions read with a reference XML parser."""

from itertools import pairwise

from ratebook.plans import catalog
from ratebook.sources.warehouse import Warehouse
from tests.support import plain_xml
from tests.support.compare import assert_same_rows
from tests.support.consumption import reference_monthly_volumes
from tests.support.plain_books import round_to_cents, group_rows_by
from tests.support.plain_xml import parse_int, number, text
from tests.support.tables import non_null_entries, read_rows


def test_loads_tariffs_for_all_versions_and_quarantines_truncated_file(
    spark, data_dir, out_dir
):
    versions = plain_xml.editions(data_dir)
    expected = [
        row | {"file_id": file_id, "is_current": file_id == versions[-1][0]}
        for file_id, root in versions
        for row in plain_xml.tariff_rows(root)
    ]
    assert_same_rows(catalog.catalog_load_tariffs(spark, data_dir, out_dir), expected)
    assert Warehouse(spark, out_dir).read("quarantine/catalog").count() == 1


def test_loads_codes_periods_and_parameters(spark, data_dir, out_dir):
    columns = (
        "file_id",
        "list_name",
        "entry_id",
        "entry_name",
        "int_value",
        "period_days",
    )
    expected = []
    for file_id, root in plain_xml.editions(data_dir):
        for name in ("DiasVencimientoFactura", "DiasGraciaCorta"):
            expected.append(
                (
                    file_id,
                    "ParametrosSistema",
                    None,
                    name,
                    parse_int(root.findtext(f"*/{name}")),
                    None,
                )
            )
        for code_list in (
            child for child in root if child.tag.startswith(("Tipo", "Periodo"))
        ):
            for entry in code_list:
                period = entry.attrib if code_list.tag == "PeriodoMontoCC" else {}
                durations = parse_int(period.get("qMeses")), parse_int(
                    period.get("dias")
                )
                expected.append(
                    (
                        file_id,
                        code_list.tag,
                        parse_int(entry.get("id")),
                        text(entry.get("nombre")),
                        *durations,
                    )
                )
    loaded_df = catalog.catalog_load_codes(spark, data_dir, out_dir)
    assert_same_rows(
        loaded_df, [dict(zip(columns, row, strict=True)) for row in expected]
    )
    read = Warehouse(spark, out_dir).read
    assert sum(
        read(table).count()
        for table in ("system_parameters", "code_lists", "charge_periods")
    ) == len(expected)


def test_tariff_version_diff_matches_reference(spark, data_dir):
    expected = []
    for (old_id, old_root), (new_id, new_root) in pairwise(
        plain_xml.editions(data_dir)
    ):
        old, new = plain_xml.first_by_id(old_root, "CCs/CC"), plain_xml.first_by_id(
            new_root, "CCs/CC"
        )
        for concept_id in old | new:
            change_kind = (
                "added"
                if concept_id not in old
                else "removed" if concept_id not in new else "changed"
            )
            base_row = {
                "new_file_id": new_id,
                "old_file_id": old_id,
                "concept_id": concept_id,
                "change_kind": change_kind,
            }
            for attribute in (
                "nombre",
                "TipoMontoCC",
                "PeriodoMontoCC",
                *plain_xml.PRICE_ATTRIBUTES.values(),
            ):
                old_value, new_value = (
                    text(version.get(concept_id, {}).get(attribute))
                    for version in (old, new)
                )
                same_number = (
                    attribute != "nombre"
                    and number(old_value, 9) is not None
                    and number(old_value, 9) == number(new_value, 9)
                )
                if old_value != new_value and not same_number:
                    expected.append(
                        base_row
                        | {
                            "attribute": attribute,
                            "old_value": old_value,
                            "new_value": new_value,
                        }
                    )
    assert {row["change_kind"] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(catalog.tariff_version_diff(spark, data_dir), expected)


def test_tariff_change_impact_prices_every_bill_under_each_version(spark, data_dir):
    land_use_by_property = {
        row["property_id"]: row["land_use"].strip().lower()
        for row in read_rows(data_dir, "properties")
        if {"code": "AGUA", "active": True} in non_null_entries(row["charges"])
    }
    bills_by_land_use = group_rows_by(
        (
            row | {"use": land_use_by_property.get(row["property_id"])}
            for row in reference_monthly_volumes(data_dir)
        ),
        "use",
    )
    bills_by_land_use.pop(None, None)
    expected, previous_prices = [], {}
    for file_id, root in plain_xml.editions(data_dir):
        water_tariff = next(
            (row for row in plain_xml.tariff_rows(root) if row["concept_id"] == 1), {}
        )
        min_amount, included_m3, extra_m3_price = (
            water_tariff.get(name)
            for name in ("min_amount", "included_m3", "extra_m3_price")
        )
        if None in (min_amount, included_m3, extra_m3_price):
            continue
        for land_use, rows in bills_by_land_use.items():
            prices = [
                round_to_cents(
                    min_amount + extra_m3_price * max(row["m3"] - included_m3, 0)
                )
                for row in rows
            ]
            increases = (
                new_price - old_price
                for new_price, old_price in zip(
                    prices, previous_prices.get(land_use, []), strict=False
                )
            )
            counts = {
                "bills": len(rows),
                "bills_above_minimum": sum(row["m3"] > included_m3 for row in rows),
            }
            amounts = {
                "amount": sum(prices),
                "largest_increase": max(increases, default=None),
            }
            expected.append(
                {"file_id": file_id, "land_use": land_use} | counts | amounts
            )
            previous_prices[land_use] = prices
    assert_same_rows(catalog.tariff_change_impact(spark, data_dir), expected)
