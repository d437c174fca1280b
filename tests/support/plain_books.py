"""Pure-Python reference implementation of feed merging and billing, processing records and days sequentially."""

import calendar
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal

from ratebook.operators.tariffs import DEFAULT_TARIFFS, Tariffs
from tests.support.tables import non_null_entries, read_rows

LAND_USES = dict(
    enumerate(["residencial", "comercial", "industrial", "lote baldio", "agricola"], 1)
)
RECURRING_CHARGES = dict(
    enumerate(["AGUA", "PATENTE", "IMPUESTO", "BASURA", "PARQUES"], 1)
)
DEFAULT_CHARGES = {
    "residencial": ["AGUA", "BASURA", "IMPUESTO", "PARQUES"],
    "comercial": ["AGUA", "BASURA", "IMPUESTO", "PARQUES"],
    "industrial": ["AGUA", "BASURA", "IMPUESTO"],
    "lote baldio": ["BASURA", "IMPUESTO"],
    "agricola": ["IMPUESTO"],
}


def days(start_date: date, end_date: date) -> Iterator[date]:
    return (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )


def round_to_cents(amount: Decimal | int) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def group_rows_by(rows: Iterable[dict], column: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def billing_day(registered_on: date, billing_month: date) -> date:
    return billing_month.replace(
        day=min(
            registered_on.day,
            calendar.monthrange(billing_month.year, billing_month.month)[1],
        )
    )


def applications_by_invoice(data_dir: str) -> dict[int, list[dict]]:
    """Join payment applications to stored payments to add the `paid_on` date, and group them by invoice."""
    payment_dates = {
        payment["payment_id"]: payment["paid_at"].date()
        for payment in read_rows(data_dir, "payments")
    }
    applications = read_rows(data_dir, "payment_applications")
    joined_rows = (
        row | {"paid_on": payment_dates[row["payment_id"]]}
        for row in applications
        if row["payment_id"] in payment_dates
    )
    return group_rows_by(joined_rows, "invoice_id")


class ReferenceWarehouse:
    """In-memory model of the warehouse tables, indexed by property. Starts empty if no `data_dir` is given."""

    def __init__(self, data_dir: str | None = None):
        def load_table(table: str) -> list[dict]:
            return read_rows(data_dir, table) if data_dir else []

        self.person_ids = {
            person["document"]: person["person_id"] for person in load_table("persons")
        }
        self.properties = {}
        self.homes = {}
        for row in sorted(
            load_table("properties"), key=lambda row: -row["property_id"]
        ):
            array_fields = {
                name: non_null_entries(row[name])
                for name in ("meters", "charges", "service_orders")
            }
            self.properties[row["parcel"]] = row | array_fields | {"is_new": False}
            self.homes |= {
                meter["serial"]: (row["parcel"], "stored")
                for meter in array_fields["meters"]
            }
        self.ownerships = group_rows_by(
            (row | {"outcome": "kept"} for row in load_table("ownerships")),
            "property_id",
        )
        self._stored_ownerships = group_rows_by(load_table("ownerships"), "property_id")
        self.movements = group_rows_by(
            sorted(load_table("meter_movements"), key=lambda row: row["movement_id"]),
            "property_id",
        )
        self.invoices = group_rows_by(load_table("invoices"), "property_id")
        self.payments = {
            (row["property_id"], row["paid_at"].date(), row["receipt_ref"])
            for row in load_table("payments")
        }
        self.movements_added = Counter()

    def merge(self, records: list[dict]) -> list[dict]:
        """Merge valid feed records, which must be in feed order, and return the new payments."""
        sections = group_rows_by(records, "section")
        for record in sections["Personas"]:
            max_lengths = {"document": 32, "full_name": 64, "email": 100, "phone": 20}
            if all(
                len(record[column] or "") <= max_length
                for column, max_length in max_lengths.items()
            ):
                self.person_ids.setdefault(record["document"], record["document"])
        for parcel_records in group_rows_by(sections["Propiedades"], "parcel").values():
            self._upsert_property(parcel_records[-1])["meters"] += [
                {"serial": row["meter_serial"]} for row in parcel_records
            ]
        for record in sections["PropiedadPersona"]:
            self.apply_ownership_event(record)
        for record in sections["CCPropiedad"]:
            if record["parcel"] in self.properties and (
                record["concept_id"],
                record["type_code"],
            ) == (3, 1):
                charges = self.properties[record["parcel"]]["charges"]
                if all(charge["code"] != "IMPUESTO" for charge in charges):
                    charges.append({"code": "IMPUESTO", "active": True})
        for reading in self.resolve(records):
            if reading["parcel"] in self.properties:
                self._add_movement(reading)
        return [record for record in sections["Pagos"] if self.take_payment(record)]

    def _upsert_property(self, record: dict) -> dict:
        land_use = LAND_USES[record["use_id"]]
        charges = [{"code": code, "active": True} for code in DEFAULT_CHARGES[land_use]]
        defaults = {
            "property_id": record["parcel"],
            "is_new": True,
            "water_status": "ACTIVO",
            "charges": charges,
        }
        property_row = self.properties.setdefault(
            record["parcel"], defaults | {"meters": [], "service_orders": []}
        )
        property_row |= {
            column: record[column]
            for column in ("parcel", "registered_on", "area_m2", "fiscal_value")
        }
        property_row["land_use"] = land_use
        return property_row

    def switch_charges(self, events: list[dict]) -> None:
        """Apply one day's charge events, using the latest event for each parcel and recurring charge."""
        for (parcel, concept_id), type_code in {
            (row["parcel"], row["concept_id"]): row["type_code"] for row in events
        }.items():
            if parcel in self.properties and concept_id in RECURRING_CHARGES:
                charges, code = (
                    self.properties[parcel]["charges"],
                    RECURRING_CHARGES[concept_id],
                )
                other_charges = [charge for charge in charges if charge["code"] != code]
                if type_code == 1 or other_charges != charges:
                    charges[:] = [
                        *other_charges,
                        {"code": code, "active": type_code == 1},
                    ]

    def apply_ownership_event(self, event: dict) -> None:
        if (
            event["parcel"] not in self.properties
            or event["document"] not in self.person_ids
        ):
            return
        property_id = self.properties[event["parcel"]]["property_id"]
        person_id = self.person_ids[event["document"]]
        history = [
            row
            for row in self._stored_ownerships[property_id]
            if row["person_id"] == person_id
        ]
        if any(
            event["op_date"] < (row[column] or date.min)
            for row in history
            for column in ("start_date", "end_date")
        ):
            return
        active_ownerships = [
            row
            for row in self.ownerships[property_id]
            if row["person_id"] == person_id and not row["end_date"]
        ]
        if event["type_code"] == 1 and not active_ownerships:
            new_ownership = {
                "start_date": event["op_date"],
                "end_date": None,
                "outcome": "inserted",
            }
            self.ownerships[property_id].append(
                new_ownership | {"property_id": property_id, "person_id": person_id}
            )
        if event["type_code"] == 2:
            for row in active_ownerships:
                row |= {
                    "end_date": event["op_date"],
                    "outcome": row["outcome"].replace("kept", "closed"),
                }

    def note_serials(self, records: list[dict]) -> None:
        """Update the meter-serial-to-parcel lookup from feed records, whether or not they are merged."""
        self.homes |= {
            row["meter_serial"]: (row["parcel"], "feed")
            for row in group_rows_by(records, "section")["Propiedades"]
        }

    def resolve(self, records: list[dict]) -> Iterator[dict]:
        """Yield each meter movement in `records` with the parcel its serial mapped to as of that day."""
        for daily_records in group_rows_by(records, "op_date").values():
            self.note_serials(daily_records)
            for reading in group_rows_by(daily_records, "section")["LecturasMedidor"]:
                parcel, resolved_by = self.homes.get(
                    reading["meter_serial"], (None, "unknown")
                )
                yield reading | {"parcel": parcel, "resolved_by": resolved_by}

    def _add_movement(self, reading: dict) -> None:
        movements = self.movements[self.properties[reading["parcel"]]["property_id"]]
        moved_at = datetime.combine(reading["op_date"], time())
        element_key = (reading["file_id"], reading["day_no"])
        matching_movements = (
            row
            for row in movements
            if (row["meter_serial"], row["moved_at"])
            == (reading["meter_serial"], moved_at)
        )
        if all(row.get("element") == element_key for row in matching_movements):
            movements.append(reading | {"moved_at": moved_at, "element": element_key})
            self.movements_added[reading["parcel"]] += 1

    def take_payment(self, payment: dict) -> bool:
        """Record a payment. Return False if its parcel is unknown or it is a duplicate."""
        if payment["parcel"] not in self.properties:
            return False
        dedup_key = (
            self.properties[payment["parcel"]]["property_id"],
            payment["op_date"],
            payment["receipt_ref"],
        )
        is_new = dedup_key not in self.payments
        self.payments.add(dedup_key)
        return is_new

    def pending(self, property_id: object) -> list[dict]:
        return [
            invoice
            for invoice in self.invoices[property_id]
            if invoice["status"] == "PENDIENTE"
        ]

    def settle_oldest(self, payment: dict) -> dict | None:
        """Settle and return the oldest pending invoice issued on or before the payment date, if any."""
        pending_invoices = self.pending(
            self.properties[payment["parcel"]]["property_id"]
        )
        oldest_invoice = min(
            pending_invoices, key=lambda invoice: invoice["issue_date"], default=None
        )
        if oldest_invoice is None or oldest_invoice["issue_date"] > payment["op_date"]:
            return None
        oldest_invoice |= {"status": "PAGADO", "paid_on": payment["op_date"]}
        return oldest_invoice

    def issue(
        self, day: date, tariffs: Tariffs = DEFAULT_TARIFFS, due_days: int = 15
    ) -> list[dict]:
        """Issue and return the invoices for `day`."""
        new_invoices = []
        for _, property_row in sorted(self.properties.items()):
            invoices = self.invoices[property_row["property_id"]]
            if (
                billing_day(property_row["registered_on"], day) != day
                or day < property_row["registered_on"]
            ):
                continue
            m3 = self._volume(property_row, day)
            if all(invoice["issue_date"] != day for invoice in invoices) and (
                lines := self._lines(property_row, day, m3, tariffs)
            ):
                period_fields = {
                    "issue_date": day,
                    "due_date": day + timedelta(days=due_days),
                    "m3": m3,
                }
                amount_fields = {
                    "status": "PENDIENTE",
                    "lines": lines,
                    "total": sum(lines.values()) + property_row.pop("fees", 0),
                }
                invoices.append(
                    {"property_id": property_row["property_id"]}
                    | period_fields
                    | amount_fields
                )
                new_invoices.append(invoices[-1])
        return new_invoices

    def _volume(self, property_row: dict, day: date) -> Decimal:
        previous_billing_day = billing_day(
            property_row["registered_on"], day.replace(day=1) - timedelta(days=1)
        )
        return self._consumed(property_row["property_id"], previous_billing_day, day)

    def _lines(
        self, property_row: dict, day: date, m3: Decimal, tariffs: Tariffs
    ) -> dict[str, Decimal]:
        registered_on = property_row["registered_on"]
        garbage_steps = math.ceil(
            max((property_row["area_m2"] or 0) - tariffs.garbage_included_m2, 0)
            / tariffs.garbage_step_m2
        )
        amounts = {
            "AGUA": tariffs.water_minimum
            + max(m3 - tariffs.water_included_m3, 0) * tariffs.water_extra_m3_price,
            "IMPUESTO": (property_row["fiscal_value"] or 0)
            * tariffs.tax_rate
            / tariffs.tax_months,
            "BASURA": tariffs.garbage_minimum
            + garbage_steps * tariffs.garbage_step_price,
        }
        months_elapsed = (
            (day.year - registered_on.year) * 12 + day.month - registered_on.month
        )
        if months_elapsed % tariffs.licence_months == 0:
            amounts["PATENTE"] = tariffs.licence_fee
        if months_elapsed % tariffs.parks_months == 0:
            amounts["PARQUES"] = tariffs.parks_fee
        active_codes = {
            charge["code"] for charge in property_row["charges"] if charge["active"]
        }
        return {
            code: round_to_cents(amount)
            for code, amount in amounts.items()
            if code in active_codes
        }

    def _consumed(
        self, property_id: object, start_exclusive: date, end_inclusive: date
    ) -> Decimal:
        total, last_readings = Decimal(0), {}
        for row in sorted(self.movements[property_id], key=lambda row: row["moved_at"]):
            delta = {2: -row["m3"], 3: row["m3"]}.get(row["type_code"], 0)
            if row["type_code"] == 1:
                delta = row["m3"] - last_readings.get(row["meter_serial"], row["m3"])
                last_readings[row["meter_serial"]] = row["m3"]
            if start_exclusive < row["moved_at"].date() <= end_inclusive:
                total += delta
        return total
