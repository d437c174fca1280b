"""Random test dataset for a small town. All data, including names and malformed text, is synthetic.

Values are sampled from short lists so that keys, dates and amounts collide frequently. The data is
skewed: one property, one person and one user account for about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import quoteattr

from tests.support.tables import write_tables

_PROPERTY_IDS = list(range(1, 17))
_PERSON_IDS = list(range(1, 25))
_LAND_USES = [
    "residencial",
    " Residencial ",
    "COMERCIAL",
    "industrial",
    "agricola",
    "agrícola",
    "lote baldio",
]
_ZONES = ["residencial", "Residencial ", "bosque"]
_CODES = [
    "AGUA",
    "AGUA",
    "PATENTE",
    "IMPUESTO",
    "BASURA",
    "PARQUES",
    "impuesto",
    " agua ",
    "INTERESES",
    "",
    None,
]
_SERIALS = ["S1", "S1", "S2", "s1", "S3", "S4"]
_RECEIPTS = ["R1", "R2", "r1", "", None]
_NAMES = [
    "Ana  Solís",
    "ana solis",
    " Ana Solís Ruz",
    "Bo Ek",
    "Bo Eka 🙂",
    "Ciro Pardo",
    "Ciro Prado",
]
_REGISTRATIONS = [
    "2019-01-31",
    "2020-02-29",
    "2021-04-15",
    "2025-01-01",
    "2025-07-30",
    "2025-10-31",
    "2025-11-15",
]


def write_random_dataset(directory: Path, seed: int) -> str:
    """Generate and write the input tables for the given seed."""
    generator = _RandomDatasetGenerator(seed)
    # Regardless of the seed, half of the persons own the hot-key property from the start.
    fixed_ownerships = [
        {"property_id": 1, "person_id": owner_id, "start_date": date(2018, 1, 1)}
        for owner_id in _PERSON_IDS[1::2]
    ]
    return write_tables(
        directory,
        persons=[generator.person(person_id) for person_id in _PERSON_IDS],
        portal_users=[generator.user(user_id) for user_id in range(1, 11)],
        properties=[
            generator.stored_property(property_id) for property_id in _PROPERTY_IDS
        ],
        ownerships=_deduplicate_by_key(
            [generator.ownership() for _ in range(60)] + fixed_ownerships,
            "property_id",
            "person_id",
            "start_date",
        ),
        meter_movements=[
            generator.movement(movement_id) for movement_id in range(1, 700)
        ],
        invoices=_deduplicate_by_key(
            [generator.invoice(invoice_id) for invoice_id in range(1, 100)],
            "property_id",
            "issue_date",
        ),
        payments=[generator.payment(payment_id) for payment_id in range(1, 130)],
        payment_applications=_deduplicate_by_key(
            [generator.application() for _ in range(220)], "payment_id", "invoice_id"
        ),
        payment_requests=generator.choices(
            [generator.request(request_id) for request_id in range(1, 150)], k=220
        ),
        staged_rows=[generator.staged_row(row_id) for row_id in range(1, 900)],
        audit_log=[generator.audit_entry(audit_id) for audit_id in range(1, 120)],
        xml_files=generator.xml_files(),
    )


def _deduplicate_by_key(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {
            tuple(row[column] for column in key_columns): row for row in reversed(rows)
        }.values()
    )


def _xml_element(name: str, content: str = "", **attributes) -> str:
    attributes_xml = "".join(
        f" {key}={quoteattr(str(value))}"
        for key, value in attributes.items()
        if value is not None
    )
    return (
        f"<{name}{attributes_xml}>{content}</{name}>"
        if content
        else f"<{name}{attributes_xml}/>"
    )


class _RandomDatasetGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def rarely(self, rare_value, default_value, probability: float = 0.06):
        return rare_value if self.random() < probability else default_value

    def key(self, existing_ids: list[int], num_unknown_ids: int = 2) -> int:
        """Return the hot key (the first ID) a third of the time, otherwise a random existing or unknown ID."""
        return self.rarely(
            existing_ids[0], self.randint(1, len(existing_ids) + num_unknown_ids), 1 / 3
        )

    def parcel(self, num_unknown_ids: int = 5) -> str:
        return f"F-{self.key(_PROPERTY_IDS, num_unknown_ids):04d}"

    def document(self) -> str:
        return f"00{self.key(_PERSON_IDS, 5)}"

    def day(self) -> date:
        """Return a date in or just outside the history range, skewed toward a few days in the second half of 2025."""
        frequent_date = date(2025, 6, 1) + timedelta(
            days=self.randrange(0, 181, 15) + self.one_of(0, 0, 1)
        )
        return self.rarely(
            date(2024, 10, 1) + timedelta(days=self.randrange(430)), frequent_date, 0.3
        )

    def moment(self) -> datetime:
        return datetime.combine(self.day(), datetime.min.time()) + timedelta(
            seconds=self.one_of(0, 0, 1.000001, 86399)
        )

    def amount(self) -> Decimal:
        return Decimal(
            self.rarely(
                self.one_of("0", "-50", "3.75"),
                self.one_of("50", "100", "100", "250.25"),
                0.15,
            )
        )

    def list_of(self, make_element, max_length: int) -> list | None:
        return self.rarely(
            None,
            [
                self.rarely(None, make_element())
                for _ in range(self.randint(0, max_length))
            ],
        )

    def flag(self) -> bool | None:
        return self.one_of(True, True, True, False, None)

    def person(self, person_id: int) -> dict:
        return {
            "person_id": person_id,
            "document": f"00{person_id}",
            "full_name": self.choice(_NAMES),
            "email": self.one_of(
                "a@x.example", " A@X.example", "b@x.example", "", None
            ),
            "phone1": "000" if person_id <= 21 else self.one_of("55-1", "(551)"),
            "phone2": self.one_of("77", None),
        }

    def user(self, user_id: int) -> dict:
        return {
            "user_id": user_id,
            "person_id": self.key(_PERSON_IDS, 6),
            "login": f"user{user_id}",
            "user_role": self.one_of("admin", "no-admin", "Admin"),
            "parcels": self.list_of(self.parcel, 12),
        }

    def described_property(self) -> dict:
        return {
            "zone_name": self.choice(_ZONES),
            "land_use": self.choice(_LAND_USES),
            "registered_on": date.fromisoformat(self.choice(_REGISTRATIONS)),
            "area_m2": self.one_of(
                None, *map(Decimal, ("120", "400", "400.001", "475", "1000.5"))
            ),
            "fiscal_value": self.one_of(
                None, *map(Decimal, ("6", "1206", "35000000.55"))
            ),
        }

    def stored_property(self, property_id: int) -> dict:
        def make_service_order() -> dict:
            kind = self.one_of("CORTE", "CORTE", "RECONEXION", "corte", None)
            status = self.one_of("ABIERTA", "ABIERTA", "CERRADA", None)
            return {
                "kind": kind,
                "ordered_at": self.rarely(None, self.moment(), 0.2),
                "status": status,
            }

        return self.described_property() | {
            "property_id": property_id,
            "parcel": f"F-{property_id:04d}",
            "water_status": self.one_of("ACTIVO", "CORTADO"),
            "meters": self.list_of(
                lambda: {"serial": self.one_of(*_SERIALS, None), "active": self.flag()},
                4,
            ),
            "charges": self.list_of(
                lambda: {"code": self.choice(_CODES), "active": self.flag()}, 10
            ),
            "service_orders": self.list_of(make_service_order, 4),
        }

    def ownership(self) -> dict:
        return {
            "property_id": self.key(_PROPERTY_IDS),
            "person_id": self.key(_PERSON_IDS),
            "start_date": self.rarely(date(2019, 5, 1), self.day(), 0.3),
            "end_date": self.one_of(None, self.rarely(date.max, self.day(), 0.15)),
        }

    def movement(self, movement_id: int) -> dict:
        return {
            "movement_id": movement_id,
            "property_id": self.key(_PROPERTY_IDS),
            "meter_serial": self.choice(_SERIALS[:4]),
            "moved_at": self.moment(),
            "type_code": self.one_of(1, 1, 1, 1, 1, 2, 3, 3, 4),
            "type_label": self.one_of("LECTURA", "INCREMENTO", "lectura"),
            "m3": Decimal(self.randrange(0, 90000, 125)) / 1000,
        }

    def invoice(self, invoice_id: int) -> dict:
        def make_line_item() -> dict:
            quantity = self.one_of(None, Decimal(1), Decimal("0.5"), Decimal("2.345"))
            return {
                "code": self.choice(_CODES),
                "quantity": quantity,
                "unit_price": self.rarely(None, self.amount()),
            }

        issue_date = self.day()
        return {
            "invoice_id": invoice_id,
            "property_id": self.key(_PROPERTY_IDS),
            "issue_date": issue_date,
            "due_date": issue_date
            + timedelta(days=self.one_of(15, 15, 14, 4, 0, -15, 45)),
            "status": self.one_of(
                "PENDIENTE", "PENDIENTE", "PENDIENTE", "PAGADO", "ANULADA", "pendiente"
            ),
            "total": self.amount(),
            "line_items": self.list_of(make_line_item, 4),
        }

    def payment(self, payment_id: int) -> dict:
        return {
            "payment_id": payment_id,
            "property_id": self.rarely(None, self.key(_PROPERTY_IDS)),
            "paid_at": self.moment(),
            "amount": self.amount(),
            "medium": self.one_of("WEB", " web ", "Tarjeta", None),
            "receipt_ref": self.choice(_RECEIPTS),
        }

    def application(self) -> dict:
        payment_id = self.rarely(1, self.randint(1, 135), 0.1)
        invoice_id = self.rarely(1, self.randint(1, 103), 0.1)
        return {
            "payment_id": payment_id,
            "invoice_id": invoice_id,
            "applied_amount": self.amount(),
        }

    def request(self, request_id: int) -> dict:
        offset_from_noon = timedelta(
            seconds=150 * self.randrange(70), microseconds=self.one_of(0, 0, 1)
        )
        return {
            "request_id": request_id,
            "received_at": datetime(2025, 11, 3, 12) + offset_from_noon,
            "user_id": self.rarely(self.one_of(0, None), self.key(list(range(1, 11)))),
            "invoice_id": self.rarely(
                self.one_of(0, None, 999), self.randint(1, 20), 0.1
            ),
            "medium": self.rarely(
                "é" * 33, self.one_of("", " ", None, "Tarjeta", "🙂" * 32)
            ),
            "receipt_ref": self.rarely("r" * 65, self.choice(_RECEIPTS)),
        }

    def staged_row(self, row_id: int) -> dict:
        kind = self.one_of(
            "person",
            "property",
            "removal",
            "ownership",
            "ownership",
            "charge",
            "meter",
            "movement",
            "payment",
            "payment",
        )
        values = self.described_property() | {
            "op_date": self.day(),
            "loaded_by": self.one_of("clerk", None),
            "client_ip": self.one_of(
                "192.0.2.7", "2001:db8:85a3:8d3:1319:8a2e:370:7348", None
            ),
            "document": self.document(),
            "full_name": self.rarely(
                "ñ" * self.one_of(64, 65), self.choice(_NAMES), 0.2
            ),
            "email": self.rarely("e" * 101, "c@x.example"),
            "phone": self.one_of("551", ""),
            "parcel": self.rarely(f" {self.parcel()}", self.parcel()),
            "meter_serial": self.one_of(*_SERIALS, "S9"),
            "charge_code": self.choice(_CODES),
            "type_code": self.one_of(1, 1, 1, 2, 2, 3, 7),
            "m3": Decimal(self.randrange(100)),
            "amount": self.one_of(None, self.amount()),
            "medium": "Efectivo",
            "receipt_ref": self.choice(_RECEIPTS),
        }
        values_with_nulls = {
            column: self.rarely(None, value) for column, value in values.items()
        }
        return values_with_nulls | {
            "row_id": row_id,
            "row_kind": kind,
            "loaded_at": self.moment(),
        }

    def audit_entry(self, audit_id: int) -> dict:
        def make_row_image() -> str | None:
            fields = {
                "PropiedadID": self.one_of(1, 1, -20),
                "Finca": "F-1",
                "Zona": self.one_of("a", "a", 'é "7", 8'),
            }
            fields |= self.one_of({}, {}, {"Uso": None}, {"Uso": "agricola"})
            text = json.dumps(
                dict(self.sample(list(fields.items()), len(fields))),
                indent=self.one_of(None, 1),
            )
            return self.rarely(
                self.one_of(
                    None, "", text[:-1], f"[{text}]", f"{text} x", text * 2, "{}"
                ),
                text,
                0.2,
            )

        return {
            "audit_id": audit_id,
            "entity": self.one_of("Propiedad", "Propiedad", "Propiedad", "Persona"),
            "entity_key": str(self.key([1, 2, 3, 4, 5])),
            "change_kind": self.one_of(
                "INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "update"
            ),
            "changed_at": self.moment(),
            "json_before": make_row_image(),
            "json_after": make_row_image(),
        }

    def xml_files(self) -> list[dict]:
        operations = [self.operations() for _ in range(40)]
        operations += [
            "",
            operations[0][:-5],
            operations[1],
            operations[2] * 2,
            "<Operaciones/>",
        ]
        catalogs = [self.catalog(complete=False) for _ in range(4)] + [
            self.catalog(complete=True),
            "<Catalogos><CCs>",
        ]
        files = [
            {"file_kind": "operations", "received_at": self.moment(), "body": body}
            for body in operations
        ]
        for index, body in enumerate(catalogs):
            files.append(
                {
                    "file_kind": "catalog",
                    "received_at": datetime(2025, 6 + index // 2, 1),
                    "body": body,
                }
            )
        return [file | {"file_id": file_id} for file_id, file in enumerate(files, 1)]

    def record(self, name: str, **attributes) -> str:
        """Generate an XML element whose attributes are occasionally missing, empty, padded or invalid."""
        noisy_attributes = {
            key: self.rarely(self.one_of(None, "", f" {value} ", "1e1", "9"), value)
            for key, value in attributes.items()
        }
        return _xml_element(name, **noisy_attributes) + self.rarely(
            f"<!-- {_xml_element(name, **attributes)} -->\n", ""
        )

    def operations(self) -> str:
        def make_property_xml() -> str:
            property_fields = self.described_property()
            return self.record(
                "Propiedad",
                numeroFinca=self.parcel(20),
                numeroMedidor=self.one_of(*_SERIALS, "N1", "N2", None),
                metrosCuadrados=property_fields["area_m2"],
                tipoUsoId=self.randint(1, 5),
                tipoZonaId=self.randint(1, 5),
                valorFiscal=property_fields["fiscal_value"],
                fechaRegistro=property_fields["registered_on"],
            )

        record_factories = {
            "Personas": lambda: self.record(
                "Persona",
                valorDocumento=self.document(),
                nombre=self.one_of(*_NAMES, "A & B", "n" * 65),
                email="d@x.example",
                numeroFinca="not its attribute",
            ),
            "Propiedades": make_property_xml,
            "PropiedadPersona": lambda: self.record(
                "Movimiento",
                valorDocumento=self.document(),
                numeroFinca=self.parcel(20),
                tipoAsociacionId=self.one_of(1, 1, 2),
            ),
            "CCPropiedad": lambda: self.record(
                "Movimiento",
                numeroFinca=self.parcel(),
                idCC=self.one_of(3, 3, 4),
                tipoAsociacionId=self.one_of(1, 1, 2, 3),
            ),
            "LecturasMedidor": lambda: self.record(
                "Lectura",
                numeroMedidor=self.one_of(*_SERIALS, "N1", "N2", "N3"),
                tipoMovimientoId=self.one_of(1, 1, 2, 3),
                valor=self.randrange(900000) / 10000,
            ),
            "Pagos": lambda: self.record(
                "Pago",
                numeroFinca=self.parcel(12),
                tipoMedioPagoId=self.randint(1, 2),
                numeroReferencia=self.choice(_RECEIPTS),
            ),
        }

        def make_operation_date_xml() -> str:
            sampled_sections = self.sample(
                list(record_factories), self.randint(0, len(record_factories))
            )
            content = "".join(
                _xml_element(
                    name,
                    "".join(
                        record_factories[name]()
                        for _ in range(self.randint(0, 10 if name == "Pagos" else 4))
                    ),
                )
                for name in sampled_sections
            )
            return _xml_element(
                "FechaOperacion",
                content,
                fecha=self.rarely(
                    self.one_of(None, "2025-02-30", "2025-7-1"), self.day()
                ),
            )

        prolog = self.one_of(
            "", "\ufeff", '\ufeff<?xml version="1.0" encoding="utf-8"?>\n'
        )
        return prolog + _xml_element(
            "Operaciones",
            "\n".join(make_operation_date_xml() for _ in range(self.randint(1, 4))),
        )

    def catalog(self, complete: bool) -> str:
        """Generate a catalog version. Unless `complete`, it may have missing or duplicate concepts and invalid values."""
        make_element = _xml_element if complete else self.record
        concepts = [
            make_element(
                "CC",
                id=concept_id,
                nombre=self.one_of("Agua & más", "1", "1.0"),
                TipoMontoCC=self.randint(1, 3),
                PeriodoMontoCC=self.randint(1, 3),
                ValorMinimo=self.one_of("100", "100.0", "120.505"),
                ValorMinimoM3=self.one_of("5", "7.5"),
                ValorFijoM3Adicional=self.one_of("10.123457", "12"),
                ValorPorcentual=self.one_of("0.0125", "0.01250"),
                ValorFijo="30.005",
                ValorM2Minimo="400",
                ValorTramosM2=self.one_of("75", "37.5"),
            )
            for concept_id in (
                range(1, 8) if complete else [1, *self.choices(range(1, 10), k=7)]
            )
        ]
        periods = [
            make_element(
                "PeriodoMonto", id=period_id, nombre="p", qMeses=months, dias=30
            )
            for period_id, months in [(1, 1), (2, 3), (3, 2), (3, 12)]
        ]
        grace_days = self.one_of("", _xml_element("DiasGraciaCorta", "x"))
        sections = {
            "ParametrosSistema": _xml_element("DiasVencimientoFactura", " 12 ")
            + grace_days,
            "UsuarioAdmin": _xml_element(
                "Admin", id=1, nombre="admin", password="made-up-secret"
            ),
            "TipoUsoPropiedad": make_element(
                "TipoUso", id=1, nombre=" Habitación ", qMeses=4
            )
            * 2,
            "TipoMontoCC": make_element("TipoMonto", id=1, nombre="fijo")
            + make_element("TipoMonto", id=2, nombre="variable"),
            "PeriodoMontoCC": "".join(periods),
            "CCs": "".join(concepts),
        }
        return _xml_element(
            "Catalogos",
            "".join(_xml_element(name, content) for name, content in sections.items()),
        )
