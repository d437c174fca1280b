"""Reference XML parser that reads one file at a time with the standard library."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from tests.support.tables import read_rows

CONCEPT_CODES = dict(
    enumerate(
        ["AGUA", "PATENTE", "IMPUESTO", "BASURA", "PARQUES", "RECONEXION", "INTERESES"],
        1,
    )
)
PRICE_ATTRIBUTES = {
    "min_amount": "ValorMinimo",
    "included_m3": "ValorMinimoM3",
    "extra_m3_price": "ValorFijoM3Adicional",
    "rate": "ValorPorcentual",
    "fixed_amount": "ValorFijo",
    "included_m2": "ValorM2Minimo",
    "step_m2": "ValorTramosM2",
}


def text(value: str | None) -> str | None:
    return (value or "").strip(" ") or None


def parse_int(value: str | None) -> int | None:
    return int(value) if re.fullmatch(r" *[+-]?\d+ *", value or "") else None


def number(value: str | None, scale: int) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", value or ""):
        return None
    return Decimal(value).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)


def day(value: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text(value))
            if re.fullmatch(r" *\d{4}-\d\d-\d\d *", value or "")
            else None
        )
    except ValueError:
        return None


def documents(data_dir: str, file_kind: str) -> list[tuple[dict, Element | None]]:
    """Return (file, root element) pairs of the given kind in arrival order. The root is None for malformed XML."""

    def parse_root(body: str) -> Element | None:
        try:
            return ElementTree.fromstring(body.removeprefix("\ufeff"))
        except ElementTree.ParseError:
            return None

    files = sorted(
        read_rows(data_dir, "xml_files"),
        key=lambda file: (file["received_at"], file["file_id"]),
    )
    return [
        (file, parse_root(file["body"]))
        for file in files
        if file["file_kind"] == file_kind
    ]


def _parse_record_values(section: str, record: Element) -> tuple[dict, dict]:
    """Parse a record into its required and optional fields."""
    get_attribute = record.get
    document = text(get_attribute("valorDocumento"))
    parcel = text(get_attribute("numeroFinca"))
    serial = text(get_attribute("numeroMedidor"))
    association_type = parse_int(get_attribute("tipoAsociacionId"))
    match section:
        case "Personas":
            return {"document": document, "full_name": text(get_attribute("nombre"))}, {
                "email": text(get_attribute("email")),
                "phone": text(get_attribute("telefono")),
            }
        case "Propiedades":
            return {
                "parcel": parcel,
                "use_id": parse_int(get_attribute("tipoUsoId")),
                "zone_id": parse_int(get_attribute("tipoZonaId")),
                "registered_on": day(get_attribute("fechaRegistro")),
            }, {
                "meter_serial": serial,
                "area_m2": number(get_attribute("metrosCuadrados"), 3),
                "fiscal_value": number(get_attribute("valorFiscal"), 2),
            }
        case "PropiedadPersona":
            return {
                "document": document,
                "parcel": parcel,
                "type_code": association_type,
            }, {}
        case "CCPropiedad":
            return {
                "parcel": parcel,
                "concept_id": parse_int(get_attribute("idCC")),
                "type_code": association_type,
            }, {}
        case "LecturasMedidor":
            movement_type = parse_int(get_attribute("tipoMovimientoId"))
            return {
                "meter_serial": serial,
                "type_code": movement_type,
                "m3": number(get_attribute("valor"), 3),
            }, {}
    medium_id = parse_int(get_attribute("tipoMedioPagoId"))
    return {"parcel": parcel, "medium_id": medium_id}, {
        "receipt_ref": text(get_attribute("numeroReferencia"))
    }


def parse_feed_records(data_dir: str) -> list[dict]:
    """Return each operations feed record with its position and validation result, plus one row per malformed file."""
    sections = ("Personas", "Propiedades", "CCPropiedad", "LecturasMedidor", "Pagos")
    null_row = {
        column: None
        for section in sections
        for values in _parse_record_values(section, Element(""))
        for column in values
    }
    rows = []
    for file, root in documents(data_dir, "operations"):
        base_row = null_row | {"file_id": file["file_id"]}
        if root is None:
            rows.append(
                base_row
                | {
                    "day_no": 0,
                    "section": "",
                    "record_no": 0,
                    "op_date": None,
                    "verdict": "bad_file",
                }
            )
            continue
        for day_no, element in enumerate(root, 1):
            for section in element:
                for record_no, record in enumerate(section, 1):
                    required, optional = _parse_record_values(section.tag, record)
                    required["op_date"] = day(element.get("fecha"))
                    position = {
                        "day_no": day_no,
                        "section": section.tag,
                        "record_no": record_no,
                    }
                    rows.append(
                        base_row
                        | position
                        | required
                        | optional
                        | {"verdict": _classify_record(section.tag, required)}
                    )
    return rows


def _classify_record(section: str, required: dict) -> str:
    if None in required.values():
        return "missing"
    max_type_code = 3 if section == "LecturasMedidor" else 2
    max_codes = {
        "use_id": 5,
        "zone_id": 5,
        "concept_id": 7,
        "medium_id": 2,
        "type_code": max_type_code,
    }
    return (
        "valid"
        if all(
            1 <= required.get(column, 1) <= limit for column, limit in max_codes.items()
        )
        else "bad_code"
    )


def get_valid_records(data_dir: str) -> list[dict]:
    """Return the valid records in feed order."""
    valid_records = (
        record
        for record in parse_feed_records(data_dir)
        if record["verdict"] == "valid"
    )
    return sorted(
        valid_records,
        key=lambda record: [
            record[key] for key in ("op_date", "file_id", "day_no", "record_no")
        ],
    )


def get_deduplicated_records(data_dir: str) -> list[dict]:
    """Return the valid records that remain after deduplicating the whole feed."""
    dedup_keys = {
        "Personas": ["document"],
        "Propiedades": ["parcel"],
        "PropiedadPersona": ["parcel", "document"],
        "CCPropiedad": ["parcel", "concept_id"],
        "LecturasMedidor": ["meter_serial", "op_date"],
        "Pagos": ["parcel", "op_date", "receipt_ref"],
    }
    records_by_key = {}
    for record in get_valid_records(data_dir):
        section = record["section"]
        retained = records_by_key.setdefault(
            (section, *(record[column] for column in dedup_keys[section])), []
        )
        if section == "LecturasMedidor":
            if all(
                (other["file_id"], other["day_no"])
                == (record["file_id"], record["day_no"])
                for other in retained
            ):
                retained.append(record)
        elif section != "Pagos" or not retained:
            retained[:] = [record]
    return [record for retained in records_by_key.values() for record in retained]


def editions(data_dir: str) -> list[tuple[int, Element]]:
    """Return the file ID and root element of each well-formed catalog version, oldest first."""
    return [
        (file["file_id"], root)
        for file, root in documents(data_dir, "catalog")
        if root is not None
    ]


def first_by_id(root: Element, path: str) -> dict[int, dict]:
    """Map each ID to the attributes of the first element with that ID."""
    attributes_by_id = {
        parse_int(element.get("id")): element.attrib
        for element in reversed(root.findall(path))
    }
    return {
        entry_id: attributes
        for entry_id, attributes in attributes_by_id.items()
        if entry_id is not None
    }


def tariff_rows(root: Element) -> list[dict]:
    """Parse a catalog version into typed tariff rows."""
    rows = []
    for concept_id, concept in first_by_id(root, "CCs/CC").items():
        amount_type = first_by_id(root, "TipoMontoCC/TipoMonto").get(
            parse_int(concept.get("TipoMontoCC")), {}
        )
        period = first_by_id(root, "PeriodoMontoCC/PeriodoMonto").get(
            parse_int(concept.get("PeriodoMontoCC")), {}
        )
        concept_fields = {
            "concept_id": concept_id,
            "code": CONCEPT_CODES.get(concept_id),
            "concept_name": text(concept.get("nombre")),
            "amount_type": text(amount_type.get("nombre")),
            "period_months": parse_int(period.get("qMeses")),
            "period_days": parse_int(period.get("dias")),
        }
        rows.append(
            concept_fields
            | {
                column: number(concept.get(attribute), 6)
                for column, attribute in PRICE_ATTRIBUTES.items()
            }
        )
    return rows
