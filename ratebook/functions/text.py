"""String normalization and parsing helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept exponents, partial dates and padding, so the format is validated first.
_TYPE_PATTERNS = {
    "string": r"(?s).+",
    "int": r"^[+-]?[0-9]+\z",
    "decimal": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z",
    "date": r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string, preserving accents."""
    return F.lower(F.trim(text))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with `default`. Whitespace-only strings are left unchanged."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def try_parse(text: Column, sql_type: str) -> Column:
    """Trim and parse text as a string, int, date or decimal. Returns null if it is empty or invalid for the type."""
    return F.regexp_substr(
        F.trim(text), F.lit(_TYPE_PATTERNS[sql_type.partition("(")[0]])
    ).try_cast(sql_type)


def map_code_to_name(code: str, names_by_code: Mapping[int, str]) -> Column:
    """Look up the name for a numeric code column. Returns null for unknown codes."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in names_by_code.items() for item in pair)),
        code,
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none matches."""
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.coalesce(*labels, F.lit(otherwise))
