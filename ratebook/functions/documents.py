"""Strict parsing of XML and JSON documents in string columns.

Spark's parsers stop after the first element or value and ignore trailing content, which would
silently drop the second of two concatenated documents. These functions reject such input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_unreadable",
    "ignoreSurroundingSpaces": "false",
}
_XML_NON_ELEMENT_PATTERN = r"(?s)<!--.*?-->|<\?.*?\?>|<!\[CDATA\[.*?\]\]>"
# Skips declarations, captures the root element's name, and matches any content after the root closes.
_XML_TRAILING_CONTENT_PATTERN = (
    r"(?s)^[^<]*+(?:<![^<]*+)*+<([^\s/>]++)(?:[^>]*/>|.*?</\1\s*>)\s*\S"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Group 1 skips punctuation and whole strings, so group 2 only ever matches a number outside a string.
_JSON_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def parse_xml(raw_xml: Column, schema: str) -> Column:
    """Parse the root element of an XML string into a struct. Attributes become fields with a leading underscore."""
    return F.from_xml(raw_xml, f"{schema}, _unreadable string", _XML_OPTIONS)


def is_well_formed_xml(parsed: Column, raw_xml: Column) -> Column:
    """Check that `raw_xml` is exactly one complete XML document, given its `parse_xml` result `parsed`."""
    has_trailing_content = F.regexp_replace(
        raw_xml, _XML_NON_ELEMENT_PATTERN, ""
    ).rlike(_XML_TRAILING_CONTENT_PATTERN)
    return parsed.isNotNull() & parsed["_unreadable"].isNull() & ~has_trailing_content


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of strings. Returns null unless the input is exactly one complete object."""
    # Detect trailing content by requiring the next array element to be a sentinel. The sentinel is the input's own
    # hash, so the input cannot contain it.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"end":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    return F.get(
        F.get(
            F.filter(
                F.array(parsed), lambda objects: F.get(objects, 1)["end"] == sentinel
            ),
            0,
        ),
        0,
    )


def parse_json_object_verbatim(text: Column) -> Column:
    """Parse like `parse_json_object`, but preserve the original number formatting: 1.50 stays 1.50."""
    return parse_json_object(
        F.regexp_replace(text, _JSON_NEXT_NUMBER_PATTERN, '$1"$2"')
    )
