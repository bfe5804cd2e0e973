"""Strict parsers for feed text. Invalid input yields null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    json_array_length,
    lit,
    transform,
    when,
)

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_document(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``; null unless the entire input is valid JSON of that type.

    On its own, ``from_json`` ignores trailing text, coerces an object to a single-element array
    and returns partial results for corrupt records. Wrapping the text in an envelope whose last
    field must be reached without a parse error prevents all three. Trailing text that would parse
    as extra envelope fields is caught by also parsing the input as the only element of an array.
    """
    envelope = from_json(
        concat(lit('{"body":'), text, lit(',"complete":true}')),
        f"body {data_type}, complete boolean, damage string",
        _STRICT_JSON_OPTIONS,
    )
    valid_envelopes = F.filter(
        array(envelope), lambda x: x["complete"] & x["damage"].isNull()
    )
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return when(is_single_value, get(valid_envelopes, 0)["body"])


def parse_json_objects(text: Column, fields: str, under: str | None = None) -> Column:
    """Parse a JSON array, either top-level or at the key ``under``, into structs of ``fields``.

    An entry or field of the wrong type becomes null without affecting the rest. Only arrays with
    such a mismatch are parsed a second time, entry by entry.
    """

    def parse_array(element_type: str) -> Column:
        if under is None:
            return parse_json_document(text, f"array<{element_type}>")
        return parse_json_document(text, f"struct<{under}: array<{element_type}>>")[
            under
        ]

    fallback = transform(parse_array("string"), lambda entry: from_json(entry, fields))
    return coalesce(parse_array(f"struct<{fields}>"), fallback)


def upper_case(text: Column) -> Column:
    """Convert to Unicode uppercase, avoiding the several-second startup cost of ``upper`` per JVM."""
    return when(text.isNotNull(), format_string("%S", text))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal as a double. A plain cast would also accept ``NaN`` or ``1f``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_bigint(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
