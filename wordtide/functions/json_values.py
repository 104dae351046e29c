"""Strict, schemaless parsing of JSON objects.

A catalog must distinguish ``"12"`` from ``12`` and ``12`` from ``12.0``, which ``from_json`` does
not, and must accept duplicate keys, which the variant type rejects. Every string and number is
therefore marked with its type, by rewriting it as the string ``<number>:<text>``, before Spark
parses it. A *marked value* is one of

* ``:news`` for the string ``"news"``,
* ``12.50:`` for the number ``12.50``, with its original formatting,
* ``true`` or ``false``, or the JSON text of a list or object of marked values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    lower,
    map_contains_key,
    map_entries,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    substr,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    when,
)

from wordtide.functions.expressions import map_from_arrays_keep_last, let

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SCALAR = rf'(?s)"({_STRING_BODY})"?|({_NUMBER})(?!\s*:)'
_MARKED_SCALAR = rf'(?s)("):({_STRING_BODY}")|"([^":]++):"'

# Key of the sentinel object appended after each line in a JSON array. It is the second element only
# if the line was exactly one value. Input cannot collide with it, because this key is not marked.
_END_SENTINEL = "end"

ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(line: Column) -> Column:
    """Parse a line into a map of key to marked value; null unless it is exactly one object."""
    marked = regexp_replace(line, _SCALAR, '"$2:$1"')
    wrapped = concat(lit("["), marked, lit(f',{{"{_END_SENTINEL}":0}}]'))

    def get_object(objects: Column) -> Column:
        obj = get(objects, 0)
        keys = transform(map_keys(obj), lambda key: substr(key, lit(2)))
        return when(
            map_contains_key(get(objects, 1), _END_SENTINEL),
            let(keys, lambda names: map_from_arrays_keep_last(names, map_values(obj))),
        )

    return let(
        from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        get_object,
    )


def format_object(values: Column) -> Column:
    """Serialize a map of key to marked value as one line of JSON."""

    def format_member(entry: Column) -> Column:
        return concat(
            _quote_json_string(entry.key), lit(":"), _to_json_text(entry.value)
        )

    members = array_join(transform(map_entries(values), format_member), ",")
    return concat(lit("{"), members, lit("}"))


def mark_string(text: Column) -> Column:
    return concat(lit(":"), text)


def mark_number(number: Column) -> Column:
    return concat(number.cast("string"), lit(":"))


def is_list(value: Column) -> Column:
    return value.startswith("[")


def is_integer(value: Column) -> Column:
    """Check whether a marked value is a number with no fraction or exponent."""
    return value.rlike(r"\A-?[0-9]+:\z")


def extract_string(value: Column) -> Column:
    """Return the content of a marked string, or null for any other value."""
    return when(value.startswith(":"), substr(value, lit(2)))


def extract_number_text(value: Column) -> Column:
    """Return the original text of a marked number, or null for any other value."""
    return when(
        value.endswith(":") & ~value.startswith(":"), substring_index(value, ":", 1)
    )


def extract_elements(value: Column) -> Column:
    """Return the marked elements of a list, or null for any other value."""
    return when(is_list(value), from_json(value, "array<string>"))


def convert(value: Column, data_type: str, any_number: bool = False) -> Column:
    """Convert a marked value to ``string``, ``bigint`` or a decimal type; null on failure.

    Integers (or all numbers, with ``any_number``) are coerced to strings, and numeric strings are
    coerced to numbers. Nothing else is coerced.
    """
    text = extract_string(value)
    integer = when(is_integer(value), extract_number_text(value))
    if data_type == "string":
        return coalesce(text, extract_number_text(value) if any_number else integer)
    if data_type == "bigint":
        digits = when(text.rlike(r"\A[+-]?[0-9]+\z"), text)
        return coalesce(integer, digits).try_cast(data_type)
    digits = when(text.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"), text)
    return let(
        coalesce(extract_number_text(value), digits),
        lambda numeral: _to_decimal(numeral, data_type),
    )


def convert_list(value: Column, data_type: str, any_number: bool = False) -> Column:
    """Convert each element of a list. A bare string is treated as a single-element list."""
    elements = when(value.startswith(":"), array(value)).otherwise(
        extract_elements(value)
    )
    return transform(elements, lambda element: convert(element, data_type, any_number))


def to_variant(value: Column) -> Column:
    """Convert a marked value to a variant of the same JSON type; SQL null becomes JSON null.

    Numbers are exact up to 38 digits. Duplicate keys in nested objects require the session config
    ``ALLOW_DUPLICATE_KEYS_CONF``. Values a variant cannot represent fall back to a JSON string.
    """
    text = _to_json_text(value)
    number = extract_number_text(value).try_cast("double")
    scalar = extract_string(value).cast("variant")
    return coalesce(
        scalar, try_parse_json(text), number.cast("variant"), text.cast("variant")
    )


def json_type(variant: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_name = lower(regexp_extract(schema_of_variant(variant), "^[A-Z]+", 0))
    is_json_name = type_name.isin("string", "boolean", "array", "object")
    return (
        when(is_json_name, type_name)
        .when(type_name == "void", "null")
        .otherwise("number")
    )


def canonicalize(value: Column) -> Column:
    """Normalize a marked value so that equivalents match: ``1.0`` and ``1``, or reordered keys."""
    nested_json = _strip_markers(value)
    return (
        when(value.startswith(":"), value)
        .when(
            value.endswith(":"), let(extract_number_text(value), _canonicalize_number)
        )
        .otherwise(coalesce(to_json(try_parse_json(nested_json)), nested_json))
    )


def _to_decimal(numeral: Column, data_type: str) -> Column:
    # Round tiny values to zero first: rescaling 1e-999999999 exactly would take a billion digits.
    is_negligible = F.abs(numeral.try_cast("double")) < 1e-40
    return when(is_negligible, "0").otherwise(numeral).try_cast(data_type)


def _canonicalize_number(numeral: Column) -> Column:
    """Normalize a numeric string to its sign, significant digits and order of magnitude."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(numeral, r"(-?)([0-9]+)\.?([0-9]*)[eE]?(.*)", group)
        for group in range(1, 5)
    )
    digits = regexp_replace(concat(integer_part, fraction), "^0+", "")
    shift = length(digits) - length(fraction)
    magnitude = coalesce(exponent.try_cast("decimal(30,0)"), lit(0)) + shift
    significand = regexp_replace(digits, "0+$", "")
    canonical = concat(sign, significand, lit("e"), magnitude.cast("string"))
    return when(digits == "", "0").otherwise(canonical)


def _strip_markers(marked_json: Column) -> Column:
    return regexp_replace(marked_json, _MARKED_SCALAR, "$1$2$3")


def _quote_json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))


def _to_json_text(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith(":"), _quote_json_string(extract_string(value)))
        .otherwise(coalesce(extract_number_text(value), _strip_markers(value)))
    )
