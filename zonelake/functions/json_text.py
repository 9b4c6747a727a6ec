"""Strict JSON parsing and flattening.

Spark's parsers stop after the first value, so they accept `{"a": 1} junk`. These functions parse
`[<text>, <sentinel>]` instead, where the sentinel contains a hash of the text. The sentinel is
parsed as the second element only if the text is exactly one complete value.
"""

from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.functions.binding import let
from zonelake.schemas import Schema, to_ddl

# By default, Spark treats a document as malformed if any string exceeds 20 million characters.
MAX_STRING_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_STRICT_JSON_OPTIONS = {
    **MAX_STRING_LENGTH_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BRACE_IN_STRING = r'"(?=\{|\\u007[bB])'


def _build_sentinel(text: Column | str) -> Column:
    return F.concat(F.lit('{"_seal":'), F.xxhash64(text), F.lit("}"))


def _wrap_with_sentinel(text: Column | str) -> Column:
    return F.concat(F.lit("["), text, F.lit(","), _build_sentinel(text), F.lit("]"))


def _build_array_schema(schema: Schema) -> str:
    return f"array<struct<{to_ddl(schema)}, _seal bigint>>"


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON value."""
    values = F.from_json(
        _wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.coalesce(F.get(values, 1) == _build_sentinel(text), F.lit(False))


def parse_object(text: Column | str, schema: Schema) -> Column:
    """Parse exactly one JSON object into a struct with the given schema; otherwise return null."""
    return let(
        F.from_json(
            _wrap_with_sentinel(text), _build_array_schema(schema), _STRICT_JSON_OPTIONS
        ),
        lambda values: F.when(
            F.get(values, 1)["_seal"] == F.xxhash64(text), F.get(values, 0)
        ),
    )


def parse_objects(text: Column | str, schema: Schema) -> Column:
    """Parse a JSON object or array into an array of structs, with null for non-object elements.

    Return null if the document as a whole is not valid JSON.
    """

    def parse_elements(variants: Column) -> Column:
        def parse_element(element: Column, index: Column) -> Column:
            is_string = F.isnotnull(json_string(F.get(variants, index)))
            return F.when(~is_string, parse_object(element, schema))

        return F.transform(
            F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS), parse_element
        )

    # Parsing the whole array fails on any non-object element, so fall back to per-element parsing.
    parsed = F.from_json(text, _build_array_schema(schema), _STRICT_JSON_OPTIONS)
    fallback = let(
        F.from_json(text, "array<variant>", _STRICT_JSON_OPTIONS), parse_elements
    )
    return F.when(is_json(text), F.coalesce(parsed, fallback))


def extract_text_array(text: Column | str, path: str) -> Column:
    """Extract the array at a dotted path in a JSON object as strings, or null if there is none."""
    root_key, *nested_keys = path.split(".")
    field_type = (
        "".join(f"struct<{key}: " for key in nested_keys)
        + "array<string>"
        + ">" * len(nested_keys)
    )
    return reduce(
        getitem, [root_key, *nested_keys], parse_object(text, {root_key: field_type})
    )


def extract_object_array(text: Column | str, path: str, schema: Schema) -> Column:
    """Like `extract_text_array`, but parse objects into structs and return null for other elements.

    Elements are parsed individually, so a schema mismatch in one does not affect the others.
    """

    def parse_element(element: Column, padded_element: Column) -> Column:
        is_object = F.coalesce(padded_element, element).startswith("{")
        return F.when(
            is_object, F.from_json(element, to_ddl(schema), _STRICT_JSON_OPTIONS)
        )

    # Once extracted as text, a string that starts with a brace looks like an object. To tell them
    # apart, parse a second time with a space prepended to such strings.
    reparsed = let(
        F.regexp_replace(text, _BRACE_IN_STRING, '" '),
        lambda padded_text: extract_text_array(padded_text, path),
    )
    padded_elements = F.when(F.regexp_like(text, F.lit(_BRACE_IN_STRING)), reparsed)
    return F.zip_with(
        extract_text_array(text, path),
        F.coalesce(padded_elements, F.array()),
        parse_element,
    )


def json_string(value: Column) -> Column:
    """Return a variant's text if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant as a double if it is a JSON number, otherwise null."""
    is_number = F.schema_of_variant(value).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def flatten_text(text: Column) -> Column:
    """Join the string values of a JSON array or object with spaces; leave other text unchanged.

    Strings are extracted at any depth, in document order. Keys, numbers, booleans and nulls are
    ignored.
    """
    key_or_value_pattern = F.lit(rf"{_STRING_LITERAL}\s*:|({_STRING_LITERAL})")
    literals = F.array_remove(F.regexp_extract_all(text, key_or_value_pattern, 1), "")
    flat_array = F.concat(F.lit("["), F.array_join(literals, ","), F.lit("]"))
    flattened = F.array_join(
        F.from_json(flat_array, "array<string>", _STRICT_JSON_OPTIONS), " "
    )
    return F.when(text.rlike(r"\A\s*[\[{]") & is_json(text), flattened).otherwise(text)
