"""Strict parsing of JSON objects whose fields may have any type.

``parse_flat_json`` is the fast path: it parses regular payloads directly into the declared types.
All others are parsed as strings, which cannot fail on any value, and cast afterwards. To
distinguish the number 12.5 from the string "12.5", a copy is parsed with every scalar tagged:
strings as ``":text"`` and everything else as ``"literal:"``.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    schema_of_variant,
    sha2,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from ledgersift.functions.numbers import finite_or_null
from ledgersift.schema import TEXT, build_schema

_MISFIT, _SEAL = "_misfit", "_seal"
_JSON_SCALAR_PATTERN = r""""((?:[^"\\]++|\\.)*+)"|([^\s"{}\[\],:]++)"""
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": _MISFIT,
}


def parse_flat_json(payload: Column, field_types: Mapping[str, DataType]) -> Column:
    """Parse top-level fields into a typed struct. The result is valid only where ``fits`` is true."""
    # Spark ignores trailing content, so require the first closing brace to end the payload.
    brace_offset = octet_length(substring_index(payload, "}", 1))
    parsed = from_json(
        payload, build_schema(**field_types, **{_MISFIT: TEXT}), _JSON_OPTIONS
    )
    return when(brace_offset == octet_length(payload) - 1, parsed)


def fits(parsed: Column, field_types: Mapping[str, DataType]) -> Column:
    """Return whether ``parse_flat_json`` parsed a well-formed object without altering its values."""
    is_valid = parsed.isNotNull() & parsed[_MISFIT].isNull()
    for value in (
        parsed[name] for name, data_type in field_types.items() if data_type == TEXT
    ):
        is_valid &= value.isNull() | ~_may_be_reformatted_number(value)
    return is_valid


def variant_string_or_null(value: Column) -> Column:
    """Return the string in a ``parse_flat_json`` variant field, or null for any other JSON type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_fields_as_strings(payload: Column, field_names: Iterable[str] = ()) -> Column:
    """Parse top-level fields into a struct of strings, or null unless given exactly one JSON object.

    Whether the result is null does not depend on ``field_names``.
    """
    # Spark stops after the first JSON value. To detect trailing content, wrap the payload in an
    # array whose second and last element is a sentinel: the payload's hash, which it cannot forge.
    digest = sha2(payload, 256)
    wrapped = concat(lit("["), payload, lit(f',{{"{_SEAL}":"'), digest, lit('"}]'))
    element_schema = build_schema(**dict.fromkeys([*field_names, _SEAL], TEXT))

    def has_valid_sentinel(elements: Column) -> Column:
        return (size(elements) == 2) & (get(elements, 1)[_SEAL] == digest)

    parsed = from_json(wrapped, ArrayType(element_schema), _JSON_OPTIONS)
    return get(F.filter(array(parsed), has_valid_sentinel), 0)[0]


def parse_tagged_fields(payload: Column, field_names: Collection[str]) -> Column:
    """Parse the named top-level fields of a well-formed object into a struct of type-tagged values."""
    tagged = from_json(
        _tag_scalars(payload),
        build_schema(**{f":{name}": TEXT for name in field_names}),
    )
    return tagged.cast(build_schema(**dict.fromkeys(field_names, TEXT)))


def parse_numeric_entries(payload: Column) -> Column:
    """Parse top-level ``key``/``value`` entries with ``number_or_null``; null if not a JSON object."""

    def parse_entry(entry: Column) -> Column:
        key = string_or_null(entry["key"])
        value = number_or_null(entry["value"])
        return struct(key.alias("key"), value.alias("value"))

    entries = map_entries(from_json(_tag_scalars(payload), MapType(TEXT, TEXT)))
    return when(
        parse_fields_as_strings(payload).isNotNull(), transform(entries, parse_entry)
    )


def deduplicate_keys(entries: Column) -> Column:
    """Deduplicate an object's entries by key, keeping the last occurrence."""
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def json_value_to_string(untagged: Column, tagged: Column) -> Column:
    """Return strings unchanged and any other non-null value as its JSON text."""
    may_be_reformatted = (
        _may_be_reformatted_number(untagged) & number_or_null(tagged).isNotNull()
    )
    return when(may_be_reformatted, _extract_literal(tagged)).otherwise(untagged)


def string_or_null(tagged: Column) -> Column:
    """Extract the original string from a tagged value, or null for any other JSON type."""
    return when(tagged.startswith(":"), substr(tagged, lit(2)))


def number_or_null(tagged: Column) -> Column:
    """Extract a finite number from a tagged value, or null for any other JSON value."""
    return finite_or_null(_extract_literal(tagged).try_cast("double"))


def _tag_scalars(payload: Column) -> Column:
    return regexp_replace(payload, _JSON_SCALAR_PATTERN, '"$2:$1"')


def _extract_literal(tagged: Column) -> Column:
    return substring_index(tagged, ":", 1)


def _may_be_reformatted_number(text: Column) -> Column:
    """Detect numbers Spark may have reformatted as strings: 1741600000.5 becomes 1.7416000005E9."""
    return text.contains("E") & text.contains(".")
