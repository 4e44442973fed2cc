"""Schemaless operations on JSON text that preserve undeclared members."""

import uuid
from collections.abc import Callable, Sequence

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
    isnotnull,
    left,
    length,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

# By default Spark omits null fields and truncates timestamps to milliseconds.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}
# By default Spark accepts some non-standard JSON.
READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": "misfit"}

# Randomized to avoid collisions with member names in the input.
_SENTINEL = f"s{uuid.uuid4().hex[:16]}"

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def to_json_text(record: Column) -> Column:
    """Serialize a struct to one line of JSON, preserving nulls, microseconds and non-ASCII text."""
    return to_json(record, WRITE_OPTIONS)


def parse_json_strict(text: Column | str, data_type: str) -> Column:
    """Parse text as a struct or map, returning null unless it is exactly one JSON object of that type.

    ``from_json`` ignores anything after the first value. The text is therefore wrapped in an object and
    followed by a sentinel member, which parses only if the input is complete and has no trailing content.
    """

    def is_fully_parsed(result: Column) -> Column:
        return result["misfit"].isNull() & (
            map_keys(result[_SENTINEL]) == lit(["", _SENTINEL])
        )

    wrapped = concat(
        lit(f'{{"{_SENTINEL}":{{"":'), text, lit(f',"{_SENTINEL}":null}}}}')
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL} map<string, {data_type}>, misfit string",
        READ_OPTIONS | _CORRUPT_RECORD_OPTIONS,
    )
    return get(
        map_values(get(F.filter(array(parsed), is_fully_parsed), 0)[_SENTINEL]), 0
    )


def parse_object_members(text: Column | str) -> Column:
    """Parse a JSON object into ``array<struct<key, value>>``, or null if the text is not an object.

    String values are returned unquoted, and all other values as compact JSON text.
    """
    return map_entries(parse_json_strict(text, "map<string, string>"))


def _quote_json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))


def _parse_and_requote_members(
    text: Column, should_quote: Callable[[Column], Column]
) -> Column:
    """Apply ``parse_object_members`` and re-encode the string values matching ``should_quote`` as JSON."""

    def requote(entry: Column, member_type: Column) -> Column:
        needs_quotes = (member_type["mark"] == "s") & should_quote(entry["value"])
        return entry.withField(
            "value",
            when(needs_quotes, _quote_json_string(entry["value"])).otherwise(
                entry["value"]
            ),
        )

    return zip_with(parse_object_members(text), parse_member_types(text), requote)


def parse_members_quoting_ambiguous(text: Column) -> Column:
    """Parse like ``parse_object_members``, but keep the quotes on strings that look like objects or arrays."""
    requoted = _parse_and_requote_members(
        text, lambda value: value.rlike(r"\A\s*+[\[{]")
    )
    return when(
        text.rlike(r':\s*+"\s*+(?:[\[{]|\\[nrt]|\\u00[0257])'), requoted
    ).otherwise(parse_object_members(text))


def member(members: Column | str, name: Column | str) -> Column:
    """Return the last ``parse_object_members`` entry with the given name, or null if there is none."""
    return try_element_at(
        F.filter(members, lambda entry: entry["key"] == name), lit(-1)
    )


def filled_objects(array_text: Column) -> Column:
    """Parse a compact JSON array, mapping non-empty objects to their JSON text and other elements to null."""
    elements = from_json(array_text, "array<string>")
    # Once unquoted, a string containing JSON looks like an object. Mask its prefix to distinguish the two.
    quoted_object_prefix = r'"{\"'
    masked_elements = from_json(
        replace(array_text, lit(quoted_object_prefix), lit('"_')), "array<string>"
    )
    return when(
        array_text.contains(quoted_object_prefix),
        zip_with(
            elements,
            masked_elements,
            lambda element, masked: when(masked.startswith('{"'), element),
        ),
    ).otherwise(
        transform(elements, lambda element: when(element.startswith('{"'), element))
    )


def drop_members(object_text: Column, names: Sequence[str]) -> Column:
    """Drop the named top-level members from a compact JSON object. Nested members are preserved."""
    retained = F.filter(
        _parse_and_requote_members(object_text, isnotnull),
        lambda entry: ~entry["key"].isin(*names),
    )
    member_texts = transform(
        retained,
        lambda entry: concat(
            _quote_json_string(entry["key"]),
            lit(":"),
            coalesce(entry["value"], lit("null")),
        ),
    )
    rebuilt = concat(lit("{"), array_join(member_texts, ","), lit("}"))
    return when(object_text.rlike(f'"(?:{"|".join(names)})":'), rebuilt).otherwise(
        object_text
    )


def append_members(object_text: Column, extra_object_text: Column) -> Column:
    """Concatenate the members of two compact JSON objects. ``extra_object_text`` must have at least one member."""
    prefix = concat(
        left(object_text, length(object_text) - 1),
        when(object_text == "{}", "").otherwise(","),
    )
    return concat(prefix, substr(extra_object_text, lit(2)))


def pad_dates_in_text(object_text: Column, name: str) -> Column:
    """Pad every string member called ``name`` like ``pad_partial_date``, at any depth of compact JSON."""
    key_pattern = rf'[{{,]"\Q{name}\E":"'
    with_month = regexp_replace(object_text, rf'({key_pattern}[0-9]++)"', '$1-01"')
    return regexp_replace(
        with_month, rf'({key_pattern}(?:[^"\\-]++|\\.)*+-[0-9]++)"', '$1-01"'
    )


def parse_member_types(text: Column | str) -> Column:
    """Return each member's name and type marker as ``array<struct<field, mark>>``; see ``json_type``."""
    # Prefix every string with 's' so that the first character of a value identifies its type.
    prefixed_members = parse_object_members(
        regexp_replace(text, _STRING_PATTERN, '"s$1"')
    )
    return transform(
        prefixed_members,
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("field"),
            substring(entry["value"], 1, 1).alias("mark"),
        ),
    )


def json_type(type_marker: Column) -> Column:
    """Map a type marker from ``parse_member_types`` to its JSON type name."""
    return (
        when(type_marker.isNull(), "null")
        .when(type_marker == "s", "string")
        .when(type_marker == "{", "object")
        .when(type_marker == "[", "array")
        .when(type_marker.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def nullify_strings(text: Column | str) -> Column:
    """Replace every string value in JSON text with null, preserving member names."""
    pattern = rf'\G((?:[^"]++|{_STRING_PATTERN}(?=\s*+:))*+){_STRING_PATTERN}'
    return regexp_replace(text, pattern, "$1null")
