"""Strict JSON object parsing that preserves each member's type and literal text.

``from_json`` alone ignores trailing text and cannot distinguish ``12`` from ``"12"`` in a string field.
Every scalar is therefore first rewritten as a *tagged* string, ``<literal>:<string content>``:

    {"a": 1.50, "b": "x", "c": null}    becomes    {"a": "1.50:", "b": ":x", "c": "null:"}

``parse_object`` returns members in that form, and the other functions decode tagged members.
Nested arrays and objects are returned as JSON text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_LITERAL = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false|null"
)
_PUNCTUATION_AND_NAMES = rf'(?:[\s{{}}\[\],]|"{_STRING_CONTENT}"\s*+:)*+'
# \G anchors each match to the end of the previous one. Tagging therefore takes linear time and stops at
# the first invalid JSON token, which the parser then rejects.
_NEXT_SCALAR = (
    rf'(?s)\G({_PUNCTUATION_AND_NAMES})(?:({_LITERAL})(?!\s*+:)|"({_STRING_CONTENT})")'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "broken",
}


def parse_object(text: Column, schema: str) -> Column:
    """Parse text as ``schema``, a struct or map of strings; return null unless it is one complete JSON object."""
    # Wrap the text in an array between two null sentinels. Trailing or unbalanced text displaces them,
    # and nulls in the input cannot be mistaken for sentinels because they have been tagged.
    tagged = F.regexp_replace(text, _NEXT_SCALAR, '$1"$2:$3"')
    wrapped = F.concat(F.lit('{"entries":[null,'), tagged, F.lit(",null]}"))
    parsed = F.from_json(
        wrapped, f"entries array<{schema}>, broken string", _STRICT_JSON_OPTIONS
    )
    first, middle, last = (F.get(parsed["entries"], index) for index in range(3))
    is_valid = (
        parsed["broken"].isNull()
        & (F.size(parsed["entries"]) == 3)
        & first.isNull()
        & last.isNull()
    )
    return F.when(is_valid, middle)


def member_type(member: Column) -> Column:
    """Return the JSON type of a tagged member: string, number, boolean, null, array or object."""
    first_char = F.substring(member, 1, 1)
    return (
        F.when(first_char == ":", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(member.isNotNull(), "number")
    )


def string_value(member: Column) -> Column:
    """Return the unescaped value of a string member, or null for other types."""
    return F.when(member_type(member) == "string", F.substr(member, F.lit(2)))


def number_text(member: Column) -> Column:
    """Return the original literal text of a numeric member, or null for other types."""
    return F.when(member_type(member) == "number", F.substring_index(member, ":", 1))


def distinct_members(members: Column) -> Column:
    """Return the (``key``, ``value``) entries of an object parsed as a map, keeping the first entry per key."""
    keys = F.array_distinct(F.map_keys(members))
    deduplicated = F.transform(
        keys, lambda key: F.struct(key.alias("key"), members[key].alias("value"))
    )
    return F.when(F.size(keys) == F.size(members), F.map_entries(members)).otherwise(
        deduplicated
    )
