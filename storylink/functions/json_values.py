"""Strict parsing and serialization of JSON with mixed-type values of any size.

Spark coerces JSON numbers and objects to text when reading a string column, but type mismatches
must become null. Variants preserve types, but have a size limit and reject duplicate keys. Instead,
every JSON string is prefixed with a type tag before parsing. In this module, a *value* is either a
tagged string or the JSON text of any other type, which never starts with the tag.

Spark's parsers also stop after the first value, so two concatenated messages would parse as the
first one. To detect this, the input is wrapped in an array and accepted only if the next element is
an end sentinel. The sentinel uses an untagged string, which no input can produce.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylink.functions.columns import with_computed_once
from storylink.functions.formats import parse_number

_TAG = "s"
# Possessive quantifiers and an optional closing quote prevent backtracking.
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def _tag_strings(json_col: str) -> Column:
    return F.regexp_replace(json_col, _JSON_STRING, f'"{_TAG}$1')


def with_json_array(
    df: DataFrame, output_col: str, json_col: str, length: int
) -> DataFrame:
    """Add the values parsed from ``json_col``; null unless it is one JSON array of that length."""
    wrapped = F.concat(F.lit("["), _tag_strings(json_col), F.lit(',["_end"]]'))
    items = F.from_json(wrapped, "array<array<string>>", _STRICT_OPTIONS)
    elements = F.get(output_col, 0)
    sentinel = F.get(F.get(output_col, 1), 0)
    is_valid = (F.size(elements) == length) & (sentinel == "_end")
    return with_computed_once(df, output_col, items).withColumn(
        output_col, F.when(is_valid, elements)
    )


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, fields: Sequence[str]
) -> DataFrame:
    """Add a struct of ``fields`` from ``json_col``; null unless it is exactly one JSON object."""
    # The parser may recover from an error inside a field; only an outer record exposes the error.
    wrapped = F.concat(
        F.lit('{"items":['), _tag_strings(json_col), F.lit(',{"_end":true}]}')
    )
    fields_ddl = "".join(f"{_TAG}{field}: string, " for field in fields)
    schema = f"items array<struct<{fields_ddl}_end: boolean>>, _broken string"
    items = F.col(output_col)["items"]
    is_valid = F.col(output_col)["_broken"].isNull() & F.get(items, 1)["_end"]
    values = F.struct(*(F.get(items, 0)[_TAG + field].alias(field) for field in fields))
    parsed = with_computed_once(
        df, output_col, F.from_json(wrapped, schema, _STRICT_OPTIONS)
    )
    return parsed.withColumn(output_col, F.when(is_valid, values))


def _parse_json(value: Column, start_token: str, schema: str) -> Column:
    return F.from_json(
        F.when(value.startswith(start_token), value), schema, _STRICT_OPTIONS
    )


def get_json_field(value: Column, field: str) -> Column:
    """Return one field of a JSON object, or null for other types."""
    return _parse_json(value, "{", f"{_TAG}{field} string")[_TAG + field]


def get_json_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for other types."""
    return _parse_json(value, "[", "array<string>")


def string_of(value: Column) -> Column:
    """Return a JSON string without its tag, or null for other types."""
    return F.when(
        value.startswith(_TAG), F.substr(value.cast("binary"), F.lit(2)).cast("string")
    )


def strings_of(value: Column) -> Column:
    """Return a JSON array's elements with non-strings set to null, or null for other types."""
    return F.transform(get_json_elements(value), string_of)


def number_of(value: Column) -> Column:
    """Parse a quoted or unquoted JSON integer, returning null for anything else."""
    return parse_number(F.coalesce(string_of(value), value))


def json_array(*values: Column) -> Column:
    """Serialize numbers, strings and arrays of either as a single JSON array."""
    # Serialize as an object, then strip the keys. Quotes inside strings are always escaped, so
    # string contents cannot be mistaken for a key.
    record = F.struct(*(value.alias("v") for value in values), F.lit(0).alias("end"))
    json_text = F.to_json(record, {"ignoreNullFields": "false"})
    for key, delimiter in {'{"v":': "[", ',"v":': ",", ',"end":0}': "]"}.items():
        json_text = F.replace(json_text, F.lit(key), F.lit(delimiter))
    return json_text
