"""Helpers for string arrays, which older catalogs store as JSON strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# from_json alone would also accept numbers, single quotes and trailing text. The quantifiers are
# possessive so that matching takes linear time and constant stack space for any input length.
_SPACE = r"[ \t\r\n]*+"
_PLAIN_CHARACTER = r'[^"\\\x00-\x1f]'
_STRING_CONTENT = rf'(?:{_PLAIN_CHARACTER}++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+'
_ENTRY = rf'(?:null|"{_STRING_CONTENT}"){_SPACE}'
_JSON_LIST_PATTERN = (
    rf"\A{_SPACE}\[{_SPACE}(?:{_ENTRY}(?:,{_SPACE}{_ENTRY})*+)?\]{_SPACE}\z"
)
_COMPACT_LIST_PATTERN = rf'\A\["{_PLAIN_CHARACTER}*+"(?:,"{_PLAIN_CHARACTER}*+")*+\]\z'


def parse_list(json_col: str) -> Column:
    """Parse a column as a JSON array of strings, returning null for any other input.

    Null elements become ''. Nearly all stored arrays contain no whitespace or escapes, and
    splitting those on their quotes is much cheaper than starting a JSON parser for every row.
    """
    unwrapped = f"substring({json_col}, 3, length({json_col}) - 4)"
    nulls_as_empty = (
        f"""regexp_replace({json_col}, r'"({_STRING_CONTENT})"|null', '"$1"')"""
    )
    return F.expr(f"""CASE
            WHEN {json_col} RLIKE r'{_COMPACT_LIST_PATTERN}' THEN split(replace({unwrapped}, '","', '"'), '"')
            WHEN {json_col} = '[]' THEN array()
            WHEN {json_col} RLIKE r'{_JSON_LIST_PATTERN}' THEN from_json({nulls_as_empty}, 'array<string>')
        END""")


def fill_null_entries(values: Column | str) -> Column:
    """Replace null elements with ''. A null array stays null."""
    return F.transform(values, lambda entry: F.coalesce(entry, F.lit("")))


def list_or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(values, F.expr("CAST(array() AS array<string>)"))


def distinct_entries(values: Column | str) -> Column:
    """Return an array's distinct non-empty elements in byte order. The result is never null."""
    return F.sort_array(F.array_distinct(F.array_remove(list_or_empty(values), "")))
