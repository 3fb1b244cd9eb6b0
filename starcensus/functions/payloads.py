"""Strict JSON parsing of response bodies: any invalid part rejects the whole body.

``from_json`` is lenient in two ways that would let malformed responses into the catalog. It ignores
content after the first value, and it accepts any value for a string field. ``parse_json_strict``
rejects both cases.

A *payload schema* describes a valid body: a dict for an object, a one-element list for an array,
``MapOf`` for an object with arbitrary keys, and an SQL type name or ``ConstrainedType`` for a leaf.
Every field may be missing or null, and fields that are not in the schema are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcensus.functions.times import RFC_3339


@dataclass(frozen=True)
class ConstrainedType:
    """A leaf type that must satisfy an SQL predicate, with ``@`` as a placeholder for its value."""

    sql_type: str
    test: str


@dataclass(frozen=True)
class MapOf:
    values: str


LeafType = str | ConstrainedType
PayloadSchema = LeafType | MapOf | list | dict

_DECIMAL_PATTERN = r"\A[+-]?([0-9]++[.]?[0-9]*+|[.][0-9]++)([eE][+-]?[0-9]++)?\z"

TEXT = "string"
TIME = ConstrainedType(
    "string", f"@ RLIKE r'{RFC_3339}' AND try_cast(left(@, 10) AS date) IS NOT NULL"
)
NUMBER = ConstrainedType("double", "abs(@) < double('inf')")
NUMBER_OR_NUMERIC_STRING = ConstrainedType(
    "string",
    f"@ = '' OR @ RLIKE r'{_DECIMAL_PATTERN}' AND abs(try_cast(@ AS double)) < double('inf')",
)

SEARCH_PAGE_SCHEMA = {
    "total_count": "int",
    "incomplete_results": "boolean",
    "items": [
        {
            "id": "bigint",
            "full_name": TEXT,
            "name": TEXT,
            "description": TEXT,
            "owner": {"login": TEXT},
            "stargazers_count": "int",
            "forks_count": "int",
            "open_issues_count": "int",
            "watchers_count": "int",
            "language": TEXT,
            "topics": [TEXT],
            "license": {"spdx_id": TEXT},
            "homepage": TEXT,
            "size": "int",
            "default_branch": TEXT,
            "archived": "boolean",
            "fork": "boolean",
            "html_url": TEXT,
            "created_at": TIME,
            "pushed_at": TIME,
            "updated_at": TIME,
        }
    ],
}

METADATA_SCHEMA = {
    "language": TEXT,
    "license": TEXT,
    "topics": [TEXT],
    "subscribers_count": "int",
    "tags_count": "int",
    "commit_stats": {
        "total_commits": "int",
        "total_committers": "int",
        "dds": NUMBER_OR_NUMERIC_STRING,
    },
    "metadata": {"files": MapOf(TEXT)},
    "scorecard": {"data": {"score": NUMBER}},
}

_PARSER_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'damage')"
)

# Matches the result of coercing a non-string JSON value into a string field.
_NON_STRING_PATTERN = (
    r'(?s)\A(?:-?[0-9][0-9.eE+-]*+|"-?Infinity"|true|false|\[.*\]|\{.*\})\z'
)
_IS_UNAMBIGUOUS_STRING = f"@ NOT RLIKE r'{_NON_STRING_PATTERN}'"
_IS_VARIANT_STRING = "is_variant_null(@) OR schema_of_variant(@) = 'STRING'"


def parse_json_strict(body_col: str, schema: dict) -> Column:
    """Parse a column into a struct, or null unless it is exactly one JSON object matching the schema.

    The body is parsed as the first element of an array whose second element is a sentinel holding
    the body's hash. The parser only reaches the sentinel if the object has no trailing content. The
    sentinel is read as a string, which accepts any value, in case the body has a field of that name.

    Only the rare body with an ambiguous string such as ``5`` or ``true`` is parsed again, using
    variants, to check whether that value was quoted.
    """
    wrapped_body = f"""concat('{{"parts":[', {body_col}, ',{{"__seal":', xxhash64({body_col}), '}}]}}')"""
    envelope_type = _to_sql_type(
        {"parts": [{**schema, "__seal": TEXT}], "damage": TEXT}
    )
    root = "parsed.parts[0]"
    constraints_met = _build_leaf_predicate(
        root, schema, lambda leaf: getattr(leaf, "test", None)
    )
    strings_unambiguous = _build_leaf_predicate(
        root, schema, {TEXT: _IS_UNAMBIGUOUS_STRING}.get
    )
    strings_quoted = f"""forall(
        array(from_json({body_col}, '{_to_sql_type(schema, text_as="variant")}')),
        typed -> {_build_leaf_predicate("typed", schema, {TEXT: _IS_VARIANT_STRING}.get)}
    )"""
    return F.expr(f"""transform(
            array(from_json({wrapped_body}, '{envelope_type}', {_PARSER_OPTIONS})),
            parsed -> CASE
                WHEN parsed.damage IS NOT NULL OR size(parsed.parts) != 2 THEN NULL
                WHEN parsed.parts[1].__seal = string(xxhash64({body_col})) AND {root} IS NOT NULL
                    AND {constraints_met} AND ({strings_unambiguous} OR {strings_quoted})
                THEN struct({", ".join(f"{root}.{name} AS {name}" for name in schema)})
            END
        )[0]""")


def _to_sql_type(schema: PayloadSchema, text_as: str = TEXT) -> str:
    match schema:
        case dict():
            fields = ", ".join(
                f"{name}: {_to_sql_type(field_type, text_as)}"
                for name, field_type in schema.items()
            )
            return f"struct<{fields}>"
        case [element]:
            return f"array<{_to_sql_type(element, text_as)}>"
        case MapOf(values):
            return f"map<string, {_to_sql_type(values, text_as)}>"
        case ConstrainedType(sql_type, _):
            return sql_type
    return text_as if schema == TEXT else schema


def _build_leaf_predicate(
    value: str, schema: PayloadSchema, get_predicate: Callable[[LeafType], str | None]
) -> str:
    """Build an SQL predicate checking that each leaf under ``value`` is null or valid for its type."""
    match schema:
        case dict():
            predicates = (
                _build_leaf_predicate(f"{value}.{name}", field_type, get_predicate)
                for name, field_type in schema.items()
            )
            return (
                " AND ".join(
                    predicate for predicate in predicates if predicate != "true"
                )
                or "true"
            )
        case [element]:
            predicate = _build_leaf_predicate("each", element, get_predicate)
            return (
                predicate
                if predicate == "true"
                else f"(forall({value}, each -> {predicate}) IS NOT FALSE)"
            )
        case MapOf(values):
            return _build_leaf_predicate(
                f"map_values({value})", [values], get_predicate
            )
    predicate = get_predicate(schema)
    return (
        f"({value} IS NULL OR {predicate.replace('@', value)})" if predicate else "true"
    )
