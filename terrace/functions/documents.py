"""Parse untrusted JSON strings.

Input is *valid* if the entire string is a single well-formed JSON object. In a valid object, a type
mismatch affects only that field.
"""

import re
import uuid
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from terrace.functions.names import quoted, sql_text

# Options that preserve values in a JSON round trip.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Spark stops parsing after the first value and ignores trailing text. To detect this, wrap the input in an
# envelope and append a sentinel object, which is the second item only if the input is exactly one value.
# The sentinel key is random so that input cannot spoof it.
_SENTINEL_KEY = f"_{uuid.uuid4().hex[:16]}"
_PARSE_OBJECT_SQL = """
transform(
    array(from_json('{{"items":[' || {text} || ',{{"{key}":true}}]}}', {envelope}, map(
        'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault'))),
    parsed -> if(
        parsed.fault IS NULL AND size(parsed.items) = 2 AND get(parsed.items, 1).{key}, get(parsed.items, 0), NULL))[0]
"""

# JSON allows duplicate keys, with the last value taking precedence, but Spark's variant parser rejects them
# by default. Tokenize such input into strings, braces and other text, pair each key with the position of its
# enclosing object, and rename all but the last occurrence of each pair using the duplicate key marker.
_DUPLICATE_KEY_MARKER = "\x7foverridden "
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[{}]|[^"{}]++'
_DEDUPLICATE_KEYS_SQL = """
transform(array(regexp_extract_all({text}, {token}, 0)), tokens -> aggregate(
    tokens,
    struct(array(0) AS objects, cast(array() AS array<string>) AS keys),
    (seen, token) -> struct(
        CASE token
            WHEN '{{' THEN array_prepend(seen.objects, size(seen.keys))
            WHEN '}}' THEN slice(seen.objects, 2, size(seen.objects))
            ELSE seen.objects
        END AS objects,
        array_prepend(seen.keys, if(
            token LIKE '"%:', seen.objects[0] || ' ' || json_object_keys('{{' || token || '0}}')[0], NULL)) AS keys),
    seen -> array_join(transform(tokens, (token, place) -> if(
        array_position(seen.keys, seen.keys[size(tokens) - place - 1]) < size(tokens) - place,
        '"' || {overridden} || place || '":',
        token)), '')))[0]
"""

# Breadth-first traversal: each step expands the objects found by the previous one. The number of opening
# braces is an upper bound on the nesting depth, and steps beyond the deepest level are no-ops.
_EXTRACT_LEAVES_SQL = """
aggregate(
    sequence(1, octet_length({text}) - octet_length(replace({text}, '{{'))),
    struct(
        array(struct('' AS prefix, coalesce(try_cast({variant} AS {fields}), map()) AS fields)) AS open,
        cast(array() AS array<{leaf_type}>) AS leaves),
    (state, step) -> if(size(state.open) = 0, state, transform(
        array(flatten(transform(state.open, node -> transform(map_entries(node.fields), entry -> struct(
            node.prefix || entry.key AS path, entry.value AS value, try_cast(entry.value AS {fields}) AS fields))))),
        found -> struct(
            transform(
                filter(found, field -> field.fields IS NOT NULL),
                field -> struct(field.path || {sep} AS prefix, field.fields AS fields)) AS open,
            state.leaves || transform(
                filter(found, field -> field.fields IS NULL AND {wanted}),
                field -> {leaf}) AS leaves))[0]),
    state -> filter(state.leaves, leaf -> NOT contains({path}, {overridden})))
"""
_VARIANT_MAP_TYPE = "map<string, variant>"


def parse_json_fields(column: str, schema: StructType) -> Column:
    """Parse a JSON object into a struct, or null if invalid. Keys outside the schema are validated but dropped.

    The leaf types of ``schema`` must be ``string`` or ``variant``, which accept any value; see
    :func:`to_variant_schema`. Struct and array fields are null on a type mismatch.
    """
    # Schema-based parsing is the fast path, but it fails on type mismatches as well as on malformed JSON.
    parsed_struct = F.expr(_parse_object_sql(column, schema))
    parsed_variant = F.expr(_try_parse_variant_sql(column))
    return coalesce(
        parsed_struct, parsed_variant.try_cast(_with_sentinel_field(schema))
    )


def is_valid_json_object(column: str) -> Column:
    """Check whether the entire string is a single valid JSON object. Never returns null."""
    return isnotnull(F.expr(_parse_object_sql(column, StructType())))


def parse_variant_sql(column: str) -> str:
    """Build SQL to parse valid JSON as a variant. Duplicate keys use the last value, regardless of session config."""
    return (
        f"coalesce(try_parse_json({quoted(column)}), {_try_parse_variant_sql(column)})"
    )


def array_elements_as_json(column: str, field: str, elements_sql: str) -> Column:
    """Return the array ``field`` of a valid JSON object with each element serialized as JSON.

    ``elements_sql`` is the same array already parsed as strings. That parse strips the quotes from string elements,
    making them indistinguishable from other types. To restore the quotes, only rows that may contain a string
    element are parsed again.
    """
    column_sql = quoted(column)
    variants_sql = get_leaf_sql(parse_variant_sql(column), [field], "array<variant>")
    return F.expr(rf"""if(
            exists({elements_sql}, element -> NOT startswith(element, '{{'))
                OR size({elements_sql}) > 0 AND (contains({column_sql}, '"{{') OR contains({column_sql}, '"\\u007')),
            zip_with({elements_sql}, {variants_sql}, (element, item) ->
                if(schema_of_variant(item) = 'STRING', to_json(item), element)),
            {elements_sql})""")


def extract_json_paths(column: str) -> Column:
    """Return the dotted paths of all non-null, non-object values in a JSON object, at any depth."""
    return _extract_leaves(
        column, ".", "NOT is_variant_null(field.value)", "field.path", "string", "leaf"
    )


def extract_json_leaves(column: str, sep: str) -> Column:
    """Return the ``path`` and ``kind`` of each non-object value in a JSON object. Nulls have kind ``VOID``."""
    leaf_sql = "struct(field.path AS path, schema_of_variant(field.value) AS kind)"
    return _extract_leaves(
        column, sep, "true", leaf_sql, "struct<path: string, kind: string>", "leaf.path"
    )


def get_leaf_sql(variant_sql: str, keys: Sequence[str], data_type: str) -> str:
    """Build SQL to extract the value at a key path in a variant, or null if it is missing or an object."""
    expr = variant_sql
    for is_path_safe, key_group in groupby(
        keys, lambda key: bool(re.fullmatch('[^"?]+', key))
    ):
        if is_path_safe:
            path = "$" + "".join(f'["{key}"]' for key in key_group)
            expr = f"try_variant_get({expr}, {sql_text(path)})"
        else:
            for key in key_group:
                expr = f"try_element_at(try_cast({expr} AS {_VARIANT_MAP_TYPE}), {sql_text(key)})"
    cast_sql = f"try_cast({expr} AS {data_type})"
    return (
        f"if(try_cast({expr} AS {_VARIANT_MAP_TYPE}) IS NULL, {cast_sql}, NULL)"
        if data_type == "string"
        else cast_sql
    )


def to_variant_schema(data_type: DataType, strict_strings: bool = False) -> DataType:
    """Replace leaf types with ``variant``, preserving the nesting.

    Unless ``strict_strings`` is set, string leaves stay strings and accept any value as its raw JSON text.
    """
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(f.name, to_variant_schema(f.dataType, strict_strings))
                    for f in data_type
                ]
            )
        case ArrayType():
            return ArrayType(to_variant_schema(data_type.elementType, strict_strings))
        case StringType() if not strict_strings:
            return data_type
    return VariantType()


def strict_cast_sql(
    expr: str, data_type: DataType, strict_strings: bool = False
) -> str:
    """Build SQL to cast from the :func:`to_variant_schema` type to ``data_type``, with null on a JSON type mismatch.

    Spark's built-in cast would coerce ``"4"`` and ``true`` to numbers. Whole numbers are accepted as integers
    in any notation, such as ``150.0`` or ``1.5e2``, except in a field named ``id``.
    """
    if data_type == to_variant_schema(data_type, strict_strings):
        return expr
    variant_type = f"schema_of_variant({expr})"
    match data_type:
        case StructType():
            names = list(map(quoted, data_type.names))
            casts = (
                strict_cast_sql(f"{expr}.{name}", f.dataType, strict_strings)
                for name, f in zip(names, data_type)
            )
            return (
                "struct("
                + ", ".join(f"{cast} AS {name}" for cast, name in zip(casts, names))
                + ")"
            )
        case ArrayType():
            return f"transform({expr}, item -> {strict_cast_sql('item', data_type.elementType, strict_strings)})"
        case StringType():
            type_check = f"{variant_type} = 'STRING'"
        case BooleanType():
            type_check = f"{variant_type} = 'BOOLEAN'"
        case IntegralType() if expr.endswith(".`id`"):
            type_check = f"{variant_type} = 'BIGINT'"
        case IntegralType():
            type_check = f"{variant_type} NOT IN ('STRING', 'BOOLEAN') AND try_cast({expr} AS double) % 1 = 0"
        case FractionalType():
            type_check = f"{variant_type} NOT IN ('STRING', 'BOOLEAN')"
        case _:
            raise TypeError(
                f"JSON has no {data_type.simpleString()} values; read the field as text and parse it"
            )
    return f"if({type_check}, try_cast({expr} AS {data_type.simpleString()}), NULL)"


def _extract_leaves(
    column: str, sep: str, predicate: str, leaf_sql: str, leaf_type: str, path_sql: str
) -> Column:
    source_args = {
        "text": quoted(column),
        "variant": parse_variant_sql(column),
        "overridden": sql_text(_DUPLICATE_KEY_MARKER),
    }
    leaf_args = {
        "sep": sql_text(sep),
        "wanted": predicate,
        "leaf": leaf_sql,
        "leaf_type": leaf_type,
        "path": path_sql,
    }
    return F.expr(
        _EXTRACT_LEAVES_SQL.format(fields=_VARIANT_MAP_TYPE, **source_args, **leaf_args)
    )


def _with_sentinel_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_SENTINEL_KEY, BooleanType())])


def _parse_object_sql(column: str, schema: StructType) -> str:
    """Build SQL to parse a single JSON object with the given schema, or null on failure."""
    envelope_schema = (
        StructType()
        .add("items", ArrayType(_with_sentinel_field(schema)))
        .add("fault", "string")
    )
    return _PARSE_OBJECT_SQL.format(
        text=quoted(column),
        key=_SENTINEL_KEY,
        envelope=sql_text(envelope_schema.json()),
    )


def _try_parse_variant_sql(column: str) -> str:
    """Build SQL to parse a JSON object as a variant, or null if invalid. Slow path for the few rows that need it."""
    column_sql = quoted(column)
    deduped_sql = _DEDUPLICATE_KEYS_SQL.format(
        text=column_sql,
        token=sql_text(_JSON_TOKEN_PATTERN),
        overridden=sql_text(_DUPLICATE_KEY_MARKER),
    )
    variant_sql = (
        f"coalesce(try_parse_json({column_sql}), try_parse_json({deduped_sql}))"
    )
    return f"if({_parse_object_sql(column, StructType())} IS NULL, NULL, {variant_sql})"
