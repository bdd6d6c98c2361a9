"""DuckDB SQL fragments for parsing JSON, shared by the ``duckdb_sql`` modules."""


def json_object(text: str) -> str:
    """Build SQL that casts the text to JSON if the entire text is one valid object, and returns null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def json_typed(doc: str, path: str, sql_type: str, *json_types: str) -> str:
    """Build SQL that extracts the value at ``path`` as ``sql_type``, or null if its type is not in ``json_types``."""
    return f"if(json_type({doc}, '{path}') IN {list(json_types)}, try_cast({doc} ->> '{path}' AS {sql_type}), NULL)"


def json_integer(doc: str, path: str) -> str:
    """Build SQL that extracts an unquoted integer at ``path``, or null for any other value."""
    return json_typed(doc, path, "BIGINT", "BIGINT", "UBIGINT")


def json_count(doc: str, path: str) -> str:
    """Build SQL that extracts an unquoted whole number in any notation at ``path``, or null for any other value."""
    number_expr = json_number(doc, path)
    return f"coalesce({json_integer(doc, path)}, if({number_expr} % 1 = 0, try_cast({number_expr} AS BIGINT), NULL))"


def json_number(doc: str, path: str) -> str:
    """Build SQL that extracts an unquoted number at ``path``, or null for any other value."""
    return json_typed(doc, path, "DOUBLE", "BIGINT", "UBIGINT", "DOUBLE")


def elements(doc: str, path: str) -> str:
    """Build select expressions that unnest an array into one row per element, as ``doc`` and ``page_position``."""
    array_expr = f"json_extract({doc}, '{path}[*]')"
    return f"unnest({array_expr}) AS doc, generate_subscripts({array_expr}, 1)::INT AS page_position"
