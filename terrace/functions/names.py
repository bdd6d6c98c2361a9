"""Helpers for the column names and sort specifications passed to operators."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, lower, translate

ColumnNames = str | Sequence[str]

# Field path characters that are replaced with underscores in column names.
_SEPARATORS = ". "


def as_name_list(names: ColumnNames | None) -> list[str]:
    """Normalize ``None``, a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names or ())


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Escape a string as a Spark SQL literal, also preventing ``${variable}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def normalized_name(name: str) -> str:
    """Lowercase a name and replace dots and spaces with underscores.

    For example, ``attributes.ageGroup`` becomes ``attributes_agegroup``.
    """
    return name.lower().translate(str.maketrans(_SEPARATORS, "_" * len(_SEPARATORS)))


def normalized_path(path: Column) -> Column:
    """Apply the :func:`normalized_name` rules to a column of field paths."""
    return translate(lower(path), _SEPARATORS, "_" * len(_SEPARATORS))


def get_sort_column_names(order_by: ColumnNames) -> list[str]:
    """Return the column names in a sort specification."""
    return [term.removesuffix(" desc") for term in as_name_list(order_by)]


def parse_sort_keys(order_by: ColumnNames) -> list[Column]:
    """Parse terms such as ``["rating desc", "source_id"]`` into sort keys. Nulls always sort last."""
    return [
        asc_nulls_last(name) if name == term else desc_nulls_last(name)
        for term, name in zip(as_name_list(order_by), get_sort_column_names(order_by))
    ]
