"""Helpers for building small synthetic test corpora."""

import os
from collections.abc import Hashable, Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "size",
        "range",
        "origin",
        "lot",
        "lines",
        "words",
        "count",
        "score",
        "found",
        "matches",
    ),
    *("fingerprint", "content", "address", "host", "template", "point", "taken", "a.b"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "\n\n",
    "ÄÖÜ İstanbul ǅ 𝄞 中文\u00a0no-break",
    "a\x00b\x1fc\x0bd\x85e",
]


def make_random_text(seed: Hashable, num_words: int) -> str:
    """Generate a text of random words, each two to four syllables long."""
    rng = Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: Hashable, num_edits: int = 1) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = make_random_text((seed, index), 1)
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that scanning it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    return add_conflicting_columns(
        table(spark, "doc_id bigint, text string", list(rows))
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the columns in :data:`CONFLICTING_COLUMN_NAMES`, each with its own name as a literal value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_unchanged(df: DataFrame) -> None:
    """Assert that the columns added by :func:`add_conflicting_columns` still have their original values."""
    assert all(
        row[name] == name for row in df.collect() for name in CONFLICTING_COLUMN_NAMES
    )


def read_input_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet input table as row tuples."""
    return list(
        zip(
            *pq.read_table(
                os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component using naive set merging."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
