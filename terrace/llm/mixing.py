"""Mix sources to target weights with exact word budgets, entirely in Spark SQL.

Each document gets a hash sort key, which gives its source a deterministic pseudo-random order. A source's
budget is allocated to full passes over it (*epochs*), and the remainder to the first documents in that order.
A document's offset is a prefix sum of sizes. Since the keys are uniform, equal-width key ranges are balanced:
each range sorts and sums its own documents and adds the total of the preceding ranges, so a source of any
size is distributed across all tasks.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    split,
    when,
    xxhash64,
)

from terrace.llm.columns import get_shuffle_partitions, wrap_row_in_struct
from terrace.operators.ranking import global_row_number
from terrace.operators.skew import SkewAwareLookup
from terrace.runtime import checkpoint_and_coalesce, self_contained

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_RANGES_PER_PARTITION = 8

Weights = DataFrame | Sequence[float]


def word_count(text: str | Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("bigint")


def plan_mix(
    sizes: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each document to include in the mix.

    Returns ``doc_id``, ``source`` and ``size`` from each row of ``sizes``, plus ``source_size``, ``target``
    and ``taken``.

    The budget, ``share`` times the total size, is split across sources by weight. Each ``target`` is capped
    at ``max_epochs`` times its source's size, and the excess is redistributed by weight. ``taken`` is the
    amount sampled from the document, including repeats, and sums to the source's rounded target. At most one
    document per source is truncated.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources get weight 0 and
    duplicate entries are summed, or a list that is assigned cyclically to the sources in name order.

    A null source is treated as its own source and sorts last. A null size counts as 0. Null ids and duplicate
    rows are handled like any other row, and the result is independent of row order. Other columns are
    ignored, and empty input produces empty output.
    """
    rows = sizes.select("doc_id", "source", "size")
    size = coalesce("size", lit(0)).cast("bigint")
    mix_plan = _build_mix_plan(
        rows, size, xxhash64(lit(seed), "doc_id", size), weights, share, max_epochs
    )
    return mix_plan.select(
        "row.doc_id", "row.source", "size", "source_size", "target", "taken"
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample ``docs`` (``doc_id``, ``source``, ``text``) according to :func:`plan_mix`, using word counts as sizes.

    Each document is emitted with all its columns, once per zero-based ``epoch`` in which it is sampled. Its
    ``text`` is truncated where the budget runs out. Documents without words are dropped. An existing
    ``epoch`` column is overwritten.
    """
    sized_docs = wrap_row_in_struct(docs, size=word_count("text"), source=col("source"))
    key = xxhash64(lit(seed), "row.doc_id", "size")
    mix_plan = _build_mix_plan(
        sized_docs, col("size"), key, weights, share, max_epochs
    ).filter("taken > 0")
    epoch_rows = mix_plan.selectExpr(
        "row.row",
        "size",
        "taken",
        "explode(sequence(0, int((taken - 1) div size))) AS epoch",
    )
    word_limit = (col("taken") - col("epoch") * col("size")).cast("int")
    truncated_text = array_join(
        F.slice(
            split("row.text", lit(_WORD_END_PATTERN), word_limit + 1), 1, word_limit
        ),
        "",
    )
    text = when(word_limit < col("size"), truncated_text).otherwise(col("row.text"))
    row = col("row").withField("text", text).withField("epoch", col("epoch"))
    return epoch_rows.select(row.alias("row")).select("row.*")


def _build_mix_plan(
    rows: DataFrame,
    size: Column,
    key: Column,
    weights: Weights,
    share: float,
    max_epochs: float,
) -> DataFrame:
    if share < 0 or not 0 < max_epochs < inf:
        raise ValueError(
            "the share cannot be negative, and the number of epochs has to be positive and finite"
        )
    range_bits = (_RANGES_PER_PARTITION * get_shuffle_partitions(rows)).bit_length()
    # Wrap the source in an array to make the join key null-safe.
    keyed = wrap_row_in_struct(rows, origin=array("source"), size=size, key=key)
    keyed = keyed.withColumn("range", shiftright("key", 64 - range_bits))
    range_budgets = _allocate_range_budgets(keyed, weights, share, max_epochs)
    range_window = (
        Window.partitionBy("origin", "range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        keyed.join(range_budgets, ["origin", "range"])
        .withColumn(
            "before",
            col("range_start") + F.sum("size").over(range_window) - col("size"),
        )
        .withColumn(
            "taken",
            expr("epochs * size + greatest(0, least(size, remainder - before))"),
        )
    )


@self_contained
def _allocate_range_budgets(
    keyed: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Return each range's start offset in its source, and the source's target as ``epochs`` plus a ``remainder``."""
    ranges = checkpoint_and_coalesce(
        keyed.groupBy("origin", "range").agg(F.sum("size").alias("range_size"))
    )
    sources = ranges.groupBy("origin").agg(F.sum("range_size").alias("source_size"))
    sources = checkpoint_and_coalesce(
        _with_source_weights(sources, weights).withColumn(
            "cap", col("source_size") * float(max_epochs)
        )
    )
    size_per_weight = _solve_size_per_weight(sources, share)
    target = when(
        col("weight") > 0, least("cap", col("weight") * size_per_weight)
    ).otherwise(0.0)
    budgets = sources.withColumn("target", target).selectExpr(
        "origin",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS remainder",
    )
    source_window = Window.partitionBy("origin").orderBy("range")
    range_offsets = ranges.withColumn(
        "range_start", F.sum("range_size").over(source_window) - col("range_size")
    )
    return SkewAwareLookup(budgets, "origin").join(
        range_offsets, "inner", spread_by="range"
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(array("source").alias("origin")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return sources.join(source_weights, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    if not weights:
        raise ValueError("the list of weights is empty")
    numbered_sources = global_row_number(
        sources.withColumn("name", col("origin")[0]), "name", "number", start=0
    )
    weight_array = lit([float(weight) for weight in weights])
    return numbered_sources.withColumn(
        "weight", get(weight_array, (col("number") % len(weights)).cast("int"))
    )


def _solve_size_per_weight(sources: DataFrame, share: float) -> float:
    """Return the size per unit of weight at which the capped targets exhaust the budget, or infinity if none does.

    Uses water-filling: each iteration redistributes the budget left over by the capped sources, so the set
    of capped sources can only grow.
    """
    size_per_weight, prev_uncapped_count = 0.0, None
    while True:
        has_weight = col("weight") > 0
        is_uncapped = has_weight & (col("cap") > col("weight") * size_per_weight)
        total_size, capped_size, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(when(has_weight & ~is_uncapped, col("cap"))),
            F.sum(when(is_uncapped, col("weight"))),
            count_if(is_uncapped),
        ).first()
        if not uncapped_count:
            return inf
        if uncapped_count == prev_uncapped_count:
            return size_per_weight
        size_per_weight = max(
            size_per_weight, (share * total_size - (capped_size or 0)) / uncapped_weight
        )
        prev_uncapped_count = uncapped_count
