"""Classify URLs using explicit rules and a learned tree of path templates. Runs entirely in Spark SQL.

Each host has a tree with one level per path segment. Numbers and long hexadecimal ids within a segment are
normalized to ``{n}`` and ``{id}``. Siblings are then merged level by level. Those whose labels do not differ significantly
from the rest, including every rare value, become the wildcard ``*``. The others are merged if their bad-page
rates are similar, under a name such as ``{blog,…}``. Merged subtrees are pooled before the next level is evaluated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)

from terrace.functions.values import collection_literal
from terrace.llm.columns import ascii_lower
from terrace.operators.skew import SkewAwareLookup
from terrace.runtime import self_contained, stage

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    r"(?i)(?<![0-9a-z])(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{8,}+(?![0-9a-z])"
)
_UUID_PATTERN = r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """Allow or block the URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for learning and scoring path templates.

    A branch differs from its siblings if it has at least ``min_labelled`` labels and the z-score between the two
    bad-page rates reaches ``min_z``. Rates are similar if they round to the same multiple of ``share_step``. A branch
    without siblings keeps its name, and anything beyond ``max_depth`` segments is treated as part of the last one.

    A template's purity is its bad-page rate among labelled pages, after adding ``smoothing`` pseudo-counts at the rate
    of the rest of its host, which is itself smoothed towards ``prior``. Templates at or above ``max_purity`` are blocked.
    """

    min_labelled: int = 3
    min_z: float = 2.0
    share_step: float = 0.2
    max_depth: int = 8
    smoothing: float = 2.0
    prior: float = 0.1
    max_purity: float = 0.8


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    label: str | None = None,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``). Return ``page_id``, ``host``, ``path``, ``rule`` and
    ``verdict``, followed by the path's ``template`` and that template's ``purity``.

    The longest matching rule applies, with ties going to the first listed. If no rule matches, a page is
    blocked when its template is blocked. The tree trains on pages that match a rule or have a value in the boolean
    column ``label``: such a page is bad if its rule blocks it or its label is true.

    A null URL or one without ``://`` has an empty host and path. A host without labels has the prior as its purity.
    Duplicate rows all count and produce duplicate results. Other columns are ignored. Empty input gives empty output.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    label_col = col(label) if label else lit(None)
    parsed = (
        pages.select(
            "page_id",
            ascii_lower(host).alias("host"),
            path.alias("path"),
            label_col.cast("boolean").alias("bad"),
        )
        .withColumns(
            {"rule": _match_longest_rule(rules), "shape": _normalize_path(col("path"))}
        )
        .withColumn("bad", expr("greatest(bad, rule.verdict = 'block')"))
    )
    template_lookup = SkewAwareLookup(_learn_templates(parsed, tree), ["host", "shape"])
    scored_pages = template_lookup.join(parsed, "inner", spread_by=["page_id", "path"])
    template_verdict = when(col("purity") >= tree.max_purity, "block").otherwise(
        "allow"
    )
    rule = concat("rule.host", "rule.path")
    verdict = coalesce("rule.verdict", template_verdict)
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def contains_any_term(url: str | Column, terms: Sequence[str]) -> Column:
    """Check whether a URL contains any of the lowercase terms as a whole alphabetic token. Useful as a weak label."""
    return arrays_overlap(
        split(lower(url), "[^a-z]+"), collection_literal(list(terms), "array<string>")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = collection_literal(
        [rule._asdict() for rule in longest_first],
        "array<struct<verdict string, host string, path string>>",
    )
    host = concat(lit("."), "host")
    path = col("path")
    return get(
        F.filter(
            rule_array,
            lambda r: host.endswith(concat(lit("."), r.host)) & path.startswith(r.path),
        ),
        0,
    )


def _normalize_path(path: Column) -> Column:
    for pattern, wildcard in (
        (_UUID_PATTERN, "{id}"),
        (_HEX_ID_PATTERN, "{id}"),
        ("[0-9]+", "{n}"),
    ):
        path = regexp_replace(path, pattern, wildcard)
    return path


@self_contained
def _learn_templates(parsed: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return the ``template`` and ``purity`` for each distinct ``host`` and normalized path (``shape``)."""
    shape_counts = parsed.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    segments = split("shape", "/", tree.max_depth + 1)
    shapes, metrics = stage(
        shape_counts.withColumn("template", lit("")), depth=F.max(size(segments)) - 1
    )
    for depth in range(1, (metrics["depth"] or 0) + 1):
        shapes, _ = stage(
            _extend_templates(shapes.withColumn("segment", get(segments, depth)), tree)
        )

    templates = _with_group_totals(
        _sum_counts(shapes, "host", "template"), ["host"], spread_by="template"
    )
    smoothing = lit(float(tree.smoothing))
    rest_of_host_rate = (col("all_bad") - col("bad") + smoothing * tree.prior) / (
        col("all_labelled") - col("labelled") + smoothing
    )
    purity = (col("bad") + smoothing * rest_of_host_rate) / (
        col("labelled") + smoothing
    )
    purity_lookup = SkewAwareLookup(
        templates.select("host", "template", purity.alias("purity")),
        ["host", "template"],
    )
    return purity_lookup.join(
        shapes.select("host", "shape", "template"), "inner", spread_by="shape"
    )


def _extend_templates(shapes: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Extend each ``template`` with its next ``segment``, if any, or with the wildcard that segment is merged into."""
    node_keys = ["host", "template", "segment"]
    branches = _with_group_totals(
        _sum_counts(shapes.filter("segment IS NOT NULL"), *node_keys),
        node_keys[:2],
        spread_by="segment",
    )
    is_significant = expr(
        f"""CASE WHEN labelled >= {max(1, tree.min_labelled)} AND all_labelled > labelled
                  AND all_bad BETWEEN 1 AND all_labelled - 1
            THEN abs(bad / labelled - (all_bad - bad) / (all_labelled - labelled)) >= {tree.min_z} * sqrt(
                all_bad / all_labelled * (1 - all_bad / all_labelled) * (1 / labelled + 1 / (all_labelled - labelled)))
            END"""
    )
    retained_branches = branches.filter(
        is_significant | (col("pages") == col("all_pages"))
    )
    rate_bin_expr = (
        f"coalesce(round(try_divide(bad, labelled) / {tree.share_step}), 0) AS level"
    )
    retained_branches, _ = stage(
        retained_branches.selectExpr(*node_keys, rate_bin_expr)
    )
    merge_keys = ["host", "template", "level"]
    names = retained_branches.groupBy(*merge_keys).agg(
        expr("if(count(*) = 1, min(segment), '{' || min(segment) || ',…}') AS name")
    )
    name_lookup = SkewAwareLookup(
        SkewAwareLookup(names, merge_keys)
        .join(retained_branches, "inner", spread_by="segment")
        .drop("level"),
        node_keys,
    )
    extended_template = expr(
        "if(segment IS NULL, template, concat(template, '/', coalesce(name, '*')))"
    )
    return (
        name_lookup.join(shapes, "left", spread_by="shape")
        .withColumn("template", extended_template)
        .drop("segment", "name")
    )


def _sum_counts(counts: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _with_group_totals(counts: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
    """Add the group totals to each row as ``all_pages``, ``all_labelled`` and ``all_bad``."""
    return SkewAwareLookup(_sum_counts(counts, *keys, prefix="all_"), keys).join(
        counts, "inner", spread_by=spread_by
    )
