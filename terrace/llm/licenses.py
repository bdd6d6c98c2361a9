"""Detect license notices with an exact set-similarity join of text blocks and templates, entirely in Spark SQL.

A block matches a template if it contains a given fraction of the template's distinct words. Words are ordered by
the number of blocks in the corpus that contain them, rarest first. A matching pair must share a word in the
prefixes of both sides (prefix filter), have enough words in total (length filter), and have enough remaining after
the shared word (positional filter). The join keys are therefore rare words, and the overlap is only computed for
candidates that pass the filters (Xiao, Wang, Lin and Yu, 2008).
"""

import re
from collections.abc import Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    coalesce,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from terrace.functions.names import sql_text
from terrace.functions.values import collection_literal
from terrace.llm.columns import ascii_lower
from terrace.llm.license_notices import PHRASES, TEMPLATES
from terrace.operators.skew import SkewAwareLookup
from terrace.runtime import self_contained, stage

_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
# A block ends at a newline after a sentence or at a blank line, so a wrapped sentence stays in one block.
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)"
_PREFIX_INDEX_SCHEMA = "array<struct<word int, template_place int, label string, template array<int>, needed int>>"


class _Template(NamedTuple):
    label: str
    words: frozenset[str]
    needed: int


@self_contained
def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = 0.9,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases`` and ``notices`` for each row of ``docs`` (``doc_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. ``phrases`` lists each
    phrase's zero-based starting ``word`` and its ``label``. ``notices`` lists each zero-based ``block`` that
    contains at least ``min_containment`` of a template's words, with the ``label`` and the ``containment`` score.
    ``templates`` maps labels to single-sentence texts; they are configuration and are embedded in the query plan.

    A null text yields zero words and empty lists. Null ids and duplicate rows are processed like any other row,
    extra columns are ignored, and empty input yields empty output.
    """
    word_sets = {
        (label, frozenset(_words(text)))
        for label, texts in templates.items()
        for text in texts
    }
    parsed_templates = [
        _Template(label, words, ceil(min_containment * len(words) - 1e-9))
        for label, words in word_sets
        if words
    ]
    if not parsed_templates or not 0 < min_containment <= 1:
        raise ValueError(
            "the scan needs a template with words, and a containment above 0 and up to 1"
        )
    vocabulary = sorted(
        frozenset().union(*(template.words for template in parsed_templates))
    )
    min_overlap = min(template.needed for template in parsed_templates)

    scanned_docs, _ = stage(
        _scan_documents(docs, phrases, vocabulary).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    blocks = scanned_docs.selectExpr("row", "inline(blocks)")
    word_counts = dict(
        blocks.selectExpr("explode(words) AS word").groupBy("word").count().collect()
    )
    words_by_frequency = sorted(vocabulary, key=lambda word: -word_counts.get(word, 0))
    notices = (
        _match_templates(
            blocks.filter(size("words") >= min_overlap),
            parsed_templates,
            words_by_frequency,
        )
        .groupBy("row")
        .agg(
            sort_array(collect_set(struct("block", "label", "containment"))).alias(
                "notices"
            )
        )
    )
    return scanned_docs.join(notices, "row", "left").selectExpr(
        "doc_id", "n_words", "phrases", "coalesce(notices, array()) AS notices"
    )


def _words(text: str) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.encode().lower().decode())


def _scan_documents(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: list[str]
) -> DataFrame:
    """Scan the texts in a single pass. ``blocks`` keeps only template words, since no others affect the overlap."""
    text = ascii_lower(coalesce("text", lit("")))
    blocks = transform(
        split(text, _BLOCK_END_PATTERN),
        lambda block: regexp_extract_all(block, lit(_WORD_PATTERN), 0),
    )
    template_words = f"array_distinct(filter(block, word -> word IN ({', '.join(map(sql_text, vocabulary))})))"
    filtered_blocks = f"transform(blocks, (block, number) -> struct(number AS block, {template_words} AS words))"
    return (
        docs.select("doc_id", blocks.alias("blocks"))
        .selectExpr(
            "doc_id",
            "flatten(blocks) AS words",
            f"filter({filtered_blocks}, b -> size(b.words) > 0) AS blocks",
        )
        .select(
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            _find_phrase_positions(phrases).alias("phrases"),
            "blocks",
        )
    )


def _find_phrase_positions(phrases: Mapping[str, str]) -> Column:
    """Return the start position and label of each phrase match in the ``words`` column, sorted by position."""
    match_exprs = ["cast(array() AS array<struct<word: bigint, label: string>>)"]
    for phrase, label in phrases.items():
        if words := list(map(sql_text, _words(phrase))):
            is_match = " AND ".join(
                f"get(words, at + {offset}) = {word}"
                for offset, word in enumerate(words)
            )
            start_positions = f"if(array_contains(words, {words[-1]}), sequence(0, size(words) - 1), array())"
            match_struct = f"struct(bigint(at) AS word, {sql_text(label)} AS label)"
            match_exprs.append(
                f"transform(filter({start_positions}, at -> {is_match}), at -> {match_struct})"
            )
    return expr(f"sort_array(concat({', '.join(match_exprs)}))")


def _match_templates(
    blocks: DataFrame, templates: list[_Template], words_by_frequency: list[str]
) -> DataFrame:
    """Return one row per block and matching template.

    ``words_by_frequency`` lists the most frequent word first. Words are encoded as ids that are lower for rarer words.
    """
    word_ids = {word: -rank for rank, word in enumerate(words_by_frequency, 1)}
    index_entries = []
    for label, words, min_overlap in templates:
        sorted_ids = sorted(word_ids[word] for word in words)
        index_entries += [
            {
                "word": word_id,
                "template_place": position,
                "label": label,
                "template": sorted_ids,
                "needed": min_overlap,
            }
            for position, word_id in enumerate(
                sorted_ids[: len(sorted_ids) - min_overlap + 1]
            )
        ]
    prefix_index = SkewAwareLookup(
        blocks.sparkSession.tvf.inline(
            collection_literal(index_entries, _PREFIX_INDEX_SCHEMA)
        ),
        "word",
    )

    word_order = collection_literal(words_by_frequency, "array<string>")
    encoded_words = sort_array(
        transform("words", lambda word: -array_position(word_order, word).cast("int"))
    )
    prefix = F.slice(
        "words", 1, size("words") - min(template.needed for template in templates) + 1
    )
    probes = blocks.withColumn("words", encoded_words).select(
        "*", posexplode(prefix).alias("place", "word")
    )
    return (
        prefix_index.join(probes, "inner", spread_by="row")
        .filter("size(words) >= needed")
        .filter("least(size(words) - place, size(template) - template_place) >= needed")
        .withColumn("overlap", array_intersect("words", "template"))
        # The join emits a pair once per shared prefix word; deduplicate by keeping the row for the rarest.
        .filter("size(overlap) >= needed AND word = array_min(overlap)")
        .selectExpr(
            "row", "block", "label", "size(overlap) / size(template) AS containment"
        )
    )
