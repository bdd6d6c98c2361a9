"""Remove exact and near-duplicate lines across a corpus, entirely in Spark SQL.

Lines are tokenized into *words*: lowercased runs of letters and digits. Lines with the same word sequence
form one *variant*. Two variants are linked if their word-level edit similarity meets the threshold.
Only the first occurrence in each connected component (*group*) is kept.

Candidates are generated from word n-grams. One edit changes at most n of them, which bounds how many of a line's
n-grams can be missing from a similar line. If all lines sort their n-grams in the same order and take a prefix one
longer than that bound, similar lines share a prefix n-gram and no link is missed (prefix filter; Xiao, Wang and Lin,
2008). A prefilter on trigrams in a fixed order first excludes lines that overlap too little with any other. The
remaining lines are joined on their rarest bigrams.

Only connectivity matters, so the pairs within a group of near-duplicates are never enumerated. Each variant is first
compared with two representatives. An n-gram that would still generate many cross-group pairs is *hot*, and its lines
form a *cluster* (the ``crowd`` column). They are joined on the rarest single words in that cluster instead and
compared with two more representatives. The final step checks all remaining candidates.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    decode,
    desc,
    expr,
    lead,
    lit,
    lower,
    lpad,
    min_by,
    mode,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from terrace.llm.columns import document_key, wrap_row_in_struct
from terrace.operators.columns import union_all
from terrace.operators.graphs import linked_components
from terrace.operators.skew import SkewAwareLookup
from terrace.runtime import self_contained, stage, staged, transient_shuffles

_WORD_PATTERN = r"[\p{L}[\p{M}\p{N}]]+"
_CHUNK_SIZE = 512
_SIFTING_WORDS, _PAIRING_WORDS = 3, 2
_LONG_WORD = 15
_WORD_HASH_BITS = 26
_GRAM_HASH_BITS = 40
_SIFTING_PASSES, _WORDS_PER_TASK = 2, 750_000
_SKETCH_LONGS = 4
# The pair count a hot n-gram must exceed, and the approximate cost of comparing one pair, in words ranked.
_CROWD_PAIRS, _WORDS_PER_PAIR = 256, 16
# The lines sampled per cluster to estimate word frequencies, and the width of a frequency tier, in lines.
_CROWD_SAMPLE, _LINES_PER_TIER = 64, 4
# Locating a word requires a linear scan, so in longer lines its position range is assumed to be the whole line.
_MAX_SCANNED_WORDS = 4096

# Each sum counts the SimHash votes for four bits at once, one per lane of a long, which limits the number of words.
_LANE, _GUARD = 16, 14
_LANE_LOW_BIT_MASK = 0x0001_0001_0001_0001
_MAX_PACKED_FEATURES = 2 ** (_GUARD + 1) - 1
# Fallback that computes the same majority vote bit by bit, for the rare lines over that limit.
_BITWISE_MAJORITY_SQL = """
aggregate(sequence(0, 63), 0L, (bits, bit) -> bits | shiftleft(
    bigint(2 * size(filter(features, word -> getbit(xxhash64(word), bit) = 1)) > size(features)), bit))
"""


def dedupe_lines(docs: DataFrame, *, min_similarity: float = 0.8) -> DataFrame:
    """Deduplicate lines across ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_removed`` for each input row.

    Text is split on line feeds. Two lines are linked if 1 - edit distance / word count of the longer line is at
    least ``min_similarity``. Each connected component keeps the occurrence with the lowest id and line number.
    Duplicates within a single document are removed too.

    Lines without words are always kept. A null text stays null and has no lines, and a text whose lines are all
    removed becomes empty. Null ids sort last. Duplicate rows are treated as one document and each get the same
    result. Extra columns are ignored, and empty input yields empty output.
    """
    deduplicated = _with_deduplicated_lines(
        docs.select("doc_id", "text"), min_similarity
    )
    return deduplicated.select("row.doc_id", "text", "n_lines", "n_removed")


def drop_repeated_lines(docs: DataFrame, *, min_similarity: float = 0.8) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated as in :func:`dedupe_lines`."""
    deduplicated = _with_deduplicated_lines(docs, min_similarity)
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def line_fingerprints(texts: DataFrame) -> DataFrame:
    """Return ``place``, SimHash ``fingerprint`` and ``digest`` for each line of ``texts`` (document ``key``, ``text``).

    The digest distinguishes variants that share a fingerprint. A line without words has a null fingerprint and is
    its own variant.
    """
    lines = texts.select(
        "key.*", posexplode(split("text", "\n")).alias("number", "line")
    )
    position_columns = ["no_id", "doc_id", "content", "number"]
    line_columns = [*position_columns, "digest", "plain"]
    is_oversized = f"size(features) > {_MAX_PACKED_FEATURES}"
    hashes = (
        lines.select(*position_columns, _words(col("line")).alias("words"))
        .selectExpr(
            *position_columns,
            "xxhash64(words) AS digest",
            "array_distinct(words) AS features",
        )
        .selectExpr("*", f"if({is_oversized}, {_BITWISE_MAJORITY_SQL}, NULL) AS plain")
        .selectExpr(
            *line_columns, f"explode_outer(if({is_oversized}, NULL, features)) AS word"
        )
        .selectExpr(*line_columns, "word", "xxhash64(word) AS hash")
    )
    vote_sums = [
        expr(f"sum(shiftright(hash, {bit}) & {_LANE_LOW_BIT_MASK}) AS votes_{bit}")
        for bit in range(_LANE)
    ]
    votes = hashes.groupBy(*line_columns).agg(
        F.count("word").alias("voters"), *vote_sums
    )
    # Subtracting the votes from half the word count borrows from the guard bit exactly when they are a majority.
    votes = votes.selectExpr(
        "*", f"(voters div 2 + {2**_GUARD}) * {_LANE_LOW_BIT_MASK} AS halves"
    )
    guards = (
        f"shiftright(halves - votes_{bit}, {_GUARD}) & {_LANE_LOW_BIT_MASK}"
        for bit in range(_LANE)
    )
    majority = f"~({' | '.join(f'shiftleft({guard}, {bit})' for bit, guard in enumerate(guards))})"
    return votes.selectExpr(
        "*", f"if(voters = 0, plain, {majority}) AS fingerprint"
    ).selectExpr(
        "struct(struct(no_id, doc_id, content) AS key, number) AS place",
        "fingerprint",
        f"if(fingerprint IS NULL, xxhash64({', '.join(position_columns)}), digest) AS digest",
    )


def _with_deduplicated_lines(docs: DataFrame, min_similarity: float) -> DataFrame:
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the similarity lies above 0 and up to 1, not at {min_similarity}"
        )
    retained_lines = _find_retained_lines(
        docs.select(document_key().alias("key"), "text"), min_similarity
    )
    return (
        wrap_row_in_struct(docs, key=document_key())
        .join(retained_lines, "key", "left")
        .select(
            "row",
            split("row.text", "\n").alias("lines"),
            expr("coalesce(numbers, array()) AS numbers"),
        )
        .selectExpr(
            "row",
            r"if(lines IS NULL, NULL, array_join(transform(numbers, number -> lines[number]), '\n')) AS text",
            "bigint(coalesce(array_size(lines), 0)) AS n_lines",
            "bigint(coalesce(array_size(lines), 0) - size(numbers)) AS n_removed",
        )
    )


@self_contained
def _find_retained_lines(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``key`` and sorted retained line ``numbers`` of each document that retains any lines."""
    variants = _with_cutoff(_build_line_variants(texts), min_similarity)
    with transient_shuffles(texts.sparkSession), ExitStack() as stack:
        # The cost of a line scales with its word count, so these tables preserve their file partitioning.
        with staged(variants, words=expr("coalesce(sum(size), 0)")) as (
            variants,
            metrics,
        ):
            candidates, _ = stage(
                _find_candidate_lines(variants, metrics["words"], min_similarity)
            )
            unique_lines, _ = stage(
                variants.join(
                    candidates.hint("shuffle_hash"), "line", "left_anti"
                ).select("place")
            )
            lines = variants.join(candidates.hint("shuffle_hash"), "line")
            lines, _ = stack.enter_context(
                staged(
                    lines.withColumn("spelling", _encode_words_as_chars(col("codes")))
                )
            )
        groups = _grouped(lines, min_similarity).join(
            lines.select("line", "place"), "line"
        )
        first_occurrences, _ = stage(
            groups.groupBy("group").agg(F.min("place").alias("place")).select("place")
        )
    retained_lines = unique_lines.union(first_occurrences)
    return retained_lines.groupBy("place.key").agg(
        sort_array(collect_list("place.number")).alias("numbers")
    )


def _build_line_variants(texts: DataFrame) -> DataFrame:
    """Return each variant's id (``line``), word ``codes``, word count (``size``) and first occurrence (``place``).

    A code packs a word's byte length followed by bits of its hash. A line without words is its own variant.
    """
    length_bits = (
        f"shiftleft(least(octet_length(word), {_LONG_WORD}), {_WORD_HASH_BITS})"
    )
    codes = f"transform(words, word -> {length_bits} | int(xxhash64(word) & {2**_WORD_HASH_BITS - 1}L))"
    lines = texts.select("key", posexplode(split("text", "\n")).alias("number", "text"))
    return (
        lines.select(
            struct("key", "number").alias("place"), _words(col("text")).alias("words")
        )
        .selectExpr(
            "place",
            "size(words) AS size",
            "xxhash64(words) AS digest",
            f"{codes} AS codes",
        )
        .selectExpr(
            "*", "xxhash64(codes) AS code_digest", "if(size = 0, place, NULL) AS blank"
        )
        .withColumn(
            "copy",
            row_number().over(
                Window.partitionBy("digest", "code_digest", "blank").orderBy("place")
            ),
        )
        .filter("copy = 1")
        .select(monotonically_increasing_id().alias("line"), "codes", "size", "place")
    )


def _with_padded_codes(lines: DataFrame, width: int) -> DataFrame:
    """Add ``padded``: the word codes, zero-padded for the n-grams that extend past either end of the line."""
    padding = f"array_repeat(0, {width - 1})"
    return lines.selectExpr("*", f"concat({padding}, codes, {padding}) AS padded")


def _ngram_sql(width: int) -> str:
    """Build SQL for the n-gram starting with ``code`` at index ``at`` of ``padded``, or null past the last n-gram.

    N-grams with more bytes get lower values, since long words tend to be rare. Collisions only add candidates.
    """
    codes = ["code", *(f"get(padded, at + {offset})" for offset in range(1, width))]
    return " + ".join(
        f"{code} * {-(2**31) - offset**2}L" for offset, code in enumerate(codes)
    )


def _with_ngrams(lines: DataFrame, width: int) -> DataFrame:
    """Add ``grams``: each line's n-grams, including duplicates and the padded ones at either end."""
    # Spark sorts an array much faster when its elements are non-nullable.
    grams = f"transform(slice(padded, 1, size + {width - 1}), (code, at) -> coalesce({_ngram_sql(width)}, 0L))"
    return (
        _with_padded_codes(lines, width)
        .selectExpr("*", f"{grams} AS grams")
        .drop("padded")
    )


def _explode_ngrams(lines: DataFrame, width: int) -> DataFrame:
    """Explode ``lines`` into one row per ``gram`` of :func:`_with_ngrams`, with its position in ``at``."""
    # Spark uses codegen for arithmetic on exploded words, but would interpret it inside an array function.
    words = _with_padded_codes(lines, width).selectExpr(
        "*", "posexplode_outer(padded) AS (at, code)"
    )
    return words.filter(f"at < size + {width - 1}").withColumn(
        "gram", expr(_ngram_sql(width))
    )


def _with_cutoff(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Add ``cutoff``: the last prefix n-gram used by :func:`_find_candidate_lines`, or null for lines without words."""
    width = _choose_ngram_width(min_similarity, _SIFTING_WORDS)
    prefix_length = f"least(3 + int({1 - min_similarity}D * size * {width} + size / 8 + 1e-9), size + {width - 1})"
    cutoff = f"if(size = 0, NULL, get(sort_array(grams), {prefix_length} - 1))"
    return (
        _with_ngrams(lines, width).selectExpr("*", f"{cutoff} AS cutoff").drop("grams")
    )


def _find_candidate_lines(
    variants: DataFrame, words: int, min_similarity: float
) -> DataFrame:
    """Return each ``line`` that shares enough n-grams with other lines to be a possible near-duplicate.

    ``words`` is the total word count of ``variants``. If the prefixes of two similar lines each hold at least ``k``
    more n-grams than can be missing, they share ``k`` n-grams. For each word by which one line is shorter, one fewer
    of its n-grams can be missing and its prefix shrinks by at most one.
    """
    width = _choose_ngram_width(min_similarity, _SIFTING_WORDS)
    min_overlap = f"least(3 + size div 8, size + {width - 1} - {_max_missing_ngrams_sql(width, min_similarity)})"
    grams = _compact_ngrams(_explode_ngrams(variants, width).filter("gram <= cutoff"))
    counts = []
    # The n-grams are larger than the source text, so process them in batches to limit disk usage.
    for pass_index in range(_SIFTING_PASSES):
        batch = grams.filter(f"gram % {_SIFTING_PASSES} = {pass_index}")
        counts.append(
            stage(
                _shared_grams(batch, 1 + words // (_SIFTING_PASSES * _WORDS_PER_TASK))
            )[0]
        )
    totals = union_all(*counts).groupBy("line").agg(F.sum("count").alias("count"))
    return (
        totals.join(variants.select("line", "size"), "line")
        .filter(f"count >= {min_overlap}")
        .select("line")
    )


def _compact_ngrams(grams: DataFrame) -> DataFrame:
    """Hash each ``gram`` to fewer bits to reduce shuffle size."""
    return grams.withColumn(
        "gram", shiftrightunsigned(xxhash64("gram"), 64 - _GRAM_HASH_BITS)
    )


def _shared_grams(grams: DataFrame, tasks: int) -> DataFrame:
    """Count the rows of each ``line`` whose ``gram`` also occurs in another line."""
    # Spark reuses the shuffle as long as both sides of an inner join read the same rows and columns.
    grams = grams.repartition(tasks, "gram")
    shared = (
        grams.groupBy("gram")
        .agg(expr("min(line) < max(line) AS shared"))
        .filter("shared")
    )
    return grams.join(shared.hint("shuffle_hash"), "gram").groupBy("line").count()


def _select_rarest_ngrams(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return each ``line`` and its ``size`` with enough of its rarest n-grams that similar lines share a ``gram``.

    ``width`` is the n-gram's word count, and ``first`` and ``last`` are its first and last positions. ``rest`` counts
    this n-gram plus the line's more frequent ones.
    """
    width = _choose_ngram_width(min_similarity, _PAIRING_WORDS)
    grams = _compact_ngrams(
        _explode_ngrams(lines, width).select("line", "size", "at", "gram")
    )
    grams_with_counts = grams.join(
        grams.groupBy("gram").count().filter("count > 1").hint("shuffle_hash"), "gram"
    )
    # Ranking by descending frequency allows skipping n-grams that occur only once, which cannot produce a pair.
    rank = row_number().over(
        Window.partitionBy("line").orderBy(desc("count"), desc("gram"), "at")
    )
    return (
        grams_with_counts.withColumn("rank", rank)
        .filter(
            f"rank >= size + {width - 1} - {_max_missing_ngrams_sql(width, min_similarity)}"
        )
        .groupBy("line", "size", "gram")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.max("rank").alias("rest"),
        )
        .withColumn("width", lit(width))
    )


def _select_rarest_words(members: DataFrame, min_similarity: float) -> DataFrame:
    """Select prefixes like :func:`_select_rarest_ngrams`, using single-word occurrences within each cluster.

    Occurrences are sorted within each row, so only the short prefix is exploded. Repeats of a word are bucketed
    logarithmically, so later repeats increasingly share one ``gram``, which only adds candidates.
    """
    members = SkewAwareLookup(_find_frequent_occurrences(members), "crowd").join(
        members, "left", spread_by="line"
    )
    members = _with_word_occurrences(members).withColumn(
        "tiers", expr("coalesce(tiers, array())")
    )
    rare = "sort_array(array_except(uses, flatten(tiers)), false)"
    frequent = "flatten(transform(tiers, tier -> sort_array(array_intersect(uses, tier), false)))"
    prefix = f"slice(concat({rare}, {frequent}), 1, 1 + {_max_missing_ngrams_sql(1, min_similarity)})"
    bucketed_prefix = (
        f"transform({prefix}, use -> use - use % {2**32} + int(4 * ln(use % {2**32})))"
    )
    ranks = "filter(sequence(0, size(taken) - 1), rank -> NOT get(taken, rank - 1) <=> taken[rank])"
    code = "int(shiftright(taken[rank], 32))"
    is_long = f"size > {_MAX_SCANNED_WORDS}"
    return (
        members.selectExpr(
            "line",
            "crowd",
            "size",
            "codes",
            "reverse(codes) AS backwards",
            f"{bucketed_prefix} AS taken",
        )
        .selectExpr("*", f"explode_outer({ranks}) AS rank")
        .selectExpr(
            *(
                "line",
                "crowd",
                "size",
                "xxhash64(crowd, taken[rank]) AS gram",
                "size - rank AS rest",
                "1 AS width",
            ),
            f"if({is_long}, 0, int(array_position(codes, {code})) - 1) AS first",
            f"size - if({is_long}, 1, int(array_position(backwards, {code}))) AS last",
        )
    )


def _find_frequent_occurrences(members: DataFrame) -> DataFrame:
    """Return the word occurrences that recur in a sample of each cluster, in ``tiers`` of ascending frequency.

    The tiers only define the word order shared by the cluster's lines, so sampling cannot cause a missed link.
    """
    sample_rank = row_number().over(
        Window.partitionBy("crowd").orderBy(xxhash64("codes"))
    )
    sample = _with_word_occurrences(
        members.withColumn("lot", sample_rank).filter(f"lot <= {_CROWD_SAMPLE}")
    )
    counts = (
        sample.selectExpr("crowd", "explode_outer(uses) AS use")
        .groupBy("crowd", "use")
        .count()
        .filter("count > 1")
    )
    tier = expr(f"count div {_LINES_PER_TIER} AS tier")
    tiers = counts.groupBy("crowd", tier).agg(collect_list("use").alias("uses"))
    return tiers.groupBy("crowd").agg(
        expr("sort_array(collect_list(struct(tier, uses))).uses AS tiers")
    )


def _with_word_occurrences(lines: DataFrame) -> DataFrame:
    """Add ``uses``: each word occurrence packed as the word's code followed by a 32-bit occurrence number."""
    run_ends = "filter(sequence(1, size), at -> NOT get(sorted, at) <=> sorted[at - 1])"
    word_bits = "shiftleft(bigint(sorted[at - 1]), 32)"
    occurrences = f"flatten(transform(ends, (at, run) -> sequence({word_bits} + 1, {word_bits} + at - coalesce(get(ends, run - 1), 0))))"
    lines = lines.withColumn("sorted", sort_array("codes")).withColumn(
        "ends", expr(run_ends)
    )
    return lines.withColumn("uses", expr(occurrences)).drop("sorted", "ends")


def _grouped(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Assign each ``line`` to its connected component (``group``)."""
    spellings = lines.select("line", "spelling")
    groups = lines.selectExpr("line", "line AS group")
    grams, _ = stage(_select_rarest_ngrams(lines, min_similarity))
    pairs = _pair_with_representatives(
        grams.withColumn("group", col("line")), min_similarity
    )
    groups = _merge_similar_groups(groups, pairs, spellings, min_similarity)
    flagged_grams, metrics = stage(
        _flag_hot_ngrams(_with_group(grams, groups)), crowded=count_if("crowded")
    )
    grams = (
        flagged_grams.filter("NOT crowded")
        .drop("holders", "crowded")
        .withColumn("crowd", lit(None).cast("bigint"))
    )
    if metrics["crowded"]:
        clusters = _assign_ngram_clusters(flagged_grams.filter("crowded")).hint(
            "shuffle_hash"
        )
        with staged(lines.select("line", "size", "codes").join(clusters, "line")) as (
            members,
            _,
        ):
            words, _ = stage(
                _with_group(_select_rarest_words(members, min_similarity), groups)
            )
        groups = _merge_similar_groups(
            groups,
            _pair_with_representatives(words, min_similarity),
            spellings,
            min_similarity,
        )
        words = _filter_cross_group_ngrams(_with_group(words, groups))
        grams, _ = stage(_with_group(grams, groups).unionByName(words))
    return _merge_similar_groups(
        groups,
        _find_cross_group_pairs(_with_sketch(grams, lines), min_similarity),
        spellings,
        min_similarity,
    )


def _with_group(grams: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach the current ``group`` of each ``line`` to ``grams``."""
    return grams.drop("group").join(groups.hint("shuffle_hash"), "line")


def _merge_similar_groups(
    groups: DataFrame, pairs: DataFrame, spellings: DataFrame, min_similarity: float
) -> DataFrame:
    """Merge the groups that are connected by a pair of similar lines."""
    pairs, metrics = stage(pairs)
    if not metrics["rows"]:
        return groups
    edges = _similar(pairs, spellings, min_similarity)
    components = SkewAwareLookup(
        linked_components(edges).selectExpr("node AS group", "component"), "group"
    )
    if not components.rows:
        return groups
    regrouped = components.join(groups, "left", spread_by="line")
    return stage(
        regrouped.withColumn("group", coalesce("component", "group")).drop("component")
    )[0]


def _words(line: Column) -> Column:
    return regexp_extract_all(lower(line), lit(_WORD_PATTERN), 0)


def _encode_words_as_chars(codes: Column) -> Column:
    """Encode each word as one character so that Spark's ``levenshtein`` computes a word-level edit distance.

    Each word is hashed to one of the roughly one million code points outside the Basic Multilingual Plane.
    """
    code_points = transform(
        codes, lambda code: lpad(F.hex(code.bitwiseAND(0xFFFFF) + 0x10000), 8, "0")
    )
    return decode(unhex(array_join(code_points, "")), "UTF-32")


def _alias_join_side(grams: DataFrame, end: str) -> DataFrame:
    """Alias one side of a join: rename ``line`` to ``end`` and suffix all other columns except ``gram`` with it."""
    aliases = {"gram": "gram", "line": end}
    return grams.toDF(*(aliases.get(name, f"{name}_{end}") for name in grams.columns))


def _pair_with_representatives(grams: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each line with two representatives of other groups, chosen by highest potential overlap and lowest group id.

    Each ``gram`` has one representative per size bucket: the line with the fewest rarer n-grams, which is the least
    edited among near-duplicates. Bucket boundaries vary by n-gram, so lines of gradually increasing size connect too.
    """
    grams = grams.withColumn(
        "gram", expr("xxhash64(gram, floor(4 * ln(size) + pmod(gram, 64) / 64))")
    )
    sort_key = expr(_composite_sort_key_sql("size - rest", "line"))
    representatives = grams.groupBy("gram").agg(
        *(min_by(name, sort_key).alias(name) for name in grams.drop("gram").columns)
    )
    pairs = _alias_join_side(grams, "b").join(
        _alias_join_side(representatives, "a").hint("shuffle_hash"), "gram"
    )
    pairs = pairs.filter(
        f"group_a != group_b AND {_positional_filter_sql(min_similarity)}"
    )
    sort_keys = (
        _composite_sort_key_sql(
            "greatest(size_a, size_b) - least(rest_a, rest_b)", "a"
        ),
        "group_a",
    )
    best_candidates = ", ".join(
        f"struct(min_by(a, {sort_key}) AS a, min_by(group_a, {sort_key}) AS group_a)"
        for sort_key in sort_keys
    )
    candidates = pairs.groupBy("b", "group_b").agg(
        expr(f"array({best_candidates}) AS partners")
    )
    return candidates.selectExpr(
        "b", "group_b", "inline_outer(array_distinct(partners))"
    )


def _composite_sort_key_sql(count: str, line: str) -> str:
    """Build SQL that packs a small count and a line id into one sort key. A struct would force a sort-based aggregation.

    The key only decides which candidates are compared first, so capping large counts cannot cause a missed link.
    """
    return f"shiftleft(bigint(least({count}, 1023)), 53) | {line}"


def _flag_hot_ngrams(grams: DataFrame) -> DataFrame:
    """Keep the n-grams that span multiple groups, adding their line count (``holders``) and a hot flag (``crowded``)."""
    group_stats = grams.groupBy("gram", "group").agg(
        expr("double(count(*)) AS lines"), F.sum("size").alias("words")
    )
    totals = group_stats.groupBy("gram").agg(
        expr("(sum(lines) * sum(lines) - sum(lines * lines)) / 2 AS pairs"),
        expr(f"greatest({_CROWD_PAIRS}, sum(words) / {_WORDS_PER_PAIR}) AS few"),
        F.sum("lines").alias("holders"),
    )
    cross_group_grams = totals.filter("pairs > 0").selectExpr(
        "gram", "holders", "pairs > few AS crowded"
    )
    return grams.join(cross_group_grams.hint("shuffle_hash"), "gram")


def _assign_ngram_clusters(grams: DataFrame) -> DataFrame:
    """Return each ``line`` with the cluster (``crowd``) of each of its n-grams.

    Each line votes for its most frequent n-gram, by ``holders``. An n-gram's cluster is the mode of its lines' votes,
    so n-grams from the same passage form one cluster.
    """
    vote = F.max(struct("holders", "gram")).over(Window.partitionBy("line"))["gram"]
    clusters = (
        grams.withColumn("vote", vote)
        .groupBy("gram")
        .agg(mode("vote", deterministic=True).alias("crowd"))
    )
    return (
        grams.join(clusters.hint("shuffle_hash"), "gram")
        .select("line", "crowd")
        .distinct()
    )


def _filter_cross_group_ngrams(grams: DataFrame) -> DataFrame:
    """Keep the rows whose ``gram`` occurs in more than one ``group``."""
    cross_group_grams = (
        grams.groupBy("gram")
        .agg(expr("min(group) < max(group) AS mixed"))
        .filter("mixed")
    )
    return grams.join(cross_group_grams.hint("shuffle_hash"), "gram", "left_semi")


def _with_sketch(grams: DataFrame, lines: DataFrame) -> DataFrame:
    """Attach each line's ``sketch`` to ``grams``: a bitmap of a few longs in which each word sets one bit."""
    set_bit = f"(bits, code) -> if(shiftright(code, 6) % {_SKETCH_LONGS} = at, bits | shiftleft(1L, code % 64), bits)"
    sketch = f"transform(sequence(0, {_SKETCH_LONGS - 1}), at -> aggregate(codes, 0L, {set_bit})) AS sketch"
    sketches = lines.join(
        grams.select("line").distinct().hint("shuffle_hash"), "line"
    ).selectExpr("line", sketch)
    return grams.join(sketches.hint("shuffle_hash"), "line")


def _with_next_rarer_ngram(grams: DataFrame) -> DataFrame:
    """Add ``rarer``: the line's next rarer n-gram and its offsets, or null if that n-gram spans fewer positions."""
    rarity_window = Window.partitionBy("line", "crowd").orderBy("rest")
    next_gram = lead("gram").over(rarity_window)
    first_offset, last_offset = (
        lead(name).over(rarity_window) - col(name) for name in ("first", "last")
    )
    rarer = struct(
        next_gram.alias("gram"), first_offset.alias("first"), last_offset.alias("last")
    )
    return grams.withColumn("rarer", when(first_offset <= last_offset, rarer)).drop(
        "crowd"
    )


def _find_cross_group_pairs(grams: DataFrame, min_similarity: float) -> DataFrame:
    """Return candidate pairs of lines from different groups that share a ``gram`` and could be similar.

    Groups are paired first, using min/max bounds over their lines. The smaller group is then expanded into its lines,
    and only those that still pass the filter are joined to the lines of the larger group.
    """
    grams, _ = stage(_with_next_rarer_ngram(grams))
    bounds = [
        F.min("first").alias("first"),
        *(F.max(name).alias(name) for name in ("last", "rest", "width")),
    ]
    group_stats, _ = stage(
        grams.groupBy("gram", "group", "size").agg(F.count("*").alias("lines"), *bounds)
    )

    pairs = _alias_join_side(group_stats, "a").join(
        _alias_join_side(group_stats, "b"), "gram"
    )
    pairs = pairs.filter(
        "group_a != group_b AND if(lines_a = lines_b, group_a < group_b, lines_a < lines_b)"
    )
    for side in "ab":
        pairs = pairs.filter(_positional_filter_sql(min_similarity))
        pairs = pairs.drop(
            f"first_{side}", f"last_{side}", f"rest_{side}", f"width_{side}"
        )
        pairs = pairs.join(
            _alias_join_side(grams, side), ["gram", f"group_{side}", f"size_{side}"]
        )
    # Edit distance lower bound: one edit per bit set only in a line's own sketch, plus one per word it is shorter by.
    lower_bounds = ", ".join(
        " + ".join(
            f"bit_count(sketch_{side}[{index}] & ~sketch_{other}[{index}])"
            for index in range(_SKETCH_LONGS)
        )
        + f" + greatest(size_{other} - size_{side}, 0)"
        for side, other in ("ab", "ba")
    )
    pairs = pairs.filter(
        f"greatest({lower_bounds}) <= {_max_edits_sql('greatest(size_a, size_b)', min_similarity)}"
    )
    # Skip pairs with the same next rarer n-gram at the same offsets, since that n-gram already covers them.
    pairs = pairs.filter(
        f"(rarer_a = rarer_b) IS NOT TRUE AND {_positional_filter_sql(min_similarity)}"
    )
    return pairs.select("a", "b", "group_a", "group_b").distinct()


def _positional_filter_sql(min_similarity: float) -> str:
    """Build a SQL predicate for whether a pair's n-gram could be the rarest unedited one of two similar lines.

    The words before and after it each need at least as many edits as their counts differ, and there must be enough
    more frequent n-grams to reach the required overlap. Distinct variants are at least one edit apart.
    """
    max_size = "greatest(size_a, size_b)"
    width = "greatest(width_a, width_b)"
    max_edits = _max_edits_sql(max_size, min_similarity)
    shifts = ", ".join(
        f"2 * (first_{side} - last_{other}) - size_{side} + size_{other}"
        for side, other in ("ab", "ba")
    )
    return (
        f"greatest(abs(size_a - size_b), 1, {shifts}) <= {max_edits}"
        f" AND least(rest_a, rest_b) >= {max_size} + {width} - 1 - {width} * {max_edits}"
    )


def _choose_ngram_width(min_similarity: float, max_width: int) -> int:
    """Return ``max_width``, reduced if the allowed edits could otherwise change every n-gram of a line."""
    return max(
        width for width in range(1, max_width + 1) if width * (1 - min_similarity) <= 1
    )


def _max_missing_ngrams_sql(width: int, min_similarity: float) -> str:
    """Build SQL for how many n-grams of a ``size``-word line can be missing from a similar line of any length."""
    return _max_edits_sql(f"size * {width}", min_similarity)


def _max_edits_sql(words: str, min_similarity: float) -> str:
    return f"int({1 - min_similarity}D * {words} + 1e-9)"


def _similar(
    pairs: DataFrame, spellings: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the group ids of the line pairs (``a``, ``b``) that meet the edit similarity threshold."""
    for side in "ab":
        pairs = pairs.join(spellings.toDF(side, f"words_{side}"), side)
    max_size = "greatest(length(words_a), length(words_b))"
    max_edits = _max_edits_sql(max_size, min_similarity)
    # The sum of per-chunk edit distances is an upper bound on the full distance and takes linear time to compute.
    chunk_distance = f"levenshtein(substr(words_a, at, {_CHUNK_SIZE}), substr(words_b, at, {_CHUNK_SIZE}))"
    upper_bound = f"aggregate(sequence(1, {max_size}, {_CHUNK_SIZE}), 0, (edits, at) -> edits + {chunk_distance})"
    exact_check = f"levenshtein(words_a, words_b, {max_edits}) >= 0"
    is_similar = f"if({max_size} > {2 * _CHUNK_SIZE} AND {upper_bound} <= {max_edits}, true, {exact_check})"
    return pairs.filter(is_similar).select("group_a", "group_b")
