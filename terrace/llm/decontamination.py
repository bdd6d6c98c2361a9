"""Benchmark decontamination: find benchmark items in documents, so that models are not trained on test data.

An item-sized window slides over the words of every document, and a SimHash is computed at each position.
A multi-index over four 16-bit blocks returns every item fingerprint within the Hamming radius, since the
closest of the four blocks holds at most a quarter of the differing bits (Norouzi, Punjani and Fleet,
2012). Each candidate is then verified by the exact weighted similarity of word shingles, using the best span of
any length around it, since inserted or deleted words change an item's length.

Items of similar length share one window size, and the longer ones are indexed at every offset. The cost
therefore grows logarithmically with the range of lengths, and an exact copy still matches at distance 0.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, lit, make_valid_utf8

from terrace.llm.batches import repeat_indices, group_into_lists, map_texts, iter_slices
from terrace.llm.columns import document_key, wrap_row_in_struct
from terrace.llm.words import WordBatch
from terrace.runtime import pin, create_scratch_dir

_MATCHES_SCHEMA = "array<struct<item_id: bigint, whole: boolean, similarity: double, start: bigint, end: bigint>>"
_BLOCKS, _BLOCK_VALUES = 4, 2**16
_WINDOW_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document span to a benchmark item.

    A window at the span must have a fingerprint within ``radius`` bits of the item's. The weighted Jaccard
    similarity of their shingles of ``shingle_words`` words must also be at least ``min_similarity``. Each shingle
    occurrence is weighted by its byte length, so short function words count less. An item can be up to
    ``size_step`` times as long as its windows; a value of 1 gives every length its own window size.

    A single line of an item also matches if it has at least ``min_line_words`` words. This catches a question
    without its answer, and partial items left by line-level deduplication.
    """

    radius: int = 7
    shingle_words: int = 5
    min_similarity: float = 0.8
    size_step: float = 1.125
    min_line_words: float = 13


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = 2**22,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` for each row of ``docs`` (``doc_id``, ``text``).

    ``benchmark`` has an integer ``item_id`` and a ``text``. Word comparison ignores case and punctuation.
    ``matches`` lists each matched item once, ordered by ``item_id``, with ``whole`` (false if only a line matched),
    the ``similarity`` of the best span, and that span's ``start`` and exclusive ``end`` character offsets.
    A benchmark of up to ``index_bytes`` is serialized with the tasks. A larger one is written to the shared scratch
    directory in shards of about that size, which each task reads in turn during a single pass over the documents.

    An item shorter than a shingle is treated as one shingle, and a text shorter than a window as one window.
    Items and texts that are null or have no words never match. Duplicate items count once, and a null ``item_id`` is
    reported as null. Duplicate rows give duplicate results, other columns are ignored, and empty input gives
    empty output.
    """
    matches_df = _with_matches(
        docs.select("doc_id", "text"), benchmark, config, index_bytes
    )
    return matches_df.selectExpr(
        "row.doc_id",
        "size(matches) > 0 AS contaminated",
        "sort_array(matches) AS matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = 2**22,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all input columns."""
    return (
        _with_matches(docs, benchmark, config, index_bytes)
        .filter("size(matches) = 0")
        .select("row.*")
    )


def window_fingerprints(
    hashes: np.ndarray, sizes: list[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the SimHash of every sliding window over word hashes, in batches of (size, start offset, fingerprints)."""
    max_size = max(sizes, default=1)
    counter_dtype = np.min_scalar_type(max_size)
    for offset in range(0, len(hashes), _WINDOW_BATCH_SIZE):
        batch = hashes[offset : offset + _WINDOW_BATCH_SIZE + max_size - 1]
        bits = np.zeros((len(batch) + 1, 64), counter_dtype)
        bits[1:] = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        # Sum several packed counters as one 64-bit integer. Carries between them cancel out in the differences.
        prefix_sums = np.cumsum(bits.view(np.uint64), axis=0)
        for size in sizes:
            end_sums = prefix_sums[size : size + _WINDOW_BATCH_SIZE]
            bit_counts = (end_sums - prefix_sums[: len(end_sums)]).view(counter_dtype)
            yield size, offset, np.packbits(bit_counts > size // 2).view(np.uint64)


def text_fingerprints(words: WordBatch, text_indices: np.ndarray) -> np.ndarray:
    """Return the SimHash over all words of each selected text. Each text must have at least one word."""
    sizes = np.diff(words.bounds)[text_indices]
    parent_indices, offsets = repeat_indices(sizes)
    bits = np.unpackbits(
        words.hashes[words.bounds[text_indices[parent_indices]] + offsets].view(
            np.uint8
        )
    ).reshape(-1, 64)
    bit_counts = np.add.reduceat(
        bits, np.cumsum(sizes) - sizes, dtype=np.min_scalar_type(sizes.max(initial=0))
    )
    return np.packbits(bit_counts > sizes[:, None] // 2).view(np.uint64)


class MultiIndex:
    """Indexes fingerprints by each 16-bit block for searches within a Hamming radius."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._flips = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        keys = (_block_keys(fingerprints)[:, None] ^ self._flips).ravel()
        self._entries = (np.argsort(keys) // (_BLOCKS * len(self._flips))).astype(
            np.int32
        )
        counts = np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        self._starts = np.append(0, np.cumsum(counts)).astype(np.int32)
        self._occupied = counts > 0

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all (query, entry) pairs within the radius. The result may contain duplicates."""
        keys = _block_keys(queries)
        hits = np.flatnonzero(self._occupied.take(keys))
        starts = self._starts[keys[hits]]
        hit_indices, offsets = repeat_indices(self._starts[keys[hits] + 1] - starts)
        query_indices = hits[hit_indices] // _BLOCKS
        entry_indices = self._entries[starts[hit_indices] + offsets]
        within_radius = (
            np.bitwise_count(queries[query_indices] ^ self._fingerprints[entry_indices])
            <= self._radius
        )
        return query_indices[within_radius], entry_indices[within_radius]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return four keys per fingerprint, each packed as ``block_index << 16 | block_value``."""
    keys = fingerprints.view(np.uint16).astype(np.intp)
    for block in range(1, _BLOCKS):
        keys[block::_BLOCKS] += block * _BLOCK_VALUES
    return keys


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, index_bytes: int
) -> DataFrame:
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    ).filter("text != ''")
    num_shards = ceil(
        (items.selectExpr("sum(octet_length(text) + 16L)").first()[0] or 0)
        / index_bytes
    )
    empty_matches = array().cast(_MATCHES_SCHEMA)
    if num_shards > 1:
        matches_df = _find_matches_by_key(
            docs, items.distinct().repartition(num_shards), config
        )
        joined_df = wrap_row_in_struct(docs, key=document_key()).join(
            matches_df, "key", "left"
        )
        return joined_df.select(
            "row", coalesce("matches", empty_matches).alias("matches")
        )
    matches = (
        map_texts(
            _BenchmarkScanner(items.distinct().toArrow(), config),
            _MATCHES_SCHEMA,
            "row.text",
        )
        if num_shards
        else empty_matches
    )
    return wrap_row_in_struct(docs).withColumn("matches", matches)


def _find_matches_by_key(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``key`` and ``matches`` for each contaminated document. Each partition of ``items`` is one shard."""
    with create_scratch_dir(docs.sparkSession, "items") as scratch_dir:
        items.write.parquet(scratch_dir.path)
        uri = scratch_dir.uri()

        def scan(texts: pa.Array) -> pa.Array:
            return _scan_benchmark_shards(texts, _read_benchmark_shards(uri), config)

        text = make_valid_utf8(coalesce("text", lit("")))
        matches = arrow_udf(scan, _MATCHES_SCHEMA).asNondeterministic()(text)
        matches_df = docs.select(document_key().alias("key"), matches.alias("matches"))
        return pin(matches_df.filter("size(matches) > 0").dropDuplicates(["key"]))


def _read_benchmark_shards(uri: str) -> Iterator[pa.Table]:
    """Yield the items of each non-empty Parquet part file under a Hadoop-style URI."""
    filesystem, directory = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    )
    for entry in filesystem.get_file_info(fs.FileSelector(directory)):
        if entry.base_name.startswith("part-"):
            with filesystem.open_input_file(entry.path) as file:
                items = pq.ParquetFile(file).read(use_threads=False)
            if len(items):
                yield items


def _scan_benchmark_shards(
    texts: pa.Array, shards: Iterator[pa.Table], config: MatchConfig
) -> pa.Array:
    """Return each text's matches across all shards, indexing one shard at a time."""
    text_indices, records = [], []
    for items in shards:
        matches = pa.concat_arrays(
            list(map(_BenchmarkScanner(items, config), iter_slices(texts)))
        )
        text_indices.append(matches.value_parent_indices().to_numpy())
        records.append(matches.flatten())
    text_indices = np.concatenate(text_indices)
    order = np.argsort(text_indices, kind="stable")
    records = pa.concat_arrays(records).take(order)
    return group_into_lists(
        text_indices[order],
        len(texts),
        **{field.name: records.field(field.name) for field in records.type}
    )


class _BenchmarkScanner:
    """Scans batches of texts for one shard of items. Only the items are serialized; each task builds the index."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._items, self._matching = items, config
        self._words: WordBatch | None = None
        self._item_of_passage = list(range(len(items)))
        self._indexes: dict[int, tuple[MultiIndex, np.ndarray]] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._words is None:
            self._index_passages()
        words = WordBatch(texts)
        best_matches: dict[tuple[int, int], tuple[bool, float, int, int]] = {}
        for text_idx, passage_idx, first, stop in _joined(self._candidates(words)):
            key, is_whole = (
                text_idx,
                self._item_of_passage[passage_idx],
            ), passage_idx < len(self._items)
            best_score = best_matches.get(key, ())[:2]
            if (is_whole, 1) > best_score:
                similarity, first, stop = self._verified(
                    passage_idx, words, first, stop
                )
                if (
                    similarity >= self._matching.min_similarity
                    and (is_whole, similarity) > best_score
                ):
                    best_matches[key] = is_whole, similarity, first, stop
        matches = np.array(
            [(*key, *value) for key, value in best_matches.items()], float
        ).reshape(-1, 6)
        text_indices, item_indices, whole_flags, _, word_starts, word_stops = (
            matches.T.astype(np.int64)
        )
        starts, ends = words.offsets(word_starts, word_stops)
        item_ids = self._items["item_id"].take(item_indices).combine_chunks()
        return group_into_lists(
            text_indices,
            len(texts),
            item_id=item_ids,
            whole=whole_flags == 1,
            similarity=matches[:, 3],
            start=starts,
            end=ends,
        )

    def _index_passages(self) -> None:
        """Build one index per window size over the items and their long lines, recording each window's start."""
        passages = self._items["text"].to_pylist()
        for item_idx, text in enumerate(passages.copy()):
            for line in text.split("\n"):
                if (
                    len(re.findall(r"[^\W_]+", line)) >= self._matching.min_line_words
                    and line != text
                ):
                    passages.append(line)
                    self._item_of_passage.append(item_idx)
        self._words = words = WordBatch(pa.array(passages, pa.string()))
        lengths = np.diff(words.bounds)[words.texts]
        remaining = np.arange(len(words))
        while len(remaining):
            size = int(lengths[remaining].min())
            in_bucket = lengths[remaining] <= max(size, size * self._matching.size_step)
            word_indices, remaining = remaining[in_bucket], remaining[~in_bucket]
            fingerprints = np.concatenate(
                [
                    batch
                    for _, _, batch in window_fingerprints(
                        words.hashes[word_indices], [size]
                    )
                ]
            )
            window_starts = word_indices[: len(fingerprints)]
            in_passage = (
                words.texts[window_starts] == words.texts[word_indices[size - 1 :]]
            )
            self._indexes[size] = (
                MultiIndex(fingerprints[in_passage], self._matching.radius),
                window_starts[in_passage],
            )

    def _candidates(self, words: WordBatch) -> list[tuple[int, int, int, int]]:
        """Return sorted (text, passage, start, stop) candidates, with each word span aligned to the full passage."""
        candidates = set(self._short_candidates(words))
        for size, offset, fingerprints in window_fingerprints(
            words.hashes, list(self._indexes)
        ):
            index, window_starts = self._indexes[size]
            positions, entries = index.search(fingerprints)
            if len(positions):
                positions = positions + offset
                hit_starts = window_starts[entries]
                text_indices = words.texts[positions]
                passage_indices = self._words.texts[hit_starts]
                starts = np.maximum(
                    positions - hit_starts + self._words.bounds[passage_indices],
                    words.bounds[text_indices],
                )
                stops = np.minimum(
                    positions - hit_starts + self._words.bounds[passage_indices + 1],
                    words.bounds[text_indices + 1],
                )
                spans = np.column_stack([text_indices, passage_indices, starts, stops])[
                    positions + size <= stops
                ]
                candidates.update(map(tuple, spans.tolist()))
        return sorted(candidates)

    def _short_candidates(
        self, words: WordBatch
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidates for whole texts shorter than a window, such as a standalone item missing a word."""
        lengths = np.diff(words.bounds)
        short_indices = np.flatnonzero(
            (lengths > 0) & (lengths < max(self._indexes, default=0))
        )
        fingerprints = text_fingerprints(words, short_indices)
        for size, (index, window_starts) in self._indexes.items():
            is_shorter = lengths[short_indices] < size
            positions, entries = index.search(fingerprints[is_shorter])
            text_indices = short_indices[is_shorter][positions]
            passage_indices = self._words.texts[window_starts[entries]]
            spans = np.column_stack(
                [
                    text_indices,
                    passage_indices,
                    words.bounds[text_indices],
                    words.bounds[text_indices + 1],
                ]
            )
            yield from map(tuple, spans.tolist())

    def _verified(
        self, passage_idx: int, words: WordBatch, first: int, stop: int
    ) -> tuple[float, int, int]:
        """Return the similarity and bounds of the best span around a candidate.

        A candidate that shares no shingle with the passage gets a similarity of 0.
        """
        passage_words = self._words.spelled(
            *self._words.bounds[passage_idx : passage_idx + 2]
        )
        size = min(self._matching.shingle_words, len(passage_words))
        min_similarity = self._matching.min_similarity
        passage_shingles = Counter(_build_shingles(passage_words, size))
        if passage_shingles.keys().isdisjoint(
            _build_shingles(words.spelled(first, stop), size)
        ):
            return 0.0, first, stop
        # Any longer span has too much weight to reach the threshold, even if every word is a single byte.
        max_span = (
            ceil(
                _total_shingle_weight(passage_shingles)
                / min_similarity
                / (2 * size - 1)
            )
            + size
            if min_similarity
            else len(words)
        )
        text_idx = words.texts[first]
        first = max(first - max_span, words.bounds[text_idx])
        stop = min(stop + max_span, words.bounds[text_idx + 1])
        similarity, start, last = _find_best_span(
            passage_shingles,
            _build_shingles(words.spelled(first, stop), size),
            min_similarity,
        )
        return similarity, first + start, first + last + size


def _joined(candidates: list[tuple[int, int, int, int]]) -> list[list[int]]:
    """Merge overlapping candidate spans for the same text and passage. The input must be sorted."""
    merged: list[list[int]] = []
    for text_idx, passage_idx, first, stop in candidates:
        if (
            merged
            and merged[-1][:2] == [text_idx, passage_idx]
            and first < merged[-1][3]
        ):
            merged[-1][3] = max(merged[-1][3], stop)
        else:
            merged.append([text_idx, passage_idx, first, stop])
    return merged


def _find_best_span(
    passage_shingles: Counter, doc_shingles: list[bytes], min_similarity: float
) -> tuple[float, int, int]:
    """Return the similarity, first index and last index of the ``doc_shingles`` span that best matches the passage.

    The result is exact if the best similarity is at least ``min_similarity``. An unmatched shingle at either end
    only lowers the similarity, so only spans that start and end on a shared shingle are considered.
    """
    passage_weight = _total_shingle_weight(passage_shingles)
    prefix_weights = [0, *accumulate(map(len, doc_shingles))]
    hits = [i for i, shingle in enumerate(doc_shingles) if shingle in passage_shingles]
    best = (0.0, 0, 0)
    remaining_weight = sum(len(doc_shingles[i]) for i in hits)
    for hit_idx, first in enumerate(hits):
        upper_bound = min(remaining_weight, passage_weight) / passage_weight
        if upper_bound < min_similarity or upper_bound <= best[0]:
            break
        unmatched_counts = dict(passage_shingles)
        intersection = 0
        for last in map(hits.__getitem__, range(hit_idx, len(hits))):
            if unmatched_counts[doc_shingles[last]]:
                unmatched_counts[doc_shingles[last]] -= 1
                intersection += len(doc_shingles[last])
            union = (
                passage_weight
                + prefix_weights[last + 1]
                - prefix_weights[first]
                - intersection
            )
            if passage_weight / union < max(min_similarity, best[0]):
                break
            if intersection / union > best[0]:
                best = intersection / union, first, last
        remaining_weight -= len(doc_shingles[first])
    return best


def _build_shingles(words: list[bytes], size: int) -> list[bytes]:
    return list(map(b" ".join, zip(*(words[offset:] for offset in range(size)))))


def _total_shingle_weight(shingles: Counter) -> int:
    return sum(len(shingle) * count for shingle, count in shingles.items())
