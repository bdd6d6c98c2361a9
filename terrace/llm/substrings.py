"""Remove substrings that also occur in an earlier document, using suffix arrays built column by column.

Column-wise construction takes one pass per symbol of the longest string, so it suits many short strings
rather than whole documents. The corpus is therefore split into overlapping *segments* (or pieces) that together
cover every window of ``min_bytes`` once, and these are partitioned so that equal windows reach the same shard:

1. A window's *anchor* is its minimizer: the minimum hash among its substrings of about half its length. A segment
   is a run of windows with the same anchor. Anchors are counted over the corpus; a unique one cannot be in a repeat.
2. Each remaining anchor is assigned a shard. Rare anchors found in the same buckets share a shard, so that the
   segments of a copied passage can be merged and overlap less. To avoid skew, the segments of a hot anchor are split
   into single windows and partitioned by content hash. Each document bucket deduplicates segments before the shuffle.
3. Each shard sorts the suffixes of its segments (:mod:`terrace.llm.bwt`). Adjacent suffixes with a common prefix
   of ``min_bytes`` start with the same window, which is a duplicate in all but the earliest of their documents.
4. The matches are shuffled back to the buckets, where duplicate windows are merged into spans and removed.

Intermediate rows each pack many compressed fixed-size records, since there is one record per 14 bytes of text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from terrace.llm.batches import (
    repeat_indices,
    flatten_to_bytes,
    group_into_lists,
    sliding_uint64,
    find_true_runs,
    splitmix64,
)
from terrace.llm.bwt import sort_suffixes
from terrace.llm.columns import get_shuffle_partitions
from terrace.paths import StoragePath
from terrace.runtime import get_shared_dir

_PAYLOAD_SCHEMA = "address int, kind tinyint, size bigint, records binary"
_PAYLOAD_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int32(),
        "kind": pa.int8(),
        "size": pa.int64(),
        "records": pa.binary(),
    }
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_MAIN, _ALIASES = 0, 1

_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "u8"), ("bucket", "i4"), ("count", "u4")])
_SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "u8"), ("shard", "i4")])
# A segment that was not sent because it duplicates the one at ``source``. ``later`` is set if its doc_id is higher.
_ALIAS_DTYPE = np.dtype(
    [("start", "u4"), ("source", "u4"), ("windows", "u2"), ("later", "?")]
)

_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_HOT, _UNSHARED = -1, -2
# An anchor with at most _RARE_COUNT segments is rare. One in _JOINED_PIECES rare anchors starts a new merged segment.
_RARE_COUNT, _JOINED_PIECES = 6, 4
_HASH_BATCH_SIZE = 2**15
_SPLIT_BATCH_SIZE = 2**14


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    bucket_bytes: int = 2**23,
    hot_count: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` for each row of ``docs`` (integer ``doc_id``, ``text``).

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs in a
    document with a smaller id. ``spans`` lists the maximal removed ranges by ``start`` and exclusive ``end``.
    ``kept`` holds the remaining bytes; it is binary because a span boundary may fall within a character.

    Null text is treated as empty, and null ids sort last. Rows with equal ids are not deduplicated against each
    other, so duplicate rows produce duplicate results. Other columns are ignored. Empty input gives empty output.

    ``bucket_bytes`` is the amount of text a task holds at a time, and an anchor with more than
    ``hot_count`` segments is split across shards. Neither affects the result.
    """
    if not 2 <= min_bytes <= 2_000:
        raise ValueError(f"min_bytes lies from 2 to 2,000, not at {min_bytes}")
    spark = docs.sparkSession
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )
    total_bytes = texts.selectExpr("sum(octet_length(text) + 16L)").first()[0] or 0
    # Spread a small corpus over all cores too, in buckets of at least an eighth of bucket_bytes.
    num_cores = min(
        spark.sparkContext.defaultParallelism, ceil(8 * total_bytes / bucket_bytes)
    )
    num_buckets = max(1, num_cores, ceil(total_bytes / bucket_bytes))
    tasks = _DedupTasks(
        min_bytes,
        num_buckets,
        hot_count,
        StoragePath(spark, get_shared_dir(spark)).uri(),
    )

    def group_by_address(df: DataFrame) -> GroupedData:
        return df.repartitionById(
            min(num_buckets, get_shuffle_partitions(docs)), "address"
        ).groupBy("address")

    def apply_by_address(
        df: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return group_by_address(df).applyInArrow(
            lambda table: func(table), _PAYLOAD_SCHEMA
        )

    def cogroup_with_buckets(
        df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            group_by_address(buckets)
            .cogroup(group_by_address(df))
            .applyInArrow(lambda left, right: func(left, right), schema)
        )

    buckets = texts.withColumn(
        "address", pmod(xxhash64("doc_id", "text"), num_buckets).cast("int")
    )
    shared_anchors = apply_by_address(
        apply_by_address(buckets, tasks.count_anchors), tasks.find_shared_anchors
    )
    matches = apply_by_address(
        cogroup_with_buckets(shared_anchors, tasks.send_pieces, _PAYLOAD_SCHEMA),
        tasks.find_repeats,
    )
    return cogroup_with_buckets(matches, tasks.cut_repeats, _RESULT_SCHEMA)


class _Pieces(NamedTuple):
    """Segments (runs of windows) in a bucket. ``keys`` holds their anchors at first, and their shards once assigned."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "_Pieces":
        return _Pieces(*(values[selection] for values in self))


class _DocumentBucket:
    """Documents concatenated in a deterministic order, so that byte offsets are the same in every step."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["address"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.data, self.bounds = flatten_to_bytes(docs["text"].combine_chunks())

    def row_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def id_at(self, offsets: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[
            self.row_at(offsets)
        ]


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side functions that process a document bucket or a record shard. There are ``parts`` of each."""

    window: int
    parts: int
    hot_count: int
    scratch: str

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        """Count the anchors in a bucket and route each count to its anchor's shard."""
        bucket = _DocumentBucket(docs)
        anchors, counts = np.unique(self._pieces(bucket).keys, return_counts=True)
        return _pack_records(
            anchors >> 32,
            _build_records(_ANCHOR_COUNT_DTYPE, anchors, bucket.number, counts),
        )

    def find_shared_anchors(self, payloads: pa.Table) -> pa.Table:
        """Find anchors that occur more than once and send their shard assignments back to the buckets."""
        counts = _unpack_records(payloads, _ANCHOR_COUNT_DTYPE)
        codes = pa.array(counts["anchor"].copy()).dictionary_encode().indices.to_numpy()
        totals = np.bincount(codes, counts["count"])[codes]
        bucket_set_hashes = np.zeros(len(counts), np.uint64)
        np.add.at(
            bucket_set_hashes, codes, splitmix64(counts["bucket"].astype(np.uint64) + 1)
        )
        shards = (
            self._key(
                np.where(
                    totals <= _RARE_COUNT, bucket_set_hashes[codes], counts["anchor"]
                )
            )
            >> 32
        )
        shards = np.where(totals > self.hot_count, _HOT, shards.astype(np.int32))
        return _pack_records(
            counts["bucket"][totals > 1],
            _build_records(_SHARED_ANCHOR_DTYPE, counts["anchor"], shards)[totals > 1],
        )

    def send_pieces(self, docs: pa.Table, payloads: pa.Table) -> pa.Table:
        """Route a bucket's segments with shared anchors to their shards."""
        bucket = _DocumentBucket(docs)
        shared_anchors = _unpack_records(payloads, _SHARED_ANCHOR_DTYPE)
        segments = self._pieces(bucket)
        anchor_indices = pc.index_in(
            pa.array(segments.keys), pa.array(shared_anchors["anchor"].copy())
        )
        shards = (
            pa.array(shared_anchors["shard"].copy())
            .take(anchor_indices)
            .fill_null(_UNSHARED)
            .to_numpy()
        )
        outputs = list(
            self._send(
                bucket,
                self._joined(segments.take(shards >= 0), shards[shards >= 0]),
                by_content=False,
            )
        )
        hot_segments, _, aliases = self._distinct(bucket, segments.take(shards == _HOT))
        for offset in range(0, len(hot_segments.starts), _SPLIT_BATCH_SIZE):
            windows = _split_segments(
                hot_segments.take(slice(offset, offset + _SPLIT_BATCH_SIZE)), 1
            )
            outputs.extend(self._send(bucket, windows, by_content=True))
        return pa.concat_tables([*outputs, aliases])

    def find_repeats(self, payloads: pa.Table) -> pa.Table:
        """For each segment in a shard, flag the windows that occur in an earlier document. Aliases pass through."""
        segments = _unpack_records(payloads, self._piece_type)
        codes, first_indices = _factorize_segments(
            segments["bytes"], segments["windows"]
        )
        min_doc_ids = np.full(len(first_indices), _NULL_ID_SENTINEL)
        np.minimum.at(min_doc_ids, codes, segments["doc_id"])
        earliest_ids = self._earliest_documents(
            segments["bytes"][first_indices],
            segments["windows"][first_indices].astype(np.int64),
            min_doc_ids,
        )
        is_repeated = np.column_stack(
            [column[codes] < segments["doc_id"] for column in earliest_ids.T]
        )
        has_repeat = is_repeated.any(axis=1)
        matches = _build_records(
            self._answer_type, segments["start"][has_repeat], is_repeated[has_repeat]
        )
        aliases = payloads.filter(pc.field("kind") == _ALIASES).cast(
            _PAYLOAD_ARROW_SCHEMA
        )
        return pa.concat_tables(
            [_pack_records(segments["bucket"][has_repeat], matches), aliases]
        )

    def cut_repeats(self, docs: pa.Table, payloads: pa.Table) -> pa.Table:
        """Merge a bucket's repeated windows into spans, remove them and return one result row per document."""
        bucket = _DocumentBucket(docs)
        starts, ends = find_true_runs(self._repeated_windows(bucket, payloads))
        ends = ends + self.window - 1
        rows = bucket.row_at(starts)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]

        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(bucket.data)
        )
        kept_bytes = bucket.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        removed_before = np.append(0, np.cumsum(ends - starts))[
            np.searchsorted(starts, bucket.bounds)
        ]
        buffers = [
            None,
            pa.py_buffer(bucket.bounds - removed_before),
            pa.py_buffer(kept_bytes),
        ]
        doc_starts = bucket.bounds[rows]
        return pa.table(
            {
                "doc_id": bucket.doc_ids,
                "n_bytes": np.diff(bucket.bounds),
                "spans": group_into_lists(
                    rows, len(docs), start=starts - doc_starts, end=ends - doc_starts
                ),
                "kept": pa.Array.from_buffers(
                    pa.large_binary(), len(docs), buffers
                ).cast(pa.binary()),
            }
        )

    @property
    def _anchor_bytes(self) -> int:
        return max(1, self.window // 2 - 1)

    @property
    def _width(self) -> int:
        """Segment width in bytes, aligned to 64-bit words. The sort costs least per window at about two windows' length."""
        return ceil(self.window * 2.2 / 8) * 8

    @property
    def _most_windows(self) -> int:
        return self._width - self.window

    @property
    def _piece_type(self) -> np.dtype:
        return np.dtype(
            [
                ("start", "u4"),
                ("windows", "u2"),
                ("bucket", "i4"),
                ("doc_id", "i8"),
                ("bytes", "u1", (self._width,)),
            ]
        )

    @property
    def _answer_type(self) -> np.dtype:
        return np.dtype([("start", "u4"), ("repeated", "?", (self._most_windows,))])

    def _pieces(self, bucket: _DocumentBucket) -> _Pieces:
        """Group consecutive windows with the same anchor into segments, skipping those that cross a document boundary."""
        num_windows = max(0, len(bucket.data) - self.window + 1)
        is_boundary = np.zeros(len(bucket.data) + 1, bool)
        is_boundary[bucket.bounds] = is_boundary[
            np.maximum(0, bucket.bounds - self.window + 1)
        ] = True
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for offset in range(0, num_windows, _HASH_BATCH_SIZE):
            minimizers = self._lowest_hashes(
                bucket.data[offset : offset + _HASH_BATCH_SIZE + self.window - 1]
            )
            run_starts = np.flatnonzero(
                np.append(True, minimizers[1:] != minimizers[:-1])
                | is_boundary[offset : offset + len(minimizers)]
            )
            starts.append(run_starts + offset)
            anchors.append(self._key(minimizers[run_starts]))
        starts = np.concatenate(starts)
        segments = _Pieces(
            starts, np.diff(starts, append=num_windows), np.concatenate(anchors)
        )
        within_doc = starts + self.window <= bucket.bounds[bucket.row_at(starts) + 1]
        return _split_segments(segments.take(within_doc), self._most_windows)

    def _key(self, hashes: np.ndarray) -> np.ndarray:
        """Pack a shard into the high 32 bits and a shard-local key into the low 32. Collisions only add work."""
        hashes = splitmix64(hashes)
        return (hashes >> 32) * self.parts >> 32 << 32 | hashes & 2**32 - 1

    def _lowest_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return the minimizer of each window of ``data``: the minimum hash of its anchor-sized substrings."""
        size = self._anchor_bytes
        words = sliding_uint64(data) & (256 ** min(8, self._anchor_bytes) - 1)
        hashes = np.zeros(len(data) - size + 1, np.uint64)
        for offset in [*range(0, size - 8, 8), max(0, size - 8)]:
            hashes ^= hashes >> 29
            hashes += words[offset : offset + len(hashes)]
            hashes *= 0x9E3779B97F4A7C15
        covered = 1
        hashes_per_window = self.window - size + 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _joined(self, segments: _Pieces, shards: np.ndarray) -> _Pieces:
        """Merge adjacent segments with the same shard. Boundaries depend on the anchors, so copies split the same way."""
        is_run_start = segments.keys % _JOINED_PIECES == 0
        is_run_start[:1] = True
        is_run_start[1:] |= (
            segments.starts[1:] != (segments.starts + segments.windows)[:-1]
        ) | (shards[1:] != shards[:-1])
        window_counts = np.add.reduceat(segments.windows, np.flatnonzero(is_run_start))
        return _split_segments(
            _Pieces(segments.starts[is_run_start], window_counts, shards[is_run_start]),
            self._most_windows,
        )

    def _distinct(
        self, bucket: _DocumentBucket, segments: _Pieces
    ) -> tuple[_Pieces, np.ndarray, pa.Table]:
        """Deduplicate segments. Return the first occurrences, their bytes and a payload of aliases for the duplicates."""
        padded = np.concatenate([bucket.data, np.zeros(self._width, np.uint8)])
        strings = sliding_window_view(padded, self._width)[segments.starts]
        length_masks = (
            np.arange(self._width)
            < np.arange(self._most_windows + 1)[:, None] + self.window - 1
        )
        strings *= length_masks[segments.windows]
        codes, first_indices = _factorize_segments(strings, segments.windows)
        sources = segments.starts[first_indices[codes]]
        is_later_doc = bucket.id_at(segments.starts) > bucket.id_at(sources)
        aliases = _build_records(
            _ALIAS_DTYPE, segments.starts, sources, segments.windows, is_later_doc
        )
        aliases = aliases[segments.starts != sources]
        return (
            segments.take(first_indices),
            strings[first_indices],
            _pack_records(np.full(len(aliases), bucket.number), aliases, _ALIASES),
        )

    def _send(
        self, bucket: _DocumentBucket, segments: _Pieces, by_content: bool
    ) -> Iterator[pa.Table]:
        (starts, window_counts, keys), strings, aliases = self._distinct(
            bucket, segments
        )
        if by_content:
            for word in strings.view(np.uint64).T:
                keys = splitmix64(keys + word)
            keys = self._key(keys) >> 32
        records = _build_records(
            self._piece_type,
            starts,
            window_counts,
            bucket.number,
            bucket.id_at(starts),
            strings,
        )
        yield _pack_records(keys, records)
        yield aliases

    def _earliest_documents(
        self, strings: np.ndarray, window_counts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """For each window of each string, return the minimum doc id of any string that contains that window."""
        _, lcp, suffix_array = sort_suffixes(
            strings, window_counts + self.window - 1, self.scratch
        )
        # Suffixes shorter than a window are safe to drop: their common prefix with both neighbours is shorter too.
        has_full_window = (np.arange(self._width) < window_counts[:, None]).ravel()[
            suffix_array
        ]
        rows, columns = np.divmod(suffix_array[has_full_window], np.uint32(self._width))
        interval_starts = np.flatnonzero(lcp[has_full_window] < self.window)
        earliest_ids = np.full(
            (len(strings), self._most_windows), _NULL_ID_SENTINEL, order="F"
        )
        min_doc_ids = np.minimum.reduceat(doc_ids[rows], interval_starts)
        earliest_ids[rows, columns] = np.repeat(
            min_doc_ids, np.diff(interval_starts, append=len(rows))
        )
        return earliest_ids

    def _repeated_windows(
        self, bucket: _DocumentBucket, payloads: pa.Table
    ) -> np.ndarray:
        """Return a mask of the byte offsets in the bucket where a repeated window starts."""
        matches = _unpack_records(payloads, self._answer_type)
        aliases = _unpack_records(payloads, _ALIAS_DTYPE, _ALIASES)
        is_repeated = np.zeros(len(bucket.data), bool)
        for offset in range(self._most_windows):
            is_repeated[matches["start"][matches["repeated"][:, offset]] + offset] = (
                True
            )
        # Resolve aliases in two passes: an alias can point to a hot segment whose windows are aliases themselves.
        for offset in [*range(self._most_windows)] * 2:
            in_range = aliases["windows"] > offset
            starts, sources, is_later_doc = (
                aliases[name][in_range] for name in ("start", "source", "later")
            )
            is_repeated[starts + offset] = is_later_doc | is_repeated[sources + offset]
        return is_repeated


def _split_segments(segments: _Pieces, max_windows: int) -> _Pieces:
    parent_indices, chunk_indices = repeat_indices(-(-segments.windows // max_windows))
    starts, window_counts, keys = segments.take(parent_indices)
    return _Pieces(
        starts + chunk_indices * max_windows,
        np.minimum(window_counts - chunk_indices * max_windows, max_windows),
        keys,
    )


def _factorize_segments(
    strings: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode segments. Return their zero-based codes and the index of each code's first occurrence."""
    keys = np.column_stack(
        [strings, window_counts.astype(np.uint16).view(np.uint8).reshape(-1, 2)]
    )
    values = pa.Array.from_buffers(
        pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys.ravel())]
    )
    codes = values.dictionary_encode().indices.to_numpy()
    return codes, np.unique(codes, return_index=True)[1]


def _build_records(record_type: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), record_type)
    for name, values in zip(record_type.names, fields):
        records[name] = values
    return records


def _choose_byte_layout(record_type: np.dtype) -> str:
    """Return the byte layout that compresses best: row-major for text, column-major for numbers."""
    return "C" if "bytes" in record_type.names else "F"


def _pack_records(
    addresses: np.ndarray, records: np.ndarray, kind: int = _MAIN
) -> pa.Table:
    """Pack records into one compressed payload row per destination address."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    addresses = addresses[order].astype(np.int32)
    rows = records.view(np.uint8).reshape(-1, records.itemsize)
    group_starts = np.flatnonzero(np.diff(addresses, prepend=-1))
    chunks = (
        rows.take(order[start:stop], axis=0)
        for start, stop in pairwise([*group_starts, len(order)])
    )
    payloads = [
        pa.compress(
            chunk.tobytes(_choose_byte_layout(records.dtype)), "zstd", asbytes=True
        )
        for chunk in chunks
    ]
    sizes = np.diff(group_starts, append=len(order)) * records.itemsize
    return pa.table(
        [addresses[group_starts], [kind] * len(group_starts), sizes, payloads],
        schema=_PAYLOAD_ARROW_SCHEMA,
    )


def _unpack_records(
    payloads: pa.Table, record_type: np.dtype, kind: int = _MAIN
) -> np.ndarray:
    payloads = payloads.filter(pc.field("kind") == kind)
    sizes = payloads["size"].to_pylist()
    rows = np.empty(
        (sum(sizes) // record_type.itemsize, record_type.itemsize), np.uint8
    )
    offset = 0
    for size, payload in zip(sizes, payloads["records"]):
        chunk = np.frombuffer(
            pa.decompress(payload.as_buffer(), size, "zstd"), np.uint8
        )
        chunk = chunk.reshape(
            -1, record_type.itemsize, order=_choose_byte_layout(record_type)
        )
        rows[offset : offset + len(chunk)] = chunk
        offset += len(chunk)
    return rows.ravel().view(record_type)
