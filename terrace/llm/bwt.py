"""Suffix sorting for many short strings, built column by column with sequential file I/O.

Implements the BCR algorithm of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) array of
Cox, Garofalo, Rosone and Sciortino (2016). Each pass inserts one more symbol of every string, right to left.
It streams the previous pass's Burrows-Wheeler transform (BWT) and LCP array from a file, merges in the new
suffixes, and computes the insert positions for the next pass. Suffixes are never compared directly. Apart from
the strings, a pass holds only a few integers per string and one file block in memory. Finally, the suffix
array is recovered by traversing the BWT backwards with the LF mapping.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

# A block is ordered by symbol with a single sort of packed 32-bit keys: symbol, position and an is-new flag.
_POSITION_BITS = 23
_FIRST_KEYS = np.arange(256, dtype=np.uint32) << (_POSITION_BITS + 1)


class SortedSuffixes(NamedTuple):
    """One entry per suffix of every string, in sorted order with the empty suffixes first."""

    symbols: (
        np.ndarray
    )  # BWT: the symbol preceding the suffix, or 0 if the suffix is the whole string.
    common: (
        np.ndarray
    )  # LCP array: the length of the prefix shared with the previous suffix.
    cells: (
        np.ndarray
    )  # Suffix array: the start offset of the suffix in the flattened string matrix.


class _Block(NamedTuple):
    """Consecutive entries of a pass, with the positions and suffix offsets of the newly inserted ones."""

    symbols: np.ndarray
    common: np.ndarray
    new_places: np.ndarray
    new_cells: np.ndarray


class _Insertion(NamedTuple):
    """The inserts and LCP updates of one pass, sorted by output position."""

    places: np.ndarray
    cells: np.ndarray
    changed_places: np.ndarray
    changed_common: np.ndarray


def sort_suffixes(
    strings: np.ndarray, lengths: np.ndarray, scratch_uri: str, block_size: int = 2**17
) -> SortedSuffixes:
    """Sort the suffixes of a byte matrix with one string per row, zero-padded past the longest string.

    Intermediate files are written to a temporary directory under ``scratch_uri``, which is deleted afterwards.
    """
    width = strings.shape[1]
    longest_first = np.argsort(-lengths.astype(np.int64), kind="stable")
    end_offsets = longest_first * width + lengths[longest_first]
    active_counts = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
    insertion = _Insertion(*[np.zeros(0, np.int64)] * 4)
    num_started = size = 0
    final_blocks = [(np.zeros(0, np.uint8), np.zeros(0, np.min_scalar_type(width)))]
    with _Files.within(scratch_uri) as files:
        for column in reversed(range(len(active_counts))):
            num_active = int(active_counts[column])
            insertion = _add_empty_suffixes(
                insertion, num_started, end_offsets[num_started:num_active]
            )
            num_started, size, extender = (
                num_active,
                size + num_active,
                _SuffixExtender(min(block_size, size + num_active)),
            )
            with files.next_pass() as (source, sink):
                for block in _merge_insertion(
                    source, sink, insertion, strings, size, block_size
                ):
                    if column:
                        extender.read(block)
                    else:
                        final_blocks.append(block[:2])
            if column:
                insertion = extender.result()
    symbols, lcp = map(np.concatenate, zip(*final_blocks))
    return SortedSuffixes(
        symbols,
        lcp,
        _trace_suffix_cells(
            symbols, insertion.places, end_offsets, active_counts, block_size
        ),
    )


def _add_empty_suffixes(
    insertion: _Insertion, num_started: int, end_offsets: np.ndarray
) -> _Insertion:
    """Add the empty suffixes of strings that start in this pass, and shift other positions past all empty suffixes."""
    num_active = num_started + len(end_offsets)
    positions = np.arange(num_started, num_active)
    return _Insertion(
        np.concatenate([positions, insertion.places + num_active]),
        np.concatenate([end_offsets, insertion.cells]),
        np.concatenate([positions, insertion.changed_places + num_active]),
        np.concatenate([np.zeros_like(positions), insertion.changed_common]),
    )


def _merge_insertion(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    insertion: _Insertion,
    strings: np.ndarray,
    size: int,
    block_size: int,
) -> Iterator[_Block]:
    """Merge ``insertion`` into the previous pass's entries, each packed as ``lcp << 8 | symbol``."""
    lcp_dtype = np.min_scalar_type(strings.shape[1])
    entry_dtype = np.dtype(f"u{2 * lcp_dtype.itemsize}")
    for start in range(0, size, block_size):
        stop = min(start + block_size, size)
        inserts = slice(*np.searchsorted(insertion.places, [start, stop]))
        updates = slice(*np.searchsorted(insertion.changed_places, [start, stop]))
        positions = insertion.places[inserts] - start
        suffix_offsets = insertion.cells[inserts]
        entries = np.empty(stop - start, entry_dtype)
        is_existing = np.ones(stop - start, bool)
        is_existing[positions] = False
        entries[is_existing] = np.frombuffer(
            source.read((len(entries) - len(positions)) * entries.itemsize), entry_dtype
        )
        entries[positions] = strings.take(suffix_offsets - 1)
        update_positions = insertion.changed_places[updates] - start
        entries[update_positions] = (
            insertion.changed_common[updates] << 8
            | entries.take(update_positions) & 0xFF
        )
        sink.write(entries)
        yield _Block(
            entries.astype(np.uint8),
            (entries >> 8).astype(lcp_dtype),
            positions,
            suffix_offsets,
        )


def _trace_suffix_cells(
    symbols: np.ndarray,
    terminal_positions: np.ndarray,
    end_offsets: np.ndarray,
    active_counts: np.ndarray,
    block_size: int,
) -> np.ndarray:
    """Recover the suffix array by following the LF mapping from each string's empty suffix.

    The entries at ``terminal_positions`` are whole strings and cannot be extended.
    """
    is_extensible = np.ones(len(symbols), bool)
    is_extensible[terminal_positions] = False
    blocks = [
        slice(start, start + block_size) for start in range(0, len(symbols), block_size)
    ]
    counts = np.reshape(
        [
            np.bincount(symbols[block][is_extensible[block]], minlength=256)
            for block in blocks
        ],
        (-1, 256),
    )
    bucket_starts = len(end_offsets) + np.cumsum(counts.T).reshape(256, -1).T - counts
    lf_mapping = np.empty(len(symbols), np.min_scalar_type(len(symbols)))
    for block, count, bucket_start in zip(blocks, counts, bucket_starts):
        positions = block.start + np.flatnonzero(is_extensible[block])
        shifts = np.repeat(bucket_start - np.cumsum(count) + count, count)
        lf_mapping[positions[np.argsort(symbols[positions], kind="stable")]] = (
            shifts + np.arange(len(positions))
        )

    suffix_array = np.empty(
        len(symbols), np.min_scalar_type(end_offsets.max(initial=0))
    )
    positions = np.arange(len(end_offsets))
    for length, count in enumerate(active_counts):
        suffix_array[positions[:count]] = end_offsets[:count] - length
        positions = lf_mapping[positions[:count]]
    return suffix_array


class _SuffixExtender:
    """Computes the next pass's insertion while streaming the blocks of the current pass.

    A suffix preceded by symbol ``c`` is extended to the position given by the rank of that ``c`` in the
    BWT. The LCP of two adjacent extended suffixes is one plus the minimum LCP between their two
    occurrences of ``c``. It only changes next to a newly inserted suffix.
    """

    def __init__(self, block_size: int):
        self._place_keys = np.arange(block_size, dtype=np.uint32) << 1
        self._cell_at = np.empty(block_size, np.int64)
        self._counts = np.zeros(256, np.int64)
        self._least_since_last = np.full(256, -1)
        self._last_was_new = np.zeros(256, bool)
        self._found: list[tuple[np.ndarray, ...]] = []

    def read(self, block: _Block) -> None:
        """Accumulate the symbol ranks and LCP updates of the next block."""
        keys = np.left_shift(block.symbols, _POSITION_BITS + 1, dtype=np.uint32)
        keys |= self._place_keys[: len(keys)]
        keys[block.new_places] |= 1
        keys.sort()
        bucket_starts = np.searchsorted(keys, _FIRST_KEYS)
        counts = np.diff(bucket_starts, append=len(keys))
        present_symbols = np.flatnonzero(counts)
        is_new = (keys.astype(np.uint8) & 1).view(bool)
        follows_new = np.roll(is_new, 1)
        follows_new[bucket_starts[present_symbols]] = self._last_was_new[
            present_symbols
        ]

        def unpack_positions(indices: np.ndarray) -> np.ndarray:
            return (keys.take(indices) >> 1 & 2**_POSITION_BITS - 1).astype(np.int64)

        affected = np.flatnonzero(is_new | follows_new)
        positions = unpack_positions(affected)
        affected_is_new = is_new.take(affected)
        symbols = block.symbols.take(positions)
        ranks = affected - bucket_starts.take(symbols)
        first_occurrences = np.flatnonzero(ranks == 0)
        starts = unpack_positions(affected - 1) + 1
        starts[first_occurrences] = 0
        min_lcp = _range_min(block.common, starts, positions + 1)
        min_lcp[first_occurrences] = np.minimum(
            min_lcp[first_occurrences],
            self._least_since_last[symbols[first_occurrences]],
        )
        self._cell_at[block.new_places] = block.new_cells
        self._found.append(
            (
                symbols,
                ranks + self._counts.take(symbols),
                min_lcp + 1,
                affected_is_new,
                self._cell_at.take(positions),
            )
        )

        last_occurrences = bucket_starts[present_symbols] + counts[present_symbols] - 1
        self._least_since_last = np.minimum(self._least_since_last, block.common.min())
        self._least_since_last[present_symbols] = _range_min(
            block.common, unpack_positions(last_occurrences) + 1, len(keys)
        )
        self._last_was_new[present_symbols] = is_new[last_occurrences]
        self._counts += counts

    def result(self) -> _Insertion:
        """Return the next pass's insertion, with positions relative to the end of the empty suffixes."""
        symbols, ranks, lcp, is_new, suffix_offsets = map(
            np.concatenate, zip(*self._found)
        )
        positions = (np.cumsum(self._counts) - self._counts).take(symbols) + ranks
        order = np.argsort(symbols, kind="stable")
        inserted = order[is_new[order]]
        return _Insertion(
            positions[inserted],
            suffix_offsets[inserted] - 1,
            positions[order],
            lcp[order],
        )


def _range_min(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray | int
) -> np.ndarray:
    """Return the minimum of each range. An empty range at the end of the array yields the dtype's maximum."""
    padded = np.append(values, values.dtype.type(np.iinfo(values.dtype).max))
    # Reverse the ranges, since reduceat also scans from each stop to the next start if that lies ahead.
    bounds = np.empty(2 * len(starts), np.int64)
    bounds[-2::-2], bounds[::-2] = starts, stops
    return np.minimum.reduceat(padded, bounds)[::2][::-1].astype(np.int32)


class _Files:
    """Manages the latest pass's spill file in a directory private to this task attempt."""

    def __init__(self, filesystem: fs.FileSystem, folder: str):
        self._system, self._folder = filesystem, folder
        self._passes = 0

    @classmethod
    @contextmanager
    def within(cls, scratch_uri: str) -> Iterator["_Files"]:
        """Create a temporary directory under a Hadoop-style URI and delete it on exit."""
        filesystem, parent = fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", scratch_uri), safe=":/@")
        )
        folder = f"{parent}/suffixes-{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        try:
            yield cls(filesystem, folder)
        finally:
            filesystem.delete_dir(folder)

    @contextmanager
    def next_pass(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        """Yield an input stream for the latest file and an output stream for the file that replaces it."""
        input_path, output_path = (
            f"{self._folder}/pass-{self._passes + step}" for step in (0, 1)
        )
        source = (
            self._system.open_input_stream(input_path)
            if self._passes
            else pa.BufferReader(b"")
        )
        with source, self._system.open_output_stream(output_path) as sink:
            yield source, sink
        if self._passes:
            self._system.delete_file(input_path)
        self._passes += 1
