"""Helpers for processing Arrow text batches with NumPy inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Intermediate arrays are many times larger than the input text. This slice size keeps them in the CPU cache.
SLICE_BYTES = 2**18


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: str | Column
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF.

    The kernel receives small batches of complete, valid UTF-8 strings, with nulls replaced by empty strings.
    """

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(batch) for batch in iter_slices(texts)])

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on its result.
    kernel_udf = arrow_udf(apply_kernel, return_type).asNondeterministic()
    return kernel_udf(make_valid_utf8(coalesce(text, lit(""))))


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_bytes`` bytes, without splitting any string."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    split_indices = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_bytes)) + 1
    )
    return (
        texts.slice(start, stop - start)
        for start, stop in pairwise([0, *split_indices, len(texts)])
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets, from 0 to the total length."""
    _, offsets_buffer, data_buffer = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each offset in ``data`` as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based position in its group."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices))
        - (np.cumsum(counts, dtype=np.int64) - counts)[parent_indices],
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def group_into_lists(
    parent_indices: np.ndarray, count: int, **fields: np.ndarray
) -> pa.ListArray:
    """Group records into ``count`` lists of structs. The records must already be sorted by ``parent_indices``."""
    records = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32), records
    )
