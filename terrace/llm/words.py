"""Vectorized tokenization of a batch of texts into hashed words, with no per-word Python loop."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terrace.llm.batches import (
    repeat_indices,
    flatten_to_bytes,
    sliding_uint64,
    find_true_runs,
    splitmix64,
)

_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Non-ASCII whitespace and punctuation blocks, as UTF-8 (lead byte, min second byte, max second byte, length):
# U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
_SEPARATOR_BLOCKS = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)


class WordBatch:
    """The words of a batch of texts, flattened into one sequence. A word is a lowercased run of letters and digits.

    ``hashes``, ``sizes`` (in bytes) and ``texts`` (the index of the source text) have one entry per word.
    The words of text ``i`` range from ``bounds[i]`` to ``bounds[i + 1]``, exclusive.
    """

    def __init__(self, texts: pa.Array):
        padded_texts = pc.binary_join_element_wise(
            pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        self._data, self._byte_bounds = flatten_to_bytes(padded_texts)
        self._octets = sliding_uint64(self._data)
        self._starts, self._ends = find_true_runs(_word_byte_mask(self._data))
        self.sizes = self._ends - self._starts
        self.bounds = np.searchsorted(self._starts, self._byte_bounds)
        self.texts = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.hashes = self._hash()

    def __len__(self) -> int:
        return len(self.sizes)

    def follows(self) -> np.ndarray:
        """Return a mask of the words that have a preceding word in the same text."""
        return np.diff(self.texts, prepend=-1) == 0

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word, packed into an integer."""
        return (
            self._octets[self._starts] & _LOW_BYTE_MASKS[np.minimum(self.sizes, size)]
        )

    def suffixes(self, size: int) -> np.ndarray:
        """Return the last ``size`` bytes (at most 8) of each word, packed into an integer."""
        sizes = np.minimum(self.sizes, size)
        return self._octets[self._ends - sizes] & _LOW_BYTE_MASKS[sizes]

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """Return the bytes of each word in the range ``[start, stop)``."""
        data = memoryview(self._data)
        return [
            bytes(data[a:b])
            for a, b in zip(
                self._starts[start:stop].tolist(), self._ends[start:stop].tolist()
            )
        ]

    def offsets(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based start and exclusive end character offsets of each word range within its text."""
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [
                self._byte_bounds[self.texts[start]],
                self._starts[start],
                self._ends[stop - 1],
            ]
        )
        text_starts, char_starts, char_ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return char_starts - text_starts, char_ends - text_starts

    def _hash(self) -> np.ndarray:
        hashes = splitmix64(self.prefixes(8))
        long_words = np.flatnonzero(self.sizes > 8)
        parent_indices, chunk_indices = repeat_indices(
            (self.sizes[long_words] - 1) // 8
        )
        word_indices = long_words[parent_indices]
        offsets = 8 * (chunk_indices + 1)
        chunks = (
            self._octets[self._starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.sizes[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(chunks + splitmix64(offsets.astype(np.uint64))),
        )
        return hashes


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    is_word_byte = _IS_WORD_BYTE.take(data)
    lead_offsets = np.flatnonzero(data >= 0xC2)
    first_bytes = data[lead_offsets]
    second_bytes = data[lead_offsets + 1]
    for lead_byte, low, high, length in _SEPARATOR_BLOCKS:
        separator_offsets = lead_offsets[
            (first_bytes == lead_byte) & (second_bytes >= low) & (second_bytes <= high)
        ]
        is_word_byte[separator_offsets[:, None] + np.arange(length)] = False
    return is_word_byte
