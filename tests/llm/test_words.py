"""Test the vectorised tokeniser against a reference regular expression."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from terrace.llm.batches import iter_slices
from terrace.llm.words import WordBatch

TEXTS_STRATEGY = st.lists(st.text("abAB1éÉ中𝄞 \n.-\u00a0“。", max_size=40), max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_tokens_hashes_and_offsets_are_consistent_with_regex(texts):
    batch = WordBatch(pa.array(texts, pa.string()))
    matches = [
        (index, match)
        for index, text in enumerate(texts)
        for match in re.finditer("[abAB1éÉ中𝄞]+", text)
    ]
    tokens = batch.spelled(0, len(batch))
    token_indices = np.arange(len(batch))
    assert tokens == [match[0].lower().encode() for _, match in matches]
    assert batch.texts.tolist() == [index for index, _ in matches]
    assert list(zip(*batch.offsets(token_indices, token_indices + 1))) == [
        match.span() for _, match in matches
    ]
    assert (
        len(set(tokens))
        == len(set(batch.hashes))
        == len(set(zip(tokens, batch.hashes)))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(WordBatch(pa.array(variants)).hashes)) == 100


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 50))
def test_iter_slices_preserves_all_texts(texts, slice_size):
    assert [
        text
        for chunk in iter_slices(pa.array(texts, pa.string()), slice_size)
        for text in chunk.to_pylist()
    ] == texts
