"""Test the array helpers and token hashing against pure Python reference implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import make_shingles, split_on_whitespace
from themetide.llm import parcels
from themetide.llm.arrays import RaggedArray, sizes_to_offsets
from themetide.llm.batches import iter_chunks
from themetide.llm.words import (
    hash_alphanumeric_tokens,
    shingles,
    hash_whitespace_tokens,
)

TEXTS = st.lists(st.text("aAbÉé\0.\xa0 \t\n\v\f\r\x1c¿…😀", max_size=60), max_size=6)


def assert_same_words(hashes: RaggedArray, expected: list[list[str]]):
    assert hashes.sizes().tolist() == [len(words) for words in expected]
    pairs = set(
        zip(hashes.values.tolist(), (word for words in expected for word in words))
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert_same_words(
        hash_whitespace_tokens(sliced), [split_on_whitespace(text) for text in texts]
    )
    assert_same_words(
        hash_alphanumeric_tokens(sliced),
        [re.findall(r"\w+", text.lower()) for text in texts],
    )


def test_long_token_hash_depends_on_every_byte():
    word = "abcdefgh" * 40
    variants = [
        word,
        word + "\0",
        word[8:],
        *(word[:i] + "z" + word[i + 1 :] for i in range(len(word))),
    ]
    assert len(set(hash_whitespace_tokens(pa.array(variants)).values)) == len(variants)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlaps_match_reference(texts, width):
    shingle_sets = shingles(
        hash_whitespace_tokens(pa.array(texts, pa.string())), width
    ).distinct()
    expected = [make_shingles(split_on_whitespace(text), width) for text in texts]
    overlaps = [
        len(np.intersect1d(shingle_sets[a], shingle_sets[b]))
        for a in range(len(texts))
        for b in range(len(texts))
    ]
    assert overlaps == [len(a & b) for a in expected for b in expected]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 4), max_size=5), max_size=6))
def test_ragged_array_sums_and_counts_values_per_row(values):
    ragged = RaggedArray.from_arrow(pa.array(values, pa.list_(pa.int64())))
    distinct, counts = ragged.counted()
    assert ragged.reduce().tolist() == [sum(row_values) for row_values in values]
    actual = [
        dict(zip(distinct[row], distinct.holding(counts)[row]))
        for row in range(len(values))
    ]
    assert actual == [Counter(row_values) for row_values in values]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(*[st.integers(0, 2**64 - 1)] * 3), min_size=1, max_size=5
        ).map(sorted),
        max_size=4,
    )
)
def test_pack_and_unpack_blocks_round_trip(groups):
    columns = (
        np.array([row for rows in groups for row in rows], np.uint64).reshape(-1, 3).T
    )
    sizes = np.array([len(rows) for rows in groups], np.int64)
    assert np.array_equal(
        parcels.unpack_blocks(
            parcels.pack_blocks(columns, sizes_to_offsets(sizes)), sizes, 3
        ),
        columns.T,
    )


def test_chunks_are_bounded_without_splitting_texts():
    texts = ["x" * 5000, *[""] * 40, "y" * 700, "z"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], 2048)
    ]
    assert sum(chunks, []) == texts
    assert max(map(len, chunks)) <= 8
