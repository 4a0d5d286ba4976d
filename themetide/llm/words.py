"""Compute 64-bit hashes of tokens and token shingles directly from the bytes of a batch of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from themetide.llm.arrays import (
    GOLDEN,
    RaggedArray,
    sizes_to_offsets,
    mix,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)

# UTF-8 prefix and byte length for Latin-1 symbols, general punctuation and symbols, and emoji.
_UTF8_SYMBOL_PREFIXES = ((b"\xc2", 2), (b"\xe2", 3), (b"\xf0\x9f", 4))


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    mask = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    for prefix, length in _UTF8_SYMBOL_PREFIXES:
        starts = np.flatnonzero(data == prefix[0])
        starts = starts[data[starts + len(prefix) - 1] == prefix[-1]]
        mask[starts[:, None] + np.arange(length)] = False
    return mask


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span in full, in 8-byte chunks. Most tokens fit in the first chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = (
        mix(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )

    long_spans = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_chunks)
    offset = 8 * concat_ranges(1, n_chunks)
    chunks = (
        uint64_view[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long_spans] += RaggedArray(
        mix(mix(chunks) + offset.astype(np.uint64)), sizes_to_offsets(n_chunks)
    ).reduce()
    return mix(hashes)


def _hash_tokens(
    texts: pa.Array, is_token_byte: Callable[[np.ndarray], np.ndarray]
) -> RaggedArray:
    # Append a space to each text so that a token cannot span two texts.
    padded = RaggedArray.of_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )
    boundaries = np.flatnonzero(np.diff(is_token_byte(padded.values), prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return RaggedArray(
        _hash_spans(padded.values, starts, ends - starts),
        np.searchsorted(starts, padded.bounds),
    )


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Lowercase A-Z, split on ASCII whitespace and hash each token, including its punctuation."""
    return _hash_tokens(pc.ascii_lower(texts), _is_non_whitespace)


def hash_alphanumeric_tokens(texts: pa.Array) -> RaggedArray:
    """Lowercase the texts and hash each run of letters and digits, in any script."""
    return _hash_tokens(pc.utf8_lower(texts), _is_alphanumeric)


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every window of ``width`` words. A shorter text yields one shingle, and a text with no words yields none."""
    n_words = words.sizes()
    # Zero-pad each text so that a short one still fills a shingle.
    starts = sizes_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words.values
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes *= GOLDEN
        hashes += padded[offset : offset + len(hashes)]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return RaggedArray(
        mix(hashes[concat_ranges(starts[:-1], n_shingles)]),
        sizes_to_offsets(n_shingles),
    )
