"""Byte-level BPE encoding and decoding over Arrow batches using the ``tokenizers`` library. Requires no shuffle.

The library operates on characters, so each byte is mapped to a printable character and decoding inverts the mapping.
A token may contain a partial UTF-8 character, so token bytes are concatenated before being decoded as text.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from themetide.errors import MissingInput
from themetide.llm.arrays import RaggedArray, sizes_to_offsets
from themetide.llm.batches import Columns, iter_chunks, map_batches
from themetide.llm.corpus import require, select_texts

# Printable bytes map to themselves in a byte-level vocabulary. The rest map to code points starting at 256.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_BYTE_TO_CHAR = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}

_CHUNK_BYTES = 2 << 20
_REMEMBERED_WORDS = 300_000
_WORDS_PER_CALL = 512
_ROWS_PER_DECODE = 512


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Resolve a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder or not Path(folder, name).is_file():
        raise MissingInput(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and the bytes of each token id. Loaded once and serialised with the job."""

    definition: str
    token_bytes: RaggedArray

    @classmethod
    def from_ranks(cls, path: str | Path) -> Self:
        """Load a file with one base64 token and rank per line. Merges are ordered by the rank of the merged token."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(_BYTE_TO_CHAR): int(rank)
            for token, rank in lines
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return cls._of(models.BPE(ranks, merges, ignore_merges=True))

    @classmethod
    def from_json(cls, path: str | Path) -> Self:
        """Load the BPE model from a ``tokenizer.json``. Special tokens are treated as ordinary text."""
        tokenizer = Tokenizer.from_file(str(path))
        require(
            isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel),
            f"{path} is not a plain byte-level BPE.",
        )
        return cls._of(tokenizer.model)

    @classmethod
    def _of(cls, model: models.Model) -> Self:
        tokenizer = Tokenizer(model)
        # Pre-tokenize into contractions and runs of letters, digits or symbols, each with its leading space.
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        vocab = tokenizer.get_vocab()
        require(
            vocab.keys() >= set(pre_tokenizers.ByteLevel.alphabet()),
            "The vocabulary must hold all 256 bytes.",
        )
        token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            token_bytes[token_id] = token.translate(_CHAR_TO_BYTE).encode("latin-1")
        return cls(tokenizer.to_str(), RaggedArray.of_bytes(pa.array(token_bytes)))

    def byte_bounds(self, ids: np.ndarray) -> np.ndarray:
        return sizes_to_offsets(self.token_bytes.sizes()[ids])

    def decode(self, tokens: RaggedArray) -> pa.Array:
        token_bytes = RaggedArray.of_bytes(
            self.token_bytes.to_binaries().take(tokens.values)
        )
        return RaggedArray(
            token_bytes.values, token_bytes.bounds[tokens.bounds]
        ).to_binaries()


def _split_at_spaces(texts: RaggedArray) -> RaggedArray:
    """Split before each space adjacent to a visible ASCII character. No token or lookahead crosses such a boundary."""
    data = texts.values
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    # Do not split before a trailing space: the following byte belongs to the next text.
    is_boundary[texts.bounds - 1] = False
    is_boundary[texts.bounds] = True
    return RaggedArray(data, np.flatnonzero(is_boundary))


class _CachingEncoder:
    """Word-by-word encoder with a bounded cache, so that cached words are tokenized only once."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark runs one task per core, so the library must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._words = pa.array([], pa.large_binary())
        self._tokens = RaggedArray(np.empty(0, np.int32), np.zeros(1, np.int64))

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        strings = words.cast(pa.large_string())
        id_batches = [np.empty(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                strings[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        return RaggedArray(
            ids,
            np.searchsorted(
                self._vocabulary.byte_bounds(ids), RaggedArray.of_bytes(words).bounds
            ),
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        words = _split_at_spaces(texts)
        cached_words = self._words[:_REMEMBERED_WORDS]
        dict_array = pa.concat_arrays(
            [cached_words, words.to_binaries()]
        ).dictionary_encode()
        bounds = self._tokens.bounds[: len(cached_words) + 1]
        new_tokens = self._encode_words(dict_array.dictionary[len(cached_words) :])
        ids = np.append(self._tokens.values[: bounds[-1]], new_tokens.values)
        self._words, self._tokens = dict_array.dictionary, RaggedArray(
            ids, np.append(bounds, bounds[-1] + new_tokens.bounds[1:])
        )

        word_tokens = RaggedArray.from_arrow(
            self._tokens.to_arrow().take(dict_array.indices[len(cached_words) :])
        )
        return RaggedArray(
            word_tokens.values,
            word_tokens.bounds[np.searchsorted(words.bounds, texts.bounds)],
        )


def _character_offsets(
    vocabulary: Vocabulary, texts: RaggedArray, tokens: RaggedArray
) -> Columns:
    char_offsets = sizes_to_offsets((texts.values & 0xC0) != 0x80)
    byte_bounds = vocabulary.byte_bounds(tokens.values)
    text_starts = np.repeat(char_offsets[texts.bounds[:-1]], tokens.sizes())
    starts = char_offsets[byte_bounds[:-1] + 1] - 1 - text_starts
    ends = char_offsets[byte_bounds[1:]] - text_starts
    return {
        "starts": tokens.holding(starts).to_arrow(),
        "ends": tokens.holding(ends).to_arrow(),
    }


def _encode_batches(
    vocabulary: Vocabulary,
    offsets: bool,
    decoded: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encoder = _CachingEncoder(vocabulary)
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        texts = RaggedArray.of_bytes(chunk["text"])
        tokens = encoder.encode(texts)
        columns = {"doc_id": chunk["doc_id"], "token_ids": tokens.to_arrow()}
        if offsets:
            columns |= _character_offsets(vocabulary, texts, tokens)
        if decoded:
            columns["decoded"] = vocabulary.decode(tokens)
        yield columns


def encode(
    docs: DataFrame, vocabulary: Vocabulary, offsets: bool = True, decoded: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``token_ids`` without special tokens.

    If ``offsets`` is set, ``starts`` and ``ends`` give each token's span in code points. A character split across
    tokens is included in each of their spans. If ``decoded`` is set, the ids are decoded back to bytes in the same
    pass for round-trip validation.

    Null and empty texts produce no tokens, duplicate rows are encoded identically, and rows with a null id are dropped.
    """
    schema = "doc_id bigint, token_ids array<int>"
    schema += ", starts array<int>, ends array<int>" if offsets else ""
    schema += ", decoded binary" if decoded else ""
    return map_batches(
        select_texts(docs),
        partial(_encode_batches, vocabulary, offsets, decoded),
        schema,
    )


def _decode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_DECODE):
            chunk = batch.slice(start, _ROWS_PER_DECODE)
            ids = chunk["token_ids"].flatten().fill_null(-1).to_numpy()
            tokens = RaggedArray(
                ids,
                sizes_to_offsets(
                    pc.list_value_length(chunk["token_ids"]).fill_null(0).to_numpy()
                ),
            )
            valid_tokens = tokens.where(
                (ids >= 0) & (ids < len(vocabulary.token_bytes))
            )
            decoded = vocabulary.decode(valid_tokens)
            yield {
                "doc_id": chunk["doc_id"],
                "decoded": decoded,
                "text": [data.decode(errors="replace") for data in decoded.to_pylist()],
                "n_unknown": tokens.sizes() - valid_tokens.sizes(),
            }


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id``, ``decoded`` (the exact bytes), ``text`` and ``n_unknown``.

    If a sequence starts or ends mid-character, ``text`` contains U+FFFD there. Null and out-of-vocabulary token ids are
    skipped and counted in ``n_unknown``. A null sequence is treated as empty.
    """
    df = tokens.where(col("doc_id").isNotNull())
    df = df.select(col("doc_id").cast("bigint"), col("token_ids").cast("array<int>"))
    schema = "doc_id bigint, decoded binary, text string, n_unknown bigint"
    return map_batches(df, partial(_decode_batches, vocabulary), schema)
