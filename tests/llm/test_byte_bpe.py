"""Tests for byte-level BPE: round trips and parity with full-text encoding in tiktoken and tokenizers."""

import base64
import hashlib
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal, query_rows
from tests.llm.texts import make_docs_df, generate_text, with_conflicting_columns
from themetide.errors import InvalidSettingError, MissingInput
from themetide.llm import byte_bpe, queries
from themetide.llm.arrays import RaggedArray
from themetide.llm.byte_bpe import Vocabulary, decode, encode, vocabulary_path

# Pre-tokenization regex that corresponds to the tiktoken rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a  ",
    "b",
    "we'll  see\r\n\n  x",
    "é è　 한국어 😀𠜎",
    "<|endoftext|>",
    "\0\x85 \xa0 1234",
    "a" * 3000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return byte_bpe._CachingEncoder(vocabulary)


@pytest.fixture(scope="module")
def tiktoken_ids():
    lines = map(
        bytes.split, vocabulary_path(queries.VOCABULARY_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_texts(encoder, texts):
    return encoder.encode(RaggedArray.of_bytes(pa.array(texts))).to_arrow().to_pylist()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text("aal's é1.\n\t\x1c\x85\xa0\u2003  ", max_size=20)
        | st.text(max_size=20),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tiktoken(encoder, tiktoken_ids, texts):
    assert encode_texts(encoder, texts) == list(map(tiktoken_ids, texts))


def test_unicode_pretokenization_matches_tiktoken(encoder, tiktoken_ids):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 41),
        *range(0xE000, sys.maxunicode, 101),
    ]
    texts = [
        f"a{chr(code_point)}'s {chr(code_point)} 1{chr(code_point)}  {chr(code_point)}"
        for code_point in code_points
    ]
    assert encode_texts(encoder, texts) == list(map(tiktoken_ids, texts))


def test_reencodes_words_after_cache_eviction(encoder, tiktoken_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_WORDS", 10)
    for text in (generate_text(seed, 100, 30) for seed in range(3)):
        assert encode_texts(encoder, [text]) == [tiktoken_ids(text)]


def test_sample_corpus_matches_tiktoken(spark, sample_folder, tiktoken_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = query_rows(sample_folder, "SELECT doc_id, text FROM documents")
    encoded = [(doc_id, text, tiktoken_ids(text)) for doc_id, text in docs]
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert_rows_equal(queries.token_digests(spark, sample_folder), expected)


def test_offsets_match_tokenizers_library(spark, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    rows = (
        encode(make_docs_df(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    actual = [(row.token_ids, list(zip(row.starts, row.ends))) for row in rows]
    assert actual == [
        (encoding.ids, encoding.offsets)
        for encoding in map(tokenizer.encode, EDGE_CASE_TEXTS)
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, small_batches):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, "twice"),
        (21, "twice"),
        (22, generate_text(1, 200_000, 5000)),
    ]
    decoded = decode(
        encode(make_docs_df(spark, [*rows, (None, "no id")]), vocabulary), vocabulary
    )
    assert_rows_equal(
        decoded,
        [(doc_id, (text or "").encode(), text or "", 0) for doc_id, text in rows],
    )


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # Deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert decode(encode(docs, vocabulary), vocabulary).first().text == "a\ufffdb"


def test_decode_handles_truncated_characters_and_unknown_ids(
    spark, vocabulary, tiktoken_ids
):
    ids = tiktoken_ids("a𠜎")
    rows = [(1, ids[:-1]), (2, [-1, None, *ids, 10**6]), (3, None), (None, ids)]
    tokens = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    ).drop("token_ids")
    decoded = decode(tokens.withColumnRenamed("ids", "token_ids"), vocabulary).drop(
        "decoded"
    )
    assert_rows_equal(decoded, [(1, "a\ufffd", 0), (2, "a𠜎", 3), (3, "", 0)])


def test_json_and_rank_vocabularies_produce_same_tokens():
    json_vocab = Vocabulary.from_json(vocabulary_path("byte_bpe_50k.json"))
    rank_vocab = Vocabulary.from_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    json_ids, rank_ids = (
        encode_texts(byte_bpe._CachingEncoder(vocab), EDGE_CASE_TEXTS)
        for vocab in (json_vocab, rank_vocab)
    )
    assert json_ids == rank_ids


def test_unsupported_tokenizer_or_missing_file_raises(tmp_path):
    with pytest.raises(InvalidSettingError):
        Vocabulary.from_json(vocabulary_path("word_bpe_49k.json"))
    with pytest.raises(MissingInput, match="TOKENIZER_DIR"):
        queries.load_default_vocabulary(str(tmp_path))


def test_empty_input(spark, vocabulary):
    assert decode(encode(make_docs_df(spark, []), vocabulary), vocabulary).isEmpty()
