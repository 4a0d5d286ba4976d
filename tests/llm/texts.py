"""Synthetic test documents and pure Python reference implementations of the operators' tokenisation."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.markets import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "kept keep_id group_size content checksum row run component_id n_shingles group score label evidence host path "
    "words size start position item similarity token_ids decoded n_lines text_hash message parent template rule a.b"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(*(lit(name).alias(name) for name in CONFLICTING_COLUMNS), "*")


def make_docs_df(spark, rows) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that operators must ignore despite name collisions."""
    return with_conflicting_columns(
        make_df(spark, list(rows), "doc_id bigint, text string")
    )


def make_labels_df(spark, rows) -> DataFrame:
    return make_df(spark, list(rows), "doc_id bigint, label int")


def generate_words(seed: int, n_words: int, vocab_size: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return [
        "w" + word_id.translate(str.maketrans(string.digits, "aeioulmnrs"))
        for word_id in word_ids
    ]


def generate_text(seed: int, n_words: int, vocab_size: int = 100_000) -> str:
    return " ".join(generate_words(seed, n_words, vocab_size))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def make_shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }
