"""Tests for the Kneser-Ney n-gram model against a pure-Python reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal, collect_rows, query_rows
from tests.llm.texts import make_docs_df, generate_text, split_on_whitespace
from themetide.llm import language_model, queries
from themetide.llm.hash_arrays import ShardedHashTable
from themetide.llm.language_model import NgramSettings, fit_ngram_model

# Tokens never contain spaces, so these sentinels cannot collide with a real token.
START, END = " start", " end"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            token for text in texts for token in [*split_on_whitespace(text), END]
        )
        counts, self.followers, self.discounts = (
            Counter(ngram for text in texts for ngram in self.grams(text)),
            {},
            {},
        )
        for n in range(order, 0, -1):
            self.discounts[n] = self.estimate_discounts(Counter(counts.values()))
            counts_by_context = defaultdict(dict)
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            for context, next_counts in counts_by_context.items():
                discount_mass = sum(
                    self.discounts[n][min(count, 3)] for count in next_counts.values()
                )
                self.followers[context] = (
                    next_counts,
                    sum(next_counts.values()),
                    discount_mass,
                )
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate_discounts(n):
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                0,
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts[1:]) > 0:
                return discounts
        return [0, 0.5, 1.0, 1.5]

    def grams(self, text):
        tokens = [*[START] * (self.order - 1), *split_on_whitespace(text), END]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        if ngram[:-1] not in self.followers:
            return lower_order_prob
        next_counts, total, discount_mass = self.followers[ngram[:-1]]
        count = next_counts.get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def rows(self, docs):
        total = self.words.total()
        for doc_id, text in docs:
            counts = [self.words[token] for token in [*split_on_whitespace(text), END]]
            unigram_log_prob = math.fsum(
                math.log10((count + 0.1) / (total + 0.1 * (len(self.words) + 1)))
                for count in counts
            )
            log_prob = math.fsum(
                math.log10(self.chance(ngram)) for ngram in self.grams(text)
            )
            yield doc_id, len(counts), sum(
                map(bool, counts)
            ), total, unigram_log_prob, log_prob, 10 ** (-log_prob / len(counts))


def test_matches_reference_and_beats_unigram_baseline_on_held_out_docs(
    spark, sample_folder
):
    docs = query_rows(sample_folder, "SELECT doc_id, text FROM documents")
    train_texts = {
        doc_id: text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 10
    }
    actual = collect_rows(queries.language_model_scores(spark, sample_folder))
    assert_rows_equal(
        [(row[0], *row[2:]) for row in actual],
        list(ReferenceNgramModel(train_texts.values(), 3).rows(docs)),
    )
    assert {row[0] for row in actual if not row[1]} == train_texts.keys()
    unigram_log_prob, log_prob = np.sum([row[5:7] for row in actual if row[1]], axis=0)
    assert log_prob > unigram_log_prob


@pytest.mark.parametrize("order", [1, 2, 4])
def test_edge_case_rows_across_many_shards(spark, small_batches, order):
    train_rows = [(doc_id, generate_text(doc_id, doc_id, 12)) for doc_id in range(40)]
    train_rows += [
        (50, None),
        (51, " \n"),
        (52, "É é A a"),
        (52, "É é A a"),
        (53, generate_text(1, 3000, 30)),
    ]
    eval_rows = [
        *train_rows,
        (60, "never seen wa we"),
        (61, generate_text(2, 100_000, 40)),
    ]
    model = fit_ngram_model(
        make_docs_df(spark, [*train_rows, (None, "no id")]),
        NgramSettings(order, piece_bytes=1000),
    )
    expected = ReferenceNgramModel([text for _, text in train_rows], order).rows(
        eval_rows
    )
    assert model.vocabulary.n_shards > 10
    assert_rows_equal(
        model.score(make_docs_df(spark, [*eval_rows, (None, "no id")])), list(expected)
    )


def test_next_token_probabilities_sum_to_one(spark):
    texts = [generate_text(seed, 30, 9) for seed in range(30)]
    model = fit_ngram_model(make_docs_df(spark, enumerate(texts)))
    for context in ([], ["wa"], ["wa", "we"], ["unknown", "we"], ["we", "unknown"]):
        next_words = [*{word for text in texts for word in text.split()}, "unknown", ""]
        continuations = pa.array(" ".join([*context, word]) for word in next_words)
        token_ids, _ = language_model._look_up_words(model.vocabulary, continuations)
        assert model._chances(token_ids)[
            token_ids.bounds[:-1] + len(context)
        ].sum() == pytest.approx(1)


def test_fetches_model_via_spark_when_storage_is_not_mounted(spark, monkeypatch):
    monkeypatch.setattr(ShardedHashTable, "_is_mounted", False)
    rows = [(doc_id, generate_text(doc_id, 20, 9)) for doc_id in range(5)]
    expected = ReferenceNgramModel([text for _, text in rows], 3).rows(rows)
    assert_rows_equal(
        fit_ngram_model(make_docs_df(spark, rows)).score(make_docs_df(spark, rows)),
        list(expected),
    )


def test_empty_input(spark):
    model = fit_ngram_model(make_docs_df(spark, []))
    assert model.score(make_docs_df(spark, [])).isEmpty()
    assert_rows_equal(
        model.score(make_docs_df(spark, [(1, "a b")])), [(1, 3, 0, 0, 0.0, 0.0, 1.0)]
    )


@pytest.mark.parametrize("key_bits", [32, 64])
@pytest.mark.parametrize("n_hashes", [0, 1, 20_000])
def test_hash_table_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, key_bits, n_hashes
):
    hashes = np.random.default_rng(1).integers(
        0, 2**64, 20_000 + n_hashes, dtype=np.uint64
    )
    stored_keys = np.sort(hashes[:n_hashes])
    table = ShardedHashTable((tmp_path / "a b é").as_uri(), 3, 2, key_bits)
    for shard in [0, 1, 2, 2]:
        shard_keys = stored_keys[stored_keys % 3 == shard]
        table.write_shard(
            shard, shard_keys, np.stack([shard_keys % 1000 + 1, shard_keys % 7])
        )
    assert np.array_equal(
        table.look_up(hashes),
        np.stack([hashes % 1000 + 1, hashes % 7]) * np.isin(hashes, stored_keys),
    )
