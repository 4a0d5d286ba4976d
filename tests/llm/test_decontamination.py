"""Tests for benchmark decontamination: injected leaks, Hamming join recall, and parity with a Python reference."""

import random
import re

import pytest

from tests.comparing import assert_rows_equal, collect_rows, query_rows
from tests.llm.texts import (
    make_docs_df,
    generate_words,
    generate_text,
    make_shingles,
    with_conflicting_columns,
)
from tests.markets import make_df
from themetide.llm import queries
from themetide.llm.decontamination import (
    LeakSettings,
    summarise_contamination,
    find_leaks,
    join_within_hamming_radius,
)

BENCHMARK_ITEM_WORDS = generate_words(1, 44)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, list(rows), "item_id bigint, text string")
    )


def test_sample_corpus_matches_reference_without_udfs_or_cross_joins(
    spark, sample_folder, capsys
):
    def load_shingles(sql):
        return [
            (key, make_shingles(re.findall(r"\w+", text.upper())))
            for key, text, *_ in query_rows(sample_folder, sql)
        ]

    items = [shingles for _, shingles in load_shingles("FROM benchmark")]
    docs = load_shingles("FROM documents")
    leak_counts = [
        (doc_id, sum(len(shingles & item) >= 0.75 * len(item) for item in items))
        for doc_id, shingles in docs
    ]
    actual = queries.benchmark_leaks(spark, sample_folder)
    assert any(count for _, count in leak_counts)
    assert_rows_equal(
        actual.drop("similarity"),
        [(doc_id, count > 0, count) for doc_id, count in leak_counts],
    )
    actual.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "settings",
    [LeakSettings(), LeakSettings(broadcast_rows=0)],
    ids=["broadcast", "shuffled"],
)
def test_detects_injected_leaks_among_edge_case_rows(spark, settings):
    item_text = " ".join(BENCHMARK_ITEM_WORDS)
    edited_text = " ".join(
        [*BENCHMARK_ITEM_WORDS[:20], "changed", *BENCHMARK_ITEM_WORDS[21:]]
    )
    contaminated = {
        1: (
            f"{generate_text(2, 7)} {item_text} {generate_text(3, 9)} {item_text}",
            1.0,
            7,
        ),
        2: (",\n".join(BENCHMARK_ITEM_WORDS).upper(), 1.0, 0),
        3: (f"{generate_text(4, 3)} {edited_text} {generate_text(5, 3)}", 0.875, 3),
        4: (" ".join(BENCHMARK_ITEM_WORDS[:40]), 0.9, 0),
        5: (f"{generate_text(6, 200_000)} {item_text}", 1.0, 200_000),
    }
    rows = [(doc_id, text) for doc_id, (text, _, _) in contaminated.items()] + [
        (2, contaminated[2][0]),
        (3, "another text"),
    ]
    rows += [
        (10, None),
        (11, ""),
        (12, "too short"),
        (13, " ".join(reversed(BENCHMARK_ITEM_WORDS))),
        (None, item_text),
    ]
    rows += [
        (
            14,
            f"{' '.join(BENCHMARK_ITEM_WORDS[:30])} {generate_text(7, 50)} {' '.join(BENCHMARK_ITEM_WORDS[26:])}",
        )
    ]
    items = make_benchmark_df(
        spark,
        [
            (7, item_text),
            (7, item_text),
            (8, None),
            (9, "too short"),
            (None, generate_text(6, 20)),
        ],
    )
    leaks = find_leaks(make_docs_df(spark, rows), items, settings).drop("distance")
    assert_rows_equal(
        leaks,
        [
            (doc_id, 7, similarity, start, 44)
            for doc_id, (_, similarity, start) in contaminated.items()
        ],
    )


def test_ignores_boilerplate_shared_by_all_items(spark):
    template = generate_text(1, 40)
    items = [
        (item_id, f"{template} {generate_text(item_id, 6)}")
        for item_id in range(10, 60)
    ]
    docs = make_docs_df(
        spark, [(1, f"{template} {generate_text(99, 6)}"), (2, items[0][1])]
    )
    assert_rows_equal(
        find_leaks(docs, make_benchmark_df(spark, items)).select("doc_id", "item_id"),
        [(2, 10)],
    )


@pytest.mark.parametrize("radius, n_blocks", [(17, 6), (3, 4)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, n_blocks):
    def to_int64(bits):
        return bits - (bits >> 63 << 64)

    rng = random.Random(1)
    items = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius - 2 + i % 5))
        for i in range(2000)
    ]
    windows = [items[i % 20] ^ mask for i, mask in enumerate(flip_masks)]
    actual = join_within_hamming_radius(
        make_df(
            spark,
            [(n, 9, to_int64(bits)) for n, bits in enumerate(windows)],
            "n int, size int, fingerprint bigint",
        ),
        make_df(
            spark,
            [(n, 9, to_int64(bits)) for n, bits in enumerate(items)],
            "item int, size int, fingerprint bigint",
        ),
        LeakSettings(radius=radius, n_blocks=n_blocks),
    )
    pairs = [
        (n, item, (a ^ b).bit_count())
        for n, a in enumerate(windows)
        for item, b in enumerate(items)
    ]
    assert_rows_equal(
        actual.select("n", "item", "distance"),
        [pair for pair in pairs if pair[2] <= radius],
    )


def test_empty_corpus_or_benchmark(spark):
    docs = make_docs_df(spark, [(1, " ".join(BENCHMARK_ITEM_WORDS))])
    assert collect_rows(
        summarise_contamination(docs, find_leaks(docs, make_benchmark_df(spark, [])))
    ) == [(1, False, 0, 0.0)]
    assert find_leaks(
        make_docs_df(spark, []),
        make_benchmark_df(spark, [(1, " ".join(BENCHMARK_ITEM_WORDS))]),
    ).isEmpty()
