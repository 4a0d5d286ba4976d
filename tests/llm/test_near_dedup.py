"""Tests for SetSketch and for near-duplicate detection against a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, query_rows
from tests.llm.texts import (
    make_docs_df,
    generate_words,
    generate_text,
    make_shingles,
    split_on_whitespace,
)
from tests.markets import make_df
from themetide.errors import InvalidSettingError
from themetide.llm import near_dedup, queries
from themetide.llm.arrays import RaggedArray, sizes_to_offsets, mix
from themetide.llm.linking import find_connected_components
from themetide.llm.near_dedup import NearDedupSettings, find_near_duplicates
from themetide.llm.set_sketch import JointEstimate, SetSketch, merge


def brute_force_near_duplicates(rows):
    shingle_sets = [
        (doc_id, make_shingles(split_on_whitespace(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets, 2):
        min_size, max_size = sorted([len(shingles_a), len(shingles_b)])
        if (
            min_size
            and 4 * min_size >= 3 * max_size
            and 7 * len(shingles_a & shingles_b) >= 3 * (min_size + max_size)
        ):
            min_id, max_id = sorted([components[id_a], components[id_b]])
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def replace_random_words(words, n_edits, seed):
    edit_indices = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}" if i in edit_indices else word for i, word in enumerate(words)
    )


def compute_registers(*ranges):
    hash_arrays = [mix(np.arange(*bounds, dtype=np.uint64)) for bounds in ranges]
    return SetSketch().registers(
        RaggedArray(
            np.concatenate(hash_arrays),
            sizes_to_offsets([len(hashes) for hashes in hash_arrays]),
        )
    )


def test_merged_sketches_equal_sketch_of_union():
    small, large, union, empty = compute_registers((1, 4), (3, 9000), (1, 9000), (0, 0))
    assert np.array_equal(merge(small, large), union)
    assert np.array_equal(merge(small, empty), small)


@pytest.mark.parametrize(
    "size, other_size, common",
    [(350, 350, 300), (40, 30, 30), (1000, 1000, 200), (5, 5, 0)],
)
def test_joint_estimate_is_unbiased_with_no_false_negatives(size, other_size, common):
    true_jaccard = common / (size + other_size - common)
    estimates = []
    for start in range(0, 1_000_000, 10_000):
        overlap_start = start + size - common
        sketch_a, sketch_b = compute_registers(
            (start, start + size), (overlap_start, overlap_start + other_size)
        )
        estimate = JointEstimate(sketch_a, size, sketch_b[None], np.array([other_size]))
        assert estimate.may_reach(0.75, 1e-7)[0] == (true_jaccard >= 0.75)
        estimates.append(estimate.similarity[0])
    assert np.mean(estimates) == pytest.approx(true_jaccard, abs=0.01)
    assert np.std(estimates) < 0.035


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    expected = brute_force_near_duplicates(
        query_rows(sample_folder, "SELECT doc_id, text FROM documents")
    )
    assert_rows_equal(queries.near_duplicate_groups(spark, sample_folder), expected)


def test_edge_case_rows_and_threshold_boundary(spark):
    at_threshold = generate_words(1, 44)
    below_threshold = generate_words(2, 45)
    long_doc = generate_words(3, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\tTWO "),
        (6, "one two three"),
        (None, "one two"),
    ]
    rows += [(7, "É"), (8, "é"), (-9, "x"), (-9, "x"), (10, "x"), (10, "y"), (11, "y")]
    rows += [
        (20, " ".join(at_threshold)),
        (21, " ".join(at_threshold[:34])),
        (22, " ".join(below_threshold)),
        (23, " ".join(below_threshold[:34])),
    ]
    rows += [
        (30, " ".join(long_doc)),
        (31, " ".join(long_doc[20_000:])),
        (32, " ".join(long_doc[:100_000])),
    ]
    expected = brute_force_near_duplicates(rows)
    assert [doc_id for doc_id, _, _, is_canonical in expected if not is_canonical] == [
        5,
        10,
        10,
        11,
        21,
        31,
    ]
    assert_rows_equal(find_near_duplicates(make_docs_df(spark, rows)), expected)


def test_skewed_buckets_match_brute_force(spark, small_batches):
    """Cover variants at several edit distances, a chain of sliding windows, and distinct texts sharing boilerplate."""
    base_words = generate_words(1, 120)
    chain_words = generate_words(2, 600)
    boilerplate = generate_text(3, 70)
    texts = [replace_random_words(base_words, seed % 7, seed) for seed in range(220)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 10)]
    texts += [
        f"{boilerplate} {generate_text(seed, 5 + seed % 30)}"
        for seed in range(100, 190)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        find_near_duplicates(
            make_docs_df(spark, rows), NearDedupSettings(block_size=8)
        ),
        brute_force_near_duplicates(rows),
    )


def test_large_cluster_and_shared_boilerplate_scale_linearly(spark, monkeypatch):
    row_counts, original_meet = [], near_dedup._meet

    def meet_spy(texts, build_df, probe_df, settings):
        row_counts.append(build_df.count() + probe_df.count())
        return original_meet(texts, build_df, probe_df, settings)

    monkeypatch.setattr(near_dedup, "_meet", meet_spy)
    rows = [
        (doc_id, replace_random_words(generate_words(1, 150), 1, doc_id))
        for doc_id in range(1000)
    ]
    rows += [
        (doc_id, f"{generate_text(2, 70)} {generate_text(doc_id, 30)}")
        for doc_id in range(1000, 2000)
    ]
    actual = find_near_duplicates(
        make_docs_df(spark, rows), NearDedupSettings(block_size=10)
    )
    assert_rows_equal(
        actual.select("doc_id", "component_id"),
        [(doc_id, doc_id * (doc_id >= 1000)) for doc_id, _ in rows],
    )
    assert sum(row_counts) < 6 * len(rows)


def test_connected_components_on_long_chains_and_large_stars(spark, many_partitions):
    chain_nodes = np.random.default_rng(3).permutation(300).tolist()
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((2000, node) for node in range(1000, 1100)),
        (3000, 3000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1100), 2000]
    ]
    assert_rows_equal(
        find_connected_components(make_df(spark, edges, "a bigint, b bigint")), expected
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_lsh_banding_too_strict_for_threshold_raises():
    with pytest.raises(InvalidSettingError, match="bands"):
        NearDedupSettings(threshold=0.4)
    assert NearDedupSettings(threshold=0.4, sketch=SetSketch(n_bands=120, band_size=2))
