"""Tests for exact deduplication."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.texts import make_docs_df, generate_text
from themetide.errors import InvalidSettingError
from themetide.llm import exact_dedup, queries
from themetide.llm.exact_dedup import (
    case_and_spacing,
    drop_exact_duplicates,
    find_exact_duplicates,
)

LONG_TEXT = generate_text(1, 300_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (None, "a"),
    (4, "a"),
    (4, "a"),
    (5, "a"),
    (5, "b"),
    (-6, "A"),
]
EDGE_CASE_ROWS += [(7, LONG_TEXT), (8, LONG_TEXT + "."), (9, LONG_TEXT)]


def test_matches_sql(spark, sample_folder):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, sample_folder),
        sample_folder,
        queries.EXACT_DUPLICATE_GROUPS_SQL,
    )


def test_edge_case_rows(spark):
    expected = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 3, True),
        (4, 4, 3, False),
        (5, 4, 3, False),
    ]
    expected += [
        (5, 5, 1, True),
        (-6, -6, 1, True),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 7, 2, False),
    ]
    assert_rows_equal(
        find_exact_duplicates(make_docs_df(spark, EDGE_CASE_ROWS)), expected
    )


def test_computes_digest_per_row_for_duplicate_ids(spark):
    expected = [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id is not None
    ]
    assert_rows_equal(
        find_exact_duplicates(make_docs_df(spark, EDGE_CASE_ROWS), digests=True).select(
            "doc_id", "text_sha256"
        ),
        expected,
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_docs_df(spark, EDGE_CASE_ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (1, None),
        (3, " "),
        (4, "a"),
        (5, "b"),
        (-6, "A"),
        (7, LONG_TEXT),
        (8, LONG_TEXT + "."),
    ]
    assert_rows_equal(deduplicated, make_docs_df(spark, expected))


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_merges_groups_across_partitions_despite_checksum_collisions(
    spark, small_batches, monkeypatch, keep, best
):
    monkeypatch.setattr(
        exact_dedup, "_checksum", lambda content: length(content).cast("bigint")
    )
    rows = [
        (doc_id, "the same first bytes in every text " + "aabac"[doc_id % 5])
        for doc_id in range(200)
    ]
    groups = {
        text: [doc_id for doc_id, doc_text in rows if doc_text == text]
        for _, text in rows
    }
    expected = [
        (doc_id, best(groups[text]), len(groups[text]), doc_id == best(groups[text]))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        find_exact_duplicates(make_docs_df(spark, rows), keep=keep), expected
    )


def test_deduplicates_identical_rows_across_batches(spark, small_batches):
    assert_rows_equal(
        find_exact_duplicates(make_docs_df(spark, [(1, "a")] * 30)),
        [(1, 1, 30, True)] + [(1, 1, 30, False)] * 29,
    )


def test_deduplicates_on_normalised_text(spark):
    docs = make_docs_df(
        spark, [(1, " Été\n chaud"), (2, "été\xa0CHAUD"), (3, "étéchaud")]
    )
    assert_rows_equal(
        drop_exact_duplicates(docs, case_and_spacing).select("doc_id"), [(1,), (3,)]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(make_docs_df(spark, [])).isEmpty()


def test_invalid_keep_option_raises(spark):
    with pytest.raises(InvalidSettingError):
        find_exact_duplicates(make_docs_df(spark, []), keep="newest")
