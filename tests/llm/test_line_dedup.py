"""Tests for line-level deduplication across documents."""

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.texts import make_docs_df
from themetide.llm import queries
from themetide.llm.line_dedup import apply_bitmaps, build_keep_bitmaps, unpack_bitmap


def run_line_dedup(spark, rows):
    docs = make_docs_df(spark, rows)
    return apply_bitmaps(docs, build_keep_bitmaps(docs))


def test_matches_sql(spark, sample_folder, small_batches):
    assert_matches_sql(
        queries.deduplicated_lines(spark, sample_folder),
        sample_folder,
        queries.DEDUPLICATED_LINES_SQL,
    )


def test_keeps_all_occurrences_of_line_in_first_document(spark):
    first_text = "Read more here\nread more here\n" + "é" * 9 + "\n" + "é" * 10
    second_text = (
        "\t READ MORE HERE\r\nown\n" + "é" * 9 + "\n" + "É" * 10 + "\nread more here\n"
    )
    deduplicated_text = "own\n" + "é" * 9 + "\n" + "É" * 10 + "\n"
    assert_rows_equal(
        run_line_dedup(spark, [(2, second_text), (1, first_text)]),
        [(1, 4, 0, first_text), (2, 6, 2, deduplicated_text)],
    )


def test_edge_case_rows(spark):
    line = "a line that is long enough"
    rows = [
        (None, line),
        (1, None),
        (2, ""),
        (3, line),
        (3, line),
        (3, f"x\n{line}"),
        (4, line),
        (4, f"y\n{line}"),
    ]
    expected = [
        (1, 1, 0, ""),
        (2, 1, 0, ""),
        (3, 1, 0, line),
        (3, 1, 0, line),
        (3, 2, 0, f"x\n{line}"),
    ]
    assert_rows_equal(
        run_line_dedup(spark, rows), [*expected, (4, 1, 1, ""), (4, 2, 1, "y")]
    )


def test_deduplicates_boilerplate_line_across_partitions(spark, small_batches):
    rows = [
        (doc_id, "all rights reserved\n" * (20 if doc_id == 0 else 1) + str(doc_id))
        for doc_id in range(150)
    ]
    expected = [(0, 21, 0, rows[0][1])] + [
        (doc_id, 2, 1, str(doc_id)) for doc_id in range(1, 150)
    ]
    assert_rows_equal(run_line_dedup(spark, rows), expected)


def test_bitmap_is_compact_for_long_document(spark):
    lines = [f"this is line {i}" for i in range(100_000)]
    docs = make_docs_df(spark, [(1, lines[-2]), (2, "\n".join(lines))])
    (row,) = build_keep_bitmaps(docs).where("doc_id = 2").collect()
    assert unpack_bitmap(row.keep_bitmap, row.n_lines).tolist() == [
        line != lines[-2] for line in lines
    ]
    assert len(row.keep_bitmap) < 100


def test_empty_input(spark):
    assert run_line_dedup(spark, []).isEmpty()
