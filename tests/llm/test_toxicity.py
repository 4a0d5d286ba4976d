"""Test the block-max index against a dense matrix product, and toxicity scoring on held-out documents."""

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, query_rows
from tests.llm.texts import make_docs_df, make_labels_df, generate_text
from themetide.llm import queries
from themetide.llm.arrays import RaggedArray, sizes_to_offsets
from themetide.llm.block_index import BlockMaxIndex, SparseVectors
from themetide.llm.corpus import sample_labelled_examples
from themetide.llm.toxicity import drop_toxic, fit_toxicity

# Made-up insults.
INSULTS = ["grumbo", "snarfle", "blörg"]
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 40, 300)) for doc_id in range(150)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 40, 300)} {' '.join(INSULTS[doc_id % 3 :])}")
    for doc_id in range(150, 180)
]
LABELS = [(doc_id, int(doc_id >= 150)) for doc_id in range(180)]


@pytest.fixture(scope="module")
def model(spark):
    """Fit on data with 200 near-duplicates of one toxic text, and labels with nulls, duplicates and unknown IDs."""
    duplicates = [
        (doc_id, f"{generate_text(0, 60)} harmless grumbo {doc_id}")
        for doc_id in range(1000, 1200)
    ]
    labels = [
        *LABELS,
        *LABELS[:9],
        *((doc_id, 1) for doc_id, _ in duplicates),
        (None, 1),
        (500, None),
        (999, 1),
        (150, 0),
    ]
    docs_df = make_docs_df(
        spark,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *TOXIC_DOCS[:3],
            *duplicates,
            (500, None),
            (None, "grumbo"),
        ],
    )
    return fit_toxicity(docs_df, make_labels_df(spark, labels))


def to_sparse_vectors(dense):
    rows, terms = np.nonzero(dense)
    return SparseVectors(
        RaggedArray(terms, sizes_to_offsets(np.count_nonzero(dense, axis=1))),
        dense[rows, terms],
    ).normalised()


@pytest.mark.parametrize("n_vectors, k", [(3, 5), (2000, 1), (2000, 15)])
def test_nearest_neighbours_match_brute_force(n_vectors, k):
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 4, (n_vectors + 600, 60)) * (
        rng.random((n_vectors + 600, 60)) < 0.06
    )
    index_vectors = dense[:n_vectors][dense[:n_vectors].any(axis=1)]
    query_vectors = dense[n_vectors:]
    rows, cosines = BlockMaxIndex(
        to_sparse_vectors(index_vectors), 60, block_size=16
    ).nearest(to_sparse_vectors(query_vectors), k)
    normalised = [
        matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
        for matrix in (query_vectors, index_vectors)
    ]
    expected = np.hstack(
        [normalised[0] @ normalised[1].T, np.zeros((len(query_vectors), k))]
    )
    assert cosines == pytest.approx(-np.sort(-expected, axis=1)[:, :k], abs=1e-8)
    assert cosines == pytest.approx(
        np.take_along_axis(expected, rows, axis=1), abs=1e-8
    )


def test_search_prunes_most_blocks(monkeypatch):
    dense = np.eye(100)[np.arange(1600) % 100] * 9 + 1
    index = BlockMaxIndex(to_sparse_vectors(dense), 100, block_size=16)
    scored_blocks = []
    original_score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda query, blocks: scored_blocks.extend(blocks)
        or original_score_blocks(query, blocks),
    )
    index.nearest(to_sparse_vectors(dense[:1]), 5)
    assert len(scored_blocks) == 1


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_folder):
    labels = dict(query_rows(large_folder, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, large_folder).drop("evidence").collect()
    held_out = [
        (labels[row.doc_id], row.predicted, row.score)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred, y_score = np.transpose(held_out)
    assert len(rows) == 10_000
    assert y_pred[y_true == 1].mean() > 0.8 and y_pred[y_true == 0].mean() < 0.01
    for label in (0, 1):
        assert y_score[y_pred == label].mean() == pytest.approx(
            y_true[y_pred == label].mean(), abs=0.05
        )


def test_evidence_lists_toxic_examples_by_descending_similarity(spark, model):
    (row,) = model.score(make_docs_df(spark, [(1, "Well… BLÖRG!")])).collect()
    assert row.score > 0.9
    assert tuple(row.evidence[0]) == (152, 10, 10, pytest.approx(1))
    assert [example.cosine for example in row.evidence] == sorted(
        (example.cosine for example in row.evidence), reverse=True
    )


def test_duplicate_toxic_examples_do_not_make_benign_words_toxic(spark, model):
    assert (
        model.score(make_docs_df(spark, [(1, f"{generate_text(0, 60)} harmless")]))
        .first()
        .score
        < 0.1
    )


def test_excludes_common_terms_weakly_associated_with_toxicity(spark):
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(3000)]
    rows = [
        (n, generate_text(n, 9) + (" the grumbo" if toxic else " the" * (n % 3 > 0)))
        for n, toxic in labels
    ]
    assert (
        len(
            fit_toxicity(make_docs_df(spark, rows), make_labels_df(spark, labels)).terms
        )
        == 1
    )


def test_single_insult_is_not_flagged_when_toxic_examples_contain_several(spark):
    rng = np.random.default_rng(2)
    # Made-up insults. Each toxic example contains four, and a few clean examples contain one.
    insults = [f"grumbo{letter}" for letter in "abcdefghijkl"]
    rows = [
        (n, f"{generate_text(n, 30)} {' '.join(rng.choice(insults, 4, replace=False))}")
        for n in range(60)
    ]
    rows += [
        (n, f"{generate_text(n, 30)} {insults[n - 60] if n < 68 else ''}")
        for n in range(60, 400)
    ]
    fitted_model = fit_toxicity(
        make_docs_df(spark, rows),
        make_labels_df(spark, [(n, int(n < 60)) for n, _ in rows]),
    )
    test_df = make_docs_df(
        spark,
        [
            (n_insults, f"{generate_text(999, 30)} {' '.join(insults[-n_insults:])}")
            for n_insults in (1, 4, 12)
        ],
    )
    assert {
        row.doc_id: row.score >= 0.5 for row in fitted_model.score(test_df).collect()
    } == {1: False, 4: True, 12: True}


def test_drop_toxic_scans_full_text_and_keeps_clean_edge_cases(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "kind words"),
        (3, "kind words"),
        (4, generate_text(1, 200_000, 300)),
    ]
    dropped_rows = [
        (5, generate_text(1, 200_000, 300) + " snarfle"),
        (6, "grumbo"),
        (6, "kind words"),
        (None, "kind words"),
    ]
    assert_rows_equal(
        drop_toxic(make_docs_df(spark, clean_rows + dropped_rows), model),
        make_docs_df(spark, clean_rows),
    )


@pytest.mark.parametrize("label, toxic", [(None, False), (0, False), (1, True)])
def test_single_class_labels_give_constant_predictions(spark, label, toxic):
    docs_df = make_docs_df(spark, CLEAN_DOCS[:20])
    scores_df = fit_toxicity(
        docs_df, make_labels_df(spark, [(doc_id, label) for doc_id in range(20)])
    ).score(docs_df)
    assert [row.score >= 0.5 for row in scores_df.collect()] == [toxic] * 20


def test_labelled_sample_respects_size_limit(spark):
    assert (
        sample_labelled_examples(
            make_docs_df(spark, CLEAN_DOCS), make_labels_df(spark, LABELS), 25
        ).count()
        == 25
    )


def test_empty_input_returns_no_scores(spark):
    empty_df = make_docs_df(spark, [])
    assert (
        fit_toxicity(empty_df, make_labels_df(spark, LABELS)).score(empty_df).isEmpty()
    )
