"""Tests for the quality classifier: held-out accuracy and hierarchical shrinkage of site and section scores."""

from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import query_rows
from tests.llm.texts import make_labels_df, generate_text, with_conflicting_columns
from tests.markets import make_df
from themetide.llm import queries
from themetide.llm.logistic import LogisticModel, sigmoid
from themetide.llm.quality import fit_text_classifier, score_quality


def collect_quality_scores(spark, rows, labels):
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string, site string, section string")
    )
    labels = make_labels_df(spark, labels)
    scores = score_quality(
        docs, fit_text_classifier(docs, labels), labels, col("site"), col("section")
    )
    return scores.orderBy("doc_id").collect()


def score_unlabelled_docs(spark, label_counts):
    """Score one unlabelled document per section, given (positive, negative) label counts. All texts are identical."""
    rows = [
        (doc_id, "all alike", *section.split("/"))
        for doc_id, section in enumerate(label_counts)
    ]
    labels = []
    for section, (n_positive, n_negative) in label_counts.items():
        for label in [1] * n_positive + [0] * n_negative:
            labels.append((len(rows), label))
            rows.append((len(rows), "all alike", *section.split("/")))
    return {
        section: row.score
        for section, row in zip(
            label_counts, collect_quality_scores(spark, rows, labels)
        )
    }


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(1)
    features = np.column_stack(
        [rng.normal(5, 2, 40_000), rng.normal(0, 0.1, 40_000), np.ones(40_000)]
    )
    model = LogisticModel.fit(
        features, rng.random(40_000) < sigmoid(features @ [1, -10, -4])
    )
    assert [*model.weights, model.intercept] == pytest.approx([1, -10, 0, -4], rel=0.05)


def test_per_class_recall_on_held_out_documents(spark, sample_folder):
    labels = dict(query_rows(sample_folder, "SELECT doc_id, quality FROM labels"))
    rows = queries.quality_scores(spark, sample_folder).collect()
    assert len(rows) == 1000
    for label in (0, 1):
        assert (
            fmean(
                row.predicted == label
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            )
            > 0.9
        )


def test_shrinks_sparse_paths_to_host_mean_and_sparse_hosts_to_global_mean(spark):
    label_counts = {
        f"{host}/{path}": counts
        for host, counts in [("good", (38, 2)), ("poor", (8, 32))]
        for path in "abc"
    }
    label_counts |= {
        "good/new": (0, 0),
        "poor/new": (0, 0),
        "good/spam": (2, 38),
        "good/unlucky": (0, 1),
        "new/a": (0, 0),
    }
    scores = score_unlabelled_docs(spark, label_counts)
    assert (
        scores["good/spam"]
        < scores["poor/new"]
        < scores["new/a"]
        < scores["good/new"]
        < scores["good/a"]
    )
    assert scores["good/spam"] + 0.2 < scores["good/unlucky"] < scores["good/new"]
    assert scores["new/a"] == pytest.approx(0.5, abs=0.02)


def test_sampling_noise_between_sites_does_not_affect_scores(spark):
    scores = score_unlabelled_docs(
        spark,
        {
            f"{host}/{path}": (15 + (host + path) % 2, 5)
            for host in range(5)
            for path in range(3)
        },
    )
    assert max(scores.values()) - min(scores.values()) < 1e-6


def test_edge_case_rows(spark):
    # Simulate low-quality text by inserting symbols between the words of every other document.
    texts = [
        generate_text(doc_id, 50).replace(" ", "$$$ " if doc_id % 2 else " ")
        for doc_id in range(40)
    ]
    rows = [(doc_id, text, "site", None) for doc_id, text in enumerate(texts)]
    rows += [
        (50, None, None, None),
        (51, "", "", ""),
        (52, texts[1], "a", "b"),
        (52, texts[1], "a", "b"),
    ]
    rows += [(53, generate_text(1, 200_000), "c", "d"), (None, "no id", "a", "b")]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(40)] + [
        (0, 0),
        (None, 1),
        (50, None),
        (99, 1),
    ]
    null_row, empty_row, low_quality_row, duplicate_row, long_row = (
        collect_quality_scores(spark, rows, labels)[40:]
    )
    assert null_row[1:] == empty_row[1:] and 0 <= empty_row.score <= 1
    assert (
        low_quality_row == duplicate_row
        and low_quality_row.score < 0.5 < long_row.score
    )


def test_score_defaults_to_half_without_labels(spark):
    assert [
        row.score for row in collect_quality_scores(spark, [(1, "a", "b", "c")], [])
    ] == [pytest.approx(0.5)]


def test_empty_input(spark):
    assert collect_quality_scores(spark, [], [(1, 1)]) == []
