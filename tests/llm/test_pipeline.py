"""End-to-end pipeline tests on a synthetic corpus with documents for each filter stage to reject."""

import pytest

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.markets import make_df
from themetide.errors import MissingInput
from themetide.llm.corpus import SCHEMAS, Corpus
from themetide.sources.scratch import materialize_iteration

BENCHMARK_ITEM = generate_text(999, 30)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(60)] + [
    (60, None),
    (61, " "),
    (62, generate_text(62, 100_000)),
]
REJECTED_DOCS_BY_STAGE = {
    # "grumbo" is a placeholder for a toxic term.
    "toxicity": [
        (doc_id, f"{generate_text(doc_id, 60)} grumbo") for doc_id in range(100, 112)
    ]
    + [(None, "no id")],
    "exact_dedup": [(200, CLEAN_DOCS[1][1]), CLEAN_DOCS[2], (201, "")],
    "near_dedup": [
        (300, CLEAN_DOCS[3][1] + " and more"),
        (301, CLEAN_DOCS[3][1].upper()),
    ],
    "decontamination": [
        (400, f"{generate_text(400, 60)} {BENCHMARK_ITEM} {generate_text(401, 60)}")
    ],
}


@pytest.fixture(scope="module")
def corpus_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, None, "made up", None)
            for doc_id, text in sum(REJECTED_DOCS_BY_STAGE.values(), CLEAN_DOCS)
        ],
        "labels": [
            (doc_id, None, int(doc_id >= 100))
            for doc_id in [*range(50), *range(100, 110)]
        ],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_filter_drops_expected_rows_and_preserves_schema(spark, corpus_folder):
    docs = with_conflicting_columns(Corpus(spark, corpus_folder).table("documents"))
    pending_rejects = dict(REJECTED_DOCS_BY_STAGE)
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_iteration(stage(spark, docs, corpus_folder))
        del pending_rejects[name]
        assert docs.dtypes == expected_dtypes
        assert_rows_equal(
            docs.select("doc_id", "text"), sum(pending_rejects.values(), CLEAN_DOCS)
        )


def test_tokens_decode_to_clean_documents(spark, corpus_folder):
    tokens = corpus_pipeline.run(spark, corpus_folder)
    assert tokens.columns == ["doc_id", "token_ids", "n_tokens", "text"]
    assert_rows_equal(
        tokens.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in CLEAN_DOCS],
    )


def test_every_stage_handles_empty_input(spark, corpus_folder):
    docs = make_df(spark, [], SCHEMAS["documents"])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_iteration(stage(spark, docs, corpus_folder))
        assert docs.isEmpty()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInput, match="documents.parquet"):
        corpus_pipeline.run(spark, str(tmp_path))
