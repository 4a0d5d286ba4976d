"""Toxicity scoring with a k-nearest-neighbours (kNN) classifier. The neighbours are returned as evidence.

A few abusive words make a long text toxic, and cosine similarity over all its words would find neighbours by topic. So
the TF-IDF vocabulary is restricted to terms that are far more common in toxic examples. The neighbour search is exact.
Votes are weighted by distance and calibrated to probabilities by a logistic regression fitted on leave-one-out votes.
Cosine similarity cannot distinguish one toxic word from many, so the calibration also uses the number of matched terms.

The training examples are a bounded sample, and their index is sent to every task. Document frequencies are computed
over the whole corpus. Scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    log,
    size,
    try_divide,
    when,
)

from themetide.llm.arrays import GOLDEN, RaggedArray, sizes_to_offsets, mix
from themetide.llm.batches import Columns, map_batches, map_text_chunks
from themetide.llm.block_index import BlockMaxIndex, SparseVectors
from themetide.llm.corpus import (
    sample_labelled_examples,
    require,
    select_texts,
    exclude_documents,
)
from themetide.llm.logistic import LogisticModel, sigmoid
from themetide.llm.words import hash_alphanumeric_tokens, shingles
from themetide.sources.frames import filter_by_keys
from themetide.sources.scratch import materialize_iteration

_COPY_MARKS, _COPY_SHINGLE_WORDS = 8, 5

# Added to each distance, so that an identical example has a finite weight.
_NEAREST_DISTANCE = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_examples`` and ``max_terms`` limit the size of the index.

    A term is selected if it occurs at least ``min_lift`` times as often in toxic examples as in others, with a G
    statistic of at least ``min_association``. Significance alone is not enough: with many examples, even the most
    common words reach it.
    """

    n_neighbours: int = 15
    max_examples: int = 50_000
    max_terms: int = 2048
    min_lift: float = 4.0
    min_association: float = 15.0

    def __post_init__(self):
        require(
            min(self.n_neighbours, self.max_examples, self.max_terms) >= 1,
            "All counts must be at least 1.",
        )


def _compute_minhashes(batch: pa.RecordBatch) -> Columns:
    hashes = shingles(hash_alphanumeric_tokens(batch["text"]), _COPY_SHINGLE_WORDS)
    seeds = np.arange(1, _COPY_MARKS + 1, dtype=np.uint64) * GOLDEN
    minhashes = np.column_stack(
        [
            hashes.holding(mix(hashes.values + seed)).reduce(np.minimum) + seed
            for seed in seeds
        ]
    )
    minhashes = pa.FixedSizeListArray.from_arrays(
        minhashes.view(np.int64).ravel(), _COPY_MARKS
    )
    return {"doc_id": batch["doc_id"], "label": batch["label"], "marks": minhashes}


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates per label, keeping the examples with the lowest ``doc_id`` for each of their MinHashes.

    A text that was labelled a thousand times would otherwise bias term selection and dominate every vote.
    """
    signatures = map_text_chunks(
        examples, _compute_minhashes, "doc_id bigint, label int, marks array<bigint>"
    )
    min_ids = (
        signatures.withColumn("mark", explode("marks"))
        .groupBy("mark", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    unique_docs = min_ids.groupBy("doc_id").count().where(col("count") == _COPY_MARKS)
    return filter_by_keys(examples, materialize_iteration(unique_docs.select("doc_id")))


def _count_document_frequencies(batch: pa.RecordBatch) -> Columns:
    doc_terms = hash_alphanumeric_tokens(batch["text"]).distinct()
    terms, term_ids = np.unique(doc_terms.values, return_inverse=True)
    toxic_term_ids = term_ids[batch["label"].to_numpy()[doc_terms.owners()] > 0]
    n_toxic = np.bincount(toxic_term_ids, minlength=len(terms))
    return {
        "term": terms.view(np.int64),
        "n": np.bincount(term_ids),
        "n_toxic": n_toxic,
    }


def _g_statistic(n_examples: int, n_toxic: int) -> Column:
    """Return the G-test statistic for the association between a term's presence and the label."""
    with_term = col("n")
    toxic_with = col("n_toxic")
    toxic_rate = n_toxic / n_examples
    without_term = n_examples - with_term
    toxic_without = n_toxic - toxic_with
    cells = [
        (toxic_with, with_term * toxic_rate),
        (with_term - toxic_with, with_term * (1 - toxic_rate)),
        (toxic_without, without_term * toxic_rate),
        (without_term - toxic_without, without_term * (1 - toxic_rate)),
    ]
    return 2 * sum(
        when(obs > 0, obs * log(try_divide(obs, exp))).otherwise(0)
        for obs, exp in cells
    )


def _select_discriminative_terms(
    examples: DataFrame, n_examples: int, n_toxic: int, settings: ToxicitySettings
) -> pa.Array:
    if not 0 < n_toxic < n_examples:
        return pa.array([], pa.int64())
    toxic_rate = col("n_toxic") / n_toxic
    other_rate = (col("n") - col("n_toxic")) / (n_examples - n_toxic)
    terms = (
        map_text_chunks(
            examples,
            _count_document_frequencies,
            "term bigint, n bigint, n_toxic bigint",
        )
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .withColumn("association", _g_statistic(n_examples, n_toxic))
        .where(
            (col("association") >= settings.min_association)
            & (toxic_rate >= settings.min_lift * other_rate)
        )
        .orderBy(desc("association"), "term")
        .limit(settings.max_terms)
    )
    return pa.array([row.term for row in terms.collect()], pa.int64())


def _count_terms(terms: pa.Array, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    tokens = hash_alphanumeric_tokens(texts)
    term_ids = (
        pc.index_in(tokens.values.view(np.int64), terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    return tokens.holding(term_ids).where(term_ids >= 0).counted()


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_documents(batch: pa.RecordBatch) -> Columns:
        doc_freqs = np.bincount(
            _count_terms(terms, batch["text"])[0].values, minlength=len(terms)
        )
        return {
            "term": np.arange(len(terms)),
            "n_holding": doc_freqs,
            "n_texts": np.full(len(terms), len(batch)),
        }

    counts = map_text_chunks(
        select_texts(docs),
        count_documents,
        "term bigint, n_holding bigint, n_texts bigint",
    )
    idf = counts.groupBy("term").agg(
        (log((1 + F.sum("n_texts")) / (1 + F.sum("n_holding"))) + 1).alias("idf")
    )
    return np.array([row.idf for row in sorted(idf.collect())])


def _deduplicate_vectors(examples: DataFrame, terms: pa.Array) -> dict[str, pa.Array]:
    """Merge examples with identical term counts into one index entry, so that all tied examples count in a vote."""

    def vectorise(batch: pa.RecordBatch) -> Columns:
        term_ids, counts = _count_terms(terms, batch["text"])
        vector_columns = {
            "terms": term_ids.to_arrow(),
            "counts": term_ids.holding(counts).to_arrow(),
        }
        return {"doc_id": batch["doc_id"], "label": batch["label"]} | vector_columns

    entries = (
        map_text_chunks(
            examples,
            vectorise,
            "doc_id bigint, label int, terms array<int>, counts array<int>",
        )
        .where(size("terms") > 0)
        .groupBy("terms", "counts")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_examples"),
            F.sum("label").alias("n_toxic"),
        )
        .orderBy("terms", "counts")
        .toArrow()
    )
    return {name: entries[name].combine_chunks() for name in entries.column_names}


def _tf_idf(terms: RaggedArray, counts: np.ndarray, idf: np.ndarray) -> SparseVectors:
    return SparseVectors(terms, (1 + np.log(counts)) * idf[terms.values]).normalised()


def _weighted_vote(
    cosines: np.ndarray, n_examples: np.ndarray, n_toxic: np.ndarray
) -> np.ndarray:
    """Return the weighted fraction of toxic neighbours. Adding 1 to the denominator damps votes from distant ones."""
    weights = cosines / (1 - cosines + _NEAREST_DISTANCE)
    return (weights * n_toxic).sum(axis=1) / ((weights * n_examples).sum(axis=1) + 1)


def _build_calibration_features(votes: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
    """Return two features: the raw vote, and the vote scaled by ``log1p`` of the number of distinct matched terms."""
    return np.column_stack([votes, votes * np.log1p(n_terms)])


@dataclass(frozen=True)
class _KnnClassifier:
    """A kNN index of the examples. Each entry represents ``n_examples`` with one vector, ``n_toxic`` of them toxic."""

    index: BlockMaxIndex
    entries: pa.StructArray
    n_neighbours: int

    def tallies(self, rows: np.ndarray) -> list[np.ndarray]:
        """Return ``n_examples`` and ``n_toxic`` for the given entries. Row -1 means no entry and yields zeros."""
        return [
            np.append(self.entries.field(name).to_numpy(), 0)[rows]
            for name in ("n_examples", "n_toxic")
        ]

    def votes_of_others(
        self, vectors: SparseVectors, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Yield the leave-one-out vote per entry and ``label``, with the number of examples ``n`` it applies to."""
        for ids in (batch["id"].to_numpy() for batch in batches):
            queries = vectors.take(ids)
            rows, cosines = self.index.nearest(queries, self.n_neighbours + 1)
            (n_examples, n_toxic), (total, toxic), is_self = (
                self.tallies(rows),
                self.tallies(ids),
                rows == ids[:, None],
            )
            # Use the extra neighbour only if holding out the example leaves its own entry empty.
            cosines *= np.cumsum(n_examples > is_self, axis=1) <= self.n_neighbours
            for label, n in enumerate([total - toxic, toxic]):
                vote = _weighted_vote(
                    cosines, n_examples - is_self, n_toxic - label * is_self
                )
                yield {
                    "label": np.full(len(ids), label),
                    "vote": vote,
                    "n_terms": queries.terms.sizes(),
                    "n": n,
                }


def _calibrate(
    spark: SparkSession,
    knn: _KnnClassifier,
    vectors: SparseVectors,
    n_by_label: list[int],
) -> LogisticModel:
    """Fit a logistic model that maps votes to probabilities. Examples with no vocabulary terms get a vote of 0."""
    schema = "label bigint, vote double, n_terms bigint, n bigint"
    held_out_votes = map_batches(
        spark.range(len(vectors)), partial(knn.votes_of_others, vectors), schema
    ).toArrow()
    held_out_votes = held_out_votes.sort_by(
        [("vote", "ascending"), ("n_terms", "ascending")]
    )
    label, vote, n_terms, n = (column.to_numpy() for column in held_out_votes.columns)
    entry_features = _build_calibration_features(vote, n_terms)
    by_label = [
        np.repeat(entry_features[label == target], n[label == target], axis=0)
        for target in (0, 1)
    ]
    features = np.vstack(
        [
            np.pad(rows, [(total - len(rows), 0), (0, 0)])
            for rows, total in zip(by_label, n_by_label)
        ]
    )
    return LogisticModel.fit(features, np.repeat([0, 1], n_by_label))


@dataclass(frozen=True)
class ToxicityModel:
    terms: pa.Array
    idf: np.ndarray
    jury: _KnnClassifier
    calibration: LogisticModel

    def _score_piece(self, batch: pa.RecordBatch) -> Columns:
        knn = self.jury
        queries = _tf_idf(*_count_terms(self.terms, batch["text"]), self.idf)
        rows, cosines = knn.index.nearest(queries, knn.n_neighbours)
        features = _build_calibration_features(
            _weighted_vote(cosines, *knn.tallies(rows)), queries.terms.sizes()
        )
        score = sigmoid(self.calibration.log_odds(features))

        is_match = rows >= 0
        fields = [*knn.entries.take(rows[is_match]).flatten(), cosines[is_match]]
        neighbours = pa.StructArray.from_arrays(
            fields, [*knn.entries.type.names, "cosine"]
        )
        evidence = RaggedArray(
            neighbours, sizes_to_offsets(is_match.sum(axis=1))
        ).to_arrow()
        return {"doc_id": batch["doc_id"], "score": score, "evidence": evidence}

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, toxicity probability (``score``) and nearest neighbours (``evidence``).

        The score depends only on the text, so duplicate rows get the same score. A text with no vocabulary terms, such
        as a null or empty one, has no neighbours and is scored as a vote of 0. Rows with a null id are dropped.
        """
        neighbour_schema = (
            "doc_id bigint, n_examples bigint, n_toxic bigint, cosine double"
        )
        schema = (
            f"doc_id bigint, score double, evidence array<struct<{neighbour_schema}>>"
        )
        return map_text_chunks(select_texts(docs), self._score_piece, schema)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``label``) marks as toxic (1) or non-toxic (0).

    Null labels are ignored, and a document with conflicting labels counts as toxic. If several texts share an id, the
    lexicographically greatest is used. With no toxic examples, every score is 0.
    """
    examples = sample_labelled_examples(docs, labels, settings.max_examples).groupBy(
        "doc_id", "label"
    )
    examples = _deduplicate_examples(
        materialize_iteration(examples.agg(F.max("text").alias("text")))
    )
    n_examples, n_toxic = examples.agg(count("*"), count_if(col("label") > 0)).first()
    terms = _select_discriminative_terms(examples, n_examples, n_toxic, settings)
    idf = _compute_idf(docs, terms)

    columns = _deduplicate_vectors(examples, terms)
    vectors = _tf_idf(
        RaggedArray.from_arrow(columns.pop("terms")),
        RaggedArray.from_arrow(columns.pop("counts")).values,
        idf,
    )
    entries = pa.StructArray.from_arrays(columns.values(), list(columns))
    knn = _KnnClassifier(
        BlockMaxIndex(vectors, len(terms)), entries, settings.n_neighbours
    )
    if not n_toxic:
        return ToxicityModel(terms, idf, knn, LogisticModel(np.zeros(2), -np.inf))
    calibration = _calibrate(
        docs.sparkSession, knn, vectors, [n_examples - n_toxic, n_toxic]
    )
    return ToxicityModel(terms, idf, knn, calibration)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring below ``threshold``, with all columns. One toxic row drops every row with its id."""
    return exclude_documents(docs, model.score(docs).where(col("score") >= threshold))
