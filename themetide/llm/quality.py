"""Score document quality from text features and the quality of other documents on the same site.

A logistic classifier on a few language-neutral features gives each text a likelihood ratio. The prior comes from an
empirical-Bayes hierarchy: a path's rate of good documents is shrunk towards its host's, and the host's towards that of
the corpus. Shrinkage strength is estimated from the variance between hosts and between paths, so the prior falls back
to the parent level when a site has few documents or quality does not vary by site.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    xxhash64,
)

from themetide.llm.arrays import RaggedArray, opens_run
from themetide.llm.batches import Columns, map_text_chunks
from themetide.llm.corpus import (
    sample_labelled_examples,
    sanitise_text,
    require,
    select_texts,
)
from themetide.llm.logistic import LogisticModel
from themetide.llm.words import shingles, hash_whitespace_tokens
from themetide.sources.frames import broadcast_if_small
from themetide.sources.scratch import materialize_iteration

# ASCII character classes whose frequencies are used as features: uppercase letters, digits, prose punctuation,
# exclamation and question marks, other symbols, spaces and tabs, and line feeds.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    " \t",
    "\n",
)
_N_FEATURES = len(_CHARACTER_CLASSES) + 5

# Prior strength is a pseudo-count of at least one document. If groups do not differ, the prior dominates all of them.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e15


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character class ratios, word and trigram repetition ratios, and length."""
    byte_to_class = np.full(256, len(_CHARACTER_CLASSES))
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    data = RaggedArray.of_bytes(texts)
    n_classes = len(_CHARACTER_CLASSES) + 1
    class_counts = np.bincount(
        data.owners() * n_classes + byte_to_class[data.values],
        minlength=len(data) * n_classes,
    )
    class_ratios = (
        class_counts.reshape(-1, n_classes)[:, :-1]
        / np.maximum(data.sizes(), 1)[:, None]
    )

    words = hash_whitespace_tokens(texts)
    n_words = words.sizes()
    trigrams = shingles(words, 3)
    repeats_previous = ~opens_run(words.values) & ~opens_run(words.owners())
    repeat_counts = [
        words.holding(repeats_previous).reduce(),
        *(ngrams.sizes() - ngrams.distinct().sizes() for ngrams in (words, trigrams)),
    ]
    ratios = np.column_stack(
        [class_ratios, *(count / np.maximum(n_words, 1) for count in repeat_counts)]
    )
    return np.column_stack(
        [np.sqrt(ratios), np.log1p(n_words), 1 / np.sqrt(1 + n_words)]
    )


@dataclass(frozen=True)
class TextClassifier:
    """Logistic text quality classifier. ``base_log_odds`` is the class prior of the training labels, in log-odds."""

    logistic: LogisticModel
    base_log_odds: float

    def _judge_piece(self, batch: pa.RecordBatch) -> Columns:
        passthrough = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        return passthrough | {
            "log_odds": self.logistic.log_odds(_extract_features(batch["text"]))
        }

    def judge(self, docs: DataFrame, *passthrough: Column) -> DataFrame:
        """Return ``doc_id``, the ``passthrough`` columns and the ``log_odds`` of being good for each row with an id."""
        texts = select_texts(docs, *passthrough)
        fields = [f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes]
        return map_text_chunks(
            texts, self._judge_piece, ", ".join([*fields, "log_odds double"])
        )


def _extract_example_features(batch: pa.RecordBatch) -> Columns:
    features = pa.FixedSizeListArray.from_arrays(
        _extract_features(batch["text"]).ravel(), _N_FEATURES
    )
    return {"doc_id": batch["doc_id"], "label": batch["label"], "measures": features}


def fit_text_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> TextClassifier:
    """Train on at most ``max_examples`` documents that ``labels`` (``doc_id``, ``label``) marks good (1) or bad (0).

    Null labels are ignored, and conflicting labels resolve to good. With no labels, the model predicts even odds.
    """
    require(max_examples >= 1, "max_examples must be at least 1.")
    examples = sample_labelled_examples(docs, labels, max_examples)
    features = map_text_chunks(
        examples,
        _extract_example_features,
        "doc_id bigint, label int, measures array<double>",
    )
    table = (
        features.groupBy("doc_id", "label")
        .agg(F.max("measures").alias("measures"))
        .toArrow()
        .sort_by("doc_id")
    )
    is_good = table["label"].to_numpy() > 0
    model = LogisticModel.fit(
        table["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES),
        is_good,
    )
    return TextClassifier(model, math.log((is_good.sum() + 1) / ((~is_good).sum() + 1)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1e-6)), lit(1 - 1e-6))
    return log(clipped / (1 - clipped))


def _shrink_to_prior(
    n_good: Column, n: Column, prior: Column | float, strength: float
) -> Column:
    return (n_good + prior * strength) / (n + strength)


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the pseudo-count of the parent's rate as a prior for its groups, by the beta-binomial method of moments.

    Each row has a group's counts ``n`` and ``good``, plus ``parent_n`` and ``parent_good``. If the groups show no
    overdispersion, the maximum strength is returned.
    """
    n = col("n")
    parent_rate = col("parent_good") / col("parent_n")
    expected_variance = parent_rate * (1 - parent_rate) * (1 - n / col("parent_n"))
    observed_variance = n * (col("good") / n - parent_rate) ** 2
    excess, max_excess = groups.agg(
        F.sum(observed_variance - expected_variance), F.sum(expected_variance * (n - 1))
    ).first()
    if not max_excess or excess <= 0:
        return _STRONGEST_PRIOR
    return min(max(max_excess / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    labels: DataFrame,
    host: Column,
    path: Column,
) -> DataFrame:
    """Return each row's ``doc_id`` and quality probabilities: ``text_score``, ``host_prior``, ``path_prior``, ``score``.

    ``host`` and ``path`` are expressions on ``docs`` for the site and its section. Every document contributes to their
    priors, using its label if ``labels`` has one and its ``text_score`` otherwise. To avoid double counting, a
    document's ``path_prior`` excludes the document itself, and its ``host_prior`` excludes its path.

    A null host, path or text is treated as an empty string. Duplicate rows are counted and scored separately. Rows with
    a null id are dropped.
    """
    host, path = (sanitise_text(column.cast("string")) for column in (host, path))
    doc_labels = labels.groupBy("doc_id").agg(
        F.max("label").cast("double").alias("label")
    )
    scored = materialize_iteration(
        classifier.judge(
            docs, xxhash64(host).alias("host"), xxhash64(host, path).alias("path")
        )
        .join(doc_labels, "doc_id", "left")
        .withColumn("good", coalesce("label", _sigmoid(col("log_odds"))))
    )
    path_stats = materialize_iteration(
        scored.groupBy("host", "path").agg(
            F.count("*").alias("n"), F.sum("good").alias("good")
        )
    )
    host_stats = materialize_iteration(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("n"), F.sum("good").alias("good")
        )
    )
    n_total, n_good = (
        total or 0 for total in host_stats.agg(F.sum("n"), F.sum("good")).first()
    )
    path_stats = path_stats.join(
        broadcast_if_small(host_stats.toDF("host", "parent_n", "parent_good")), "host"
    )

    host_strength = _estimate_prior_strength(
        host_stats.withColumns(
            {"parent_n": lit(n_total or 1), "parent_good": lit(n_good)}
        )
    )
    other_path_counts = col("parent_good") - col("good"), col("parent_n") - col("n")
    host_prior = _shrink_to_prior(
        *other_path_counts, (n_good + 1) / (n_total + 2), host_strength
    )
    priors = materialize_iteration(
        path_stats.select(
            "path", "n", col("good").alias("path_good"), host_prior.alias("host_prior")
        )
    )

    other_doc_counts = col("path_good") - col("good"), col("n") - 1
    log_likelihood_ratio = col("log_odds") - classifier.base_log_odds
    return (
        scored.join(broadcast_if_small(priors), "path")
        .withColumn(
            "path_prior",
            _shrink_to_prior(
                *other_doc_counts,
                col("host_prior"),
                _estimate_prior_strength(path_stats),
            ),
        )
        .select(
            "doc_id",
            _sigmoid(col("log_odds")).alias("text_score"),
            "host_prior",
            "path_prior",
            _sigmoid(log_likelihood_ratio + _logit(col("path_prior"))).alias("score"),
        )
    )
