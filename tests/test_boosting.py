"""Test histogram-based gradient boosting against MLlib's GBTClassifier."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, rint, signum, xxhash64

from tests.comparing import assert_rows_equal
from tests.markets import session
from themetide.functions.numeric import round_for_comparison
from themetide.operators import boosting
from themetide.operators.binning import (
    N_BINS,
    count_rows_per_cell,
    partition_for_sampling,
    compute_split_thresholds,
)
from themetide.operators.features import FEATURES
from themetide.operators.folds import ClassBalance
from themetide.operators.model import SurgeModel, fit_model
from themetide.settings import ModelSettings


def make_noisy_training_df(spark, n_rows: int) -> DataFrame:
    """Build an imbalanced training set whose label is a noisy function of all features.

    One feature is zero-inflated and another has low cardinality.
    """
    noise_cols = {
        name: round_for_comparison(xxhash64("id", lit(name)) / 2.0**63)
        for name in [*FEATURES, "luck"]
    }
    noise_cols |= {
        FEATURES[2]: greatest(noise_cols[FEATURES[2]], lit(0.0)),
        FEATURES[3]: rint(noise_cols[FEATURES[3]] * 2),
    }
    key_cols = {"cluster_id": col("id"), "trade_date": lit(session(0))}
    return spark.range(n_rows).withColumns(
        {
            **key_cols,
            **noise_cols,
            "label": (sum(noise_cols.values()) > 1.5).cast("int"),
        }
    )


@pytest.mark.parametrize(
    "n_rows", [3_000, 40_000], ids=["all rows set the bins", "a sample sets the bins"]
)
def test_fitted_model_matches_mllib(spark, monkeypatch, n_rows):
    for name, value in {
        "_ROWS_PER_TASK": 15_000,
        "_ROWS_PER_BLOCK": 2_000,
        "_TREES_PER_CHECKPOINT": 8,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    training_df = make_noisy_training_df(spark, n_rows)
    settings = ModelSettings(n_trees=10)
    classifier = GBTClassifier(
        weightCol="weight",
        maxIter=10,
        maxDepth=3,
        stepSize=0.1,
        seed=42,
        maxBins=N_BINS,
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), classifier]
    )
    expected = SurgeModel(
        pipeline.fit(partition_for_sampling(training_df, ClassBalance.of(training_df))),
        settings,
    )
    actual = fit_model(training_df, settings)
    sample_df = training_df.where("id < 3000")
    assert_rows_equal(actual.score(sample_df), expected.score(sample_df))
    assert actual.importances() == pytest.approx(expected.importances(), abs=1e-9)


def test_aggregates_rows_with_same_bins_and_preserves_total_count(spark):
    training_df = make_noisy_training_df(spark, 20_000).withColumns(
        {name: signum(name) for name in FEATURES}
    )
    cells_df = count_rows_per_cell(
        training_df,
        compute_split_thresholds(training_df, ClassBalance.of(training_df), seed=42),
    )
    assert_rows_equal(
        cells_df.agg(count("*"), F.sum("count")),
        [(training_df.select(*FEATURES, "label").distinct().count(), 20_000)],
    )


def test_histogram_pass_scans_cells_once_per_feature_pair(monkeypatch):
    rng = np.random.default_rng(0)
    scan_sizes = []
    original_bincount = np.bincount
    bins = rng.integers(0, N_BINS, (len(FEATURES), 500), dtype=np.uint8)
    counts = rng.integers(1, 256, 500, dtype=np.uint8)
    margins = rng.normal(size=500)
    expected = [
        original_bincount(indices, counts * (4 / (1 + np.exp(2 * margins))), N_BINS)
        for indices in bins
    ]
    monkeypatch.setattr(
        np,
        "bincount",
        lambda indices, *args: scan_sizes.append(len(indices))
        or original_bincount(indices, *args),
    )
    (actual,) = boosting._compute_histograms(
        N_BINS, (), [()], [(1, bins, counts, margins)]
    )
    assert actual[0, 1, 1] == pytest.approx(np.array(expected), abs=1e-9)
    assert scan_sizes == [500] * 3


def test_histogram_passes_read_blocks_from_deserialized_cache(spark, monkeypatch):
    storage_levels = []
    original_summed = boosting._summed

    def record_storage_level(blocks, *args):
        storage_levels.append(blocks.getStorageLevel())
        return original_summed(blocks, *args)

    monkeypatch.setattr(boosting, "_summed", record_storage_level)
    fit_model(
        make_noisy_training_df(spark, 500), ModelSettings(n_trees=5, tree_depth=1)
    )
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 5


@pytest.mark.parametrize("n_leaves", [1, 2, 7, 300])
def test_routes_cells_to_correct_leaf_for_any_tree_shape(n_leaves):
    rng, paths = np.random.default_rng(n_leaves), [()]
    while len(paths) < n_leaves:
        leaf_idx, feature, split_bin = rng.integers(
            [len(paths), len(FEATURES), N_BINS]
        ).tolist()
        paths[leaf_idx : leaf_idx + 1] = [
            (*paths[leaf_idx], (feature, split_bin, is_left))
            for is_left in (True, False)
        ]
    leaves = dict(zip(paths, rng.normal(size=n_leaves)))
    bins = rng.integers(0, N_BINS, (len(FEATURES), 2_000), dtype=np.uint8)
    *_, margins = boosting._update_margins(
        [leaves], (1, bins, np.ones(2_000), np.zeros(2_000))
    )
    assert (
        margins.tolist()
        == sum(
            value * boosting._node_mask(bins, path) for path, value in leaves.items()
        ).tolist()
    )
