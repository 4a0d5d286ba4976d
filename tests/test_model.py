"""Tests that the surge model learns a synthetic signal and is evaluated without label leakage."""

import math
from collections import defaultdict
from itertools import accumulate, permutations
from statistics import fmean

import pytest
from pyspark.sql.functions import avg, col, lit, rand, when, xxhash64
from tests.comparing import assert_rows_equal, collect_rows
from tests.markets import make_df, session
from themetide.operators import folds
from themetide.operators.features import (
    FEATURES,
    scoring_features,
    training_set,
    with_labels,
)
from themetide.operators.model import (
    cross_validate,
    feature_importance,
    fit_model,
    rank_themes,
    top_themes,
)
from themetide.operators.monitoring import compute_shapley_values
from themetide.operators.signals import cluster_signals
from themetide.settings import ModelSettings
from themetide.sources.market import Market
from themetide.sources.scratch import materialize

# Five trees are enough for the synthetic signal. The default 100 trees are tested on the sample market data.
SMALL_MODEL_SETTINGS = ModelSettings(n_trees=5)


@pytest.fixture(scope="module")
def signals(spark, planted_folder):
    market = Market(spark, planted_folder)
    return cluster_signals(market.bars(), market.flows(), market.members())


@pytest.fixture(scope="module")
def training(signals):
    return materialize(training_set(signals))


@pytest.fixture(scope="module")
def model(training):
    return fit_model(training, SMALL_MODEL_SETTINGS)


def test_validation_labels_do_not_leak_into_training(training):
    split = folds.split_by_position(training, n_folds=1)
    flipped_label = when(split.folds[0].validates(), 1 - col("label")).otherwise(
        col("label")
    )
    flipped_split = folds.Split(
        split.rows.withColumn("label", flipped_label), split.folds
    )
    assert_rows_equal(
        cross_validate(flipped_split, SMALL_MODEL_SETTINGS).drop("label"),
        cross_validate(split, SMALL_MODEL_SETTINGS).drop("label"),
    )


def test_skips_folds_with_single_class_training_data(training):
    df = materialize(
        training.withColumn(
            "label", when(col("cluster_id") < 3, 0).otherwise(col("label"))
        )
    )
    assert_rows_equal(
        cross_validate(folds.split_by_position(df), SMALL_MODEL_SETTINGS)
        .select("fold")
        .distinct(),
        [(4,), (5,)],
    )


def test_model_is_independent_of_row_order(training, model):
    assert_rows_equal(
        fit_model(training.orderBy(rand(1)).repartition(7), SMALL_MODEL_SETTINGS).score(
            training
        ),
        model.score(training),
    )


def test_model_with_row_sampling_is_independent_of_parallelism(spark, monkeypatch):
    noise = {name: xxhash64("id", lit(name)) / 2.0**63 for name in FEATURES}
    df = spark.range(80_000).withColumns(
        {"cluster_id": col("id"), "trade_date": lit(session(0)), **noise}
    )
    df = df.withColumn("label", (sum(noise.values()) > 1).cast("int"))
    scores = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        scores.append(
            collect_rows(
                fit_model(df.repartition(cores), SMALL_MODEL_SETTINGS).score(
                    df.where("id < 2000")
                )
            )
        )
    assert_rows_equal(*scores)


def test_shapley_values_average_marginal_contributions_over_permutations(
    spark, signals, training, model
):
    baseline = training.agg(*map(avg, FEATURES)).first()
    instance = (
        scoring_features(signals).where("cluster_id = 2").select(*FEATURES).first()
    )
    coalitions = [
        (mask, *((instance if mask >> bit & 1 else baseline)[bit] for bit in range(6)))
        for mask in range(64)
    ]
    coalitions_df = make_df(
        spark,
        coalitions,
        ", ".join(["mix int", *(f"{name} double" for name in FEATURES)]),
    )
    probs = dict(collect_rows(model.score(coalitions_df).select("mix", "surge_prob")))
    contributions = defaultdict(list)
    for order in permutations(range(6)):
        for bit, mask in zip(order, accumulate(1 << bit for bit in order)):
            contributions[bit].append(probs[mask] - probs[mask - (1 << bit)])
    expected = [
        (
            2,
            FEATURES[i],
            instance[i],
            baseline[i],
            probs[0],
            probs[63],
            fmean(contributions[i]),
        )
        for i in range(6)
    ]
    assert len(set(probs.values())) > 1
    assert_rows_equal(
        compute_shapley_values(signals, model).where("cluster_id = 2"), expected
    )


def test_null_signals_are_scored_as_zero_but_stay_null_in_output(signals, model):
    with_nulls = signals.withColumns(
        {name: when(col("cluster_id") < 3, col(name)) for name in FEATURES[:3]}
    )
    ranked = sorted(
        rank_themes(with_nulls, model).collect(),
        key=lambda row: (-row.surge_prob, row.cluster_id),
    )
    assert [row.cluster_rank for row in ranked] == [1, 2, 3, 4, 5]
    assert [row.cluster_id for row in ranked if row.volume_surge is None] == [3, 4]
    zero_filled = model.score(scoring_features(with_nulls)).select(
        "cluster_id", "surge_prob"
    )
    assert_rows_equal(zero_filled, [(row.cluster_id, row.surge_prob) for row in ranked])
    assert_rows_equal(top_themes(with_nulls, model, 3), ranked[:3])


def test_only_non_constant_feature_has_importance(training):
    df = training.withColumns(
        {name: lit(1.0) for name in FEATURES if name != "surge_ma5"}
    )
    means = dict(df.groupBy("label").avg("surge_ma5").collect())
    unused = [
        (name, 1.0, 1.0, 0.0, rank)
        for rank, name in enumerate(sorted(set(FEATURES) - {"surge_ma5"}), start=2)
    ]
    importances = feature_importance(df, fit_model(df, SMALL_MODEL_SETTINGS))
    assert_rows_equal(importances, [("surge_ma5", means[1], means[0], 1.0, 1), *unused])


def test_constant_features_give_equal_class_probabilities(training):
    df = training.withColumns({name: lit(1.0) for name in FEATURES})
    constant_model = fit_model(df, SMALL_MODEL_SETTINGS)
    assert_rows_equal(
        constant_model.score(df).select("surge_prob").distinct(), [(0.5,)]
    )
    assert set(constant_model.importances().values()) == {0.0}
