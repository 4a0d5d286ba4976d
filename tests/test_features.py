"""Test labels, features, folds and scores against hand-computed values."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.comparing import assert_rows_equal, collect_rows
from tests.markets import make_df, session
from themetide.errors import InvalidSettingError
from themetide.operators import features, folds
from themetide.operators.ordering import with_running_total
from themetide.settings import (
    ClusterSettings,
    CollectSettings,
    ModelSettings,
    SignalSettings,
)
from themetide.sources import schemas


def make_signals_from_values(spark, values):
    """Build signals for one theme, setting all four metrics to the given values on consecutive sessions."""
    rows = [
        (1, session(session_idx), *[value] * 4, False, False, False)
        for session_idx, value in enumerate(values)
    ]
    return make_df(spark, rows, schemas.SIGNALS)


def make_labelled_df(spark, rows):
    rows = [(theme, session(session_idx), label) for theme, session_idx, label in rows]
    return make_df(spark, rows, "cluster_id bigint, trade_date date, label int")


def test_label_uses_sum_of_next_five_returns(spark):
    labelled_df = features.with_labels(
        make_signals_from_values(spark, [0.0] + [0.01] * 5 + [-0.05, 0.0])
    ).orderBy("trade_date")
    forward_returns, labels = zip(
        *collect_rows(labelled_df.select("fwd_return", "label"))
    )
    assert forward_returns == pytest.approx(
        (0.05, -0.01, -0.02, None, None, None, None, None)
    )
    assert labels == (1, 0, 0, 0, 0, 0, 0, 0)


@pytest.mark.parametrize(
    "drop_unlabeled, kept", [(False, [4, *range(10, 17)]), (True, [10, 11])]
)
def test_training_set_requires_five_consecutive_values(spark, drop_unlabeled, kept):
    signals_df = make_signals_from_values(spark, [1.0] * 5 + [None] + [1.0] * 11)
    training_df = features.training_set(
        signals_df, ModelSettings(drop_unlabeled=drop_unlabeled)
    )
    assert_rows_equal(
        training_df.select("trade_date"),
        [(session(session_idx),) for session_idx in kept],
    )


@pytest.mark.parametrize(
    "values, latest, mean",
    [
        ([9.0, 1.0, 2.0, 3.0, 4.0, None], 4.0, 2.5),
        ([7.0] + [None] * 5, 7.0, 0.0),
        ([None], 0.0, 0.0),
    ],
)
def test_scoring_features_ignore_nulls(spark, values, latest, mean):
    expected = (1, session(len(values) - 1), *[latest] * 3, *[mean] * 3)
    assert_rows_equal(
        features.scoring_features(make_signals_from_values(spark, values)), [expected]
    )


def test_class_weights_balance_labels(spark):
    labelled_df = make_labelled_df(
        spark, [(1, session_idx, int(session_idx < 2)) for session_idx in range(10)]
    )
    assert_rows_equal(
        features.label_distribution(labelled_df),
        [(0, 8, 0.8, 2, 0.625), (1, 2, 0.2, 2, 2.5)],
    )
    assert_rows_equal(
        features.label_distribution(labelled_df.where("label = 0")),
        [(0, 8, 1.0, 1, 1.0)],
    )


def test_split_by_position_assigns_remainder_to_first_training_set(spark):
    rows = [
        (theme, session_idx, int(theme == 9))
        for theme in (9, -1)
        for session_idx in range(10)
    ]
    split = folds.split_by_position(make_labelled_df(spark, rows))
    expected = [(start, range(start, start + 3)) for start in (5, 8, 11, 14, 17)]
    assert [(fold.train_end, fold.validated) for fold in split.folds] == expected
    assert [fold.number for fold in split.fittable_folds] == [3, 4, 5]


def test_split_by_date_purges_days_whose_label_horizon_overlaps_validation(spark):
    training_df = make_labelled_df(
        spark,
        [(theme, session_idx, 0) for theme in (1, 2) for session_idx in range(18)],
    )
    folds_df = folds.fold_rows(folds.split_by_date(training_df))
    date_ranges_df = (
        folds_df.groupBy("fold", "fold_role")
        .agg(F.min("trade_date"), F.max("trade_date"))
        .where("fold in (1, 5)")
    )
    expected = [(1, "validate", 3, 5), (5, "train", 0, 9), (5, "validate", 15, 17)]
    assert_rows_equal(
        date_ranges_df,
        [
            (fold, role, session(first), session(last))
            for fold, role, first, last in expected
        ],
    )


def test_fewer_than_six_rows_give_no_folds(spark):
    assert folds.fold_rows(
        folds.split_by_position(
            make_labelled_df(spark, [(1, session_idx, 0) for session_idx in range(5)])
        )
    ).isEmpty()


def test_running_totals_accumulate_across_range_partitions(spark, many_partitions):
    df = spark.range(300).withColumn("side", col("id") % 10 == 0)
    totals_df = with_running_total(
        df, "total", col("id"), [desc("id")], ["side"]
    ).select("id", "total")
    expected = [
        (
            row_id,
            sum(n for n in range(row_id, 300) if (n % 10 == 0) == (row_id % 10 == 0)),
        )
        for row_id in range(300)
    ]
    assert_rows_equal(totals_df, expected)


@pytest.mark.parametrize(
    "kind, values",
    [
        (CollectSettings, {"history_start": date(2030, 1, 1)}),
        (ClusterSettings, {"n_clusters": 0}),
        (SignalSettings, {"energy_basis": "price"}),
        (ModelSettings, {"fold_order": "random"}),
    ],
)
def test_invalid_setting_error_includes_field_name(kind, values):
    with pytest.raises(InvalidSettingError, match=next(iter(values))):
        kind(**values)
