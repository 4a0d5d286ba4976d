"""Features and labels for training and scoring the surge model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number, when

from themetide.functions.numeric import (
    full_window_sum,
    history_window,
    last_non_null,
    trailing_mean,
)
from themetide.operators.signals import THEME_DAY
from themetide.settings import ModelSettings

# Maps each signal column to its moving average column. Both are used as features.
MOVING_AVERAGES = {
    "volume_surge": "surge_ma5",
    "trading_value_surge": "tv_surge_ma5",
    "net_institutional": "inst_ma5",
}
FEATURES = [*MOVING_AVERAGES, *MOVING_AVERAGES.values()]


def with_labels(
    signals: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Add ``fwd_return``, the theme's uncompounded forward return, and ``label``, which is 0 if that is null."""
    fwd_return = full_window_sum(
        "cluster_return", history_window("cluster_id"), 1, settings.horizon
    )
    label = when(col("fwd_return") >= settings.surge_return, 1).otherwise(0)
    return signals.withColumn("fwd_return", fwd_return).withColumn("label", label)


def training_set(
    signals: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return the features and label of every theme-day with no missing features."""
    window = history_window("cluster_id")
    averages = {
        name: trailing_mean(base, window, settings.feature_window)
        for base, name in MOVING_AVERAGES.items()
    }
    required_columns = (
        [*FEATURES, "fwd_return"] if settings.drop_unlabeled else FEATURES
    )
    complete_rows = (
        with_labels(signals, settings)
        .withColumns(averages)
        .dropna(subset=required_columns)
    )
    return complete_rows.select(*THEME_DAY, *FEATURES, "label")


def label_distribution(training: DataFrame) -> DataFrame:
    """Return each label's row count, share of rows and balanced class weight."""
    global_window = Window.partitionBy()
    total = F.sum("n_rows").over(global_window)
    n_classes = count("*").over(global_window)
    return (
        training.groupBy("label")
        .agg(count("*").alias("n_rows"))
        .select(
            "label",
            "n_rows",
            (col("n_rows") / total).alias("share"),
            n_classes.cast("int").alias("n_classes"),
            (total / (n_classes * col("n_rows"))).alias("weight"),
        )
    )


def latest_features(
    signals: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return one row per theme with each signal's last non-null value and its mean over the most recent rows.

    Unlike in training, nulls are skipped so that every theme can be scored. A feature with no values is null. Both
    sides of the join are reduced to a few rows per theme before the shuffle.
    """
    recency_rank = row_number().over(
        Window.partitionBy("cluster_id").orderBy(desc("trade_date"))
    )
    latest = signals.groupBy("cluster_id").agg(
        F.max("trade_date").alias("last_date"),
        *(last_non_null(base).alias(base) for base in MOVING_AVERAGES)
    )
    means = (
        signals.withColumn("age", recency_rank)
        .where(col("age") <= settings.feature_window)
        .groupBy("cluster_id")
        .agg(*(avg(base).alias(name) for base, name in MOVING_AVERAGES.items()))
    )
    return latest.join(means, "cluster_id")


def scoring_features(
    signals: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return the latest features for scoring, with missing values filled with 0."""
    return latest_features(signals, settings).fillna(0.0, FEATURES)
