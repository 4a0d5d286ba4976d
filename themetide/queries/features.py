"""Queries for model inputs: labels, features and cross-validation folds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from themetide.operators import evaluation, features, folds, monitoring
from themetide.operators.signals import THEME_DAY
from themetide.queries._stages import theme_signals
from themetide.queries.signals import CLUSTER_SIGNALS_SQL
from themetide.sources.scratch import materialize


def surge_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each theme-day by whether its five-session forward return is at least 3%."""
    return features.with_labels(theme_signals(spark, folder)).select(
        *THEME_DAY, "fwd_return", "label"
    )


LABELLED_SIGNALS_SQL = f"""
SELECT *, if(count(cluster_return) OVER ahead = 5, sum(cluster_return) OVER ahead, NULL) AS fwd_return,
    if(fwd_return >= 0.03, 1, 0) AS label
FROM ({CLUSTER_SIGNALS_SQL})
WINDOW ahead AS (PARTITION BY cluster_id ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
"""

SURGE_LABELS_SQL = (
    f"SELECT cluster_id, trade_date, fwd_return, label FROM ({LABELLED_SIGNALS_SQL})"
)


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six features and the label for every theme-day with no missing features."""
    return features.training_set(theme_signals(spark, folder))


TRAINING_SET_SQL = f"""
SELECT cluster_id, trade_date, volume_surge, trading_value_surge, net_institutional,
    avg(volume_surge) OVER recent AS surge_ma5,
    avg(trading_value_surge) OVER recent AS tv_surge_ma5,
    avg(net_institutional) OVER recent AS inst_ma5,
    label
FROM ({LABELLED_SIGNALS_SQL})
WINDOW recent AS (PARTITION BY cluster_id ORDER BY trade_date ROWS 4 PRECEDING)
QUALIFY count(volume_surge + trading_value_surge + net_institutional) OVER recent = 5
"""


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training set's class distribution and balanced class weights."""
    return features.label_distribution(training_set(spark, folder))


LABEL_DISTRIBUTION_SQL = f"""
SELECT label, n_rows, n_rows / sum(n_rows) OVER () AS share, (count(*) OVER ())::INT AS n_classes,
    sum(n_rows) OVER () / (n_classes * n_rows) AS weight
FROM (SELECT label, count(*) AS n_rows FROM ({TRAINING_SET_SQL}) GROUP BY label)
"""


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each theme's signal history into the six features used for model scoring."""
    return features.scoring_features(theme_signals(spark, folder))


SCORING_FEATURES_SQL = f"""
SELECT cluster_id, max(trade_date) AS last_date,
    coalesce(arg_max(aged.volume_surge, trade_date), 0) AS volume_surge,
    coalesce(arg_max(aged.trading_value_surge, trade_date), 0) AS trading_value_surge,
    coalesce(arg_max(aged.net_institutional, trade_date), 0) AS net_institutional,
    coalesce(avg(aged.volume_surge) FILTER (age <= 5), 0) AS surge_ma5,
    coalesce(avg(aged.trading_value_surge) FILTER (age <= 5), 0) AS tv_surge_ma5,
    coalesce(avg(aged.net_institutional) FILTER (age <= 5), 0) AS inst_ma5
FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY trade_date DESC) AS age FROM ({CLUSTER_SIGNALS_SQL})
) AS aged
GROUP BY cluster_id
"""


def _folds_sql(order_by: str, gap: int) -> str:
    return f"""
    WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY {order_by}) - 1 AS place FROM ({TRAINING_SET_SQL})),
    bounds AS (
        SELECT fold, n // 6 AS step, n - (6 - fold) * step AS opens
        FROM (SELECT unnest([1, 2, 3, 4, 5]) AS fold, (SELECT max(place) + 1 FROM numbered) AS n)
        WHERE n >= 6
    ),
    used AS (
        SELECT fold, cluster_id, trade_date, if(place < opens, 'train', 'validate') AS fold_role, label
        FROM numbered JOIN bounds ON place < opens - {gap} OR place BETWEEN opens AND opens + step - 1
    )
    SELECT *,
        if(fold_role = 'train', count(*) OVER part / (count(DISTINCT label) OVER part * count(*) OVER alike), NULL)
            AS weight
    FROM used
    WINDOW part AS (PARTITION BY fold, fold_role), alike AS (PARTITION BY fold, fold_role, label)
    """


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Split the training set by row position into five expanding-window folds, each with balanced class weights."""
    return folds.fold_rows(
        folds.split_by_position(materialize(training_set(spark, folder)))
    )


EXPANDING_FOLDS_SQL = _folds_sql("cluster_id, trade_date", gap=0)


def date_ordered_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Split by date into five expanding-window folds, with a five-session gap before each validation period."""
    return folds.fold_rows(
        folds.split_by_date(materialize(training_set(spark, folder)))
    )


DATE_ORDERED_FOLDS_SQL = _folds_sql("trade_date", gap=5)


def signal_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the combined signal as a surge predictor on each fold, as a baseline for the model."""
    signals = theme_signals(spark, folder)
    split = folds.split_by_position(materialize(features.training_set(signals)))
    return evaluation.signal_baseline_report(split, signals).drop(
        "n_predicted", "n_correct"
    )


SIGNAL_BASELINE_SQL = f"""
WITH guesses AS MATERIALIZED (
    SELECT fold, label, combined_signal::INT AS prediction
    FROM ({EXPANDING_FOLDS_SQL}) JOIN ({CLUSTER_SIGNALS_SQL}) USING (cluster_id, trade_date)
    WHERE fold_role = 'validate'
),
classes AS (
    SELECT fold, kind, count(*) FILTER (label = kind) AS support,
        coalesce(avg((label = kind)::INT) FILTER (prediction = kind), 0) AS p,
        coalesce(avg((prediction = kind)::INT) FILTER (label = kind), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        avg((label = prediction)::INT) AS accuracy
    FROM guesses JOIN (SELECT DISTINCT fold, unnest([label, prediction]) AS kind FROM guesses) USING (fold)
    GROUP BY fold, kind
)
SELECT fold, kind::VARCHAR AS class_name, p AS "precision", r AS recall, f AS f1, support, accuracy FROM classes
UNION ALL
SELECT fold, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT, max(accuracy) FROM classes GROUP BY fold
UNION ALL
SELECT fold, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY fold
"""


def feature_drift(
    spark: SparkSession, folder: str, baseline_end: date = date(2024, 9, 30)
) -> DataFrame:
    """Measure monthly feature drift (PSI) against the data up to ``baseline_end``, to decide when to retrain."""
    return monitoring.feature_drift(
        training_set(spark, folder), col("trade_date") <= baseline_end
    )


FEATURE_DRIFT_SQL = f"""
WITH long AS (
    SELECT feature, date_trunc('month', trade_date)::DATE AS month_start, amount, trade_date <= '2024-09-30' AS is_early
    FROM ({TRAINING_SET_SQL})
    UNPIVOT (amount FOR feature IN ({", ".join(features.FEATURES)}))
),
baseline AS (SELECT feature, list(round(amount, 9) ORDER BY amount) AS sorted FROM long WHERE is_early GROUP BY ALL),
binned AS (
    SELECT long.*, len([cut FOR cut IN cuts IF cut < round(amount, 9)]) AS bin
    FROM long JOIN (SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM baseline)
    USING (feature)
),
slots AS (SELECT *, unnest(range(10)) AS slot FROM binned),
months AS (
    SELECT feature, month_start, slot, count(*) AS n_rows, avg(amount) AS mean_value,
        (count(*) FILTER (bin = slot) + 0.5) / (count(*) + 5) AS p
    FROM slots GROUP BY ALL
),
usual AS (
    SELECT feature, slot, (count(*) FILTER (bin = slot) + 0.5) / (count(*) + 5) AS q
    FROM slots WHERE is_early GROUP BY ALL
)
SELECT feature, month_start, max(n_rows) AS n_rows, max(mean_value) AS mean_value, sum((p - q) * ln(p / q)) AS drift
FROM months JOIN usual USING (feature, slot) GROUP BY ALL
"""
