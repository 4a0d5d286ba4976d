"""The surge model: class-balanced gradient-boosted trees on the six theme features."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from themetide.errors import InsufficientDataError
from themetide.functions.numeric import round_for_comparison
from themetide.operators.boosting import fit_boosted_trees
from themetide.operators.features import FEATURES, latest_features
from themetide.operators.folds import ClassBalance, Fold, Split
from themetide.operators.ordering import with_row_number
from themetide.operators.signals import THEME_DAY
from themetide.session import run_concurrently
from themetide.settings import ModelSettings
from themetide.sources.frames import empty_frame


@dataclass(frozen=True)
class SurgeModel:
    """A fitted pipeline and the settings used to build its features."""

    stages: PipelineModel
    settings: ModelSettings

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``surge_prob``, the probability of label 1."""
        return self.stages.transform(df).select(
            *df.columns, vector_to_array("probability")[1].alias("surge_prob")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its share of the total split gain."""
        return dict(
            zip(FEATURES, self.stages.stages[-1].featureImportances.toArray().tolist())
        )


def require_both_labels(balance: ClassBalance) -> None:
    if balance.n_classes < 2:
        raise InsufficientDataError(
            f"Training needs both labels; found {balance.n_positive} positive and {balance.n_negative} negative rows."
        )


def fit_model(
    training_df: DataFrame,
    settings: ModelSettings = ModelSettings(),
    balance: ClassBalance | None = None,
) -> SurgeModel:
    """Fit the model on all input rows. Pass a precomputed class ``balance`` to skip counting the labels.

    Features are rounded to remove floating-point noise, so the same training set produces the same trees regardless
    of how it was computed or the number of cores.
    """
    balance = balance or ClassBalance.of(training_df)
    require_both_labels(balance)
    rounded = training_df.select(
        *THEME_DAY,
        *(round_for_comparison(name).alias(name) for name in FEATURES),
        "label",
    )
    gbt = GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.tree_depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        fit_boosted_trees(rounded, balance, gbt),
    ]
    return SurgeModel(PipelineModel(stages), settings)


def cross_validate(
    split: Split, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Score each fold's validation rows with a model fitted on its training rows. Single-class folds are skipped."""
    spark = split.rows.sparkSession

    def score_fold(fold: Fold) -> DataFrame:
        model = fit_model(split.rows.where(fold.trains()), settings, fold.balance)
        scored = model.score(split.rows.where(fold.validates()))
        return scored.select(
            lit(fold.number).alias("fold"), *THEME_DAY, "label", "surge_prob"
        )

    fold_predictions = run_concurrently(
        spark, [partial(score_fold, fold) for fold in split.fittable_folds]
    )
    empty_df = empty_frame(
        spark,
        "fold int, cluster_id bigint, trade_date date, label int, surge_prob double",
    )
    predictions = reduce(DataFrame.unionByName, fold_predictions, empty_df)
    return predictions.withColumn("prediction", (col("surge_prob") > 0.5).cast("int"))


def _theme_probabilities(signals: DataFrame, model: SurgeModel) -> DataFrame:
    """Score each theme's latest features. Null signals are filled with 0 for scoring but stay null in the output."""
    latest = latest_features(signals, model.settings).withColumn(
        "shown", struct("volume_surge", "net_institutional")
    )
    return model.score(latest.fillna(0.0, FEATURES)).select(
        "cluster_id", "shown.*", "surge_prob"
    )


def probability_sort_order() -> list[Column]:
    return [desc("surge_prob"), asc("cluster_id")]


def rank_themes(signals: DataFrame, model: SurgeModel) -> DataFrame:
    """Return every theme with its latest signals, predicted surge probability and ``cluster_rank``."""
    ranked = with_row_number(
        _theme_probabilities(signals, model), "cluster_rank", probability_sort_order()
    )
    return ranked.withColumn("cluster_rank", col("cluster_rank").cast("int"))


def top_themes(signals: DataFrame, model: SurgeModel, n_themes: int) -> DataFrame:
    """Return the top ``n_themes`` rows of ``rank_themes`` without a full sort."""
    top_n = (
        _theme_probabilities(signals, model)
        .orderBy(*probability_sort_order())
        .limit(n_themes)
    )
    return top_n.withColumn(
        "cluster_rank", row_number().over(Window.orderBy(*probability_sort_order()))
    )


def feature_importance(training_df: DataFrame, model: SurgeModel) -> DataFrame:
    """Return each feature's importance and its mean value in the positive and negative classes."""
    feature_stats = [
        struct(
            lit(name).alias("feature"),
            avg(when(col("label") == 1, col(name))).alias("mean_positive"),
            avg(when(col("label") == 0, col(name))).alias("mean_negative"),
            lit(importance).alias("importance"),
        )
        for name, importance in model.importances().items()
    ]
    features = training_df.agg(array(*feature_stats).alias("features")).select(
        inline("features")
    )
    return features.withColumn(
        "importance_rank",
        row_number().over(Window.orderBy(desc("importance"), "feature")),
    )
