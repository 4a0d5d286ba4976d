"""Training, scoring and evaluation queries for the surge model, and the end-to-end pipelines that use it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from themetide.operators import evaluation, features, folds, model, monitoring
from themetide.operators.signals import THEME_DAY
from themetide.plans import full_run
from themetide.plans.collect import build_names
from themetide.plans.dashboard import build_dashboard
from themetide.plans.replay import replay_history
from themetide.plans.signals import build_signals
from themetide.plans.training import predict, rebuild_and_train, train
from themetide.plans.update import update_run
from themetide.queries._stages import (
    theme_signals,
    workspace_with_map,
    workspace_with_signals,
)
from themetide.queries.features import training_set
from themetide.sources.market import Market
from themetide.sources.scratch import materialize
from themetide.sources.workspace import Workspace


def train_surge_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate, fit and save the model, then score the training set."""
    training = train(workspace_with_signals(spark, folder))
    return training.scored_rows().select(*THEME_DAY, "label", "weight", "surge_prob")


def retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild signals from the saved cluster map, retrain and overwrite the model, and return a one-row summary."""
    workspace = workspace_with_map(spark, folder)
    training = rebuild_and_train(workspace)
    return training.scored_rows().agg(
        lit(workspace.load_signals().count()).cast("bigint").alias("signal_rows"),
        count("*").alias("n_samples"),
        F.sum("label").alias("n_positive"),
        avg("label").alias("positive_rate"),
        lit(training.folds_fitted).alias("folds_fitted"),
        evaluation.log_loss().alias("log_loss"),
    )


def predict_surge(spark: SparkSession, folder: str) -> DataFrame:
    """Save signals and a model, then reload both and rank all themes by predicted surge probability."""
    workspace = workspace_with_signals(spark, folder)
    train(workspace, validate=False)
    return predict(workspace)


def dashboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save the five recommendation dashboard tables and return the stock picks."""
    market = Market(spark, folder)
    workspace = workspace_with_map(spark, folder)
    build_signals(workspace)
    build_names(workspace, market.table("security_names"))
    train(workspace, validate=False)
    return build_dashboard(workspace).picks


def surge_score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Save signals and a model, then compute per-feature Shapley values for each theme's surge probability."""
    workspace = workspace_with_signals(spark, folder)
    train(workspace, validate=False)
    return monitoring.compute_shapley_values(
        workspace.load_signals(), workspace.load_model()
    )


def daily_update_run(spark: SparkSession, folder: str) -> DataFrame:
    """Save an initial run, ingest new listings and days, assign unmapped tickers and rank themes without retraining."""
    market = Market(spark, folder)
    workspace = workspace_with_map(spark, folder)
    build_signals(workspace)
    train(workspace, validate=False)
    return update_run(
        workspace, market.table("listings"), market.table("vendor_responses")
    )


def full_market_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and cluster all listed tickers, build signals and train, then summarize each stage's output per theme."""
    market = Market(spark, folder)
    workspace = Workspace.scratch(spark, market)
    return full_run.run_market(
        workspace, market.table("listings"), market.table("vendor_responses")
    )


def watchlist_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the watchlist, cluster it into five themes, build signals, train the model and rank the themes."""
    market = Market(spark, folder)
    workspace = Workspace.scratch(spark, market)
    return full_run.run_watchlist(
        workspace, market.table("watchlist"), market.table("vendor_responses")
    )


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold predictions from expanding-window cross-validation."""
    return model.cross_validate(
        folds.split_by_position(materialize(training_set(spark, folder)))
    )


def cross_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report precision, recall, F1 and accuracy for each expanding-window fold."""
    return evaluation.classification_report(cross_validate(spark, folder))


def _walk_forward(signals: DataFrame) -> DataFrame:
    return evaluation.walk_forward_scores(
        folds.split_by_date(materialize(features.training_set(signals)))
    )


def walk_forward_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score theme-days with models trained only on earlier dates, for out-of-sample evaluation."""
    return _walk_forward(theme_signals(spark, folder))


def model_pick_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the model's top two themes per day against an all-theme benchmark."""
    signals = theme_signals(spark, folder)
    return evaluation.pick_backtest(
        _walk_forward(signals), features.with_labels(signals)
    )


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the observed positive rate per probability bin, using models trained only on earlier dates."""
    return evaluation.calibration(
        model.cross_validate(
            folds.split_by_date(materialize(training_set(spark, folder)))
        )
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the importance of each of the surge model's six features."""
    training_df = materialize(training_set(spark, folder))
    return model.feature_importance(training_df, model.fit_model(training_df))


def point_in_time_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Recluster, retrain and pick stocks at each quarter end on point-in-time data, then measure the picks' returns."""
    market = Market(spark, folder)
    return replay_history(
        market.table("price_bars"),
        market.table("investor_flows"),
        market.table("listings"),
    )
