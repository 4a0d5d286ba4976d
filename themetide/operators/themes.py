"""Cluster tickers into themes from price data, as of a single date or at each quarter end."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, lag, min_by, struct, when

from themetide.functions.dates import period_ends
from themetide.operators.correlation import MIN_DATES
from themetide.operators.linkage import build_tree
from themetide.operators.micro_clusters import approx_themes
from themetide.operators.panel import Residuals, market_residuals
from themetide.operators.skew import with_group_size
from themetide.operators.tree import cut_tree
from themetide.settings import ClusterSettings
from themetide.sources.scratch import materialize


def cluster_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("cluster_id").agg(count("*").alias("n_members"))


def with_sizes(members: DataFrame, min_size: int = 1) -> DataFrame:
    """Add ``n_members`` and drop themes smaller than ``min_size``. Cluster ids are not renumbered."""
    return with_group_size(members, "n_members", ["cluster_id"]).where(
        col("n_members") >= min_size
    )


def _with_sizes_by_date(members: DataFrame) -> DataFrame:
    """Add ``n_members`` per date and theme. The theme count per date is fixed, so the sizes are safe to broadcast."""
    sizes = members.groupBy("as_of", "cluster_id").agg(count("*").alias("n_members"))
    sized_members = members.join(broadcast(sizes), ["as_of", "cluster_id"])
    return sized_members.select("as_of", "ticker", "cluster_id", "n_members")


def _cluster(residuals: Residuals, settings: ClusterSettings) -> DataFrame:
    members = _with_sizes_by_date(
        cut_tree(build_tree(residuals), [settings.n_clusters])
    )
    return members.where(col("n_members") >= settings.min_size).drop("n_members")


def residuals_as_of(
    bars: DataFrame, settings: ClusterSettings, as_of: date | None = None
) -> Residuals:
    """Compute market residuals up to the latest session, ignoring bars after ``as_of`` if it is given."""
    bars_as_of = bars.where(col("trade_date") <= as_of) if as_of else bars
    return market_residuals(
        bars_as_of, settings.correlation_window, fill_gaps=not settings.keep_gaps
    )


def find_themes(
    residuals: Residuals, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """Build a cluster map of ``n_clusters`` themes, then drop those smaller than ``min_size``."""
    residuals.require_tickers(settings.n_clusters)
    if settings.approximate:
        themes = approx_themes(residuals, settings.n_clusters)
        return themes.where(col("n_members") >= settings.min_size).drop("n_members")
    return _cluster(residuals, settings).drop("as_of")


def rolling_themes(
    bars: DataFrame,
    settings: ClusterSettings = ClusterSettings(),
    min_dates: int = MIN_DATES,
) -> DataFrame:
    """Build a separate cluster map for each quarter end with enough tickers and return history."""
    quarters = market_residuals(
        bars, settings.correlation_window, period_ends, fill_gaps=not settings.keep_gaps
    )
    eligible = quarters.only(
        lambda period: period.n_tickers >= settings.n_clusters
        and len(period.sessions) >= min_dates
    )
    return _cluster(eligible, settings)


def theme_lineage(snapshots: DataFrame) -> DataFrame:
    """Match each theme from ``rolling_themes`` to the previous snapshot's theme with the highest Jaccard similarity."""
    snapshots = materialize(snapshots)
    previous_dates = (
        snapshots.select("as_of")
        .distinct()
        .withColumn("previous", lag("as_of").over(Window.orderBy("as_of")))
        .dropna()
    )
    members = _with_sizes_by_date(snapshots)
    previous_members = members.toDF(
        "previous", "ticker", "parent_id", "n_parent_members"
    )
    jaccard = col("n_shared") / (
        col("n_members") + col("n_parent_members") - col("n_shared")
    )
    sort_key = when(col("parent_id").isNotNull(), struct(-jaccard, "parent_id"))
    return (
        members.join(broadcast(previous_dates), "as_of")
        .join(previous_members, ["previous", "ticker"], "left")
        .groupBy("as_of", "cluster_id", "n_members", "parent_id", "n_parent_members")
        .agg(count("*").alias("n_shared"))
        .groupBy("as_of", "cluster_id", "n_members")
        .agg(
            min_by(
                struct("parent_id", "n_shared", jaccard.alias("overlap")), sort_key
            ).alias("parent")
        )
        .select("as_of", "cluster_id", "n_members", "parent.*")
        .fillna(0, ["n_shared", "overlap"])
    )
