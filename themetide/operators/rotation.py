"""Weekly capital rotation between themes."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from themetide.functions.dates import week_end
from themetide.functions.numeric import round_for_comparison, history_window
from themetide.operators.correlation import top_partners_in_tile, rank_partners
from themetide.operators.indicators import trading_value
from themetide.operators.reports import weekly_heatmap, weekly_surges
from themetide.operators.tiles import Tile, Tiling, map_tiles_between
from themetide.sources.schemas import INVESTOR_CLASSES
from themetide.sources.scratch import materialize

THEME_WEEK = ["cluster_id", "week_end"]
SESSIONS_PER_YEAR = 250


def with_theme_week(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add the theme and week-ending date to each row, dropping unmapped tickers."""
    return df.join(members, "ticker").withColumn("week_end", week_end("trade_date"))


def money_share(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each theme's weekly trading value, its share of the total across themes and the change in that share."""
    values = bars.select(
        "ticker", "trade_date", trading_value().alias("trading_value")
    ).dropna()
    weekly = (
        with_theme_week(values, members)
        .groupBy(*THEME_WEEK)
        .agg(F.sum("trading_value").alias("trading_value"))
    )
    weekly = materialize(weekly)
    weekly_totals = weekly.groupBy("week_end").agg(
        F.sum("trading_value").alias("market_value")
    )
    prev_share = lag("value_share").over(
        Window.partitionBy("cluster_id").orderBy("week_end")
    )
    return (
        weekly.join(broadcast(weekly_totals), "week_end")
        .select(
            *THEME_WEEK,
            "trading_value",
            try_divide("trading_value", "market_value").alias("value_share")
        )
        .withColumn("share_change", col("value_share") - prev_share)
    )


def weekly_flows(flows: DataFrame, members: DataFrame) -> DataFrame:
    """Sum each theme's weekly net buying by investor class.

    Buying and selling offset each other, so the sums use decimals to avoid floating-point cancellation error.
    """
    totals = (
        F.sum(col(name).cast("decimal(28)")).cast("double").alias(name)
        for name in INVESTOR_CLASSES
    )
    return (
        with_theme_week(flows, members)
        .groupBy(*THEME_WEEK)
        .agg(count("*").alias("n_flows"), *totals)
    )


def rotation_path(signals: DataFrame) -> DataFrame:
    """Return each week's top theme with its prior-week rank, consecutive weeks in the lead and the previous leader."""
    sort_key = struct(
        (0.0 - round_for_comparison("surge")).alias("weakness"), "cluster_id"
    )
    weekly = materialize(weekly_surges(signals).withColumn("standing", sort_key))
    week_window = Window.orderBy("week_end")
    is_new_leader = ~col("cluster_id").eqNullSafe(col("previous_cluster_id"))
    weekly_leaders = materialize(
        weekly.groupBy("week_end")
        .agg(
            min_by("cluster_id", "standing").alias("cluster_id"),
            min_by("surge", "standing").alias("surge"),
        )
        .withColumn("week_no", row_number().over(week_window))
        .withColumn("previous_week", lag("week_end").over(week_window))
        .withColumn("previous_cluster_id", lag("cluster_id").over(week_window))
        .withColumn(
            "weeks_in_lead",
            col("week_no")
            + 1
            - F.max(when(is_new_leader, col("week_no"))).over(week_window),
        )
    )

    # Only one rank per week is needed, so count the themes ranked at or above it instead of sorting each week.
    next_leaders = weekly_leaders.select(
        "cluster_id", col("previous_week").alias("week_end")
    )
    rank_cutoffs = weekly.join(broadcast(next_leaders), THEME_WEEK).select(
        "week_end", col("standing").alias("mark")
    )
    prev_ranks = (
        weekly.join(broadcast(rank_cutoffs), "week_end")
        .groupBy(col("week_end").alias("previous_week"))
        .agg(
            count_if(col("standing") <= col("mark")).cast("int").alias("previous_rank")
        )
    )
    return weekly_leaders.join(broadcast(prev_ranks), "previous_week", "left").select(
        "week_end",
        "cluster_id",
        "surge",
        "previous_cluster_id",
        "previous_rank",
        "weeks_in_lead",
    )


def lead_lag(
    signals: DataFrame,
    n_followers: int = 3,
    min_weeks: int = 10,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """For each theme, find the themes whose trading value surge one week later is most correlated with its own."""

    def find_top_followers(tile: Tile) -> Iterator[dict]:
        tile = tile.correlate()
        is_other_theme = (
            tile.left["cluster_id"].to_numpy()[:, None]
            != tile.right["cluster_id"].to_numpy()
        )
        yield top_partners_in_tile(
            tile, is_other_theme & (tile.common >= min_weeks), n_followers, "cluster_id"
        )

    surge_series = sort_array(collect_list(struct("week_end", "surge")))["surge"]
    themes = materialize(
        weekly_heatmap(signals).groupBy("cluster_id").agg(surge_series.alias("weeks"))
    )
    n_themes = themes.count()
    leaders, followers = (
        themes.select(
            "cluster_id",
            F.slice("weeks", first_week, size("weeks") - 1).alias("series"),
        )
        for first_week in (1, 2)
    )
    candidates = map_tiles_between(
        tiling.scatter(leaders, n_themes, "cluster_id"),
        tiling.scatter(followers, n_themes, "cluster_id"),
        find_top_followers,
        "subject bigint, partner bigint, n_common int, correlation double",
    )
    ranked = rank_partners(candidates, n_followers)
    return ranked.toDF(
        "leader_id", "follower_rank", "follower_id", "n_weeks", "correlation"
    )


def theme_performance(signals: DataFrame) -> DataFrame:
    """Compute total return, annualized volatility and drawdowns for each theme as an equal-weighted portfolio."""
    cumulative_window = history_window("cluster_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        signals.where(col("cluster_return").isNotNull())
        .withColumn("value", product(1 + col("cluster_return")).over(cumulative_window))
        .withColumn(
            "drawdown",
            1
            - col("value") / greatest(F.max("value").over(cumulative_window), lit(1.0)),
        )
        .groupBy("cluster_id")
        .agg(
            count("*").alias("n_days"),
            (max_by("value", "trade_date") - 1).alias("total_return"),
            (stddev_pop("cluster_return") * SESSIONS_PER_YEAR**0.5).alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
            max_by("drawdown", "trade_date").alias("last_drawdown"),
        )
    )
