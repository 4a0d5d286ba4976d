"""Aggregate per-ticker indicators into daily theme signals.

*Energy* is a surge in a theme's trading activity and *quality* is net buying by institutional and foreign investors.
The hypothesis is that the two together precede a price increase.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from themetide.functions.numeric import round_for_comparison
from themetide.operators.deliveries import DAY_KEY
from themetide.operators.indicators import institutional_ratio, ticker_indicators
from themetide.settings import SignalSettings
from themetide.sources.scratch import materialize

THEME_DAY = ["cluster_id", "trade_date"]
METRICS = ["volume_surge", "trading_value_surge", "net_institutional", "cluster_return"]


def _member_price_and_flow_metrics(
    bars: DataFrame, flows: DataFrame, members: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return price and flow metrics for tickers mapped to a theme.

    The membership table grows with the market, so Spark is left to choose the join strategy by size.
    """
    price_metrics = ticker_indicators(bars, window).select(
        *DAY_KEY,
        "volume_surge",
        "trading_value_surge",
        "daily_return",
        lit(True).alias("has_bar"),
    )
    flow_metrics = institutional_ratio(flows).select(
        *DAY_KEY, "net_institutional", lit(True).alias("has_flow")
    )
    members = members.select("ticker", "cluster_id")
    return price_metrics.join(members, "ticker"), flow_metrics.join(members, "ticker")


def member_metrics(
    bars: DataFrame,
    flows: DataFrame,
    members: DataFrame,
    surge_window: int = SignalSettings.surge_window,
) -> DataFrame:
    """Combine each member's daily price and flow metrics with a full outer join."""
    price_metrics, flow_metrics = _member_price_and_flow_metrics(
        bars, flows, members, surge_window
    )
    return price_metrics.join(flow_metrics, [*DAY_KEY, "cluster_id"], "full").select(
        *DAY_KEY,
        "cluster_id",
        "volume_surge",
        "trading_value_surge",
        "daily_return",
        "net_institutional",
        col("has_bar").isNotNull().alias("has_bar"),
        col("has_flow").isNotNull().alias("has_flow"),
    )


def aggregate_theme_days(
    bars: DataFrame, flows: DataFrame, members: DataFrame, surge_window: int
) -> DataFrame:
    """Compute equal-weighted means of member metrics per theme and day, with bar and flow coverage flags.

    Averages ignore nulls, so the inputs are unioned instead of joined, and large themes are partially aggregated
    before the shuffle.
    """
    price_metrics, flow_metrics = _member_price_and_flow_metrics(
        bars, flows, members, surge_window
    )
    return (
        price_metrics.withColumnRenamed("daily_return", "cluster_return")
        .unionByName(flow_metrics, allowMissingColumns=True)
        .groupBy(*THEME_DAY)
        .agg(
            *(avg(metric).alias(metric) for metric in METRICS),
            (count("has_bar") > 0).alias("has_bar"),
            (count("has_flow") > 0).alias("has_flow"),
        )
    )


def apply_coverage(theme_days: DataFrame) -> DataFrame:
    """Drop themes without ``any_bars`` and set the buying ratio to 0 on all days for themes without ``any_flows``."""
    buying_ratio = when(col("any_flows"), col("net_institutional")).otherwise(0.0)
    return (
        theme_days.where("any_bars")
        .withColumn("net_institutional", buying_ratio)
        .select(*THEME_DAY, *METRICS)
    )


def theme_metrics(
    bars: DataFrame, flows: DataFrame, members: DataFrame, surge_window: int
) -> DataFrame:
    """Compute the four metrics for each theme and day."""
    theme_window = Window.partitionBy("cluster_id")
    coverage = {
        "any_bars": F.max("has_bar").over(theme_window),
        "any_flows": F.max("has_flow").over(theme_window),
    }
    return apply_coverage(
        aggregate_theme_days(bars, flows, members, surge_window).withColumns(coverage)
    )


def has_buying_data(metrics: DataFrame) -> bool:
    """Check whether any theme has non-zero net buying on any day. If none does, the quality check is skipped."""
    return not metrics.where(col("net_institutional") != 0).isEmpty()


def meets_threshold(value: Column | str, threshold: Column | float) -> Column:
    """Check whether the value is at least the threshold. Nulls evaluate to false."""
    return coalesce(round_for_comparison(value) >= threshold, lit(False))


def with_flags(
    metrics: DataFrame, settings: SignalSettings, check_quality: bool
) -> DataFrame:
    energy = meets_threshold(settings.energy_basis, settings.energy_threshold)
    quality = (
        meets_threshold("net_institutional", settings.quality_threshold)
        if check_quality
        else lit(True)
    )
    return metrics.select(
        *THEME_DAY,
        *METRICS,
        energy.alias("energy_signal"),
        quality.alias("quality_signal"),
        (energy & quality).alias("combined_signal"),
    )


def cluster_signals(
    bars: DataFrame,
    flows: DataFrame,
    members: DataFrame,
    settings: SignalSettings = SignalSettings(),
) -> DataFrame:
    """Compute the four metrics and three signal flags for each theme and day.

    The quality flag depends on the whole table, so the metrics are materialized. This also makes the result cheap to
    reuse.
    """
    metrics = materialize(theme_metrics(bars, flows, members, settings.surge_window))
    return with_flags(metrics, settings, has_buying_data(metrics))
