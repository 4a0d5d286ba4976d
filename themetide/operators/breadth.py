"""Market breadth of volume surges, estimated from sketches that are built per task and merged by Spark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from themetide.functions.dates import week_start
from themetide.functions.numeric import as_double, history_window, surge
from themetide.settings import SignalSettings

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def surge_quantiles(
    indicators: DataFrame, threshold: float = SignalSettings.energy_threshold
) -> DataFrame:
    """Aggregate volume surges by month: exact counts (total and at or above threshold) and approximate quantiles."""
    return (
        indicators.where(col("volume_surge").isNotNull())
        .groupBy(trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_values"),
            count_if(col("volume_surge") >= threshold).alias("n_surging"),
            percentile_approx(
                "volume_surge", list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def surge_breadth(
    bars: DataFrame, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Estimate the number of distinct tickers that traded and that surged in each week, month and year.

    Each bar is added to one HyperLogLog sketch, keyed by week and month; the three grains are unions of those sketches.
    """

    def build_ticker_sketch(condition: Column) -> Column:
        return hll_sketch_agg(when(condition, xxhash64("ticker")), _SKETCH_BITS)

    volume_surge = surge(
        as_double("volume"), history_window("ticker"), settings.surge_window
    )
    sketches = (
        bars.withColumn("volume_surge", volume_surge)
        .groupBy(
            week_start("trade_date").alias("week"),
            trunc("trade_date", "month").alias("month"),
        )
        .agg(
            count("*").alias("n_bars"),
            build_ticker_sketch(col("volume") > 0).alias("traded"),
            build_ticker_sketch(col("volume_surge") >= settings.energy_threshold).alias(
                "surging"
            ),
        )
        .withColumn("year", trunc("month", "year"))
    )
    return (
        sketches.unpivot(
            ["n_bars", "traded", "surging"],
            ["week", "month", "year"],
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_bars").alias("n_bars"),
            hll_sketch_estimate(hll_union_agg("traded")).alias("n_traded"),
            hll_sketch_estimate(hll_union_agg("surging")).alias("n_surging"),
        )
    )
