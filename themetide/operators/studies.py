"""Evaluation of the combined signal: episodes, contributors, hit rates and a rule-based backtest."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from themetide.functions.numeric import round_for_comparison, history_window
from themetide.operators.deliveries import DAY_KEY
from themetide.operators.features import with_labels
from themetide.operators.signals import THEME_DAY, has_buying_data
from themetide.settings import SURGE_BASES, ModelSettings
from themetide.sources.scratch import materialize

ENERGY_THRESHOLDS = (1.5, 2.0, 2.5, 3.0)
QUALITY_THRESHOLDS = (0.05, 0.1, 0.2)


def signal_episodes(
    signals: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Group each theme's consecutive signal days into episodes with their length, peak surge and forward return."""
    theme_window = history_window("cluster_id")
    episode_id = count_if(~col("combined_signal")).over(
        theme_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_labels(signals, settings)
        .withColumns(
            {
                "episode": episode_id,
                "is_last": lead("trade_date").over(theme_window).isNull(),
            }
        )
        .where("combined_signal")
        .groupBy("cluster_id", "episode")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            count("*").alias("n_days"),
            F.max("volume_surge").alias("peak_surge"),
            max_by("fwd_return", "trade_date").alias("fwd_return"),
            F.max("is_last").alias("is_open"),
        )
        .drop("episode")
    )


def signal_contributors(
    signals: DataFrame, indicators: DataFrame, members: DataFrame, n_top: int = 3
) -> DataFrame:
    """Return the top members by volume surge for each combined signal, with their share of the theme's total surge."""
    signal_days = signals.where("combined_signal").select(*THEME_DAY)
    surges = (
        indicators.select(*DAY_KEY, "volume_surge").dropna().join(members, "ticker")
    )
    surges = materialize(surges.join(signal_days, THEME_DAY, "left_semi"))
    totals = surges.groupBy(*THEME_DAY).agg(
        F.sum("volume_surge").alias("total"), count("*").alias("n_members")
    )
    rank = row_number().over(
        Window.partitionBy(*THEME_DAY).orderBy(
            round_for_comparison("volume_surge").desc(), "ticker"
        )
    )
    top_members = surges.withColumn("member_rank", rank).where(
        col("member_rank") <= n_top
    )
    share = try_divide("volume_surge", "total").alias("surge_share")
    return top_members.join(totals, THEME_DAY).select(
        *THEME_DAY, "member_rank", "ticker", "volume_surge", share, "n_members"
    )


def _with_known_outcome(signals: DataFrame, settings: ModelSettings) -> DataFrame:
    return with_labels(signals, settings).where(col("fwd_return").isNotNull())


def hit_rates(
    signals: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute the hit rate and its lift over the base rate for each combination of the energy and quality flags."""
    global_window = Window.partitionBy()
    base_rate = F.sum("n_hits").over(global_window) / F.sum("n_days").over(
        global_window
    )
    return (
        _with_known_outcome(signals, settings)
        .groupBy("energy_signal", "quality_signal")
        .agg(
            count("*").alias("n_days"),
            F.sum("label").alias("n_hits"),
            avg("label").alias("hit_rate"),
            avg("fwd_return").alias("mean_fwd_return"),
        )
        .withColumn("lift", try_divide("hit_rate", base_rate))
    )


def _highest_threshold_met(column: str, thresholds: Sequence[float]) -> Column:
    thresholds_met = (
        when(round_for_comparison(column) >= threshold, float(threshold))
        for threshold in thresholds
    )
    return greatest(lit(float("-inf")), *thresholds_met).alias(column)


def threshold_sweep(
    signals: DataFrame,
    energy_thresholds: Sequence[float] = ENERGY_THRESHOLDS,
    quality_thresholds: Sequence[float] = QUALITY_THRESHOLDS,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compute hit rate, recall and mean forward return for each surge metric and threshold pair.

    Days are pre-aggregated by the highest thresholds they meet, so the rules are evaluated on only a few buckets.
    """
    buckets = (
        _with_known_outcome(signals, settings)
        .groupBy(
            *(
                _highest_threshold_met(basis, energy_thresholds)
                for basis in SURGE_BASES
            ),
            _highest_threshold_met("net_institutional", quality_thresholds),
        )
        .agg(
            count("*").alias("n_days"),
            F.sum("label").alias("n_rises"),
            F.sum("fwd_return").alias("total_return"),
        )
    )
    # A zero-count bucket ensures every rule has an output row even when the input is empty.
    empty_bucket = signals.sparkSession.range(1).select(lit(0).alias("n_days"))
    skip_quality = not has_buying_data(signals)
    rules = [
        struct(
            lit(basis).alias("basis"),
            lit(float(energy)).alias("energy_threshold"),
            lit(float(quality)).alias("quality_threshold"),
            (
                (col(basis) >= energy)
                & ((col("net_institutional") >= quality) | lit(skip_quality))
            ).alias("fires"),
        )
        for basis, energy, quality in product(
            SURGE_BASES, energy_thresholds, quality_thresholds
        )
    ]

    def sum_if_fired(column: str) -> Column:
        return F.sum(when(col("fires"), col(column)).otherwise(0))

    return (
        buckets.unionByName(empty_bucket, allowMissingColumns=True)
        .select("*", inline(array(*rules)))
        .groupBy("basis", "energy_threshold", "quality_threshold")
        .agg(
            sum_if_fired("n_days").alias("n_fired"),
            sum_if_fired("n_rises").alias("n_hits"),
            try_divide(sum_if_fired("n_rises"), sum_if_fired("n_days")).alias(
                "hit_rate"
            ),
            try_divide(sum_if_fired("n_rises"), F.sum("n_rises")).alias("recall"),
            try_divide(sum_if_fired("total_return"), sum_if_fired("n_days")).alias(
                "mean_fwd_return"
            ),
        )
    )


def event_study(
    signals: DataFrame, rows_before: int = 5, rows_after: int = 20
) -> DataFrame:
    """Compute the mean return, volume surge and net buying ratio at each row offset from a combined signal.

    A sliding window collects the events near each row, which avoids a self-join.
    """
    theme_window = history_window("cluster_id")
    event_row = when(col("combined_signal"), col("row_no"))
    return (
        signals.withColumn("row_no", row_number().over(theme_window))
        .withColumn(
            "events",
            collect_list(event_row).over(
                theme_window.rowsBetween(-rows_after, rows_before)
            ),
        )
        .withColumn("event_row", explode("events"))
        .groupBy((col("row_no") - col("event_row")).alias("row_offset"))
        .agg(
            count("*").alias("n_events"),
            avg("cluster_return").alias("mean_return"),
            avg("volume_surge").alias("mean_volume_surge"),
            avg("net_institutional").alias("mean_net_institutional"),
        )
    )


def signal_backtest(
    signals: DataFrame, holding_rows: int = ModelSettings.horizon
) -> DataFrame:
    """Compute daily and compounded returns of holding each theme after its combined signal, benchmarked to all themes."""
    is_held = F.max("combined_signal").over(
        history_window("cluster_id").rowsBetween(-holding_rows, -1)
    )
    daily_returns = (
        signals.withColumn("held_return", when(is_held, col("cluster_return")))
        .groupBy("trade_date")
        .agg(
            count("held_return").alias("n_held"),
            avg("held_return").alias("strategy_return"),
            avg("cluster_return").alias("benchmark_return"),
        )
        .fillna(0.0, ["strategy_return", "benchmark_return"])
    )
    cumulative_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_returns.withColumns(
        {
            f"{name}_value": F.product(1 + col(f"{name}_return")).over(
                cumulative_window
            )
            for name in ("strategy", "benchmark")
        }
    )
