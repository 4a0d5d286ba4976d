"""Point-in-time evaluation of signals and achievable returns, as opposed to results based on the restated history."""

from bisect import insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lead, struct, when

from themetide.functions.numeric import COMPARE_DECIMALS, history_window
from themetide.operators.deliveries import (
    DAY_KEY,
    DELIVERY_ORDER,
    select_latest_deliveries,
)
from themetide.operators.indicators import (
    WEEK_ROWS,
    institutional_ratio,
    ticker_indicators,
)
from themetide.operators.signals import THEME_DAY, has_buying_data, meets_threshold
from themetide.settings import SURGE_BASES, SignalSettings

PICK_METRICS = [*SURGE_BASES, "net_institutional"]

_SKILL_SCHEMA = "trade_date date, metric string, n_tickers bigint, rank_correlation double, excess_correlation double"


def _point_in_time_surges(bar_deliveries: DataFrame, window_size: int) -> DataFrame:
    """Compute the volume surge of each bar received by the end of its trade date, using only data known by then.

    Deliveries are first deduplicated per trade date and as-of date, so the calendar bounds each ticker's group size.
    """

    def replay_versions(versions):
        days, volumes, surges = [], {}, {}
        for row in versions.sort_by(
            [("known_on", "ascending"), ("trade_date", "ascending")]
        ).to_pylist():
            day = row["trade_date"]
            if day not in volumes:
                insort(days, day)
            volumes[day] = row["volume"]
            recent = [volumes[window_day] for window_day in days[-window_size:]]
            if (
                day == row["known_on"]
                and len(recent) == window_size
                and None not in recent
                and sum(recent)
            ):
                surges[day] = row["volume"] * window_size / sum(recent)
        return pa.table(
            {
                "ticker": pa.repeat(versions["ticker"][0], len(surges)),
                "trade_date": pa.array(surges, pa.date32()),
                "volume_surge": pa.array(surges.values(), pa.float64()),
            }
        )

    known_on = greatest(col("received_at").cast("date"), "trade_date").alias("known_on")
    latest_volume = F.max(struct(*DELIVERY_ORDER, "volume"))["volume"].alias("volume")
    by_ticker = (
        bar_deliveries.groupBy(*DAY_KEY, known_on).agg(latest_volume).groupBy("ticker")
    )
    return by_ticker.applyInArrow(
        replay_versions, "ticker string, trade_date date, volume_surge double"
    )


def signals_as_known(
    bar_deliveries: DataFrame,
    flow_deliveries: DataFrame,
    members: DataFrame,
    signals: DataFrame,
    settings: SignalSettings = SignalSettings(),
) -> DataFrame:
    """Compare the final ``signals`` with the volume signal as known at the end of each day and classify the outcome."""
    buying = institutional_ratio(
        select_latest_deliveries(
            flow_deliveries.where("date(received_at) <= trade_date")
        )
    )
    point_in_time = (
        _point_in_time_surges(bar_deliveries, settings.surge_window)
        .unionByName(buying, allowMissingColumns=True)
        .join(members, "ticker")
        .groupBy(*THEME_DAY)
        .agg(
            *(
                avg(name).alias(f"known_{name}")
                for name in ("volume_surge", "net_institutional")
            )
        )
    )
    fired = meets_threshold("known_volume_surge", settings.energy_threshold)
    final = col("combined_signal")
    if has_buying_data(signals):
        fired &= meets_threshold("known_net_institutional", settings.quality_threshold)
    outcome = (
        when(fired & final, "confirmed")
        .when(fired, "withdrawn")
        .when(final, "hindsight")
        .otherwise("none")
    )
    return signals.join(point_in_time, THEME_DAY, "left").select(
        *point_in_time.columns,
        fired.alias("known_signal"),
        final.alias("final_signal"),
        outcome.alias("outcome"),
    )


def _member_outcomes(
    bars: DataFrame, flows: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the theme, metrics and one-week forward return for each member and date."""
    return (
        ticker_indicators(bars)
        .withColumn(
            "fwd_return", lead("ret_5d", WEEK_ROWS).over(history_window("ticker"))
        )
        .join(members, "ticker")
        .dropna(subset=[*THEME_DAY, "fwd_return"])
        .join(institutional_ratio(flows), DAY_KEY, "left")
        .select(*THEME_DAY, *PICK_METRICS, "fwd_return")
    )


def _centred_ranks(values: np.ndarray) -> np.ndarray:
    """Return mean-centred ranks. Values that tie after rounding get their average rank."""
    _, inverse, n_tied = np.unique(
        values.round(COMPARE_DECIMALS), return_inverse=True, return_counts=True
    )
    return (n_tied.cumsum() - (n_tied + len(values)) / 2)[inverse]


def _correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    denominator = np.sqrt((x * x).sum() * (y * y).sum())
    return (x * y).sum() / denominator if denominator else None


def _compute_daily_skill(day: pa.Table) -> pa.Table:
    _, theme_indices, theme_sizes = np.unique(
        day["cluster_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    returns = day["fwd_return"].to_numpy()
    excess_returns = (
        returns - (np.bincount(theme_indices, returns) / theme_sizes)[theme_indices]
    )
    counts = []
    rank_correlations = []
    excess_correlations = []
    for metric in PICK_METRICS:
        values = day[metric].to_numpy()
        eligible = (theme_sizes[theme_indices] > 1) & ~np.isnan(values)
        ranks = _centred_ranks(values[eligible])
        counts.append(len(ranks))
        rank_correlations.append(_correlation(ranks, _centred_ranks(returns[eligible])))
        excess_correlations.append(
            _correlation(ranks, _centred_ranks(excess_returns[eligible]))
        )
    return pa.table(
        {
            "trade_date": pa.repeat(day["trade_date"][0], len(PICK_METRICS)),
            "metric": PICK_METRICS,
            "n_tickers": counts,
            "rank_correlation": pa.array(rank_correlations, pa.float64()),
            "excess_correlation": pa.array(excess_correlations, pa.float64()),
        }
    )


def stock_pick_skill(
    bars: DataFrame, flows: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute each metric's daily rank correlation with the one-week forward return and the excess return.

    Excess return is relative to the theme mean, so themes with a single member that day are excluded. All rankings for
    a date share one shuffle, which moves five values per member to that date's task.
    """
    by_date = _member_outcomes(bars, flows, members).groupBy("trade_date")
    return by_date.applyInArrow(_compute_daily_skill, _SKILL_SCHEMA).where(
        col("n_tickers") > 0
    )
