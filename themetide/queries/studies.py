"""Signal performance and theme rotation analyses."""

from pyspark.sql import DataFrame, SparkSession

from themetide.operators import rotation, studies
from themetide.queries._stages import theme_signals
from themetide.queries.features import LABELLED_SIGNALS_SQL
from themetide.queries.reports import WEEK_END_SQL, WEEKLY_SURGES_SQL
from themetide.queries.signals import CLUSTER_SIGNALS_SQL
from themetide.queries.stocks import (
    LATEST_BARS_SQL,
    TICKER_INDICATORS_SQL,
    ticker_indicators,
)
from themetide.sources.market import Market

_NUMBERED_SIGNALS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY trade_date) AS row_no,
    count(*) OVER (PARTITION BY cluster_id) AS n_rows
FROM ({LABELLED_SIGNALS_SQL})
"""


def signal_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each theme's consecutive signal days into episodes with their duration, peak surge and forward return."""
    return studies.signal_episodes(theme_signals(spark, folder))


SIGNAL_EPISODES_SQL = f"""
SELECT cluster_id, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_days,
    max(volume_surge) AS peak_surge, last(fwd_return ORDER BY trade_date) AS fwd_return,
    bool_or(row_no = n_rows) AS is_open
FROM (
    SELECT *, row_no - row_number() OVER (PARTITION BY cluster_id ORDER BY trade_date) AS episode
    FROM ({_NUMBERED_SIGNALS_SQL}) WHERE combined_signal
)
GROUP BY cluster_id, episode
"""


def signal_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top contributors to each combined signal, to distinguish broad moves from single-stock spikes."""
    members = Market(spark, folder).members()
    return studies.signal_contributors(
        theme_signals(spark, folder), ticker_indicators(spark, folder), members
    )


SIGNAL_CONTRIBUTORS_SQL = f"""
SELECT cluster_id, trade_date,
    (row_number() OVER (theme_day ORDER BY round(volume_surge, 9) DESC, ticker))::INT AS member_rank,
    ticker, volume_surge, volume_surge / sum(volume_surge) OVER theme_day AS surge_share,
    count(*) OVER theme_day AS n_members
FROM ({TICKER_INDICATORS_SQL})
JOIN theme_members USING (ticker)
JOIN (SELECT cluster_id, trade_date FROM ({CLUSTER_SIGNALS_SQL}) WHERE combined_signal) USING (cluster_id, trade_date)
WHERE volume_surge IS NOT NULL
WINDOW theme_day AS (PARTITION BY cluster_id, trade_date)
QUALIFY member_rank <= 3
"""


def signal_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hit rate and lift for each combination of the volume surge and institutional buying signals."""
    return studies.hit_rates(theme_signals(spark, folder))


HIT_RATES_SQL = f"""
SELECT energy_signal, quality_signal, count(*) AS n_days, count(*) FILTER (label = 1) AS n_hits, avg(label) AS hit_rate,
    avg(fwd_return) AS mean_fwd_return, hit_rate / nullif(max(base_rate), 0) AS lift
FROM (SELECT *, avg(label) OVER () AS base_rate FROM ({LABELLED_SIGNALS_SQL}) WHERE fwd_return IS NOT NULL)
GROUP BY energy_signal, quality_signal
"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare hit rate, recall and forward return across a grid of signal thresholds for both surge metrics."""
    return studies.threshold_sweep(theme_signals(spark, folder))


THRESHOLD_SWEEP_SQL = f"""
WITH days AS MATERIALIZED ({LABELLED_SIGNALS_SQL}),
trials AS (
    SELECT *,
        round(if(basis = 'volume_surge', volume_surge, trading_value_surge), 9) >= energy_threshold
        AND (round(net_institutional, 9) >= quality_threshold OR NOT EXISTS (FROM days WHERE net_institutional <> 0))
            AS fires
    FROM (SELECT unnest(['volume_surge', 'trading_value_surge']) AS basis)
    CROSS JOIN (SELECT unnest([1.5, 2, 2.5, 3])::DOUBLE AS energy_threshold)
    CROSS JOIN (SELECT unnest([0.05, 0.1, 0.2])::DOUBLE AS quality_threshold)
    LEFT JOIN days ON fwd_return IS NOT NULL
)
SELECT basis, energy_threshold, quality_threshold, count(*) FILTER (fires) AS n_fired,
    count(*) FILTER (fires AND label = 1) AS n_hits, n_hits / nullif(n_fired, 0) AS hit_rate,
    n_hits / nullif(sum(label), 0) AS recall, avg(fwd_return) FILTER (fires) AS mean_fwd_return
FROM trials GROUP BY basis, energy_threshold, quality_threshold
"""


def signal_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean return, volume surge and net buying from 5 trading days before a combined signal to 20 after."""
    return studies.event_study(theme_signals(spark, folder))


EVENT_STUDY_SQL = f"""
WITH days AS MATERIALIZED ({_NUMBERED_SIGNALS_SQL})
SELECT row_offset::INT AS row_offset, count(*) AS n_events, avg(cluster_return) AS mean_return,
    avg(volume_surge) AS mean_volume_surge, avg(net_institutional) AS mean_net_institutional
FROM (SELECT cluster_id, row_no, unnest(range(-5, 21)) AS row_offset FROM days WHERE combined_signal) AS events
JOIN days ON days.cluster_id = events.cluster_id AND days.row_no = events.row_no + row_offset
GROUP BY ALL
"""


def signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest holding each theme for five trading days after its combined signal against an all-theme benchmark."""
    return studies.signal_backtest(theme_signals(spark, folder))


SIGNAL_BACKTEST_SQL = f"""
WITH positions AS (
    SELECT *, bool_or(combined_signal) OVER earlier AS is_held FROM ({CLUSTER_SIGNALS_SQL})
    WINDOW earlier AS (PARTITION BY cluster_id ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
daily AS (
    SELECT trade_date, count(cluster_return) FILTER (is_held) AS n_held,
        coalesce(avg(cluster_return) FILTER (is_held), 0) AS strategy_return,
        coalesce(avg(cluster_return), 0) AS benchmark_return
    FROM positions GROUP BY trade_date
)
SELECT *, product(1 + strategy_return) OVER (ORDER BY trade_date) AS strategy_value,
    product(1 + benchmark_return) OVER (ORDER BY trade_date) AS benchmark_value
FROM daily
"""


def theme_money_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each theme's weekly share of trading value and its week-over-week change."""
    market = Market(spark, folder)
    return rotation.money_share(market.bars(), market.members())


MONEY_SHARE_SQL = f"""
WITH weekly AS (
    SELECT cluster_id, {WEEK_END_SQL} AS week_end, sum(close_price::DOUBLE * volume) AS trading_value
    FROM ({LATEST_BARS_SQL}) JOIN theme_members USING (ticker)
    WHERE close_price IS NOT NULL AND volume IS NOT NULL GROUP BY ALL
)
SELECT *, value_share - lag(value_share) OVER (PARTITION BY cluster_id ORDER BY week_end) AS share_change
FROM (SELECT *, trading_value / nullif(sum(trading_value) OVER (PARTITION BY week_end), 0) AS value_share FROM weekly)
"""


def theme_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each theme's total return, volatility and maximum drawdown, to assess a recommendation's risk."""
    return rotation.theme_performance(theme_signals(spark, folder))


THEME_PERFORMANCE_SQL = f"""
WITH held AS (
    SELECT *, product(1 + cluster_return) OVER (PARTITION BY cluster_id ORDER BY trade_date) AS worth
    FROM ({CLUSTER_SIGNALS_SQL}) WHERE cluster_return IS NOT NULL
)
SELECT cluster_id, count(*) AS n_days, product(1 + cluster_return) - 1 AS total_return,
    stddev_pop(cluster_return) * sqrt(250) AS volatility, max(drawdown) AS max_drawdown,
    arg_max(drawdown, trade_date) AS last_drawdown
FROM (
    SELECT *, 1 - worth / greatest(max(worth) OVER (PARTITION BY cluster_id ORDER BY trade_date), 1) AS drawdown
    FROM held
)
GROUP BY cluster_id
"""


def rotation_path(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's leading theme, its consecutive weeks in the lead and the previous week's leader."""
    return rotation.rotation_path(theme_signals(spark, folder))


ROTATION_PATH_SQL = f"""
WITH ranked AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY week_end) AS week_no,
        row_number() OVER (PARTITION BY week_end ORDER BY round(surge, 9) DESC, cluster_id) AS place
    FROM ({WEEKLY_SURGES_SQL})
),
leaders AS (
    SELECT *, lag(cluster_id) OVER (ORDER BY week_no) AS previous_cluster_id,
        week_no - row_number() OVER (PARTITION BY cluster_id ORDER BY week_no) AS reign
    FROM ranked WHERE place = 1
)
SELECT leaders.week_end, leaders.cluster_id, leaders.surge, previous_cluster_id, ranked.place::INT AS previous_rank,
    (row_number() OVER (PARTITION BY leaders.cluster_id, reign ORDER BY leaders.week_no))::INT AS weeks_in_lead
FROM leaders LEFT JOIN ranked ON ranked.cluster_id = leaders.cluster_id AND ranked.week_no = leaders.week_no - 1
"""


def theme_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each theme's top three follower themes by one-week lagged correlation of trading-value surge."""
    return rotation.lead_lag(theme_signals(spark, folder))


LEAD_LAG_SQL = f"""
WITH weekly AS MATERIALIZED ({WEEKLY_SURGES_SQL}),
pairs AS (
    SELECT a.cluster_id AS leader_id, b.cluster_id AS follower_id, count(*)::INT AS n_weeks,
        corr(a.surge, b.surge) AS correlation
    FROM weekly AS a JOIN weekly AS b ON b.week_end = a.week_end + 7 AND a.cluster_id <> b.cluster_id
    GROUP BY ALL
    HAVING n_weeks >= 10 AND least(stddev_pop(a.surge), stddev_pop(b.surge)) > 1e-13
)
SELECT leader_id,
    (row_number() OVER (PARTITION BY leader_id ORDER BY round(correlation, 9) DESC, follower_id))::INT AS follower_rank,
    follower_id, n_weeks, correlation
FROM pairs QUALIFY follower_rank <= 3
"""
