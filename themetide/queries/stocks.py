"""Queries for ticker-level metrics."""

from pyspark.sql import DataFrame, SparkSession

from themetide.operators import breadth, indicators
from themetide.operators.deliveries import select_latest_deliveries, prune_old_days
from themetide.settings import SignalSettings
from themetide.sources.market import Market

_IS_LATEST = "row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC, delivery_id DESC) = 1"
LATEST_BARS_SQL = f"SELECT * FROM price_bars QUALIFY {_IS_LATEST}"
LATEST_FLOWS_SQL = f"SELECT * FROM investor_flows QUALIFY {_IS_LATEST}"


def ticker_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's daily trading value, volume and value surges, and one-day and five-day returns."""
    return indicators.ticker_indicators(Market(spark, folder).bars())


TICKER_INDICATORS_SQL = f"""
SELECT ticker, trade_date, trading_value,
    if(count(volume) OVER recent = 20, volume / nullif(sum(volume) OVER recent / 20, 0), NULL) AS volume_surge,
    if(count(trading_value) OVER recent = 20, trading_value / nullif(sum(trading_value) OVER recent / 20, 0), NULL)
        AS trading_value_surge,
    close_price / nullif(lag(close_price) OVER history, 0) - 1 AS daily_return,
    close_price / nullif(lag(close_price, 5) OVER history, 0) - 1 AS ret_5d
FROM (SELECT *, close_price::DOUBLE * volume AS trading_value FROM ({LATEST_BARS_SQL}))
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date), recent AS (history ROWS 19 PRECEDING)
"""


def institutional_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's daily institutional and foreign net buying as a share of gross investor flow."""
    return indicators.institutional_ratio(Market(spark, folder).flows())


INSTITUTIONAL_RATIO_SQL = f"""
SELECT ticker, trade_date,
    (institution::HUGEINT + foreigner)::DOUBLE AS net_buying,
    (abs(institution::HUGEINT) + abs(foreigner) + coalesce(abs(other_corp), 0) + coalesce(abs(individual), 0))::DOUBLE
        AS gross_flow,
    net_buying / nullif(gross_flow, 0) AS net_institutional
FROM ({LATEST_FLOWS_SQL})
WHERE institution IS NOT NULL AND foreigner IS NOT NULL
"""


def ticker_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's latest surges, five-day return and price, for screening."""
    lookback_rows = indicators.snapshot_lookback_rows(SignalSettings.surge_window)
    return indicators.ticker_snapshot(
        select_latest_deliveries(
            prune_old_days(Market(spark, folder).table("price_bars"), lookback_rows)
        )
    )


TICKER_SNAPSHOT_SQL = f"""
SELECT ticker, trade_date,
    round_even(trading_value_surge * 100, 0) / 100 AS tv_surge,
    round_even(volume_surge * 100, 0) / 100 AS vol_surge,
    ret_5d, close_price
FROM ({TICKER_INDICATORS_SQL}) JOIN ({LATEST_BARS_SQL}) USING (ticker, trade_date)
QUALIFY count(*) OVER (PARTITION BY ticker) >= 20 AND trade_date = max(trade_date) OVER (PARTITION BY ticker)
"""


def buying_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count each ticker's consecutive trading days of institutional and foreign net buying, for screening."""
    return indicators.buying_streaks(Market(spark, folder).flows())


BUYING_STREAKS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS row_no FROM ({INSTITUTIONAL_RATIO_SQL})
),
measured AS (
    SELECT *, row_no - max(if(net_buying > 0, 0, row_no)) OVER (PARTITION BY ticker ORDER BY trade_date) AS run_days,
        row_no > max(if(net_buying > 0, 0, row_no)) OVER (PARTITION BY ticker) AS is_open
    FROM numbered
)
SELECT ticker, max(trade_date) AS last_date, count(*) FILTER (is_open) AS streak_days,
    coalesce(sum(net_buying) FILTER (is_open), 0) AS streak_buying, max(run_days) AS longest_days
FROM measured GROUP BY ticker
"""


def approx_surge_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate monthly volume surge quantiles, to show how rarely the signal threshold is reached."""
    return breadth.surge_quantiles(ticker_indicators(spark, folder))


def approx_surge_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of traded and surging tickers per week, month and year."""
    return breadth.surge_breadth(Market(spark, folder).bars())
