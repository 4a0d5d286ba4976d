"""Reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from themetide.operators import reports
from themetide.queries._stages import theme_signals
from themetide.queries.correlations import PANEL_RETURNS_SQL
from themetide.queries.signals import CLUSTER_SIGNALS_SQL
from themetide.queries.stocks import TICKER_SNAPSHOT_SQL, ticker_snapshot
from themetide.sources.market import Market

WEEK_END_SQL = "trade_date + (7 - isodow(trade_date))::INT"


def signal_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the theme-days with a combined signal: a volume surge with institutional and foreign net buying."""
    return reports.signal_timeline(theme_signals(spark, folder))


SIGNAL_TIMELINE_SQL = f"""
SELECT cluster_id, trade_date, trading_value_surge, net_institutional FROM ({CLUSTER_SIGNALS_SQL}) WHERE combined_signal
"""


def daily_surge_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot trading-value surge into a date-by-theme matrix with one row per trading day."""
    return reports.daily_surge_pivot(theme_signals(spark, folder))


DAILY_SURGE_PIVOT_SQL = f"""
SELECT trade_date, count(*) AS n_clusters,
    map_from_entries(list((cluster_id, trading_value_surge) ORDER BY cluster_id)) AS surges
FROM ({CLUSTER_SIGNALS_SQL}) WHERE trading_value_surge IS NOT NULL GROUP BY trade_date
"""


def weekly_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean trading-value surge on a dense theme-by-week grid."""
    return reports.weekly_heatmap(theme_signals(spark, folder))


WEEKLY_SURGES_SQL = f"""
SELECT cluster_id, {WEEK_END_SQL} AS week_end, avg(trading_value_surge) AS surge
FROM ({CLUSTER_SIGNALS_SQL}) WHERE trading_value_surge IS NOT NULL GROUP BY ALL
"""

WEEKLY_HEATMAP_SQL = f"""
WITH weekly AS MATERIALIZED ({WEEKLY_SURGES_SQL}),
weeks AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM weekly)
SELECT cluster_id, week_end, '클러스터 ' || cluster_id AS cluster_label, surge
FROM (SELECT DISTINCT cluster_id FROM weekly) CROSS JOIN weeks LEFT JOIN weekly USING (cluster_id, week_end)
"""


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return each theme's member count and its members' names and tickers."""
    market = Market(spark, folder)
    return reports.member_lists(market.members(), market.table("security_names"))


_NAMED_MEMBERS_SQL = """
SELECT ticker, cluster_id, coalesce(nullif(issuer_name, ''), ticker) AS shown_name,
    shown_name || ' (' || ticker || ')' AS display_label
FROM theme_members LEFT JOIN security_names USING (ticker)
"""

MEMBER_LISTS_SQL = f"""
SELECT cluster_id, count(*) AS n_members, string_agg(display_label, ', ' ORDER BY ticker) AS members
FROM ({_NAMED_MEMBERS_SQL}) GROUP BY cluster_id
"""


def theme_top_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each theme's top five stocks by latest trading-value surge, formatted for display."""
    market = Market(spark, folder)
    stocks = reports.top_stocks_per_theme(
        ticker_snapshot(spark, folder), market.members()
    )
    formatted_df = reports.with_display_texts(stocks, market.table("security_names"))
    return formatted_df.select(
        "cluster_id", "pick_rank", "ticker", *reports.STOCK_COLUMNS
    )


THEME_TOP_STOCKS_SQL = f"""
SELECT cluster_id,
    (row_number() OVER (PARTITION BY cluster_id ORDER BY tv_surge DESC NULLS LAST, ticker))::INT AS pick_rank,
    ticker, shown_name AS issuer_name, format('{{:,}}원', close_price) AS price_text, tv_surge, vol_surge,
    format('{{:.1f}}%', ret_5d * 100) AS return_text, display_label
FROM ({TICKER_SNAPSHOT_SQL}) JOIN ({_NAMED_MEMBERS_SQL}) USING (ticker)
QUALIFY pick_rank <= 5
"""


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of a run's price, theme and signal coverage."""
    market = Market(spark, folder)
    return reports.run_summary(
        market.bars(), market.members(), theme_signals(spark, folder)
    )


RUN_SUMMARY_SQL = f"""
SELECT (SELECT count(DISTINCT ticker) FROM price_bars) AS n_tickers,
    (SELECT count(DISTINCT trade_date) FROM ({PANEL_RETURNS_SQL})) AS n_sessions,
    (SELECT count(DISTINCT cluster_id) FROM theme_members) AS n_clusters,
    count(*) AS signal_rows, count(*) FILTER (combined_signal) AS combined_signals,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM ({CLUSTER_SIGNALS_SQL})
"""
