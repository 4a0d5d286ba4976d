"""Daily signal queries for the manually curated themes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from themetide.operators import hindsight, signals
from themetide.operators.deliveries import split_by_arrival
from themetide.plans.refresh import refresh_signals
from themetide.queries._stages import theme_signals, workspace_with_signals
from themetide.queries.stocks import INSTITUTIONAL_RATIO_SQL, TICKER_INDICATORS_SQL
from themetide.sources.market import Market
from themetide.sources.workspace import Workspace


def member_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Join each theme member's daily price and flow metrics, for drilling down into a theme's signal."""
    market = Market(spark, folder)
    return signals.member_metrics(market.bars(), market.flows(), market.members())


MEMBER_METRICS_SQL = f"""
SELECT ticker, trade_date, cluster_id, volume_surge, trading_value_surge, daily_return, net_institutional,
    prices.ticker IS NOT NULL AS has_bar, buying.ticker IS NOT NULL AS has_flow
FROM ({TICKER_INDICATORS_SQL}) AS prices
FULL JOIN ({INSTITUTIONAL_RATIO_SQL}) AS buying USING (ticker, trade_date)
JOIN theme_members USING (ticker)
"""


def build_cluster_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Build, save and reload each theme's daily surges, institutional buying, return and signal flags."""
    return workspace_with_signals(spark, folder).load_signals()


CLUSTER_SIGNALS_SQL = f"""
WITH metrics AS MATERIALIZED ({MEMBER_METRICS_SQL}),
days AS (
    SELECT cluster_id, trade_date, avg(volume_surge) AS volume_surge, avg(trading_value_surge) AS trading_value_surge,
        if(cluster_id IN (SELECT cluster_id FROM metrics WHERE has_flow), avg(net_institutional), 0)
            AS net_institutional,
        avg(daily_return) AS cluster_return
    FROM metrics
    WHERE cluster_id IN (SELECT cluster_id FROM metrics WHERE has_bar)
    GROUP BY cluster_id, trade_date
)
SELECT *,
    coalesce(round(volume_surge, 9) >= 2, false) AS energy_signal,
    coalesce(round(net_institutional, 9) >= 0.05, false) OR count(nullif(net_institutional, 0)) OVER () = 0
        AS quality_signal,
    energy_signal AND quality_signal AS combined_signal
FROM days
"""


def signals_in_range(
    spark: SparkSession,
    folder: str,
    start: date | None = date(2024, 7, 1),
    end: date | None = date(2024, 11, 29),
) -> DataFrame:
    """Load the saved signals within a date range. Values are computed over the full history before filtering."""
    return workspace_with_signals(spark, folder).load_signals(start, end)


SIGNALS_IN_RANGE_SQL = f"""
SELECT * FROM ({CLUSTER_SIGNALS_SQL}) WHERE trade_date BETWEEN DATE '2024-07-01' AND DATE '2024-11-29'
"""


def signals_refresh(
    spark: SparkSession, folder: str, cutoff: str = "2024-12-01"
) -> DataFrame:
    """Save signals from deliveries received before ``cutoff``, refresh them with the rest, and flag the new rows."""
    market = Market(spark, folder)
    workspace = Workspace.scratch(spark)
    early_bars, late_bars = split_by_arrival(market.table("price_bars"), cutoff)
    early_flows, late_flows = split_by_arrival(market.table("investor_flows"), cutoff)
    refresh_signals(workspace, market.members(), early_bars, early_flows)
    initial_keys = workspace.load_signals().select(
        *signals.THEME_DAY, lit(False).alias("is_new")
    )
    refresh_signals(workspace, market.members(), late_bars, late_flows)
    return (
        workspace.load_signals()
        .join(initial_keys, signals.THEME_DAY, "left")
        .fillna(True, ["is_new"])
    )


REFRESHED_SIGNALS_SQL = f"""
WITH early_bars AS (SELECT * FROM price_bars WHERE received_at < TIMESTAMP '2024-12-01'),
early_flows AS (SELECT * FROM investor_flows WHERE received_at < TIMESTAMP '2024-12-01'),
first_saved AS (
    WITH price_bars AS (SELECT * FROM early_bars), investor_flows AS (SELECT * FROM early_flows)
    SELECT cluster_id, trade_date FROM ({CLUSTER_SIGNALS_SQL})
)
SELECT signals.*, first_saved.cluster_id IS NULL AS is_new
FROM ({CLUSTER_SIGNALS_SQL}) AS signals LEFT JOIN first_saved USING (cluster_id, trade_date)
"""


def signals_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Compute point-in-time signals at each day's end, to separate actionable ones from those relying on late data."""
    market = Market(spark, folder)
    deliveries = market.table("price_bars"), market.table("investor_flows")
    return hindsight.signals_as_known(
        *deliveries, market.members(), theme_signals(spark, folder)
    )


SIGNALS_AS_KNOWN_SQL = f"""
WITH evenings AS (SELECT DISTINCT ticker, trade_date AS evening FROM price_bars WHERE received_at::DATE <= trade_date),
seen AS (
    SELECT ticker, evening, trade_date, arg_max_null(volume, (received_at, delivery_id)) AS volume
    FROM evenings JOIN price_bars USING (ticker) WHERE trade_date <= evening AND received_at::DATE <= evening
    GROUP BY ticker, evening, trade_date
    QUALIFY row_number() OVER (PARTITION BY ticker, evening ORDER BY trade_date DESC) <= 20
),
measures AS (
    SELECT ticker, evening AS trade_date,
        if(count(volume) = 20, arg_max(volume, seen.trade_date) / nullif(sum(volume) / 20, 0), NULL) AS volume_surge
    FROM seen GROUP BY ticker, evening
    UNION ALL BY NAME (
        WITH investor_flows AS (FROM main.investor_flows WHERE received_at::DATE <= trade_date)
        FROM ({INSTITUTIONAL_RATIO_SQL})
    )
),
known AS (
    SELECT cluster_id, trade_date, avg(volume_surge) AS known_volume_surge,
        avg(net_institutional) AS known_net_institutional
    FROM measures JOIN theme_members USING (ticker) GROUP BY ALL
)
SELECT cluster_id, trade_date, known_volume_surge, known_net_institutional,
    coalesce(round(known_volume_surge, 9) >= 2
        AND (round(known_net_institutional, 9) >= 0.05 OR count(nullif(net_institutional, 0)) OVER () = 0), false)
        AS known_signal,
    combined_signal AS final_signal,
    if(known_signal, if(final_signal, 'confirmed', 'withdrawn'), if(final_signal, 'hindsight', 'none')) AS outcome
FROM ({CLUSTER_SIGNALS_SQL}) LEFT JOIN known USING (cluster_id, trade_date)
"""


def stock_pick_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rank correlations of stock surge and buying metrics with raw and theme-relative next-week returns."""
    market = Market(spark, folder)
    return hindsight.stock_pick_skill(market.bars(), market.flows(), market.members())


def _mean_rank_sql(column: str) -> str:
    window_spec = f"PARTITION BY trade_date, metric ORDER BY round({column}, 9)"
    return f"(rank() OVER ({window_spec}) + count(*) OVER ({window_spec})) / 2"


PICK_SKILL_SQL = f"""
WITH outcomes AS (
    SELECT *, fwd_return - avg(fwd_return) OVER theme AS excess_return
    FROM ({MEMBER_METRICS_SQL}) JOIN (
        SELECT ticker, trade_date, lead(ret_5d, 5) OVER (PARTITION BY ticker ORDER BY trade_date) AS fwd_return
        FROM ({TICKER_INDICATORS_SQL})
    ) USING (ticker, trade_date)
    WHERE fwd_return IS NOT NULL WINDOW theme AS (PARTITION BY cluster_id, trade_date) QUALIFY count(*) OVER theme > 1
),
ranks AS (
    SELECT trade_date, metric, {_mean_rank_sql("own")} AS own_rank, {_mean_rank_sql("fwd_return")} AS return_rank,
        {_mean_rank_sql("excess_return")} AS excess_rank
    FROM outcomes UNPIVOT (own FOR metric IN (volume_surge, trading_value_surge, net_institutional))
)
SELECT trade_date, metric, count(*) AS n_tickers,
    nullif(corr(own_rank, return_rank), 'NaN'::DOUBLE) AS rank_correlation,
    nullif(corr(own_rank, excess_rank), 'NaN'::DOUBLE) AS excess_correlation
FROM ranks GROUP BY ALL
"""
