"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from themetide.operators.deliveries import (
    DAY_KEY,
    arrived_before,
    select_latest_deliveries,
)
from themetide.operators.features import training_set
from themetide.operators.model import fit_model
from themetide.operators.signals import cluster_signals
from themetide.queries.collecting import RESPONSE_PAIRS_SQL
from themetide.queries.reports import WEEK_END_SQL
from themetide.queries.signals import CLUSTER_SIGNALS_SQL
from themetide.queries.stocks import LATEST_BARS_SQL, LATEST_FLOWS_SQL
from themetide.sources.market import Market
from themetide.sources.schemas import BAR_VALUES
from themetide.sources.scratch import materialize
from themetide.sources.workspace import Workspace
from themetide.streaming import collect, stocks, themes
from themetide.streaming.feeds import process_available


def stream_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the vendor response stream and report stored and rejected counts per ticker and dataset."""
    workspace = Workspace.scratch(spark)
    process_available(
        collect.collect_responses(
            workspace, Market(spark, folder).feed("vendor_responses")
        )
    )
    return collect.collection_status(workspace)


COLLECTION_STATUS_SQL = f"""
SELECT ticker, dataset, n_responses, n_rejected, response_id, coalesce(n_rows, 0) AS rows_stored
FROM ({RESPONSE_PAIRS_SQL})
"""


def stream_current_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest daily bars from a stream of intraday, final, duplicate and corrected deliveries."""
    workspace = Workspace.scratch(spark)
    process_available(
        stocks.keep_bars(workspace, Market(spark, folder).feed("price_bars"))
    )
    return workspace.bars.table.read().select(*DAY_KEY, "delivery_id", *BAR_VALUES)


CURRENT_BARS_SQL = f"""
SELECT ticker, trade_date, delivery_id, open_price, high_price, low_price, close_price, volume FROM ({LATEST_BARS_SQL})
"""


def stream_ticker_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Update each ticker's latest surges, five-day return and price as bars arrive."""
    workspace = Workspace.scratch(spark)
    process_available(
        stocks.keep_snapshot(workspace, Market(spark, folder).feed("price_bars"))
    )
    return stocks.snapshot_table(workspace).read()


def stream_bar_flow_match(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a full outer join of the price and flow streams on ticker and trade date."""
    market = Market(spark, folder)
    workspace = Workspace.scratch(spark)
    process_available(
        stocks.keep_pairs(
            workspace, market.feed("price_bars"), market.feed("investor_flows")
        )
    )
    return (
        stocks.paired_table(workspace)
        .read()
        .drop("bar_received_at", "flow_received_at")
    )


PAIRED_DAYS_SQL = f"""
SELECT ticker, trade_date, bars.delivery_id AS bar_delivery_id, flows.delivery_id AS flow_delivery_id,
    close_price::DOUBLE * volume AS trading_value, (institution::HUGEINT + foreigner)::DOUBLE AS net_buying
FROM ({LATEST_BARS_SQL}) AS bars FULL JOIN ({LATEST_FLOWS_SQL}) AS flows USING (ticker, trade_date)
"""


def stream_weekly_theme_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each theme's weekly net buying by investor class, applying corrections as they arrive."""
    market = Market(spark, folder)
    workspace = Workspace.scratch(spark)
    process_available(
        themes.keep_weekly_flows(
            workspace, market.feed("investor_flows"), market.members()
        )
    )
    return themes.weekly_flow_table(workspace).read()


WEEKLY_FLOWS_SQL = f"""
SELECT cluster_id, {WEEK_END_SQL} AS week_end, count(*) AS n_flows, sum(institution)::DOUBLE AS institution,
    sum(foreigner)::DOUBLE AS foreigner, sum(other_corp)::DOUBLE AS other_corp, sum(individual)::DOUBLE AS individual
FROM ({LATEST_FLOWS_SQL}) JOIN theme_members USING (ticker) GROUP BY ALL
"""


def stream_signal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise alerts from the price and flow streams and return those still active after any retractions."""
    market = Market(spark, folder)
    workspace = Workspace.scratch(spark)
    process_available(
        themes.keep_alerts(
            workspace,
            market.feed("price_bars"),
            market.feed("investor_flows"),
            market.members(),
        )
    )
    return themes.standing_alerts(workspace)


STANDING_ALERTS_SQL = f"""
SELECT cluster_id, trade_date, volume_surge, trading_value_surge, net_institutional
FROM ({CLUSTER_SIGNALS_SQL}) WHERE combined_signal
"""


def stream_intraday_surge(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the first delivery per ticker and day whose cumulative volume reaches twice the 20-trading-day mean."""
    workspace = Workspace.scratch(spark)
    process_available(
        stocks.keep_intraday_surges(workspace, Market(spark, folder).feed("price_bars"))
    )
    return stocks.intraday_table(workspace).read()


INTRADAY_SURGES_SQL = f"""
WITH days AS (
    SELECT ticker, trade_date, if(count(volume) OVER earlier = 19, sum(volume) OVER earlier, NULL) AS earlier_volume,
        coalesce(volume / nullif((volume + earlier_volume) / 20, 0) >= 2, false) AS is_confirmed
    FROM ({LATEST_BARS_SQL})
    WINDOW earlier AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING)
)
SELECT ticker, trade_date, delivery_id, volume / nullif((volume + earlier_volume) / 20, 0) AS volume_surge, is_confirmed
FROM price_bars JOIN days USING (ticker, trade_date)
WHERE volume_surge >= 2
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at, delivery_id) = 1
"""


def stream_surge_scores(
    spark: SparkSession, folder: str, training_cutoff: str = "2024-12-01"
) -> DataFrame:
    """Train on deliveries received before ``training_cutoff``, then score theme surge probabilities on the streams."""
    market = Market(spark, folder)
    workspace = Workspace.scratch(spark)
    bars, flows = (
        select_latest_deliveries(
            market.table(table_name).where(arrived_before(training_cutoff))
        )
        for table_name in ("price_bars", "investor_flows")
    )
    workspace.save_model(
        fit_model(
            materialize(training_set(cluster_signals(bars, flows, market.members())))
        )
    )
    process_available(
        themes.keep_scores(
            workspace,
            market.feed("price_bars"),
            market.feed("investor_flows"),
            market.members(),
        )
    )
    return themes.score_table(workspace).read()
