"""Streaming jobs that maintain per-ticker tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from themetide.functions.dates import collect_quarters
from themetide.operators.deliveries import DAY_KEY, DELIVERY_ORDER, latest_deliveries
from themetide.operators.indicators import (
    intraday_surges,
    latest_n_bars,
    net_buying,
    snapshot_lookback_rows,
    ticker_snapshot,
    trading_value,
)
from themetide.plans.refresh import (
    bars_around,
    affected_days,
    initialize_extents,
    compute_updated_extents,
)
from themetide.session import run_concurrently
from themetide.settings import SignalSettings
from themetide.sources.frames import filter_by_keys
from themetide.sources.scratch import materialize
from themetide.sources.table import Table
from themetide.sources.workspace import Workspace
from themetide.streaming.feeds import on_each_batch

_DELIVERY_SCHEMA = (
    "ticker string, trade_date date, received_at timestamp_ntz, delivery_id bigint"
)


def keep_bars(workspace: Workspace, bar_feed: DataFrame) -> DataStreamWriter:
    """Merge the feed into the bars table, keeping the latest delivery per ticker and day."""

    def process_batch(batch_df: DataFrame) -> None:
        workspace.outdate_signals()
        workspace.bars.merge(batch_df)

    return on_each_batch(workspace, "bars", bar_feed, process_batch)


def snapshot_table(workspace: Workspace) -> Table:
    schema = "ticker string, trade_date date, tv_surge double, vol_surge double, ret_5d double, close_price bigint"
    return workspace.table("snapshot", schema)


def keep_snapshot(
    workspace: Workspace,
    bar_feed: DataFrame,
    settings: SignalSettings = SignalSettings(),
) -> DataStreamWriter:
    """Maintain a snapshot of each ticker's latest surge metrics, five-day return and price.

    Dates are never deleted from a ticker's history, so bars that fall outside the lookback window can be evicted.
    State is therefore bounded to one window of bars per ticker, regardless of history length.
    """
    state_table = workspace.table(
        "recent_bars", f"{_DELIVERY_SCHEMA}, close_price bigint, volume bigint"
    )
    window = settings.surge_window

    def process_batch(batch_df: DataFrame) -> None:
        if state_table.exists():
            batch_df = batch_df.unionByName(
                filter_by_keys(
                    state_table.read(),
                    materialize(batch_df.select("ticker").distinct()),
                )
            )
        recent_bars = materialize(
            latest_n_bars(
                latest_deliveries(batch_df), snapshot_lookback_rows(window)
            ).drop("age")
        )
        state_table.upsert(recent_bars, ["ticker"])
        snapshot_table(workspace).upsert(
            ticker_snapshot(recent_bars, window), ["ticker"]
        )

    return on_each_batch(
        workspace, "snapshot", bar_feed.select(*state_table.columns), process_batch
    )


def paired_table(workspace: Workspace) -> Table:
    schema = (
        "ticker string, trade_date date, bar_delivery_id bigint, flow_delivery_id bigint, trading_value double,"
        " net_buying double, bar_received_at timestamp_ntz, flow_received_at timestamp_ntz"
    )
    return workspace.table("paired_days", schema, "trade_date")


def keep_pairs(
    workspace: Workspace, bar_feed: DataFrame, flow_feed: DataFrame
) -> DataStreamWriter:
    """Maintain one row per ticker and day with each feed's latest delivery, regardless of the lag between feeds."""

    def project_feed(feed: DataFrame, prefix: str, amount: Column) -> DataFrame:
        return feed.select(
            *DAY_KEY,
            amount,
            *(col(name).alias(f"{prefix}_{name}") for name in DELIVERY_ORDER),
        )

    def build_latest_expr(prefix: str, amount_col: str) -> Column:
        """Aggregate to one feed's latest delivery. The other feed's rows are null in these columns and sort first."""
        return F.max(
            struct(*(f"{prefix}_{name}" for name in DELIVERY_ORDER), amount_col)
        ).alias(prefix)

    def merge_feeds(deliveries: DataFrame) -> DataFrame:
        latest_per_day = deliveries.groupBy(*DAY_KEY).agg(
            build_latest_expr("bar", "trading_value"),
            build_latest_expr("flow", "net_buying"),
        )
        return latest_per_day.select(*DAY_KEY, "bar.*", "flow.*")

    bars = project_feed(bar_feed, "bar", trading_value().alias("trading_value"))
    combined_feed = bars.unionByName(
        project_feed(flow_feed, "flow", net_buying().alias("net_buying")),
        allowMissingColumns=True,
    )
    return on_each_batch(
        workspace,
        "pairs",
        combined_feed,
        lambda batch_df: paired_table(workspace).merge(batch_df, DAY_KEY, merge_feeds),
    )


def intraday_table(workspace: Workspace) -> Table:
    schema = "ticker string, trade_date date, delivery_id bigint, volume_surge double, is_confirmed boolean"
    return workspace.table("intraday_surges", schema, "trade_date")


def keep_intraday_surges(
    workspace: Workspace,
    bar_feed: DataFrame,
    settings: SignalSettings = SignalSettings(),
) -> DataStreamWriter:
    """Maintain bars and flag each day's first delivery whose cumulative volume qualifies as a surge.

    A late bar changes the baseline of later rows, so superseded volumes are retained to recompute only those days.
    """
    volume_table = workspace.table(
        "running_volumes", f"{_DELIVERY_SCHEMA}, volume bigint", "trade_date"
    )
    surge_table = intraday_table(workspace)
    window = settings.surge_window

    def process_batch(batch_df: DataFrame) -> None:
        batch_keys = materialize(batch_df.select(*DAY_KEY).distinct())
        if batch_keys.isEmpty():
            return
        workspace.outdate_signals(keep_extents=True)
        initialize_extents(workspace)
        # A replayed batch appends duplicate rows, which do not affect the surge flags.
        run_concurrently(
            workspace.spark,
            [
                lambda: volume_table.append(batch_df),
                lambda: workspace.bars.merge(batch_df),
            ],
        )
        extents = workspace.extents.overwrite(
            compute_updated_extents(workspace, batch_keys)
        )

        bars = bars_around(workspace.bars, batch_keys, extents, window - 1, window - 1)
        affected_keys = materialize(affected_days(bars, window))
        surge_table.replace(
            affected_keys,
            intraday_surges(
                filter_by_keys(
                    volume_table.read(collect_quarters(affected_keys)), affected_keys
                ),
                bars,
                settings,
            ),
        )

    return on_each_batch(workspace, "intraday", bar_feed, process_batch)
