"""Incrementally refresh saved signals as deliveries arrive, without scanning unaffected history.

A flow affects only its own date. A bar also affects the ticker's later rows whose rolling windows include it. Two checks
depend on a ticker's full history: whether its theme has any bars and flows, and whether more bars exist to fill a
window. Both use the workspace's ``extents`` table, which has one row per ticker.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    trunc,
)

from themetide.functions.dates import quarters_between, collect_quarters
from themetide.functions.numeric import history_window
from themetide.operators.deliveries import DAY_KEY
from themetide.operators.indicators import is_usable_flow
from themetide.operators.signals import (
    METRICS,
    THEME_DAY,
    apply_coverage,
    cluster_signals,
    has_buying_data,
    aggregate_theme_days,
    with_flags,
)
from themetide.session import run_concurrently
from themetide.settings import SignalSettings
from themetide.sources.frames import broadcast_if_small, filter_by_keys
from themetide.sources.scratch import materialize
from themetide.sources.workspace import DeliveryStore, Workspace

log = logging.getLogger(__name__)

_EXTENT_AGGREGATES = {
    "first_bar": F.min,
    "last_bar": F.max,
    "first_flow": F.min,
    "last_flow": F.max,
}


def _compute_extents(
    bar_days: DataFrame, flow_days: DataFrame, extents: DataFrame
) -> DataFrame:
    for dataset, days in (("bar", bar_days), ("flow", flow_days)):
        bounds = days.select(
            "ticker",
            *(
                col("trade_date").alias(f"{bound}_{dataset}")
                for bound in ("first", "last")
            ),
        )
        extents = extents.unionByName(bounds, allowMissingColumns=True)
    return extents.groupBy("ticker").agg(
        *(agg_func(name).alias(name) for name, agg_func in _EXTENT_AGGREGATES.items())
    )


def initialize_extents(workspace: Workspace) -> None:
    """Save each ticker's first and last dates of bars and usable flows, unless the extents table already has data."""
    if not workspace.extents.folder.current().parts:
        flows = workspace.flows.current().where(is_usable_flow())
        workspace.extents.overwrite(
            _compute_extents(workspace.bars.current(), flows, workspace.extents.read())
        )


def compute_updated_extents(
    workspace: Workspace, bar_days: DataFrame, flow_days: DataFrame | None = None
) -> DataFrame:
    """Return the saved extents merged with the newly stored days.

    A correction can invalidate a flow. A ticker's flow history is rescanned only if its first flow was invalidated.
    ``last_flow`` is never moved back, which is safe because it remains a valid upper bound.
    """
    extents = workspace.extents.read()
    if flow_days is None:
        return _compute_extents(bar_days, bar_days.limit(0), extents)
    flows = materialize(workspace.flows.on(flow_days))
    first_flow_days = extents.select("ticker", col("first_flow").alias("trade_date"))
    stale_tickers = materialize(
        flows.where(~is_usable_flow()).join(first_flow_days, DAY_KEY).select("ticker")
    )
    if not stale_tickers.isEmpty():
        flows = flows.unionByName(
            filter_by_keys(workspace.flows.current(), stale_tickers)
        )
        reset_extents = filter_by_keys(extents, stale_tickers).drop("first_flow")
        extents = extents.join(stale_tickers, "ticker", "left_anti").unionByName(
            reset_extents, allowMissingColumns=True
        )
    return _compute_extents(bar_days, flows.where(is_usable_flow()), extents)


def bars_around(
    store: DeliveryStore,
    days: DataFrame,
    extents: DataFrame,
    n_preceding: int,
    n_following: int,
) -> DataFrame:
    """Read the bars on ``days`` plus at least ``n_preceding`` before and ``n_following`` after each, where available.

    ``days`` must be materialized, and its bars are flagged ``is_wanted``. Windows are row-based, so no fixed date margin
    covers every ticker. A ticker's full history is read only if the margin has too few rows and ``extents`` shows more.
    """
    lookback_days, lookahead_days = (
        3 * n_rows + 7 if n_rows else 0 for n_rows in (n_preceding, n_following)
    )
    start_date = date_sub("trade_date", lookback_days)
    end_date = date_add("trade_date", lookahead_days)
    month = explode(
        sequence(trunc(start_date, "month"), end_date, expr("interval 1 month"))
    ).alias("month")
    months = materialize(days.select("ticker", month).distinct())
    flags = broadcast_if_small(days.select(*DAY_KEY, lit(True).alias("is_wanted")))

    def flag_targets(bars: DataFrame) -> DataFrame:
        return (
            bars.select(*DAY_KEY, "close_price", "volume")
            .join(flags, DAY_KEY, "left")
            .fillna(False, ["is_wanted"])
        )

    stored = store.current(collect_quarters(months, "month")).withColumn(
        "month", trunc("trade_date", "month")
    )
    pruned_bars = materialize(flag_targets(filter_by_keys(stored, months)))
    ticker_window = history_window("ticker")
    window_checks = {
        "enough_earlier": (
            lag("trade_date", n_preceding).over(ticker_window) >= start_date
        ).eqNullSafe(True),
        "enough_later": (
            lead("trade_date", n_following).over(ticker_window) <= end_date
        ).eqNullSafe(True),
    }
    missing_preceding = ~col("enough_earlier") & (col("first_bar") < start_date)
    missing_following = ~col("enough_later") & (col("last_bar") > end_date)
    target_bars = (
        pruned_bars.withColumns(window_checks)
        .where("is_wanted")
        .join(extents, "ticker")
    )
    rescan_keys = materialize(
        target_bars.where(missing_preceding | missing_following)
        .select("ticker")
        .distinct()
    )
    if rescan_keys.isEmpty():
        return pruned_bars
    return materialize(
        pruned_bars.join(rescan_keys, "ticker", "left_anti").unionByName(
            flag_targets(filter_by_keys(store.current(), rescan_keys))
        )
    )


def affected_days(bars: DataFrame, surge_window: int) -> DataFrame:
    """Return the ticker-days from ``bars_around`` whose rolling window includes a bar flagged ``is_wanted``."""
    is_affected = F.max("is_wanted").over(
        history_window("ticker").rowsBetween(1 - surge_window, 0)
    )
    return bars.withColumn("is_moved", is_affected).where("is_moved").select(*DAY_KEY)


def _theme_coverage(
    members: DataFrame, old_extents: DataFrame, new_extents: DataFrame
) -> DataFrame:
    """Return each theme's ``any_bars`` and ``any_flows`` flags, whether either has ``changed``, and its date range."""
    old_coverage = old_extents.select(
        "ticker", col("first_bar").alias("had_bar"), col("first_flow").alias("had_flow")
    )
    any_bars = count("first_bar") > 0
    any_flows = count("first_flow") > 0
    changed = any_bars & (
        (count("had_bar") == 0) | ((count("had_flow") > 0) != any_flows)
    )
    return (
        members.join(new_extents, "ticker")
        .join(old_coverage, "ticker", "left")
        .groupBy("cluster_id")
        .agg(
            any_bars.alias("any_bars"),
            any_flows.alias("any_flows"),
            changed.alias("changed"),
            F.min(least(*_EXTENT_AGGREGATES)).alias("first_date"),
            F.max(greatest(*_EXTENT_AGGREGATES)).alias("last_date"),
        )
    )


def _theme_days_to_recompute(
    workspace: Workspace, members: DataFrame, stale_days: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Return the theme-days for ``stale_days``, plus every day of the themes whose coverage has changed."""
    changed_themes = coverage.where("changed")
    first_date, last_date = changed_themes.agg(
        F.min("first_date"), F.max("last_date")
    ).first()
    if first_date:
        tickers = broadcast_if_small(
            materialize(members.join(changed_themes, "cluster_id").select("ticker"))
        )
        for store in workspace.stores.values():
            stored = store.current(quarters_between(first_date, last_date))
            stale_days = stale_days.unionByName(
                stored.join(tickers, "ticker", "left_semi").select(*DAY_KEY)
            )
    return stale_days.join(members, "ticker").select(*THEME_DAY).distinct()


def _recompute_theme_days(
    workspace: Workspace,
    members: DataFrame,
    stale_keys: DataFrame,
    coverage: DataFrame,
    extents: DataFrame,
    surge_window: int,
) -> DataFrame:
    member_days = materialize(
        members.join(broadcast_if_small(stale_keys), "cluster_id").select(*DAY_KEY)
    )
    bars = bars_around(workspace.bars, member_days, extents, surge_window - 1, 0)
    theme_days = aggregate_theme_days(
        bars, workspace.flows.on(member_days), members, surge_window
    )
    return apply_coverage(
        theme_days.join(stale_keys, THEME_DAY, "left_semi").join(coverage, "cluster_id")
    )


def refresh_signals(
    workspace: Workspace,
    members: DataFrame,
    new_bars: DataFrame,
    new_flows: DataFrame,
    settings: SignalSettings = SignalSettings(),
    pre_write_hook: Callable[
        [DataFrame | None, DataFrame], None
    ] = lambda keys, rows: None,
) -> None:
    """Upsert new, late-arriving and corrected deliveries, and update the saved signals to match a full rebuild.

    Only affected theme-days are recomputed and written. They are derived from the deliveries and the extents, and the
    extents are saved last, so an interrupted refresh is safe to rerun. Falls back to a full rebuild if no signals are
    saved, or if the settings, the saved cluster map or the store have changed since they were built.

    ``pre_write_hook`` is called with the theme-day keys about to be replaced (None for all) and the replacement rows.
    """
    is_current = workspace.signal_settings() == settings
    window = settings.surge_window
    if is_current:
        initialize_extents(workspace)
    merges = [
        partial(workspace.bars.merge, new_bars),
        partial(workspace.flows.merge, new_flows),
    ]
    run_concurrently(workspace.spark, merges)
    if not is_current:
        signals = cluster_signals(
            workspace.bars.current(), workspace.flows.current(), members, settings
        )
        pre_write_hook(None, signals)
        workspace.save_signals(signals, settings)
        log.info("Built all signals afresh.")
        return

    bar_days, flow_days = (
        materialize(df.select(*DAY_KEY).distinct()) for df in (new_bars, new_flows)
    )
    if bar_days.isEmpty() and flow_days.isEmpty():
        return
    extents = materialize(compute_updated_extents(workspace, bar_days, flow_days))
    coverage = materialize(_theme_coverage(members, workspace.extents.read(), extents))
    stale_days = affected_days(
        bars_around(workspace.bars, bar_days, extents, 0, window - 1), window
    ).unionByName(flow_days)
    stale_keys = materialize(
        _theme_days_to_recompute(workspace, members, stale_days, coverage)
    )
    recomputed = materialize(
        _recompute_theme_days(workspace, members, stale_keys, coverage, extents, window)
    )

    existing = workspace.signals.read()
    unchanged = existing.join(
        broadcast_if_small(stale_keys), THEME_DAY, "left_anti"
    ).select(*THEME_DAY, *METRICS)
    apply_quality_check = has_buying_data(recomputed) or has_buying_data(unchanged)
    if apply_quality_check == has_buying_data(existing):
        signals = with_flags(recomputed, settings, apply_quality_check)
        pre_write_hook(stale_keys, signals)
        workspace.signals.replace(stale_keys, signals)
    else:
        # The quality check applies to all rows or none, so toggling it requires a full table overwrite.
        signals = with_flags(
            unchanged.unionByName(recomputed), settings, apply_quality_check
        )
        pre_write_hook(None, signals)
        workspace.signals.overwrite(signals)
    log.info("Recomputed %d signal rows.", recomputed.count())
    workspace.extents.overwrite(extents)
