"""Streaming jobs that maintain per-theme tables. The cluster map stays fixed while a stream runs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_timestamp, explode, max_by, when
from pyspark.sql.streaming import DataStreamWriter

from themetide.functions.dates import collect_quarters, week_start
from themetide.operators.deliveries import DAY_KEY
from themetide.operators.features import FEATURES, scoring_features
from themetide.operators.rotation import THEME_WEEK, weekly_flows, with_theme_week
from themetide.operators.signals import THEME_DAY
from themetide.plans.refresh import refresh_signals
from themetide.settings import SignalSettings
from themetide.sources.frames import filter_by_keys
from themetide.sources.schemas import INVESTOR_CLASSES
from themetide.sources.scratch import materialize
from themetide.sources.table import Table
from themetide.sources.workspace import Workspace
from themetide.streaming.feeds import on_each_batch, on_each_batch_of_both

_ALERT_VALUES = ["volume_surge", "trading_value_surge", "net_institutional"]


def _double_columns_ddl(names) -> str:
    return ", ".join(f"{name} double" for name in names)


def weekly_flow_table(workspace: Workspace) -> Table:
    schema = f"cluster_id bigint, week_end date, n_flows bigint, {_double_columns_ddl(INVESTOR_CLASSES)}"
    return workspace.table("weekly_flows", schema, "week_end")


def keep_weekly_flows(
    workspace: Workspace, flow_feed: DataFrame, members: DataFrame
) -> DataStreamWriter:
    """Maintain flows and weekly totals per theme, recomputing affected weeks to avoid double-counting corrections.

    Other weeks are not recomputed, so changing the cluster map requires a new workspace.
    """

    def process_batch(batch_df: DataFrame) -> None:
        workspace.outdate_signals()
        workspace.flows.merge(batch_df)
        batch_keys = with_theme_week(batch_df.select(*DAY_KEY).distinct(), members)
        affected_weeks = materialize(batch_keys.select(*THEME_WEEK).distinct())
        week_bounds = affected_weeks.select(
            explode(array(week_start("week_end"), "week_end")).alias("trade_date")
        )
        if quarters := collect_quarters(week_bounds):
            totals = filter_by_keys(
                weekly_flows(workspace.flows.current(quarters), members), affected_weeks
            )
            weekly_flow_table(workspace).upsert(totals, THEME_WEEK)

    return on_each_batch(workspace, "weekly_flows", flow_feed, process_batch)


def alert_log(workspace: Workspace) -> Table:
    """Return the log of 'raised' and 'withdrawn' alert events. ``revision`` is a sequence number per theme and day."""
    event_schema = "cluster_id bigint, trade_date date, revision int, event string, logged_at timestamp"
    return workspace.table(
        "alert_log",
        f"{event_schema}, {_double_columns_ddl(_ALERT_VALUES)}",
        "trade_date",
    )


def _latest_alert_states(
    workspace: Workspace, days: DataFrame | None = None
) -> DataFrame:
    table = alert_log(workspace)
    grouped_events = (
        table.read()
        if days is None
        else filter_by_keys(table.read(collect_quarters(days)), days)
    ).groupBy(*THEME_DAY)
    return grouped_events.agg(
        F.max("revision").alias("revision"),
        (max_by("event", "revision") == "raised").alias("stands"),
    )


def standing_alerts(workspace: Workspace) -> DataFrame:
    """Return active alerts (raised and not withdrawn) with their current signal values."""
    active_alerts = _latest_alert_states(workspace).where("stands")
    return (
        workspace.signals.read()
        .join(active_alerts, THEME_DAY, "left_semi")
        .select(*THEME_DAY, *_ALERT_VALUES)
    )


def _log_alert_changes(
    workspace: Workspace, days: DataFrame | None, signals: DataFrame
) -> None:
    """Append an event wherever the combined signal differs from the logged alert state. This is idempotent."""
    triggered_signals = signals.where("combined_signal")
    joined_df = (
        triggered_signals.join(_latest_alert_states(workspace, days), THEME_DAY, "full")
        .fillna(False)
        .fillna(0, ["revision"])
    )
    events = joined_df.where(col("combined_signal") != col("stands")).withColumns(
        {
            "revision": col("revision") + 1,
            "event": when(col("stands"), "withdrawn").otherwise("raised"),
            "logged_at": current_timestamp(),
        }
    )
    alert_log(workspace).append(events)


def keep_alerts(
    workspace: Workspace,
    bar_feed: DataFrame,
    flow_feed: DataFrame,
    members: DataFrame,
    settings: SignalSettings = SignalSettings(),
) -> DataStreamWriter:
    """Maintain bars, flows and signals; raise an alert when a combined signal fires and withdraw it if it clears."""

    def process_batch(bars: DataFrame, flows: DataFrame) -> None:
        refresh_signals(
            workspace,
            members,
            bars,
            flows,
            settings,
            partial(_log_alert_changes, workspace),
        )

    return on_each_batch_of_both(
        workspace, "alerts", bar_feed, flow_feed, process_batch
    )


def score_table(workspace: Workspace) -> Table:
    schema = f"cluster_id bigint, last_date date, {_double_columns_ddl(FEATURES)}, surge_prob double"
    return workspace.table("surge_scores", schema)


def keep_scores(
    workspace: Workspace,
    bar_feed: DataFrame,
    flow_feed: DataFrame,
    members: DataFrame,
    settings: SignalSettings = SignalSettings(),
) -> DataStreamWriter:
    """Maintain bars, flows, signals and each theme's surge probability, using the model loaded at startup.

    The model may have changed, so the first batch scores all themes. Later batches rescore only affected themes.
    """
    model, scores, initial_scoring_done = (
        workspace.load_model(),
        score_table(workspace),
        False,
    )

    def score_themes(signals: DataFrame) -> DataFrame:
        return model.score(scoring_features(signals, model.settings))

    def process_batch(bars: DataFrame, flows: DataFrame) -> None:
        nonlocal initial_scoring_done
        refresh_signals(workspace, members, bars, flows, settings)
        if initial_scoring_done:
            tickers = (
                bars.select("ticker").unionByName(flows.select("ticker")).distinct()
            )
            affected_themes = materialize(
                members.join(tickers, "ticker").select("cluster_id").distinct()
            )
            scores.upsert(
                score_themes(filter_by_keys(workspace.signals.read(), affected_themes)),
                ["cluster_id"],
            )
        else:
            scores.overwrite(score_themes(workspace.signals.read()))
            initial_scoring_done = True

    return on_each_batch_of_both(
        workspace, "scores", bar_feed, flow_feed, process_batch
    )
