"""Tests for the studies and screens, using inputs small enough to verify by hand."""

from datetime import date

import numpy as np

from tests.comparing import assert_rows_equal
from tests.markets import (
    bar,
    make_bars_df,
    flow,
    make_flows_df,
    make_df,
    make_members_df,
    session,
    write_market,
)
from themetide.operators import audit, indicators, rotation, studies
from themetide.queries import signals
from themetide.settings import ModelSettings
from themetide.sources.schemas import SIGNALS

NEXT_DAY_SETTINGS = ModelSettings(horizon=1)


def make_signals_df(spark, records):
    """Build signals from (theme, session, surge, buying, return) tuples, flagged at the default thresholds."""
    rows = [
        (
            theme,
            session(day),
            surge,
            surge,
            buying,
            ret,
            surge >= 2,
            buying >= 0.05,
            surge >= 2 and buying >= 0.05,
        )
        for theme, day, surge, buying, ret in records
    ]
    return make_df(spark, rows, SIGNALS)


def make_single_theme_signals(spark):
    """Build one theme with signals on days 0, 1 and 4. Next-day returns for days 0-3 are +10%, -10%, +5% and 0%."""
    records = [
        (2.0, 0.1, 0.0),
        (3.0, 0.3, 0.1),
        (2.5, 0.0, -0.1),
        (1.0, 0.1, 0.05),
        (4.0, 0.1, 0.0),
    ]
    return make_signals_df(
        spark, [(1, day, *record) for day, record in enumerate(records)]
    )


def test_signal_episodes(spark):
    expected = [
        (1, session(0), session(1), 2, 3.0, -0.1, False),
        (1, session(4), session(4), 1, 4.0, None, True),
    ]
    assert_rows_equal(
        studies.signal_episodes(make_single_theme_signals(spark), NEXT_DAY_SETTINGS),
        expected,
    )


def test_hit_rates(spark):
    both_flags = (True, True, 2, 1, 0.5, 0.0, 1.0)
    surge_only = (True, False, 1, 1, 1.0, 0.05, 2.0)
    expected = [both_flags, surge_only, (False, True, 1, 0, 0.0, 0.0, 0.0)]
    assert_rows_equal(
        studies.hit_rates(make_single_theme_signals(spark), NEXT_DAY_SETTINGS), expected
    )


def test_threshold_sweep(spark):
    sweep_df = studies.threshold_sweep(
        make_single_theme_signals(spark), [2, 3, 5], [0.1], NEXT_DAY_SETTINGS
    ).where("basis = 'volume_surge'")
    expected = [
        (2.0, 0.1, 2, 1, 0.5, 0.5, 0.0),
        (3.0, 0.1, 1, 0, 0.0, 0.0, -0.1),
        (5.0, 0.1, 0, 0, None, 0.0, None),
    ]
    assert_rows_equal(sweep_df.drop("basis"), expected)


def test_event_study(spark):
    study_df = studies.event_study(
        make_single_theme_signals(spark), rows_before=1, rows_after=1
    )
    expected = [(-1, 2, 0.025, 1.5), (0, 3, 0.1 / 3, 3.0), (1, 2, 0.0, 2.75)]
    assert_rows_equal(study_df.drop("mean_net_institutional"), expected)


def test_backtest_holds_theme_from_day_after_signal(spark):
    backtest_df = studies.signal_backtest(
        make_single_theme_signals(spark), holding_rows=1
    )
    values_df = backtest_df.select("n_held", "strategy_value", "benchmark_value")
    assert_rows_equal(
        values_df,
        [
            (0, 1.0, 1.0),
            (1, 1.1, 1.1),
            (1, 0.99, 0.99),
            (0, 0.99, 1.0395),
            (0, 0.99, 1.0395),
        ],
    )


def test_theme_performance(spark):
    assert_rows_equal(
        rotation.theme_performance(make_single_theme_signals(spark)),
        [(1, 5, 0.0395, (0.0044 * 250) ** 0.5, 0.1, 0.055)],
    )


def test_signal_contributors(spark):
    surges = [
        ("A", session(0), 1.0),
        ("B", session(0), 3.0),
        ("C", session(0), None),
        ("A", session(2), 9.0),
    ]
    surges = make_df(
        spark, surges, "ticker string, trade_date date, volume_surge double"
    )
    actual_df = studies.signal_contributors(
        make_single_theme_signals(spark),
        surges,
        make_members_df(spark, dict.fromkeys("ABC", 1)),
    )
    assert_rows_equal(
        actual_df,
        [(1, session(0), 1, "B", 3.0, 0.75, 2), (1, session(0), 2, "A", 1.0, 0.25, 2)],
    )


def test_rotation_path(spark):
    weekly_surges = {1: [3.0, 1.0, 1.0], 2: [2.0, 1.0, 2.0], 3: [1.0, 4.0, 3.0]}
    records = [
        (theme, 5 * week, surge, 0.0, 0.0)
        for theme, surges in weekly_surges.items()
        for week, surge in enumerate(surges)
    ]
    leaders = [(7, 1, 3.0, None, None, 1), (14, 3, 4.0, 1, 3, 1), (21, 3, 3.0, 3, 1, 2)]
    expected = [(date(2024, 1, day), *rest) for day, *rest in leaders]
    assert_rows_equal(rotation.rotation_path(make_signals_df(spark, records)), expected)


def test_money_share(spark):
    records = [
        ("A", 0, 1, 10),
        ("A", 4, 2, 10),
        ("B", 1, 1, 10),
        ("A", 5, 1, 5),
        ("B", 5, 1, 5),
    ]
    bars_df = make_bars_df(spark, [bar(*record) for record in records])
    shares_df = rotation.money_share(
        bars_df, make_members_df(spark, {"A": 1, "B": 2})
    ).drop("week_end")
    assert_rows_equal(
        shares_df,
        [
            (1, 30.0, 0.75, None),
            (2, 10.0, 0.25, None),
            (1, 5.0, 0.5, -0.25),
            (2, 5.0, 0.5, 0.25),
        ],
    )


def test_buying_streaks_skip_invalid_flows_and_reset_on_zero(spark):
    amounts_by_ticker = {"open": [1, 1, 1, 0, 4, None, 5], "ended": [2, -2]}
    flows = [
        flow(ticker, day, amount, 0, 0, 0)
        for ticker, amounts in amounts_by_ticker.items()
        for day, amount in enumerate(amounts)
    ]
    expected = [("open", session(6), 2, 9.0, 3), ("ended", session(1), 0, 0.0, 1)]
    assert_rows_equal(indicators.buying_streaks(make_flows_df(spark, flows)), expected)


def test_feed_timeliness(spark):
    bars = [
        bar("A", 0),
        bar("A", 1, days_late=2),
        bar("A", 2),
        bar("A", 2, days_late=7),
        bar("A", 30),
    ]
    expected = [
        (date(2024, 1, 1), 3, 1, 1, 3.0, 7),
        (date(2024, 2, 1), 1, 0, 0, 0.0, 0),
    ]
    assert_rows_equal(audit.feed_timeliness(make_bars_df(spark, bars)), expected)


def test_correction_withdraws_signal_and_late_bar_yields_hindsight_signal(
    spark, tmp_path
):
    bars = [bar(ticker, day) for ticker in "ABC" for day in range(19)]
    bars += [
        bar("A", 19, volume=900),
        bar("B", 19, volume=900),
        bar("B", 19, days_late=1),
        bar("C", 19, 100, 900, 1),
    ]
    market_dir = write_market(
        tmp_path, price_bars=bars, theme_members=[("A", 1), ("B", 2), ("C", 3)]
    )
    actual_df = (
        signals.signals_as_known(spark, market_dir)
        .where("outcome != 'none'")
        .select("cluster_id", "outcome")
    )
    assert_rows_equal(actual_df, [(1, "confirmed"), (2, "withdrawn"), (3, "hindsight")])
