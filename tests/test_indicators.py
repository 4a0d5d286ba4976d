"""Tests for per-ticker indicators against hand-computed values."""

import math

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal, collect_rows, query_rows
from tests.markets import bar, make_bars_df, flow, make_flows_df, make_df, session
from themetide.functions.numeric import round_half_even
from themetide.functions.text import percent_text, price_text
from themetide.operators.audit import find_price_anomalies
from themetide.operators.deliveries import latest_deliveries
from themetide.operators.indicators import (
    institutional_ratio,
    intraday_surges,
    ticker_indicators,
    ticker_snapshot,
)
from themetide.queries import stocks


def make_bars_with_volumes(ticker, volumes):
    return [bar(ticker, day, volume=volume) for day, volume in enumerate(volumes)]


def test_deduplication_keeps_entire_latest_delivery(spark):
    first = bar("A", 0, 100, 5)._replace(delivery_id=9)
    same_timestamp = bar("A", 0, 101, 6, days_late=1)._replace(delivery_id=-7)
    latest = bar("A", 0, None, 7, days_late=1)._replace(delivery_id=2)
    assert collect_rows(
        latest_deliveries(make_bars_df(spark, [latest, first, latest, same_timestamp]))
    ) == [latest]


def test_volume_surge_requires_twenty_values_and_nonzero_volume(spark):
    bars = make_bars_with_volumes("A", [100] * 19 + [300])
    bars += make_bars_with_volumes("halted", [0] * 20) + make_bars_with_volumes(
        "gap", [None] + [1] * 20
    )
    surges = (
        ticker_indicators(make_bars_df(spark, bars))
        .select("ticker", "trade_date", "volume_surge")
        .dropna()
    )
    assert_rows_equal(
        surges, [("A", session(19), 300 / 110), ("gap", session(20), 1.0)]
    )


def test_returns_use_row_offsets_without_forward_fill(spark):
    bars = [
        bar("A", day, close)
        for day, close in [(0, 100), (7, 110), (8, None), (9, 0), (10, 50), (30, 150)]
    ]
    returns = (
        ticker_indicators(make_bars_df(spark, bars))
        .orderBy("trade_date")
        .select("daily_return", "ret_5d")
    )
    daily, weekly = zip(*collect_rows(returns))
    assert daily == pytest.approx((None, 0.1, None, None, None, 2.0))
    assert weekly == (None, None, None, None, None, 0.5)


@pytest.mark.parametrize(
    "amounts, expected",
    [
        ((30, 20, -10, -40), [(50.0, 100.0, 0.5)]),
        ((-30, 20, None, None), [(-10.0, 50.0, -0.2)]),
        ((0, 0, 0, 0), [(0.0, 0.0, None)]),
        ((None, 20, -10, -10), []),
        ((2**62, 2**62, -(2**63), 0), [(2.0**63, 2.0**64, 0.5)]),
        ((2**60 + 1, -(2**60), 0, 0), [(1.0, 2.0**61, 0.0)]),
    ],
)
def test_institutional_ratio(spark, amounts, expected):
    ratios = institutional_ratio(make_flows_df(spark, [flow("A", 0, *amounts)]))
    assert_rows_equal(ratios.drop("ticker", "trade_date"), expected)


def test_snapshot_uses_latest_bar_even_with_null_close(spark):
    bars = (
        make_bars_with_volumes("short", [1] * 19)
        + make_bars_with_volumes("A", [90] * 19)
        + [bar("A", 40, None, 190)]
    )
    assert_rows_equal(
        ticker_snapshot(make_bars_df(spark, bars)),
        [("A", session(40), None, 2.0, None, None)],
    )


def test_price_anomalies(spark):
    bars = [
        bar("A", 0, 100),
        bar("A", 1, 130),
        bar("A", 2, 0),
        bar("A", 3, 130, volume=0)._replace(high_price=0, low_price=0),
        bar("A", 4, 65)._replace(high_price=60),
        bar("A", 5, 65)._replace(high_price=64, low_price=60),
        bar("A", 6, None, volume=-1),
    ]
    expected = [
        (2, "close_not_positive"),
        (4, "high_below_low"),
        (4, "jump"),
        (5, "close_outside_range"),
        (6, "volume_negative"),
    ]
    anomalies = find_price_anomalies(make_bars_df(spark, bars)).select(
        "trade_date", "anomaly"
    )
    assert_rows_equal(anomalies, [(session(day), anomaly) for day, anomaly in expected])


def test_jump_threshold_scales_with_elapsed_sessions(spark):
    closes = {
        "gap": [100, None, 169],
        "far": [100, None, 170],
        "tick": [100, 1000, 101],
        "split": [100, 50, 51, 100],
    }
    bars = [
        bar(ticker, day, close)
        for ticker, prices in closes.items()
        for day, close in enumerate(prices)
        if close
    ]
    expected = [
        ("far", session(2)),
        ("tick", session(1)),
        ("split", session(1)),
        ("split", session(3)),
    ]
    assert_rows_equal(
        find_price_anomalies(make_bars_df(spark, bars)).select("ticker", "trade_date"),
        expected,
    )


def test_intraday_surge_is_retained_when_final_bar_is_below_threshold(spark):
    updates = [
        bar("A", 19, volume=volume, days_late=hour / 24)
        for hour, volume in enumerate([100, 190, 500, 95])
    ]
    deliveries = make_bars_df(spark, make_bars_with_volumes("A", [90] * 19) + updates)
    flags = intraday_surges(deliveries, latest_deliveries(deliveries))
    assert_rows_equal(flags, [("A", session(19), updates[1].delivery_id, 2.0, False)])


@pytest.mark.parametrize(
    "function, kind, cases",
    [
        (
            lambda value: round_half_even(value, 2),
            "double",
            {1.125: 1.12, 1.015: 1.01, 1.375: 1.38, None: None},
        ),
        (
            price_text,
            "bigint",
            {
                0: "0원",
                1234: "1,234원",
                -(10**18) - 1: "-1,000,000,000,000,000,001원",
                None: None,
            },
        ),
        (
            percent_text,
            "double",
            {
                0.0625: "6.2%",
                -0.0001: "-0.0%",
                123.456: "12345.6%",
                0.0: "0.0%",
                None: None,
            },
        ),
        (
            percent_text,
            "double",
            {step / 2000: f"{step / 2000 * 100:.1f}%" for step in range(-999, 999, 2)},
        ),
    ],
    ids=["rounding", "price", "percent", "percent near halves"],
)
def test_display_formatting(spark, function, kind, cases):
    values_df = make_df(spark, [(value,) for value in cases], f"value {kind}")
    assert (
        dict(collect_rows(values_df.select("value", function(col("value"))))) == cases
    )


def test_surge_quantile_rank_error_is_within_half_percent(spark, folder):
    sql = f"""
    SELECT date_trunc('month', trade_date)::DATE, list(volume_surge ORDER BY volume_surge)
    FROM ({stocks.TICKER_INDICATORS_SQL}) WHERE volume_surge IS NOT NULL GROUP BY 1
    """
    surges_by_month = dict(query_rows(folder, sql))
    for month, n_values, n_surging, *estimates in collect_rows(
        stocks.approx_surge_quantiles(spark, folder)
    ):
        values = surges_by_month.pop(month)
        assert (n_values, n_surging) == (
            len(values),
            sum(value >= 2 for value in values),
        )
        for prob, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            allowed = values[
                max(math.floor((prob - 0.005) * n_values), 1)
                - 1 : math.ceil((prob + 0.005) * n_values)
            ]
            assert allowed[0] <= estimate <= allowed[-1]
    assert not surges_by_month


def test_approx_surge_breadth_is_close_to_exact_counts(spark, folder):
    sql = f"""
    SELECT grain, date_trunc(grain, trade_date)::DATE, count(*), count(DISTINCT ticker) FILTER (volume > 0),
        count(DISTINCT ticker) FILTER (volume_surge >= 2)
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM ({stocks.TICKER_INDICATORS_SQL}))
    JOIN ({stocks.LATEST_BARS_SQL}) USING (ticker, trade_date) GROUP BY 1, 2
    """
    estimates = sorted(collect_rows(stocks.approx_surge_breadth(spark, folder)))
    for estimate, exact in zip(estimates, sorted(query_rows(folder, sql)), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)
