"""Test returns aligned to the shared trading calendar, and pairwise comparisons that span multiple tiles."""

from unittest.mock import Mock

import numpy as np
import pytest
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.markets import bar, make_bars_df, make_df, write_market_from_returns, session
from themetide.operators import approximate, components, correlation, panel, rotation
from themetide.operators.signals import cluster_signals
from themetide.operators.tiles import Tiling
from themetide.queries import studies
from themetide.sources.market import Market

SMALL_TILES = Tiling(block_rows=5)


def test_returns_are_zero_for_gaps_and_null_on_listing_day(spark):
    bars = [
        bar("A", 0, 100),
        bar("A", 2, 110),
        bar("B", 1, 50),
        bar("B", 2, 0),
        bar("B", 3, 55),
    ]
    assert_rows_equal(
        panel.panel_returns(make_bars_df(spark, bars)),
        [
            ("A", session(1), None, 100, 0.0),
            ("A", session(2), 110, 110, 0.1),
            ("A", session(3), None, 110, 0.0),
            ("B", session(1), 50, 50, None),
            ("B", session(2), 0, 0, -1.0),
            ("B", session(3), 55, 55, None),
        ],
    )


def test_lookback_window_skips_dates_without_returns(spark):
    bars = [
        bar("A", session_idx, close)
        for session_idx, close in enumerate([100, 110, 121, 0, 0, 0, 0, 50, 100])
    ]
    daily_df = panel.market_residuals(make_bars_df(spark, bars), window=3).by_day()
    assert_rows_equal(
        daily_df.select("trade_date", "ret"),
        [(session(2), 0.1), (session(3), -1.0), (session(8), 1.0)],
    )


def test_lead_lag_with_small_tiles_matches_sql(spark, folder):
    market = Market(spark, folder)
    signals_df = cluster_signals(market.bars(), market.flows(), market.members())
    assert_matches_sql(
        rotation.lead_lag(signals_df, tiling=SMALL_TILES), folder, studies.LEAD_LAG_SQL
    )


def test_connected_components_handles_long_chains(spark):
    shuffled_nodes = np.random.default_rng(3).permutation(300).tolist()
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((node, node + 1) for node in range(1000, 1100)),
        (2000, 2000),
    ]
    roots_df = components.connected_components(
        make_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows_equal(
        roots_df,
        [(node, 0) for node in range(1, 300)]
        + [(node, 1000) for node in range(1001, 1101)],
    )


def assert_high_recall(actual_df, expected_rows):
    expected_by_pair = {row[:2]: row for row in expected_rows}
    actual_rows = collect_rows(actual_df)
    assert_rows_equal(
        actual_rows,
        [expected_by_pair[pair] for pair in {row[:2] for row in actual_rows}],
    )
    assert len(actual_rows) >= 0.9 * len(expected_by_pair) > 0


def test_lsh_groups_tickers_by_gap_pattern_and_hashes_overlapping_sessions(
    spark, tmp_path, monkeypatch
):
    """Of three large groups, one lists late and one misses a session. Five more tickers list on distinct dates."""
    rng = np.random.default_rng(6)
    factors = rng.normal(0, 0.02, (7, 61))
    starts = [0, 15, 0] * 50 + [3, 9, 20, 30, 50]
    returns = {
        f"{n:06d}": (factors[n % 7] + rng.normal(0, 0.01, 61))[start:]
        for n, start in enumerate(starts)
    }
    bars_df = Market(spark, write_market_from_returns(tmp_path, returns)).bars()
    bars_df = bars_df.where(f"int(ticker) % 3 < 2 OR trade_date != '{session(40)}'")
    residuals = panel.market_residuals(bars_df, fill_gaps=False)
    hyperplanes_spy = Mock(wraps=approximate.Hyperplanes)
    monkeypatch.setattr(approximate, "Hyperplanes", hyperplanes_spy)

    approx_df = approximate.approx_correlated_pairs(
        residuals, tiling=Tiling(block_rows=12)
    )
    assert sorted(len(call.args[2]) for call in hyperplanes_spy.call_args_list) == [
        0,
        2,
        15,
        17,
    ]
    exact_df = correlation.pairwise_correlation(residuals).where(
        "correlation >= 0.7 AND n_dates >= 20"
    )
    assert_high_recall(approx_df, collect_rows(exact_df.drop("distance")))


def test_lsh_buckets_are_invariant_to_batching_scale_and_offset():
    series = np.random.default_rng(7).integers(-9, 9, (300, 60)) / 64
    hyperplanes = approximate.Hyperplanes(5, 19)
    series[0] = 0.5
    assert np.array_equal(
        np.vstack([hyperplanes.buckets(row[None]) for row in series]),
        hyperplanes.buckets(series),
    )
    assert np.array_equal(
        hyperplanes.buckets(4 * series + 1), hyperplanes.buckets(series)
    )


def test_lsh_replicates_fewer_rows_than_exact_tiling_at_scale():
    for n_tickers in (50_000, 5_000_000):
        _, n_bands = approximate.choose_lsh_parameters(
            n_tickers, approximate.BUCKET_ROWS, 0.7, miss_rate=0.01
        )
        assert n_bands < Tiling().n_pieces(n_tickers, 1)
