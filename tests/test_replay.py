"""Tests that the point-in-time backtest has no look-ahead bias."""

from datetime import date, datetime

import pytest

from tests.comparing import assert_rows_equal
from tests.markets import (
    bar,
    make_bars_df,
    generate_synthetic_market,
    session,
    write_market,
)
from themetide.operators.deliveries import day_versions, known_on

DECISION_COLUMNS = [
    "as_of",
    "pick_rank",
    "ticker",
    "cluster_id",
    "surge_prob",
    "tv_surge",
    "trained_until",
]


def test_deliveries_are_deduplicated_once_for_all_as_of_dates(spark):
    arrival_times = {
        100: datetime(2024, 2, 1),
        101: datetime(2024, 3, 29, 23, 59, 59),
        102: datetime(2024, 6, 29),
        103: datetime(2024, 10, 1),
    }
    revisions = [
        bar("A", 0, close)._replace(received_at=timestamp)
        for close, timestamp in arrival_times.items()
    ]
    future_dated = bar("A", 100, 200)._replace(received_at=datetime(2024, 2, 1))
    expected = {
        date(2024, 3, 29): [101],
        date(2024, 6, 28): [101, 200],
        date(2024, 9, 30): [102, 200],
    }
    versions = day_versions(
        make_bars_df(spark, [*revisions, *revisions, future_dated]), list(expected)
    )
    assert versions.count() == 3
    for as_of, closes in expected.items():
        assert_rows_equal(
            known_on(versions, as_of).select("close_price"),
            [(close,) for close in closes],
        )
