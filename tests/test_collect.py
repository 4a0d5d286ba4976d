"""Test validation and ingestion of vendor responses. All payloads, including corrupt ones, are synthetic."""

import pytest

from tests.comparing import assert_rows_equal
from tests.markets import bar, make_bars_df, flow, make_df, to_csv_payload, session
from themetide.operators.deliveries import (
    DAY_KEY,
    select_latest_deliveries,
    exclude_stored_days,
)
from themetide.sources import schemas

BARS_PAYLOAD = to_csv_payload([bar("", 0), bar("", 1)])
FLOWS_PAYLOAD = to_csv_payload([flow("", 0, 1, 2, 3, -6)])

VALIDATION_CASES = {
    "d,v\n2024-01-02,-1\n2024-01-03,": (None, 0),
    "\ufeffd,v\r\n\r\n2022-01-01," + "9" * 18 + "\r\n": (None, 0),
    "d\n2021-12-31\n2024-12-31": (None, 0),
    None: ("empty", 0),
    "\n\n": ("empty", 0),
    "d,v\n": ("empty", 0),
    "d,v\n2021-12-31,1\n2025-01-01,1": ("empty", 0),
    "<html>\n<p>Try later</p>\n</html>": ("malformed", 2),
    "d,v\n2024-01-02,1\n2024-01-03": ("malformed", 1),
    "d,v\n2023-02-29,1\n2024-1-2,1\n20240102,1\n2024-01-02 ,1": ("malformed", 4),
    'd,v\n2024-01-02,1.0\n2024-01-02,"1"\n2024-01-02,１\n2024-01-02,-\n2024-01-02,'
    + "9" * 19: ("malformed", 5),
    "d,v\n2020-01-02,x": ("malformed", 1),
}


def make_responses_df(spark, rows):
    return make_df(spark, rows, schemas.VENDOR_RESPONSES)


def test_excludes_stored_days_without_shuffling_on_trade_date(spark, capsys):
    days = [*range(-14_140, -14_040), *range(100)]
    incoming_df = make_bars_df(
        spark, [bar(ticker, day) for ticker in "ABC" for day in days]
    )
    stored_df = make_bars_df(
        spark,
        [bar("A", day) for day in days[::3] * 2]
        + [bar("B", day) for day in days[:-60]],
    )
    new_df = exclude_stored_days(incoming_df, select_latest_deliveries(stored_df))
    new_df.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning" in line
    ]
    assert shuffles and not any("trade_date" in line for line in shuffles)
    assert_rows_equal(
        new_df,
        incoming_df.join(stored_df, DAY_KEY, "left_anti").select(*incoming_df.columns),
    )
