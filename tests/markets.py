"""Small market datasets for tests. All tickers, names, prices and vendor responses, valid or corrupt, are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from themetide.operators.panel import Residuals, market_residuals
from themetide.sources import schemas
from themetide.sources.market import Market

BAR_HEADER = "날짜,시가,고가,저가,종가,거래량"
FLOW_HEADER = "날짜,기관합계,외국인합계,기타법인,개인"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ids = count(1)


class Bar(NamedTuple):
    delivery_id: int
    ticker: str
    trade_date: date
    open_price: int | None
    high_price: int | None
    low_price: int | None
    close_price: int | None
    volume: int | None
    received_at: datetime


class Flow(NamedTuple):
    delivery_id: int
    ticker: str
    trade_date: date
    institution: int | None
    foreigner: int | None
    other_corp: int | None
    individual: int | None
    received_at: datetime


def session(session_idx: int) -> date:
    """Return the date for a zero-based session index, counting weekdays from Monday 1 January 2024."""
    return date(2024, 1, 1) + timedelta(
        int(session_idx) // 5 * 7 + int(session_idx) % 5
    )


def _evening_timestamp(session_idx: int, days_late: float) -> datetime:
    return datetime.combine(session(session_idx), time(18)) + timedelta(days_late)


def _next_id() -> int:
    """Return a unique, non-monotonic signed 64-bit ID."""
    return next(_ids) * 0x9E3779B97F4A7C15 % 2**64 - 2**63


def bar(
    ticker: str,
    session_idx: int,
    close: int | None = 100,
    volume: int | None = 100,
    days_late: float = 0,
) -> Bar:
    return Bar(
        _next_id(),
        ticker,
        session(session_idx),
        close,
        close,
        close,
        close,
        volume,
        _evening_timestamp(session_idx, days_late),
    )


def flow(
    ticker: str, session_idx: int, *amounts: int | None, days_late: float = 0
) -> Flow:
    """Build an investor flow record. Amounts are ordered institution, foreigner, other_corp, individual."""
    return Flow(
        _next_id(),
        ticker,
        session(session_idx),
        *amounts,
        _evening_timestamp(session_idx, days_late),
    )


def make_redelivery(row: Bar | Flow, later: timedelta, **overrides: int) -> Bar | Flow:
    return row._replace(
        delivery_id=_next_id(), received_at=row.received_at + later, **overrides
    )


def make_response(
    response_id: int,
    ticker: str,
    dataset: str,
    payload: str | None,
    error: str | None = None,
    hour: int = 0,
):
    return (
        response_id,
        ticker,
        dataset,
        datetime(2025, 1, 9) + timedelta(hours=hour),
        error,
        payload,
    )


def to_csv_payload(rows: Sequence[Bar] | Sequence[Flow]) -> str:
    lines = (
        ",".join("" if value is None else str(value) for value in row[2:-1])
        for row in rows
    )
    return (
        "\n".join([BAR_HEADER if isinstance(rows[0], Bar) else FLOW_HEADER, *lines])
        + "\n"
    )


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bars_df(spark: SparkSession, rows: Sequence[Bar]) -> DataFrame:
    return make_df(spark, rows, schemas.PRICE_BARS)


def make_flows_df(spark: SparkSession, rows: Sequence[Flow]) -> DataFrame:
    return make_df(spark, rows, schemas.INVESTOR_FLOWS)


def make_members_df(
    spark: SparkSession, theme_by_ticker: Mapping[str, int]
) -> DataFrame:
    return make_df(spark, list(theme_by_ticker.items()), schemas.THEME_MEMBERS)


def write_input_file(
    folder: Path | str, table_name: str, rows: Sequence[tuple]
) -> Path:
    """Append one Parquet file to an input table."""
    path = Path(folder, f"{table_name}.parquet", f"{next(_ids):09d}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schemas.INPUT_TABLES[table_name]), path)
    return path


def write_market(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to a market folder. Omitted tables are written empty."""
    for table_name in schemas.INPUT_TABLES:
        write_input_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def returns_to_closes(returns: np.ndarray, initial_price: int = 1_000_000) -> list[int]:
    return np.rint(initial_price * np.cumprod(1 + returns)).astype(int).tolist()


def generate_sector_returns(
    seed: int, late_listing_fraction: float = 0
) -> dict[str, np.ndarray]:
    """Generate returns for 1,200 tickers in 12 themes and 3 sectors, plus 30 noise tickers. Some may list late."""
    rng = np.random.default_rng(seed)
    sector_factors, theme_factors, returns = (
        rng.normal(size=(n_rows, 61)) for n_rows in (3, 12, 1230)
    )
    members = np.arange(1200)
    returns[members] = (
        0.35**0.5 * sector_factors[members % 3]
        + 0.4**0.5 * theme_factors[members % 12]
        + 0.5 * returns[members]
    )
    starts = rng.integers(1, 60, len(returns)) * (
        rng.random(len(returns)) < late_listing_fraction
    )
    return {f"{i:06d}": 0.01 * returns[i, start:] for i, start in enumerate(starts)}


def write_market_from_returns(folder: Path, returns: Mapping[str, np.ndarray]) -> str:
    """Write a market whose price series all end on the last session, so shorter series start later."""
    n_sessions = max(map(len, returns.values()))
    bars = [
        bar(ticker, session_idx, close)
        for ticker, series in returns.items()
        for session_idx, close in enumerate(
            returns_to_closes(series), start=n_sessions - len(series)
        )
    ]
    return write_market(folder, price_bars=bars)


def load_market_residuals(spark: SparkSession, folder: str) -> Residuals:
    return market_residuals(Market(spark, folder).bars())


SYNTHETIC_THEMES = {
    f"{theme}{member:05d}": theme for theme in range(5) for member in range(6)
}
SYNTHETIC_SESSIONS = 260


def is_surge_session(theme: int, session_idx: int) -> bool:
    return session_idx % 30 == 6 * theme


def generate_synthetic_market() -> dict[str, list]:
    """Generate five well-separated themes.

    Every 30 sessions, each theme has a volume surge with institutional buying, followed by five sessions of gains.
    """
    rng = np.random.default_rng(7)
    market_returns = rng.normal(0, 0.004, SYNTHETIC_SESSIONS)
    factors = rng.normal(0, 0.008, (5, SYNTHETIC_SESSIONS))
    bars, flows = [], []
    for ticker, theme in SYNTHETIC_THEMES.items():
        is_surge = np.array(
            [
                is_surge_session(theme, session_idx)
                for session_idx in range(SYNTHETIC_SESSIONS)
            ]
        )
        surge_returns = np.convolve(is_surge, [0] + [0.015] * 5)[:SYNTHETIC_SESSIONS]
        closes = returns_to_closes(
            market_returns
            + factors[theme]
            + surge_returns
            + rng.normal(0, 0.003, SYNTHETIC_SESSIONS)
        )
        for session_idx, close in enumerate(closes):
            bars.append(
                bar(
                    ticker,
                    session_idx,
                    close,
                    int(rng.integers(900, 1100)) * (5 if is_surge[session_idx] else 1),
                )
            )
            net_buying = 500 if is_surge[session_idx] else int(rng.integers(-50, 50))
            flows.append(
                flow(
                    ticker,
                    session_idx,
                    net_buying,
                    net_buying,
                    1000,
                    -1000 - 2 * net_buying,
                )
            )
    return {
        "price_bars": bars,
        "investor_flows": flows,
        "theme_members": list(SYNTHETIC_THEMES.items()),
        "security_names": [(ticker, f"회사 {ticker}") for ticker in SYNTHETIC_THEMES],
        "listings": [
            (day, "KOSPI", ticker)
            for day in (session(0), date(2024, 12, 29))
            for ticker in SYNTHETIC_THEMES
        ],
    }


EDGE_CASE_TICKERS = [
    *(
        "005930",
        "5930",
        "000000",
        "00593A",
        "00593a",
        "",
        " ",
        " 00010",
        "00010 ",
        "NA",
        "null",
        "1e5",
    ),
    *(
        "a/b",
        "x,y",
        'q"t',
        "_u",
        ".d",
        "%",
        "%41",
        "a+b",
        "b\\s",
        "l\nf",
        "*",
        "é",
        "가나다",
        "\uffee",
        "😀",
    ),
]
EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    "NA",
    "0042",
    'say "hi"',
    "a,b",
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "😀",
]

_EDGE_CASE_SESSIONS = [
    session_idx for session_idx in range(130, 260) if not 185 <= session_idx < 190
]
_SESSION_WITHOUT_PRICES = 230


def _generate_edge_case_bars(rng: np.random.Generator) -> list[Bar]:
    factors = rng.normal(0, 0.03, (4, len(_EDGE_CASE_SESSIONS)))
    listing_spans = dict.fromkeys(EDGE_CASE_TICKERS, slice(None)) | {
        "dead1": slice(40),
        "dead2": slice(25),
        "dead3": slice(10, 50),
        "died": slice(100),
        "late": slice(-30, None),
        "later": slice(-19, None),
        "new1": slice(-3, None),
        "new2": slice(-3, None),
        "new3": slice(-3, None),
        "newest": slice(-1, None),
    }
    bars = [
        bar("unpriced", session_idx, None) for session_idx in _EDGE_CASE_SESSIONS[:30]
    ]
    for i, (ticker, span) in enumerate(listing_spans.items()):
        closes = returns_to_closes(
            factors[i % 4] + rng.normal(0, 0.015, len(_EDGE_CASE_SESSIONS)), 50_000
        )
        for session_idx, close in list(zip(_EDGE_CASE_SESSIONS, closes))[span]:
            volume = int(rng.lognormal(8, 0.9)) * (10**12 if ticker == "NA" else 1)
            draw = rng.random() if span == slice(None) else 1
            if ticker == "null" and 200 <= session_idx < 225:
                volume = 0
            if ticker == "1e5" and session_idx == 240:
                close = 0
            if session_idx == _SESSION_WITHOUT_PRICES and i % 3 or 0.02 < draw < 0.023:
                close = None
            if draw > 0.02:
                bars.append(
                    bar(
                        ticker,
                        session_idx,
                        close,
                        None if draw < 0.025 else volume,
                        50 * (draw < 0.05),
                    )
                )
    hot_key_bars = [row for row in bars if row.ticker == "005930" and row.volume]
    bars += [
        make_redelivery(row, timedelta(minutes=-9 * poll), volume=row.volume // poll)
        for row in hot_key_bars
        for poll in range(1, 16)
    ]
    saturday_bar = bar("5930", 249, 77_777)._replace(trade_date=date(2024, 12, 14))
    return _add_duplicates_and_corrections(rng, [*bars, saturday_bar], "volume")


def _generate_edge_case_flows(rng: np.random.Generator) -> list[Flow]:
    flows = [
        flow("newest", 250, 5, 5, 0, -10),
        flow("newest", 250, None, 5, 0, -5, days_late=20),
    ]
    for ticker in [*EDGE_CASE_TICKERS[:21], "flows only"]:
        for session_idx in range(125, 262):
            scale = 10**15 if ticker == "NA" else int(rng.random() > 0.03)
            amounts = [
                None if rng.random() < 0.01 else int(rng.integers(-900, 999)) * scale
                for _ in range(4)
            ]
            if ticker in (" ", "null"):
                amounts[1 if ticker == " " else 2] = None
            flows.append(
                flow(
                    ticker, session_idx, *amounts, days_late=70 * (rng.random() < 0.03)
                )
            )
    return _add_duplicates_and_corrections(rng, flows, "individual")


def _add_duplicates_and_corrections(
    rng: np.random.Generator, rows: list, column: str
) -> list:
    """Add exact duplicates and corrections (with tied timestamps or arriving months late), then shuffle the rows."""
    sampled_rows = [rows[i] for i in rng.choice(len(rows), 120, replace=False)]
    corrections = [
        make_redelivery(row, timedelta(days=i % 3 * 80), **{column: 97 * i})
        for i, row in enumerate(sampled_rows[:80])
    ]
    rows = rows + corrections + sampled_rows[60:]
    return [rows[i] for i in rng.permutation(len(rows))]


def _generate_edge_case_responses() -> list[tuple]:
    valid_payload = to_csv_payload(
        [bar("", session_idx, 100 + session_idx) for session_idx in range(250, 266)]
    )
    payloads = [
        valid_payload,
        "\ufeff" + valid_payload.replace("\n", "\r\n\r\n").strip(),
        "종가,거래량,extra,종가,종가\n2024-03-04,-5,,7,8\n2024-03-04,6,1,,9\n2021-12-31,1,1,1,1",
        "날짜\n2022-01-01\n2024-12-31",
        f"{FLOW_HEADER}\n2024-02-29,-0,007,,999999999999999999",
        *(
            None,
            "",
            "\n\r\n",
            BAR_HEADER,
            f"{BAR_HEADER}\n2025-01-01,1,1,1,1,1",
            "<html>\n<b>busy</b>\n</html>",
        ),
        *(
            valid_payload + line
            for line in (
                "2024-12-3",
                "2023-02-29,1,1,1,1,1",
                "2024-1-05,1,1,1,1,1",
                " ",
                "\r",
            )
        ),
        *(
            f"날짜,종가\n2024-01-05,{value}"
            for value in ("1.0", '"1"', "１", "-", "+1", " 1", "1\r", "1" * 19, "1,2")
        ),
    ]
    tickers = ["005930", "", "😀", "unstored", "Unstored", "flows only", "died"]
    response_ids = count(-20)
    rows = [
        make_response(
            next(response_ids),
            ticker,
            dataset,
            payload,
            hour=(i * 13 + len(ticker)) % 4 * 12,
        )
        for dataset in ("ohlcv", "investor", "OHLCV")
        for i, payload in enumerate(payloads)
        for ticker in (tickers[i % len(tickers)], f"only{i}")
    ]
    failures = [
        make_response(next(response_ids), "unstored", "ohlcv", valid_payload, error=""),
        make_response(
            next(response_ids),
            "only7",
            "ohlcv",
            None,
            error="timed out\nafter 30 s",
            hour=99,
        ),
    ]
    return rows + failures + rows[::5]


def generate_edge_case_market() -> dict[str, list]:
    """Generate input edge cases: arbitrary ticker strings, nulls, zeros, huge amounts, duplicates and a hot key."""
    rng = np.random.default_rng(11)
    responses = _generate_edge_case_responses()
    requested_tickers = sorted(
        {row[1] for row in responses} | {"never answered", "5930"}
    )
    theme_ids = [0, 0, 2**40, -3, 0, 7, 8]
    theme_by_ticker = {
        ticker: theme_ids[i % 7] for i, ticker in enumerate(EDGE_CASE_TICKERS[:21])
    }
    theme_by_ticker |= {
        "*": 20,
        "é": 20,
        "dead1": 21,
        "dead2": 21,
        "unpriced": 21,
        "newest": 22,
        "flows only": 23,
        "no data": 8,
    }
    exchanges = [
        "KOSPI",
        "KOSDAQ",
        "KOSPI",
        "KOSDAQ",
        "KOSPI",
        "OTC",
        "kospi",
        "KOSDAQ ",
        None,
    ]
    return {
        "price_bars": _generate_edge_case_bars(rng),
        "investor_flows": _generate_edge_case_flows(rng),
        "vendor_responses": responses,
        "listings": [
            (day, exchanges[i % len(exchanges)], ticker)
            for day in (date(2024, 11, 30), date(2024, 12, 29))
            for i, ticker in enumerate(requested_tickers * 3)
        ],
        "watchlist": [
            (i * 37 % 1009 - 500, ticker)
            for i, ticker in enumerate([*requested_tickers, None] * 2 + [""] * 40)
        ],
        "security_names": list(zip(EDGE_CASE_TICKERS[:-3], EDGE_CASE_NAMES * 2)),
        "theme_members": list(theme_by_ticker.items()),
    }
