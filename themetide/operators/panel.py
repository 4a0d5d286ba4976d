"""Ticker returns aligned to a shared trading calendar, and their residuals after subtracting the market return.

Prices are forward-filled over gaps, so a ticker that is halted or has stopped trading has a return of 0. With
``fill_gaps`` disabled, a return requires observed closes on two consecutive sessions.
"""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from themetide.errors import InsufficientDataError
from themetide.functions.numeric import relative_change, history_window, last_non_null
from themetide.settings import ClusterSettings
from themetide.sources.frames import broadcast_if_small, lookup_frame
from themetide.sources.scratch import materialize


def trading_calendar(df: DataFrame) -> list[date]:
    """Collect the sorted distinct trade dates. There are at most 366 per year, regardless of market size."""
    return sorted(
        row.trade_date for row in df.select("trade_date").distinct().collect()
    )


def session_numbers(spark: SparkSession, calendar: Sequence[date]) -> DataFrame:
    """Build a broadcast lookup table mapping each ``trade_date`` to its zero-based ``session`` index."""
    return lookup_frame(
        spark, list(enumerate(calendar)), "session int, trade_date date"
    )


def _align_to_calendar(
    bars: DataFrame, calendar: Sequence[date], fill_gaps: bool = True
) -> DataFrame:
    """Return one row per ticker and calendar date. Each bar is exploded over the gap after it to avoid a cross join."""
    sessions = session_numbers(bars.sparkSession, calendar)
    ticker_window = history_window("ticker")
    has_bar = col("session") == col("own_session")
    is_listed = col("session") >= col("own_session")
    observed_close = when(has_bar, col("close_price"))
    if fill_gaps:
        prev_close = last("close_price", ignorenulls=True).over(
            ticker_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        filled_close = when(is_listed, coalesce("close_price", "earlier_close"))
    else:
        is_consecutive = lag("session").over(ticker_window) == col("session") - 1
        prev_close = when(is_consecutive, lag("close_price").over(ticker_window))
        filled_close = observed_close
    session_ranges = bars.join(sessions, "trade_date").select(
        "ticker",
        "close_price",
        col("session").alias("own_session"),
        prev_close.alias("earlier_close"),
        when(row_number().over(ticker_window) == 1, 0)
        .otherwise(col("session"))
        .alias("first_session"),
        (lead("session", 1, len(calendar)).over(ticker_window) - 1).alias(
            "last_session"
        ),
    )
    return (
        session_ranges.withColumn(
            "session", explode(sequence("first_session", "last_session"))
        )
        .join(sessions, "session")
        .select(
            "ticker",
            "trade_date",
            observed_close.alias("close_price"),
            filled_close.alias("filled_close"),
            relative_change(
                filled_close,
                when(has_bar, col("earlier_close")).otherwise(filled_close),
            ).alias("ret"),
            is_listed.alias("is_listed"),
        )
    )


def return_calendar(bars: DataFrame, fill_gaps: bool = True) -> dict[date, bool]:
    """Map each trade date, in order, to whether any ticker has a return on it.

    With forward-filled prices, any non-zero close implies a return on the next date. The full panel is built only if
    this check leaves a date unresolved.
    """
    price_flags = sorted(
        bars.groupBy("trade_date").agg(count_if(col("close_price") != 0) > 0).collect()
    )
    calendar = [day for day, _ in price_flags]
    return_dates = {
        day
        for (_, has_price), day in zip(price_flags, calendar[1:])
        if has_price and fill_gaps
    }
    if len(return_dates) < len(calendar) - 1:
        return_dates = set(
            trading_calendar(
                _align_to_calendar(bars, calendar, fill_gaps).where(
                    col("ret").isNotNull()
                )
            )
        )
    return {day: day in return_dates for day in calendar}


def panel_returns(bars: DataFrame, fill_gaps: bool = True) -> DataFrame:
    """Build a panel of observed closes, forward-filled closes and returns for dates where any ticker has a return."""
    calendar = return_calendar(bars, fill_gaps)
    excluded_dates = [day for day, has_return in calendar.items() if not has_return]
    panel = _align_to_calendar(bars, list(calendar), fill_gaps).where(
        ~col("trade_date").isin(excluded_dates)
    )
    return panel.select("ticker", "trade_date", "close_price", "filled_close", "ret")


def market_returns(bars: DataFrame) -> DataFrame:
    """Compute the equal-weighted market return and the number of advancing and declining tickers per session."""
    return (
        _align_to_calendar(bars, trading_calendar(bars))
        .where(col("ret").isNotNull())
        .groupBy("trade_date")
        .agg(
            avg("ret").alias("market_return"),
            count("*").alias("n_tickers"),
            count_if(col("ret") > 0).alias("n_up"),
            count_if(col("ret") < 0).alias("n_down"),
        )
    )


class Session(NamedTuple):
    """A trade date with its index in the return arrays, its mean return and the number of tickers with bars to date."""

    trade_date: date
    slot: int
    market_return: float | None
    n_listed: int


_SESSION_SCHEMA = (
    "struct<trade_date: date, slot: int, market_return: double, n_listed: bigint>"
)


@dataclass(frozen=True)
class Lookback:
    """The sessions in the correlation window for one as-of date."""

    as_of: date
    n_tickers: int
    sessions: list[Session]

    @classmethod
    def at(cls, as_of: date, sessions: Sequence[Session], window: int) -> "Lookback":
        past_sessions = [session for session in sessions if session.trade_date <= as_of]
        sessions_with_returns = [
            session for session in past_sessions if session.market_return is not None
        ]
        return cls(as_of, past_sessions[-1].n_listed, sessions_with_returns[-window:])


@dataclass(frozen=True)
class Residuals:
    """Market-neutral returns over one or more lookbacks, stored as a single array of returns per ticker."""

    returns: DataFrame
    lookbacks: list[Lookback]

    @property
    def n_tickers(self) -> int:
        """The maximum ticker count across all lookbacks."""
        return max((lookback.n_tickers for lookback in self.lookbacks), default=0)

    def require_tickers(self, n_clusters: int) -> None:
        if self.n_tickers == 0:
            raise InsufficientDataError(
                "No prices are stored. Run the 'collect' job first."
            )
        if self.n_tickers < n_clusters:
            raise InsufficientDataError(
                f"Cannot form {n_clusters} themes from {self.n_tickers} tickers."
            )

    def only(self, predicate: Callable[[Lookback], bool]) -> "Residuals":
        return Residuals(
            self.returns,
            [lookback for lookback in self.lookbacks if predicate(lookback)],
        )

    def _by_lookback(self) -> DataFrame:
        windows = {lookback.as_of: lookback.sessions for lookback in self.lookbacks}
        sessions = lookup_frame(
            self.returns.sparkSession,
            windows.items(),
            f"as_of date, sessions array<{_SESSION_SCHEMA}>",
        )
        exploded = self.returns.withColumn(
            "as_of", explode(lit(list(windows)).cast("array<date>"))
        )
        return exploded.where(col("listed_on") <= col("as_of")).join(sessions, "as_of")

    def series(self) -> DataFrame:
        """Return a date-ordered residual ``series`` per ``as_of`` and ``ticker``, with nulls for missing returns."""

        def compute_residual(session: Column) -> Column:
            return col("returns")[session["slot"]] - session["market_return"]

        return self._by_lookback().select(
            "as_of", "ticker", transform("sessions", compute_residual).alias("series")
        )

    def by_day(self) -> DataFrame:
        """Return the residuals in long format, excluding missing returns."""
        ticker_days = self._by_lookback().select(
            "as_of", "ticker", "returns", inline("sessions")
        )
        ret = col("returns")[col("slot")]
        residual = ret - col("market_return")
        return ticker_days.where(ret.isNotNull()).select(
            "as_of",
            "ticker",
            "trade_date",
            ret.alias("ret"),
            "market_return",
            residual.alias("residual"),
        )


def recent_closes(
    bars: DataFrame, start: date, end: date, fill_gaps: bool = True
) -> DataFrame:
    """Return closes from ``start`` to ``end``. With ``fill_gaps``, forward-fill missing closes on ``start``.

    Older bars are needed only for tickers without a close on ``start`` and are aggregated to one row per ticker.
    """
    trade_date = col("trade_date")
    recent_bars = bars.where(trade_date.between(start, end))
    priced_tickers = materialize(
        bars.where((trade_date == start) & col("close_price").isNotNull()).select(
            "ticker"
        )
    )
    older_bars = bars.where(trade_date < start).join(
        broadcast_if_small(priced_tickers), "ticker", "left_anti"
    )
    return (
        recent_bars.unionByName(
            older_bars if fill_gaps else older_bars.drop("close_price"),
            allowMissingColumns=True,
        )
        .groupBy("ticker", greatest(trade_date, lit(start)).alias("day"))
        .agg(last_non_null("close_price").alias("close_price"))
        .withColumnRenamed("day", "trade_date")
    )


def _packed_returns(
    bars: DataFrame, calendar: Sequence[date], fill_gaps: bool
) -> DataFrame:
    """Collect each ticker's returns over a calendar slice into an array, with its first listed date in that slice."""
    closes = recent_closes(bars, calendar[0], calendar[-1], fill_gaps)
    return (
        _align_to_calendar(closes, calendar, fill_gaps)
        .groupBy("ticker")
        .agg(
            F.min(when(col("is_listed"), col("trade_date"))).alias("listed_on"),
            sort_array(collect_list(struct("trade_date", "ret")))["ret"].alias(
                "returns"
            ),
        )
    )


def _market_sessions(returns: DataFrame, calendar: Sequence[date]) -> list[Session]:
    session_stats = (
        returns.select("listed_on", posexplode("returns").alias("session", "ret"))
        .join(session_numbers(returns.sparkSession, calendar), "session")
        .groupBy("trade_date", "session")
        .agg(avg("ret"), count_if(col("listed_on") <= col("trade_date")))
    )
    return sorted(Session(*row) for row in session_stats.collect())


def market_residuals(
    bars: DataFrame,
    window: int = ClusterSettings.correlation_window,
    select_dates: Callable[[list[date]], Sequence[date]] = lambda calendar: calendar[
        -1:
    ],
    fill_gaps: bool = True,
) -> Residuals:
    """Compute returns minus the daily mean return over the last ``window`` dates on which any ticker has a return.

    ``select_dates`` selects the as-of dates from the calendar in ascending order. The default is the latest date only.
    """
    calendar = trading_calendar(bars)
    as_of_dates = select_dates(calendar)
    if not as_of_dates:
        null_returns = lit(None).cast("array<double>").alias("returns")
        return Residuals(
            bars.select(
                "ticker", col("trade_date").alias("listed_on"), null_returns
            ).limit(0),
            [],
        )

    first_end = bisect_right(calendar, as_of_dates[0])
    last_end = bisect_right(calendar, as_of_dates[-1])
    lookback_size = window + 1
    while True:
        calendar_slice = calendar[max(first_end - lookback_size, 0) : last_end]
        returns = materialize(_packed_returns(bars, calendar_slice, fill_gaps))
        sessions = _market_sessions(returns, calendar_slice)
        lookbacks = [Lookback.at(as_of, sessions, window) for as_of in as_of_dates]
        if lookback_size >= first_end or len(lookbacks[0].sessions) == window:
            return Residuals(returns, lookbacks)
        # Some dates have no returns, so extend the lookback to fill the window.
        lookback_size *= 2
