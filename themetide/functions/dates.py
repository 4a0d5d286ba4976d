"""Helpers for bucketing and filtering dates by calendar period."""

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    lit,
    trunc,
    weekday,
)

# Quarter start dates, or None for no date filter.
Quarters = Collection[date] | None


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date_col, weekday(date_col))


def week_end(date_col: Column | str) -> Column:
    """Return the Sunday on or after the date."""
    return date_add(date_col, 6 - weekday(date_col))


def quarter_start(day: date) -> date:
    return date(day.year, day.month - (day.month - 1) % 3, 1)


def quarters_between(start: date, end: date) -> list[date]:
    quarter_starts = (
        date(year, month, 1)
        for year in range(start.year, end.year + 1)
        for month in (1, 4, 7, 10)
    )
    return [
        quarter for quarter in quarter_starts if quarter_start(start) <= quarter <= end
    ]


def collect_quarters(df: DataFrame, date_col: str = "trade_date") -> set[date]:
    """Collect the distinct quarter start dates to the driver: at most four per year, regardless of row count."""
    return {
        row[0] for row in df.select(trunc(date_col, "quarter")).distinct().collect()
    }


def in_quarters(quarters: Quarters, date_col: str = "trade_date") -> Column:
    """Build a filter for the given quarters, using date ranges to allow Parquet predicate pushdown."""
    if quarters is None:
        return lit(True)
    predicates = (
        (col(date_col) >= start) & (col(date_col) < add_months(lit(start), 3))
        for start in quarters
    )
    return reduce(or_, predicates, lit(False))


def period_ends(calendar: Iterable[date], months: int = 3) -> list[date]:
    """Return the last trading day of each period of ``months`` months. The calendar must be sorted."""
    return list(
        {(day.year * 12 + day.month - 1) // months: day for day in calendar}.values()
    )
