"""Ratio, rounding and window expressions. A null input or a zero divisor yields null instead of raising an error."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, max_by, rint, try_divide, when

# Thresholds and rankings compare at this many decimals, so floating-point summation order cannot change the result.
COMPARE_DECIMALS = 9

# A series with a standard deviation below this is treated as constant; any variation is floating-point noise.
ZERO_STDDEV_TOLERANCE = 1e-13


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_double(col: Column | str) -> Column:
    """Cast to double. Amounts can have 18 digits, so their sums and products could otherwise overflow."""
    return as_column(col).cast("double")


def round_half_even(col: Column | str, decimals: int) -> Column:
    """Scale, round half to even, and scale back. At two decimals, 1.125 gives 1.12 and 1.015 gives 1.01."""
    scale = 10.0**decimals
    return rint(as_column(col) * scale) / scale


def round_for_comparison(col: Column | str) -> Column:
    """Round to the precision used for thresholds and rankings."""
    return round_half_even(col, COMPARE_DECIMALS) + 0.0


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change from ``previous`` to ``current``."""
    return try_divide(current, previous) - 1


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def history_window(partition_key: str) -> WindowSpec:
    """Return a date-ordered window per ticker or theme. With one row per date, the calendar bounds partition size."""
    return Window.partitionBy(partition_key).orderBy("trade_date")


def full_window_sum(
    col: Column | str, window: WindowSpec, start: int, end: int
) -> Column:
    """Sum the rows at offsets ``start`` to ``end``; null if any of them is missing or null."""
    frame = window.rowsBetween(start, end)
    return when(count(col).over(frame) == end - start + 1, F.sum(col).over(frame))


def trailing_mean(col: Column | str, window: WindowSpec, n_rows: int) -> Column:
    """Return the mean of the ``n_rows`` rows ending at the current row; null if any of them is missing or null."""
    return full_window_sum(col, window, 1 - n_rows, 0) / n_rows


def surge(col: Column | str, window: WindowSpec, n_rows: int) -> Column:
    """Divide the value by its trailing mean. The mean includes the current row, so the ratio is at most ``n_rows``."""
    return try_divide(col, trailing_mean(col, window, n_rows))


def last_non_null(value_col: str, order_col: str = "trade_date") -> Column:
    """Return an aggregate expression for the last non-null value, ordered by ``order_col``."""
    return max_by(value_col, when(F.col(value_col).isNotNull(), F.col(order_col)))
