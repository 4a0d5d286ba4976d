"""Data quality checks on the stored data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    last,
    struct,
    trunc,
    when,
)

from themetide.functions.numeric import (
    round_for_comparison,
    relative_change,
    history_window,
)
from themetide.operators.deliveries import DAY_KEY, DELIVERY_ORDER
from themetide.operators.indicators import is_usable_flow
from themetide.operators.panel import session_numbers, trading_calendar

# Maximum relative price change that the exchange allows in one session.
DAILY_PRICE_LIMIT = 0.3


def _summarise_ticker_days(
    bar_deliveries: DataFrame, flow_deliveries: DataFrame
) -> DataFrame:
    """Return quality flags for the latest ``bar`` and ``flow`` per ticker and day. A missing record is null."""

    def select_flags(
        deliveries: DataFrame, name: str, **conditions: Column
    ) -> DataFrame:
        flags = (condition.alias(flag) for flag, condition in conditions.items())
        return deliveries.select(*DAY_KEY, struct(*DELIVERY_ORDER, *flags).alias(name))

    bars = select_flags(
        bar_deliveries,
        "bar",
        is_null=col("close_price").isNull() | col("volume").isNull(),
        is_halted=col("volume") == 0,
        is_late=col("received_at").cast("date") > col("trade_date"),
    )
    combined = bars.unionByName(
        select_flags(flow_deliveries, "flow", is_usable=is_usable_flow()),
        allowMissingColumns=True,
    )
    return combined.groupBy(*DAY_KEY).agg(
        F.max("bar").alias("bar"), F.max("flow").alias("flow")
    )


def audit_store(bar_deliveries: DataFrame, flow_deliveries: DataFrame) -> DataFrame:
    """Report the duplicates, gaps, nulls, halts, late rows and missing flows that weaken each ticker's signals."""
    delivery_counts = bar_deliveries.groupBy("ticker").agg(
        count("*").alias("bar_rows"),
        count_distinct("delivery_id").alias("bar_deliveries"),
    )
    has_bar = col("bar").isNotNull()
    ticker_days = (
        _summarise_ticker_days(bar_deliveries, flow_deliveries)
        .join(
            session_numbers(
                bar_deliveries.sparkSession, trading_calendar(bar_deliveries)
            ),
            "trade_date",
            "left",
        )
        .withColumns(
            {
                "bar_date": when(has_bar, col("trade_date")),
                "session": when(has_bar, col("session")),
            }
        )
    )
    ticker_stats = ticker_days.groupBy("ticker").agg(
        count("bar_date").alias("bar_days"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        (F.max("session") - F.min("session") + 1 - count("bar_date")).alias(
            "missing_days"
        ),
        count_if("bar.is_null").alias("null_days"),
        count_if("bar.is_halted").alias("halted_days"),
        count_if("bar.is_late").alias("late_days"),
        count_if("flow.is_usable").alias("flow_days"),
        count_if(col("flow.is_usable") & ~has_bar).alias("flow_only_days"),
    )
    return delivery_counts.join(ticker_stats, "ticker", "right").fillna(0)


def compare_with_vendor(bars: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Count the vendor's new, changed and unchanged days per stored ticker. Ingestion never picks up these changes."""

    def select_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*DAY_KEY, struct("close_price", "volume").alias(name))

    in_vendor = col("offered").isNotNull()
    in_store = col("stored").isNotNull()
    return (
        select_values(vendor_bars, "offered")
        .join(select_values(bars, "stored"), DAY_KEY, "full")
        .groupBy("ticker")
        .agg(
            count_if(in_vendor).alias("vendor_days"),
            count_if(~in_store).alias("new_days"),
            count_if(col("offered") != col("stored")).alias("changed_days"),
            count_if(col("offered") == col("stored")).alias("same_days"),
            count_if(in_store).alias("stored_days"),
        )
        .where((col("vendor_days") > 0) & (col("stored_days") > 0))
        .withColumn("is_stale", col("same_days") < col("vendor_days"))
        .drop("stored_days")
    )


def _exceeds_price_limit(earlier: Column, later: Column, daily_limit: float) -> Column:
    """Check whether the compound per-session return between two closes exceeds the daily limit in either direction."""
    n_sessions = later["session"] - earlier["session"]
    daily_return = (
        F.pow(later["close_price"] / earlier["close_price"], 1 / n_sessions) - 1
    )
    return round_for_comparison(F.abs(daily_return)) > daily_limit


def find_price_anomalies(
    bars: DataFrame, daily_limit: float = DAILY_PRICE_LIMIT
) -> DataFrame:
    """Return one row per bar and violated rule. A single bad bar can dominate a ticker's correlations for months.

    ``move`` is the change from the previous positive close. It is flagged as a jump, which suggests a split or a bad
    tick, if it exceeds the daily limit compounded over the elapsed sessions. Reverting from a bad tick to a price
    consistent with the close before it is not a jump. Halted days have no high-low range and skip the range checks.
    """
    close = col("close_price")
    high = col("high_price")
    low = col("low_price")
    prior_window = history_window("ticker").rowsBetween(Window.unboundedPreceding, -1)
    current = when(close > 0, struct("session", close))
    prev = col("last")
    prev2 = col("before_last")
    is_reversion = _exceeds_price_limit(
        prev2, prev, daily_limit
    ) & ~_exceeds_price_limit(prev2, current, daily_limit)
    has_volume = col("volume") > 0
    rules = {
        "close_not_positive": close <= 0,
        "volume_negative": col("volume") < 0,
        "high_below_low": has_volume & (high < low),
        "close_outside_range": has_volume
        & (close > 0)
        & (high >= low)
        & ~close.between(low, high),
        "jump": _exceeds_price_limit(prev, current, daily_limit)
        & ~is_reversion.eqNullSafe(True),
    }
    violations = array(*(when(condition, name) for name, condition in rules.items()))
    return (
        bars.join(
            session_numbers(bars.sparkSession, trading_calendar(bars)), "trade_date"
        )
        .withColumn("last", last(current, ignorenulls=True).over(prior_window))
        .withColumn(
            "before_last",
            last(when(close > 0, prev), ignorenulls=True).over(prior_window),
        )
        .withColumn("move", relative_change(close, prev["close_price"]))
        .select(
            *DAY_KEY,
            explode(violations).alias("anomaly"),
            "delivery_id",
            "close_price",
            "move"
        )
        .where(col("anomaly").isNotNull())
    )


def feed_timeliness(deliveries: DataFrame) -> DataFrame:
    """Report, per month, how many ticker-days arrived late or were redelivered on a later day, and their final delay.

    This indicates how long a day's signals should be treated as provisional.
    """
    delay = datediff(col("received_at").cast("date"), "trade_date")
    return (
        deliveries.groupBy(*DAY_KEY)
        .agg(F.min(delay).alias("first_delay"), F.max(delay).alias("last_delay"))
        .groupBy(trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_days"),
            count_if(col("first_delay") > 0).alias("late_days"),
            count_if(col("last_delay") > col("first_delay")).alias("revised_days"),
            avg("last_delay").alias("mean_days_open"),
            F.max("last_delay").alias("max_days_open"),
        )
    )
