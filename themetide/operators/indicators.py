"""Per-ticker indicators. Inputs have one row per ticker and day; windows are row-based within each ticker."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_add,
    try_divide,
    when,
)

from themetide.functions.numeric import (
    as_double,
    full_window_sum,
    relative_change,
    history_window,
    round_half_even,
    surge,
)
from themetide.operators.deliveries import DAY_KEY, DELIVERY_ORDER
from themetide.operators.skew import salted_join
from themetide.settings import SignalSettings
from themetide.sources.schemas import INVESTOR_CLASSES

WEEK_ROWS = 5


def trading_value() -> Column:
    """Return close price times volume. This differs from the exchange-reported turnover."""
    return as_double("close_price") * col("volume")


def net_buying() -> Column:
    """Return the combined net buying of institutional and foreign investors."""
    exact_sum = try_add("institution", "foreigner")
    return coalesce(as_double(exact_sum), as_double("institution") + col("foreigner"))


def ticker_indicators(
    bars: DataFrame, surge_window: int = SignalSettings.surge_window
) -> DataFrame:
    """Compute trading value, volume and value surges, and one-row and five-row returns for each bar."""
    ticker_window = history_window("ticker")
    return bars.withColumns(
        {"trading_value": trading_value(), "volume": as_double("volume")}
    ).select(
        *DAY_KEY,
        "trading_value",
        surge("volume", ticker_window, surge_window).alias("volume_surge"),
        surge("trading_value", ticker_window, surge_window).alias(
            "trading_value_surge"
        ),
        relative_change("close_price", lag("close_price").over(ticker_window)).alias(
            "daily_return"
        ),
        relative_change(
            "close_price", lag("close_price", WEEK_ROWS).over(ticker_window)
        ).alias("ret_5d"),
    )


def is_usable_flow() -> Column:
    """Check that a flow record has non-null institutional and foreign amounts."""
    return col("institution").isNotNull() & col("foreigner").isNotNull()


def institutional_ratio(flows: DataFrame) -> DataFrame:
    """Compute institutional and foreign net buying as a fraction (-1 to 1) of the day's gross investor flow."""
    gross_flow = sum(
        coalesce(F.abs(as_double(name)), lit(0.0)) for name in INVESTOR_CLASSES
    )
    valid_flows = flows.where(is_usable_flow())
    amounts = valid_flows.select(
        *DAY_KEY, net_buying().alias("net_buying"), gross_flow.alias("gross_flow")
    )
    return amounts.withColumn(
        "net_institutional", try_divide("net_buying", "gross_flow")
    )


def latest_n_bars(bars: DataFrame, n_rows: int) -> DataFrame:
    """Return the latest ``n_rows`` bars per ticker, ranked by ``age`` (1 is the most recent)."""
    recency_window = Window.partitionBy("ticker").orderBy(desc("trade_date"))
    return bars.withColumn("age", row_number().over(recency_window)).where(
        col("age") <= n_rows
    )


def snapshot_lookback_rows(surge_window: int) -> int:
    """Return the number of recent bars needed to compute a ticker's snapshot."""
    return max(surge_window, WEEK_ROWS + 1)


def ticker_snapshot(
    bars: DataFrame, surge_window: int = SignalSettings.surge_window
) -> DataFrame:
    """Return the rounded surges, five-row return and close price at each ticker's latest bar, even if it is stale.

    Tickers without a full surge window are excluded.
    """

    def value_at_age(value: Column, age: int) -> Column:
        return F.max(when(col("age") == age, value))

    def latest_surge(value: Column) -> Column:
        window_value = when(col("age") <= surge_window, value)
        mean = when(count(window_value) == surge_window, avg(window_value))
        return round_half_even(try_divide(value_at_age(value, 1), mean), 2)

    close = col("close_price")
    return (
        latest_n_bars(bars, snapshot_lookback_rows(surge_window))
        .groupBy("ticker")
        .agg(
            F.max("trade_date").alias("trade_date"),
            latest_surge(trading_value()).alias("tv_surge"),
            latest_surge(as_double("volume")).alias("vol_surge"),
            relative_change(
                value_at_age(close, 1), value_at_age(close, WEEK_ROWS + 1)
            ).alias("ret_5d"),
            value_at_age(close, 1).alias("close_price"),
            count("*").alias("n_bars"),
        )
        .where(col("n_bars") >= surge_window)
        .drop("n_bars")
    )


def intraday_surges(
    deliveries: DataFrame, bars: DataFrame, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Find the first delivery per ticker and day whose cumulative volume meets the surge threshold.

    Each delivery is treated as the day's bar and compared with the ticker's previous ``bars``. ``is_confirmed``
    indicates whether the day's final bar also meets the threshold.
    """
    surge_window = settings.surge_window

    def compute_surge(volume_col: str) -> Column:
        return try_divide(
            volume_col, (col(volume_col) + col("earlier_volume")) / surge_window
        )

    prior_volume = full_window_sum(
        as_double("volume"), history_window("ticker"), 1 - surge_window, -1
    )
    is_confirmed = coalesce(
        compute_surge("volume") >= settings.energy_threshold, lit(False)
    )
    baselines = bars.withColumn("earlier_volume", prior_volume)
    baselines = baselines.select(
        *DAY_KEY, "earlier_volume", is_confirmed.alias("is_confirmed")
    )
    first_surge = min_by(
        struct("delivery_id", "volume_surge", "is_confirmed"), struct(*DELIVERY_ORDER)
    )
    return (
        salted_join(deliveries.distinct(), baselines, DAY_KEY, "delivery_id")
        .withColumn("volume_surge", compute_surge("volume"))
        .where(col("volume_surge") >= settings.energy_threshold)
        .groupBy(*DAY_KEY)
        .agg(first_surge.alias("first"))
        .select(*DAY_KEY, "first.*")
    )


def buying_streaks(flows: DataFrame) -> DataFrame:
    """Compute each ticker's current and longest streak of combined institutional and foreign net buying."""
    cumulative_window = history_window("ticker").rowsBetween(
        Window.unboundedPreceding, 0
    )
    net_inflow = when(col("net_buying") > 0, col("net_buying"))
    return (
        institutional_ratio(flows)
        .withColumn("run", count_if(net_inflow.isNull()).over(cumulative_window))
        .groupBy("ticker", "run")
        .agg(
            F.max("trade_date").alias("last_date"),
            count(net_inflow).alias("n_days"),
            F.sum(net_inflow).alias("bought"),
        )
        .groupBy("ticker")
        .agg(
            F.max("last_date").alias("last_date"),
            max_by("n_days", "run").alias("streak_days"),
            coalesce(max_by("bought", "run"), lit(0.0)).alias("streak_buying"),
            F.max("n_days").alias("longest_days"),
        )
    )
