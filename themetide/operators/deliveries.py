"""Deduplicate a delivery log to one row per ticker and trade date."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    dense_rank,
    desc,
    isnull,
    lead,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

DAY_KEY = ["ticker", "trade_date"]
DELIVERY_ORDER = ["received_at", "delivery_id"]
UNUSED_PRICE_COLUMNS = ["open_price", "high_price", "low_price"]


def latest_deliveries(deliveries: DataFrame, key: Sequence[str] = DAY_KEY) -> DataFrame:
    """Return the latest delivery for each key. It replaces earlier deliveries entirely, including with nulls.

    Partial aggregation before the shuffle keeps frequently polled tickers from causing partition skew. The whole row
    is shuffled, so drop unused columns first.
    """
    value_columns = [
        name for name in deliveries.columns if name not in (*key, *DELIVERY_ORDER)
    ]
    deduplicated = deliveries.groupBy(*key).agg(
        F.max(struct(*DELIVERY_ORDER, *value_columns)).alias("latest")
    )
    return deduplicated.select(*key, "latest.*").select(*deliveries.columns)


def select_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest bar or flow deliveries, without the price columns that no analysis reads."""
    return latest_deliveries(deliveries.drop(*UNUSED_PRICE_COLUMNS))


def prune_old_days(deliveries: DataFrame, n_days: int) -> DataFrame:
    """Before any shuffle, drop deliveries that cannot be among a ticker's last ``n_days`` dates, however old those are.

    Rows are ranked within each input partition, so frequently polled tickers do not cause partition skew.
    """
    newest_first = Window.partitionBy("ticker", "task").orderBy(desc("trade_date"))
    ranked = deliveries.withColumn("task", spark_partition_id()).withColumn(
        "age", dense_rank().over(newest_first)
    )
    return ranked.where(col("age") <= n_days).select(*deliveries.columns)


def exclude_stored_days(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop rows whose ticker and date are already stored. Stored dates are shuffled as bitmaps, 64 dates per row."""
    day = unix_date("trade_date")
    bucket = shiftright(day, 6)
    bit = call_function("shiftleft", lit(1).cast("bigint"), day.bitwiseAND(63))
    bitmaps = stored.groupBy("ticker", bucket.alias("stretch")).agg(
        bit_or(bit).alias("held")
    )
    joined = incoming.withColumn("stretch", bucket).join(
        bitmaps, ["ticker", "stretch"], "left"
    )
    return joined.where(isnull("held") | (col("held").bitwiseAND(bit) == 0)).select(
        *incoming.columns
    )


def arrived_before(cutoff: str, column: str = "received_at") -> Column:
    """Return a predicate for rows that arrived before ``cutoff``, an exchange-local ISO date or timestamp."""
    return col(column) < lit(cutoff).cast("timestamp_ntz")


def split_by_arrival(
    df: DataFrame, cutoff: str, column: str = "received_at"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that arrived before ``cutoff`` and those that arrived at or after it."""
    return df.where(arrived_before(cutoff, column)), df.where(
        ~arrived_before(cutoff, column)
    )


def day_versions(deliveries: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return each ticker-day version current at the end of any as-of date, with ``known_from`` and ``replaced_on``.

    The log is deduplicated once for all as-of dates, so ``known_on`` only needs to filter.
    """

    def date_if_known(day: date) -> Column:
        return when(
            arrived_before((day + timedelta(1)).isoformat())
            & (col("trade_date") <= day),
            day,
        )

    dated = deliveries.drop(*UNUSED_PRICE_COLUMNS).withColumn(
        "known_from", coalesce(*map(date_if_known, sorted(as_of_dates)))
    )
    versions = latest_deliveries(
        dated.dropna(subset="known_from"), [*DAY_KEY, "known_from"]
    ).drop(*DELIVERY_ORDER)
    version_window = Window.partitionBy("ticker").orderBy("trade_date", "known_from")
    is_replaced = lead("trade_date").over(version_window) == col("trade_date")
    return versions.withColumn(
        "replaced_on", when(is_replaced, lead("known_from").over(version_window))
    )


def known_on(versions: DataFrame, as_of: date) -> DataFrame:
    """Return one row per ticker-day as known at the end of ``as_of``, one of the dates passed to ``day_versions``."""
    is_current = (col("known_from") <= as_of) & (
        col("replaced_on").isNull() | (col("replaced_on") > as_of)
    )
    return versions.where(is_current).drop("known_from", "replaced_on")
