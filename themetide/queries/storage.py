"""Store maintenance queries and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from themetide.operators import audit
from themetide.operators.deliveries import (
    DAY_KEY,
    arrived_before,
    latest_deliveries,
    split_by_arrival,
)
from themetide.operators.responses import vendor_deliveries
from themetide.operators.themes import with_sizes
from themetide.plans.themes import adopt_cluster_map
from themetide.queries.collecting import VENDOR_BARS_SQL
from themetide.queries.stocks import (
    INSTITUTIONAL_RATIO_SQL,
    LATEST_BARS_SQL,
    LATEST_FLOWS_SQL,
)
from themetide.settings import ClusterSettings
from themetide.sources.market import Market
from themetide.sources.schemas import (
    BAR_VALUES,
    BARS_DATASET,
    FLOWS_DATASET,
    INVESTOR_CLASSES,
)
from themetide.sources.workspace import Workspace


def cluster_map_io(spark: SparkSession, folder: str) -> DataFrame:
    """Save the manually curated cluster map as CSV, excluding undersized themes, and reload it with theme sizes."""
    members = Market(spark, folder).members()
    return with_sizes(
        adopt_cluster_map(Workspace.scratch(spark), members, ClusterSettings.min_size)
    )


SIZED_MEMBERS_SQL = """
SELECT ticker, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS n_members
FROM theme_members QUALIFY n_members >= 2
"""


def _with_earlier_flag(stored_df: DataFrame, earlier_df: DataFrame) -> DataFrame:
    earlier_keys = (
        earlier_df.select(*DAY_KEY).distinct().withColumn("has_earlier", lit(True))
    )
    return stored_df.join(earlier_keys, DAY_KEY, "left")


def bars_upsert(
    spark: SparkSession, folder: str, cutoff: str = "2024-12-01"
) -> DataFrame:
    """Store the bars received before ``cutoff``, upsert the rest twice, and report each row's merge action."""
    store = Workspace.scratch(spark).bars
    earlier_df, later_df = split_by_arrival(
        Market(spark, folder).table("price_bars"), cutoff
    )
    for batch in (earlier_df, later_df, later_df):
        store.merge(batch)
    action = (
        when(arrived_before(cutoff), "kept")
        .when(col("has_earlier"), "replaced")
        .otherwise("inserted")
    )
    stored_df = _with_earlier_flag(store.table.read(), earlier_df)
    return stored_df.select(
        *DAY_KEY, "delivery_id", *BAR_VALUES, action.alias("merge_action")
    )


UPSERTED_BARS_SQL = f"""
SELECT ticker, trade_date, delivery_id, open_price, high_price, low_price, close_price, volume, merge_action
FROM ({LATEST_BARS_SQL}) JOIN (
    SELECT ticker, trade_date,
        CASE
            WHEN max(received_at) < TIMESTAMP '2024-12-01' THEN 'kept'
            WHEN min(received_at) >= TIMESTAMP '2024-12-01' THEN 'inserted'
            ELSE 'replaced'
        END AS merge_action
    FROM price_bars GROUP BY ticker, trade_date
) USING (ticker, trade_date)
"""


def flows_backfill(
    spark: SparkSession, folder: str, cutoff: str = "2024-10-01"
) -> DataFrame:
    """Store the flows received on or after ``cutoff``, backfill the rest, and report each row's merge action."""
    store = Workspace.scratch(spark).flows
    earlier_df, later_df = split_by_arrival(
        Market(spark, folder).table("investor_flows"), cutoff
    )
    for batch in (later_df, earlier_df):
        store.merge(batch)
    action = (
        when(arrived_before(cutoff), "backfilled")
        .when(col("has_earlier"), "protected")
        .otherwise("kept")
    )
    stored_df = _with_earlier_flag(store.table.read(), earlier_df)
    return stored_df.select(
        *DAY_KEY, "delivery_id", *INVESTOR_CLASSES, action.alias("merge_action")
    )


BACKFILLED_FLOWS_SQL = f"""
SELECT ticker, trade_date, delivery_id, institution, foreigner, other_corp, individual, merge_action
FROM ({LATEST_FLOWS_SQL}) JOIN (
    SELECT ticker, trade_date,
        CASE
            WHEN max(received_at) < TIMESTAMP '2024-10-01' THEN 'backfilled'
            WHEN min(received_at) >= TIMESTAMP '2024-10-01' THEN 'kept'
            ELSE 'protected'
        END AS merge_action
    FROM investor_flows GROUP BY ticker, trade_date
) USING (ticker, trade_date)
"""


def store_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each stored ticker for date gaps, nulls, trading halts, late-arriving rows and missing flows."""
    market = Market(spark, folder)
    return audit.audit_store(market.table("price_bars"), market.table("investor_flows"))


STORE_AUDIT_SQL = f"""
WITH bars AS ({LATEST_BARS_SQL}),
delivered AS (
    SELECT ticker, count(delivery_id) AS bar_rows, count(DISTINCT delivery_id) AS bar_deliveries
    FROM (SELECT ticker FROM price_bars UNION SELECT ticker FROM investor_flows) LEFT JOIN price_bars USING (ticker)
    GROUP BY ticker
),
bar_facts AS (
    SELECT ticker, bar_rows, bar_deliveries, count(trade_date) AS bar_days,
        min(trade_date) AS first_date, max(trade_date) AS last_date,
        count(trade_date) FILTER (close_price IS NULL OR volume IS NULL) AS null_days,
        count(*) FILTER (volume = 0) AS halted_days,
        count(*) FILTER (received_at::DATE > trade_date) AS late_days
    FROM delivered LEFT JOIN bars USING (ticker) GROUP BY ALL
),
flow_facts AS (
    SELECT ticker, count(*) AS flow_days, count(*) - count(delivery_id) AS flow_only_days
    FROM ({INSTITUTIONAL_RATIO_SQL}) LEFT JOIN bars USING (ticker, trade_date) GROUP BY ticker
)
SELECT ticker, bar_rows, bar_deliveries, bar_days, first_date, last_date,
    (SELECT count(*) FROM (SELECT DISTINCT trade_date FROM bars) WHERE trade_date BETWEEN first_date AND last_date)
        - bar_days AS missing_days,
    null_days, halted_days, late_days,
    coalesce(flow_days, 0) AS flow_days, coalesce(flow_only_days, 0) AS flow_only_days
FROM bar_facts LEFT JOIN flow_facts USING (ticker)
"""


def stale_store_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the vendor has new or changed bars for stored tickers, which ingestion would skip."""
    market = Market(spark, folder)
    return audit.compare_with_vendor(
        market.bars(), vendor_deliveries(market.table("vendor_responses"), BARS_DATASET)
    )


STALE_TICKERS_SQL = f"""
SELECT ticker, count(*) AS vendor_days,
    count(*) - count(store.delivery_id) AS new_days,
    count(store.delivery_id) FILTER (
        store.close_price IS DISTINCT FROM vendor.close_price OR store.volume IS DISTINCT FROM vendor.volume
    ) AS changed_days,
    vendor_days - new_days - changed_days AS same_days,
    new_days + changed_days > 0 AS is_stale
FROM ({VENDOR_BARS_SQL}) AS vendor LEFT JOIN ({LATEST_BARS_SQL}) AS store USING (ticker, trade_date)
WHERE ticker IN (SELECT ticker FROM price_bars)
GROUP BY ticker
"""


def price_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid stored bars that would distort returns and correlations."""
    return audit.find_price_anomalies(
        latest_deliveries(Market(spark, folder).table("price_bars"))
    )


PRICE_ANOMALIES_SQL = f"""
WITH bars AS (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS session FROM ({LATEST_BARS_SQL})),
steps AS (
    SELECT ticker, trade_date,
        round(abs((close_price / lag(close_price) OVER own) ** (1 / (session - lag(session) OVER own)) - 1), 9) > 0.3
            AS leaves_last,
        round(abs((close_price / lag(close_price, 2) OVER own) ** (1 / (session - lag(session, 2) OVER own)) - 1), 9)
            <= 0.3 AS fits_before_last
    FROM bars WHERE close_price > 0 WINDOW own AS (PARTITION BY ticker ORDER BY trade_date)
),
jumps AS (
    SELECT ticker, trade_date, leaves_last AND (fits_before_last AND lag(leaves_last) OVER own) IS NOT TRUE AS is_jump
    FROM steps WINDOW own AS (PARTITION BY ticker ORDER BY trade_date)
),
moves AS (
    SELECT *, close_price / last_value(if(close_price > 0, close_price, NULL) IGNORE NULLS) OVER earlier - 1 AS move
    FROM bars LEFT JOIN jumps USING (ticker, trade_date)
    WINDOW earlier AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
checked AS (
    SELECT ticker, trade_date,
        unnest([
            if(close_price <= 0, 'close_not_positive', NULL),
            if(volume < 0, 'volume_negative', NULL),
            if(volume > 0 AND high_price < low_price, 'high_below_low', NULL),
            if(volume > 0 AND close_price > 0 AND high_price >= low_price
                AND close_price NOT BETWEEN low_price AND high_price, 'close_outside_range', NULL),
            if(is_jump, 'jump', NULL)
        ]) AS anomaly,
        delivery_id, close_price, move
    FROM moves
)
SELECT * FROM checked WHERE anomaly IS NOT NULL
"""


def feed_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly arrival and revision latency for prices and flows, to show how long signals stay provisional."""
    market = Market(spark, folder)
    bars, flows = (
        audit.feed_timeliness(market.table(table_name)).select(
            lit(dataset).alias("dataset"), "*"
        )
        for dataset, table_name in (
            (BARS_DATASET, "price_bars"),
            (FLOWS_DATASET, "investor_flows"),
        )
    )
    return bars.unionByName(flows)


FEED_TIMELINESS_SQL = """
WITH days AS (
    SELECT dataset, ticker, trade_date, min(received_at)::DATE AS first_seen, max(received_at)::DATE AS last_seen
    FROM (
        SELECT 'ohlcv' AS dataset, ticker, trade_date, received_at FROM price_bars
        UNION ALL SELECT 'investor', ticker, trade_date, received_at FROM investor_flows
    )
    GROUP BY ALL
)
SELECT dataset, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_days,
    count(*) FILTER (first_seen > trade_date) AS late_days, count(*) FILTER (last_seen > first_seen) AS revised_days,
    avg(last_seen - trade_date) AS mean_days_open, max(last_seen - trade_date)::INT AS max_days_open
FROM days GROUP BY ALL
"""
