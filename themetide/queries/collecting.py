"""Queries for ticker selection and vendor response ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from themetide.operators.deliveries import DAY_KEY, split_by_arrival
from themetide.operators.responses import PAIR, judge_responses
from themetide.operators.universe import listed_tickers, watchlist_queue
from themetide.plans import collect
from themetide.settings import CollectSettings
from themetide.sources.market import Market
from themetide.sources.schemas import BARS_DATASET, FLOWS_DATASET, VENDOR_HEADINGS
from themetide.sources.workspace import Workspace


def market_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickers listed on KOSPI or KOSDAQ on the universe date."""
    return listed_tickers(
        Market(spark, folder).table("listings"), CollectSettings.universe_date
    )


MARKET_UNIVERSE_SQL = """
SELECT ticker, market, if(market = 'KOSPI', 1, 2) AS market_order
FROM listings
WHERE list_date = DATE '2024-12-29' AND market IN ('KOSPI', 'KOSDAQ')
"""


def watchlist_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the watchlist into a queue of tickers ordered by first occurrence."""
    return watchlist_queue(Market(spark, folder).table("watchlist"))


WATCHLIST_QUEUE_SQL = """
SELECT ticker, row_number() OVER (ORDER BY min(list_pos)) AS queue_no, min(list_pos) AS first_pos, count(*) AS n_entries
FROM watchlist
WHERE ticker IS NOT NULL
GROUP BY ticker
"""


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return failed, malformed and empty responses."""
    validated_responses = judge_responses(
        Market(spark, folder).table("vendor_responses")
    )
    return collect.quarantine(Workspace.scratch(spark), validated_responses).select(
        "response_id", *PAIR, "reason", "bad_lines"
    )


_RESPONSE_CTES = r"""
split AS (
    SELECT DISTINCT * EXCLUDE (payload),
        list_filter(regexp_split_to_array(coalesce(payload, ''), '\r?\n'), lambda line: line <> '') AS lines
    FROM vendor_responses
),
data_lines AS (
    SELECT response_id, line_no, header, string_split(line, ',') AS fields,
        if(regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fields[1] >= '0001',
            try_cast(fields[1] AS DATE), NULL) AS trade_date,
        trade_date IS NULL OR len(fields) <> len(header)
            OR len(list_filter(fields[2:], lambda field: NOT regexp_full_match(field, '(-?[0-9]{1,18})?'))) > 0
            AS is_bad
    FROM (
        SELECT response_id, string_split(lines[1], ',') AS header, unnest(lines[2:]) AS line,
            generate_subscripts(lines[2:], 1) AS line_no
        FROM split
    )
),
judged AS (
    SELECT response_id, ticker, dataset, fetched_at,
        if(error_text IS NULL, count(*) FILTER (is_bad), NULL) AS bad_lines,
        CASE
            WHEN error_text IS NOT NULL THEN 'failed'
            WHEN bad_lines > 0 THEN 'malformed'
            WHEN count(*) FILTER (year(trade_date) BETWEEN 2022 AND 2024) = 0 THEN 'empty'
        END AS reason
    FROM split LEFT JOIN data_lines USING (response_id)
    GROUP BY response_id, ticker, dataset, fetched_at, error_text
),
chosen AS (
    SELECT ticker, dataset, response_id, fetched_at FROM judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, dataset ORDER BY fetched_at, response_id) = 1
),
loaded AS (
    SELECT * FROM chosen JOIN data_lines USING (response_id)
    WHERE year(trade_date) BETWEEN 2022 AND 2024
    QUALIFY row_number() OVER (PARTITION BY response_id, trade_date ORDER BY line_no DESC) = 1
),
pairs AS (
    SELECT *
    FROM (
        SELECT ticker, dataset, count(*) AS n_responses, count(reason) AS n_rejected,
            last(reason ORDER BY fetched_at, response_id) AS last_reason
        FROM judged WHERE dataset IN ('ohlcv', 'investor') GROUP BY ALL
    ) LEFT JOIN (
        SELECT ticker, dataset, response_id, fetched_at, count(*) AS n_rows, min(trade_date) AS first_date,
            max(trade_date) AS last_date
        FROM loaded GROUP BY ALL
    ) USING (ticker, dataset)
)
"""

REJECTED_RESPONSES_SQL = f"""
WITH {_RESPONSE_CTES}
SELECT response_id, ticker, dataset, reason, bad_lines FROM judged WHERE reason IS NOT NULL
"""

RESPONSE_PAIRS_SQL = f"WITH {_RESPONSE_CTES} SELECT * FROM pairs"


def _ingest(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    stored = collect.reload_dataset(
        Workspace.scratch(spark),
        Market(spark, folder).table("vendor_responses"),
        dataset,
    )
    return stored.select(
        *DAY_KEY, *VENDOR_HEADINGS[dataset], col("delivery_id").alias("response_id")
    )


def _parsed_sql(dataset: str) -> str:
    select_exprs = ", ".join(
        f"nullif(fields[1 + list_position(header[2:], '{header}')], '')::BIGINT AS {column}"
        for column, header in VENDOR_HEADINGS[dataset].items()
    )
    return f"""
    WITH {_RESPONSE_CTES} SELECT ticker, trade_date, {select_exprs}, response_id FROM loaded WHERE dataset = '{dataset}'
    """


def ingest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw price responses, write them to the daily bars table and read it back."""
    return _ingest(spark, folder, BARS_DATASET)


VENDOR_BARS_SQL = _parsed_sql(BARS_DATASET)


def ingest_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw investor responses, write them to the daily net buying table and read it back."""
    return _ingest(spark, folder, FLOWS_DATASET)


VENDOR_FLOWS_SQL = _parsed_sql(FLOWS_DATASET)


def _collect_report_sql(tickers_sql: str) -> str:
    return f"""
    WITH store AS (
        SELECT ticker, 'ohlcv' AS dataset, true AS is_stored FROM price_bars
        UNION SELECT ticker, 'investor', true FROM investor_flows
    )
    SELECT requests.*,
        CASE WHEN is_stored THEN 'skipped' WHEN n_rows > 0 THEN 'loaded' ELSE coalesce(last_reason, 'missing') END
            AS status,
        if(is_stored, NULL, response_id) AS response_id,
        if(is_stored, 0, coalesce(n_rows, 0)) AS rows_loaded,
        if(is_stored, NULL, first_date) AS first_date,
        if(is_stored, NULL, last_date) AS last_date
    FROM (SELECT *, unnest(['ohlcv', 'investor']) AS dataset FROM ({tickers_sql})) AS requests
    LEFT JOIN store USING (ticker, dataset)
    LEFT JOIN ({RESPONSE_PAIRS_SQL}) USING (ticker, dataset)
    """


def collect_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every listed ticker that is not yet stored and report the status of each request."""
    market = Market(spark, folder)
    workspace = Workspace.scratch(spark, market)
    return collect.collect_market(
        workspace, market.table("listings"), market.table("vendor_responses")
    )


UNIVERSE_COLLECTION_SQL = _collect_report_sql(
    f"SELECT DISTINCT ticker FROM ({MARKET_UNIVERSE_SQL})"
)


def collect_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each distinct watchlist ticker that is not yet stored and report the status of each request."""
    market = Market(spark, folder)
    workspace = Workspace.scratch(spark, market)
    report = collect.collect_list(
        workspace, market.table("watchlist"), market.table("vendor_responses")
    )
    return report.select(*PAIR, "first_pos", "status", "rows_loaded")


WATCHLIST_COLLECTION_SQL = f"""
SELECT ticker, dataset, first_pos, status, rows_loaded FROM ({_collect_report_sql(WATCHLIST_QUEUE_SQL)})
"""


def collect_resume(
    spark: SparkSession, folder: str, stopped_at: str = "2025-01-10"
) -> DataFrame:
    """Load an empty store up to ``stopped_at``, restart twice and report which run loaded each ticker-dataset pair."""
    workspace = Workspace.scratch(spark)
    responses = Market(spark, folder).table("vendor_responses")
    initial_batch, _ = split_by_arrival(responses, stopped_at, "fetched_at")
    first_run, second_run, third_run = (
        collect.collect(workspace, batch.select("ticker").distinct(), batch).withColumn(
            "loaded_in_run", lit(run)
        )
        for run, batch in enumerate([initial_batch, responses, responses], start=1)
    )
    by_pair = (
        first_run.unionByName(second_run)
        .unionByName(third_run)
        .where(col("status") != "missing")
        .groupBy(*PAIR)
    )
    runs = by_pair.agg(
        F.max(when(col("status") == "loaded", col("loaded_in_run"))).alias(
            "loaded_in_run"
        )
    )
    return runs.join(collect.stored_pairs(workspace), PAIR, "left").fillna(
        0, ["rows_stored"]
    )


RESUMED_COLLECTION_SQL = f"""
SELECT ticker, dataset, 1 + (fetched_at >= TIMESTAMP '2025-01-10')::INT AS loaded_in_run, response_id,
    coalesce(n_rows, 0) AS rows_stored
FROM ({RESPONSE_PAIRS_SQL})
"""


def collect_top_up(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing dates for stored tickers from vendor responses and report the rows added."""
    market = Market(spark, folder)
    return collect.top_up(
        Workspace.scratch(spark, market), market.table("vendor_responses")
    )


TOP_UP_SQL = f"""
WITH {_RESPONSE_CTES},
store AS (
    SELECT ticker, 'ohlcv' AS dataset, trade_date FROM price_bars
    UNION SELECT ticker, 'investor', trade_date FROM investor_flows
),
offered AS (
    SELECT DISTINCT ticker, dataset, trade_date FROM judged JOIN data_lines USING (response_id)
    WHERE reason IS NULL AND year(trade_date) BETWEEN 2022 AND 2024
)
SELECT ticker, dataset, count(*) AS rows_loaded, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM offered SEMI JOIN store USING (ticker, dataset) ANTI JOIN store AS days USING (ticker, dataset, trade_date)
GROUP BY ALL
"""


def build_ticker_names(spark: SparkSession, folder: str) -> DataFrame:
    """Write the name lookup file for all stored tickers and read it back. Missing names fall back to the ticker code."""
    market = Market(spark, folder)
    return collect.build_names(
        Workspace.scratch(spark, market), market.table("security_names")
    )


TICKER_NAMES_SQL = """
SELECT DISTINCT ticker, coalesce(nullif(issuer_name, ''), ticker) AS issuer_name
FROM price_bars LEFT JOIN security_names USING (ticker)
"""
