"""Tests that streams converge to the batch result regardless of row order, batching, duplicates and restarts."""

import os
import random
from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_rows_equal, connect, query_rows, count_rows_per_file
from tests.failures import stop_before_save
from tests.markets import (
    bar,
    make_bars_df,
    flow,
    write_input_file,
    to_csv_payload,
    make_response,
    session,
    write_market,
)
from themetide.operators.features import scoring_features, training_set
from themetide.operators.model import fit_model
from themetide.operators.signals import cluster_signals
from themetide.queries import streams
from themetide.queries.collecting import (
    REJECTED_RESPONSES_SQL,
    VENDOR_BARS_SQL,
    VENDOR_FLOWS_SQL,
)
from themetide.queries.stocks import TICKER_SNAPSHOT_SQL
from themetide.settings import ModelSettings
from themetide.sources.market import Market
from themetide.streaming import collect, stocks, themes
from themetide.streaming.feeds import process_available

BARS = ["price_bars"]
FLOWS = ["investor_flows"]
BOTH = ["price_bars", "investor_flows"]


class StreamingJobCase(NamedTuple):
    """A streaming job, its input feeds, the table whose write is interrupted, and a reader for each output."""

    keep: Callable
    feeds: list[str]
    stopped_at: str
    results: dict[str, Callable] = {}

    def run(self, workspace, market, files_per_batch=None):
        members = [market.members()] if self.keep.__module__ == themes.__name__ else []
        process_available(
            self.keep(
                workspace,
                *(market.feed(name, files_per_batch) for name in self.feeds),
                *members,
            )
        )


def read_with_response_id(store):
    return store.table.read().withColumnRenamed("delivery_id", "response_id")


COLLECTION_READERS = {
    streams.COLLECTION_STATUS_SQL: collect.collection_status,
    REJECTED_RESPONSES_SQL: lambda workspace: workspace.quarantine.read(),
    VENDOR_BARS_SQL: lambda workspace: read_with_response_id(workspace.bars),
    VENDOR_FLOWS_SQL: lambda workspace: read_with_response_id(workspace.flows),
}


def make_report_reader(name):
    return lambda workspace: workspace.load_report(name)


ALERTS_JOB = StreamingJobCase(
    themes.keep_alerts,
    BOTH,
    "alert_log",
    {streams.STANDING_ALERTS_SQL: themes.standing_alerts},
)
SCORES_JOB = StreamingJobCase(themes.keep_scores, BOTH, "surge_scores")
JOBS = [
    StreamingJobCase(
        collect.collect_responses,
        ["vendor_responses"],
        "response_log",
        COLLECTION_READERS,
    ),
    StreamingJobCase(
        stocks.keep_bars,
        BARS,
        "price_bars",
        {streams.CURRENT_BARS_SQL: make_report_reader("price_bars")},
    ),
    StreamingJobCase(
        stocks.keep_snapshot,
        BARS,
        "snapshot",
        {TICKER_SNAPSHOT_SQL: make_report_reader("snapshot")},
    ),
    StreamingJobCase(
        stocks.keep_pairs,
        BOTH,
        "paired_days",
        {streams.PAIRED_DAYS_SQL: make_report_reader("paired_days")},
    ),
    StreamingJobCase(
        stocks.keep_intraday_surges,
        BARS,
        "intraday_surges",
        {streams.INTRADAY_SURGES_SQL: make_report_reader("intraday_surges")},
    ),
    StreamingJobCase(
        themes.keep_weekly_flows,
        FLOWS,
        "weekly_flows",
        {streams.WEEKLY_FLOWS_SQL: make_report_reader("weekly_flows")},
    ),
    ALERTS_JOB,
    ALERTS_JOB._replace(stopped_at="signals"),
]


def make_out_of_order_batches(folder, name) -> list[list[tuple]]:
    """Return three batches: most of the first half, a random half of all rows, and the remaining rows."""
    order_by = "fetched_at DESC" if name == "vendor_responses" else "received_at"
    rows = query_rows(folder, f"FROM {name} ORDER BY {order_by}, 1")
    rand = random.Random(5).random
    first = [row for row in rows[: len(rows) // 2] if rand() < 0.99]
    second = [row for row in rows if rand() < 0.5]
    seen = {*first, *second}
    return [first, second, [row for row in rows if row not in seen]]


def run_with_restarts(job, workspace, folder, landing_dir):
    """Run the job over three batches, restarting before each and injecting one failure during the second."""
    market = Market(
        workspace.spark,
        write_market(
            landing_dir, theme_members=query_rows(folder, "FROM theme_members")
        ),
    )
    for batch_index, batch in enumerate(
        zip(*(make_out_of_order_batches(folder, name) for name in job.feeds))
    ):
        for name, rows in zip(job.feeds, batch):
            write_input_file(landing_dir, name, rows)
        if batch_index == 1:
            with stop_before_save(job.stopped_at), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                job.run(workspace, market)
        job.run(workspace, market)


def assert_stream_matches_batch(job, workspace, folder, tmp_path):
    run_with_restarts(job, workspace, folder, tmp_path / "landing")
    for sql, read in job.results.items():
        assert_rows_equal(
            read(workspace).select(connect(folder).sql(sql).columns),
            query_rows(folder, sql),
        )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.keep.__name__)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    workspace, folder, tmp_path, job
):
    assert_stream_matches_batch(job, workspace, folder, tmp_path)


@pytest.mark.parametrize("job", JOBS[:-1], ids=lambda job: job.keep.__name__)
def test_stream_matches_batch_above_broadcast_threshold(
    workspace, awkward_folder, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("themetide.sources.frames.BROADCAST_ROWS", 0)
    assert_stream_matches_batch(job, workspace, awkward_folder, tmp_path)


def test_streaming_scores_match_saved_model(spark, workspace, awkward_folder, tmp_path):
    def compute_signals(market):
        return cluster_signals(market.bars(), market.flows(), market.members())

    signals = compute_signals(Market(spark, awkward_folder))
    live_market = Market(spark, tmp_path / "landing")
    model, retrained = (
        fit_model(training_set(signals), ModelSettings(n_trees=n_trees))
        for n_trees in (3, 1)
    )
    workspace.save_model(model)
    run_with_restarts(SCORES_JOB, workspace, awkward_folder, live_market.folder)
    assert_rows_equal(
        themes.score_table(workspace).read(), model.score(scoring_features(signals))
    )

    workspace.save_model(retrained)
    for ticker in ("*", "dead1"):
        write_input_file(live_market.folder, "price_bars", [bar(ticker, 270)])
    SCORES_JOB.run(workspace, live_market, files_per_batch=1)
    assert_rows_equal(
        themes.score_table(workspace).read(),
        retrained.score(scoring_features(compute_signals(live_market))),
    )


def test_ingests_files_regardless_of_modification_time(spark, workspace, tmp_path):
    market = Market(spark, tmp_path / "landing")
    bars = [bar("A", 1), bar("A", 0)]
    for row, mtime in zip(bars, (1_700_000_000, 1_600_000_000)):
        os.utime(write_input_file(market.folder, "price_bars", [row]), (mtime, mtime))
        process_available(stocks.keep_bars(workspace, market.feed("price_bars")))
    assert_rows_equal(workspace.bars.table.read(), bars)


def test_alert_is_raised_once_withdrawn_and_raised_again(spark, workspace, tmp_path):
    baseline_bars = [bar("A", day) for day in range(19)]
    tables = {
        "price_bars": baseline_bars,
        "investor_flows": [flow("A", 19, 5, 5, 0, -10)],
        "theme_members": [("A", 1)],
    }
    market = Market(spark, write_market(tmp_path / "landing", **tables))
    for days_late, (day, volume) in enumerate(
        [(19, 500), (19, 600), (3, 9000), (3, 100)]
    ):
        write_input_file(
            market.folder,
            "price_bars",
            [bar("A", day, volume=volume, days_late=days_late)],
        )
        ALERTS_JOB.run(workspace, market)
    log = themes.alert_log(workspace).read()
    assert_rows_equal(
        log.select("revision", "event"),
        [(1, "raised"), (2, "withdrawn"), (3, "raised")],
    )
    assert_rows_equal(
        themes.standing_alerts(workspace).select("volume_surge"), [(4.8,)]
    )


def test_ingestion_replaces_only_rows_from_superseded_response(
    spark, workspace, tmp_path
):
    market = Market(spark, tmp_path / "landing")
    workspace.bars.merge(make_bars_df(spark, [bar("A", 0, 7), bar("A", 1, 7)]))
    for hour, days in [(2, [0, 2]), (1, [0, 3])]:
        payload = to_csv_payload([bar("A", day, hour) for day in days])
        write_input_file(
            market.folder,
            "vendor_responses",
            [make_response(hour, "A", "ohlcv", payload, hour=hour)],
        )
        JOBS[0].run(workspace, market)
        stored = workspace.bars.current().select("trade_date", "close_price")
        assert_rows_equal(
            stored, [(session(0), 7), (session(1), 7), (session(days[1]), hour)]
        )


def test_ingesting_new_ticker_does_not_scan_existing_bars_or_response_log(
    spark, workspace, tmp_path, scanned
):
    market = Market(spark, tmp_path / "landing")
    existing_paths = []
    for response_id, ticker in enumerate("AB"):
        existing_paths = sum(
            (
                workspace.result(name).current_paths()
                for name in ("price_bars", "response_log")
            ),
            [],
        )
        scanned.clear()
        write_input_file(
            market.folder,
            "vendor_responses",
            [
                make_response(
                    response_id, ticker, "ohlcv", to_csv_payload([bar(ticker, 0)])
                )
            ],
        )
        JOBS[0].run(workspace, market)
    assert len(existing_paths) == 2 and not set(existing_paths) & set(scanned)
    assert_rows_equal(workspace.bars.tickers(), [("A",), ("B",)])


def test_late_correction_recomputes_only_affected_intraday_flags(
    spark, workspace, tmp_path
):
    market = Market(spark, tmp_path / "landing")
    flags = stocks.intraday_table(workspace)
    row_counts = []
    for batch in (
        [bar("A", n, volume=100 if n % 25 else 900) for n in range(250)],
        [bar("A", 40, 1, 9999, 400)],
    ):
        write_input_file(market.folder, "price_bars", batch)
        process_available(
            stocks.keep_intraday_surges(workspace, market.feed("price_bars"))
        )
        row_counts.append(sum(count_rows_per_file(flags).values()))
    # The corrected day becomes a surge and raises the rolling baseline enough that day 50 no longer qualifies.
    assert row_counts == [9, 9 + 2]
    assert_rows_equal(
        flags.read().select("trade_date"),
        [(session(n),) for n in [25, 40, *range(75, 250, 25)]],
    )
