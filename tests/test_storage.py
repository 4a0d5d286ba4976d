"""Tests for table storage, the cluster map and security name CSV files, and the per-ticker cache."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from tests.comparing import assert_rows_equal, count_rows_per_file
from tests.failures import Stopped, stop_before_save
from tests.markets import (
    EDGE_CASE_NAMES,
    EDGE_CASE_TICKERS,
    bar,
    make_bars_df,
    make_df,
    make_members_df,
)
from themetide.errors import ConcurrentWriteError, MissingInput, ThemetideError
from themetide.sources import schemas
from themetide.sources.csv_files import read_cluster_map
from themetide.sources.scratch import scratch_folder
from themetide.sources.ticker_files import read_bar_files, read_flow_files


def test_update_writes_row_and_delete_key_while_insert_writes_only_row(
    spark, workspace
):
    table = workspace.bars.table
    stored = [bar(ticker, day) for ticker in "ABC" for day in range(71)]
    corrected = bar("C", 70, None, days_late=9)
    next_day = bar("A", 71)
    extra_row_counts = []
    for batch in (stored, [corrected, stored[0]], [next_day]):
        workspace.bars.merge(make_bars_df(spark, batch))
        extra_row_counts.append(sum(count_rows_per_file(table).values()) - len(stored))
    assert extra_row_counts == [0, 2, 3]
    assert_rows_equal(table.read(), [*stored[:-1], corrected, next_day])


def test_deleted_and_reinserted_row_is_visible_before_and_after_compaction(
    spark, workspace
):
    table = workspace.bars.table
    first = bar("A", 0, 1)
    second = bar("A", 0, 2)
    other = bar("B", 0)
    table.append(make_bars_df(spark, [first, other]))
    for row in (second, first):
        table.replace(
            make_df(spark, [("A",)], "ticker string"), make_bars_df(spark, [])
        )
        assert_rows_equal(table.read(), [other])
        table.append(make_bars_df(spark, [row]))
        assert_rows_equal(workspace.load_report("price_bars"), [row, other])
    table.compact()
    assert len(table.folder.current().parts) == 1
    assert_rows_equal(table.read(), [first, other])


def test_merging_replayed_or_stale_deliveries_is_noop(spark, workspace):
    current = bar("A", 0, 101, days_late=2)
    workspace.bars.merge(make_bars_df(spark, [current]))
    version_before = workspace.bars.table.folder.current()
    for batch in ([current], [bar("A", 0, 100)], []):
        workspace.bars.merge(make_bars_df(spark, batch))
    assert workspace.bars.table.folder.current() == version_before


def test_interrupted_merge_does_not_lose_data(spark, workspace):
    old = [bar("A", 0), bar("B", 0)]
    new = [bar("A", 0, 5, days_late=1), bar("A", 99)]
    workspace.bars.merge(make_bars_df(spark, old))
    with stop_before_save("price_bars"), pytest.raises(Stopped):
        workspace.bars.merge(make_bars_df(spark, new))
    snapshot_df = workspace.bars.table.read()
    workspace.bars.merge(make_bars_df(spark, new))
    assert_rows_equal(snapshot_df, old)
    assert_rows_equal(workspace.bars.table.read(), [old[1], *new])


def test_failed_overwrite_preserves_existing_rows(spark, workspace):
    table = workspace.table("numbers", "id bigint")
    table.overwrite(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(spark.range(9).where(assert_true(col("id") < 8).isNull()))
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_write_conflict_raises_concurrent_write_error(spark, workspace):
    table = workspace.table("numbers", "id bigint")

    def transform_with_concurrent_append(df):
        table.append(spark.range(1))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(transform_with_concurrent_append)
    assert_rows_equal(table.read(), [(0,)])


def test_compaction_merges_parts_and_lists_superseded_paths(spark, workspace):
    table = workspace.bars.table
    bars = [bar("A", 0), bar("A", 1), bar("A", 70)]
    for row in bars:
        workspace.bars.merge(make_bars_df(spark, [row]))
    paths_before = table.folder.current_paths()
    table.compact()
    assert_rows_equal(table.read(), bars)
    assert len(table.folder.current_paths()) == 2
    assert workspace.superseded_paths() == sorted(paths_before[:2])


@pytest.mark.parametrize("dated_by", [None, "trade_date"])
def test_appends_keep_part_count_bounded(spark, workspace, monkeypatch, dated_by):
    monkeypatch.setattr("themetide.sources.table.MOST_PIECES", 2)
    table = workspace.table("log", schemas.PRICE_BARS, dated_by)
    bars = [bar("A", day) for day in range(4)]
    for row in bars:
        table.append(make_bars_df(spark, [row]))
        assert len(table.folder.current().parts) <= 2
    assert_rows_equal(table.read(), bars)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    no_checkpoint_dir = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    with pytest.raises(ThemetideError, match="spark.checkpoint.dir"):
        scratch_folder(Mock(**no_checkpoint_dir, **{"sparkContext.master": "yarn"}))


@pytest.mark.parametrize(
    "tickers",
    [EDGE_CASE_TICKERS, ["000010", "005930"], []],
    ids=["any text", "digits", "none"],
)
def test_save_cluster_map_overwrites_previous_map_and_round_trips_tickers(
    spark, workspace, tickers
):
    themes = {ticker: 2**40 - index for index, ticker in enumerate(tickers)}
    workspace.save_cluster_map(make_members_df(spark, {"old": 1}))
    workspace.save_cluster_map(make_members_df(spark, themes))
    workspace.save_cluster_map(workspace.load_cluster_map())
    assert_rows_equal(workspace.load_cluster_map(), list(themes.items()))


def test_cluster_map_allows_empty_first_column_header(spark, tmp_path):
    (tmp_path / "map.csv").write_bytes(b",cluster\r\n000010,3\r\n")
    assert_rows_equal(
        read_cluster_map(spark, str(tmp_path / "map.csv")), [("000010", 3)]
    )


def test_names_round_trip_through_csv(spark, workspace):
    assert workspace.load_names().isEmpty()
    texts = [*filter(None, EDGE_CASE_NAMES), '"', '""', '\\"', "#1", "\t"]
    texts += ["\ufeffmarked", "nul\0", "\u1100\u1161", "가" * 9000]
    names = [(text, text) for text in texts]
    workspace.save_names(make_df(spark, names, schemas.SECURITY_NAMES))
    assert_rows_equal(workspace.load_names(), names)
    files = list(Path(workspace.folder).rglob("*.csv"))
    assert files and all(
        file.read_bytes().startswith(b"\xef\xbb\xbfticker,issuer_name")
        for file in files
    )


def write_cache_file(folder, name, unit="us", **columns):
    pq.write_table(
        pa.table(
            {"날짜": pa.array([datetime(2024, 3, 10)], pa.timestamp(unit)), **columns}
        ),
        folder / name,
    )


def test_reads_price_files_with_mixed_timestamp_units(spark, tmp_path):
    write_cache_file(
        tmp_path,
        "000010_ohlcv.parquet",
        "ns",
        종가=[5],
        거래량=[6],
        ticker=["wrong"],
        등락률=[0.5],
    )
    write_cache_file(
        tmp_path,
        "a%2Fb +가_ohlcv.parquet",
        거래량=[8],
        종가=pa.array([None], pa.int64()),
    )
    write_cache_file(tmp_path, "000020_investor.parquet", 기관합계=[1])
    (tmp_path / "000030_ohlcv.parquet.bak").write_text("Not Parquet.")
    expected = [
        ("000010", date(2024, 3, 10), 5, 6),
        ("a/b +가", date(2024, 3, 10), None, 8),
    ]
    assert_rows_equal(read_bar_files(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "kind", [pa.date32(), *map(pa.timestamp, ("s", "ms", "us", "ns"))], ids=str
)
def test_reads_trade_dates_from_date_and_timestamp_types(spark, tmp_path, kind):
    days = [date(1975, 1, 2), date(2024, 1, 2), date(2024, 1, 3)]
    pq.write_table(
        pa.table({"날짜": pa.array(days).cast(kind)}), tmp_path / "A_ohlcv.parquet"
    )
    assert_rows_equal(
        read_bar_files(spark, str(tmp_path)).select("trade_date"),
        [(day,) for day in days],
    )


def test_read_flow_files_handles_missing_columns(spark, tmp_path):
    write_cache_file(
        tmp_path, "A_investor.parquet", 개인=[-3], 외국인합계=[2], 기관합계=[1]
    )
    write_cache_file(tmp_path, "B_investor.parquet", 기관합계=[1], 개인=[-1])
    assert_rows_equal(
        read_flow_files(spark, str(tmp_path)),
        [("A", date(2024, 3, 10), 1, 2, None, -3)],
    )


@pytest.mark.parametrize("name", ["", "absent"])
def test_cache_requires_price_files_but_not_flow_files(spark, tmp_path, name):
    assert read_flow_files(spark, str(tmp_path / name)).isEmpty()
    with pytest.raises(MissingInput):
        read_bar_files(spark, str(tmp_path / name))
