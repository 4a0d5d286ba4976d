"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.comparing import assert_rows_equal
from themetide.operators import panel, tiles
from themetide.operators.skew import salted_join, with_group_size
from themetide.operators.tiles import Tiling, map_group_tiles, map_tiles
from themetide.queries import collecting, reports, signals, stocks
from themetide.sources.market import Market


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark, many_partitions):
    """Yield a skewed DataFrame where half the rows have key 0, with automatic broadcast joins disabled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.range(4000).withColumn("key", col("id") % 2 * col("id") % 100)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        row["count"]
        for row in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_rows, how):
    lookup = spark.range(90).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined = salted_join(hot_rows, lookup, ["key"], "id", how)
    assert_rows_equal(joined, hot_rows.join(lookup, "key", how))
    assert max(count_rows_per_partition(joined)) < 800


def test_with_group_size_spreads_hot_key_across_partitions(hot_rows):
    result = with_group_size(hot_rows, "count", ["key"], "id")
    assert_rows_equal(
        result,
        hot_rows.join(hot_rows.groupBy("key").count(), "key").select(*result.columns),
    )
    assert max(count_rows_per_partition(result)) < 800


def test_tiles_are_evenly_distributed_across_partitions(spark):
    blocks = Tiling(block_rows=50).scatter(spark.range(1000), 1000, "id")
    tile_counts = count_rows_per_partition(
        map_tiles(blocks, lambda tile: [{"n_rows": [len(tile.left)]}], "n_rows bigint")
    )
    assert sum(tile_counts) == blocks.count * (blocks.count + 1) // 2
    assert max(tile_counts) - min(tile_counts) <= 1


@pytest.mark.parametrize("n_rows", [6_000, 12_000])
def test_replication_factor_does_not_grow_with_input_size(spark, monkeypatch, n_rows):
    row_counts, original_run = [], tiles._run
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(
        tiles,
        "_run",
        lambda copies, *args: row_counts.append(copies.count())
        or original_run(copies, *args),
    )
    df = spark.range(n_rows).selectExpr("id AS ticker", "1 AS n")
    tiling = Tiling(block_rows=256)

    def count_pairs(tile):
        return [
            {"n_pairs": [len(oriented.left) * len(oriented.right)]}
            for oriented in tile.both_ways()
        ]

    for blocks in (
        tiling.scatter(df, n_rows, "ticker"),
        tiling.gather_bands(df, n_rows, "ticker", "n"),
    ):
        assert_rows_equal(
            map_tiles(blocks, count_pairs, "n_pairs bigint").agg(F.sum("n_pairs")),
            [(n_rows**2,)],
        )
    assert row_counts == [4 * n_rows, 3 * n_rows]


def test_partition_count_for_small_groups_scales_with_rows_not_pairs(spark):
    df = spark.range(2000).selectExpr("id AS ticker", "id % 1000 AS theme", "2 AS n")
    result = map_group_tiles(
        df, ["theme"], "n", lambda tile: [], "n_rows bigint", Tiling(block_rows=10)
    )
    assert result.rdd.getNumPartitions() <= max(
        spark.sparkContext.defaultParallelism, 10
    )


def test_deliveries_are_column_pruned_and_partially_aggregated_before_shuffle(
    spark, sample_folder, plan_of
):
    plan = plan_of(stocks.ticker_indicators(spark, sample_folder))
    assert "open_price" not in plan
    assert "partial_max" in plan
    assert plan.count("hashpartitioning") == 2


def test_filters_are_pushed_down_and_prune_partitions(spark, sample_folder, plan_of):
    assert "EqualTo(list_date,2024-12-29)" in plan_of(
        collecting.market_universe(spark, sample_folder)
    )
    files = signals.signals_in_range(spark, sample_folder).inputFiles()
    assert {path.split("/")[-2] for path in files} == {
        "quarter=2024-07-01",
        "quarter=2024-10-01",
    }


def test_snapshot_drops_old_dates_before_first_shuffle(spark, sample_folder, plan_of):
    plan = plan_of(stocks.ticker_snapshot(spark, sample_folder))
    assert re.search(
        r"dense_rank\(.*\), 20, Partial", plan[: plan.index("hashpartitioning")]
    )


def test_lookback_shuffles_old_bars_only_for_tickers_missing_initial_close(
    spark, sample_folder, plan_of
):
    plan = plan_of(
        panel.recent_closes(
            Market(spark, sample_folder).bars(), date(2024, 10, 2), date(2024, 12, 30)
        )
    )
    history_plan = plan[plan.index("LessThan(trade_date,2024-10-02)") :]
    assert "GreaterThanOrEqual(trade_date,2024-10-02)" in plan
    assert history_plan.index("LeftAnti") < history_plan.index("hashpartitioning")


def test_theme_top_stocks_applies_group_limit_before_shuffle(
    spark, sample_folder, plan_of
):
    assert "row_number(), 5, Partial" in plan_of(
        reports.theme_top_stocks(spark, sample_folder)
    )
