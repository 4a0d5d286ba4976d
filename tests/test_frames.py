"""Test filtering a large table by a set of join keys."""

from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal
from themetide.sources import frames


def test_bloom_filter_prunes_rows_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(frames, "_FILTER_WORDS", 100)
    df = spark.range(20_000).selectExpr(
        "nullif(string(id % 500), '0') AS ticker", "int(id div 1000) AS day", "id"
    )
    keys_df = df.where("id % 97 = 0").select("ticker", col("day").cast("bigint"))
    filtered_df = frames.filter_by_keys(df, keys_df.unionAll(keys_df))
    assert_rows_equal(filtered_df, df.join(keys_df, keys_df.columns, "left_semi"))
    assert filtered_df.count() < frames._apply_bloom_filter(df, keys_df).count() < 1_000
    filtered_df.explain()
    assert "bit_or" in capsys.readouterr().out
