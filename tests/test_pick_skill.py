"""Tests for ranking theme members within each trade date."""

from tests.comparing import assert_matches_sql
from themetide.queries import signals


def test_rankings_share_one_shuffle_without_exploding_by_metric(
    spark, awkward_folder, capsys
):
    skill_df = signals.stock_pick_skill(spark, awkward_folder)
    skill_df.explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert sum("hashpartitioning(trade_date" in line for line in shuffles) == 1
    assert not any("metric" in line for line in shuffles)
    assert_matches_sql(skill_df, awkward_folder, signals.PICK_SKILL_SQL)
