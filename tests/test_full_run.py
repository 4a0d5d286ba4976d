"""Test multi-stage jobs end to end against DuckDB and brute-force reference implementations."""

import math

import pyarrow.parquet as pq
import pytest
from tests.comparing import connect, query_rows
from themetide.queries import models
from themetide.queries.features import TRAINING_SET_SQL
from themetide.queries.signals import CLUSTER_SIGNALS_SQL
from themetide.settings import ModelSettings

# A small model is enough because the counts do not depend on the trees.
SMALL_MODEL_SETTINGS = ModelSettings(n_trees=2)

THEME_COUNTS_SQL = f"""
SELECT cluster_id, n_members, signal_rows, combined_signals, coalesce(n_samples, 0), coalesce(n_positive, 0),
    first_ticker, last_surge, last_buying
FROM (SELECT cluster_id, count(*) AS n_members, min(ticker) AS first_ticker FROM theme_members GROUP BY ALL)
JOIN (
    SELECT cluster_id, count(*) AS signal_rows, count(*) FILTER (combined_signal) AS combined_signals,
        arg_max(volume_surge, trade_date) AS last_surge, arg_max(net_institutional, trade_date) AS last_buying
    FROM ({CLUSTER_SIGNALS_SQL}) GROUP BY ALL
) USING (cluster_id)
LEFT JOIN (
    SELECT cluster_id, count(*) AS n_samples, sum(label) AS n_positive FROM ({TRAINING_SET_SQL}) GROUP BY ALL
) USING (cluster_id)
"""


def test_retrain_returns_run_summary(spark, sample_folder):
    counts_sql = f"""
    SELECT (SELECT count(*) FROM ({CLUSTER_SIGNALS_SQL})), count(*), sum(label), avg(label) FROM ({TRAINING_SET_SQL})
    """
    (summary,) = models.retrain(spark, sample_folder).collect()
    assert summary[:4] == pytest.approx(*query_rows(sample_folder, counts_sql))
    assert summary.folds_fitted == 5
    assert 0 < summary.log_loss < math.log(2)
