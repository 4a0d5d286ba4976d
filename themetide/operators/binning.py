"""Compute candidate split thresholds for the surge model's trees, and count the training rows by bin.

The thresholds match those that MLlib's ``GBTClassifier`` chooses for the same rows and seed.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from themetide.operators.features import FEATURES
from themetide.operators.folds import ClassBalance
from themetide.operators.signals import THEME_DAY

# Surges fall in the top few percent of each feature, which MLlib's default of 32 bins is too coarse to resolve.
N_BINS = 128

# Only the thresholds come from a sample. The trees are fitted on every row.
_SAMPLED_ROWS = N_BINS**2

# Sampling is done per partition, so changing these sizes changes the sample for a given seed.
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 2_000_000
_TARGET_TASKS = 32


def partition_for_sampling(df: DataFrame, balance: ClassBalance) -> DataFrame:
    """Return the features, label and ``weight``, deterministically partitioned and sorted."""
    min_partitions = min(math.ceil(balance.n_rows / _MIN_ROWS_PER_TASK), _TARGET_TASKS)
    partitioned = df.repartition(
        max(min_partitions, balance.n_rows // _MAX_ROWS_PER_TASK), *THEME_DAY
    )
    return partitioned.sortWithinPartitions(*THEME_DAY).select(
        *FEATURES, "label", balance.weight().alias("weight")
    )


def _sample_like_mllib(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib does for this seed. ``DataFrame.sample`` uses its random numbers differently."""
    spark = df.sparkSession
    rdd = df._jdf.rdd().sample(
        False,
        fraction,
        spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt(),
    )
    return DataFrame(spark._jsparkSession.createDataFrame(rdd, df._jdf.schema()), spark)


def _find_quantile_splits(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that split the values into bins of about equal weight. Remaining weight is assigned to zero."""
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected_weight - weights.sum()) > 100 * np.finfo(
        float
    ).eps * len(values):
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse, weights).cumsum().tolist()
    splits = []
    target = stride = expected_weight / n_bins
    for midpoint, before, after in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(before - target) < abs(after - target):
            splits.append(midpoint)
            target += stride
    return np.array(splits)


def compute_split_thresholds(
    df: DataFrame, balance: ClassBalance, seed: int
) -> list[np.ndarray]:
    """Return each feature's upper bin edges in ascending order, excluding the last bin."""
    sorted_df = partition_for_sampling(df, balance)
    fraction = min(_SAMPLED_ROWS / balance.n_rows, 1.0)
    sample = (
        _sample_like_mllib(sorted_df, fraction, seed) if fraction < 1 else sorted_df
    ).toArrow()
    weights = sample["weight"].to_numpy()
    n_bins = min(N_BINS, balance.n_rows)
    return [
        _find_quantile_splits(
            sample[name].to_numpy(), weights, fraction * balance.n_rows, n_bins
        )
        for name in FEATURES
    ]


def count_rows_per_cell(df: DataFrame, thresholds: Sequence[np.ndarray]) -> DataFrame:
    """Count the rows per ``cell``, an integer that packs each feature's bin index and then the label, one byte each."""

    def pack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *features, labels = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            if not (np.isfinite(features).all() and np.isin(labels, (0, 1)).all()):
                raise ValueError(
                    "Training rows need finite features and a label of 0 or 1."
                )
            fields = [
                *map(np.searchsorted, thresholds, features),
                labels.astype(np.int64),
            ]
            yield pa.record_batch(
                {"cell": sum(field << 8 * byte for byte, field in enumerate(fields))}
            )

    return (
        df.select(*FEATURES, "label")
        .mapInArrow(pack_cells, "cell bigint")
        .groupBy("cell")
        .count()
    )


def unpack_cells(cells: np.ndarray) -> np.ndarray:
    """Unpack cells into one row of bin indices per feature, followed by a row of labels."""
    return np.stack(
        [(cells >> 8 * byte).astype(np.uint8) for byte in range(len(FEATURES) + 1)]
    )
