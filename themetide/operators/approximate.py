"""Find strongly correlated pairs with locality-sensitive hashing (LSH) when a tiled all-pairs search costs too much."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    arrow_udf,
    col,
    count_if,
    lit,
    posexplode,
    size,
    transform,
    when,
    xxhash64,
)

from themetide.operators.correlation import (
    PAIR_SCHEMA,
    LinkCriteria,
    pair_columns,
    ticker_series,
)
from themetide.operators.panel import Residuals
from themetide.operators.tiles import (
    Tile,
    Tiling,
    matrix_to_list_array,
    map_group_tiles,
    map_tiles,
    map_tiles_between,
    series_matrix,
)
from themetide.sources.frames import broadcast_if_small
from themetide.sources.scratch import materialize

_SEED = 42

# Slightly below the block size, since bucket sizes vary.
BUCKET_ROWS = 1600

# Dot products of integers up to this size are exact in floating point.
_QUANTISATION_SCALE = 2**20

# Indices of the missing returns in a series.
Gaps = tuple[int, ...]


def choose_lsh_parameters(
    n_tickers: int, bucket_rows: int, min_correlation: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of bits per band and the number of bands.

    These target buckets of at most ``bucket_rows``, and a false negative rate of ``miss_rate`` at ``min_correlation``.
    Each series is shuffled once per band, so buckets that nearly fill a block minimise the shuffle.
    """
    n_bits = math.ceil(math.log2(max(n_tickers / bucket_rows, 2)))
    collision_prob = (1 - math.acos(min_correlation) / math.pi) ** n_bits
    return n_bits, (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


@dataclass(frozen=True)
class Hyperplanes:
    """Random-hyperplane LSH (Charikar, 2002) over the sessions of a series, excluding ``gaps``."""

    n_bits: int
    n_bands: int
    gaps: Gaps = ()

    def buckets(self, series: np.ndarray) -> np.ndarray:
        """Return each row's bucket in each band.

        Values are quantised to integers, so a row gets the same buckets in any batch and on any machine. A task can
        then recompute them, which is cheaper than shuffling them with every copy of the series.
        """
        values = np.delete(series, self.gaps, axis=1)
        n_sessions = values.shape[1]
        values = values - values[:, :1]
        max_abs = np.abs(values).max(
            axis=1, keepdims=True, initial=np.finfo(float).tiny
        )

        samples = np.random.default_rng(_SEED).standard_normal(
            (self.n_bands, max(n_sessions, self.n_bits), self.n_bits)
        )
        # Orthogonal planes give evenly sized buckets, and centring them makes the hash invariant to the series mean.
        planes = np.hstack(np.linalg.qr(samples)[0])[:n_sessions]
        planes = planes - planes.mean(axis=0)
        bits = (
            np.rint(values / max_abs * _QUANTISATION_SCALE)
            @ np.rint(planes * _QUANTISATION_SCALE)
            > 0
        )
        return (
            bits.reshape(len(values), self.n_bands, self.n_bits)
            @ 2 ** np.arange(self.n_bits)
        ).astype(np.int32)


def _gap_indices_literal(gaps: Gaps) -> Column:
    return lit(list(gaps)).cast("array<int>")


def _is_hot_series(series: DataFrame, threshold: float) -> Column:
    """Flag series shared by more than ``threshold`` tickers. For example, all halted tickers have the same series."""
    fingerprint = xxhash64("series")
    hot_keys = (
        series.groupBy(fingerprint).count().where(col("count") > threshold).collect()
    )
    return fingerprint.isin([row[0] for row in hot_keys])


def _find_common_gap_patterns(series: DataFrame, min_tickers: int) -> list[Gaps]:
    """Return the empty gap pattern and every pattern shared by more than ``min_tickers`` tickers."""
    common_patterns = (
        series.groupBy("gaps").count().where(col("count") > min_tickers).collect()
    )
    return sorted({(), *(tuple(row.gaps) for row in common_patterns)})


def _find_lsh_pairs(
    series: DataFrame, planes: Hyperplanes, criteria: LinkCriteria, tiling: Tiling
) -> DataFrame:
    """Return the strongly correlated pairs that share a bucket and overlap on exactly the hashed sessions."""

    @arrow_udf("array<int>")
    def compute_buckets(values: pa.Array) -> pa.Array:
        return matrix_to_list_array(planes.buckets(series_matrix(values)))

    def emit_first_collisions(tile: Tile) -> Iterator[dict]:
        """Emit each pair only in the first band where it collides, which avoids a shuffle to deduplicate."""
        tile, matrices = tile.correlate(), [
            series_matrix(side["series"]) for side in (tile.left, tile.right)
        ]
        mask = criteria.cells(tile) & (
            tile.common == matrices[0].shape[1] - len(planes.gaps)
        )
        rows, columns = np.nonzero(mask)
        left_buckets, right_buckets = map(planes.buckets, matrices)
        for band in range(tile.left["band"][0].as_py()):
            collided = left_buckets[rows, band] == right_buckets[columns, band]
            mask[rows[collided], columns[collided]] = False
            rows = rows[~collided]
            columns = columns[~collided]
        yield pair_columns(tile, mask)

    bucket_keys = ["band", "bucket"]
    eligible = series.where(
        size(array_except("gaps", _gap_indices_literal(planes.gaps))) == 0
    )
    hashed = materialize(
        eligible.select("ticker", "series", compute_buckets("series").alias("buckets"))
    )
    exploded = hashed.select(
        "ticker", "series", posexplode("buckets").alias(*bucket_keys)
    )
    # Each band has about one bucket per thousand tickers. Broadcast their sizes so the series are shuffled only once.
    with_sizes = exploded.join(
        broadcast_if_small(materialize(exploded.groupBy(*bucket_keys).count())),
        bucket_keys,
    )
    return map_group_tiles(
        with_sizes, bucket_keys, "count", emit_first_collisions, PAIR_SCHEMA, tiling
    ).drop(*bucket_keys)


def approx_correlated_pairs(
    residuals: Residuals,
    criteria: LinkCriteria = LinkCriteria(),
    miss_rate: float = 0.01,
    bucket_rows: int = BUCKET_ROWS,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Find strongly correlated pairs with LSH and return their exact correlations.

    A pair exactly at the threshold is missed with probability ``miss_rate``.

    A pair is hashed on the sessions that both tickers have, so each gap pattern shuffles the series it is compared with
    once per band. That is worthwhile for a pattern that fills more blocks than there are bands, as when a whole
    exchange is added on one day. Tickers with rarer gaps are compared with all others by brute force, with no false
    negatives. So are large groups of identical series, which would collide in every band; there are fewer such groups
    than bands.
    """
    n_bits, n_bands = choose_lsh_parameters(
        residuals.n_tickers, bucket_rows, criteria.min_correlation, miss_rate
    )
    gaps = array_compact(
        transform("series", lambda value, index: when(value.isNull(), index))
    )
    series = ticker_series(residuals).withColumn("gaps", gaps)
    series = materialize(
        series.where(size("series") - size("gaps") >= criteria.min_dates)
    )

    patterns = _find_common_gap_patterns(series, n_bands * tiling.block_rows)
    has_rare_gaps = ~array_contains(
        array(*map(_gap_indices_literal, patterns)), col("gaps")
    )
    use_exact = has_rare_gaps | _is_hot_series(
        series, 2 * residuals.n_tickers / n_bands
    )
    counts = count_if(use_exact), count_if(~use_exact), F.max(size("series"))
    n_exact, n_lsh, n_sessions = series.agg(*counts).first()

    lsh_series = series.where(~use_exact)
    pairs = [
        _find_lsh_pairs(
            lsh_series, Hyperplanes(n_bits, n_bands, gap_union), criteria, tiling
        )
        for gap_union in sorted(
            {
                tuple(sorted({*first, *second}))
                for first in patterns
                for second in patterns
            }
        )
        if not gap_union or n_sessions - len(gap_union) >= criteria.min_dates
    ]

    def emit_correlated_pairs(tile: Tile) -> Iterator[dict]:
        tile = tile.correlate()
        yield pair_columns(tile, criteria.cells(tile))

    if n_exact:
        exact_blocks = tiling.scatter(
            series.where(use_exact).drop("gaps"), n_exact, "ticker"
        )
        lsh_blocks = tiling.scatter(lsh_series.drop("gaps"), n_lsh, "ticker")
        pairs.append(
            map_tiles_between(
                exact_blocks, lsh_blocks, emit_correlated_pairs, PAIR_SCHEMA
            )
        )
        pairs.append(map_tiles(exact_blocks, emit_correlated_pairs, PAIR_SCHEMA))
    return reduce(DataFrame.unionByName, pairs)
