"""Correlations between tickers' market-adjusted returns. All functions take the residuals of a single lookback."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, nanvl, row_number

from themetide.functions.matrices import find_smallest_per_row
from themetide.functions.numeric import round_for_comparison
from themetide.operators.panel import Residuals
from themetide.operators.tiles import Blocks, Correlations, Tile, Tiling, map_tiles

PAIR_SCHEMA = "ticker_a string, ticker_b string, n_dates int, correlation double"

# Correlations over fewer overlapping sessions than this are unreliable.
MIN_DATES = 20


@dataclass(frozen=True)
class LinkCriteria:
    """Thresholds for treating two tickers as strongly correlated."""

    min_correlation: float = 0.7
    min_dates: int = MIN_DATES

    def cells(self, tile: Correlations) -> np.ndarray:
        return tile.once(
            (tile.correlation >= self.min_correlation) & (tile.common >= self.min_dates)
        )


def ticker_series(residuals: Residuals) -> DataFrame:
    return residuals.series().select("ticker", "series")


def ticker_blocks(residuals: Residuals, tiling: Tiling) -> Blocks:
    return tiling.scatter(ticker_series(residuals), residuals.n_tickers, "ticker")


def pair_columns(tile: Correlations, mask: np.ndarray) -> dict:
    """Return the tile cells selected by ``mask`` as ``PAIR_SCHEMA`` columns, with the smaller ticker first."""
    rows, columns = np.nonzero(mask)
    left = tile.left["ticker"].take(rows)
    right = tile.right["ticker"].take(columns)
    return {
        "ticker_a": pc.min_element_wise(left, right),
        "ticker_b": pc.max_element_wise(left, right),
        "n_dates": tile.common[rows, columns],
        "correlation": tile.correlation[rows, columns],
    }


def pairwise_correlation(residuals: Residuals, tiling: Tiling = Tiling()) -> DataFrame:
    """Compute the correlation and clustering distance of every pair of tickers.

    The output is quadratic in the number of tickers. Nothing else in this library depends on it: the other jobs reduce
    each tile in the task that computes it.
    """

    def compute_pairs(tile: Tile) -> Iterator[dict]:
        tile = tile.correlate()
        yield pair_columns(tile, tile.every_pair())

    pairs = map_tiles(ticker_blocks(residuals, tiling), compute_pairs, PAIR_SCHEMA)
    cleaned = pairs.withColumn("correlation", nanvl("correlation", lit(None)))
    return cleaned.withColumn("distance", 1 - coalesce("correlation", lit(0.0)))


def top_partners_in_tile(
    tile: Correlations, eligible: np.ndarray, n_partners: int, key: str
) -> dict:
    """Return the ``n_partners`` most correlated eligible right rows for each left row of a tile."""
    rows, columns = find_smallest_per_row(
        np.where(eligible, -tile.correlation, np.nan), n_partners
    )
    return {
        "subject": tile.left[key].take(rows),
        "partner": tile.right[key].take(columns),
        "n_common": tile.common[rows, columns],
        "correlation": tile.correlation[rows, columns],
    }


def rank_partners(candidates: DataFrame, n_partners: int) -> DataFrame:
    """Rank the per-tile candidates by correlation and keep the overall top ``n_partners`` for each ``subject``."""
    rank_window = Window.partitionBy("subject").orderBy(
        round_for_comparison("correlation").desc(), "partner"
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= n_partners
    )
    return ranked.select("subject", "rank", "partner", "n_common", "correlation")


def correlated_peers(
    residuals: Residuals,
    n_peers: int = 5,
    min_dates: int = MIN_DATES,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return the ``n_peers`` most correlated peers of each ticker."""

    def find_tile_peers(tile: Tile) -> Iterator[dict]:
        for view in tile.correlate().both_ways():
            yield top_partners_in_tile(
                view, view.common >= min_dates, n_peers, "ticker"
            )

    schema = "subject string, partner string, n_common int, correlation double"
    candidates = map_tiles(ticker_blocks(residuals, tiling), find_tile_peers, schema)
    return rank_partners(candidates, n_peers).toDF(
        "ticker", "peer_rank", "peer_ticker", "n_dates", "correlation"
    )
