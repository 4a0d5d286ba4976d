"""Connected components of the graph of strongly correlated tickers."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from themetide.functions.graphs import label_components
from themetide.operators.correlation import LinkCriteria, ticker_blocks, ticker_series
from themetide.operators.panel import Residuals
from themetide.operators.skew import salted_join, with_group_size
from themetide.operators.tiles import Tile, Tiling, map_tiles
from themetide.sources.scratch import materialize, materialize_iteration


def _star_edges(criteria: LinkCriteria, tile: Tile) -> Iterator[dict]:
    """Emit one edge per linked ticker, to its root within the tile, so output size stays linear for dense themes."""
    tickers = (
        pa.chunked_array(tile.left["ticker"].chunks + tile.right["ticker"].chunks)
        .unique()
        .sort()
    )
    rows, columns = np.nonzero(criteria.cells(tile.correlate()))
    src = pc.index_in(tile.left["ticker"], tickers).to_numpy()[rows]
    dst = pc.index_in(tile.right["ticker"], tickers).to_numpy()[columns]
    n_links = np.bincount(np.concatenate([src, dst]), minlength=len(tickers))
    linked = np.flatnonzero(n_links)
    local_roots = label_components(len(tickers), src, dst)[linked]
    yield {
        "ticker": tickers.take(linked),
        "anchor": tickers.take(local_roots),
        "n_links": n_links[linked],
    }


def _resolve_parents(edges: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace each ``parent`` with its own parent, if any. The join is salted, as most nodes may share a parent."""
    joined = salted_join(
        edges, pointers.toDF("parent", "next"), ["parent"], "node", "left"
    )
    return joined.withColumn("parent", coalesce("next", "parent")).select(
        *edges.columns
    )


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Point every node directly at its root by pointer jumping. Each iteration halves the path lengths."""
    while True:
        updated = materialize_iteration(
            _resolve_parents(pointers.withColumn("before", col("parent")), pointers)
        )
        pointers = updated.select("node", "parent")
        if updated.where(col("parent") != col("before")).isEmpty():
            return pointers


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to ``parent``, the smallest node in its component.

    The smallest node itself has no row. Each iteration contracts every node into its smallest neighbour, and two
    iterations at least halve the number of remaining nodes.
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(
            greatest(*pairs.columns).alias("node"),
            least(*pairs.columns).alias("parent"),
        )
        return materialize_iteration(
            ordered.where(col("node") != col("parent")).distinct()
        )

    edges = normalize_edges(edges.select("a", "b"))
    roots = None
    while not edges.isEmpty():
        merged = _compress_paths(
            edges.groupBy("node").agg(F.min("parent").alias("parent"))
        )
        roots = (
            merged
            if roots is None
            else materialize_iteration(
                _resolve_parents(roots, merged).unionByName(merged)
            )
        )
        pairs = salted_join(
            _resolve_parents(edges, merged),
            merged.toDF("node", "merged_node"),
            ["node"],
            "parent",
        )
        edges = normalize_edges(pairs.select("merged_node", "parent"))
    return edges if roots is None else roots


def correlation_components(
    residuals: Residuals,
    criteria: LinkCriteria = LinkCriteria(),
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return every ticker with its component's root (smallest ticker), the component size and its own link count."""
    schema = "ticker string, anchor string, n_links bigint"
    star_edges = materialize(
        map_tiles(
            ticker_blocks(residuals, tiling), partial(_star_edges, criteria), schema
        )
    )
    roots = connected_components(
        star_edges.select(col("ticker").alias("a"), col("anchor").alias("b"))
    )
    degrees = (
        ticker_series(residuals)
        .select("ticker", lit(0).alias("n_links"))
        .unionByName(star_edges.select("ticker", "n_links"))
        .groupBy("ticker")
        .agg(F.sum("n_links").alias("n_links"))
    )
    components = degrees.join(roots.toDF("ticker", "parent"), "ticker", "left")
    components = components.withColumn("root_ticker", coalesce("parent", "ticker"))
    with_sizes = with_group_size(components, "n_members", ["root_ticker"])
    return with_sizes.select("ticker", "root_ticker", "n_members", "n_links")
