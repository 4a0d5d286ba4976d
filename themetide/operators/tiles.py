"""Blocked all-pairs comparison of series without a row-level cross join.

Rows with a ``series`` array are hash-partitioned into blocks of bounded size. Each pair of blocks (a tile) is sent to a
Spark task, which correlates the two blocks by matrix multiplication and emits only the summary the caller needs, such
as top-k neighbours, a sum or a count.

Blocks are grouped into bands for the shuffle, and a task processes the tiles of a band pair sequentially. Each series is
replicated once per band, so the band count is just high enough to use all cores, growing once bands reach capacity.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement, product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import themetide
from themetide.functions.matrices import Groups, pearson

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(themetide)

# With full tiles, a task takes a few seconds and reads about 60 MB.
_TILES_PER_TASK = 32

# With full blocks, a band holds about 30 MB.
_BLOCKS_PER_BAND = 32

# Shuffling this many series is negligible, so small tables are distributed as individual tiles.
_REPLICATION_BUDGET = 25_000


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _assign_blocks(rows: DataFrame, hash_expr: Column, n_blocks: Column) -> DataFrame:
    return rows.withColumns(
        {
            "block": pmod(hash_expr, n_blocks).cast("int"),
            "n_blocks": n_blocks.cast("int"),
        }
    )


def shard_hash(group: str, size: str, shard_rows: int) -> Column:
    return xxhash64(group, pmod(xxhash64("ticker"), ceil(col(size) / shard_rows)))


def n_pairs(count: int) -> int:
    return count * (count + 1) // 2


@dataclass(frozen=True)
class Blocks:
    """Rows partitioned into ``count`` blocks by the ``block`` column. Tasks sort each block by ``order``.

    ``n_tiles`` is the cost of an all-pairs comparison in standard-size tiles. Only groups larger than ``shard_rows``
    span multiple blocks.
    """

    rows: DataFrame
    order: str
    count: int
    n_bands: int
    n_tiles: int
    shard_rows: int


@dataclass(frozen=True)
class Tiling:
    """Block size configuration. At the default size, one matrix for a full tile takes 32 MB."""

    block_rows: int = 2048

    @property
    def shard_rows(self) -> int:
        """Maximum number of co-located rows per shard, kept small to limit skew between blocks."""
        return max(self.block_rows // 16, 2)

    def n_pieces(self, n_rows: int, target_count: int) -> int:
        """Return the minimum block count for ``n_rows``, increased up to ``target_count`` if there are enough rows."""
        return max(
            math.ceil(n_rows / self.block_rows),
            min(n_rows // self.shard_rows, target_count),
            1,
        )

    def scatter(self, rows: DataFrame, n_rows: int, key: str) -> Blocks:
        """Hash-partition rows evenly into blocks by ``key``."""
        return self._blocks(rows, n_rows, xxhash64(key), key)

    def gather(self, rows: DataFrame, n_rows: int, group: str, size: str) -> Blocks:
        """Co-locate each group's tickers in one block, salting groups larger than ``shard_rows`` across several."""
        return self._blocks(
            rows, n_rows, shard_hash(group, size, self.shard_rows), group
        )

    def gather_bands(
        self, rows: DataFrame, n_rows: int, group: str, size: str, n_scopes: int = 1
    ) -> Blocks:
        """Partition like ``gather``, but into band-sized blocks, for summarizers that limit their own matrix size.

        These emit results per band instead of per block. ``n_scopes`` comparisons of ``n_rows`` rows share the cores.
        """
        target_bands = max(
            math.isqrt(2 * _default_parallelism(rows) // n_scopes), 3
        )  # About one tile per core.
        n_blocks = self.n_pieces(n_rows, target_bands)
        count = max(min(n_blocks, target_bands), math.ceil(n_blocks / _BLOCKS_PER_BAND))
        shard_rows = self.shard_rows * (n_blocks // count)
        blocked_df = _assign_blocks(
            rows, shard_hash(group, size, shard_rows), lit(count)
        )
        return Blocks(blocked_df, group, count, count, n_pairs(n_blocks), shard_rows)

    def _blocks(
        self, rows: DataFrame, n_rows: int, hash_expr: Column, sort_col: str
    ) -> Blocks:
        target_bands = math.ceil(
            math.sqrt(4 * _default_parallelism(rows))
        )  # About two tiles per core.
        count = self.n_pieces(n_rows, target_bands)
        n_bands = max(
            target_bands,
            _REPLICATION_BUDGET // max(n_rows, 1),
            math.ceil(count / _BLOCKS_PER_BAND),
        )
        blocked_df = _assign_blocks(rows, hash_expr, lit(count))
        return Blocks(
            blocked_df,
            sort_col,
            count,
            min(n_bands, count),
            n_pairs(count),
            self.shard_rows,
        )


def series_matrix(series: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length arrays as matrix rows, converting nulls to NaN."""
    values = pc.list_flatten(series).to_numpy(zero_copy_only=False)
    return values.reshape(len(series), len(values) // max(len(series), 1))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array, with nulls for masked values."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def group_series(block: pa.Table, key: str, weight_col: str | None = None) -> Groups:
    """Group a block's series by ``key``. Rows with the same key must be contiguous."""
    key_changes = pc.not_equal(block[key][1:], block[key][:-1]).to_numpy(
        zero_copy_only=False
    )
    weights = block[weight_col].to_numpy() if weight_col else np.ones(len(block))
    return Groups(
        series_matrix(block["series"]),
        weights,
        np.concatenate([[0], np.flatnonzero(key_changes) + 1]),
    )


@dataclass(frozen=True)
class Tile:
    """A pair of blocks with a ``series`` column. In a diagonal tile, both sides are the same block."""

    left: pa.Table
    right: pa.Table

    @property
    def diagonal(self) -> bool:
        return self.left is self.right

    def mirrored(self) -> Self:
        return replace(self, left=self.right, right=self.left)

    def both_ways(self) -> list[Self]:
        """Return this tile and, unless diagonal, its transpose. Across all tiles, each ordered pair appears once."""
        return [self] if self.diagonal else [self, self.mirrored()]

    def once(self, cells: np.ndarray) -> np.ndarray:
        """Deduplicate symmetric pairs in a mask by keeping only the strict upper triangle of a diagonal tile."""
        return np.triu(cells, 1) if self.diagonal else cells

    def correlate(self) -> "Correlations":
        correlation, n_common = pearson(
            series_matrix(self.left["series"]), series_matrix(self.right["series"])
        )
        if self.diagonal:
            np.fill_diagonal(correlation, np.nan)
        return Correlations(self.left, self.right, correlation, n_common)


@dataclass(frozen=True)
class Correlations(Tile):
    """Pairwise correlations and shared observation counts between left and right rows. Self-correlations are NaN."""

    correlation: np.ndarray
    common: np.ndarray

    def mirrored(self) -> Self:
        return Correlations(self.right, self.left, self.correlation.T, self.common.T)

    def every_pair(self) -> np.ndarray:
        return self.once(np.ones(self.common.shape, dtype=bool))


# Maps a tile to dicts of equal-length columns matching the accompanying output schema.
TileSummarizer = Callable[[Tile], Iterable[dict]]


def _n_tasks(rows: DataFrame, n_tiles: int) -> int:
    return max(min(n_tiles, _default_parallelism(rows)), n_tiles // _TILES_PER_TASK)


def n_band_tasks(blocks: Blocks, n_scopes: int) -> int:
    return min(
        _n_tasks(blocks.rows, n_scopes * blocks.n_tiles),
        n_scopes * n_pairs(blocks.n_bands),
    )


def _run(
    replicated_df: DataFrame,
    scope: Sequence[str],
    n_tasks: int,
    build_tiles: Callable[[pa.Table], Iterable[Tile]],
    summarize: TileSummarizer,
    schema: str,
) -> DataFrame:
    output_schema = StructType(
        [*replicated_df.select(*scope).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def run_tiles(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tile in build_tiles(pa.Table.from_batches(list(batches))):
            for columns in summarize(tile):
                n_rows = len(next(iter(columns.values())))
                scope_columns = {
                    name: pa.repeat(value, n_rows) for name, value in zip(scope, key)
                }
                yield from pa.table(scope_columns | columns).select(
                    arrow_schema.names
                ).cast(arrow_schema).to_batches()

    # Tiles are small but compute-heavy, so assign them round-robin instead of relying on hashing and coalescing.
    task_offset = F.hash(*scope) if scope else lit(0)
    task_df = replicated_df.withColumn(
        "task", pmod(col("tile") + task_offset, lit(n_tasks)).cast("int")
    )
    return (
        task_df.repartitionById(n_tasks, "task")
        .groupBy(*scope, "tile", "task")
        .applyInArrow(run_tiles, output_schema)
    )


def _map_tiles_within_scope(
    df: DataFrame,
    n_bands: Column,
    scope: Sequence[str],
    n_tasks: int,
    sort_col: str,
    summarize: TileSummarizer,
    schema: str,
) -> DataFrame:
    def extract_blocks(rows: pa.Table, band_col: str) -> list[pa.Table]:
        block_ids = (
            rows["block"]
            .filter(pc.equal(rows["own_band"], rows[band_col]))
            .unique()
            .sort()
        )
        return [
            rows.filter(pc.equal(rows["block"], block_id)).sort_by(sort_col)
            for block_id in block_ids
        ]

    def build_tiles(rows: pa.Table) -> list[Tile]:
        left_blocks = extract_blocks(rows, "left_band")
        if rows["left_band"][0] == rows["right_band"][0]:
            return [
                Tile(*pair) for pair in combinations_with_replacement(left_blocks, 2)
            ]
        return [
            Tile(*pair)
            for pair in product(left_blocks, extract_blocks(rows, "right_band"))
        ]

    replicated_df = (
        df.withColumn("own_band", col("block") % n_bands)
        .withColumn("partner_band", explode(sequence(lit(0), n_bands - 1)))
        .withColumn("left_band", least("own_band", "partner_band"))
        .withColumn("right_band", greatest("own_band", "partner_band"))
        .withColumn(
            "tile", expr("bigint(right_band) * (right_band + 1) div 2 + left_band")
        )
        .drop("partner_band", "n_blocks")
    )
    return _run(replicated_df, scope, n_tasks, build_tiles, summarize, schema)


def map_tiles(
    blocks: Blocks,
    summarize: TileSummarizer,
    schema: str,
    scope: Sequence[str] = (),
    n_scopes: int = 1,
) -> DataFrame:
    """Compare all pairs of rows within each ``scope`` group. The ``scope`` columns come first in the output."""
    n_tasks = n_band_tasks(blocks, n_scopes)
    return _map_tiles_within_scope(
        blocks.rows,
        lit(blocks.n_bands),
        scope,
        n_tasks,
        blocks.order,
        summarize,
        schema,
    )


def map_group_tiles(
    rows: DataFrame,
    group: Sequence[str],
    size: str,
    summarize: TileSummarizer,
    schema: str,
    tiling: Tiling,
) -> DataFrame:
    """Compare all ticker pairs within each group, deriving its block count from ``size``. Scans ``rows`` twice."""
    blocked_df = _assign_blocks(
        rows, xxhash64("ticker"), ceil(col(size) / tiling.block_rows)
    )
    (n_replicated_rows,) = blocked_df.agg(F.sum("n_blocks")).first()
    n_tasks = _n_tasks(
        rows, tiling.n_pieces(n_replicated_rows or 0, _default_parallelism(rows))
    )
    return _map_tiles_within_scope(
        blocked_df, col("n_blocks"), group, n_tasks, "ticker", summarize, schema
    )


def map_tiles_between(
    left: Blocks, right: Blocks, summarize: TileSummarizer, schema: str
) -> DataFrame:
    """Compare each row of ``left`` with each row of ``right``."""
    left_sort_col = left.order
    right_sort_col = right.order

    def build_tiles(rows: pa.Table) -> list[Tile]:
        left_block = rows.filter(rows["is_left"]).sort_by(left_sort_col)
        right_block = rows.filter(pc.invert(rows["is_left"])).sort_by(right_sort_col)
        return (
            [Tile(left_block, right_block)]
            if len(left_block) and len(right_block)
            else []
        )

    def replicate_blocks(
        side: Blocks, block_col: str, other_block_col: str, n_other_blocks: int
    ) -> DataFrame:
        rows = (
            side.rows.drop("n_blocks")
            .withColumnRenamed("block", block_col)
            .withColumn("is_left", lit(side is left))
        )
        return rows.withColumn(
            other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )

    left_df = replicate_blocks(left, "left_block", "right_block", right.count)
    right_df = replicate_blocks(right, "right_block", "left_block", left.count)
    tile_id = col("left_block").cast("bigint") * right.count + col("right_block")
    replicated_df = left_df.unionByName(right_df, allowMissingColumns=True).withColumn(
        "tile", tile_id
    )
    return _run(
        replicated_df,
        (),
        _n_tasks(replicated_df, left.count * right.count),
        build_tiles,
        summarize,
        schema,
    )
