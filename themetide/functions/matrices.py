"""NumPy helpers for one tile: two bounded blocks of series, with one series per row and NaN for missing values."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from themetide.functions.numeric import COMPARE_DECIMALS, ZERO_STDDEV_TOLERANCE

# A variance below this fraction of its sum of squares has lost precision to floating-point cancellation.
_MIN_VARIANCE_RATIO = 1e-3
_RECOMPUTE_BATCH_SIZE = 20_000

# Group sums are computed in matrices of roughly this side length (8 MB), regardless of block size.
_PIECE_SIDE = 1024

# Maximum missing-value patterns for which a chunk caches scale factors. Takes about twice the memory of its rows.
_REMEMBERED_PATTERNS = 128


def _centre_rows(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred rows, with missing values set to zero, and each row's non-missing count."""
    missing = np.isnan(series)
    counts = series.shape[1] - np.count_nonzero(missing, axis=1)
    centred = np.where(missing, 0.0, series)
    centred -= (centred.sum(axis=1) / np.maximum(counts, 1))[:, None]
    centred[missing] = 0.0
    return centred, counts


def normalise_rows(series: np.ndarray) -> np.ndarray:
    """Centre and L2-normalise the rows so that their dot products are correlations. Constant rows become all NaN."""
    centred, counts = _centre_rows(series)
    sum_sq = np.einsum("ij,ij->i", centred, centred)
    centred /= np.sqrt(
        np.where(sum_sq > counts * ZERO_STDDEV_TOLERANCE**2, sum_sq, np.nan)
    )[:, None]
    return centred


def _sparse_nonzero(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero``, but much faster for a matrix with few nonzero cells."""
    return np.divmod(np.flatnonzero(cells), cells.shape[1])


def _recompute_imprecise_cells(
    correlation: np.ndarray, imprecise: np.ndarray, x: np.ndarray, y: np.ndarray
) -> None:
    cells = np.stack(_sparse_nonzero(imprecise))
    for start in range(0, cells.shape[1], _RECOMPUTE_BATCH_SIZE):
        rows, columns = cells[:, start : start + _RECOMPUTE_BATCH_SIZE]
        missing = np.isnan(x[rows]) | np.isnan(y[columns])
        products = normalise_rows(np.where(missing, np.nan, x[rows])) * normalise_rows(
            np.where(missing, np.nan, y[columns])
        )
        correlation[rows, columns] = products.sum(axis=1)


def _pearson_with_gaps(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute correlations from sums over each pair's common columns, recomputing imprecise cells directly."""
    has_x = (~np.isnan(x)).astype(float)
    has_y = (~np.isnan(y)).astype(float).T
    dx, dy = _centre_rows(x)[0], _centre_rows(y)[0].T
    n_common = has_x @ has_y
    sum_x = dx @ has_y
    sum_y = has_x @ dy
    sum_sq_x = dx**2 @ has_y
    sum_sq_y = has_x @ dy**2
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n_common
        sq_dev_y = sum_sq_y - sum_y**2 / n_common
        correlation = (dx @ dy - sum_x * sum_y / n_common) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    tolerance = n_common * ZERO_STDDEV_TOLERANCE**2
    defined = (n_common >= 2) & (sum_sq_x > tolerance) & (sum_sq_y > tolerance)
    correlation[~defined] = np.nan
    stable = (sq_dev_x > _MIN_VARIANCE_RATIO * sum_sq_x + tolerance) & (
        sq_dev_y > _MIN_VARIANCE_RATIO * sum_sq_y + tolerance
    )
    _recompute_imprecise_cells(correlation, defined & ~stable, x, y)
    return correlation, n_common


def pearson(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlate each row of ``x`` with each row of ``y``, using pairwise-complete observations.

    Returns the correlations and the counts of common columns. A correlation is NaN with fewer than two common
    columns, or when either row is constant over them. Complete rows, the usual case, need only one matrix product.
    """
    shared_columns = ~np.isnan(x).all(axis=0) & ~np.isnan(y).all(axis=0)
    x, y = x[:, shared_columns], y[:, shared_columns]
    n_common = np.full((len(x), len(y)), shared_columns.sum(), dtype=np.int32)
    if not shared_columns.any():
        return np.full(n_common.shape, np.nan), n_common

    correlation = normalise_rows(x) @ normalise_rows(y).T
    incomplete_x = np.isnan(x).any(axis=1)
    incomplete_y = np.isnan(y).any(axis=1)
    if incomplete_x.any():
        correlation[incomplete_x], n_common[incomplete_x] = _pearson_with_gaps(
            x[incomplete_x], y
        )
    if incomplete_y.any():
        remaining = np.ix_(~incomplete_x, incomplete_y)
        correlation[remaining], n_common[remaining] = _pearson_with_gaps(
            x[~incomplete_x], y[incomplete_y]
        )
    return np.clip(correlation, -1.0, 1.0, out=correlation), n_common


def rolling_pearson(x: np.ndarray, y: np.ndarray, window: int) -> np.ndarray:
    """Return the trailing-window correlation of two series with no missing values; NaN until the window is full."""
    correlation = np.full(len(x), np.nan)
    if len(x) >= window:
        x_windows, y_windows = (
            normalise_rows(sliding_window_view(series, window)) for series in (x, y)
        )
        correlation[window - 1 :] = np.einsum("ij,ij->i", x_windows, y_windows)
    return np.clip(correlation, -1.0, 1.0)


@dataclass(frozen=True)
class Groups:
    """Weighted series, sorted so that each group's rows are contiguous. ``starts`` holds each group's row offset."""

    series: np.ndarray
    weights: np.ndarray
    starts: np.ndarray

    def has_gaps(self) -> np.ndarray:
        return np.isnan(self.series).any(axis=1)

    def group_of(self, rows: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, rows, side="right") - 1

    def gap_free(self) -> "Groups":
        return Groups(self.series, self.weights * ~self.has_gaps(), self.starts)

    def total(self, per_row: np.ndarray) -> np.ndarray:
        """Return the weighted sum of a matrix over each group's rows, treating NaN as 0."""
        return np.add.reduceat(
            np.where(np.isnan(per_row), 0.0, per_row) * self.weights[:, None],
            self.starts,
        )


class _Piece:
    """A chunk of consecutive, unsplit groups, preprocessed once for reuse across matrix products."""

    def __init__(self, block: Groups, group_slice: slice, rows: slice):
        groups = Groups(
            block.series[rows],
            block.weights[rows],
            block.starts[group_slice] - rows.start,
        )
        incomplete_rows = np.flatnonzero(groups.has_gaps())
        self.span = group_slice
        self.whole = groups.gap_free()
        self.sums = self.whole.total(normalise_rows(groups.series))
        self.centred = _centre_rows(groups.series)[0]
        self.centred[incomplete_rows] = 0.0
        self.squares = self.centred**2
        self.remembered = {}

        incomplete_rows = incomplete_rows[
            ~np.isnan(normalise_rows(groups.series[incomplete_rows])).any(axis=1)
        ]
        self.owners = groups.group_of(incomplete_rows)
        self.gappy = Groups(
            groups.series[incomplete_rows],
            groups.weights[incomplete_rows],
            np.unique(self.owners, return_index=True)[1],
        )
        observed = ~np.isnan(self.gappy.series)
        self.patterns = [pattern.tobytes() for pattern in observed]
        # Centre twice to remove rounding error from the mean, which the other side's mean would amplify.
        self.units = normalise_rows(
            np.where(observed, normalise_rows(self.gappy.series), np.nan)
        )

    def scales(self, observed: np.ndarray) -> np.ndarray:
        """Return the factors that scale each complete row to unit norm under each column mask; NaN if imprecise."""
        n_common = observed.sum(axis=1, keepdims=True)
        sum_sq = observed @ self.squares.T
        tolerance = n_common * ZERO_STDDEV_TOLERANCE**2
        sq_dev = sum_sq - (observed @ self.centred.T) ** 2 / n_common
        sq_dev[sq_dev <= _MIN_VARIANCE_RATIO * sum_sq + tolerance] = np.nan
        return np.where(sum_sq > tolerance, 1 / np.sqrt(sq_dev), 0.0)

    def _weighted_scales(self, patterns: list[bytes]) -> list[np.ndarray]:
        """Return the weighted scale factors for each missing-value pattern, using a bounded cache.

        Tickers listed on the same day share a pattern, so a few cache entries cover most rows.
        """
        scales_by_pattern = dict(self.remembered)
        if uncached := [
            pattern
            for pattern in dict.fromkeys(patterns)
            if pattern not in scales_by_pattern
        ]:
            observed = np.frombuffer(b"".join(uncached), dtype=bool).reshape(
                len(uncached), -1
            )
            scales_by_pattern.update(
                zip(uncached, self.scales(observed.astype(float)) * self.whole.weights)
            )
            free_slots = _REMEMBERED_PATTERNS - len(self.remembered)
            self.remembered.update(
                (pattern, scales_by_pattern[pattern].copy())
                for pattern in uncached[:free_slots]
            )
        return [scales_by_pattern[pattern] for pattern in patterns]

    def _gappy_to_whole(self, batch: slice, other: "_Piece") -> np.ndarray:
        """Sum the weighted correlations of a batch of incomplete rows with each group's complete rows in ``other``.

        Each pair's common columns are the incomplete row's non-missing columns.
        """
        weighted = self.units[batch] @ other.centred.T
        for row, scales in zip(weighted, other._weighted_scales(self.patterns[batch])):
            row *= scales
        imprecise = np.isnan(weighted)
        if imprecise.any():
            _recompute_imprecise_cells(
                weighted, imprecise, self.gappy.series[batch], other.whole.series
            )
            cells = _sparse_nonzero(imprecise)
            weighted[cells] = (
                np.nan_to_num(weighted[cells]) * other.whole.weights[cells[1]]
            )
        starts = other.whole.starts
        return (
            weighted
            if len(starts) == weighted.shape[1]
            else np.add.reduceat(weighted, starts, axis=1)
        )

    def add_gappy_rows(
        self, sums: np.ndarray, other: "_Piece", to_gappy_too: bool
    ) -> None:
        batch_size = max(_PIECE_SIDE**2 // len(other.centred), 1)
        for start in range(0, len(self.owners), batch_size):
            batch = slice(start, start + batch_size)
            group_sums = self._gappy_to_whole(batch, other)
            if to_gappy_too and len(other.owners):
                correlation = pearson(other.gappy.series, self.gappy.series[batch])[0]
                group_sums[:, other.owners[other.gappy.starts]] += other.gappy.total(
                    correlation
                ).T
            for group, weighted in zip(
                self.owners[batch], group_sums * self.gappy.weights[batch, None]
            ):
                sums[group] += weighted


def _split_block(block: Groups) -> list[_Piece]:
    """Split a block into chunks at group boundaries.

    For sizing, a row counts as 1/16 of a group because it is compared individually only with the few incomplete rows.
    """
    n_groups = len(block.starts)
    row_offsets = np.append(block.starts, len(block.series))
    chunk_starts = np.unique(
        (np.arange(n_groups) + block.starts // 16) // _PIECE_SIDE, return_index=True
    )[1]
    return [
        _Piece(block, slice(a, b), slice(row_offsets[a], row_offsets[b]))
        for a, b in pairwise([*chunk_starts, n_groups])
    ]


def _sum_chunk_correlations(left: _Piece, right: _Piece) -> np.ndarray:
    sums = left.sums @ right.sums.T
    left.add_gappy_rows(sums, right, to_gappy_too=True)
    right.add_gappy_rows(sums.T, left, to_gappy_too=False)
    return sums


def sum_correlations(left: Groups, right: Groups) -> np.ndarray:
    """Return the weighted sum of the defined pairwise correlations between each left group and each right group.

    With no missing values a correlation is a dot product, so each group is summed into one vector before multiplying.
    """
    sums = np.empty((len(left.starts), len(right.starts)))
    for left_chunk, right_chunk in product(_split_block(left), _split_block(right)):
        sums[left_chunk.span, right_chunk.span] = _sum_chunk_correlations(
            left_chunk, right_chunk
        )
    return sums


class _NearestNeighbourTracker:
    """Track each group's nearest neighbour. Chunks must be processed in order so that ties go to the lowest index."""

    def __init__(self, n_groups: int):
        self.heights = np.full(n_groups, np.inf)
        self.partners = np.zeros(n_groups, dtype=np.int64)
        self.sums = np.zeros(n_groups)

    def improve(
        self, sums: np.ndarray, axis: int, group_slice: slice, neighbour_slice: slice
    ) -> None:
        max_sums = sums.max(axis=axis)
        distances = np.round(1 - max_sums, COMPARE_DECIMALS)
        improved = np.flatnonzero(distances < self.heights[group_slice])
        sums = sums.take(improved, axis=1 - axis)
        threshold = max_sums[improved] - 2 * 10.0**-COMPARE_DECIMALS
        cells = _sparse_nonzero(sums >= np.expand_dims(threshold, axis))
        groups = improved[cells[1 - axis]]
        neighbours = cells[axis]
        candidate_sums = sums[cells]
        tied = np.flatnonzero(
            np.round(1 - candidate_sums, COMPARE_DECIMALS) == distances[groups]
        )
        groups, first_indices = np.unique(groups[tied], return_index=True)
        self.heights[group_slice][groups] = distances[groups]
        self.partners[group_slice][groups] = (
            neighbours[tied[first_indices]] + neighbour_slice.start
        )
        self.sums[group_slice][groups] = candidate_sums[tied[first_indices]]

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        groups = np.flatnonzero(np.isfinite(self.heights))
        return groups, self.partners[groups], self.sums[groups]


def find_max_correlation_sums(
    left: Groups, right: Groups, keep_all_left: np.ndarray, keep_all_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and value of each group's maximum in ``sum_correlations``, without materialising it.

    Groups flagged in ``keep_all_left`` or ``keep_all_right`` are excluded from the search and have all their cells
    returned. If both sides are the same object, self-pairs are dropped and each pair is returned once.
    """
    is_diagonal = left is right
    left_chunks = _split_block(left)
    left_tracker = _NearestNeighbourTracker(len(keep_all_left))
    retained_cells = []
    right_tracker = (
        left_tracker if is_diagonal else _NearestNeighbourTracker(len(keep_all_right))
    )
    for left_chunk, right_chunk in (
        combinations_with_replacement(left_chunks, 2)
        if is_diagonal
        else product(left_chunks, _split_block(right))
    ):
        sums = _sum_chunk_correlations(left_chunk, right_chunk)
        keep_rows = keep_all_left[left_chunk.span]
        keep_columns = keep_all_right[right_chunk.span]
        if keep_rows.any() or keep_columns.any():
            rows, columns = _sparse_nonzero(
                np.logical_or.outer(keep_rows, keep_columns)
            )
            retained_cells.append(
                (
                    rows + left_chunk.span.start,
                    columns + right_chunk.span.start,
                    sums[rows, columns],
                )
            )
            sums[rows, columns] = -np.inf
        if left_chunk is right_chunk:
            np.fill_diagonal(sums, -np.inf)
        else:
            right_tracker.improve(sums, 0, right_chunk.span, left_chunk.span)
        left_tracker.improve(sums, 1, left_chunk.span, right_chunk.span)

    columns, rows, values = right_tracker.cells()
    rows, columns, values = map(
        np.concatenate,
        zip(*retained_cells, left_tracker.cells(), (rows, columns, values)),
    )
    if is_diagonal:
        off_diagonal = rows != columns
        rows, columns, values = (
            np.minimum(rows, columns)[off_diagonal],
            np.maximum(rows, columns)[off_diagonal],
            values[off_diagonal],
        )
    unique_indices = np.unique(rows * len(keep_all_right) + columns, return_index=True)[
        1
    ]
    return rows[unique_indices], columns[unique_indices], values[unique_indices]


def correlation_distance(correlation: np.ndarray) -> np.ndarray:
    """Return ``1 - correlation``, in the range 0 to 2. An undefined correlation is treated as 0."""
    distance = 1.0 - correlation
    distance[np.isnan(distance)] = 1.0
    return distance


def find_smallest_per_row(
    costs: np.ndarray, per_row: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's smallest values, ignoring NaN. Ties go to the first column."""
    remaining = np.round(costs, COMPARE_DECIMALS, out=np.empty(costs.shape))
    remaining[np.isnan(remaining)] = np.inf
    all_rows = np.arange(len(costs))
    rows, columns = [], []
    for _ in range(per_row):
        min_columns = remaining.argmin(axis=1)
        is_finite = np.isfinite(remaining[all_rows, min_columns])
        rows.append(all_rows[is_finite])
        columns.append(min_columns[is_finite])
        remaining[all_rows, min_columns] = np.inf
    return np.concatenate(rows), np.concatenate(columns)


def agglomerate(
    distances: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[int, int, np.float64]]:
    """Run average-linkage clustering down to one cluster, yielding (target, source, distance) before each merge.

    Both arguments are updated in place. The diagonal of ``distances`` must be infinite.
    """
    rounded = distances.round(COMPARE_DECIMALS)
    nearest = rounded.argmin(axis=1)
    active = np.ones(len(sizes), dtype=bool)
    for _ in range(len(sizes) - 1):
        min_distances = rounded[np.arange(len(sizes)), nearest]
        target = min_distances.argmin()
        source = nearest[target]
        yield target, source, distances[target, source]

        pair = [target, source]
        merged = (distances[pair] * sizes[pair, None]).sum(axis=0) / sizes[pair].sum()
        sizes[target] += sizes[source]
        active[source] = False
        for matrix, values in (
            (distances, merged),
            (rounded, merged.round(COMPARE_DECIMALS)),
        ):
            matrix[target] = matrix[:, target] = values
            matrix[source] = matrix[:, source] = np.inf
        stale = active & (
            (nearest == target)
            | (nearest == source)
            | (rounded[target] <= min_distances)
        )
        nearest[stale] = rounded[stale].argmin(axis=1)
