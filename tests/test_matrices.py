"""Tests for the executor-side NumPy helpers against exact arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from themetide.functions import matrices
from themetide.functions.matrices import (
    Groups,
    find_smallest_per_row,
    pearson,
    rolling_pearson,
    sum_correlations,
)

# A small value set makes constant runs common; the outlier can trigger catastrophic cancellation.
VALUES = [0.0, 0.1, 0.3, -0.2, 0.100001, 5000.0]
shapes = st.tuples(st.integers(1, 6), st.just(5))
blocks = arrays(
    float, shapes, elements=st.sampled_from([*VALUES, np.nan]), fill=st.nothing()
)
histories = arrays(float, 12, elements=st.sampled_from(VALUES))
deterministic_settings = settings(deadline=None, derandomize=True, max_examples=300)


def exact_pearson(x: np.ndarray, y: np.ndarray) -> float:
    pairs = [(Fraction(a), Fraction(b)) for a, b in zip(x, y) if not np.isnan(a + b)]

    def scaled_covariance(i: int, j: int) -> Fraction:
        sums = [sum(pair[side] for pair in pairs) for side in (i, j)]
        return len(pairs) * sum(pair[i] * pair[j] for pair in pairs) - math.prod(sums)

    variance_product = scaled_covariance(0, 0) * scaled_covariance(1, 1)
    return (
        scaled_covariance(0, 1) / math.sqrt(variance_product)
        if variance_product
        else np.nan
    )


@deterministic_settings
@given(blocks, blocks)
def test_pearson_uses_pairwise_complete_observations(x, y):
    correlation, overlap_counts = pearson(x, y)
    np.testing.assert_allclose(
        correlation, [[exact_pearson(a, b) for b in y] for a in x], rtol=0, atol=1e-9
    )
    assert overlap_counts.tolist() == [[np.isfinite(a + b).sum() for b in y] for a in x]


@deterministic_settings
@given(blocks, blocks)
def test_group_sums_match_weighted_pairwise_correlations(x, y):
    left = Groups(x, np.arange(1, len(x) + 1), np.arange(0, len(x), 2))
    right = Groups(y, np.full(len(y), 2), np.arange(0, len(y), 3))
    expected = np.zeros((len(left.starts), len(right.starts)))
    for row, column in np.ndindex(len(x), len(y)):
        expected[row // 2, column // 3] += (
            2 * (row + 1) * np.nan_to_num(exact_pearson(x[row], y[column]))
        )
    np.testing.assert_allclose(
        sum_correlations(left, right), expected, rtol=0, atol=1e-9
    )


@deterministic_settings
@given(histories, histories, st.integers(2, 14))
def test_rolling_pearson(x, y, window):
    per_window = [
        exact_pearson(x[end - window : end], y[end - window : end])
        for end in range(window, len(x) + 1)
    ]
    expected = [np.nan] * (len(x) - len(per_window)) + per_window
    np.testing.assert_allclose(
        rolling_pearson(x, y, window), expected, rtol=0, atol=1e-9
    )


def test_smallest_per_row_ignores_rounding_error_and_nan():
    costs = np.array(
        [[0.5, 0.2 + 1e-13, 0.2], [np.nan, 3.0, np.nan], [np.nan, np.nan, np.nan]]
    )
    assert list(zip(*find_smallest_per_row(costs, per_row=2))) == [
        (0, 1),
        (1, 1),
        (0, 2),
    ]


@pytest.mark.parametrize("diagonal", [False, True])
def test_chunked_search_finds_max_sums_and_breaks_ties_by_lowest_index(
    monkeypatch, diagonal
):
    monkeypatch.setattr(matrices, "_PIECE_SIDE", 4)
    rng = np.random.default_rng(3)
    starts = np.append(np.arange(20), np.arange(20, 50, 3))
    series = np.where(
        np.arange(8) < rng.choice([0, 0, 3, 6, 7], (2, 50, 1)),
        np.nan,
        rng.normal(size=(2, 50, 8)),
    )
    left, other = (
        Groups(side, np.where(np.arange(50) < 20, 1, 1 / 3), starts) for side in series
    )
    right = left if diagonal else other
    is_open = np.arange(len(starts)) == 25
    sums = left.total(right.total(pearson(right.series, left.series)[0]).T)

    self_pairs = np.eye(len(starts), dtype=bool) & diagonal
    mask = np.logical_or.outer(is_open, is_open)
    costs = np.where(mask | self_pairs, np.nan, 1 - sums)
    mask[find_smallest_per_row(costs)] = mask.T[find_smallest_per_row(costs.T)] = True
    rows, columns, values = matrices.find_max_correlation_sums(
        left, right, is_open, is_open
    )
    np.testing.assert_array_equal(
        [rows, columns], np.nonzero(np.triu(mask, 1) if diagonal else mask)
    )
    np.testing.assert_allclose(values, sums[rows, columns], rtol=0, atol=1e-9)


@pytest.mark.parametrize("remembered", [0, 2, 128])
def test_scales_are_cached_per_missing_value_pattern(monkeypatch, remembered):
    computed, scales = [], matrices._Piece.scales
    monkeypatch.setattr(matrices, "_PIECE_SIDE", 17)
    monkeypatch.setattr(matrices, "_REMEMBERED_PATTERNS", remembered)
    monkeypatch.setattr(
        matrices._Piece,
        "scales",
        lambda self, masks: computed.extend(masks) or scales(self, masks),
    )
    complete, partial = np.random.default_rng(5).normal(size=(2, 64, 8))
    partial[np.arange(8) <= np.arange(64)[:, None] % 4] = np.nan
    sums = sum_correlations(
        *(Groups(side, np.ones(64), np.arange(64)) for side in (partial, complete))
    )
    np.testing.assert_allclose(sums, pearson(partial, complete)[0], rtol=0, atol=1e-12)
    n_chunks, n_uncached = 4, max(4 - remembered, 0)
    assert len(computed) == n_chunks * (4 + (n_chunks - 1) * n_uncached)
