"""Pairwise measures between two blocks of series. Each returns a matrix of left by right entities."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Prevents a square that rounding error left just below an integer from being floored to the one below.
TRUNCATION_EPSILON = 1e-9

# Below this fraction of the two series' squared norms, a difference of sums loses too much precision.
_CANCELLATION_THRESHOLD = 1e-6

_LARGE_TILE_CELLS = 400 * 400
_SPARSE_DENSITY_THRESHOLD = 0.2
_EXACT_SUM_LIMIT = 2.0**51


class SeriesChunk(NamedTuple):
    """A block of series over a subset of hours: one row per hour, one column per entity."""

    values: np.ndarray
    present: np.ndarray


Measure = Callable[[SeriesChunk, SeriesChunk], np.ndarray]


def _truncated_squares(diffs: np.ndarray) -> np.ndarray:
    squares = np.square(diffs)
    squares += TRUNCATION_EPSILON
    return np.floor(squares, out=squares)


def whole_sizes(left: SeriesChunk, right: SeriesChunk) -> np.ndarray:
    """Sum the truncated squared values of both series."""
    return _truncated_squares(left.values).sum(axis=0)[:, None] + _truncated_squares(
        right.values
    ).sum(axis=0)


def whole_terms(left: SeriesChunk, right: SeriesChunk) -> np.ndarray:
    """Sum the squared differences, each truncated to an integer; missing values count as 0.

    Wide, sparse chunks start from :func:`whole_sizes` and correct only the hours present in both series,
    which is exact while the sums fit in double precision. Other chunks are summed per entity.
    """
    total = whole_sizes(left, right)
    is_sparse = (
        total.size >= _LARGE_TILE_CELLS
        and right.present.mean() < _SPARSE_DENSITY_THRESHOLD
    )
    if is_sparse and total.max() < _EXACT_SUM_LIMIT:
        flat_total = total.reshape(-1)
        for left_row, right_row in zip(left.values, right.values):
            rows = np.flatnonzero(left_row)[:, None]
            columns = np.flatnonzero(right_row)
            x, y = left_row[rows], right_row[columns]
            correction = (
                _truncated_squares(x - y)
                - _truncated_squares(x)
                - _truncated_squares(y)
            )
            flat_total[rows * len(right_row) + columns] += correction
        return total
    total = (~left.present).T @ _truncated_squares(right.values)
    for entity in np.flatnonzero(left.present.any(axis=0)):
        hours = np.flatnonzero(left.present[:, entity])
        total[entity] += _truncated_squares(
            right.values[hours] - left.values[hours, entity, None]
        ).sum(axis=0)
    return total


def products(left: SeriesChunk, right: SeriesChunk) -> np.ndarray:
    """Compute the dot product of each pair of series."""
    return left.values.T @ right.values


def _sum_squared_diffs(
    left: SeriesChunk, right: SeriesChunk, squared_norms: np.ndarray, shared_only: bool
) -> np.ndarray:
    total = squared_norms - 2 * products(left, right)
    nearly_equal = total < _CANCELLATION_THRESHOLD * squared_norms
    for entity in np.flatnonzero(nearly_equal.any(axis=1)):
        recompute_mask = nearly_equal[entity]
        diffs = right.values[:, recompute_mask] - left.values[:, [entity]]
        if shared_only:
            diffs *= right.present[:, recompute_mask] & left.present[:, [entity]]
        total[entity, recompute_mask] = np.square(diffs).sum(axis=0)
    return total


def squared_gaps(left: SeriesChunk, right: SeriesChunk) -> np.ndarray:
    """Sum the unrounded squared differences; missing values count as 0 and equal series give exactly 0."""
    squared_norms = left_squares(left, right) + right_squares(left, right)
    return _sum_squared_diffs(left, right, squared_norms, shared_only=False)


def shared_squared_gaps(left: SeriesChunk, right: SeriesChunk) -> np.ndarray:
    """Sum the unrounded squared differences over the hours in which both series have a value."""
    squared_norms = np.square(
        left.values
    ).T @ right.present + left.present.T @ np.square(right.values)
    return _sum_squared_diffs(left, right, squared_norms, shared_only=True)


def shared_hours(left: SeriesChunk, right: SeriesChunk) -> np.ndarray:
    """Count the hours in which both series have a value."""
    return left.present.T.astype(float) @ right.present


def both_positive(left: SeriesChunk, right: SeriesChunk) -> np.ndarray:
    """Count the hours in which both values are positive."""
    return (left.values > 0).T.astype(float) @ (right.values > 0)


def value_count(left: SeriesChunk, right: SeriesChunk) -> np.ndarray:
    """Count the non-missing values in the two series combined."""
    return left.present.sum(axis=0)[:, None] + right.present.sum(axis=0)


def left_sum(left: SeriesChunk, _right: SeriesChunk) -> np.ndarray:
    """Sum the left series' values."""
    return left.values.sum(axis=0)[:, None]


def right_sum(_left: SeriesChunk, right: SeriesChunk) -> np.ndarray:
    """Sum the right series' values."""
    return right.values.sum(axis=0)[None, :]


def left_squares(left: SeriesChunk, _right: SeriesChunk) -> np.ndarray:
    """Sum the left series' squared values."""
    return np.square(left.values).sum(axis=0)[:, None]


def right_squares(_left: SeriesChunk, right: SeriesChunk) -> np.ndarray:
    """Sum the right series' squared values."""
    return np.square(right.values).sum(axis=0)[None, :]


def warped_gaps(left: SeriesChunk, right: SeriesChunk, band: int) -> np.ndarray:
    """Return the minimum sum of squared differences over alignments offset by at most ``band`` steps.

    This is dynamic time warping within a Sakoe-Chiba band. Unlike the other measures it is not
    additive over hours, so it only applies to complete profiles that fit in a single chunk.
    """
    num_steps = len(left.values)
    prev_row = {-1: 0.0}
    for i in range(num_steps):
        row = {}
        for j in range(max(0, i - band), min(num_steps, i + band + 1)):
            prev_cost = np.minimum(prev_row.get(j - 1, np.inf), prev_row.get(j, np.inf))
            prev_cost = np.minimum(prev_cost, row.get(j - 1, np.inf))
            row[j] = prev_cost + np.square(left.values[i][:, None] - right.values[j])
        prev_row = row
    return prev_row[num_steps - 1]
