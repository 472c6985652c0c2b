"""Nearest-neighbor search within one tile of complete series, or across the tiles of two bands."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stormkin.kernels.measures import Measure
from stormkin.kernels.tiles import POINT, measure_blocks


def _explode_points(series: pa.Table) -> pa.Table:
    parent_indices = pc.list_parent_indices(series["points"].combine_chunks())
    points = series["points"].combine_chunks().flatten()
    return pa.table(
        [series["entity"].take(parent_indices), *points.flatten()], names=list(POINT)
    )


def _smallest_k_per_row(
    scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``count`` smallest finite scores per row; ties go to the first column."""
    remaining = scores.copy()
    selected = np.zeros(scores.shape, dtype=bool)
    for _ in range(min(count, scores.shape[1])):
        cells = (np.arange(len(scores)), remaining.argmin(axis=1))
        selected[cells], remaining[cells] = True, np.inf
    return np.nonzero(selected & (scores < np.inf))


def _find_nearest_candidates(
    left: pa.Table, right: pa.Table, is_diagonal: bool, measure: Measure, count: int
) -> pa.Table:
    left_ids, right_ids, is_valid_pair, totals = measure_blocks(
        left, right, {"terms": measure}, is_diagonal
    )
    terms = np.where(is_valid_pair, totals["terms"], np.inf)
    directions = (
        [(left_ids, right_ids, terms)]
        if is_diagonal
        else [(left_ids, right_ids, terms), (right_ids, left_ids, terms.T)]
    )
    candidates = []
    for entities, neighbors, scores in directions:
        rows, columns = _smallest_k_per_row(scores, count)
        top_k = {
            "entity": entities.take(rows),
            "neighbor": neighbors.take(columns),
            "terms": scores[rows, columns],
        }
        candidates.append(pa.table(top_k))
    return pa.concat_tables(candidates)


def tile_leaders(tile: pa.Table, measure: Measure, count: int) -> pa.Table:
    """Return each ``entity``'s ``count`` nearest neighbors in the tile's other block, by lowest ``terms``.

    The tile's rows are the series of the blocks ``low`` and ``high``, which may be the same block.
    """
    left, right = (
        _explode_points(tile.filter(pc.equal(tile["block"], tile[side])))
        for side in ("low", "high")
    )
    return _find_nearest_candidates(
        left, right, tile["low"][0] == tile["high"][0], measure, count
    )


class _Block(NamedTuple):
    number: int
    reach: range
    points: pa.Table


def _iter_blocks(bands: pa.Table, side: str) -> Iterator[_Block]:
    for block_id in pc.unique(
        bands["block"].filter(pc.equal(bands["band"], bands[side]))
    ).to_pylist():
        series = bands.filter(pc.equal(bands["block"], block_id))
        search_range = range(series["first"][0].as_py(), series["final"][0].as_py() + 1)
        yield _Block(block_id, search_range, _explode_points(series))


def _keep_top_k(candidates: pa.Table, count: int) -> pa.Table:
    candidates = candidates.sort_by(
        [(name, "ascending") for name in ("entity", "terms", "neighbor")]
    )
    entity_idx = (
        candidates["entity"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    return candidates.filter(
        np.arange(len(entity_idx)) - np.searchsorted(entity_idx, entity_idx) < count
    )


def band_leaders(bands: pa.Table, measure: Measure, count: int) -> pa.Table:
    """Return the nearest neighbors over pairs of distinct blocks, one from band ``low`` and one from ``high``.

    Blocks are compared if either is in the other's ``first`` to ``final`` range, one tile at a time.
    """
    is_same_band = bands["low"][0] == bands["high"][0]
    left_blocks = list(_iter_blocks(bands, "low"))
    right_blocks = left_blocks if is_same_band else list(_iter_blocks(bands, "high"))
    top_k = []
    for i, left in enumerate(left_blocks):
        candidates = [
            _find_nearest_candidates(left.points, right.points, False, measure, count)
            for right in (right_blocks[:i] if is_same_band else right_blocks)
            if right.number in left.reach or left.number in right.reach
        ]
        if candidates:
            top_k = [
                _keep_top_k(
                    pa.concat_tables(top_k + candidates).combine_chunks(), count
                )
            ]
    return pa.concat_tables(top_k)
