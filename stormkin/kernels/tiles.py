"""Compare the two blocks of series that Spark has grouped into one tile."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stormkin.kernels.arrays import find_indices, sorted_distinct
from stormkin.kernels.measures import Measure, SeriesChunk

CHUNK_HOURS = 2048
POINT = ("entity", "hour", "value")


def pack(points: pa.Table) -> pa.Table:
    """Collect the three ``POINT`` columns into lists, grouping by all other columns."""
    keys = [name for name in points.column_names if name not in POINT]
    grouped = points.group_by(keys, use_threads=False).aggregate(
        [(name, "list") for name in POINT]
    )
    return pa.table(
        {name: grouped[name] for name in keys}
        | {name: grouped[f"{name}_list"] for name in POINT}
    )


def _unpack_points(packed: pa.Table) -> pa.Table:
    return pa.table({name: pc.list_flatten(packed[name]) for name in POINT})


def _iter_series_chunks(
    points: pa.Table, entities: pa.Array, hours: pa.Array
) -> Iterator[SeriesChunk]:
    points = points.filter(pc.is_valid(points["hour"]))
    rows = find_indices(points["hour"], hours)
    columns = find_indices(points["entity"], entities)
    values = points["value"].to_numpy()
    for start in range(0, len(hours), CHUNK_HOURS):
        shape = (min(CHUNK_HOURS, len(hours) - start), len(entities))
        chunk = SeriesChunk(np.zeros(shape), np.zeros(shape, dtype=bool))
        in_chunk = (rows >= start) & (rows < start + CHUNK_HOURS)
        cells = (rows[in_chunk] - start, columns[in_chunk])
        chunk.values[cells] = values[in_chunk]
        chunk.present[cells] = True
        yield chunk


def measure_blocks(
    left: pa.Table, right: pa.Table, measures: Mapping[str, Measure], is_diagonal: bool
) -> tuple[pa.Array, pa.Array, np.ndarray, dict[str, np.ndarray]]:
    """Return the sorted entities of two blocks of points, a mask of valid pairs, and a matrix per measure.

    A pair is valid if its entities differ and at least one of them has a value.
    """
    left_ids = sorted_distinct(left["entity"])
    right_ids = sorted_distinct(right["entity"])
    hours = sorted_distinct(left["hour"], right["hour"])
    is_valid_pair = np.zeros((len(left_ids), len(right_ids)), dtype=bool)
    totals = {name: np.zeros(is_valid_pair.shape) for name in measures}
    for left_chunk, right_chunk in zip(
        _iter_series_chunks(left, left_ids, hours),
        _iter_series_chunks(right, right_ids, hours),
    ):
        is_valid_pair |= left_chunk.present.any(axis=0)[
            :, None
        ] | right_chunk.present.any(axis=0)
        for name, measure in measures.items():
            totals[name] += measure(left_chunk, right_chunk)
    if is_diagonal:
        np.fill_diagonal(is_valid_pair, False)
    return left_ids, right_ids, is_valid_pair, totals


def compare_tile(
    packed: pa.Table, measures: Mapping[str, Measure], group_cols: Sequence[str]
) -> pa.Table:
    """Return one row for each pair in the tile where at least one entity has a value.

    A packed row's ``side`` is -1 for the left block, 1 for the right, and 0 for a block compared with itself.
    """
    left = _unpack_points(packed.filter(pc.less_equal(packed["side"], 0)))
    right = _unpack_points(packed.filter(pc.greater_equal(packed["side"], 0)))
    is_diagonal = packed["side"][0].as_py() == 0
    left_ids, right_ids, is_valid_pair, totals = measure_blocks(
        left, right, measures, is_diagonal
    )
    rows, columns = np.nonzero(np.triu(is_valid_pair) if is_diagonal else is_valid_pair)
    return pa.table(
        {
            **{name: pa.repeat(packed[name][0], len(rows)) for name in group_cols},
            "entity_a": left_ids.take(rows),
            "entity_b": right_ids.take(columns),
            **{name: total[rows, columns] for name, total in totals.items()},
        }
    )
