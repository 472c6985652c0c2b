"""Conversions between Arrow batches, Arrow columns and NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def map_in_chunks(
    batches: Iterable[pa.RecordBatch],
    func: Callable[[pa.Table], pa.Table],
    chunk_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Apply ``func`` to chunks of about ``chunk_rows`` rows; a smaller input forms a single chunk."""
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= chunk_rows:
            yield from func(pa.Table.from_batches(chunk)).to_batches()
            chunk, num_rows = [], 0
    if num_rows:
        yield from func(pa.Table.from_batches(chunk)).to_batches()


def sorted_distinct(*columns: pa.ChunkedArray) -> pa.Array:
    """Return the distinct non-null values of the columns, in Spark's sort order."""
    chunks = [chunk for column in columns for chunk in column.chunks]
    return pc.unique(pa.chunked_array(chunks, columns[0].type)).drop_null().sort()


def find_indices(column: pa.ChunkedArray, values: pa.Array) -> np.ndarray:
    """Return the index in ``values`` of each element of ``column``."""
    return pc.index_in(column, value_set=values).to_numpy()


def build_symmetric_matrix(
    pairs: pa.Table, codes: pa.Array, value_col: str
) -> np.ndarray:
    """Build a symmetric matrix of ``value_col`` indexed by ``codes``, with 0 for missing pairs."""
    idx_a = find_indices(pairs["airport_a"], codes)
    idx_b = find_indices(pairs["airport_b"], codes)
    matrix = np.zeros((len(codes), len(codes)))
    matrix[idx_a, idx_b] = matrix[idx_b, idx_a] = pairs[value_col].to_numpy()
    return matrix


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of numeric lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
