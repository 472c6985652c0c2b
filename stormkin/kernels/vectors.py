"""Small matrix products on batches of per-airport vectors."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from stormkin.kernels.arrays import matrix_to_lists, lists_to_matrix


def inner_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the flattened ``gram`` matrix of a partition's ``row`` vectors, or nothing if it is empty."""
    blocks = (lists_to_matrix(batch["row"]) for batch in batches if batch.num_rows)
    gram = sum(block.T @ block for block in blocks)
    if isinstance(gram, np.ndarray):
        yield pa.record_batch({"gram": matrix_to_lists(gram.reshape(1, -1))})


def compute_linear_combinations(
    batches: Iterable[pa.RecordBatch], coefficients: Mapping[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Multiply each ``airport``'s ``row`` vector by each coefficient matrix."""
    for batch in batches:
        if batch.num_rows:
            block = lists_to_matrix(batch["row"])
            columns = {
                name: matrix_to_lists(block @ matrix)
                for name, matrix in coefficients.items()
            }
            yield pa.record_batch({"airport": batch["airport"], **columns})
