"""Leading eigenvectors of a symmetric airport-by-airport matrix stored as one row per entry.

MLlib's decompositions hold whole vectors in one process and rank eigenvalues by magnitude, which
could select the negative eigenvalues of a non-Euclidean matrix. Here the vectors stay in a DataFrame
with one row per airport. Each iteration multiplies a block of them by the matrix (a join and a sum),
and only their fixed-size Gram matrix is collected to the driver to choose the next block. This is
the block Davidson method with thick restarts.

An airport's ``row`` holds its components of the basis vectors, starting with the all-ones vector,
followed by its components of their images under the matrix. On the driver, a vector is represented
by a column of coefficients over ``row``: its norm is computed from the ``gram`` matrix, and its
image is obtained by applying the same coefficients to the second half of ``row``.
"""

import itertools
import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from stormkin.kernels.arrays import lists_to_matrix
from stormkin.kernels.vectors import compute_linear_combinations, inner_products
from stormkin.scratch import checkpointed
from stormkin.side_tables import SideTable

log = logging.getLogger(__name__)

BLOCK_WIDTH = 32
# The solver has stalled if this many consecutive iterations fail to reduce the worst residual by 10%.
STALL_STEPS = 50
_BLOCKS_KEPT = 3
_GRAM_TASKS = 64
_INDEPENDENCE = 1e-9


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order and, per ``airport``, a ``vector`` of its unit eigenvector components."""

    values: list[float]
    vectors: DataFrame


def leading_eigenpairs(
    airports: SideTable,
    entries: DataFrame,
    count: int,
    tolerance: float,
    centred: bool = False,
) -> Eigenpairs:
    """Compute up to ``count`` eigenpairs with the largest eigenvalues, to a relative ``tolerance``.

    ``entries`` has ``airport``, ``neighbor`` and ``weight`` for both triangles of the matrix, with
    at least one row for each of ``airports``, and is scanned once per iteration. ``centred`` first
    subtracts the matrix's row and column means. Iterates until the tolerance is met, and raises
    ``ArithmeticError`` if convergence stalls rather than returning an inaccurate result.
    """
    codes = airports.rows.select("airport")
    empty_array = array().cast("array<double>")
    if not airports.count:
        return Eigenpairs([], codes.withColumn("vector", empty_array))
    width = max(BLOCK_WIDTH, 2 * count)
    random_exprs = ", ".join(
        f"xxhash64(airport, {column}) / 9e18" for column in range(1, width)
    )
    subspace = codes.withColumns(
        {
            "known": empty_array,
            "images": empty_array,
            "fresh": expr(f"array(1D, {random_exprs})"),
        }
    )
    best_excess, best_iteration = math.inf, 0
    for iteration in itertools.count(1):
        rows = checkpointed(_extend_basis(airports, entries, subspace, width))
        gram = _compute_gram_matrix(rows)
        values, vectors, residuals = _rayleigh_ritz(gram, centred)
        excess = (
            _compute_norms(gram, residuals)
            - _allowance(gram, values, vectors, tolerance)
        )[:count]
        log.info(
            "eigenvectors: %d of %d settled after step %d",
            (excess <= 0).sum(),
            len(excess),
            iteration,
        )
        if (excess <= 0).all():
            break
        if excess.max() < 0.9 * best_excess:
            best_excess = excess.max()
            best_iteration = iteration
        elif iteration - best_iteration >= STALL_STEPS:
            raise ArithmeticError(
                f"the eigenvectors have stalled short of the tolerance at step {iteration}"
            )
        # Restart from the all-ones vector and the leading Ritz vectors; their residuals form the next block.
        restart_basis = np.column_stack(
            [np.eye(len(gram), 1), vectors[:, : _BLOCKS_KEPT * width]]
        )
        next_block = residuals @ np.eye(len(values), width)
        subspace = _compute_linear_combinations(
            rows,
            known=restart_basis,
            images=_image_coefficients(restart_basis),
            fresh=next_block,
        )
    return Eigenpairs(
        values[:count].tolist(),
        checkpointed(_compute_linear_combinations(rows, vector=vectors[:, :count])),
    )


def _extend_basis(
    airports: SideTable, entries: DataFrame, subspace: DataFrame, width: int
) -> DataFrame:
    """Multiply the ``fresh`` block by the matrix and extend the ``known`` basis and its images."""
    sum_exprs = ", ".join(f"sum(weight * fresh[{column}])" for column in range(width))
    block = airports.bounding(
        subspace.selectExpr("airport AS neighbor", "fresh"), numbers=width
    )
    products = (
        entries.join(block, "neighbor")
        .groupBy("airport")
        .agg(expr(f"array({sum_exprs}) AS product"))
    )
    return products.join(subspace, "airport").selectExpr(
        "airport", "concat(known, fresh, images, product) AS row"
    )


def _compute_gram_matrix(rows: DataFrame) -> np.ndarray:
    """Compute the Gram matrix by summing partial results from a bounded number of partitions."""
    partial_grams = (
        rows.select("row")
        .coalesce(_GRAM_TASKS)
        .mapInArrow(inner_products, "gram ARRAY<DOUBLE>")
    )
    flat_gram = lists_to_matrix(partial_grams.toArrow()["gram"].combine_chunks()).sum(
        axis=0
    )
    return flat_gram.reshape(math.isqrt(len(flat_gram)), -1)


def _compute_linear_combinations(
    rows: DataFrame, **coefficients: np.ndarray
) -> DataFrame:
    """Apply each coefficient matrix to the rows, returning one array column per keyword argument."""
    schema = ", ".join(
        ["airport STRING", *(f"{name} ARRAY<DOUBLE>" for name in coefficients)]
    )
    return rows.mapInArrow(
        lambda batches: compute_linear_combinations(batches, coefficients), schema
    )


def _image_coefficients(coefficients: np.ndarray) -> np.ndarray:
    return np.roll(coefficients, len(coefficients) // 2, axis=0)


def _compute_norms(gram: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((coefficients * (gram @ coefficients)).sum(axis=0), 0))


def _allowance(
    gram: np.ndarray, values: np.ndarray, vectors: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the convergence threshold for each residual norm: the tolerance plus rounding error."""
    rounding_error = 1e-7 * _compute_norms(
        gram, _image_coefficients(vectors)
    ) + 1e-12 * np.abs(values).max(initial=0)
    return tolerance * np.abs(values) + rounding_error


def _orthonormalize(gram: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Orthonormalize a basis given as one coefficient column per vector, dropping numerically dependent directions."""
    norms = _compute_norms(gram, coefficients)
    is_nonzero = np.square(norms) > _INDEPENDENCE * gram.diagonal()[: len(norms)]
    unit_vectors = coefficients[:, is_nonzero] / norms[is_nonzero]
    eigenvalues, eigenvectors = np.linalg.eigh(unit_vectors.T @ gram @ unit_vectors)
    is_independent = eigenvalues > _INDEPENDENCE
    return (
        unit_vectors
        @ eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
    )


def _rayleigh_ritz(
    gram: np.ndarray, centred: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, with coefficients for their vectors and residuals."""
    centring = np.eye(len(gram))
    if centred:
        centring[0] -= gram[0] / gram[0, 0]
    basis = _orthonormalize(gram, centring[:, : len(gram) // 2])
    projected = basis.T @ gram @ _image_coefficients(basis)
    values, eigenvectors = np.linalg.eigh((projected + projected.T) / 2)
    values = values[::-1]
    ritz_vectors = basis @ eigenvectors[:, ::-1]
    return (
        values,
        ritz_vectors,
        centring @ _image_coefficients(ritz_vectors) - ritz_vectors * values,
    )
