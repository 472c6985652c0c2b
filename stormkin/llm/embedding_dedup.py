"""Near-duplicate detection for embeddings using exact cosine similarity and principal-axis pruning.

Rotating unit vectors onto their principal axes concentrates most of their norm in the leading
dimensions. Each tile (a pair of blocks) accumulates dot products a few dimensions at a time. The
remainder of a dot product is bounded by the product of the two suffix norms, so a pair is pruned as
soon as its upper bound falls below the threshold.

Identical vectors are deduplicated first. The distinct vectors are sorted by label and first coordinate
and split into equal-sized blocks, so a hot label is spread over many tasks and rare labels share one.
A block is compared only with itself and with later blocks of the same label whose first coordinates
are close enough to allow a match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    floor,
    forall,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from stormkin.kernels.graphs import stars
from stormkin.llm.frames import (
    Batches,
    build_and_materialize,
    sum_corpus_counts,
    deduplicate_by_id,
    salted_join,
)
from stormkin.operators.clustering.graphs import connected_components
from stormkin.operators.ranking import number_rows
from stormkin.scratch import materialize, materialize_with_metrics

BLOCK_VECTORS = 2048

# Tiles are processed in subtiles that fit in the CPU cache.
_SUBTILE_SIZE = 256
_PRUNING_STEPS = 4
# Rounding error in the rotation must never prune a pair whose exact cosine meets the threshold.
_BOUND_TOLERANCE = 1e-9


def _to_padded_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to zero-padded float64 rows, each scaled by a power of two so squares cannot overflow."""
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = vectors.flatten()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Return the eigenvectors of the second-moment matrix of the normalized ``vector`` column.

    The eigenvectors are returned as columns, in descending order of eigenvalue.
    """

    def accumulate_moments(moments: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            unit_vectors = _normalize_rows(
                _to_padded_matrix(batch["vector"], dimensions)
            )
            moments += (unit_vectors.T @ unit_vectors).ravel()

    moments = sum_corpus_counts(
        vectors.select("vector"), accumulate_moments, dimensions**2, np.float64
    )
    return np.ascontiguousarray(
        np.linalg.eigh(moments.reshape(dimensions, dimensions))[1][:, ::-1]
    )


@dataclass(frozen=True)
class RotatedBlock:
    """A block of vectors rotated onto the principal axes.

    ``rows`` holds the input vectors, ``steps`` the rotated unit vectors split into dimension ranges,
    and ``suffix_norms`` the norm of the dimensions remaining after each step.
    """

    rows: np.ndarray
    steps: list[np.ndarray]
    suffix_norms: list[np.ndarray]

    @classmethod
    def of(cls, rows: np.ndarray, axes: np.ndarray) -> RotatedBlock:
        rotated = _normalize_rows(rows) @ axes
        boundaries = np.unique(
            np.linspace(0, len(axes), _PRUNING_STEPS + 1).astype(int)
        )
        steps = [
            np.ascontiguousarray(rotated[:, start:end])
            for start, end in pairwise(boundaries)
        ]
        return cls(
            rows,
            steps,
            [np.linalg.norm(rotated[:, end:], axis=1) for end in boundaries[1:]],
        )

    def links(
        self,
        left_idx: np.ndarray,
        right_idx: np.ndarray,
        pair_mask: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the pairs in ``pair_mask`` whose cosine similarity meets the threshold."""
        partial_dots = np.zeros(pair_mask.shape)
        for step, suffix_norm in zip(self.steps, self.suffix_norms):
            partial_dots += step[left_idx] @ step[right_idx].T
            pair_mask = pair_mask & (
                partial_dots + np.outer(suffix_norm[left_idx], suffix_norm[right_idx])
                >= threshold - _BOUND_TOLERANCE
            )
            row_mask = pair_mask.any(axis=1)
            column_mask = pair_mask.any(axis=0)
            left_idx = left_idx[row_mask]
            right_idx = right_idx[column_mask]
            if not len(left_idx):
                return left_idx, right_idx
            partial_dots = partial_dots[row_mask][:, column_mask]
            pair_mask = pair_mask[row_mask][:, column_mask]
        left = self.rows[left_idx]
        right = self.rows[right_idx]
        norms = np.sqrt(
            np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1))
        )
        left_matches, right_matches = np.nonzero(
            pair_mask & (left @ right.T / norms >= threshold)
        )
        return left_idx[left_matches], right_idx[right_matches]


def _compare_tile(
    left: pa.Array, right: pa.Array, axes: np.ndarray, threshold: float
) -> pa.Table:
    """Return each matched vector's link count and the minimum id of its component within the tile."""
    members = pa.concat_arrays([left, right])
    ids = members.field("vec_id").to_numpy()
    copy_counts = members.field("copies").to_numpy()
    rank = members.field("rank").to_numpy()
    group = members.field("group").dictionary_encode().indices.to_numpy()
    block = RotatedBlock.of(_to_padded_matrix(members.field("vector"), len(axes)), axes)
    link_counts = np.zeros(len(ids), dtype=np.int64)
    forests = [pa.table({"node_a": ids[:0], "node_b": ids[:0]})]
    for left_idx in np.split(
        np.arange(len(left)), range(_SUBTILE_SIZE, len(left), _SUBTILE_SIZE)
    ):
        for right_idx in np.split(
            np.arange(len(left), len(ids)),
            range(_SUBTILE_SIZE, len(right), _SUBTILE_SIZE),
        ):
            pair_mask = np.equal.outer(
                group[left_idx], group[right_idx]
            ) & np.less.outer(rank[left_idx], rank[right_idx])
            if not pair_mask.any():
                continue
            left_matches, right_matches = block.links(
                left_idx, right_idx, pair_mask, threshold
            )
            if len(left_matches):
                np.add.at(link_counts, left_matches, copy_counts[right_matches])
                np.add.at(link_counts, right_matches, copy_counts[left_matches])
                forests.append(
                    stars(
                        pa.table(
                            {"node_a": ids[left_matches], "node_b": ids[right_matches]}
                        )
                    )
                )
    forest = stars(pa.concat_tables(forests))
    linked_ids = pa.array(ids[link_counts > 0])
    root_ids = pc.coalesce(
        forest["node_a"].take(pc.index_in(linked_ids, forest["node_b"])), linked_ids
    )
    return pa.table(
        {"vec_id": linked_ids, "links": link_counts[link_counts > 0], "least": root_ids}
    )


def _build_blocks(
    distinct_vectors: DataFrame, axes: np.ndarray, block_vectors: int
) -> DataFrame:
    """Return one row per ``block``, with its ``members`` and their min and max (group, first coordinate)."""

    @arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _normalize_rows(_to_padded_matrix(vectors, len(axes))) @ axes[:, 0]
        )

    projected = distinct_vectors.withColumn("lead", project_onto_first_axis("vector"))
    ranked = number_rows(projected, ["group", "lead", "vec_id"], "rank")
    member = struct("rank", "vec_id", "group", "copies", "vector")
    blocks = ranked.groupBy(
        floor((col("rank") - 1) / block_vectors).alias("block")
    ).agg(
        sort_array(collect_list(member)).alias("members"),
        F.min(struct("group", "lead")).alias("head"),
        F.max(struct("group", "lead")).alias("tail"),
    )
    return materialize(blocks)


def _tiles(blocks: DataFrame, threshold: float) -> DataFrame:
    """Pair each block (``left``) with itself and every later block close enough to match (``right``)."""
    max_distance = math.sqrt(2 - 2 * threshold + _BOUND_TOLERANCE)
    lower_bounds = blocks.select("head.*", "block", lit(False).alias("is_tail"))
    upper_bounds = blocks.select(
        "tail.group", col("tail.lead") + max_distance, "block", lit(True)
    )
    last_block = F.max("block").over(Window.partitionBy("group").orderBy("lead"))
    block_ranges = (
        lower_bounds.union(upper_bounds)
        .withColumn("farthest", last_block)
        .filter("is_tail")
        .select("block", "farthest")
    )
    left_blocks = block_ranges.join(blocks, "block").select(
        col("members").alias("left"),
        explode(sequence("block", "farthest")).alias("block"),
    )
    return left_blocks.join(blocks.hint("merge"), "block").select(
        "left", col("members").alias("right")
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _compute_components(
    rows: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    rows = deduplicate_by_id(rows, "vec_id", "vector")
    valid_rows = rows.filter(col("label").isNotNull() & _is_valid_vector(col("vector")))
    keyed = valid_rows.select(
        "vec_id", concat_ws(":", size("vector"), "label").alias("group"), "vector"
    )
    # Two differently seeded hashes make a 128-bit digest.
    hashes = [xxhash64(lit(seed), "group", "vector") for seed in (1, 2)]
    keyed = keyed.withColumn("digest", array(*hashes))
    duplicate_groups = keyed.groupBy("digest", "group", "vector")
    distinct_vectors, metrics = materialize_with_metrics(
        duplicate_groups.agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        ),
        dimensions=F.max(size("vector")),
    )
    axes = compute_principal_axes(distinct_vectors, metrics["dimensions"] or 1)

    def compare_tiles(batches: Batches) -> Batches:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield from _compare_tile(
                    left.values, right.values, axes, threshold
                ).to_batches()

    tiles = _tiles(_build_blocks(distinct_vectors, axes, block_vectors), threshold)
    matches = materialize(
        tiles.mapInArrow(compare_tiles, "vec_id long, links long, least long")
    )
    components = connected_components(
        matches.filter("least <> vec_id").select("least", "vec_id")
    )
    digest_results = (
        distinct_vectors.join(
            matches.groupBy("vec_id").agg(F.sum("links").alias("links")),
            "vec_id",
            "left",
        )
        .join(components.toDF("least", "vec_id"), "vec_id", "left")
        .select(
            "digest",
            coalesce("links", lit(0)) + col("copies") - 1,
            coalesce("least", "vec_id"),
        )
        .toDF("digest", "links", "least")
    )
    vector_results = salted_join(
        keyed.select("digest", "vec_id"), digest_results, "digest", "vec_id"
    )
    component_id = coalesce("least", "vec_id")
    return (
        rows.select("vec_id")
        .join(vector_results, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
    )


def find_cosine_components(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Find connected components of vectors linked by a cosine similarity of at least ``threshold``.

    Similarity is computed in double precision. Returns one row per vector with ``vec_id``, ``n_links``
    (the number of direct neighbors), ``component_id`` (the minimum id in its component) and ``kept``
    (whether it has that minimum id). If ``label_col`` is set, only vectors with the same label are compared.

    A vector is never linked if it is null, empty or all zeros, contains a null or non-finite value, or
    has a null label. Vectors of different lengths never match, and identical valid vectors always do.
    Rows with a null id are dropped, duplicate ids keep the row with the greatest vector, other columns
    are ignored, and empty input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie in [-1, 1]")
    label = col(label_col).cast("string") if label_col else lit("")
    rows = vectors.select(col(id_col).cast("long"), vector_col, label).toDF(
        "vec_id", "vector", "label"
    )
    return build_and_materialize(
        vectors.sparkSession,
        lambda: _compute_components(rows, threshold, block_vectors),
    )
