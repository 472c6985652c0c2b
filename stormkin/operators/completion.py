"""Distance matrix completion: estimate missing pairs from their common neighbors.

Joining each missing pair to its neighbors would shuffle one row per pair and airport. Instead, the
matrix is packed into dense tiles, and the missing pairs of two blocks are joined to two tiles at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct, when

from stormkin.functions.numbers import zero_if_null
from stormkin.kernels.detours import build_dense_tile, compute_two_hop_distances
from stormkin.operators.matrix import (
    find_missing_pairs_indexed,
    join_airport_attributes,
    matrix_airports,
    index_airports,
)
from stormkin.schemas import PAIR_COLUMNS
from stormkin.scratch import materialize

TILE_SIDE = 512


def estimate_missing_distances(matrix: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Return each missing pair's estimated ``distance``, its ``basis`` and its ``common_partners`` count.

    With no common neighbor, the distance is null (``unknown``). If most common neighbors are exactly
    equidistant from both airports, it is 0 (``alike``). Otherwise it is the shortest two-hop distance
    (``detour``). Only stored distances are used. The matrix is scanned three times.
    """
    airport_index = index_airports(matrix_airports(matrix))
    missing_pairs = materialize(
        join_airport_attributes(
            find_missing_pairs_indexed(airport_index, matrix), airport_index.for_join()
        )
    )
    symmetric_pairs = join_airport_attributes(
        matrix, airport_index.for_join()
    ).selectExpr(
        "stack(2, number_a, number_b, number_b, number_a) AS (own, partner)", "distance"
    )
    cells = symmetric_pairs.selectExpr(
        f"own div {side} AS block",
        f"partner div {side} AS via",
        f"own % {side} AS row",
        f"partner % {side} AS column",
        "distance",
    )
    tiles = materialize(
        cells.groupBy("block", "via").applyInArrow(
            lambda tile: build_dense_tile(tile, side),
            "block BIGINT, via BIGINT, tile BINARY",
        )
    )
    pair_keys = ["number_a", "number_b"]
    two_hop_stats = (
        missing_pairs.groupBy(
            expr(f"number_a div {side} AS block_a"),
            expr(f"number_b div {side} AS block_b"),
        )
        .agg(collect_list(struct(*pair_keys)).alias("pairs"))
        .join(tiles.toDF("block_a", "via", "tile_a").hint("merge"), "block_a")
        .join(tiles.toDF("block_b", "via", "tile_b").hint("merge"), ["block_b", "via"])
        .mapInArrow(
            lambda batches: compute_two_hop_distances(batches, side),
            "number_a BIGINT, number_b BIGINT, common BIGINT, equal BIGINT, least DOUBLE",
        )
        .groupBy(*pair_keys)
        .agg(
            F.sum("common").alias("common"),
            F.sum("equal").alias("equal"),
            F.min("least").alias("least"),
        )
    )
    common_count = zero_if_null("common")
    is_mostly_equidistant = 2 * col("equal") > col("common")
    return missing_pairs.join(two_hop_stats, pair_keys, "left").select(
        *PAIR_COLUMNS,
        common_count.alias("common_partners"),
        when(common_count == 0, "unknown")
        .when(is_mostly_equidistant, "alike")
        .otherwise("detour")
        .alias("basis"),
        when(is_mostly_equidistant, 0.0)
        .when(common_count > 0, col("least"))
        .alias("distance"),
    )
