"""Distance matrix operators. The matrix has one row per unordered pair, with ``airport_a < airport_b``.

There is no diagonal, and pairs may be missing. Clustering treats a missing pair as distance 0;
neighbour searches treat it as "not a neighbour". The matrix grows quadratically with the number of
airports, so no operator collects it to the driver.

Airports are selected with filters rather than joins. Spark pushes the predicates down through
:func:`get_latest_distances`, so filtered-out pairs are never shuffled.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    max_by,
    when,
)

from stormkin.operators.ranking import last_per_key, number_rows
from stormkin.operators.spread import explode_buckets, hash_bucket
from stormkin.schemas import PAIR_COLUMNS
from stormkin.scratch import materialize
from stormkin.session import get_parallelism
from stormkin.side_tables import SideTable, side_table

# Sized so that a tile of two blocks fills a few Parquet pages.
AIRPORTS_PER_BLOCK = 256

_MASK_BITS = 64
_UNTILED_BLOCKS = 32


def normalize_pair_order(pairs: DataFrame) -> DataFrame:
    """Reorder each pair so that ``airport_a`` holds the smaller code in byte order."""
    return pairs.withColumns(
        {"airport_a": least(*PAIR_COLUMNS), "airport_b": greatest(*PAIR_COLUMNS)}
    )


def canonicalize_pairs(pairs: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Put the smaller code first and drop self-pairs, preserving the original case."""
    airport_a, airport_b = map(col, PAIR_COLUMNS)
    if not ignore_case:
        return normalize_pair_order(pairs.filter(airport_a != airport_b))
    is_ordered = lower(airport_a) < lower(airport_b)
    return pairs.filter(lower(airport_a) != lower(airport_b)).withColumns(
        {
            "airport_a": when(is_ordered, airport_a).otherwise(airport_b),
            "airport_b": when(is_ordered, airport_b).otherwise(airport_a),
        }
    )


def get_latest_distances(df: DataFrame) -> DataFrame:
    """Deduplicate unordered pairs, keeping the latest distance by ``line_no`` and dropping self-pairs."""
    return last_per_key(canonicalize_pairs(df), PAIR_COLUMNS).select(
        *PAIR_COLUMNS, "distance"
    )


def get_latest_distances_ignore_case(df: DataFrame) -> DataFrame:
    """Like :func:`get_latest_distances`, but order pairs case-insensitively and count their ``versions``."""
    grouped = canonicalize_pairs(df, ignore_case=True).groupBy(*PAIR_COLUMNS)
    return grouped.agg(
        max_by("distance", "line_no").alias("distance"), count("*").alias("versions")
    )


def symmetrize_matrix(matrix: DataFrame) -> DataFrame:
    """Emit each pair in both directions, as ``airport`` and ``neighbor``, in a single scan."""
    format_struct = "named_struct('airport', {}, 'neighbor', {})".format
    return matrix.selectExpr(
        "*",
        f"inline(array({format_struct(*PAIR_COLUMNS)}, {format_struct(*PAIR_COLUMNS[::-1])}))",
    ).drop(*PAIR_COLUMNS)


def explode_pair_airports() -> Column:
    """Return an expression that explodes a pair into one row per ``airport``."""
    return explode(array(*PAIR_COLUMNS)).alias("airport")


def matrix_airports(matrix: DataFrame) -> DataFrame:
    """Return the distinct airports that have at least one distance."""
    return matrix.select(explode_pair_airports()).distinct()


def filter_within_radius(matrix: DataFrame, radius: float) -> DataFrame:
    """Keep the pairs whose distance is at most ``radius``."""
    return matrix.filter(col("distance") <= radius)


def get_radius_links(matrix: DataFrame, radius: float) -> DataFrame:
    """Return each ``airport`` with every ``neighbor`` within ``radius`` and their ``distance``.

    An airport's neighbours outside the radius collapse into one row of nulls. The result therefore
    includes every airport in the matrix, yet is small enough to persist for iterative jobs.
    """
    is_within_radius = col("distance") <= radius
    masked_cols = {
        name: when(is_within_radius, col(name)) for name in ("neighbor", "distance")
    }
    return symmetrize_matrix(matrix).withColumns(masked_cols).distinct()


def filter_pairs_involving(pairs: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Keep the pairs where either airport is in ``codes``."""
    return pairs.filter(col("airport_a").isin(*codes) | col("airport_b").isin(*codes))


def filter_pairs_among(pairs: DataFrame, airports: DataFrame) -> DataFrame:
    """Keep the pairs where both codes are in ``airports``."""
    codes = airports.select("airport")
    return pairs.filter(col("airport_a").isin(codes) & col("airport_b").isin(codes))


def prefilter_pairs(pairs: DataFrame, airports: SideTable) -> DataFrame:
    """Drop the pairs with neither code in ``airports``, unless doing so would require a shuffle."""
    if not airports.is_broadcast:
        return pairs
    codes = airports.for_join().select("airport")
    return pairs.filter(col("airport_a").isin(codes) | col("airport_b").isin(codes))


@dataclass(frozen=True)
class Tiling:
    """Storage layout for a large matrix: airports are hashed into ``blocks``, with one tile per block pair.

    Each task then reads few airports, so per-airport sums are mostly aggregated map-side, and a scan
    for specific airports skips the pages of all other tiles. A single block disables tiling.
    """

    blocks: int = 1

    @classmethod
    def of(cls, num_airports: int) -> "Tiling":
        num_blocks = math.ceil(num_airports / AIRPORTS_PER_BLOCK)
        return cls(num_blocks if num_blocks > _UNTILED_BLOCKS else 1)

    def lay_out(self, pairs: DataFrame) -> DataFrame:
        """Add ``low_block`` and ``high_block``, then repartition and sort the pairs by tile."""
        if self.blocks == 1:
            return pairs
        block_ids = [hash_bucket(self.blocks, name) for name in PAIR_COLUMNS]
        tile_cols = {"low_block": least(*block_ids), "high_block": greatest(*block_ids)}
        partitioned = pairs.withColumns(tile_cols).repartition(
            get_parallelism(pairs.sparkSession), *tile_cols
        )
        return partitioned.sortWithinPartitions(*tile_cols)

    def around(self, pairs: DataFrame, codes: Iterable[str]) -> DataFrame:
        """Filter the output of :meth:`lay_out` to the tiles that contain any of ``codes``."""
        if self.blocks == 1:
            return pairs
        block_ids = [hash_bucket(self.blocks, lit(code)) for code in codes]
        return pairs.filter(
            col("low_block").isin(block_ids) | col("high_block").isin(block_ids)
        )


def join_airport_attributes(
    pairs: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table keyed by ``airport`` to both sides of each pair, suffixing its columns with _a and _b."""
    for suffix in ("a", "b"):
        renamed = attributes.toDF(*[f"{name}_{suffix}" for name in attributes.columns])
        pairs = pairs.join(renamed, f"airport_{suffix}", how)
    return pairs


def lookup_distance(
    df: DataFrame,
    first_col: str,
    second_col: str,
    matrix: DataFrame,
    default: float | None = 0.0,
) -> DataFrame:
    """Add the ``distance`` between two airport columns (``default`` if missing) and an ``is_stored`` flag."""
    keyed = materialize(
        df.withColumns(
            {
                "airport_a": least(first_col, second_col),
                "airport_b": greatest(first_col, second_col),
            }
        )
    )
    submatrix = filter_pairs_among(matrix, side_table(matrix_airports(keyed)))
    return keyed.join(submatrix, list(PAIR_COLUMNS), "left").select(
        *df.columns,
        coalesce("distance", lit(default)).alias("distance"),
        col("distance").isNotNull().alias("is_stored"),
    )


def index_airports(df: DataFrame) -> SideTable:
    """Assign each distinct ``airport`` code a 1-based index, ``number``, in byte order."""
    return SideTable.of(
        number_rows(df.select("airport").distinct(), ["airport"], "number")
    )


def find_missing_pairs(airports: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the pairs of distinct airports that do not appear in ``pairs`` in either order."""
    return find_missing_pairs_indexed(index_airports(airports), pairs)


def find_missing_pairs_indexed(airport_index: SideTable, pairs: DataFrame) -> DataFrame:
    """Like :func:`find_missing_pairs`, but take the output of :func:`index_airports`.

    To avoid a cross join followed by an anti join, each stored pair sets a bit in a bitmask keyed by
    its first airport. Only the bitmasks are shuffled, and only their unset bits become rows.
    """
    stored_masks = join_airport_attributes(
        canonicalize_pairs(pairs), airport_index.for_join()
    ).selectExpr(
        "airport_a",
        f"number_b div {_MASK_BITS} AS mask_no",
        f"shiftleft(1L, number_b % {_MASK_BITS}) AS mask",
    )
    empty_masks = airport_index.rows.repartition(
        get_parallelism(pairs.sparkSession), "airport"
    ).selectExpr(
        "airport AS airport_a",
        f"explode(sequence(number div {_MASK_BITS}, {airport_index.count // _MASK_BITS})) AS mask_no",
        "0L AS mask",
    )
    masks = (
        stored_masks.unionByName(empty_masks)
        .groupBy("airport_a", "mask_no")
        .agg(bit_or("mask").alias("mask"))
    )
    unset_bits = (
        masks.filter("~mask != 0")
        .withColumn("bit", explode_buckets(_MASK_BITS))
        .filter("getbit(mask, bit) = 0")
    )
    return (
        unset_bits.selectExpr("airport_a", f"mask_no * {_MASK_BITS} + bit AS number")
        .join(
            airport_index.for_join().withColumnRenamed("airport", "airport_b"), "number"
        )
        .filter("airport_a < airport_b")
        .select(*PAIR_COLUMNS)
    )
