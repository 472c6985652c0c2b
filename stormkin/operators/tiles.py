"""Tiled pairwise comparison of many series, without generating a row per pair and hour.

A self-join on the hour would emit every pair for every hour. Instead, entities are hashed into
blocks and hours into slices, and Spark shuffles each *tile* (two blocks, one slice) to a task,
which sums over the tile's hours using dense arrays and emits each pair once. Blocks split skewed
hours and slices split skewed entities, so each task's input stays bounded.

The input is *points*: ``entity``, ``hour`` (any sortable key), ``value``, and the ``scope``
columns, which define groups that are compared independently. An entity has at most one value per
hour. A point with a null hour is a placeholder that includes its entity without adding any values.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    signum,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from stormkin.kernels.arrays import map_in_chunks
from stormkin.kernels.measures import Measure
from stormkin.kernels.tiles import POINT, compare_tile, pack
from stormkin.operators.spread import explode_buckets, hash_bucket, bucket_pair_index
from stormkin.scratch import materialize_with_metrics
from stormkin.session import get_parallelism
from stormkin.side_tables import SideTable

_TASKS_PER_CORE = 8
_POINTS_PER_CHUNK = 250_000


@dataclass(frozen=True)
class TileSize:
    """Size limits for one block of a tile."""

    least_entities: int = 64
    most_entities: int = 1024
    most_values: int = 1_000_000

    def blocks(self, entities: int, target_blocks: int) -> int:
        """Return the block count closest to ``target_blocks`` that satisfies the size limits."""
        min_blocks = math.ceil(entities / self.most_entities)
        return max(
            1, min_blocks, min(target_blocks, math.ceil(entities / self.least_entities))
        )

    def series_per_block(self, entities: int, longest: int, spark: SparkSession) -> int:
        """Return the number of series per block, for unsliced series of up to ``longest`` values."""
        balanced_size = math.ceil(
            entities / self.blocks(entities, get_parallelism(spark))
        )
        return max(1, min(balanced_size, self.most_values // longest))


TILE_SIZE = TileSize()


class SizeEstimate(NamedTuple):
    """Size of a points DataFrame: an upper bound on ``rows`` and an approximate count of ``entities``."""

    rows: int
    entities: int


def compare_within(
    points: DataFrame,
    measures: Mapping[str, Measure],
    scope: Sequence[str] = (),
    additive: bool = True,
    extent: SizeEstimate | None = None,
) -> DataFrame:
    """Compute the measures for each pair of distinct entities where at least one has a value.

    Returns the scope columns, ``entity_a < entity_b``, and one column per measure. Hours are sliced
    only if the measures are ``additive`` over them. The points are first materialized to estimate
    their size; pass ``extent`` to skip this when the size is known and they are cheap to rescan.
    """
    if extent is None:
        points, metrics = materialize_with_metrics(
            points, rows=count("*"), entities=approx_count_distinct("entity")
        )
        extent = SizeEstimate(**metrics)
    # b blocks form b * (b + 1) / 2 tiles; solve for the b that gives about one tile per core.
    target_blocks = (math.isqrt(8 * get_parallelism(points.sparkSession) + 1) - 1) // 2
    num_blocks = TILE_SIZE.blocks(extent.entities, target_blocks)

    points = points.withColumn("block", hash_bucket(num_blocks, "entity"))
    points, num_slices = _assign_slices(points, scope, extent.rows if additive else 0)
    own_block = col("block")
    other_block = col("other")
    tiled = (
        _pack_points(points)
        .withColumn("other", explode_buckets(num_blocks))
        .withColumns(
            {
                "tile": bucket_pair_index(own_block, other_block),
                "side": signum(own_block - other_block).cast("tinyint"),
            }
        )
    )
    pairs = _compare(
        tiled, measures, scope, num_blocks * (num_blocks + 1) // 2, num_slices
    )
    pair_cols = ("entity_a", "entity_b")
    return pairs.withColumns(
        {"entity_a": least(*pair_cols), "entity_b": greatest(*pair_cols)}
    )


def compare_between(
    left: DataFrame,
    right: DataFrame,
    measures: Mapping[str, Measure],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`compare_within`, with ``entity_a`` from ``left`` and ``entity_b`` from ``right``."""
    is_left = col("side") < 0
    points, metrics = materialize_with_metrics(
        left.withColumn("side", lit(-1)).unionByName(right.withColumn("side", lit(1))),
        rows=count("*"),
        lefts=approx_count_distinct(when(is_left, col("entity"))),
        rights=approx_count_distinct(when(~is_left, col("entity"))),
    )
    target_blocks = math.isqrt(get_parallelism(points.sparkSession))
    num_left_blocks, num_right_blocks = (
        TILE_SIZE.blocks(metrics[side], target_blocks) for side in ("lefts", "rights")
    )

    block = when(is_left, hash_bucket(num_left_blocks, "entity")).otherwise(
        hash_bucket(num_right_blocks, "entity")
    )
    points, num_slices = _assign_slices(
        points.withColumn("block", block), scope, metrics["rows"]
    )
    own_block = col("block")
    other_block = col("other")
    replicated = _pack_points(points).withColumn(
        "other",
        explode_buckets(when(is_left, num_right_blocks).otherwise(num_left_blocks)),
    )
    tile_id = when(is_left, own_block * num_right_blocks + other_block).otherwise(
        other_block * num_right_blocks + own_block
    )
    return _compare(
        replicated.withColumn("tile", tile_id),
        measures,
        scope,
        num_left_blocks * num_right_blocks,
        num_slices,
    )


def _assign_slices(
    points: DataFrame, scope: Sequence[str], rows: int
) -> tuple[DataFrame, int]:
    """Add ``slice``, hashing each scope's hours into enough slices for its largest block.

    Every entity gets a placeholder in every slice, so it is still compared with other entities in
    slices where it has no values.
    """
    if rows <= TILE_SIZE.most_values:
        return points.withColumn("slice", lit(0)), 1
    block_sizes = points.groupBy(*scope, "block").count()
    required_slices = ceil(F.max("count") / TILE_SIZE.most_values)
    slice_counts = SideTable.of(
        block_sizes.groupBy(*scope).agg(required_slices.alias("slices"))
    )
    max_slices = slice_counts.rows.agg(F.max("slices")).first()[0] or 1
    points = (
        points.join(slice_counts.for_join(), list(scope))
        if scope
        else points.withColumn("slices", lit(max_slices))
    )
    sliced_points = points.dropna(subset=["hour"]).withColumn(
        "slice", hash_bucket(col("slices"), "hour")
    )
    placeholders = (
        points.drop("hour", "value")
        .distinct()
        .withColumn("slice", explode_buckets(col("slices")))
    )
    return sliced_points.unionByName(placeholders, allowMissingColumns=True), max_slices


def _pack_points(points: DataFrame) -> DataFrame:
    """Pack each partition's points into arrays, one row per block and slice.

    Each point is replicated to every tile of its block, and arrays are much cheaper than individual
    rows to copy, shuffle and sort.
    """
    key_fields = [field for field in points.schema if field.name not in POINT]
    array_fields = [
        StructField(name, ArrayType(points.schema[name].dataType)) for name in POINT
    ]
    schema = StructType(key_fields + array_fields)
    return points.mapInArrow(
        lambda batches: map_in_chunks(batches, pack, _POINTS_PER_CHUNK), schema
    )


def _compare(
    placed: DataFrame,
    measures: Mapping[str, Measure],
    scope: Sequence[str],
    num_tiles: int,
    num_slices: int,
) -> DataFrame:
    """Shuffle each tile to a task, compute its measures, and sum each pair's results across slices."""
    parallelism = get_parallelism(placed.sparkSession)
    num_partitions = min(
        max(num_tiles * num_slices, parallelism if scope else 1),
        parallelism * _TASKS_PER_CORE,
    )
    cell_id = col("tile") * num_slices + col("slice")
    # Assign cells to partitions round-robin, since hashing so few keys would cause skew.
    partition_id = pmod(
        cell_id + (hash_bucket(num_partitions, *scope) if scope else 0),
        lit(num_partitions),
    ).cast("int")
    entity_type = placed.schema["entity"].dataType.elementType
    schema = StructType(
        [StructField(name, placed.schema[name].dataType) for name in scope]
        + [StructField("entity_a", entity_type), StructField("entity_b", entity_type)]
        + [StructField(name, DoubleType()) for name in measures]
    )
    partial_sums = (
        placed.select(
            partition_id.alias("task"), cell_id.alias("cell"), *scope, "side", *POINT
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task", "cell", *scope)
        .applyInArrow(lambda tile: compare_tile(tile, measures, scope), schema)
    )
    if num_slices == 1:
        return partial_sums
    totals = [F.sum(name).alias(name) for name in measures]
    return partial_sums.groupBy(*scope, "entity_a", "entity_b").agg(*totals)
