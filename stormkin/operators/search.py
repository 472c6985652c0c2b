"""K-nearest-neighbour search over series that avoids an all-pairs comparison.

Each entity's points are aggregated into one row. The rows are sorted so that likely neighbours are
adjacent, then split into blocks of bounded size. Only selected block pairs (*tiles*) are compared. A tile
holds complete series, so it emits only the top k neighbours of each. The input uses the points schema of
``operators.tiles``.

When a block must be compared with many others, blocks are assigned round-robin to *bands*, and one task
processes all tiles of a band pair. A series is then shuffled once per band instead of once per block.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from stormkin.kernels import measures
from stormkin.kernels.measures import Measure
from stormkin.kernels.nearest import band_leaders, tile_leaders
from stormkin.operators import tiles
from stormkin.operators.ranking import number_rows, top_per_group
from stormkin.operators.spread import explode_buckets
from stormkin.schemas import DOUBLE, build_schema
from stormkin.scratch import materialize, materialize_with_metrics
from stormkin.session import get_parallelism
from stormkin.side_tables import side_table

log = logging.getLogger(__name__)

_HASH_BITS = 24
# Prevents floating-point error from pruning a block that contains a tied neighbour.
_RADIUS_TOLERANCE = 1e-9
_BAND_PAIRS_PER_CORE = 6
_VALUES_PER_BAND = 4_000_000


@dataclass(frozen=True)
class NearestNeighborResult:
    """Result ``rows`` (``entity``, ``place``, ``neighbor``, ``distance``) and the number of pairs compared."""

    rows: DataFrame
    pairs_compared: int


class _NeighborSearch:
    """Multi-pass search for the ``count`` nearest neighbours of each complete series."""

    def __init__(self, points: DataFrame, count: int, measure: Measure):
        self.count = count
        self.measure = measure
        self.pairs_compared = 0
        self.series, metrics = materialize_with_metrics(
            points.groupBy("entity").agg(
                sort_array(collect_list(struct("hour", "value"))).alias("points"),
                sqrt(coalesce(F.sum(F.pow("value", 2)), lit(0.0))).alias("norm"),
            ),
            entities=F.count("*"),
            longest=F.max(size("points")),
            values=F.sum(size("points")),
        )
        self.entities = metrics["entities"]
        self.longest = metrics["longest"] or 1
        self.block_size = tiles.TILE_SIZE.series_per_block(
            self.entities, self.longest, points.sparkSession
        )
        self.blocks = -(-self.entities // self.block_size)
        target_band_pairs = (
            _BAND_PAIRS_PER_CORE * points.sparkSession.sparkContext.defaultParallelism
        )
        self.bands = max(
            math.isqrt(2 * target_band_pairs),
            math.ceil((metrics["values"] or 0) / _VALUES_PER_BAND),
        )

    def cut(self, sort_key: Column) -> DataFrame:
        """Assign each series a ``block`` in ``sort_key`` order; a hot key is split across blocks."""
        ranked = number_rows(
            self.series.withColumn("key", sort_key), ["key", "norm", "entity"], "block"
        )
        return ranked.drop("key").withColumn(
            "block", floor((col("block") - 1) / self.block_size)
        )

    def meet(
        self,
        assigned: DataFrame,
        num_tiles: int,
        previous_top_k: DataFrame | None = None,
        in_bands: bool = False,
    ) -> DataFrame:
        """Compare each series with its ``partner`` block or band and return the updated top k neighbours."""
        self.pairs_compared += num_tiles * self.block_size**2
        measure = self.measure
        count = self.count
        entity_type = self.series.schema["entity"].dataType
        pair_cols, kernel, num_partitions = (
            ("block", "partner"),
            tile_leaders,
            get_parallelism(assigned.sparkSession),
        )
        if in_bands:
            pair_cols, kernel = ("band", "partner"), band_leaders
            num_partitions = max(num_partitions, min(num_tiles, self.bands**2))
        tiled = assigned.withColumns(
            {"low": least(*pair_cols), "high": greatest(*pair_cols)}
        )
        candidates = (
            tiled.repartition(num_partitions, "low", "high")
            .groupBy("low", "high")
            .applyInArrow(
                lambda tile: kernel(tile, measure, count),
                build_schema(entity=entity_type, neighbor=entity_type, terms=DOUBLE),
            )
        )
        if previous_top_k is not None:
            candidates = candidates.union(previous_top_k.drop("place"))
        # A pair may repeat from an earlier pass; keeping 2 * count rows leaves enough after deduplication.
        candidates = (
            top_per_group(candidates, ["entity"], ["terms", "neighbor"], 2 * count)
            .drop("place")
            .distinct()
        )
        return materialize(
            top_per_group(candidates, ["entity"], ["terms", "neighbor"], count)
        )

    def first_look(self, norm_blocks: DataFrame) -> DataFrame:
        """Compare each block with itself and block 0, as the lowest-norm series are close to all sparse ones."""
        block = col("block")
        all_blocks = sequence(lit(0), lit(self.blocks - 1))
        partners = when(block == 0, all_blocks).otherwise(array(block, lit(0)))
        return self.meet(
            norm_blocks.withColumn("partner", explode(partners)),
            max(0, 2 * self.blocks - 1),
        )

    def complete(self, norm_blocks: DataFrame, top_k: DataFrame) -> DataFrame:
        """Refine the candidates from :meth:`first_look` into the exact nearest neighbours.

        The distance between two series is at least the difference of their norms, and truncation reduces
        ``terms`` by less than 1 per value. A series' current k-th neighbour therefore bounds the range of
        norms to search, and two blocks are compared only if one overlaps the other's search range.
        """
        if self.blocks < 3:
            return top_k
        kth_neighbors = top_k.filter(col("place") == self.count).select(
            "entity", "terms"
        )
        truncation_bound = (
            size("points") + self.longest if self.measure is measures.whole_terms else 0
        )
        radius = sqrt(
            coalesce("terms", lit(np.inf)) + truncation_bound
        ) + _RADIUS_TOLERANCE * col("norm")
        block_bounds = (
            norm_blocks.join(kth_neighbors, "entity", "left")
            .groupBy("block")
            .agg(
                F.min("norm"),
                F.max("norm"),
                F.min(col("norm") - radius),
                F.max(col("norm") + radius),
            )
        )
        # Only one row of four bounds per block is collected to the driver.
        block_ids, min_norms, max_norms, lower_bounds, upper_bounds = map(
            np.asarray, block_bounds.toArrow().sort_by("block").columns
        )
        first_blocks = np.searchsorted(
            max_norms * (1 + _RADIUS_TOLERANCE), lower_bounds
        )
        last_blocks = (
            np.searchsorted(min_norms * (1 - _RADIUS_TOLERANCE), upper_bounds, "right")
            - 1
        )
        search_ranges = norm_blocks.sparkSession.createDataFrame(
            pa.table({"own": block_ids, "first": first_blocks, "final": last_blocks})
        )
        block_pairs, metrics = materialize_with_metrics(
            search_ranges.select(
                "own", explode(sequence("first", "final")).alias("other")
            )
            .filter("own <> other AND own > 0 AND other > 0")
            .selectExpr("stack(2, own, other, other, own) AS (block, partner)")
            .distinct(),
            ends=F.count("*"),
        )
        partner_bands = block_pairs.groupBy("block").agg(
            collect_set(col("partner") % self.bands).alias("partner")
        )
        partner_bands = side_table(
            partner_bands.join(search_ranges.withColumnRenamed("own", "block"), "block")
        )
        banded = norm_blocks.join(partner_bands, "block").withColumn(
            "band", col("block") % self.bands
        )
        assigned = banded.withColumn("partner", explode("partner"))
        return self.meet(assigned, metrics["ends"] // 2, top_k, in_bands=True)

    def audit(self, norm_blocks: DataFrame, sample_size: int) -> DataFrame:
        """Compute the ground truth for a hash-based sample of ``sample_size`` series.

        ``limit`` is the largest ``terms`` among a series' exact neighbours, and ``wanted`` is their count.
        """
        sample = materialize(
            self.series.orderBy(xxhash64("entity"), "entity").limit(sample_size)
        )
        probes = sample.withColumn("block", lit(-1)).withColumn(
            "partner", explode_buckets(self.blocks)
        )
        unsampled = norm_blocks.join(
            broadcast(sample.select("entity")), "entity", "left_anti"
        )
        assigned = probes.union(
            sample.withColumns({"block": lit(-1), "partner": lit(-1)})
        )
        top_k = self.meet(assigned.union(unsampled.withColumn("partner", lit(-1))), 0)
        self.pairs_compared += sample_size * self.entities
        sample_top_k = top_k.join(
            broadcast(sample.select("entity")), "entity", "left_semi"
        )
        aggregates = (F.max("terms").alias("limit"), F.count("*").alias("wanted"))
        return materialize(sample_top_k.groupBy("entity").agg(*aggregates))

    def result(self, top_k: DataFrame) -> NearestNeighborResult:
        log.info(
            "nearest series: at most %d pairs of %d series compared",
            self.pairs_compared,
            self.entities,
        )
        neighbors = top_k.select(
            "entity", "place", "neighbor", sqrt("terms").alias("distance")
        )
        return NearestNeighborResult(neighbors, self.pairs_compared)


def find_nearest_series(
    points: DataFrame, count: int = 5, truncate: bool = True
) -> NearestNeighborResult:
    """Find each entity's exact ``count`` nearest neighbours, breaking ties by smaller entity.

    Series are blocked by norm, and block pairs that cannot contain a neighbour are pruned. Pruning improves
    as the norms vary more; equidistant series still require an all-pairs comparison.
    ``truncate=False`` ranks by true Euclidean distance, without truncating its terms to integers.
    """
    search = _NeighborSearch(
        points, count, measures.whole_terms if truncate else measures.squared_gaps
    )
    norm_blocks = search.cut(col("norm"))
    return search.result(search.complete(norm_blocks, search.first_look(norm_blocks)))


def _simhash(seed: int) -> Column:
    """Return the signs of a series' random projections (Charikar, 2002); similar shapes share long prefixes."""

    def project(bit: Column) -> Column:
        def add_signed_value(acc: Column, point: Column) -> Column:
            sign = 2 * getbit(xxhash64(lit(seed), point["hour"]), bit) - 1
            return acc + coalesce(sign * point["value"], lit(0.0))

        return aggregate("points", lit(0.0), add_signed_value)

    return transform(
        sequence(lit(0), lit(_HASH_BITS - 1)), lambda bit: project(bit) > 0
    )


def _estimate_recall(top_k: DataFrame, audited: DataFrame) -> float:
    is_hit = col("terms") <= col("limit") * (1 + _RADIUS_TOLERANCE)
    num_hits = top_k.join(broadcast(audited), "entity").filter(is_hit).count()
    return num_hits / (audited.agg(F.sum("wanted")).first()[0] or 1)


def find_approximate_nearest_series(
    points: DataFrame, count: int = 5, recall: float = 0.98, audited: int = 400
) -> NearestNeighborResult:
    """Find each entity's ``count`` approximate nearest neighbours by Euclidean distance, at a target ``recall``.

    Each pass generates candidates by sorting the series by a locality-sensitive hash and comparing only
    within blocks. Passes repeat until the recall, measured exactly on a sample of ``audited`` series,
    reaches the target. If that would cost more than an exact search, as with few series, this falls
    back to the exact search. The returned distances are always exact.
    """
    search = _NeighborSearch(points, count, measures.squared_gaps)
    norm_blocks = search.cut(col("norm"))
    top_k = search.first_look(norm_blocks)
    max_passes = (search.entities // 2 - audited) // search.block_size - 2
    ground_truth = search.audit(norm_blocks, audited) if max_passes > 0 else None
    for seed in range(max_passes):
        simhash_blocks = search.cut(_simhash(seed))
        top_k = search.meet(
            simhash_blocks.withColumn("partner", col("block")), search.blocks, top_k
        )
        if (
            _estimate_recall(top_k, ground_truth) >= recall
            and search.block_size > count
        ):
            return search.result(top_k)
    return search.result(search.complete(norm_blocks, top_k))
