"""Incremental maintenance of a stored distance matrix as its series changes.

Terms are integers, so a pair's sum can be updated exactly: subtract the old terms for the values that
a batch changes and add their new terms. Unaffected hours, and pairs of two unchanged airports, are
not recomputed.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt

from stormkin.incremental.series import (
    HOURLY_TOTALS,
    STORED_SERIES,
    add_totals,
    keep_latest,
)
from stormkin.kernels import measures
from stormkin.operators.distances import to_airport_pairs, compare_new_entities
from stormkin.operators.series import (
    compute_flight_totals,
    get_airport_points,
    means_of,
    filter_by_airports,
)
from stormkin.operators.spread import hash_bucket, bucket_pair_index
from stormkin.operators.tiles import compare_within
from stormkin.schemas import (
    HOUR_COLUMNS,
    LONG,
    PAIR_COLUMNS,
    PAIR_TYPES,
    SERIES_KEY,
    TEXT,
    build_schema,
)
from stormkin.scratch import materialize
from stormkin.side_tables import SideTable, airport_set, side_table
from stormkin.sources.store import Store, Table

_SUMS = {"squared_sum": measures.whole_terms, "non_zero": measures.value_count}


def _pair_shard_key(shards: int) -> Column:
    """Shard by matrix tile, using as many tiles as fit in ``shards``. An airport's pairs share one tile row."""
    num_buckets = (math.isqrt(8 * shards + 1) - 1) // 2
    return bucket_pair_index(
        *(hash_bucket(num_buckets, column) for column in PAIR_COLUMNS)
    )


LISTED_AIRPORTS = Table("airports", build_schema(airport=TEXT))

# ``non_zero`` counts the two airports' non-zero values; the pair's row is deleted when it reaches 0.
PAIR_SUMS = Table(
    "matrix",
    build_schema(**PAIR_TYPES, squared_sum=LONG, non_zero=LONG),
    _pair_shard_key,
)


def _to_signed_sums(sums: DataFrame, sign: Column | int = 1) -> DataFrame:
    return sums.select(
        *PAIR_COLUMNS,
        *[(col(name).cast("bigint") * sign).alias(name) for name in _SUMS]
    )


def _aggregate_net_sums(sums: DataFrame) -> DataFrame:
    """Aggregate sums by pair, dropping pairs whose sums both net to zero."""
    totals = sums.groupBy(*PAIR_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in _SUMS]
    )
    return totals.filter("squared_sum <> 0 OR non_zero <> 0")


def _compute_pair_deltas(
    before: DataFrame, after: DataFrame, airports: SideTable
) -> DataFrame:
    """Compute the change in each pair's sums when part of the series changes from ``before`` to ``after``."""
    old, new = (
        df.filter("mean_delay <> 0").select(*SERIES_KEY, "mean_delay")
        for df in (before, after)
    )
    row_counts = (
        filter_by_airports(old.union(new), airports).groupBy(*old.columns).count()
    )
    changes = materialize(row_counts.filter("count = 1"))
    changed_airports = airport_set(changes)
    changed_hours = side_table(changes.select(*HOUR_COLUMNS).distinct())
    unchanged_airports = SideTable.of(
        airports.rows.join(changed_airports.for_join(), "airport", "left_anti")
    )

    def get_signed_points(airport_subset: SideTable) -> DataFrame:
        old_points = get_airport_points(
            old.join(changed_hours, list(HOUR_COLUMNS), "left_semi"), airport_subset
        )
        new_points = get_airport_points(
            new.join(changed_hours, list(HOUR_COLUMNS), "left_semi"), airport_subset
        )
        return old_points.withColumn("sign", lit(-1)).union(
            new_points.withColumn("sign", lit(1))
        )

    sums = compare_new_entities(
        get_signed_points(changed_airports),
        get_signed_points(unchanged_airports),
        _SUMS,
        ["sign"],
    )
    return _aggregate_net_sums(_to_signed_sums(sums, col("sign")))


def _apply_incremental_update(
    store: Store,
    table: Table,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    to_series: Callable[[DataFrame], DataFrame],
    airports: DataFrame,
) -> None:
    """Merge ``updates`` into the series ``table``, register any new ``airports``, and update the matrix."""
    updates, shards = store.locate(table, updates)
    before = store.read(table, shards)
    store.replace(table, merge_fn(before, updates), shards)
    full_series = to_series(store.read(table))
    known_airports = SideTable.of(store.read(LISTED_AIRPORTS))
    new_airports = airport_set(
        airports.join(known_airports.for_join(), "airport", "left_anti")
    )

    new_points = get_airport_points(full_series, new_airports)
    if not known_airports.count:
        deltas = _to_signed_sums(to_airport_pairs(compare_within(new_points, _SUMS)))
    else:
        deltas = _compute_pair_deltas(
            to_series(before), to_series(store.read(table, shards)), known_airports
        )
        if new_airports.count:
            deltas = deltas.union(
                _to_signed_sums(
                    compare_new_entities(
                        new_points,
                        get_airport_points(full_series, known_airports),
                        _SUMS,
                    )
                )
            )
    store.merge(
        PAIR_SUMS,
        deltas,
        lambda stored, new: _aggregate_net_sums(stored.unionByName(new)),
    )
    if new_airports.count:
        store.append(LISTED_AIRPORTS, new_airports.rows)
        store.compact(LISTED_AIRPORTS)


def refresh_matrix(batch: DataFrame, airports: DataFrame, folder: str) -> None:
    """Upsert numbered series rows and update the matrix stored in ``folder``.

    The series and matrix are committed atomically, and replaying a batch is idempotent, so an
    interrupted refresh can be retried. ``airports`` may grow between batches; none is ever removed.
    """
    store = Store(batch.sparkSession, folder)
    _apply_incremental_update(
        store, STORED_SERIES, batch, keep_latest, lambda series: series, airports
    )
    store.commit()


def add_flights(store: Store, flights: DataFrame) -> None:
    """Add flights to a store's airport list, hourly totals and matrix, without committing."""
    flight_totals = compute_flight_totals(flights)
    _apply_incremental_update(
        store,
        HOURLY_TOTALS,
        flight_totals.totals,
        add_totals,
        means_of,
        flight_totals.airports,
    )


def read_refreshed_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``squared_sum`` and ``distance`` for each pair as of the last commit."""
    sums = Store(spark, folder).read(PAIR_SUMS)
    return sums.select(
        *PAIR_COLUMNS, "squared_sum", sqrt("squared_sum").alias("distance")
    )
