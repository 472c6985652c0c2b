"""Stored hourly series, updated from either precomputed means or raw on-time files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormkin.operators.flights import endpoint_observations
from stormkin.operators.ranking import last_per_key
from stormkin.operators.series import hourly_totals, means_of
from stormkin.schemas import DOUBLE, HOUR_TYPES, LONG, SERIES_KEY, TEXT, build_schema
from stormkin.sources.flight_files import read_flights
from stormkin.sources.paths import SharedPath
from stormkin.sources.store import Store, Table
from stormkin.sources.tables import literal_table

# Shard by month: a batch usually covers only a few months, so only those shards are rewritten.
_BY_MONTH = "flight_year * 12L + flight_month"

STORED_SERIES = Table(
    "series",
    build_schema(**HOUR_TYPES, airport=TEXT, mean_delay=DOUBLE, line_no=LONG),
    _BY_MONTH,
)
HOURLY_TOTALS = Table(
    "hourly_totals",
    build_schema(**HOUR_TYPES, airport=TEXT, observations=LONG, total_delay=DOUBLE),
    _BY_MONTH,
)
LOADED_FILES = Table("loaded_files", build_schema(file_name=TEXT))


def keep_latest(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge stored and new rows, keeping the row with the highest ``line_no`` per hour and airport."""
    return last_per_key(stored.unionByName(rows.select(*stored.columns)), SERIES_KEY)


def add_totals(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Sum stored and new totals per hour and airport."""
    sums = [F.sum(name).alias(name) for name in ("observations", "total_delay")]
    return stored.unionByName(totals).groupBy(*SERIES_KEY).agg(*sums)


def upsert_series(batch: DataFrame, folder: str) -> None:
    """Upsert numbered series rows into the series stored in ``folder``.

    The row with the highest ``line_no`` across all batches is kept, so upserts are idempotent
    and independent of batch order.
    """
    store = Store(batch.sparkSession, folder)
    store.merge(STORED_SERIES, batch, keep_latest)
    store.commit()


def read_stored_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read the upserted series, including the source ``line_no`` of each value."""
    return Store(spark, folder).read(STORED_SERIES)


def load_delivery(spark: SparkSession, delivery: str, folder: str) -> list[str]:
    """Incrementally load raw files into the stored hourly means, reading only new files.

    Files and subfolders of part files are deduplicated by name, so each is loaded exactly once.
    Names are committed atomically with their flights, so an interrupted load can be retried.
    Late-arriving flights update the means of stored hours. Returns the newly loaded names.
    """
    store = Store(spark, folder)
    inbox = SharedPath(spark, delivery)
    delivered_files = literal_table(
        spark, LOADED_FILES.schema, zip(inbox.child_names())
    )
    new_files = delivered_files.join(store.read(LOADED_FILES), "file_name", "left_anti")
    file_names = sorted(row["file_name"] for row in new_files.collect())
    if file_names:
        flights = read_flights(
            spark, [inbox.literal_child(name) for name in file_names]
        )
        store.merge(
            HOURLY_TOTALS, hourly_totals(endpoint_observations(flights)), add_totals
        )
        store.append(
            LOADED_FILES, literal_table(spark, LOADED_FILES.schema, zip(file_names))
        )
        store.compact(LOADED_FILES)
        store.commit()
    return file_names


def read_stored_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``observations`` and ``mean_delay`` per hour and airport, over all flights loaded so far."""
    return means_of(Store(spark, folder).read(HOURLY_TOTALS))
