"""Distance matrices updated incrementally from streams of raw flights or distance terms."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stormkin.incremental.matrix import add_flights
from stormkin.operators.distances import sum_pair_terms
from stormkin.schemas import DOUBLE, LONG, PAIR_COLUMNS, PAIR_TYPES, build_schema
from stormkin.sources.store import Store, Table
from stormkin.streaming.plumbing import write_stream_to_store

RUNNING_DISTANCES = Table(
    "running_distances",
    build_schema(**PAIR_TYPES, term_count=LONG, squared_sum=LONG, distance=DOUBLE),
    "xxhash64(airport_a)",
)


def track_matrix(
    flights: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the airport list, time series and distance matrix for all flights seen so far.

    All three are updated in one commit, so readers always see a complete matrix.
    """
    return write_stream_to_store(flights, folder, add_flights, every)


def track_term_sums(
    terms: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``RUNNING_DISTANCES`` from each pair's terms so far. Pairs are not canonicalized."""

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        store.upsert(RUNNING_DISTANCES, batch_df, PAIR_COLUMNS)

    return write_stream_to_store(sum_pair_terms(terms), folder, process_batch, every)
