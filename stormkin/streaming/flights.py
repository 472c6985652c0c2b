"""Tables updated incrementally from a stream of flight records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    expr,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stormkin.functions.calendar import valid_flight_date
from stormkin.incremental.series import HOURLY_TOTALS, add_totals
from stormkin.operators.flights import (
    TYPED_FIELDS,
    explode_airport_codes,
    get_endpoints_with_hour,
    cast_flight_fields,
    filter_valid_flights,
)
from stormkin.operators.series import hourly_totals
from stormkin.schemas import (
    CLOCK,
    DAY,
    DOUBLE,
    FLIGHT_RECORDS_SCHEMA,
    INT,
    LONG,
    TEXT,
    build_schema,
)
from stormkin.side_tables import side_table
from stormkin.sources.store import Store, Table
from stormkin.streaming.plumbing import write_stream_to_store

CUTOFF_DAYS = 2

SEEN_AIRPORTS = Table(
    "seen_airports",
    build_schema(
        airport=TEXT, mentions=LONG, first_received=CLOCK, last_received=CLOCK
    ),
)
# A redelivered record is an exact duplicate with the same flight date, so a batch checks only IDs for its own dates.
SEEN_RECORDS = Table(
    "seen_records",
    build_schema(day_no=INT, record_id=LONG),
    "day_no",
    ("day_no", "record_id"),
)
# Dates are not validated, so the modulo keeps the day number in a bounded range.
_DAY_NO_SQL = (
    "CAST(pmod(flight_year * 372L + flight_month * 31L + flight_day, 65536) AS INT)"
)
DAILY_TOTALS = Table(
    "daily_totals",
    build_schema(
        flight_date=DAY, airport=TEXT, on_time=LONG, late=LONG, total_delay=DOUBLE
    ),
    "year(flight_date) * 12 + month(flight_date)",
)
LATE_RECORDS = Table("late_records", FLIGHT_RECORDS_SCHEMA)


def track_airports(
    records: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``SEEN_AIRPORTS``: each code's occurrence count and first and last received times."""
    airport_stats = (
        explode_airport_codes(records)
        .groupBy("airport")
        .agg(
            count("*").alias("mentions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        store.upsert(SEEN_AIRPORTS, batch_df, ["airport"])

    return write_stream_to_store(airport_stats, folder, process_batch, every)


def _merge_new_flights(store: Store, flights: DataFrame) -> None:
    # Batch deduplication partially aggregates before the shuffle; streaming deduplication would
    # send all duplicates of a record to one task.
    deduplicated = (
        filter_valid_flights(flights).distinct().withColumn("day_no", expr(_DAY_NO_SQL))
    )
    flights, shards = store.locate(SEEN_RECORDS, deduplicated)
    if store.holds(SEEN_RECORDS):
        days = flights.agg(collect_set("day_no")).first()[0]
        seen_ids = store.read(SEEN_RECORDS, shards).filter(col("day_no").isin(days))
        # Shuffle only the IDs to find redelivered records, which are usually few.
        duplicate_ids = flights.select("record_id").join(
            seen_ids, "record_id", "left_semi"
        )
        flights = flights.join(side_table(duplicate_ids), "record_id", "left_anti")
    store.append(SEEN_RECORDS, flights, shards)
    store.compact(SEEN_RECORDS)
    store.merge(
        HOURLY_TOTALS, hourly_totals(get_endpoints_with_hour(flights)), add_totals
    )


def track_hourly_delay(
    records: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly mean delays, deduplicating by ``record_id`` within and across batches."""
    flights = cast_flight_fields(records).select("record_id", *TYPED_FIELDS)
    return write_stream_to_store(flights, folder, _merge_new_flights, every)


def _merge_daily_totals(stored: DataFrame, totals: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("on_time", "late", "total_delay")]
    return stored.unionByName(totals).groupBy("flight_date", "airport").agg(*sums)


def track_daily_delay(
    records: DataFrame,
    folder: str,
    every: str | None = None,
    cutoff_days: int = CUTOFF_DAYS,
) -> StreamingQuery:
    """Maintain daily delay aggregates with a late-data cutoff ``cutoff_days`` after the flight date.

    Records received after the cutoff are counted separately and copied to ``LATE_RECORDS``. Lateness
    is based on the record's ``received_at``, not a watermark, so it is independent of batch boundaries.
    """
    is_late = coalesce(datediff("received_at", "flight_date") > cutoff_days, lit(False))

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        flights = cast_flight_fields(
            batch_df.withColumn("record", struct(*FLIGHT_RECORDS_SCHEMA.names))
        )
        flights = flights.withColumn("flight_date", valid_flight_date())
        totals = (
            get_endpoints_with_hour(flights)
            .groupBy("flight_date", "airport")
            .agg(
                count_if(~is_late).alias("on_time"),
                count_if(is_late).alias("late"),
                F.sum(when(~is_late, col("delay"))).alias("total_delay"),
            )
        )
        store.merge(
            DAILY_TOTALS, totals.dropna(subset=["flight_date"]), _merge_daily_totals
        )
        store.append(
            LATE_RECORDS,
            filter_valid_flights(flights.filter(is_late)).select("record.*"),
        )
        store.compact(LATE_RECORDS)

    return write_stream_to_store(records, folder, process_batch, every)


def read_daily_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed daily aggregates; ``mean_delay`` excludes late-arriving records."""
    totals = Store(spark, folder).read(DAILY_TOTALS)
    return totals.withColumn("mean_delay", try_divide("total_delay", "on_time")).drop(
        "total_delay"
    )
