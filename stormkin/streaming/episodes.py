"""Incrementally sessionize each airport's weather-delayed departures into episodes."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor
from pyspark.sql.streaming import StreamingQuery

from stormkin.functions.calendar import timestamp_from_hhmm, valid_flight_date
from stormkin.operators.flights import cast_flight_fields
from stormkin.schemas import CLOCK, DOUBLE, INT, LONG, TEXT, build_schema
from stormkin.sources.store import Store, Table
from stormkin.streaming.plumbing import write_stream_to_store

EPISODE_GAP_MINUTES = 180

_MONTH_INDEX_SQL = "(year({0}) * 12 + month({0}))".format

EPISODES = Table(
    "episodes",
    build_schema(
        airport=TEXT,
        first_time=CLOCK,
        last_time=CLOCK,
        departures=LONG,
        total_delay=DOUBLE,
    ),
    _MONTH_INDEX_SQL("first_time"),
)
# Episodes are sharded by start month but may merge with departures from other months. This small
# index maps each ``month`` to the start months of the episodes that its departures could affect.
EPISODE_MONTHS = Table("episode_months", build_schema(first_time=CLOCK, month=INT))


def _epoch_minutes(time_column: str) -> Column:
    return expr(
        f"timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01 00:00:00', {time_column})"
    )


def _aggregate_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate to one interval per airport and ``group_key`` value."""
    return (
        intervals.withColumn("group", group_key)
        .groupBy("airport", "group")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("departures").alias("departures"),
            F.sum("total_delay").alias("total_delay"),
        )
        .drop("group")
    )


def delayed_departures(records: DataFrame) -> DataFrame:
    """Return one interval per delayed departure, with null bounds if its date or time is invalid."""
    delayed = cast_flight_fields(records).filter(col("weather_delay") > 0)
    timestamped = delayed.withColumn(
        "time", timestamp_from_hhmm(valid_flight_date(), col("crs_dep_time"))
    )
    return timestamped.selectExpr(
        "origin AS airport",
        "time AS first_time",
        "time AS last_time",
        "1 AS departures",
        "weather_delay AS total_delay",
    )


def merge_intervals(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each airport's intervals that overlap or are at most ``gap_minutes`` apart."""
    airport_window = Window.partitionBy("airport").orderBy("first_time", "last_time")
    prev_max_end = F.max(_epoch_minutes("last_time")).over(
        airport_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", _epoch_minutes("first_time") - prev_max_end > gap_minutes
    )
    return _aggregate_intervals(flagged, count_if("opens").over(airport_window))


def _get_affected_months(intervals: DataFrame, margin_minutes: int = 0) -> DataFrame:
    """Return distinct pairs of an interval's start month and each ``month`` it spans, margin included."""
    margin = f"INTERVAL {margin_minutes} MINUTES"
    months = f"sequence({_MONTH_INDEX_SQL(f'first_time - {margin}')}, {_MONTH_INDEX_SQL(f'last_time + {margin}')})"
    return intervals.selectExpr(
        "CAST(trunc(first_time, 'month') AS TIMESTAMP_NTZ) AS first_time",
        f"explode({months}) AS month",
    ).distinct()


def _update_episodes(store: Store, departures: DataFrame, gap_minutes: int) -> None:
    """Merge a batch of departures into the stored episodes."""
    # Departures in the same gap-sized time bucket belong to one episode, so even a hub's departures
    # are pre-aggregated to a few rows per day before the shuffle.
    intervals = _aggregate_intervals(
        departures, floor(_epoch_minutes("first_time") / gap_minutes)
    )
    intervals, shards = store.locate(EPISODES, intervals.dropna(subset=["first_time"]))
    if store.holds(EPISODES):
        affected_months = store.read(EPISODE_MONTHS).join(
            _get_affected_months(intervals), "month", "left_semi"
        )
        shards |= store.shards_of(EPISODES, affected_months)
    episodes = merge_intervals(
        store.read(EPISODES, shards).unionByName(intervals), gap_minutes
    )
    store.replace(EPISODES, episodes, shards)
    months = _get_affected_months(store.read(EPISODES, shards), gap_minutes)
    store.replace(EPISODE_MONTHS, store.read(EPISODE_MONTHS).union(months).distinct())


def track_episodes(
    records: DataFrame,
    folder: str,
    every: str | None = None,
    gap_minutes: int = EPISODE_GAP_MINUTES,
) -> StreamingQuery:
    """Maintain ``EPISODES``: sessions of delayed departures at most ``gap_minutes`` apart.

    Session windows would emit an episode only once a watermark closes it. Here open episodes are
    visible, and an arbitrarily late record can extend an episode or merge two.
    """
    return write_stream_to_store(
        delayed_departures(records),
        folder,
        partial(_update_episodes, gap_minutes=gap_minutes),
        every,
    )
