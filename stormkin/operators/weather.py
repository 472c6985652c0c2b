"""Delay event detection, anomaly scoring and alternate ranking across similar or nearby airports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    min_by,
    percentile,
    shiftleft,
    sqrt,
    try_divide,
    when,
)

from stormkin.functions.calendar import epoch_hour
from stormkin.functions.numbers import zero_if_null, zero_if_within
from stormkin.kernels import measures
from stormkin.operators.clustering.graphs import connected_components
from stormkin.operators.matrix import (
    filter_pairs_among,
    join_airport_attributes,
    symmetrize_matrix,
    index_airports,
    filter_within_radius,
)
from stormkin.operators.ranking import top_per_group
from stormkin.operators.series import to_points
from stormkin.operators.tiles import compare_between
from stormkin.schemas import DEFAULT_RADIUS, HOUR_COLUMNS, SERIES_KEY
from stormkin.scratch import materialize
from stormkin.session import get_parallelism
from stormkin.side_tables import SideTable, airport_set, side_table

# Three times the RMS residual, plus a tolerance so that rounding error cannot flag a score of exactly 3.
ANOMALY_THRESHOLD = 3.000000001

_AIRPORT_BITS = 32


def _build_adjacency_edges(cells: DataFrame, links: SideTable) -> DataFrame:
    """Build edges from each cell to its adjacent cells in the same hour and the next.

    Each cell joins to a single row listing an hour's delayed airports, so only actual edges are generated.
    """
    adjacency_lists = links.bounding(
        links.rows.groupBy("number").agg(collect_list("other").alias("near")), numbers=0
    )
    delayed_by_hour = cells.groupBy(col("hour").alias("then")).agg(
        collect_list("number").alias("delayed")
    )
    delayed_neighbors = array_intersect(
        array_append(coalesce("near", array()), col("number")), "delayed"
    )
    return (
        cells.select(
            "cell", "number", explode(array("hour", col("hour") + 1)).alias("then")
        )
        .join(delayed_by_hour.hint("merge"), "then")
        .join(adjacency_lists, "number", "left")
        .select("cell", "then", explode(delayed_neighbors).alias("other"))
        .select("cell", _cell_id("then", "other"))
    )


def _cell_id(hour_col: str, airport_index_col: str) -> Column:
    return shiftleft(col(hour_col).cast("bigint"), _AIRPORT_BITS) + col(
        airport_index_col
    )


def detect_delay_events(
    series: DataFrame, matrix: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Detect weather events as connected components of delayed airport-hours (*cells*).

    Two cells are adjacent if they are at most an hour apart, at the same airport or at two within ``radius``.
    Returns each event's ``first_time``, ``first_airport`` (the smallest code at that time), ``last_time``,
    ``airports``, ``cells`` and ``total_delay``. Only valid dates and hours 0 to 23 are included.
    """
    delays = series.filter(col("mean_delay") > 0).select(
        "airport", epoch_hour().alias("hour"), "mean_delay"
    )
    delays = materialize(delays.dropna())
    airport_index = index_airports(delays)
    cells = delays.join(airport_index.for_join(), "airport").withColumn(
        "cell", _cell_id("hour", "number")
    )
    neighbor_pairs = join_airport_attributes(
        filter_within_radius(
            filter_pairs_among(matrix, airport_index.for_join()), radius
        ),
        airport_index.for_join(),
    )
    symmetrize_expr = (
        "stack(2, number_a, number_b, number_b, number_a) AS (number, other)"
    )
    links = SideTable.of(neighbor_pairs.selectExpr(symmetrize_expr))
    event_labels = connected_components(_build_adjacency_edges(cells, links)).toDF(
        "event", "cell"
    )

    def hour_to_timestamp(hour_expr: str) -> Column:
        return expr(
            f"timestampadd(HOUR, {hour_expr}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
        )

    # Force a sort-merge join: the labels grow with the series, so never broadcast them even if their files are small.
    labelled = cells.join(event_labels.hint("merge"), "cell", "left")
    grouped = labelled.groupBy(coalesce("event", "cell").alias("event"))
    return grouped.agg(
        hour_to_timestamp("min(hour)").alias("first_time"),
        min_by("airport", "cell").alias("first_airport"),
        hour_to_timestamp("max(hour)").alias("last_time"),
        count_distinct("number").alias("airports"),
        F.count("*").alias("cells"),
        F.sum("mean_delay").alias("total_delay"),
    ).drop("event")


def score_delay_anomalies(
    series: DataFrame, matrix: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Score each hourly delay against the median of its ``peers``: same-hour rows of airports within ``radius``.

    ``score`` is the residual from that median (``expected_delay``) divided by the airport's RMS residual.
    Rows without a peer are dropped. The series is repartitioned by hour before joining the links, so if
    the links can be broadcast, the per-peer rows are never shuffled.
    """
    series = materialize(series)
    airports = airport_set(series)
    peer_links = symmetrize_matrix(
        filter_within_radius(filter_pairs_among(matrix, airports.for_join()), radius)
    ).select("airport", "neighbor")
    links = side_table(peer_links.union(airports.rows.select("airport", "airport")))
    is_own, delay = col("is_own"), col("delay")
    peer_stats = materialize(
        series.withColumnsRenamed({"airport": "neighbor", "mean_delay": "delay"})
        .repartition(get_parallelism(series.sparkSession), *HOUR_COLUMNS)
        .join(links, "neighbor")
        .groupBy(
            *SERIES_KEY, "delay", (col("airport") == col("neighbor")).alias("is_own")
        )
        .count()
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(when(is_own, delay)).alias("mean_delay"),
            F.sum(when(~is_own, col("count"))).alias("peers"),
            percentile(when(~is_own, delay), 0.5, col("count")).alias("expected_delay"),
        )
        .dropna()
    )
    residual = zero_if_within(col("mean_delay") - col("expected_delay"), 1e-9)
    rms_residuals = peer_stats.groupBy("airport").agg(
        sqrt(avg(residual * residual)).alias("usual")
    )
    score = zero_if_null(try_divide(residual, "usual"))
    return peer_stats.join(
        airports.bounding(rms_residuals, numbers=1), "airport"
    ).select(
        *peer_stats.columns,
        score.alias("score"),
        (F.abs(score) > ANOMALY_THRESHOLD).alias("anomalous"),
    )


def find_alternate_airports(
    observations: DataFrame, airport_metadata: DataFrame, count: int = 3
) -> DataFrame:
    """For each airport, find the ``count`` airports in its state that are most often clear while it is delayed.

    In an hour with observations, an airport is delayed if any has a delay above 0, and clear otherwise.
    Returns ``place``, ``alternate``, the airport's ``delayed_hours``, the alternate's ``clear_hours`` among
    them, and their ratio as ``cover_share``. Ties are broken by smaller code.
    """
    airport_states = airport_metadata.select("airport", "state_code").dropna()
    max_delays = observations.groupBy(*SERIES_KEY).agg(
        F.max("delay").alias("mean_delay")
    )
    points = materialize(
        to_points(max_delays.join(side_table(airport_states), "airport"), "state_code")
    )
    is_delayed = col("value") > 0
    delayed_points = points.filter(is_delayed).withColumn("value", lit(1.0))
    clear_points = points.filter(~is_delayed).withColumn("value", lit(1.0))
    hour_measures = {
        "delayed_hours": measures.left_sum,
        "clear_hours": measures.products,
    }
    candidates = compare_between(
        delayed_points, clear_points, hour_measures, ["state_code"]
    ).filter(col("clear_hours") > 0)
    return top_per_group(
        candidates, ["entity_a"], [desc("clear_hours"), "entity_b"], count
    ).select(
        col("entity_a").alias("airport"),
        "place",
        col("entity_b").alias("alternate"),
        *[col(name).cast("bigint") for name in hour_measures],
        (col("clear_hours") / col("delayed_hours")).alias("cover_share"),
    )
