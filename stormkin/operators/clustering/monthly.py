"""Per-month clustering, to detect seasonal changes in cluster membership."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, get, lag

from stormkin.functions.constants import array_literal
from stormkin.operators.clustering.assignment import MAX_MEDOIDS
from stormkin.operators.clustering.election import add_self_pairs
from stormkin.operators.clustering.kmedoids import Run, Space, run_until_converged
from stormkin.operators.distances import compute_matrices_by_scope
from stormkin.operators.ranking import number_rows
from stormkin.schemas import MONTH_COLUMNS
from stormkin.scratch import materialize
from stormkin.side_tables import SideTable


def _cluster_month_batch(
    series: DataFrame, months: SideTable, medoids: list[str]
) -> DataFrame:
    """Cluster a batch of months, one ``run`` per month, and return the final assignments."""
    series = series.join(months.for_join(), list(MONTH_COLUMNS))
    initial_medoids = months.rows.select(
        "run", explode(array_literal(medoids, "ARRAY<STRING>")).alias("airport")
    )
    airports = SideTable.of(
        series.select("run", "airport").unionByName(initial_medoids).distinct()
    )
    space = Space(
        airports,
        materialize(
            add_self_pairs(compute_matrices_by_scope(series, ["run"]), airports.rows)
        ),
    )
    runs = run_until_converged(space, [Run(medoids)] * months.count)
    return space.assign([run.medoids for run in runs]).join(months.for_join(), "run")


def monthly_clusters(series: DataFrame, medoids: Sequence[str]) -> DataFrame:
    """Run k-medoids for each month, starting from the same ``medoids``.

    Months are processed in batches sized to limit the total medoid count. A cluster is identified
    by its ``initial_medoid``. ``switched`` indicates whether an airport's cluster changed since
    its previous month with flights, and is null for its first month.
    """
    series = materialize(series)
    medoids = list(medoids)
    months = number_rows(
        series.select(*MONTH_COLUMNS).distinct(), MONTH_COLUMNS, "number"
    )
    batch_size = MAX_MEDOIDS // max(len(medoids), 1)
    batch_results = []
    for offset in range(0, max(months.count(), 1), batch_size):
        runs = months.withColumn("run", (col("number") - offset - 1).cast("int"))
        batch = SideTable.of(runs.filter(col("run").between(0, batch_size - 1)))
        batch_results.append(_cluster_month_batch(series, batch, medoids))

    previous_position = lag("position").over(
        Window.partitionBy("airport").orderBy("number")
    )
    return reduce(DataFrame.union, batch_results).select(
        *MONTH_COLUMNS,
        "airport",
        "medoid",
        get(array_literal(medoids, "ARRAY<STRING>"), "position").alias(
            "initial_medoid"
        ),
        (col("position") != previous_position).alias("switched"),
    )
