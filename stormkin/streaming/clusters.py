"""Streaming jobs that apply fixed clusters or medoids to incoming requests and distances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stormkin.operators.classification.voting import RadiusVote
from stormkin.operators.clustering.assignment import assign, with_medoids
from stormkin.operators.matrix import (
    canonicalize_pairs,
    explode_pair_airports,
    filter_pairs_involving,
)
from stormkin.operators.ranking import last_per_key
from stormkin.schemas import (
    DOUBLE,
    LONG,
    NUMBERED_MATRIX_SCHEMA,
    PAIR_COLUMNS,
    TEXT,
    build_schema,
)
from stormkin.scratch import materialize
from stormkin.sources.paths import SharedPath
from stormkin.sources.store import Store, Table
from stormkin.sources.tables import literal_table
from stormkin.streaming.plumbing import write_stream_to_store, start

ANSWERS_SCHEMA = build_schema(
    line_no=LONG, airport=TEXT, cluster_no=LONG, neighbors=LONG
)
MEDOID_DISTANCES = Table("medoid_distances", NUMBERED_MATRIX_SCHEMA)
NEAREST_MEDOIDS = Table(
    "nearest_medoids", build_schema(airport=TEXT, medoid=TEXT, distance=DOUBLE)
)


def classify_request_stream(
    requests: DataFrame, classifier: RadiusVote, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append one classification per request, exactly once, via a stateless join to the vote counts."""
    predictions = classifier.classify(requests).select(*ANSWERS_SCHEMA.names)
    writer = predictions.writeStream.format("parquet").option(
        "path", f"{folder}/answers"
    )
    return start(writer, folder, every)


def read_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the classification results of all completed micro-batches."""
    answers_path = SharedPath(spark, f"{folder}/answers")
    if not answers_path.exists():
        return literal_table(spark, ANSWERS_SCHEMA)
    return spark.read.schema(ANSWERS_SCHEMA).parquet(answers_path.path)


def track_nearest_medoids(
    matrix_rows: DataFrame,
    airports: DataFrame,
    medoids: Sequence[str],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``NEAREST_MEDOIDS`` from numbered matrix rows, keeping the latest row per pair.

    Only distances to a medoid are read and stored, so state scales with the number of airports rather
    than the matrix size. All of them are retained because an updated distance can reassign an airport
    to another medoid. The airports and medoids are fixed on the first run.
    """

    def reassign(store: Store, affected_airports: DataFrame) -> None:
        assignment = assign(affected_airports, store.read(MEDOID_DISTANCES), [medoids])
        store.upsert(NEAREST_MEDOIDS, assignment, ["airport"])

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        store.replace(
            MEDOID_DISTANCES,
            last_per_key(
                store.read(MEDOID_DISTANCES).unionByName(batch_df), PAIR_COLUMNS
            ),
        )
        tracked_airports = store.read(NEAREST_MEDOIDS).select("airport")
        reassign(
            store,
            tracked_airports.join(
                batch_df.select(explode_pair_airports()), "airport", "left_semi"
            ),
        )

    initial_store = Store(matrix_rows.sparkSession, folder)
    if not initial_store.holds(NEAREST_MEDOIDS):
        reassign(initial_store, with_medoids(airports, medoids))
        initial_store.commit()
    return write_stream_to_store(
        canonicalize_pairs(filter_pairs_involving(matrix_rows, list(medoids))),
        folder,
        process_batch,
        every,
    )
