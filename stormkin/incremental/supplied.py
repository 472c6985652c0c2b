"""A stored distance matrix updated from user-supplied matrix files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from stormkin.operators.audits import validate_stage_lines, get_valid_stage_records
from stormkin.operators.matrix import get_latest_distances
from stormkin.schemas import LONG, MATRIX_SCHEMA, PAIR_COLUMNS, TEXT, build_schema
from stormkin.scratch import materialize
from stormkin.side_tables import SideTable
from stormkin.sources.store import Store, Table

DISTANCES = Table("distances", MATRIX_SCHEMA, "xxhash64(airport_a)")
REJECTED_LINES = Table(
    "quarantine", build_schema(line_no=LONG, problem=TEXT, line_text=TEXT)
)


def store_matrix(matrix: DataFrame, folder: str) -> None:
    """Replace the matrix stored in ``folder`` with ``matrix``, which must have one row per pair."""
    store = Store(matrix.sparkSession, folder)
    store.replace(DISTANCES, matrix)
    store.commit()


def read_stored_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Read the matrix as of the last completed merge."""
    return Store(spark, folder).read(DISTANCES)


def merge_matrix_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Upsert numbered ``a,b,distance`` lines, and quarantine invalid lines and self-pairs.

    The last line for each pair always overwrites the stored value. Returns the merged matrix with
    each pair's ``outcome``: ``inserted``, ``updated`` or ``kept``.
    """
    validated = validate_stage_lines(lines.withColumn("stage_name", lit("matrix")))
    self_pair_error = when(col("field_0").eqNullSafe(col("field_1")), "self_pair")
    validated = materialize(
        validated.withColumn("problem", coalesce("problem", self_pair_error))
    )
    updates = SideTable.of(
        get_latest_distances(get_valid_stage_records(validated, "matrix"))
    )

    store = Store(lines.sparkSession, folder)
    matched = store.read(DISTANCES).join(
        updates.for_join(), list(PAIR_COLUMNS), "left_semi"
    )
    store.upsert(DISTANCES, updates.rows, PAIR_COLUMNS)
    store.upsert(
        REJECTED_LINES,
        validated.filter(col("problem").isNotNull()),
        ["line_no", "line_text"],
    )
    store.commit()

    outcome = when(count("*") > 1, "updated").otherwise("inserted")
    changes = (
        updates.rows.unionByName(matched)
        .groupBy(*PAIR_COLUMNS)
        .agg(outcome.alias("outcome"))
    )
    merged = store.read(DISTANCES).join(
        updates.bounding(changes, numbers=1), list(PAIR_COLUMNS), "left"
    )
    return merged.fillna("kept", ["outcome"])
