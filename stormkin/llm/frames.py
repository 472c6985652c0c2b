"""Skew-resistant DataFrame helpers shared by the corpus operators. None sends a hot key to a single task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    inline,
    lit,
    make_valid_utf8,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from stormkin.kernels.arrays import map_in_chunks
from stormkin.llm.words import CHUNK_BYTES, iter_text_chunks, slice_texts
from stormkin.operators.ranking import top_per_group
from stormkin.operators.spread import hash_bucket
from stormkin.scratch import batch_scratch, new_scratch_path
from stormkin.session import configured, get_parallelism
from stormkin.side_tables import SideTable
from stormkin.sources.tables import write_table

Batches = Iterator[pa.RecordBatch]

# Id tables grow with the corpus, so above this size they use a shuffle join instead of a broadcast.
MAX_ID_BROADCAST_BYTES = 32 * 2**20
BATCH_BYTES = 6 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CELLS_PER_SLICE = 2**14
_KEYS_PER_CHUNK = 500_000


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a row's id is in the 25% holdout split, which is reserved for evaluation."""
    return crc32(col(id_col).cast("string")) % 4 == 2


def materialize_ids(ids: DataFrame) -> SideTable:
    """Materialize a narrow table of ids and record its size."""
    return SideTable.of(ids, MAX_ID_BROADCAST_BYTES)


def deduplicate_by_id(
    rows: DataFrame, id_col: str = "doc_id", value_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``value_col`` for each id.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    rows = rows.where(col(id_col).isNotNull())
    duplicate_ids = materialize_ids(
        rows.groupBy(id_col).count().where("count > 1").select(id_col)
    )
    if not duplicate_ids.count:
        return rows
    duplicate_rows = rows.join(duplicate_ids.for_join(), id_col, "left_semi").select(
        struct("*").alias("row")
    )
    order_by = [col("row")[value_col].desc(), to_json("row")]
    deduplicated = top_per_group(duplicate_rows, [f"row.{id_col}"], order_by, 1).select(
        "row.*"
    )
    return deduplicated.unionByName(
        rows.join(duplicate_ids.for_join(), id_col, "left_anti")
    ).to(rows.schema)


def documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return only ``doc_id`` and ``text``, deduplicated by id and with no nulls."""
    selected = docs.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    return deduplicate_by_id(selected)


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless the user has already configured it.

    Several copies of each batch are held in memory while it is transferred to Python.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows in small batches, then release the reused worker's unused memory."""

    def process_partition(batches: Batches) -> Batches:
        yield from compute(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    _set_default_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_text_chunks(
    docs: DataFrame, compute: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``compute`` to size-bounded chunks of whole rows. Requires a ``text`` column."""
    return map_batches(
        docs, lambda batches: map(compute, iter_text_chunks(batches)), schema
    )


def with_text_columns(
    rows: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns that ``compute`` derives from ``text_col``. Only the text is sent to Python."""
    output_schema = StructType.fromDDL(schema)
    _set_default_batch_size(rows.sparkSession)

    @arrow_udf(output_schema)
    def derive_columns(texts: pa.Array) -> pa.Array:
        chunks = [
            compute(texts[chunk_slice])
            for chunk_slice in slice_texts(texts, chunk_bytes)
        ]
        return pa.concat_batches(chunks).to_struct_array()

    # Wrap the UDF in a generator so that a filter on the new columns cannot make Spark evaluate it twice.
    return rows.drop(*output_schema.names).select(
        "*", inline(array(derive_columns(sanitize_text(text_col))))
    )


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn(
        "salt", hash_bucket(get_parallelism(rows.sparkSession), salt_by)
    )


def with_key_totals(
    rows: DataFrame,
    key: str,
    salt_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-key aggregates to each row, like a window function but safe for skewed keys.

    Each aggregation is a ``(function, column)`` pair using ``min``, ``max``, ``sum`` or ``bit_xor``.
    Rows are pre-aggregated by key and salt, so the final merge sees only one row per salt for each key.
    """
    salted = _with_salt(rows, salt_by)
    partial_exprs = [
        agg_func(value).alias(name) for name, (agg_func, value) in aggregations.items()
    ]
    partial_totals = salted.groupBy(key, "salt").agg(*partial_exprs)
    final_exprs = {
        name: agg_func(name).over(Window.partitionBy(key))
        for name, (agg_func, _) in aggregations.items()
    }
    return salted.join(partial_totals.withColumns(final_exprs), [key, "salt"]).drop(
        "salt"
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner join ``rows`` to a lookup table with one row per key, salting to handle key skew.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add little overhead.
    """
    salted = _with_salt(rows, salt_by)
    replicated_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "salt"]).drop("salt")


def _with_lanes(keyed: pa.Table) -> pa.Table:
    keys = pd.Series(keyed["key"].to_numpy())
    salts = np.arange(len(keys), dtype=np.int32) * keys.duplicated().to_numpy()
    is_duplicate = keys.duplicated(keep=False).to_numpy()
    return keyed.append_column("lane", [salts]).append_column(
        "is_shared", [is_duplicate]
    )


def emit_keyed_rows(
    rows: DataFrame, emit: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Return the rows produced by ``emit``, with ``is_shared`` flagging those with a duplicate ``key``.

    Requires one shuffle. Only the first local row for each key is co-located with those from other
    tasks. The rest are already known to be duplicates and are salted across partitions. The input is
    sorted so that a retried task sends each row to the same partition.
    """
    salted = map_batches(
        rows.sortWithinPartitions(*rows.columns),
        lambda batches: map_in_chunks(emit(batches), _with_lanes, _KEYS_PER_CHUNK),
        f"{schema}, lane int, is_shared boolean",
    )
    is_duplicate = count("*").over(Window.partitionBy("key", "lane")) > 1
    return salted.withColumn("is_shared", col("is_shared") | is_duplicate).drop("lane")


def sum_corpus_counts(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, Batches], None],
    num_cells: int,
    dtype: DTypeLike = np.int64,
) -> np.ndarray:
    """Sum a fixed-size array over all rows; ``accumulate`` adds one partition's rows to an array in place.

    The per-partition arrays are summed slice by slice on the executors, so the driver collects only one.
    """
    num_slices = -(-num_cells // _CELLS_PER_SLICE)
    slice_bytes = _CELLS_PER_SLICE * np.dtype(dtype).itemsize

    def compress_slices(slices: dict[int, np.ndarray]) -> Batches:
        if slices:
            data = [
                pa.compress(values.tobytes(), "zstd", asbytes=True)
                for values in slices.values()
            ]
            yield pa.record_batch({"slice": list(slices), "data": data})

    def decompress_slices(
        batch: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for index, data in zip(batch["slice"].to_pylist(), batch["data"]):
            yield index, np.frombuffer(
                pa.decompress(data.as_buffer(), slice_bytes, "zstd"), dtype
            )

    def sum_partition(batches: Batches) -> Batches:
        partial_totals = np.zeros((num_slices, _CELLS_PER_SLICE), dtype)
        accumulate(partial_totals.reshape(-1)[:num_cells], batches)
        return compress_slices(
            {
                index: values
                for index, values in enumerate(partial_totals)
                if values.any()
            }
        )

    def merge_slices(batches: Batches) -> Batches:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            for index, values in decompress_slices(batch):
                slices[index] = slices.get(index, 0) + values
        return compress_slices(slices)

    schema = "slice long, data binary"
    summed = (
        map_batches(rows, sum_partition, schema)
        .repartition("slice")
        .mapInArrow(merge_slices, schema)
    )
    totals = np.zeros((num_slices, _CELLS_PER_SLICE), dtype)
    for index, values in decompress_slices(summed.toArrow()):
        totals[index] = values
    return totals.reshape(-1)[:num_cells]


def build_and_materialize(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step job and keep only its final result in the shared scratch directory.

    Scratch tables created by ``build`` are deleted when the job ends. Each step reads only materialized
    tables, so Spark is configured to clean up a step's shuffle files as soon as its output is written.
    """
    result_path = new_scratch_path(spark, "result")
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with batch_scratch(spark), configured(spark, shuffle_cleanup_conf):
        return write_table(build(), result_path)
