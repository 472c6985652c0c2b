"""Streaming file sources with explicit schemas, and an exactly-once sink that writes to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stormkin.schemas import TERMS_SCHEMA
from stormkin.scratch import batch_scratch
from stormkin.session import state_partitions
from stormkin.sources.flight_files import split_flight_lines
from stormkin.sources.stage_files import parse_records
from stormkin.sources.store import Store


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_record_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files under ``input_dir``."""
    return (
        _build_stream_reader(spark, files_per_batch).schema(schema).parquet(input_dir)
    )


def read_flight_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw on-time performance files under ``input_dir``, splitting lines into flight fields."""
    return split_flight_lines(
        _build_stream_reader(spark, files_per_batch).text(input_dir).toDF("line_text")
    )


def read_term_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """The terms in the files that land under ``inbox``; a malformed line stops the stream."""
    return parse_records(
        _build_stream_reader(spark, files_per_batch).text(input_dir), TERMS_SCHEMA
    )


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder``, resuming from any existing checkpoint.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without one, the query processes all
    available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def write_stream_to_store(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[Store, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Apply each micro-batch of new or updated rows to the store in ``folder``, exactly once.

    The batch ID is committed with its changes. If the query stops after that commit but before
    Spark checkpoints the batch, the replay is detected and leaves the store unchanged.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, folder)
        if batch_id < store.last_batch:
            raise RuntimeError(
                f"the tables in {folder} are ahead of the stream's saved progress"
            )
        if batch_id == store.last_batch:
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with batch_scratch(batch_df.sparkSession):
            process_batch(store, batch_df)
        store.commit(batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    with state_partitions(stream.sparkSession):
        return start(writer, folder, every)
