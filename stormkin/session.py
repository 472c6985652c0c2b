"""Recommended Spark session settings. These are optional tuning; the library runs on any session."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Per-pair streaming state grows too large for the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Sketches and lists are aggregated per airport; above this many groups Spark falls back to sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Iterations and micro-batches repeat the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates short iterations.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings plus ``overrides``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def enable_progress_logging() -> None:
    """Enable INFO logging for the library's jobs, iterations and commits."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stormkin").setLevel(logging.INFO)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage with a small input.

    Adaptive execution sizes stages by input bytes, so it would coalesce such a stage into a few
    tasks. Use the greater of the core count and the shuffle partition count instead. Spark's
    default of 200 applies only on a cluster, where some executors may not have started yet.
    """
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    ):
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(_SHUFFLE_PARTITIONS)))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one state partition per core for streams started in this block, unless explicitly configured.

    Adaptive execution cannot coalesce state partitions, and each one writes a file per micro-batch.
    """
    num_partitions = spark.conf.get(_SHUFFLE_PARTITIONS, None) or str(
        get_parallelism(spark)
    )
    with configured(spark, {_SHUFFLE_PARTITIONS: num_partitions}):
        yield
