"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Keeping an intermediate result there cuts its lineage in a way that survives the loss of executors.
Large results become Parquet tables, which are compact and can be pruned when they are read again.
Small ones are checkpointed, which is quicker to set up.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from stormkin.sources.paths import SharedPath
from stormkin.sources.tables import write_table

_application_folders: dict[tuple[str, str], str] = {}
_batch_folder: ContextVar[str | None] = ContextVar("batch_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = (
            SharedPath(spark, tempfile.gettempdir()).temporary_child("stormkin").path
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = (
            SharedPath(spark, shared_dir).temporary_child("stormkin").path
        )
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, cleaned up when the application or enclosing batch ends."""
    return f"{_batch_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def batch_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this block on exit, so streaming jobs do not accumulate them."""
    with SharedPath(spark, _get_application_folder(spark)).transient_child(
        "batch"
    ) as batch_dir:
        token = _batch_folder.set(batch_dir.path)
        try:
            yield
        finally:
            _batch_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a scan of that table."""
    return write_table(df, new_scratch_path(df.sparkSession, "table"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``df``, preserving its partitions and their row order."""
    _get_shared_folder(df.sparkSession)
    return df.checkpoint()


def keep_small(df: DataFrame) -> DataFrame:
    """Checkpoint a small result, or write it to a batch-scoped table inside :func:`batch_scratch`."""
    return materialize(df) if _batch_folder.get() else checkpointed(df)


def materialize_with_metrics(
    df: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize or checkpoint ``df`` with ``keep`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = keep(df.observe(observation, *metric_cols))
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized_df, metrics["rows"]
