"""Sharded Parquet tables with atomic, per-batch commits.

Overwriting a Parquet folder would expose a partial table to readers and to a restarted job, so data
folders are immutable. A versioned JSON manifest lists the folders that make up each table, and a
commit publishes the next manifest with a rename. Tables are split into shards, and a batch reads
and rewrites only the affected shards.

A store supports a single writer and any number of readers. It never deletes files.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit, pmod
from pyspark.sql.types import StructType

from stormkin.scratch import materialize_with_metrics
from stormkin.session import configured, get_parallelism
from stormkin.side_tables import SideTable
from stormkin.sources.paths import SharedPath
from stormkin.sources.tables import literal_table

log = logging.getLogger(__name__)

MAX_FOLDERS_PER_SHARD = 32
_FEW_SHARDS = 4
_SHARD = "shard"


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store.

    ``locality`` is the shard key: an integer SQL expression, or a function that builds one from the
    shard count. A table without a shard key has a single shard, which suits small or append-only
    tables. Files are sorted by the ``order`` columns, so filters on them skip most Parquet pages.
    """

    name: str
    schema: StructType
    locality: str | Callable[[int], Column] | None = None
    order: tuple[str, ...] = ()


class Store:
    """The latest committed snapshot of a folder's tables, plus this instance's pending changes.

    Other readers cannot see pending changes until :meth:`commit`. ``shards`` applies to a new store only.
    """

    def __init__(self, spark: SparkSession, folder: str, shards: int | None = None):
        self._spark = spark
        self._root = SharedPath(spark, folder)
        self._versions = self._root / "versions"
        if manifest_names := self._versions.child_names():
            self._state = json.loads((self._versions / manifest_names[-1]).read_text())
        else:
            shards = shards or get_parallelism(spark)
            self._state = {"version": 0, "batch": -1, "shards": shards, "tables": {}}

    @property
    def last_batch(self) -> int:
        """The most recently committed batch ID, or -1 if none has been recorded."""
        return self._state["batch"]

    def holds(self, table: Table) -> bool:
        """Return whether the table has any rows."""
        return bool(self._folders(table))

    def read(self, table: Table, shards: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given shards. Later changes do not affect the result."""
        folders = self._folders(table)
        selected_shards = folders if shards is None else map(str, shards)
        paths = [
            f"{self._root.path}/{table.name}/{write_id}/{_SHARD}={shard}"
            for shard in selected_shards
            for write_id in folders.get(shard, [])
        ]
        if not paths:
            return literal_table(self._spark, table.schema)
        return self._spark.read.schema(table.schema).parquet(*paths)

    def shards_of(self, table: Table, df: DataFrame) -> set[int]:
        """Return the IDs of the shards that the rows of ``df`` map to."""
        return set(df.agg(collect_set(self._shard(table))).first()[0])

    def locate(self, table: Table, df: DataFrame) -> tuple[DataFrame, set[int]]:
        """Materialize ``df`` and collect its shard IDs in the same pass."""
        df, metrics = materialize_with_metrics(
            df, shards=collect_set(self._shard(table))
        )
        return df, set(metrics["shards"])

    def append(
        self, table: Table, df: DataFrame, shards: Collection[int] | None = None
    ) -> None:
        """Append rows without rewriting existing data. Skips the shuffle if ``shards`` lists only a few."""
        write_id = uuid.uuid4().hex
        folder = self._root / f"{table.name}/{write_id}"
        sharded_df = df.to(table.schema).withColumn(_SHARD, self._shard(table))
        spans_few_shards = not table.locality or (shards and len(shards) <= _FEW_SHARDS)
        # Rebalancing writes a few files per shard rather than one per task, and splits skewed shards.
        # It requires adaptive query execution, which a stateful stream disables for its own plan.
        with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            output_df = (
                sharded_df if spans_few_shards else sharded_df.hint("rebalance", _SHARD)
            )
            output_df.sortWithinPartitions(_SHARD, *table.order).write.partitionBy(
                _SHARD
            ).parquet(folder.path)
        for partition_dir in folder.child_names():
            self._folders(table).setdefault(
                partition_dir.removeprefix(f"{_SHARD}="), []
            ).append(write_id)

    def replace(
        self, table: Table, df: DataFrame, shards: Collection[int] | None = None
    ) -> None:
        """Overwrite the table, or only the given shards, with ``df``."""
        self._forget(table, shards)
        self.append(table, df, shards)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the shards affected by ``df`` with ``merge_fn(existing rows, df)``."""
        shards = []
        if self.holds(table):
            df, shards = self.locate(table, df)
        self.replace(table, merge_fn(self.read(table, shards), df), shards)

    def upsert(self, table: Table, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows that match on ``key_columns``."""
        if not self.holds(table):
            self.append(table, df)
            return
        updates = SideTable.of(df.to(table.schema))
        shards = self.shards_of(table, updates.rows) if table.locality else None
        unchanged_df = self.read(table, shards).join(
            updates.for_join(), list(key_columns), "left_anti"
        )
        self.replace(table, unchanged_df.unionByName(updates.rows), shards)

    def compact(self, table: Table) -> None:
        """Rewrite shards fragmented by many appends to keep reads fast."""
        folders = self._folders(table)
        if fragmented := [
            int(shard)
            for shard in folders
            if len(folders[shard]) > MAX_FOLDERS_PER_SHARD
        ]:
            df = self.read(table, fragmented)
            self._forget(table, fragmented)
            self.append(table, df)

    def commit(self, batch: int | None = None) -> None:
        """Commit all pending changes atomically, optionally recording their batch ID."""
        self._state["version"] += 1
        if batch is not None:
            self._state["batch"] = batch
        manifest_name = f"{self._state['version']:012d}.json"
        (self._versions / manifest_name).publish_text(json.dumps(self._state))
        log.info("committed version %d of %s", self._state["version"], self._root.path)

    def unused_folders(self) -> list[str]:
        """List data folders this snapshot does not reference, left by overwrites or aborted batches.

        They are safe to delete only while no job is writing and no reader is using an older snapshot.
        """
        unused = []
        for table_name, shards in self._state["tables"].items():
            for write_id in (self._root / table_name).child_names():
                folder = self._root / f"{table_name}/{write_id}"
                for partition_dir in folder.child_names():
                    if write_id not in shards.get(
                        partition_dir.removeprefix(f"{_SHARD}="), []
                    ):
                        unused.append((folder / partition_dir).path)
        return unused

    def _folders(self, table: Table) -> dict[str, list[str]]:
        return self._state["tables"].setdefault(table.name, {})

    def _forget(self, table: Table, shards: Iterable[int] | None) -> None:
        folders = self._folders(table)
        for shard in list(folders) if shards is None else map(str, shards):
            folders.pop(shard, None)

    def _shard(self, table: Table) -> Column:
        num_shards = self._state["shards"]
        shard_key = (
            table.locality(num_shards)
            if callable(table.locality)
            else expr(table.locality or "0")
        )
        return pmod(shard_key, lit(num_shards)).cast("int")
