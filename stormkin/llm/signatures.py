"""Find the windows in a corpus that share a signature (``key``) or a content hash (``content``).

There are several windows for every ten words, and most have no match. To keep their single shuffle cheap,
they are batched into *packs*: one row stores, in columnar form, a chunk's windows for one key bucket.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length

from stormkin.kernels.arrays import map_in_chunks
from stormkin.llm.frames import Batches, map_batches, with_key_totals
from stormkin.llm.ragged import Ragged, lengths_to_offsets
from stormkin.llm.words import CHUNK_BYTES, iter_text_chunks
from stormkin.scratch import materialize, materialize_with_metrics
from stormkin.session import get_parallelism

_FIELDS = {
    "key": np.int64,
    "content": np.int64,
    "seed": np.int32,
    "doc_id": np.int64,
    "start": np.int32,
    "end": np.int32,
    "is_crowded": np.bool_,
}
_PACKS_SCHEMA = ", ".join(["bucket long", *(f"{name} binary" for name in _FIELDS)])
_SHARED_WINDOWS_SCHEMA = "key long, content long, seed int, doc_id long, start int, end int, is_crowded boolean, source_id long"

_WINDOWS_PER_CHUNK = 1_000_000
_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_BUCKETS_PER_TASK = 8
# A key with more windows than this in one chunk is salted across buckets to avoid skew.
_HOT_KEY_THRESHOLD = 32


def key_frequency_aggregates() -> dict[str, tuple]:
    """Return ``with_key_totals`` aggregates: row count (``holders``) and ``first`` and ``last`` document id."""
    return {
        "holders": (F.sum, lit(1)),
        "first": (F.min, "doc_id"),
        "last": (F.max, "doc_id"),
    }


def chunk_by_group(
    batches: Batches, group_col: str, size_col: str, chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Chunk rows sorted by ``group_col`` by the byte size of ``size_col``, without splitting a group."""
    pending = []
    for chunk in iter_text_chunks(batches, chunk_bytes, size_col):
        groups = chunk[group_col].to_numpy()
        last_start = int(np.searchsorted(groups, groups[-1]))
        if last_start or (pending and pending[-1][group_col][0].as_py() != groups[-1]):
            yield pa.concat_batches([*pending, chunk[:last_start]])
            pending = []
        pending.append(chunk[last_start:])
    if pending:
        yield pa.concat_batches(pending)


def _pack_windows(windows: pa.Table, num_buckets: int) -> pa.Table:
    """Pack windows by bucket. A hot key's first window flags the key in its own bucket; the rest are salted."""
    columns = {name: windows[name].to_numpy() for name in windows.column_names}
    codes = pd.factorize(columns["key"])[0]
    columns["is_crowded"] = np.bincount(codes)[codes] > _HOT_KEY_THRESHOLD
    is_salted = columns["is_crowded"] & (
        np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    )
    bucket = (columns["key"] + np.arange(len(codes)) * is_salted) % num_buckets
    order = np.argsort(bucket.astype(np.min_scalar_type(num_buckets)), kind="stable")
    sizes = np.bincount(bucket)
    offsets = lengths_to_offsets(sizes[sizes > 0])
    packs = {
        name: Ragged(columns[name][order], offsets).to_binary() for name in _FIELDS
    }
    return pa.table({"bucket": np.flatnonzero(sizes), **packs})


def _filter_shared_windows(
    packs: pa.RecordBatch, max_key_frequency: int
) -> pa.RecordBatch:
    """Filter complete buckets to windows that have a skewed key, are exact duplicates, or collide on a key."""
    columns = {
        name: Ragged.from_binary(packs[name], dtype).values
        for name, dtype in _FIELDS.items()
    }
    codes = pd.factorize(columns["key"])[0]
    key_counts = np.bincount(codes)
    is_skewed = (np.bincount(codes, columns["is_crowded"]) > 0) | (
        key_counts > max_key_frequency
    )
    columns["is_crowded"] = is_skewed[codes]
    shared_indices = np.flatnonzero(columns["is_crowded"] | (key_counts > 1)[codes])
    windows = pd.DataFrame(
        {name: values[shared_indices] for name, values in columns.items()}
    )
    windows["source_id"] = windows.groupby("content", sort=False)["doc_id"].transform(
        "min"
    )
    sources = windows.groupby("key", sort=False)["source_id"]
    is_candidate = sources.transform("min") < sources.transform("max")
    filtered = windows[
        windows["is_crowded"]
        | (windows["source_id"] < windows["doc_id"])
        | is_candidate
    ]
    return pa.record_batch({name: filtered[name].to_numpy() for name in filtered})


def find_shared_windows(
    docs: DataFrame,
    generate_windows: Callable[[Batches], Batches],
    max_key_frequency: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the exact *duplicates* and the match *candidates* among the windows from ``generate_windows``.

    A duplicate has the same content as a window in the earlier document ``source_id``, which represents
    it. Any other window is a candidate if its key occurs in several documents; ``is_hot`` marks keys with
    more than ``max_key_frequency`` such windows. Frequent keys use salted aggregation, so no task collects
    a whole key. Each task's input is sorted so that partitioning is deterministic across task retries.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_tasks = max(
        get_parallelism(docs.sparkSession),
        text_bytes // (_TEXT_BYTES_PER_BUCKET * _BUCKETS_PER_TASK),
    )

    def pack(batches: Batches) -> Batches:
        num_buckets = num_tasks * _BUCKETS_PER_TASK
        return map_in_chunks(
            generate_windows(batches),
            lambda chunk: _pack_windows(chunk, num_buckets),
            _WINDOWS_PER_CHUNK,
        )

    def unpack(batches: Batches) -> Batches:
        return (
            _filter_shared_windows(packs, max_key_frequency)
            for packs in chunk_by_group(batches, "bucket", "key")
        )

    packs = map_batches(
        docs.sortWithinPartitions("doc_id"), pack, _PACKS_SCHEMA
    ).repartition(num_tasks, "bucket")
    shared, metrics = materialize_with_metrics(
        map_batches(
            packs.sortWithinPartitions("bucket"), unpack, _SHARED_WINDOWS_SCHEMA
        ),
        crowded=count_if("is_crowded"),
    )
    resolved = shared.where("NOT is_crowded")
    candidates = resolved.where("source_id = doc_id").withColumn("is_hot", lit(False))
    if metrics["crowded"]:
        skewed = shared.where("is_crowded").drop("source_id")
        skewed = materialize(
            with_key_totals(skewed, "content", "doc_id", source_id=(F.min, "doc_id"))
        )
        collisions = with_key_totals(
            skewed.where("source_id = doc_id"),
            "key",
            "doc_id",
            **key_frequency_aggregates(),
        )
        collisions = collisions.where("first < last").withColumn(
            "is_hot", col("holders") > max_key_frequency
        )
        resolved = resolved.unionByName(skewed)
        candidates = candidates.union(
            materialize(collisions.select(candidates.columns))
        )
    duplicates = resolved.where("source_id < doc_id").select(
        "doc_id", "source_id", "start", "end"
    )
    return duplicates, candidates.select(
        "key", "seed", "doc_id", "start", "end", "is_hot"
    )
