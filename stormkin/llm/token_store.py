"""Token ids stored as wavelet matrices, which support access, count and search without a separate index.

A store is a directory of two Parquet tables, so it works on any file system that Spark supports:

``shards``
    One Zstandard-compressed file per shard of whole documents. Its single row holds the bit planes, their
    rank directories, the document ids and end offsets, and the shard's ``offset`` within its ``part``.
``parts``
    The global start position of each partition (a range of document ids) in the token stream.
    This table is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stormkin.llm.frames import Batches, documents
from stormkin.llm.ragged import Ragged, lengths_to_offsets, slice_by_weight
from stormkin.llm.tokens import END_OF_DOCUMENT, ID_TYPE, Vocabulary, encode_documents
from stormkin.llm.wavelet import BitPlane, WaveletMatrix
from stormkin.session import get_parallelism
from stormkin.sources.paths import SharedPath
from stormkin.sources.tables import literal_table

SHARD_TOKENS = 2**21

_SHARDS_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    "planes array<struct<bits: binary, ranks: binary>>"
)
_PARTS_SCHEMA = "part int, start long"
_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class _Shard:
    """One shard file; ``start`` is its global token position and ``offsets`` are its local document boundaries."""

    start: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: dict, partition_starts: dict[int, int]) -> _Shard:
        matrix = WaveletMatrix(
            [BitPlane.from_bytes(**plane) for plane in row["planes"]], row["n_tokens"]
        )
        start = partition_starts[row["part"]] + row["offset"]
        return cls(
            start, np.array(row["doc_ids"]), np.array([0, *row["doc_ends"]]), matrix
        )

    def located(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids[doc_indices],
            "place": positions - self.offsets[doc_indices],
        }


def _range_partition_id(docs: DataFrame, num_partitions: int) -> Column:
    """Assign each ``doc_id`` to a range partition of roughly equal document count. Only the ids are read."""
    probabilities = [i / num_partitions for i in range(1, num_partitions + 1)]
    bounds = np.array(
        docs.approxQuantile("doc_id", probabilities, 0.1 / num_partitions)[:-1]
    )

    @arrow_udf("int")
    def get_partition_id(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, ids.to_numpy().astype(float)), pa.int32()
        )

    return get_partition_id("doc_id")


def _shard_documents(batches: Batches, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Regroup sorted documents into shards, carrying each batch's last shard over to the next batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        shards = [
            batch[rows]
            for rows in slice_by_weight(
                Ragged.from_binary(batch["ids"]).lengths, shard_bytes
            )
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _build_shard_rows(batches: Batches, dtype: np.dtype, shard_tokens: int) -> Batches:
    offset = 0
    for shard in _shard_documents(batches, shard_tokens * dtype.itemsize):
        ids = Ragged.from_binary(shard["ids"], dtype)
        yield pa.record_batch(
            {
                "part": shard["part"][:1],
                "offset": [offset],
                "n_tokens": [len(ids.values)],
                "doc_ids": [shard["doc_id"].to_numpy()],
                "doc_ends": [ids.offsets[1:]],
                "planes": [
                    [plane.to_bytes() for plane in WaveletMatrix.of(ids.values).planes]
                ],
            }
        )
        offset += len(ids.values)


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_OF_DOCUMENT,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new directory in id order.

    A shard holds at most ``shard_tokens`` tokens, or a single longer document. A null or empty text
    encodes to just ``end_id``. Rows with a null id are dropped, duplicate ids keep the lexicographically
    greatest text, other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    dtype = vocabulary.compact_type
    SharedPath(spark, folder).require_unused()
    docs = documents(docs, id_col, text_col)
    num_partitions = get_parallelism(spark)
    (
        encode_documents(docs, vocabulary, end_id)
        .withColumn("part", _range_partition_id(docs, num_partitions))
        .repartitionById(num_partitions, "part")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            lambda batches: _build_shard_rows(batches, dtype, shard_tokens),
            _SHARDS_SCHEMA,
        )
        .write.options(**_SHARD_WRITE_OPTIONS)
        .parquet(f"{folder}/shards")
    )
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    partition_sizes = dict(
        sorted(shards.groupBy("part").agg(F.sum("n_tokens")).collect())
    )
    partition_starts = zip(
        partition_sizes, lengths_to_offsets(list(partition_sizes.values())).tolist()
    )
    literal_table(spark, _PARTS_SCHEMA, partition_starts).coalesce(1).write.parquet(
        f"{folder}/parts"
    )
    return TokenStore(spark, folder)


class TokenStore:
    """Query interface for a token store. Every query scans the shards, and positions are global."""

    def __init__(self, spark: SparkSession, folder: str):
        self._shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
        # Safe to collect: one row per shuffle partition of the job that wrote the store.
        self._part_starts = dict(
            spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts").collect()
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` position, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

        def decode_shard(shard: _Shard) -> dict:
            ids = Ragged(shard.matrix.decode().astype(ID_TYPE), shard.offsets)
            starts = shard.start + ids.starts
            return {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }

        return self._scan(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return each valid ``position`` with its ``doc_id``, ``place`` (offset in the document) and ``token``."""
        unique_positions = np.unique(np.array(positions, dtype=np.int64))

        def lookup_tokens(shard: _Shard) -> dict:
            start, end = np.searchsorted(
                unique_positions, [shard.start, shard.start + shard.matrix.length]
            )
            local_positions = unique_positions[start:end] - shard.start
            return {
                **shard.located(local_positions),
                "token": shard.matrix.access(local_positions),
            }

        return self._scan(
            lookup_tokens, "position long, doc_id long, place long, token long"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token``, using two rank queries per plane and shard."""
        unique_tokens = np.unique(np.array(tokens, dtype=np.int64))

        def count_tokens(shard: _Shard) -> dict:
            return {
                "token": unique_tokens,
                "found": np.fromiter(map(shard.matrix.count, unique_tokens), np.int64),
            }

        shard_counts = self._scan(count_tokens, "token long, found long")
        return shard_counts.groupBy("token").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``place`` (offset in the document) for each occurrence of a token."""
        return self._scan(
            lambda shard: shard.located(shard.matrix.occurrences(token)),
            "position long, doc_id long, place long",
        )

    def _scan(self, query_fn: Callable[[_Shard], dict], schema: str) -> DataFrame:
        partition_starts = self._part_starts

        def scan_partition(batches: Batches) -> Batches:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield pa.record_batch(
                        query_fn(_Shard.of(row.as_py(), partition_starts))
                    )

        return self._shards.mapInArrow(scan_partition, schema)
