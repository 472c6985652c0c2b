"""Exact deduplication, aggregated in three stages so a large duplicate group never lands in one task.

1. Each task pre-aggregates identical texts within each input batch.
2. The partial groups are shuffled by digest and salt, and merged within each salt bucket.
3. Only each bucket's representative keeps its text for the final merge across buckets.

Every stage groups by the full text. The digest is only used for partitioning, so a hash collision
cannot merge different texts.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    lit,
    sha2,
    size,
    when,
)

from stormkin.llm.frames import Batches, map_batches, deduplicate_by_id
from stormkin.operators.spread import hash_bucket
from stormkin.scratch import materialize
from stormkin.session import get_parallelism


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def _merge_locally(batches: Batches) -> Batches:
    for batch in batches:
        contents = batch["content"].dictionary_encode()
        encoded = pa.table({"code": contents.indices, "doc_id": batch["doc_id"]})
        groups = (
            encoded.group_by("code", use_threads=False)
            .aggregate([("doc_id", "list")])
            .sort_by("code")
        )
        yield from pa.table(
            {"content": contents.dictionary, "members": groups["doc_id_list"]}
        ).to_batches()


def _merge_within_salts(partial_groups: DataFrame, salts: int) -> DataFrame:
    local_max_id = array_max("members")
    content_window = Window.partitionBy("digest", "salt", "content")
    merged = partial_groups.withColumn(
        "salt", hash_bucket(salts, local_max_id)
    ).withColumns(
        {
            "salt_winner": F.max(local_max_id).over(content_window),
            "salt_size": F.sum(size("members")).over(content_window),
        }
    )
    return merged.withColumn("has_won", local_max_id == col("salt_winner"))


def _merge_salt_winners(salted: DataFrame) -> DataFrame:
    """Merge representatives across salt buckets. Other rows stay salted and are shuffled without their text."""
    is_representative = col("has_won")
    rekeyed = salted.withColumns(
        {
            "content": when(is_representative, col("content")),
            "salt": when(~is_representative, col("salt")),
        }
    )
    content_window = Window.partitionBy("digest", "salt", "content")
    return rekeyed.withColumns(
        {
            "keep_id": F.max("salt_winner").over(content_window),
            "group_size": F.sum("salt_size").over(content_window),
        }
    ).drop("content", "salt", "salt_size")


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    digest: Callable[[Column], Column] = sha256,
    salts: int | None = None,
) -> DataFrame:
    """Group documents with identical text, after applying ``normalise`` if provided.

    Returns one row per document with ``doc_id``, ``keep_id`` (the maximum id in its group),
    ``group_size``, ``kept`` and the ``digest`` of its UTF-8 text. ``salts`` is the number of salt
    buckets per group and defaults to the number of shuffle partitions.

    Null and empty texts form one group, and texts are compared in full regardless of length. Rows
    with a null id are dropped, duplicate ids keep the row with the greatest text, other columns
    are ignored, and empty input returns an empty result.
    """
    text = coalesce(col(text_col).cast("string"), lit(""))
    rows = deduplicate_by_id(
        docs.select(col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    )
    content = normalise(col("text")) if normalise else col("text")
    # Sort so that a retried task builds the same batches and sends each document to the same partition.
    contents = rows.select(
        "doc_id", content.cast("binary").alias("content")
    ).sortWithinPartitions("doc_id")
    merged = map_batches(
        contents, _merge_locally, "content binary, members array<long>"
    )
    partial_groups = merged.withColumn("digest", digest(col("content")))
    salted = _merge_within_salts(
        partial_groups, salts or get_parallelism(docs.sparkSession)
    )
    groups = materialize(_merge_salt_winners(salted))
    representatives = groups.filter("has_won").select(
        "salt_winner", "keep_id", "group_size", "digest"
    )
    members = groups.select("salt_winner", explode("members").alias("doc_id"))
    return members.join(representatives, "salt_winner").select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        "digest",
    )
