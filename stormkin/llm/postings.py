"""Posting lists for finding documents that share a token, without emitting a row per occurrence.

A *posting* lists the documents that contain a token within a *block*, a bounded chunk of documents read
together by one task. A passage is therefore shuffled once per block, however many of its documents contain it.
Most tokens occur in only one document, so postings are first shuffled in *packs*, one per block and bucket.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min

from stormkin.llm.frames import with_key_totals
from stormkin.llm.ragged import lengths_to_offsets
from stormkin.scratch import materialize

POSTINGS_SCHEMA = "block long, token long, occurrences long, doc_ids array<long>"
POSTING_PACKS_SCHEMA = f"bucket long, postings array<struct<{POSTINGS_SCHEMA}>>"

_ENTRY_FIELDS = ["token", "first", "holders"]
_SEEN_TOKENS_SCHEMA = (
    "doc_id long, old array<struct<token: long, first: long, holders: long>>"
)


def build_block_postings(doc_ids: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
    """Build the postings of one block from the document id and token of each occurrence."""
    doc_ids = doc_ids[np.lexsort((doc_ids, tokens))]
    tokens, occurrences = np.unique(tokens, return_counts=True)
    token_offsets = lengths_to_offsets(occurrences)
    is_first = doc_ids != np.roll(doc_ids, 1)
    is_first[token_offsets[:-1]] = True
    return pa.record_batch(
        {
            "block": np.full(len(tokens), doc_ids.min()),
            "token": tokens,
            "occurrences": occurrences,
            "doc_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(is_first)[token_offsets], doc_ids[is_first]
            ),
        }
    )


def pack_postings(postings: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Group a block's postings into one pack per bucket.

    Multi-document postings are salted by block and leave an empty placeholder in the token's unsalted bucket.
    """
    is_shared = pc.greater(pc.list_value_length(postings["doc_ids"]), 1)
    singleton_doc_ids = pc.if_else(
        is_shared, pa.scalar([], postings["doc_ids"].type), postings["doc_ids"]
    )
    unsalted = postings.drop_columns("doc_ids").append_column(
        "doc_ids", singleton_doc_ids
    )
    combined = pa.concat_batches([unsalted, postings.filter(is_shared)])
    is_salted = np.arange(len(combined)) >= len(unsalted)
    buckets = (
        combined["token"].to_numpy() ^ combined["block"].to_numpy() * is_salted
    ) % num_buckets
    keys, sizes = np.unique(buckets, return_counts=True)
    entries = combined.take(np.argsort(buckets, kind="stable")).to_struct_array()
    return pa.record_batch(
        {
            "bucket": keys,
            "postings": pa.ListArray.from_arrays(lengths_to_offsets(sizes), entries),
        }
    )


def _drop_singleton_tokens(packs: pa.Table) -> pa.Table:
    postings = pa.Table.from_struct_array(pc.list_flatten(packs["postings"]))
    doc_counts = pc.list_value_length(postings["doc_ids"]).to_numpy()
    is_repeated = pd.Index(postings["token"].to_numpy()).duplicated(keep=False)
    return postings.filter(doc_counts + is_repeated > 1)


def unpack_postings(packs: DataFrame) -> DataFrame:
    """Flatten packs into postings, dropping tokens that occur in only one document."""
    return packs.groupBy("bucket").applyInArrow(_drop_singleton_tokens, POSTINGS_SCHEMA)


def find_shared_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of tokens that occur in multiple documents, with the lowest document id as ``first``.

    ``holders`` is the token's total occurrence count across all blocks.
    """
    aggregations = {
        "holders": (F.sum, "occurrences"),
        "first": (F.min, array_min("doc_ids")),
        "last": (F.max, array_max("doc_ids")),
    }
    totals_df = with_key_totals(materialize(postings), "token", "block", **aggregations)
    return materialize(
        totals_df.where("first < last").select("block", "doc_ids", *_ENTRY_FIELDS)
    )


def _group_by_document(block: pa.Table) -> pa.Table:
    posting_lists = block["doc_ids"].combine_chunks()
    indices, doc_ids = (
        pc.list_parent_indices(posting_lists).to_numpy(),
        posting_lists.flatten().to_numpy(),
    )
    is_seen = block["first"].to_numpy()[indices] < doc_ids
    indices, doc_ids = indices[is_seen], doc_ids[is_seen]
    indices = indices[np.argsort(doc_ids, kind="stable")]
    entries = pa.StructArray.from_arrays(
        [block[name].to_numpy()[indices] for name in _ENTRY_FIELDS], _ENTRY_FIELDS
    )
    doc_ids, counts = np.unique(doc_ids, return_counts=True)
    return pa.table(
        {
            "doc_id": doc_ids,
            "old": pa.ListArray.from_arrays(lengths_to_offsets(counts), entries),
        }
    )


def find_seen_tokens(shared_postings: DataFrame) -> DataFrame:
    """Collect each document's tokens that also occur in an earlier document into ``old``, with their aggregates."""
    return materialize(
        shared_postings.groupBy("block").applyInArrow(
            _group_by_document, _SEEN_TOKENS_SCHEMA
        )
    )
