"""Packing of related documents into training sequences by lexical retrieval (Staniszewski et al., 2023).

Documents are tokenized map-side and shuffled once, into shards of bounded size. Each shard has a BM25
inverted index over token ids. Each context window starts with a seed document and is filled with its
highest-scoring unused neighbours. A document that overflows is split, and its remainder seeds the next
window, so only the last sequence of a shard needs padding.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, inline, substring

from stormkin.llm.frames import (
    documents,
    materialize_ids,
    map_text_chunks,
    with_key_totals,
)
from stormkin.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from stormkin.llm.tokens import END_OF_DOCUMENT, ID_TYPE, Vocabulary, encode_documents
from stormkin.llm.words import Words
from stormkin.operators.spread import hash_bucket
from stormkin.scratch import materialize_with_metrics
from stormkin.session import get_parallelism

SHARD_BYTES = 8 * 2**20
QUERY_TERMS = 32

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75

# Per-document overhead added to the text size, which bounds the number of documents per shard.
_DOCUMENT_BYTES = 256
_BUNDLES_PER_SHARD = 16
_SEQUENCE_BITS = 32
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Bm25Index:
    """The inverted index of one shard, with the BM25 weight of every posting."""

    def __init__(self, docs: Ragged):
        self._terms, term_freqs = docs.tallied()
        doc_indices = self._terms.owners()
        self._frequencies = np.bincount(self._terms.values)
        idf = np.log1p(
            (len(docs) - self._frequencies + 0.5) / (self._frequencies + 0.5)
        )
        # A term that occurs in only one document cannot retrieve a neighbour.
        idf[self._frequencies < 2] = 0
        saturation = _K1 * (1 - _B + _B * docs.lengths / docs.lengths.mean())
        weights = (
            idf[self._terms.values]
            * (_K1 + 1)
            * term_freqs
            / (term_freqs + saturation[doc_indices])
        )
        self._weights = self._terms.holding(weights)
        term_order = np.argsort(self._terms.values, kind="stable")
        self._list_starts = lengths_to_offsets(self._frequencies)
        self._posted_docs = doc_indices[term_order]
        self._posted_weights = weights[term_order]

    def scores(self, seed_doc: int, query_terms: int) -> np.ndarray:
        """Score every document against a query of the seed document's highest-weighted terms."""
        terms = self._terms[seed_doc]
        if len(terms) > query_terms:
            terms = terms[
                self._weights[seed_doc].argpartition(-query_terms)[-query_terms:]
            ]
        postings = concat_ranges(self._list_starts[terms], self._frequencies[terms])
        return np.bincount(
            self._posted_docs[postings],
            self._posted_weights[postings],
            len(self._terms),
        )


def order_by_retrieval(docs: Ragged, window: int, query_terms: int) -> Iterator[int]:
    """Yield a shard's document indices in packing order; ties go to the earlier document."""
    index = Bm25Index(docs)
    lengths = docs.lengths.tolist()
    is_used = np.zeros(len(docs), dtype=bool)
    scores, window_offset = np.zeros(len(docs)), 0
    for _ in range(len(docs)):
        best_doc = int(scores.argmax())
        yield best_doc
        is_used[best_doc], scores[best_doc] = True, -1
        starts_window = window_offset == 0 or window_offset + lengths[best_doc] > window
        window_offset = (window_offset + lengths[best_doc]) % window
        if starts_window:
            scores = np.where(is_used, -1, index.scores(best_doc, query_terms))


class _PackingConfig(NamedTuple):
    window: int
    query_terms: int
    pad_id: int
    dtype: np.dtype


def _pack_shard(shard: pa.Table, config: _PackingConfig) -> pa.Table:
    shard = shard.sort_by("doc_id")
    window = config.window
    order = order_by_retrieval(
        Ragged.from_binary(shard["ids"], config.dtype), window, config.query_terms
    )
    shard = shard.take(list(order))
    token_stream = Ragged.from_binary(shard["ids"], config.dtype)
    total_tokens = len(token_stream.values)
    sequence_indices = np.arange(math.ceil(total_tokens / window) + 1)

    boundaries = np.union1d(token_stream.offsets, window * sequence_indices[:-1])
    doc_indices = np.searchsorted(token_stream.offsets, boundaries[:-1], "right") - 1
    pieces = pa.record_batch(
        {
            "doc_id": shard["doc_id"].to_numpy()[doc_indices],
            "start": boundaries[:-1] - token_stream.offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": token_stream.lengths[doc_indices],
            "offset": boundaries[:-1] % window,
        }
    )
    piece_offsets = np.searchsorted(boundaries[:-1], window * sequence_indices).astype(
        np.int32
    )
    ids = np.full(window * sequence_indices[-1], config.pad_id, dtype=ID_TYPE)
    ids[:total_tokens] = token_stream.values
    return pa.table(
        {
            "sequence_id": (shard["shard"][0].as_py() << _SEQUENCE_BITS)
            + sequence_indices[:-1],
            "n_tokens": np.minimum(
                window, total_tokens - window * sequence_indices[:-1]
            ),
            "ids": Ragged(ids, window * sequence_indices).to_binary(),
            "pieces": pa.ListArray.from_arrays(piece_offsets, pieces.to_struct_array()),
        }
    )


def _extract_keywords_and_weights(chunk: pa.RecordBatch) -> pa.RecordBatch:
    weights = Ragged.from_binary(chunk["text"]).lengths + _DOCUMENT_BYTES
    keywords = Words.between_blanks(chunk["text"]).keywords().filled(-1)
    return pa.record_batch(
        {"doc_id": chunk["doc_id"], "keyword": keywords, "weight": weights}
    )


def _shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return each document's ``shard`` and the shard count. Keywords are salted into small groups to limit skew."""
    keywords_df = map_text_chunks(
        docs, _extract_keywords_and_weights, "doc_id long, keyword long, weight long"
    )
    keywords_df, metrics = materialize_with_metrics(keywords_df, weight=F.sum("weight"))
    num_shards = math.ceil((metrics["weight"] or 1) / shard_bytes)
    totals_df = with_key_totals(
        keywords_df, "keyword", "doc_id", total=(F.sum, "weight")
    )
    salt = hash_bucket(ceil(col("total") * _BUNDLES_PER_SHARD / shard_bytes), "doc_id")
    return (
        totals_df.select(
            "doc_id",
            hash_bucket(num_shards, "keyword", salt).cast("int").alias("shard"),
        ),
        num_shards,
    )


def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_OF_DOCUMENT,
    pad_id: int = 0,
    query_terms: int = QUERY_TERMS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``window`` tokens.

    Returns ``sequence_id`` (unique but not consecutive), ``n_tokens`` before padding, ``ids`` as ``window``
    little-endian 32-bit integers, and ``pieces``. A piece is a slice of ``length`` tokens that begins at
    ``start`` in document ``doc_id`` and at ``offset`` in the sequence; ``doc_tokens`` is the full document
    length. Every document token belongs to exactly one piece.

    A shard holds about ``shard_bytes`` of text. Documents are sharded by keyword (their most frequent
    long word), so related documents are co-located at any corpus size. Hot keywords are salted across shards.

    A null or empty text is encoded as just ``end_id``, and a long text spans several sequences. Ties go
    to the smaller id. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the
    greatest text. Other columns are ignored, and empty input produces no sequences.
    """
    if window < 1 or query_terms < 1:
        raise ValueError("window and query_terms must be positive")
    docs = documents(docs, id_col, text_col)
    assignments_df, num_shards = _shards(docs, shard_bytes)
    config = _PackingConfig(window, query_terms, pad_id, vocabulary.compact_type)
    return (
        encode_documents(docs, vocabulary, end_id)
        .join(materialize_ids(assignments_df).for_join(), "doc_id")
        .repartitionById(min(num_shards, get_parallelism(docs.sparkSession)), "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, config), _SEQUENCES_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its fields, its ``sequence_id`` and its slice of ``ids``."""
    bytes_per_id = ID_TYPE.itemsize
    byte_offset, byte_length = (
        (col(name) * bytes_per_id).cast("int") for name in ("offset", "length")
    )
    piece_ids = substring("ids", byte_offset + 1, byte_length)
    return sequences.select(inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", piece_ids
    )
