"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global token orders.

Two sets that meet the threshold share a prefix token under any token order. Candidate pairs must
therefore pass the prefix filter under each of several orders before verification (Rong et al., 2013).

1. The first scan counts shingles and words in fixed-size hash tables. The primary order puts frequent
   shingles last, and otherwise sorts shingles with the rarest words first. The other orders differ by a hash.
2. The second scan builds an inverted index of document prefixes under the primary order. Only documents
   that share a prefix token and pass the positional and size filters remain, and identical sets are
   deduplicated.
3. Documents that share a hot token are first compared with one representative, the *hub*. This connects
   most of a large near-duplicate cluster in linear time.
4. For each token that still spans multiple components, the documents outside the largest one are compared
   with all documents that have the token. Only already connected pairs are skipped, so the result is exact.

Comparisons run in tiles (pairs of size-bounded blocks), which emit a spanning forest rather than all pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)

from stormkin.kernels.graphs import stars
from stormkin.llm.frames import (
    Batches,
    build_and_materialize,
    sum_corpus_counts,
    documents,
    materialize_ids,
    emit_keyed_rows,
    map_text_chunks,
    with_key_totals,
)
from stormkin.llm.ragged import Ragged, mix64, lengths_to_offsets, slice_by_weight
from stormkin.llm.words import Words, hash_shingles, rolling_hashes, iter_text_chunks
from stormkin.operators.clustering.graphs import connected_components
from stormkin.operators.spread import explode_buckets, hash_bucket
from stormkin.scratch import materialize, materialize_with_metrics
from stormkin.session import get_parallelism
from stormkin.side_tables import side_table

BLOCK_TOKENS = 2**20

_MIN_BLOCK_TOKENS = 2**16
_TILE_KEYS = ("lane", "low", "high")
# Below this many documents per token, comparing directly is cheaper than clustering around a hub first.
_HOT_TOKEN_THRESHOLD = 16

# A token packs three fields into 64 bits: shingle frequency level, word frequency score and shingle hash.
_LEVEL_BITS = 4
_COMMONNESS_BITS = 6
_HASH_BITS = 54
_SHINGLE_CELLS, _WORD_CELLS = 2**22, 2**20

# Fixed overhead per document, in tokens, which bounds the number of documents in a block.
_DOCUMENT_TOKENS = 600
# Tokens shared by more than this fraction of a tile's pairs are cheaper to count by matrix multiplication.
_DENSE_FRACTION = 1 / 200
_DENSE_TOKENS, _SPARSE_PAIRS = 1024, 2**20
# Rounding error must never prune a set whose size is exactly on a bound.
_SIZE_TOLERANCE = 1e-3


def _count_shingle_buckets(
    bucket_counts: np.ndarray, batches: Batches, shingle_words: int
) -> None:
    for chunk in iter_text_chunks(batches):
        words = Words.between_blanks(chunk["text"]).hashes()
        np.add.at(
            bucket_counts,
            hash_shingles(words, shingle_words).values.view(np.int64)
            & (_SHINGLE_CELLS - 1),
            1,
        )
        np.add.at(
            bucket_counts[_SHINGLE_CELLS:],
            words.values.view(np.int64) & (_WORD_CELLS - 1),
            1,
        )


@dataclass(frozen=True)
class _PrimaryTokenOrder:
    """Encodes shingles as tokens whose numeric order is the primary global order."""

    shingle_words: int
    copy_levels: np.ndarray
    word_levels: np.ndarray

    @classmethod
    def of(cls, bucket_counts: np.ndarray, shingle_words: int) -> _PrimaryTokenOrder:
        shingle_counts = bucket_counts[:_SHINGLE_CELLS]
        word_counts = bucket_counts[_SHINGLE_CELLS:]
        # Hash collisions inflate every bucket, so only counts above that baseline indicate duplicates.
        excess = np.maximum(
            shingle_counts - max(1, int(np.quantile(shingle_counts, 0.75))), 0
        )
        copy_levels = np.minimum(np.frexp(excess)[1], 2**_LEVEL_BITS - 1)
        word_levels = np.frexp(
            np.maximum(word_counts - int(np.median(word_counts)), 0)
        )[1]
        return cls(
            shingle_words, copy_levels.astype(np.uint8), word_levels.astype(np.uint8)
        )

    def sets(self, texts: pa.Array) -> Ragged:
        words = Words.between_blanks(texts).hashes()
        hashes = hash_shingles(words, self.shingle_words)
        word_levels = words.holding(
            self.word_levels.take(words.values.view(np.int64) & (_WORD_CELLS - 1))
        )
        word_score = np.minimum(
            rolling_hashes(word_levels, self.shingle_words).values,
            2**_COMMONNESS_BITS - 1,
        )
        level = self.copy_levels.take(
            hashes.values.view(np.int64) & (_SHINGLE_CELLS - 1)
        ).astype(np.uint64)
        rank = level << _COMMONNESS_BITS | word_score
        return hashes.holding(
            rank << _HASH_BITS | hashes.values >> (64 - _HASH_BITS)
        ).as_sets()


def count_shared_tokens(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of intersection sizes between the ``left`` and ``right`` sets."""
    codes, vocabulary = pd.factorize(np.concatenate([left.values, right.values]))
    left_codes = codes[: len(left.values)]
    right_codes = codes[len(left.values) :]
    rows = left.owners().astype(np.int64)
    columns = right.owners()
    right_freqs = np.bincount(right_codes, minlength=len(vocabulary))
    pairs_per_token = np.bincount(left_codes, minlength=len(vocabulary)) * right_freqs
    overlaps = np.zeros((len(left), len(right)), dtype=np.int64)

    is_dense = pairs_per_token > _DENSE_FRACTION * overlaps.size
    token_chunks, token_offsets = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), _DENSE_TOKENS
    )

    def build_incidence_matrix(
        tokens: np.ndarray, set_idx: np.ndarray, num_sets: int, chunk: int
    ) -> np.ndarray:
        in_chunk = token_chunks[tokens] == chunk
        matrix = np.zeros(
            (num_sets, np.count_nonzero(token_chunks == chunk)), dtype=np.float32
        )
        matrix[set_idx[in_chunk], token_offsets[tokens[in_chunk]]] = 1
        return matrix

    for chunk in range(token_chunks.max(initial=-1) + 1):
        product = (
            build_incidence_matrix(left_codes, rows, len(left), chunk)
            @ build_incidence_matrix(right_codes, columns, len(right), chunk).T
        )
        overlaps += product.astype(np.int32)

    is_sparse = (pairs_per_token > 0) & ~is_dense
    build_idx = np.flatnonzero(is_sparse[right_codes])
    probe_idx = np.flatnonzero(is_sparse[left_codes])
    inverted_index = Ragged(
        columns[build_idx[np.argsort(right_codes[build_idx])]],
        lengths_to_offsets(right_freqs * is_sparse),
    )
    for probe_slice in slice_by_weight(
        right_freqs[left_codes[probe_idx]], _SPARSE_PAIRS
    ):
        matches = inverted_index.take(left_codes[probe_idx[probe_slice]])
        flat_idx = (
            np.repeat(rows[probe_idx[probe_slice]] * len(right), matches.lengths)
            + matches.values
        )
        np.add.at(overlaps.reshape(-1), flat_idx, 1)
    return overlaps


@dataclass(frozen=True)
class PrefixFilters:
    """Candidate filtering and verification for a Jaccard ``threshold``; ``orders`` is the number of token orders."""

    threshold: Fraction
    orders: int

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def prefixes(self, sets: Ragged, order: int = 0) -> Ragged:
        """Return each set's prefix under ``order``, long enough to share a token with any matching set."""
        if order:
            levels = sets.values >> (64 - _LEVEL_BITS) << (64 - _LEVEL_BITS)
            sets = sets.holding(
                levels | mix64(sets.values + np.uint64(order)) >> _LEVEL_BITS
            ).as_sets()
        return sets.heads(
            np.minimum(
                sets.lengths, sets.lengths - self.least_overlap(sets.lengths) + 1
            )
        )

    def candidates(
        self, left: Ragged, right: Ragged, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs in ``pair_mask`` that pass the size filter and every prefix filter."""
        is_candidate = pair_mask & (
            left.lengths[:, None] >= self.least_overlap(right.lengths)
        )
        is_candidate &= self.least_overlap(left.lengths)[:, None] <= right.lengths
        for order in range(self.orders):
            rows = np.flatnonzero(is_candidate.any(axis=1))
            columns = np.flatnonzero(is_candidate.any(axis=0))
            left_prefixes = self.prefixes(left.take(rows), order)
            right_prefixes = self.prefixes(right.take(columns), order)
            is_candidate[np.ix_(rows, columns)] &= (
                count_shared_tokens(left_prefixes, right_prefixes) > 0
            )
        return is_candidate

    def links(
        self, left: Ragged, right: Ragged, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right indices of the pairs in ``pair_mask`` that meet the threshold."""
        is_candidate = self.candidates(left, right, pair_mask)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        left_idx, right_idx = np.nonzero(is_candidate[np.ix_(rows, columns)])
        overlap = count_shared_tokens(left.take(rows), right.take(columns))[
            left_idx, right_idx
        ]
        left_idx = rows[left_idx]
        right_idx = columns[right_idx]
        union_size = left.lengths[left_idx] + right.lengths[right_idx] - overlap
        is_match = (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
        return left_idx[is_match], right_idx[is_match]


def _link_tile(tile: pa.Table, filters: PrefixFilters) -> pa.Table:
    sets = Ragged.from_binary(tile["tokens"], "<u8")
    labels = tile["label"].to_numpy()
    blocks = tile["block"].to_numpy()
    left_idx, right_idx = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    compare_labels = np.less if tile["low"][0] == tile["high"][0] else np.not_equal
    pair_mask = compare_labels.outer(labels[left_idx], labels[right_idx])
    left_matches, right_matches = filters.links(
        sets.take(left_idx), sets.take(right_idx), pair_mask
    )
    return stars(
        pa.table(
            {
                "node_a": labels[left_idx[left_matches]],
                "node_b": labels[right_idx[right_matches]],
            }
        )
    )


def _apply_positional_filter(postings: DataFrame, threshold: float) -> DataFrame:
    """Keep the postings that could be the first common token of a matching pair.

    In the smaller set of such a pair, tokens before that position (``place``) cannot overlap, which gives
    an upper bound on the other set's size. The prefix overlap is at most its number of postings from that
    position on, and the tokens after the prefix that ends first are too few to meet the threshold, which
    gives a lower bound.
    """
    suffix_window = Window.partitionBy("doc_id").orderBy(desc("place"))
    size = col("size")
    overlap_factor = 1 + threshold
    min_size = (
        greatest(size, (size - col("ahead") * overlap_factor / threshold) / threshold)
        - _SIZE_TOLERANCE
    )
    max_size = (size - col("place") * overlap_factor) / threshold + _SIZE_TOLERANCE
    can_be_smaller = min_size <= max_size
    with_bounds = with_key_totals(
        postings.withColumn("ahead", row_number().over(suffix_window)),
        "key",
        "doc_id",
        least=(F.min, when(can_be_smaller, min_size)),
        most=(F.max, when(can_be_smaller, max_size)),
    )
    candidates = with_bounds.where(
        can_be_smaller | size.between(col("least"), col("most"))
    )
    return materialize(candidates.drop("ahead", "least", "most"))


def _filter_multi_label_postings(
    postings: DataFrame, priority: Column, min_docs: int = 2
) -> DataFrame:
    """Keep the postings of tokens that span multiple labels and at least ``min_docs`` documents.

    Adds a ``hub`` column holding the label with the highest ``priority`` for each token.
    """
    sort_key = struct(priority, "label")
    aggregations = {
        "best": (F.max, sort_key),
        "worst": (F.min, sort_key),
        "holders": (F.sum, lit(1)),
    }
    with_stats = with_key_totals(postings, "key", "doc_id", **aggregations)
    multi_label = with_stats.where(
        f"best.label <> worst.label AND holders >= {min_docs}"
    )
    return multi_label.withColumn("hub", col("best.label")).drop(*aggregations)


@dataclass(frozen=True)
class _LinkSearch:
    """Finds matching pairs in ``sets``, a DataFrame of ``doc_id``, ``size`` and ``tokens``."""

    sets: DataFrame
    filters: PrefixFilters
    block_tokens: int

    def links_to_hubs(self, postings: DataFrame) -> DataFrame:
        """Find links by comparing each document with the most common hub among its hot tokens.

        A token's hub is the document in which it has the earliest position.
        """
        hot_postings = _filter_multi_label_postings(
            postings.withColumn("label", col("doc_id")),
            -col("place"),
            _HOT_TOKEN_THRESHOLD,
        )
        hub_counts = (
            hot_postings.where("hub <> doc_id").groupBy("doc_id", "hub").count()
        )
        hub_assignments = hub_counts.groupBy("doc_id").agg(
            F.max(struct("count", "hub"))["hub"].alias("hub")
        )
        members = hub_assignments.select(
            "hub", explode(array("doc_id", "hub")).alias("doc_id")
        )
        return self._compare(
            members.withColumn("label", col("doc_id")), col("doc_id") == col("hub")
        )

    def links_between(self, postings: DataFrame, labels: DataFrame) -> DataFrame:
        """Return enough links to connect all matching components. A token's hub is its largest component."""
        labels_with_sizes = materialize(
            with_key_totals(labels, "label", "doc_id", members=(F.sum, lit(1)))
        )
        shared_postings = materialize(
            _filter_multi_label_postings(
                postings.join(labels_with_sizes, "doc_id"), col("members")
            )
        )
        candidate_postings = _apply_positional_filter(
            shared_postings, float(self.filters.threshold)
        )
        return self._compare(
            _filter_multi_label_postings(candidate_postings, col("members")),
            col("label") != col("hub"),
        )

    def _compare(self, members: DataFrame, is_probe: Column) -> DataFrame:
        """Compare each hub's probe documents with all its members and return links between their labels.

        Hubs are hashed into buckets (``lane``) of about one block each, and a bucket is normally one tile.
        In a skewed bucket, probes and non-probes are split into separate blocks, and each probe block is
        compared with every block.
        """
        members = members.select(
            "hub", "doc_id", "label", is_probe.alias("is_probe")
        ).distinct()
        weights = self.sets.select(
            "doc_id", (col("size") + _DOCUMENT_TOKENS).alias("weight")
        )
        members, metrics = materialize_with_metrics(
            members.join(weights, "doc_id"), weight=F.sum("weight")
        )
        total_weight = metrics["weight"] or 1
        # Smaller blocks spread the work over all tasks, but are replicated to more tiles in a skewed bucket.
        weight_per_task = total_weight / get_parallelism(members.sparkSession)
        block_tokens = min(self.block_tokens, max(_MIN_BLOCK_TOKENS, weight_per_task))
        num_buckets = math.ceil(total_weight / block_tokens)
        bucketed = members.groupBy(
            hash_bucket(num_buckets, "hub").alias("lane"), "doc_id", "label", "weight"
        ).agg(F.max("is_probe").alias("is_probe"))
        is_probe = col("is_probe")
        num_probe_blocks = col("probes")
        num_other_blocks = col("others")
        load = col("weight") / block_tokens
        is_skewed = F.sum(load) > 2
        block_counts = bucketed.groupBy("lane").agg(
            when(is_skewed, ceil(F.sum(load * is_probe.cast("int"))))
            .otherwise(1)
            .alias("probes"),
            when(is_skewed, ceil(F.sum(load * (~is_probe).cast("int"))))
            .otherwise(0)
            .alias("others"),
        )
        in_probe_block = is_probe | (num_other_blocks == 0)
        block = when(
            in_probe_block, hash_bucket(num_probe_blocks, "doc_id", "lane")
        ).otherwise(num_probe_blocks + hash_bucket(num_other_blocks, "doc_id", "lane"))
        num_paired_blocks = when(
            in_probe_block, num_probe_blocks + num_other_blocks
        ).otherwise(num_probe_blocks)
        block_assignments = bucketed.join(side_table(block_counts), "lane").select(
            "doc_id",
            "label",
            "lane",
            block.alias("block"),
            num_paired_blocks.alias("partners"),
        )
        tiles = (
            self.sets.join(materialize_ids(block_assignments).for_join(), "doc_id")
            .withColumn("partner", explode_buckets(col("partners")))
            .withColumns(
                {"low": least("block", "partner"), "high": greatest("block", "partner")}
            )
            .select(*_TILE_KEYS, "block", "label", "tokens")
            .groupBy(*_TILE_KEYS)
        )
        filters = self.filters
        links = tiles.applyInArrow(
            lambda tile: _link_tile(tile, filters), "node_a long, node_b long"
        )
        # Materialize so that downstream steps do not start a second Python worker in each comparison task.
        return materialize(links)


def _build_prefix_postings(
    docs: DataFrame, token_order: _PrimaryTokenOrder, filters: PrefixFilters
) -> DataFrame:
    """Build postings for the shared prefix tokens and for each document's first token.

    Each posting includes the token's position (``place``) and the ``size`` of its set.
    """

    def emit_postings(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            sets = token_order.sets(chunk["text"])
            prefixes = filters.prefixes(sets)
            doc_idx = prefixes.owners()
            yield pa.record_batch(
                {
                    "key": prefixes.values.view(np.int64),
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "size": sets.lengths[doc_idx],
                    "place": prefixes.places(),
                }
            )

    postings = emit_keyed_rows(
        docs, emit_postings, "key long, doc_id long, size long, place long"
    )
    return materialize(postings.where("is_shared OR place = 0"))


def _build_token_sets(docs: DataFrame, token_order: _PrimaryTokenOrder) -> DataFrame:
    def tokenize_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        sets = token_order.sets(chunk["text"])
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": sets.lengths,
                "tokens": sets.to_binary(),
            }
        )

    sets = map_text_chunks(
        docs, tokenize_chunk, "doc_id long, size long, tokens binary"
    )
    return materialize(sets.withColumn("digest", unhex(sha2("tokens", 256))))


def _compute_components(
    docs: DataFrame, shingle_words: int, filters: PrefixFilters, block_tokens: int
) -> DataFrame:
    bucket_counts = sum_corpus_counts(
        docs.select("text"),
        lambda counts, batches: _count_shingle_buckets(counts, batches, shingle_words),
        _SHINGLE_CELLS + _WORD_CELLS,
    )
    token_order = _PrimaryTokenOrder.of(bucket_counts, shingle_words)
    postings = _build_prefix_postings(docs, token_order, filters)
    shared_postings = postings.where("is_shared").drop("is_shared")
    candidate_postings = _apply_positional_filter(
        shared_postings, float(filters.threshold)
    )
    candidate_ids = materialize_ids(candidate_postings.select("doc_id").distinct())
    sets = _build_token_sets(
        docs.join(candidate_ids.for_join(), "doc_id", "left_semi"), token_order
    )

    digest_labels = with_key_totals(
        sets.select("digest", "doc_id"), "digest", "doc_id", label=(F.min, "doc_id")
    )
    duplicates = materialize(
        digest_labels.where("label <> doc_id").select("label", "doc_id")
    )
    search = _LinkSearch(sets, filters, block_tokens)
    hub_components = connected_components(
        search.links_to_hubs(candidate_postings.join(duplicates, "doc_id", "left_anti"))
    )
    labels = (
        candidate_ids.rows.join(duplicates, "doc_id", "left_anti")
        .join(hub_components.toDF("label", "doc_id"), "doc_id", "left")
        .withColumn("label", coalesce("label", "doc_id"))
    )
    components = connected_components(
        search.links_between(shared_postings, labels)
        .union(hub_components)
        .union(duplicates)
    )
    return (
        docs.select("doc_id")
        .join(postings.where("place = 0"), "doc_id", "left")
        .join(components.toDF("label", "doc_id"), "doc_id", "left")
        .select("doc_id", coalesce("size", lit(0)), coalesce("label", "doc_id"))
        .toDF("doc_id", "n_shingles", "component_id")
    )


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    num_orders: int = 3,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each document is represented by its
    set of hashed shingles of ``shingle_words`` words; a shorter document forms a single shingle. Returns
    ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the component). Each task compares
    two blocks of up to about ``block_tokens`` shingles at a time.

    The threshold is inclusive, and long texts are compared in full. A text that is null or contains no
    words has an empty set and is never linked. Rows with a null id are dropped, duplicate ids keep the row
    with the greatest text, other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or num_orders < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words and orders must be positive"
        )
    filters = PrefixFilters(Fraction(threshold).limit_denominator(10**6), num_orders)
    return build_and_materialize(
        docs.sparkSession,
        lambda: _compute_components(
            documents(docs, id_col, text_col), shingle_words, filters, block_tokens
        ),
    )
