"""Deduplicate passages across documents using compact windows (Peng, Wang and Deng, 2023).

A document is a sequence of *tokens*, the hashes of its word shingles, and a *passage* is any run of
tokens that spans ``min_words``. A passage is repeated if a document with a smaller id has a similar one.

1. For each hash function, every node of the Cartesian tree over the token hashes is a compact window:
   it represents all subsequences that have its token as their min-hash.
2. Identical windows are matched to their first occurrence, which represents them in later steps. A text
   shared by a million documents therefore produces a million matches rather than all pairs.
3. Every other window is compared with earlier windows of the same signature, in tiles of bounded size.
   Exact Jaccard similarity is verified at every alignment, until no candidate can extend the match.
4. If a signature is too *hot* for one tile, a window is compared only with candidates that can extend its
   match: the first document containing each token it may repeat, then candidates that contain its rarest
   tokens and pass the size filter. Windows with largely overlapping candidate sets share one copy of
   them, and large many-to-many comparisons are pruned by checking the earliest candidates first.
5. The first hash function runs alone and finds nearly all matches. The others verify only the remainder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stormkin.llm.frames import (
    Batches,
    build_and_materialize,
    documents,
    materialize_ids,
    map_batches,
    map_text_chunks,
    salted_join,
    with_key_totals,
)
from stormkin.llm.passage_search import PassageSearch
from stormkin.llm.postings import (
    POSTING_PACKS_SCHEMA,
    build_block_postings,
    find_seen_tokens,
    pack_postings,
    find_shared_postings,
    unpack_postings,
)
from stormkin.llm.ragged import (
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)
from stormkin.llm.signatures import find_shared_windows, chunk_by_group
from stormkin.llm.words import CHUNK_BYTES, Words, hash_shingles, iter_text_chunks
from stormkin.operators.ranking import top_per_group
from stormkin.operators.spread import explode_buckets, hash_bucket
from stormkin.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from stormkin.session import get_parallelism

_TOKEN = np.dtype("<u4")
_HASHES_PER_TURN = 8
_SPANS = "doc_id long, source_id long, start int, end int"
_KNOWN = "known array<struct<start: int, end: int>>"
_REQUESTS = f"key long, doc_id long, start int, end int, {_KNOWN}, target long, size int, share double"
_ASKER = ["key", "doc_id", "start", "end", "known"]
_SIZED = "key long, seed int, start int, end int, doc_id long, size int"
# A chunk's tokens are scanned many times, so they should fit in the CPU cache.
_CACHED_BYTES = CHUNK_BYTES // 4

# A signature with more windows than this is hot. Its windows are split into lanes; a tile pairs two lanes.
_WINDOWS_PER_LANE = 1024
# A single candidate is cheap to replicate, so it is compared with its requesting windows in smaller tiles.
_ASKERS_PER_FIRST_HOLDER = 64
_WINDOWS_PER_BUCKET = 8192

# Multiplying by an odd number permutes positions modulo 2**32, and its modular inverse restores them.
_SCRAMBLE = 0x9E3779B1
_UNSCRAMBLE = pow(_SCRAMBLE, -1, 2**32)
_RADIX = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class PassageRule:
    """Passages of ``min_words`` match if the Jaccard similarity of their shingles is at least ``threshold``.

    A pair is verified if any of its ``hashes`` min-hashes collides, so a pair with similarity ``s`` is
    missed with probability ``(1 - s) ** hashes``, and exact duplicates are never missed. With the defaults
    that is under three in a million at the threshold, whether words were changed, inserted or deleted.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 8

    def __post_init__(self) -> None:
        if not (1 <= self.shingle_words <= self.min_words and self.hashes >= 1):
            raise ValueError(
                "shingle_words must lie from 1 to min_words, and hashes must be positive"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie in (0, 1]")

    @property
    def width(self) -> int:
        """The number of tokens in a passage."""
        return self.min_words - self.shingle_words + 1

    def tokens(self, texts: pa.Array) -> Ragged:
        return hash_shingles(Words.between_blanks(texts).hashes(), self.shingle_words)


def build_compact_windows(hashes: Ragged, width: int) -> np.ndarray:
    """Build each row's Cartesian tree level by level, keeping nodes that span at least ``width`` hashes.

    Returns four arrays: the row index and, within that row, the ``left`` bound, the position of the
    minimum hash and the ``right`` bound (exclusive). Ties are broken by permuted position, which keeps
    the tree shallow for repetitive text.
    """
    keys = np.append(
        hashes.values >> 32 << 32 | hashes.places().astype(np.uint32) * _SCRAMBLE,
        np.uint64(0),
    )
    row = np.arange(len(hashes))
    left = np.zeros(len(hashes), dtype=np.int64)
    right = hashes.lengths
    levels = [np.empty((4, 0), dtype=np.int64)]
    while (is_wide := right - left >= width).any():
        row = row[is_wide]
        left = left[is_wide]
        right = right[is_wide]
        bounds = (np.column_stack([left, right]) + hashes.offsets[row, None]).ravel()
        min_keys = np.minimum.reduceat(keys[: bounds[-1] + 1], bounds)[::2]
        pivot = (min_keys.astype(np.uint32) * _UNSCRAMBLE).astype(np.int64)
        levels.append(np.stack([row, left, pivot, right]))
        left = np.column_stack([left, pivot + 1]).ravel()
        right = np.column_stack([pivot, right]).ravel()
        row = np.repeat(row, 2)
    return np.concatenate(levels, axis=1)


def _make_range_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes an order-sensitive 64-bit hash of ``values[start:end]`` in O(1)."""
    powers, inverse_powers = (
        np.full(len(values), base, np.uint64).cumprod()
        for base in (_RADIX, pow(_RADIX, -1, 2**64))
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(values * powers))
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverse_powers[starts]
    )


def _generate_windows(batches: Batches, rule: PassageRule) -> Batches:
    """Yield the compact windows for every hash function. Their passages cover the words ``[start, end)``."""
    for chunk in iter_text_chunks(batches, _CACHED_BYTES):
        tokens = rule.tokens(chunk["text"])
        hash_ranges = _make_range_hasher(tokens.values)
        for seed in range(rule.hashes):
            hashes = tokens.holding(mix64(tokens.values + np.uint64(seed)))
            row, left, pivot, right = build_compact_windows(hashes, rule.width)
            start = np.maximum(left, pivot - rule.width + 1)
            end = np.minimum(right, pivot + rule.width)
            row_offset = hashes.offsets[row]
            key = hashes.values[row_offset + pivot]
            yield pa.record_batch(
                {
                    "key": key.view(np.int64),
                    "content": (
                        key ^ hash_ranges(row_offset + start, row_offset + end)
                    ).view(np.int64),
                    "seed": np.full(len(row), seed, dtype=np.int32),
                    "doc_id": chunk["doc_id"].take(row),
                    "start": start.astype(np.int32),
                    "end": (end + rule.shingle_words - 1).astype(np.int32),
                }
            )


def find_overlaps(
    intervals: DataFrame, keys: Sequence[str], min_depth: int
) -> DataFrame:
    """Return, for each key, the maximal ranges ``[start, end)`` covered by at least ``min_depth`` intervals."""
    deltas = array(
        struct(col("start").alias("at"), lit(1).alias("step")),
        struct(col("end").alias("at"), lit(-1).alias("step")),
    )
    sweep = Window.partitionBy(*keys).orderBy("at")
    is_covered = F.sum("step").over(sweep) >= min_depth
    events = intervals.select(*keys, inline(deltas)).select(
        *keys, "at", is_covered.alias("is_deep")
    )
    transitions = events.withColumn(
        "was_deep", lag("is_deep", 1, False).over(sweep)
    ).where("is_deep <> was_deep")
    runs = transitions.withColumn("end", lead("at").over(sweep)).where("is_deep")
    return runs.select(*keys, col("at").alias("start"), "end")


def _to_token_spans(
    spans: pa.Array, window_starts: np.ndarray, rule: PassageRule
) -> Ragged:
    """Convert each window's word spans to ``(start, end)`` token offsets relative to the window."""
    bounds = np.column_stack([bound.to_numpy() for bound in spans.flatten().flatten()])
    word_spans = Ragged(
        bounds, lengths_to_offsets(pc.list_value_length(spans).fill_null(0).to_numpy())
    )
    return word_spans.holding(
        bounds - window_starts[word_spans.owners(), None] - [0, rule.shingle_words - 1]
    )


def _verify_passages(windows: pa.RecordBatch, rule: PassageRule) -> pa.RecordBatch:
    """Return the word span of each run of matching passages, from its first to its last shared shingle."""
    tiles, doc_ids, window_starts = (
        windows[name].to_numpy() for name in ("tile", "doc_id", "start")
    )
    known_spans = _to_token_spans(windows["known"], window_starts, rule)
    tokens = Ragged.from_binary(windows["tokens"], _TOKEN)
    matches = PassageSearch(tokens, tiles, doc_ids, rule.width, rule.threshold).repeats(
        known_spans
    )
    window_idx, source_idx, start, end = np.fromiter(matches, (np.int32, 4)).T
    return pa.record_batch(
        {
            "doc_id": doc_ids[window_idx],
            "source_id": doc_ids[source_idx],
            "start": window_starts[window_idx] + start,
            "end": window_starts[window_idx] + end + rule.shingle_words - 1,
        }
    )


def _with_known_spans(windows: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the ``known`` spans that overlap each window, and ``is_open`` if none of them fully covers it."""
    start, end = col("start"), col("end")
    known_spans = spans.groupBy("doc_id").agg(
        collect_set(struct("start", "end")).alias("known")
    )
    is_covered = exists(
        "known", lambda span: (span["start"] <= start) & (end <= span["end"])
    )
    return windows.join(known_spans.hint("merge"), "doc_id", "left").withColumns(
        {
            "known": F.filter(
                "known", lambda span: (span["start"] < end) & (start < span["end"])
            ),
            "is_open": ~coalesce(is_covered, lit(False)),
        }
    )


def _build_signature_tiles(windows: DataFrame) -> DataFrame:
    """Build a ``tile`` per signature whose open windows have earlier candidates, up to the last open one."""
    by_signature = Window.partitionBy("key")
    doc_id = col("doc_id")
    bounds = {"first": F.min(doc_id), "last": F.max(when(col("is_open"), doc_id))}
    with_bounds = windows.withColumns(
        {name: bound.over(by_signature) for name, bound in bounds.items()}
    )
    return with_bounds.where("first < last AND doc_id <= last").withColumnRenamed(
        "key", "tile"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans per document and source, like :func:`find_overlaps` at depth 1 but in a single pass."""
    sweep = Window.partitionBy("doc_id", "source_id").orderBy("start")
    preceding_rows = sweep.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = sweep.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_max_end = spans.withColumns(
        {
            "reached": F.max("end").over(preceding_rows),
            "last": F.max("end").over(all_rows),
        }
    )
    runs = with_max_end.where("reached IS NULL OR reached < start")
    return runs.withColumn("end", coalesce(lead("reached").over(sweep), "last")).select(
        spans.columns
    )


def _with_texts(per_document: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a table with one row per document, without shuffling the other documents' text."""
    per_document = materialize(per_document)
    matched_docs = docs.join(
        materialize_ids(per_document.select("doc_id")).for_join(), "doc_id", "left_semi"
    )
    num_partitions = get_parallelism(docs.sparkSession)
    return matched_docs.repartition(num_partitions, "doc_id").join(
        per_document.hint("merge"), "doc_id"
    )


def _iter_window_tokens(
    docs: pa.RecordBatch, rule: PassageRule
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield size-bounded batches of the documents' ``windows``, with ``doc_id`` added, and their tokens."""
    tokens = rule.tokens(docs["text"])
    row = pc.list_parent_indices(docs["windows"]).to_numpy()
    windows = pa.RecordBatch.from_struct_array(docs["windows"].flatten())
    windows = windows.append_column("doc_id", docs["doc_id"].take(row))
    start = windows["start"].to_numpy()
    end = windows["end"].to_numpy()
    token_starts = tokens.offsets[row] + start
    lengths = end - start - rule.shingle_words + 1
    for batch_slice in slice_by_weight(lengths, _CACHED_BYTES // _TOKEN.itemsize):
        window_tokens = tokens.values[
            concat_ranges(token_starts[batch_slice], lengths[batch_slice])
        ]
        yield windows[batch_slice], Ragged(
            window_tokens, lengths_to_offsets(lengths[batch_slice])
        )


def _alike_spans(
    tiled: DataFrame, found: DataFrame, docs: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find the spans where a window matches an earlier one in its tile, and merge them with ``found``."""

    def attach_tokens(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _CACHED_BYTES):
            for windows, tokens in _iter_window_tokens(chunk, rule):
                token_bytes = tokens.holding(tokens.values.astype(_TOKEN)).to_binary()
                yield windows.select(
                    ["tile", "doc_id", "start", "known"]
                ).append_column("tokens", token_bytes)

    def verify(batches: Batches) -> Batches:
        return (
            _verify_passages(chunk, rule)
            for chunk in chunk_by_group(batches, "tile", "tokens", _CACHED_BYTES)
        )

    windows_agg = collect_list(struct("tile", "start", "end", "known")).alias("windows")
    texts = _with_texts(tiled.groupBy("doc_id").agg(windows_agg), docs)
    tiles = map_batches(
        texts,
        attach_tokens,
        f"tile long, doc_id long, start int, {_KNOWN}, tokens binary",
    )
    tiles = tiles.repartition(get_parallelism(docs.sparkSession), "tile")
    new_spans = map_batches(
        tiles.sortWithinPartitions("tile", "doc_id", "start"), verify, _SPANS
    )
    return materialize(_merge_spans(found.union(new_spans)))


def _shared_tokens(docs: DataFrame, window_count: int, rule: PassageRule) -> DataFrame:
    """Return the postings of each ``token`` that occurs in the ``windows`` of multiple documents."""
    num_buckets = max(
        get_parallelism(docs.sparkSession), window_count // _WINDOWS_PER_BUCKET
    )

    def build_postings(chunk: pa.RecordBatch) -> pa.RecordBatch:
        tokens = rule.tokens(chunk["text"])
        doc_offsets = tokens.offsets[pc.list_parent_indices(chunk["windows"])]
        size = len(tokens.values) + 1
        start, end = (
            doc_offsets + chunk["windows"].flatten().field(name).to_numpy()
            for name in ("start", "end")
        )
        deltas = np.bincount(start, minlength=size) - np.bincount(
            end - rule.shingle_words + 1, minlength=size
        )
        positions = np.flatnonzero(np.cumsum(deltas))
        doc_ids = chunk["doc_id"].to_numpy()[tokens.owners()[positions]]
        return pack_postings(
            build_block_postings(doc_ids, tokens.values[positions].view(np.int64)),
            num_buckets,
        )

    return find_shared_postings(
        unpack_postings(map_text_chunks(docs, build_postings, POSTING_PACKS_SCHEMA))
    )


def _build_isolated_search(
    windows: pa.RecordBatch, tokens: Ragged, rule: PassageRule
) -> PassageSearch:
    """Build a search with one tile per window, to compute bounds that do not depend on other windows."""
    tokens_u32 = tokens.holding(tokens.values.astype(_TOKEN))
    doc_ids = windows["doc_id"].to_numpy()
    return PassageSearch(
        tokens_u32, np.arange(len(tokens)), doc_ids, rule.width, rule.threshold
    )


def _compute_window_sizes(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each window with its ``size``, the minimum distinct token count over its passages."""

    def compute_sizes(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _CACHED_BYTES):
            for windows, tokens in _iter_window_tokens(chunk, rule):
                yield windows.append_column(
                    "size",
                    pa.array(
                        _build_isolated_search(windows, tokens, rule).least_sizes,
                        pa.int32(),
                    ),
                )

    return map_batches(docs, compute_sizes, _SIZED)


def _generate_token_requests(
    docs: pa.RecordBatch, rule: PassageRule, of_first: bool
) -> Batches:
    """Yield requests for the tokens of which a candidate needs at least one to extend a window's match.

    With ``of_first``, a request targets the token's first document instead. Only candidates up to ``size``
    are requested. ``share`` is the token's document frequency divided by that of the window's signature.
    """
    seen_tokens, first_doc_ids, doc_freqs = (
        field.to_numpy() for field in docs["old"].flatten().flatten()
    )
    seen_tokens, unique_idx = np.unique(seen_tokens, return_index=True)
    seen_tokens = pd.Index(seen_tokens)
    first_doc_ids = first_doc_ids[unique_idx]
    doc_freqs = doc_freqs[unique_idx]
    for windows, tokens in _iter_window_tokens(docs, rule):
        key, seed, doc_id, start = (
            windows[name].to_numpy() for name in ("key", "seed", "doc_id", "start")
        )
        window_idx = tokens.owners()
        token = tokens.values.view(np.int64)
        seen_idx = seen_tokens.get_indexer(token)
        first_doc_id = first_doc_ids[seen_idx]
        search = _build_isolated_search(windows, tokens, rule)
        repeatable = search.repeatable(
            (seen_idx >= 0) & (first_doc_id < doc_id[window_idx])
        )
        needed = search.beyond(
            repeatable, _to_token_spans(windows["known"], start, rule)
        )
        is_signature = (
            mix64((token + seed[window_idx]).view(np.uint64)).view(np.int64)
            == key[window_idx]
        )
        sizes = (
            needed * rule.width
            if of_first
            else search.partner_sizes(needed, repeatable, doc_freqs[seen_idx])
        )
        signature_freqs = np.ones(len(tokens))
        signature_mask = is_signature & repeatable
        signature_freqs[window_idx[signature_mask]] = doc_freqs[
            seen_idx[signature_mask]
        ]
        target = first_doc_id if of_first else token
        request_idx = np.flatnonzero(sizes)
        request_idx = request_idx[
            ~pd.DataFrame(
                {"window": window_idx[request_idx], "target": target[request_idx]}
            ).duplicated()
        ]
        requests = windows.select(["key", "doc_id", "start", "end", "known"]).take(
            window_idx[request_idx]
        )
        requests = requests.append_column("target", pa.array(target[request_idx]))
        requests = requests.append_column(
            "size", pa.array(sizes[request_idx], pa.int32())
        )
        yield requests.append_column(
            "share",
            pa.array(
                doc_freqs[seen_idx[request_idx]]
                / signature_freqs[window_idx[request_idx]]
            ),
        )


def _consolidate_requests(askers: DataFrame) -> DataFrame:
    """Request all candidates of a signature, using a null ``target``, where that reduces replication.

    Requesting a ``token`` replicates its ``share`` of the candidates. The alternative sends each requesting
    window to every candidate lane, replicating the candidates only once per lane of requests. A window
    keeps its token requests for larger candidates, and tokens with identical requesters share one target.
    """
    share = col("share")
    size = col("size")
    by_window = Window.partitionBy("key", "doc_id", "start", "end")
    aggregates = {
        "askers": (F.sum, lit(1)),
        "party": (bit_xor, xxhash64("doc_id", "start", "end")),
    }
    requests = askers.withColumn("request", xxhash64("key", "target"))
    requests = with_key_totals(requests, "request", "doc_id", **aggregates)
    is_broad = (2 * share >= 1) | (2 * col("askers") <= share * _WINDOWS_PER_LANE)
    requests = requests.withColumn(
        "is_broad", is_broad | (F.sum(share).over(by_window.orderBy(share)) >= 1)
    )
    max_broad_size = F.max(when(col("is_broad"), size).otherwise(0)).over(by_window)
    return requests.select(
        *_ASKER,
        when(size > max_broad_size, col("target")).alias("token"),
        when(size > max_broad_size, col("party")).alias("target"),
        greatest(size, max_broad_size).alias("size"),
    )


def _find_candidate_windows(
    askers: DataFrame, windows: DataFrame, shared_postings: DataFrame
) -> DataFrame:
    """Return, for each requested ``key`` and ``target``, the windows of the documents that contain both."""
    requested = askers.select("key", "token", "target").distinct()
    postings = salted_join(
        shared_postings.select("token", "block", "doc_ids"), requested, "token", "block"
    )
    candidate_docs = postings.select(
        "key", "target", explode("doc_ids").alias("doc_id")
    ).distinct()
    broad_keys = materialize_ids(requested.where("target IS NULL").select("key"))
    broad_candidates = windows.join(
        broad_keys.for_join(), "key", "left_semi"
    ).withColumn("target", lit(None))
    return windows.join(candidate_docs.hint("merge"), ["key", "doc_id"]).unionByName(
        broad_candidates
    )


def _assign_request_lanes(
    askers: DataFrame, holders: DataFrame, requests_per_lane: int
) -> DataFrame:
    """Partition the requests (``askers``) and candidates (``holders``) of each key and target into lanes.

    Candidates are ordered by ascending ``size`` and requests by descending, so a window only needs the first
    ``partners`` lanes of the other side. Windows with no size-compatible counterpart are dropped.
    """
    is_request = col("is_asker")
    askers = askers.groupBy(*_ASKER, "target").agg(F.max("size").alias("size"))
    holders = holders.withColumn("known", array(struct("start", "end"))).select(
        askers.columns
    )
    combined = askers.withColumn("is_asker", lit(True)).union(
        holders.withColumn("is_asker", lit(False))
    )
    combined = combined.withColumn("request", xxhash64("key", "target")).drop(
        "key", "target"
    )
    combined = materialize(combined).withColumn(
        "kind", xxhash64("request", "is_asker", "size")
    )

    by_size = Window.partitionBy("request").orderBy("size")
    same_or_larger = by_size.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    size_counts = (
        combined.groupBy("kind", "request", "is_asker", "size")
        .count()
        .select(
            "kind",
            "count",
            F.sum(when(is_request, col("count"))).over(same_or_larger).alias("askers"),
            F.sum(when(~is_request, col("count"))).over(by_size).alias("holders"),
        )
    )
    eligible = salted_join(
        combined, size_counts.where("askers > 0 AND holders > 0"), "kind", "doc_id"
    )
    rank_offset = hash_bucket(col("count"), "doc_id", "start")
    request_lane = ceil(
        (col("askers") - when(is_request, rank_offset).otherwise(0)) / requests_per_lane
    )
    candidate_lane = ceil(
        (col("holders") - when(is_request, 0).otherwise(rank_offset))
        / _WINDOWS_PER_LANE
    )
    lane = when(is_request, request_lane).otherwise(candidate_lane)
    num_partners = when(is_request, candidate_lane).otherwise(request_lane)
    return eligible.withColumns({"lane": lane - 1, "partners": num_partners})


def _replicate_to_tiles(lane_assignments: DataFrame) -> DataFrame:
    """Replicate each window once per partner lane, adding the ``tile`` id of that pair of lanes."""
    is_request = col("is_asker")
    lane = col("lane")
    partner_lane = col("other")
    lane_pair = when(is_request, array(lane, partner_lane)).otherwise(
        array(partner_lane, lane)
    )
    replicated = lane_assignments.withColumn("other", explode_buckets(col("partners")))
    return replicated.withColumn("tile", xxhash64("request", lane_pair))


def _find_hot_signature_spans(
    windows: DataFrame,
    found: DataFrame,
    docs: DataFrame,
    shared_postings: DataFrame,
    old: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Find the repeated spans in windows with hot signatures, and merge them with ``found``.

    A common line in otherwise unique text generates no requests, and a common passage is resolved against
    the first documents containing its tokens. Only windows whose match can still grow are then compared with
    all their candidates. If both sides need several lanes, the earliest candidates are checked first and the
    requests are regenerated.
    """
    windows_agg = collect_list(struct("key", "seed", "start", "end", "known")).alias(
        "windows"
    )

    def build_requests(
        query_windows: DataFrame, spans: DataFrame, of_first: bool
    ) -> tuple[DataFrame, int]:
        def generate_requests(batches: Batches) -> Batches:
            for chunk in iter_text_chunks(batches, _CACHED_BYTES):
                yield from _generate_token_requests(chunk, rule, of_first)

        unresolved = _with_known_spans(
            query_windows, find_overlaps(spans, ["doc_id"], 1)
        ).where("is_open")
        query_docs = _with_texts(unresolved.groupBy("doc_id").agg(windows_agg), docs)
        return materialize_with_count(
            map_batches(
                query_docs.join(old.hint("merge"), "doc_id"),
                generate_requests,
                _REQUESTS,
            )
        )

    def compare_lanes(lane_assignments: DataFrame, spans: DataFrame) -> DataFrame:
        return _alike_spans(_replicate_to_tiles(lane_assignments), spans, docs, rule)

    requests, request_count = build_requests(windows, found, of_first=True)
    if not request_count:
        return found
    targets = requests.select("key", "target").distinct().hint("merge")
    candidates = windows.withColumn("target", col("doc_id")).join(
        targets, ["key", "target"]
    )
    found = compare_lanes(
        _assign_request_lanes(requests, candidates, _ASKERS_PER_FIRST_HOLDER), found
    )

    for is_last in (False, True):
        # Known spans only grow, so a window that made no requests will not make any later.
        active_windows = windows.join(
            requests.hint("merge"), ["doc_id", "key", "start"], "left_semi"
        )
        requests, request_count = build_requests(active_windows, found, of_first=False)
        if not request_count:
            return found
        requests = materialize(_consolidate_requests(requests))
        candidates = _find_candidate_windows(requests, windows, shared_postings)
        multi_lane_count = count_if((col("lane") > 0) & (col("partners") > 1))
        lane_assignments, metrics = materialize_with_metrics(
            _assign_request_lanes(requests, candidates, _WINDOWS_PER_LANE),
            crossed=multi_lane_count,
        )
        if is_last or not metrics["crossed"]:
            break
        order = [col("doc_id"), col("start"), col("end")]
        earliest = top_per_group(
            candidates, ["key", "target", "size"], order, _WINDOWS_PER_LANE // 2
        )
        found = compare_lanes(
            _assign_request_lanes(requests, earliest, _WINDOWS_PER_LANE), found
        )
    return compare_lanes(lane_assignments, found)


def _filter_spans_by_length(spans: DataFrame, min_words: int) -> DataFrame:
    """Keep spans of at least ``min_words``, plus shorter ones that extend a merged run of that length."""
    start, end = col("start"), col("end")
    sweep = Window.partitionBy("doc_id").orderBy(start, end.desc(), "source_id")
    prev_max_end = coalesce(
        F.max(end).over(sweep.rowsBetween(Window.unboundedPreceding, -1)), lit(-1)
    )
    annotated = spans.withColumn("reached", prev_max_end)
    annotated = annotated.withColumn(
        "stretch", count_if(start > col("reached")).over(sweep)
    )
    by_run = Window.partitionBy("doc_id", "stretch")
    run_length = when(
        end > col("reached"), F.max(end).over(by_run) - F.min(start).over(by_run)
    )
    with_lengths = annotated.withColumn("words", run_length.otherwise(end - start))
    return with_lengths.where(col("words") >= min_words).select(spans.columns)


def _find_repeated_spans(docs: DataFrame, rule: PassageRule) -> DataFrame:
    spans, candidates = find_shared_windows(
        docs, lambda batches: _generate_windows(batches, rule), _WINDOWS_PER_LANE
    )
    cold_windows = candidates.where("NOT is_hot")
    hot_windows = candidates.where("is_hot")
    seed_bounds = [0, *range(1, rule.hashes, _HASHES_PER_TURN), rule.hashes]
    seed_filters = [
        col("seed").between(start, stop - 1) for start, stop in pairwise(seed_bounds)
    ]
    # Until the first round merges them, there are too many exact-duplicate spans to collect per window.
    known_spans = spans.limit(0)
    for seed_filter in seed_filters:
        tiled = _build_signature_tiles(
            _with_known_spans(cold_windows.where(seed_filter), known_spans)
        )
        spans = known_spans = _alike_spans(tiled, spans, docs, rule)
    if hot_count := hot_windows.count():
        windows_agg = collect_list(struct("key", "seed", "start", "end")).alias(
            "windows"
        )
        hot_docs = materialize(
            _with_texts(hot_windows.groupBy("doc_id").agg(windows_agg), docs)
        )
        shared_postings = _shared_tokens(hot_docs, hot_count, rule)
        seen_tokens = find_seen_tokens(shared_postings)
        hot_windows = materialize(_compute_window_sizes(hot_docs, rule))
        for seed_filter in seed_filters:
            spans = _find_hot_signature_spans(
                hot_windows.where(seed_filter),
                spans,
                hot_docs.drop("windows"),
                shared_postings,
                seen_tokens,
                rule,
            )
    return _filter_spans_by_length(spans, rule.min_words)


def find_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the word spans ``[start, end)`` of ``doc_id`` that repeat the earlier document ``source_id``.

    Words are split on ASCII whitespace, indexed from 0, and compared after ASCII lowercasing. Spans from
    different sources may overlap, and each merged run has at least ``min_words``. A source that adds no
    words to another source's span may be omitted. Repeats within a single document are ignored.

    Null, empty and short texts have no passages, and long texts are searched in full. Rows with a null id
    are dropped, duplicate ids resolve to the row with the greatest text, other columns are ignored, and
    empty input gives an empty result.
    """
    return build_and_materialize(
        docs.sparkSession,
        lambda: _find_repeated_spans(documents(docs, id_col, text_col), rule),
    )


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Remove each span and its trailing whitespace from the text."""
    has_spans = pc.greater(pc.list_value_length(chunk["spans"]), 0)
    texts = chunk["text"].filter(has_spans)
    spans = chunk["spans"].filter(has_spans)
    raw = Ragged.from_binary(texts)
    words = Words.between_blanks(texts)
    row = pc.list_parent_indices(spans).to_numpy()
    start_word, end_word = (
        words.offsets[row] + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    starts = words.starts[start_word]
    lengths = (
        np.minimum(
            np.append(words.starts, len(raw.values))[end_word], raw.offsets[row + 1]
        )
        - starts
    )
    new_lengths = raw.lengths - np.bincount(row, lengths, len(raw)).astype(np.int64)
    cleaned = Ragged(
        np.delete(raw.values, concat_ranges(starts, lengths)),
        lengths_to_offsets(new_lengths),
    ).to_binary()
    text = pc.replace_with_mask(
        chunk["text"].cast(pa.string()), has_spans, cleaned.cast(pa.string())
    )
    return chunk.drop_columns("text").append_column("text", text)


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated passages from every document except the first that contains them.

    Returns one row per document: ``doc_id``, ``shares_passage`` (also true for the source document), the
    merged ``spans`` that were removed, the ``removed_words`` count, and the remaining ``text``. Edge cases
    are handled as in :func:`find_repeated_passages`; text without repeats is unchanged, and null text
    becomes empty.
    """
    repeats = find_repeated_passages(docs, rule, id_col, text_col)
    removals = (
        find_overlaps(repeats, ["doc_id"], 1)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            F.sum(col("end") - col("start")).alias("removed_words"),
        )
    )
    matched_ids = repeats.select(
        explode(array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    annotations = matched_ids.withColumn("shares_passage", lit(True)).join(
        removals, "doc_id", "left"
    )
    annotated = (
        documents(docs, id_col, text_col)
        .join(annotations, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("shares_passage", lit(False)).alias("shares_passage"),
            coalesce("spans", array()).alias("spans"),
            coalesce("removed_words", lit(0)).alias("removed_words"),
            "text",
        )
    )
    return map_text_chunks(
        annotated, _remove_spans, annotated.schema.toNullable().toDDL()
    )
