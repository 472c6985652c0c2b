"""Task-local search for near-duplicate passages among windows that share a signature.

A window is a token sequence, and its passages are its runs of ``width`` tokens. Every passage contains the
window's MinHash token, so the passages that match any one other window form a single contiguous span.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from stormkin.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)

_TOKENS_PER_CHUNK = 2**17


class PassageSearch:
    """Compares each window with the windows of earlier documents in its tile, at every alignment.

    Windows must be sorted by tile and document. Pairs are pruned without comparison only by upper bounds.
    A passage's size is its distinct token count, and ``least_sizes`` holds the minimum for each window.
    """

    def __init__(
        self,
        tokens: Ragged,
        tiles: np.ndarray,
        doc_ids: np.ndarray,
        width: int,
        threshold: float,
    ):
        self._docs = doc_ids
        self._width = width
        self._threshold = threshold
        self._tiles = pd.factorize(tiles)[0]
        self._owners = tokens.owners()
        self._tile_offsets = lengths_to_offsets(np.bincount(self._tiles))
        # Codes are assigned in order of first appearance, so each tile gets its own contiguous range.
        codes = pd.factorize(self._tiles[self._owners] << 32 | tokens.values)[0]
        self._codes = tokens.holding(codes)
        order = np.sort(codes << 32 | np.arange(len(codes))) & 0xFFFFFFFF
        is_first = np.diff(codes[order], prepend=-1) > 0
        self._is_old = (
            doc_ids[self._owners[order[is_first]]][codes] < doc_ids[self._owners]
        )

        # Passages are sets, so a token only counts in passages that start after its previous occurrence.
        self._counts_from = np.empty_like(order)
        self._counts_from[order] = np.maximum(
            np.where(is_first, 0, np.roll(order, 1) + 1), order - width + 1
        )
        self._sizes = self._distinct(np.ones(len(codes), dtype=bool))
        passage_counts = tokens.lengths - width + 1
        self._passages = Ragged(
            concat_ranges(tokens.starts, passage_counts),
            lengths_to_offsets(passage_counts),
        )
        self.least_sizes = np.minimum.reduceat(
            self._sizes[self._passages.values], self._passages.starts
        )

    def _distinct(self, mask: np.ndarray) -> np.ndarray:
        """Count the distinct tokens selected by ``mask`` in the passage starting at each position."""
        increments = np.bincount(self._counts_from[mask], minlength=len(mask))
        return np.cumsum(increments - mask) + mask

    def _may_be_alike(
        self, overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold. Overestimating ``overlap`` or underestimating ``other_sizes`` loses no match."""
        return (
            overlap / (sizes + np.maximum(other_sizes - overlap, 0)) >= self._threshold
        )

    def _hopeful_passages(self) -> Ragged:
        """Return each window's candidate passages: those with enough tokens seen in the tile's earlier documents."""
        passages = self._passages.values
        min_sizes = np.minimum.reduceat(self.least_sizes, self._tile_offsets[:-1])[
            self._tiles
        ]
        overlap = self._distinct(self._is_old)[passages]
        candidates = passages[
            self._may_be_alike(
                overlap, self._sizes[passages], min_sizes[self._owners[passages]]
            )
        ]
        return Ragged(candidates, np.searchsorted(candidates, self._codes.offsets))

    def _open_windows(self, candidates: Ragged, known_spans: Ragged) -> np.ndarray:
        """Return the windows that may have a match not contained in a known span."""
        is_pending = candidates.lengths > 0
        seen_positions = np.flatnonzero(self._is_old)
        first, last = np.zeros((2, len(candidates)), dtype=np.int64)
        first[is_pending] = seen_positions[
            np.searchsorted(
                seen_positions, candidates.values[candidates.starts[is_pending]]
            )
        ]
        ends = candidates.values[candidates.offsets[1:][is_pending] - 1] + self._width
        last[is_pending] = seen_positions[np.searchsorted(seen_positions, ends) - 1]
        windows = known_spans.owners()
        start, end = known_spans.values.T + self._codes.starts[windows]
        is_pending[windows[(start <= first[windows]) & (last[windows] < end)]] = False
        return np.flatnonzero(is_pending)

    def _holder_bits(self, tile_start: int, tile_end: int) -> np.ndarray:
        """Build a bitmap index from each token code in a tile to the windows that contain it."""
        part = slice(self._codes.offsets[tile_start], self._codes.offsets[tile_end])
        codes = self._codes.values[part] - self._codes[tile_start][0]
        windows = self._owners[part] - tile_start
        bitmap = np.zeros(
            (codes.max() + 1, (tile_end - tile_start + 7) // 8), dtype=np.uint8
        )
        np.bitwise_or.at(
            bitmap, (codes, windows // 8), (128 >> windows % 8).astype(np.uint8)
        )
        return bitmap

    def _members(
        self, window: int, passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks over the window for each passage: all its tokens, and their first occurrences only."""
        positions = np.arange(*self._codes.offsets[window : window + 2])
        starts = passages[:, None]
        inside = (starts <= positions) & (positions < starts + self._width)
        return inside.astype(np.float32), (
            inside & (self._counts_from[positions] <= starts)
        ).astype(np.float32)

    def _repeats_of(
        self,
        window: int,
        passages: np.ndarray,
        sources: np.ndarray,
        is_shared: np.ndarray,
        known_spans: np.ndarray,
    ) -> Iterator[tuple[int, int, int, int]]:
        """Verify source windows in order, skipping those that can only match within a span already found."""
        inside, distinct_mask = self._members(window, passages)
        sizes = self._sizes[passages, None]
        may_match = self._may_be_alike(
            distinct_mask @ is_shared.astype(np.float32),
            sizes,
            self.least_sizes[sources],
        )
        is_matchable = (inside.T @ may_match.astype(np.float32) > 0) & is_shared
        starts = is_matchable.argmax(axis=0)
        ends = len(is_shared) - is_matchable[::-1].argmax(axis=0)
        is_pending = may_match.any(axis=0)
        for start, end in known_spans:
            is_pending &= (starts < start) | (end < ends)
        while is_pending[index := is_pending.argmax()]:
            source, is_pending[index] = sources[index], False
            source_passages = self._passages[source]
            is_equal = self._codes[window][:, None] == self._codes[source]
            in_source = (
                is_equal.astype(np.float32)
                @ self._members(source, source_passages)[1].T
            )
            is_match = self._may_be_alike(
                distinct_mask @ in_source, sizes, self._sizes[source_passages]
            )
            shared_positions = np.flatnonzero(
                (inside.T @ is_match.astype(np.float32) * in_source).any(axis=1)
            )
            if len(shared_positions):
                start = shared_positions[0]
                end = shared_positions[-1] + 1
                yield window, source, start, end
                is_pending &= (starts < start) | (end < ends)

    def repeatable(self, is_shared: np.ndarray) -> np.ndarray:
        """Return a mask of the shared tokens in passages that have enough of them to reach the threshold."""
        passages = self._passages.values
        size = len(is_shared) + 1
        candidates = passages[
            self._distinct(is_shared)[passages] / self._sizes[passages]
            >= self._threshold
        ]
        deltas = np.bincount(candidates, minlength=size) - np.bincount(
            candidates + self._width, minlength=size
        )
        return is_shared & (np.cumsum(deltas)[:-1] > 0)

    def beyond(self, mask: np.ndarray, known_spans: Ragged) -> np.ndarray:
        """Return a copy of ``mask``, clearing in each window the known span with the most selected tokens.

        Only one span is cleared, because a match may bridge the gap between two without sharing a token in it.
        """
        windows = known_spans.owners()
        prefix_sums = lengths_to_offsets(mask)
        start, end = (
            np.clip(known_spans.values.T, 0, self._codes.lengths[windows])
            + self._codes.starts[windows]
        )
        order = np.lexsort((start, prefix_sums[end] - prefix_sums[start], windows))
        best_spans = order[known_spans.offsets[1:][known_spans.lengths > 0] - 1]
        remaining = mask.copy()
        remaining[
            concat_ranges(
                start[best_spans], np.maximum(end[best_spans] - start[best_spans], 0)
            )
        ] = False
        return remaining

    def partner_sizes(
        self,
        is_required: np.ndarray,
        is_repeatable: np.ndarray,
        frequencies: np.ndarray,
    ) -> np.ndarray:
        """Return, per token, the maximum size of a matching passage when it is the rarest shared token.

        Such a passage lacks all rarer tokens, so the more frequent the token, the smaller the passage must be.
        It must also share a token selected by ``is_required``. The size is 0 where no match is possible.
        """
        codes = self._codes.values
        passages = self._passages.values
        prefix_sums = lengths_to_offsets(is_required)
        passages = passages[prefix_sums[passages] < prefix_sums[passages + self._width]]
        ranks = np.where(is_repeatable, frequencies * len(codes) + codes, -1)
        overlap = np.arange(self._width, 0, -1)
        max_sizes = np.zeros(len(codes), dtype=np.int32)
        for part in slice_by_weight(
            np.full(len(passages), self._width), _TOKENS_PER_CHUNK
        ):
            starts = passages[part, None]
            positions = starts + np.arange(self._width)
            sizes = self._sizes[starts]
            max_required_rank = np.where(
                is_required[positions], ranks[positions], -1
            ).max(axis=1, keepdims=True)
            sorted_ranks = np.sort(
                np.where(self._counts_from[positions] <= starts, ranks[positions], -1)
            )
            may_match = (
                (0 <= sorted_ranks)
                & (sorted_ranks <= max_required_rank)
                & (overlap / sizes >= self._threshold)
            )
            other_sizes = np.ceil(overlap / self._threshold) + overlap - sizes
            other_sizes = np.minimum(
                other_sizes - ~self._may_be_alike(overlap, sizes, other_sizes),
                self._width,
            )
            np.maximum.at(
                max_sizes,
                sorted_ranks[may_match] % len(codes),
                other_sizes[may_match].astype(np.int32),
            )
        return max_sizes[codes] * is_repeatable

    def repeats(self, known_spans: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield a window, an earlier source window, and the start and end of the tokens their matching passages share.

        ``known_spans`` holds ``(start, end)`` pairs for each window. A span may be omitted if it is contained
        in one of these, or in the span matched with an even earlier window.
        """
        candidates, tile = self._hopeful_passages(), None
        for window in self._open_windows(candidates, known_spans):
            if tile != self._tiles[window]:
                tile = self._tiles[window]
                tile_start, tile_end = self._tile_offsets[tile : tile + 2]
                bitmap = self._holder_bits(tile_start, tile_end)
                first_code = self._codes[tile_start][0]
            num_earlier = self._docs[tile_start:tile_end].searchsorted(
                self._docs[window]
            )
            is_shared = np.unpackbits(
                bitmap[self._codes[window] - first_code], axis=1, count=num_earlier
            ).view(bool)
            sources = tile_start + np.arange(num_earlier)
            yield from self._repeats_of(
                window, candidates[window], sources, is_shared, known_spans[window]
            )
