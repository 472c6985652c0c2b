"""Wavelet matrix for one shard of token ids (Claude, Navarro and Ordóñez, 2015).

Plane 0 holds the most significant bit of every id. Before each subsequent plane, the ids are stably sorted
by the previous bit, zeros first. Rank and select queries then map positions down or up the levels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stormkin.llm.ragged import lengths_to_offsets

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit ``blocks``. ``ones_before`` holds the rank at each block start, then the total."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(
            np.pad(bits, (0, _BLOCK_BITS - len(bits) % _BLOCK_BITS)), bitorder="little"
        )
        blocks = packed.view("<u8").reshape(-1, _BLOCK_WORDS)
        return cls(
            blocks,
            lengths_to_offsets(np.bitwise_count(blocks).sum(axis=1)).astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, bits: bytes, ranks: bytes) -> BitPlane:
        return cls(
            np.frombuffer(bits, "<u8").reshape(-1, _BLOCK_WORDS),
            np.frombuffer(ranks, "<u4"),
        )

    def to_bytes(self) -> dict[str, bytes]:
        return {"bits": self.blocks.tobytes(), "ranks": self.ones_before.tobytes()}

    @property
    def ones(self) -> int:
        return int(self.ones_before[-1])

    def bits(self, length: int) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks.view(np.uint8).reshape(-1)[positions >> 3] >> (positions & 7)
            & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_ids, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = np.where(
            prefix_lengths > 0, self.blocks[block_ids] << (64 - prefix_lengths), 0
        )
        return self.ones_before[block_ids] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (zero-based) occurrence of ``bit`` for each k in ``ranks``."""
        block_ranks = self.ones_before[:-1].astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block_ids, inverse = np.unique(
            np.searchsorted(block_ranks, ranks, "right") - 1, return_inverse=True
        )
        matches = (
            np.unpackbits(
                self.blocks[block_ids].view(np.uint8), axis=1, bitorder="little"
            )
            == bit
        )
        rank_offsets = (
            lengths_to_offsets(matches.sum(axis=1))[:-1] - block_ranks[block_ids]
        )
        bit_offsets = (
            np.flatnonzero(matches)[ranks + rank_offsets[inverse]] % _BLOCK_BITS
        )
        return _BLOCK_BITS * block_ids[inverse] + bit_offsets


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``length`` ids stored as one plane per bit, most significant first."""

    planes: list[BitPlane]
    length: int

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes = []
        for level in reversed(range(int(ids.max(initial=1)).bit_length())):
            bits = (ids & (1 << level)).astype(bool)
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """Reconstruct the original id sequence by inverting the sort at each level."""
        ids = np.zeros(self.length, dtype=np.min_scalar_type(2 ** len(self.planes) - 1))
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.bits(self.length)
            num_zeros = self.length - plane.ones
            restored_ids = np.empty_like(ids)
            restored_ids[np.flatnonzero(~bits)] = ids[:num_zeros]
            restored_ids[np.flatnonzero(bits)] = ids[num_zeros:] | (1 << level)
            ids = restored_ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), dtype=np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = 2 * ids + bits
            positions = self._descend(plane, positions, bits)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in the range ``[start, end)``."""
        return len(
            self._bottom_range(token, start, self.length if end is None else end)
        )

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        bottom_range = self._bottom_range(token, 0, self.length)
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for level, plane in enumerate(reversed(self.planes)):
            bit = bool(token >> level & 1)
            positions = plane.select(bit, positions - bit * (self.length - plane.ones))
        return positions

    def _descend(
        self, plane: BitPlane, positions: np.ndarray, bits: np.ndarray | bool
    ) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self.length - plane.ones + ranks, positions - ranks)

    def _bottom_range(self, token: int, start: int, end: int) -> range:
        if not 0 <= token < 2 ** len(self.planes):
            return range(0)
        bounds = np.array([start, end])
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = self._descend(plane, bounds, bool(token >> level & 1))
        return range(*bounds)
