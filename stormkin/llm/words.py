"""Splitting and hashing a bounded chunk of texts inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stormkin.llm.ragged import (
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)

CHUNK_BYTES = 2 * 2**20
# Shorter words are too often mere grammar to say what a text is about.
KEYWORD_LENGTH = 8

# What a row weighs besides its text, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 512
_SHINGLE_FACTOR = 0xD1342543DE82EF95


def slice_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``chunk_bytes``."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their text ``column``, which bounds the arrays that are derived from it."""
    for batch in batches:
        for rows in slice_texts(batch[column], chunk_bytes):
            yield batch[rows]


def to_lowercase_code_points(texts: pa.Array) -> Ragged:
    """The code points of each text in lower case, one for one."""
    lowered = pc.utf8_lower(texts)
    wide = str(Ragged.from_binary(lowered).values, "utf-8").encode("utf-32-le")
    return Ragged(
        np.frombuffer(wide, "<u4"),
        lengths_to_offsets(pc.utf8_length(lowered).to_numpy()),
    )


def is_in_char_range(units: np.ndarray, first: str, last: str) -> np.ndarray:
    return (units >= ord(first)) & (units <= ord(last))


def is_whitespace(units: np.ndarray) -> np.ndarray:
    """Mark ASCII white space: the space, and the tab up to the carriage return."""
    return (units == ord(" ")) | is_in_char_range(units, "\t", "\r")


def hash_char_ngrams(spellings: Ragged, sizes: range, bits: int) -> Iterator[Ragged]:
    """For each size, the hash buckets of the character n-grams of each word with a space on both sides."""
    words = spellings.padded(ord(" "), before=1, after=1)
    units = np.pad(words.values, (0, sizes[-1]))
    state = np.ones(len(words.values), dtype=np.uint32)
    for size in range(1, sizes[-1] + 1):
        state ^= state >> 15
        state += units[size - 1 : size - 1 + len(state)]
        state *= np.uint32(0x9E3779B1)
        if size in sizes:
            yield words.holding(state >> (32 - bits)).heads(
                np.maximum(words.lengths - size + 1, 0)
            )


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``units[starts[i]:ends[i]]``; ``offsets`` says which words each text has."""

    units: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_kinds(
        cls, texts: Ragged, kinds: np.ndarray, cuts: np.ndarray | None = None
    ) -> Words:
        """A word is a run of units of one kind other than 0, which also ends at the ``cuts``."""
        changes = np.zeros(len(kinds) + 1, dtype=bool)
        changes[1:-1] = kinds[1:] != kinds[:-1]
        changes[texts.offsets] = True
        if cuts is not None:
            changes[cuts] = True
        in_word = kinds.astype(bool, copy=False)
        starts = np.flatnonzero(changes[:-1] & in_word)
        ends = np.flatnonzero(changes[1:] & in_word) + 1
        return cls(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Words:
        """The runs of UTF-8 bytes between ASCII white space, with A to Z in lower case."""
        raw = Ragged.from_binary(texts)
        lowered = raw.values | (
            is_in_char_range(raw.values, "A", "Z").view(np.uint8) << 5
        )
        return cls.of_kinds(raw.holding(lowered), ~is_whitespace(lowered))

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def distinct(self) -> tuple[Ragged, Ragged]:
        """The units of each different word, and for each text which of these its words are."""
        codes, distinct = pd.factorize(self.hashes().values)
        examples = np.empty(len(distinct), dtype=np.int64)
        examples[codes] = np.arange(len(codes))
        starts = self.starts[examples]
        lengths = self.lengths[examples]
        spellings = Ragged(
            self.units.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
        )
        return spellings, Ragged(codes, self.offsets)

    def hashes(self) -> Ragged:
        """A 64-bit hash of each whole word, a row for each text."""
        data = np.pad(self.units.view(np.uint8), (0, 8))
        eight_bytes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        starts = self.starts * self.units.itemsize
        sizes = self.lengths * self.units.itemsize

        def block_hashes(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            spare_bits = (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
            return mix64(
                mix64(eight_bytes[positions] << spare_bits) + bytes_left.view(np.uint64)
            )

        hashes = block_hashes(starts, sizes)
        long = np.flatnonzero(sizes > 8)
        further = (sizes[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * concat_ranges(np.ones_like(long), further)
        np.add.at(
            hashes, word, block_hashes(starts[word] + skipped, sizes[word] - skipped)
        )
        return Ragged(hashes, self.offsets)

    def keywords(self) -> np.ma.MaskedArray:
        """A 32-bit hash of each text's most frequent long word, masked where it has no long word."""
        long = np.flatnonzero(self.lengths >= KEYWORD_LENGTH)
        terms, uses = Ragged(
            self.hashes().values[long], np.searchsorted(long, self.offsets)
        ).tallied()
        best = np.zeros(len(terms), dtype=np.uint64)
        np.maximum.at(
            best, terms.owners(), uses.astype(np.uint64) << 32 | terms.values >> 32
        )
        return np.ma.masked_array(
            best.astype(np.uint32).astype(np.int64), terms.lengths == 0
        )


def rolling_hashes(rows: Ragged, size: int, factor: int = 1) -> Ragged:
    """Fold every ``size`` successive 64-bit values of a row as the digits of a number in base ``factor``.

    A shorter row is folded once as a whole, and an empty row stays empty.
    """
    padded = rows.padded(0, after=size - 1)
    sums = np.zeros(max(0, len(padded.values) - size + 1), dtype=np.uint64)
    for step in range(size):
        sums *= np.uint64(factor)
        sums += padded.values[step : step + len(sums)]
    counts = np.maximum(rows.lengths - size + 1, np.minimum(rows.lengths, 1))
    return Ragged(
        sums.take(concat_ranges(padded.starts, counts)), lengths_to_offsets(counts)
    )


def hash_shingles(hashes: Ragged, size: int) -> Ragged:
    """A 64-bit hash of every ``size`` successive hashes of a row, or of the whole of a shorter row."""
    sums = rolling_hashes(hashes, size, _SHINGLE_FACTOR)
    return sums.holding(mix64(sums.values))
