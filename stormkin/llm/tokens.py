"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stormkin.llm.frames import Batches, map_batches
from stormkin.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)
from stormkin.llm.words import Words, is_whitespace, is_in_char_range, iter_text_chunks

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Output ids are little-endian unsigned 32-bit integers, regardless of vocabulary size.
ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL, _CHARACTERS_PER_CALL = 256, 2**16
# The cached words are rehashed for every chunk, so use larger chunks than elsewhere.
_CHUNK_BYTES = 8 * 2**20

# In UTF-8, the letters from À to ÿ share a lead byte, and the second byte uses the ASCII case bit.
_LATIN_LEAD, _CASE_BIT = 0xC3, 0x20
_TIMES_SIGN = "×".encode()[1]
_SHARP_S = "ß".encode()[1]
# Exclude the pipe character because it follows a letter inside special tokens.
_PUNCTUATION = np.isin(
    np.arange(256), list(string.punctuation.replace("|", "").encode())
)
_PROBE_TEXT = " ".join(
    [
        "It's  a PROBE, isn't it?\n\t2024...  (No.1) ΟΔΟΣ 日本語 J\u030c a,\u0301 \u0301a.",
        *(f"x{chr(code)}Y{chr(code)}." for code in range(32, 256)),
    ]
)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on whitespace and wherever punctuation follows a letter.

    Returns the pieces, a mask of the *plain* pieces, and each text's offsets. A plain piece contains
    only Latin-1 letters and is lowercased; all other pieces are left unchanged.
    """
    raw = Ragged.from_binary(texts)
    is_letter = is_in_char_range(raw.values | _CASE_BIT, "a", "z")
    lowered = raw.values | is_letter * np.uint8(_CASE_BIT)
    continuation_indices = np.flatnonzero(raw.values == _LATIN_LEAD) + 1
    continuation_indices = continuation_indices[
        raw.values[continuation_indices] | _CASE_BIT != _TIMES_SIGN | _CASE_BIT
    ]
    is_letter[continuation_indices] = is_letter[continuation_indices - 1] = True
    lowered[
        continuation_indices[raw.values[continuation_indices] != _SHARP_S]
    ] |= _CASE_BIT

    in_piece = ~is_whitespace(raw.values)
    non_letter_indices = np.flatnonzero(in_piece & ~is_letter)
    split_points = non_letter_indices[
        _PUNCTUATION[raw.values[non_letter_indices]] & is_letter[non_letter_indices - 1]
    ]
    pieces = Words.of_kinds(raw, in_piece, split_points)
    is_plain = np.ones(len(pieces.starts), dtype=bool)
    lengths = pieces.lengths
    is_plain[np.searchsorted(pieces.ends, non_letter_indices, "right")] = False
    verbatim_indices = concat_ranges(pieces.starts[~is_plain], lengths[~is_plain])
    lowered[verbatim_indices] = raw.values[verbatim_indices]
    return (
        Ragged(lowered[in_piece], lengths_to_offsets(lengths)).to_binary(),
        is_plain,
        pieces.offsets,
    )


def _to_strings(pieces: pa.Array) -> list[str]:
    return pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()


def _concat_ragged(parts: Sequence[Ragged]) -> Ragged:
    lengths = np.concatenate([part.lengths for part in parts])
    return Ragged(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
    )


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with each task so executors do not need the file."""

    definition: str
    size: int

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a local tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer.to_str(), max(tokenizer.get_vocab().values()) + 1)

    @property
    def compact_type(self) -> np.dtype:
        """The narrowest dtype for token ids, used to reduce shuffle size."""
        return np.dtype("<u2") if self.size <= 2**16 else ID_TYPE


class Encoder:
    """Per-task encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that uses an end-of-word suffix, ignores case and drops whitespace encodes each word
    independently. Its words are encoded once and cached, which is several times faster. A probe text
    checks that this gives the same ids; any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._dtype = vocabulary.compact_type
        self.by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            token_to_id = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(vocabulary.size, dtype=bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in token_to_id.items()
                    if token.endswith(suffix)
                ]
            ] = True
            # Plain pieces are already normalized.
            self._plain_tokenizer = Tokenizer(self._tokenizer.model)
            self._plain_tokenizer.pre_tokenizer = self._tokenizer.pre_tokenizer
            self._forget_words()
            added_tokens = self._tokenizer.get_added_tokens_decoder().values()
            probe_texts = [
                _PROBE_TEXT,
                *(f"{token.content} x{token.content}x" for token in added_tokens),
            ]
            per_word_ids = self._from_words(pa.array(probe_texts))
            full_text_ids = self._from_texts(probe_texts)
            self.by_word = np.array_equal(per_word_ids.values, full_text_ids.values)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        return (
            self._from_words(texts)
            if self.by_word
            else self._from_texts(_to_strings(texts))
        )

    def _from_texts(self, texts: list[str]) -> Ragged:
        groups = slice_by_weight(
            np.fromiter(map(len, texts), int), _CHARACTERS_PER_CALL
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        rows = [
            np.array(encoding.ids, self._dtype)
            for group in groups
            for encoding in encode(texts[group])
        ]
        return Ragged(
            np.concatenate([np.empty(0, self._dtype), *rows]),
            lengths_to_offsets([*map(len, rows)]),
        )

    def _from_words(self, texts: pa.Array) -> Ragged:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget_words()
        pieces, is_plain, text_offsets = _pre_tokenize(texts)
        # Cached words keep their dictionary codes, and new words are appended after them.
        dict_array = pa.concat_arrays([self._words, pieces]).dictionary_encode()
        num_cached, self._words = len(self._words), dict_array.dictionary
        codes = dict_array.indices.to_numpy()[num_cached:].astype(np.intp)
        is_plain_word = np.zeros(len(self._words), dtype=bool)
        is_plain_word[codes] = is_plain
        self._ids = _concat_ragged(
            [
                self._ids,
                self._from_new_words(
                    self._words[num_cached:], is_plain_word[num_cached:]
                ),
            ]
        )
        ids = self._ids.take(codes)
        return Ragged(ids.values, ids.offsets[text_offsets])

    def _from_new_words(self, words: pa.Array, is_plain: np.ndarray) -> Ragged:
        plain_words = _to_strings(words.filter(is_plain))
        other_words = _to_strings(words.filter(~is_plain))
        groups = (
            plain_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(plain_words), _WORDS_PER_CALL)
        )
        ids_plain_first = _concat_ragged(
            [*map(self._from_plain_words, groups), self._from_texts(other_words)]
        )
        row_numbers = np.where(
            is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
        )
        return ids_plain_first.take(row_numbers - 1)

    def _from_plain_words(self, words: list[str]) -> Ragged:
        """Encode words in a single call, then split the ids at end-of-word tokens."""
        (encoding,) = self._plain_tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self._dtype)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            Ragged(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._from_texts(words)
        )

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = Ragged(np.empty(0, self._dtype), lengths_to_offsets([]))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    """Tokenize ``text`` and append ``end_id``, returning ``doc_id`` and ``ids`` in the compact dtype."""
    if not 0 <= end_id < vocabulary.size:
        raise ValueError(f"the end id {end_id} is not in the vocabulary")

    def encode_partition(batches: Batches) -> Batches:
        encoder = None
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            encoder = encoder or Encoder(vocabulary)
            ids = encoder.encode(chunk["text"]).padded(end_id, after=1)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids.to_binary()})

    return map_batches(docs, encode_partition, "doc_id long, ids binary")
