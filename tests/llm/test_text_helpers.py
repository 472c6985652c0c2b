"""Tests that words, shingles and token IDs match plain Python and the underlying tokenizer."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormkin.llm.ragged import Ragged, lengths_to_offsets, slice_by_weight
from stormkin.llm.tokens import Encoder, Vocabulary
from stormkin.llm.words import Words, hash_shingles

CHARACTERS = " \t\n\r\x0b\x1c\x00 ́̌.,'!|1aAzJéÉß×÷Σİ日🙂"
FRAGMENTS = [
    *CHARACTERS,
    "'s",
    "'ll",
    "word",
    "longerword",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_map_one_to_one_to_shingles(texts, size):
    hashes = hash_shingles(
        Words.between_blanks(pa.array(["skipped", *texts])[1:]).hashes(), size
    )
    word_lists = [text.encode().lower().split() for text in texts]
    expected = [
        [
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        ]
        for words in word_lists
    ]
    assert hashes.lengths.tolist() == [len(row) for row in expected]
    pairs = set(
        zip(hashes.values.tolist(), (shingle for row in expected for shingle in row))
    )
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({shingle for _, shingle in pairs})
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_cached_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids = encoder.encode(pa.array(texts))
    assert encoder.by_word
    assert [ids[row].tolist() for row in range(len(texts))] == [
        encode(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    encoder = Encoder(
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    ids = encoder.encode(pa.array(["two words", "two  words"]))
    assert ids.lengths.tolist() == [2, 3]


@given(st.lists(st.lists(st.integers(0, 5))))
def test_ragged_value_counts_and_padding_apply_per_row(rows):
    values = np.array([value for row in rows for value in row], dtype=np.uint16)
    ragged = Ragged.from_binary(
        Ragged(values, lengths_to_offsets([*map(len, rows)])).to_binary(), np.uint16
    )
    distinct, counts = ragged.tallied()
    for index, row in enumerate(rows):
        assert distinct[index].tolist() == sorted(set(row))
        assert distinct.holding(counts)[index].tolist() == [
            row.count(value) for value in sorted(set(row))
        ]
        assert ragged.padded(9, before=1, after=2)[index].tolist() == [9, *row, 9, 9]


def test_slice_by_weight_respects_limit_and_isolates_oversized_items():
    slices = slice_by_weight(np.array([2, 2, 9, 1, 3, 1]), 4)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]
