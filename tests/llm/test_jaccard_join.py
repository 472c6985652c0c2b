"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormkin.llm.jaccard_join import (
    PrefixFilters,
    find_jaccard_components,
    count_shared_tokens,
)
from stormkin.llm.ragged import Ragged, mix64, lengths_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    random_words,
    texts_by_id,
)
from tests.support import assert_rows_equal


def reference_jaccard_dedup(rows, size, threshold):
    shingles = {}
    for doc_id, text in texts_by_id(rows).items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and Fraction(
            overlap, len(shingles[a]) + len(shingles[b]) - overlap
        ) >= Fraction(str(threshold)):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return [(doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles]


def make_near_duplicates():
    """Generate a large cluster without its base text, an edit chain, copies, shared passages and borderline pairs."""
    rng = random.Random(1)
    base, passage, chain_doc, long_doc = (
        random_words(rng, 150),
        random_words(rng, 80),
        random_words(rng, 200),
        random_words(rng, 30_000),
    )
    texts = [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(150)]
    texts += [chain_doc := replace_random_words(rng, chain_doc, 2) for _ in range(40)]
    texts += [passage + random_words(rng, rng.randint(1, 25)) for _ in range(60)]
    texts += [random_words(rng, rng.randint(1, 12), vocabulary=2) for _ in range(80)]
    texts += [texts[3]] * 30 + [
        long_doc,
        replace_random_words(rng, long_doc, 100),
        long_doc[:20_000] + random_words(rng, 10_000),
    ]
    for length, n_dropped in ((12, 1), (11, 1), (14, 2), (13, 2)):
        texts += [
            words := random_words(rng, length),
            [word.upper() for word in words[:-n_dropped]],
        ]
    rng.shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(" ".join(words) for words in texts)]


@pytest.mark.parametrize(
    ("size", "threshold", "block_tokens"), [(3, 0.9, 2**20), (5, 0.8, 20_000)]
)
def test_components_match_brute_force(corpus, size, threshold, block_tokens):
    rows = make_near_duplicates()
    result_df = find_jaccard_components(
        corpus(rows), size, threshold, block_tokens=block_tokens
    )
    assert_rows_equal(result_df, reference_jaccard_dedup(rows, size, threshold))


def test_empty_table(corpus):
    assert_rows_equal(find_jaccard_components(corpus([])), [])


def to_ragged(token_sets):
    """Convert token sets to a Ragged array, treating all tokens as equally frequent so they sort by hash alone."""
    values = (
        mix64(
            np.array(
                [token for token_set in token_sets for token in token_set],
                dtype=np.uint64,
            )
        )
        >> 10
    )
    return Ragged(values, lengths_to_offsets([*map(len, token_sets)])).as_sets()


TOKEN_SETS = st.lists(
    st.sets(st.integers(0, 12) | st.integers(0, 300), min_size=1), max_size=40
)


@given(TOKEN_SETS, TOKEN_SETS, st.fractions(Fraction(1, 10), 1, max_denominator=10))
@settings(deadline=None)
def test_prefix_filters_have_no_false_negatives(left, right, threshold):
    left_ragged = to_ragged(left)
    right_ragged = to_ragged(right)
    assert count_shared_tokens(left_ragged, right_ragged).tolist() == [
        [len(a & b) for b in right] for a in left
    ]
    edges = PrefixFilters(threshold, 4).links(
        left_ragged, right_ragged, np.ones((len(left), len(right)), dtype=bool)
    )
    expected = {
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if len(a & b) >= threshold * len(a | b)
    }
    assert set(zip(*edges)) == expected


def test_additional_token_orderings_prune_more_candidates():
    rng = random.Random(2)
    token_sets = to_ragged([set(rng.sample(range(400), 50)) for _ in range(300)])
    pair_mask = ~np.eye(300, dtype=bool)
    filters = [PrefixFilters(Fraction(9, 10), n_orderings) for n_orderings in (1, 2, 3)]
    count_1, count_2, count_3 = (
        f.candidates(token_sets, token_sets, pair_mask).sum() for f in filters
    )
    assert count_1 > 1.5 * count_2 > 2.25 * count_3
