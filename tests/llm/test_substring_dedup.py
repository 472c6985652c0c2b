"""Tests for substring deduplication using injected duplicates and a brute-force reference."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormkin.llm import substring_dedup
from stormkin.llm.passage_search import PassageSearch
from stormkin.llm.ragged import Ragged, mix64, lengths_to_offsets
from stormkin.llm.substring_dedup import (
    PassageRule,
    build_compact_windows,
    find_overlaps,
    remove_repeated_passages,
    find_repeated_passages,
)
from stormkin.session import configured
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    random_words,
    texts_by_id,
)
from tests.support import assert_rows_equal


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=5), st.integers(1, 8)
)
@settings(deadline=None)
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(rows, width):
    values = mix64(np.array([token for row in rows for token in row], dtype=np.uint64))
    hashes = Ragged(values, lengths_to_offsets([*map(len, rows)]))
    covered = sorted(
        (row, start, end, hashes[row][centre])
        for row, left, centre, right in build_compact_windows(hashes, width).T
        for start in range(left, centre + 1)
        for end in range(max(centre + 1, start + width), right + 1)
    )
    assert covered == [
        (row, start, end, hashes[row][start:end].min())
        for row, tokens in enumerate(rows)
        for start in range(len(tokens))
        for end in range(start + width, len(tokens) + 1)
    ]


def test_find_overlaps_merges_adjacent_intervals(table):
    intervals_df = table(
        "key int, start int, end int",
        [(1, 0, 4), (1, 4, 9), (1, 2, 6), (1, 8, 12), (2, 0, 3)],
    )
    assert_rows_equal(find_overlaps(intervals_df, ["key"], 1), [(1, 0, 12), (2, 0, 3)])
    assert_rows_equal(find_overlaps(intervals_df, ["key"], 2), [(1, 2, 6), (1, 8, 9)])


def test_removes_duplicate_passages_and_preserves_other_text(corpus):
    rng = random.Random(3)

    def unique_words(count):
        return random_words(rng, count, vocabulary=10**9)

    frequent = unique_words(70)
    min_length = unique_words(50)
    too_short = unique_words(49)
    near_dup = unique_words(80)
    # Each case is (prefix, passage, suffix, should_remove).
    cases = [
        (unique_words(20), passage, unique_words(20), False)
        for passage in (frequent, min_length, too_short, near_dup)
    ]
    cases += [
        (
            unique_words(rng.randrange(30)),
            frequent,
            unique_words(rng.randrange(30)),
            True,
        )
        for _ in range(100)
    ]
    cases += [
        ([], min_length, [], True),
        (unique_words(40_000), min_length, [], True),
        (unique_words(9), too_short, unique_words(9), False),
    ]
    cases += [
        (
            unique_words(9),
            [*near_dup[:40], "changed", *near_dup[41:]],
            unique_words(9),
            True,
        ),
        (unique_words(60) * 2, [], [], False),
    ]
    rows = list(
        enumerate(
            " ".join(prefix + passage + suffix) for prefix, passage, suffix, _ in cases
        )
    )

    by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(corpus(EDGE_CASE_ROWS + rows)).collect()
    }
    assert len(by_id) == len(texts_by_id(EDGE_CASE_ROWS + rows))
    for doc_id, text in texts_by_id(EDGE_CASE_ROWS).items():
        assert tuple(by_id[doc_id]) == (doc_id, False, [], 0, text)
    for doc_id, (prefix, passage, suffix, should_remove) in enumerate(cases):
        assert (
            by_id[doc_id].spans
            == [(len(prefix), len(prefix + passage))] * should_remove
        )
        assert (
            by_id[doc_id].text.split()
            == prefix + passage * (not should_remove) + suffix
        )
        assert by_id[doc_id].removed_words == len(passage) * should_remove
        assert by_id[doc_id].shares_passage == (should_remove or doc_id in (0, 1, 3))


def test_finds_verbatim_duplicates_despite_signature_collisions(spark, corpus):
    rng = random.Random(4)
    rule = PassageRule(min_words=12, shingle_words=2, threshold=0.9)
    texts = [random_words(rng, 400, vocabulary=12) for _ in range(6)]
    for _ in range(30):
        source, start = rng.choice(texts[3:]), rng.randrange(20)
        texts.append(
            random_words(rng, 20, 12)
            + source[start : start + rng.randint(12, 30)]
            + random_words(rng, 20, 12)
        )
    texts += [["again"] * 3000, ["again"] * 40]

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spans = find_repeated_passages(
            corpus(list(enumerate(map(" ".join, texts)))), rule
        ).collect()
    detected = {
        (span.doc_id, pos) for span in spans for pos in range(span.start, span.end)
    }
    first_doc_by_passage, verbatim = {}, set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - rule.min_words + 1):
            if (
                first_doc_by_passage.setdefault(
                    tuple(words[start : start + rule.min_words]), doc_id
                )
                < doc_id
            ):
                verbatim |= {
                    (doc_id, start + offset) for offset in range(rule.min_words)
                }
    assert verbatim <= detected and len(detected) < 1.1 * len(verbatim)
    assert all(span.source_id < span.doc_id for span in spans)


def expected_duplicate_positions(texts, rule):
    """Return the (doc_id, position) of each duplicated word by comparing all pairs of passages."""
    seen_passages, positions = set(), set()
    for doc_id, words in enumerate(texts):
        shingles = [
            *map(
                " ".join, zip(*(words[offset:] for offset in range(rule.shingle_words)))
            )
        ]
        passages = [
            frozenset(shingles[i : i + rule.width])
            for i in range(len(shingles) - rule.width + 1)
        ]
        duplicate_mask = np.zeros(len(words), dtype=int)
        for start, passage in enumerate(passages):
            for seen_passage in seen_passages:
                overlap = passage & seen_passage
                if (
                    len(overlap) / (len(passage) + len(seen_passage) - len(overlap))
                    >= rule.threshold
                ):
                    shared_positions = [
                        i
                        for i in range(start, start + rule.width)
                        if shingles[i] in overlap
                    ]
                    duplicate_mask[
                        shared_positions[0] : shared_positions[-1] + rule.shingle_words
                    ] = 1
        for start, end in np.flatnonzero(
            np.diff(duplicate_mask, prepend=0, append=0)
        ).reshape(-1, 2):
            positions |= {
                (doc_id, pos)
                for pos in range(start, end)
                if end - start >= rule.min_words
            }
        seen_passages.update(passages)
    return positions


def actual_duplicate_positions(corpus, texts, rule):
    spans = find_repeated_passages(
        corpus(list(enumerate(map(" ".join, texts)))), rule
    ).collect()
    return {(span.doc_id, pos) for span in spans for pos in range(span.start, span.end)}


@pytest.mark.parametrize(
    ("rule", "vocabulary", "lane"),
    [
        (PassageRule(hashes=8), 10**9, 1024),
        (PassageRule(hashes=8), 10**9, 2),
        (PassageRule(20, 2, hashes=8), 7, 16),
    ],
)
def test_edit_chains_match_brute_force(corpus, monkeypatch, rule, vocabulary, lane):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_PER_LANE", lane)
    rng, texts = random.Random(5), []
    # Synthetic data: two partial copies, then a chain of copies that each mutate the previous one.
    for _ in range(4):
        passage = random_words(rng, rule.min_words + 10, vocabulary)
        chain = [passage[: rule.min_words - 2], passage[18:], passage]
        for _ in range(7):
            chain.append(replace_random_words(rng, chain[-1], 1))
        texts += [
            random_words(rng, 6, vocabulary) + copy + random_words(rng, 6, vocabulary)
            for copy in chain
        ]
    assert actual_duplicate_positions(
        corpus, texts, rule
    ) == expected_duplicate_positions(texts, rule)


def test_finds_short_passages_with_substituted_inserted_or_deleted_word(corpus):
    rng, rule, texts, expected = random.Random(6), PassageRule(), [], set()
    # Synthetic data: each passage is followed by a copy with a one-word edit in the middle.
    for replacement, suffix_start in [
        (["changed"], 27),
        (["inserted"], 26),
        ([], 27),
    ] * 100:
        passage = random_words(rng, 52, vocabulary=10**9)
        pair = [passage, passage[:26] + replacement + passage[suffix_start:]]
        expected |= {
            (len(texts) + doc_id, pos)
            for doc_id, pos in expected_duplicate_positions(pair, rule)
        }
        texts += pair
    assert len({doc_id for doc_id, _ in expected}) == 300
    assert actual_duplicate_positions(corpus, texts, rule) == expected


def test_boilerplate_verification_scales_linearly_with_document_count(
    corpus, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_PER_LANE", 4)
    verified_counts = []
    map_batches = substring_dedup.map_batches

    def spy_map_batches(df, func, schema):
        if "tile" in df.columns:
            verified_counts.append(df.count())
        return map_batches(df, func, schema)

    monkeypatch.setattr(substring_dedup, "map_batches", spy_map_batches)
    rng = random.Random(7)
    rule = PassageRule(hashes=1)
    # Synthetic data: a line too short to remove and a full passage, each repeated in unique contexts.
    snippets = [random_words(rng, 30, 10**9), random_words(rng, 60, 10**9)] * 200
    texts = [
        random_words(rng, 40, 10**9) + snippet + random_words(rng, 40, 10**9)
        for snippet in snippets
    ]
    expected = {
        (doc_id, pos) for doc_id in range(3, len(texts), 2) for pos in range(40, 100)
    }
    assert actual_duplicate_positions(corpus, texts, rule) == expected
    assert 0 < sum(verified_counts) < 5 * len(texts)


def test_frequent_passage_is_indexed_per_block_not_per_document(corpus, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_PER_LANE", 16)
    indexed_counts = []
    shared_tokens = substring_dedup._shared_tokens

    def spy_shared_tokens(*args):
        shared_df = shared_tokens(*args)
        indexed_counts.append(shared_df.count())
        return shared_df

    monkeypatch.setattr(substring_dedup, "_shared_tokens", spy_shared_tokens)
    rng = random.Random(8)
    # Synthetic data: one passage repeated in unique contexts.
    passage = random_words(rng, 60, 10**9)
    texts = [
        random_words(rng, 40, 10**9) + passage + random_words(rng, 40, 10**9)
        for _ in range(500)
    ]
    expected = {
        (doc_id, pos) for doc_id in range(1, len(texts)) for pos in range(40, 100)
    }
    assert actual_duplicate_positions(corpus, texts, PassageRule(hashes=1)) == expected
    assert 0 < sum(indexed_counts) < len(texts)


def test_candidates_are_not_replicated_per_partial_copy(corpus, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_PER_LANE", 64)
    verified_counts = []
    map_batches = substring_dedup.map_batches

    def spy_map_batches(df, func, schema):
        if "tile" in df.columns:
            verified_counts.append(df.count())
        return map_batches(df, func, schema)

    monkeypatch.setattr(substring_dedup, "map_batches", spy_map_batches)
    rng = random.Random(9)
    # Synthetic data: ten frequent passages with a common prefix, and a partial copy of each too short to remove.
    prefix = random_words(rng, 40, 10**9)
    passages = [prefix + random_words(rng, 20, 10**9) for _ in range(10)]
    snippets = passages * 40 + [passage[:44] for passage in passages]
    texts = [
        random_words(rng, 10, 10**9) + snippet + random_words(rng, 10, 10**9)
        for snippet in snippets
    ]
    expected = {(doc_id, pos) for doc_id in range(10, 400) for pos in range(10, 70)}
    assert actual_duplicate_positions(corpus, texts, PassageRule(hashes=1)) == expected
    assert 0 < verified_counts[-1] < 1.5 * len(texts)


@pytest.fixture
def window_copies(monkeypatch):
    """Record the number of windows across all tiles in each verification pass."""
    window_counts = []
    alike_spans = substring_dedup._alike_spans

    def spy_alike_spans(tiled_df, *args):
        window_counts.append(tiled_df.count())
        return alike_spans(tiled_df, *args)

    monkeypatch.setattr(substring_dedup, "_alike_spans", spy_alike_spans)
    return window_counts


def test_avoids_all_pairs_comparison_for_shared_line_just_below_threshold(
    corpus, monkeypatch, window_copies
):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_PER_LANE", 8)
    rng = random.Random(10)
    rule = PassageRule(hashes=1)
    # Synthetic data: a shared line with unique prefixes, except for two prefixes that repeat the same word.
    line = random_words(rng, 43, 10**9)
    texts = [random_words(rng, 9, 10**9) + line for _ in range(300)]
    texts[100], texts[200] = ["again"] * 9 + line, ["again"] * 8 + line
    assert actual_duplicate_positions(corpus, texts, rule) == {
        (200, pos) for pos in range(51)
    }
    assert 0 < sum(window_copies) < 5 * len(texts)


def test_avoids_all_pairs_comparison_when_first_near_duplicate_does_not_match(
    corpus, monkeypatch, window_copies
):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_PER_LANE", 8)
    rng, rule = random.Random(11), PassageRule()
    # Synthetic data: copies of a passage with one word replaced; the first two copies have a second edit.
    passage = random_words(rng, 50, 10**9)
    texts = [
        [*passage[:25], f"changed{doc_id}", *passage[26:]] for doc_id in range(300)
    ]
    texts[0][10], texts[1][40] = "early", "late"
    expected = {(doc_id, pos) for doc_id in range(3, len(texts)) for pos in range(50)}
    assert actual_duplicate_positions(corpus, texts, rule) == expected
    assert 0 < sum(window_copies) < 5 * rule.hashes * len(texts)


@given(
    st.lists(st.integers(0, 7), min_size=6, max_size=11),
    st.sets(st.integers(0, 7)),
    st.sets(st.integers(0, 10)),
    st.lists(st.integers(1, 4), min_size=8, max_size=8),
    st.sampled_from([0.3, 0.5, 0.6, 0.8, 1.0]),
)
@settings(deadline=None)
def test_size_bounds_cover_all_matches_with_unresolved_tokens(
    window, unseen_tokens, resolved_positions, token_freqs, threshold
):
    width = 6
    tokens = np.array(window, dtype=np.uint32)
    zeros = np.zeros(1, dtype=np.int64)
    search = PassageSearch(
        Ragged(tokens, lengths_to_offsets([len(window)])),
        zeros,
        zeros,
        width,
        threshold,
    )
    repeatable_mask = search.repeatable(~np.isin(tokens, list(unseen_tokens)))
    unresolved_mask = repeatable_mask & ~np.isin(
        np.arange(len(window)), list(resolved_positions)
    )
    size_bounds = search.partner_sizes(
        unresolved_mask, repeatable_mask, np.array(token_freqs)[tokens]
    )
    for start in range(len(window) - width + 1):
        passage = set(window[start : start + width])
        unresolved_tokens = {
            window[pos]
            for pos in range(start, start + width)
            if pos not in resolved_positions
        }
        for n_shared, n_extra in product(range(1, width + 1), range(width)):
            if (
                n_shared + n_extra <= width
                and n_shared / (len(passage) + n_extra) >= threshold
            ):
                for overlap in filter(
                    unresolved_tokens.intersection,
                    combinations(passage - unseen_tokens, n_shared),
                ):
                    assert (
                        size_bounds[np.isin(tokens, overlap)].max()
                        >= n_shared + n_extra
                    )


def test_empty_table(corpus):
    assert_rows_equal(remove_repeated_passages(corpus([])), [])
