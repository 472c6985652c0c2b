"""Tests that sampling rates fitted by raking meet the target marginals and that samples follow those rates."""

import random
from collections import Counter

import pytest

from stormkin.llm.mixing import (
    TemperedTarget,
    sample_mixture,
    fit_mixture,
    explode_copies,
    with_words_and_topic,
)
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_rows_equal

METADATA_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGET_SHARES = {
    "source": {"web": 0.4, "books": 0.4, None: 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {0: 0.3, 1: 0.3, 2: 0.4},
}


def make_metadata_rows(count):
    rng, rows = random.Random(1), []
    for doc_id in range(count):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 1, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.5) else "de"
        rows.append((doc_id, source, lang, rng.randrange(3), rng.randint(1, 100)))
    return rows


def compute_token_shares(rows, group_col, weight_col):
    token_counts = Counter()
    for row in rows:
        token_counts[row[group_col]] += row[weight_col] * row.n_tokens
    return {
        value: count / token_counts.total()
        for value, count in token_counts.items()
        if count
    }


@pytest.mark.parametrize(("size", "max_rate"), [(0.3, 1), (0.48, 1), (2, 10)])
def test_mixture_matches_target_marginals(corpus, size, max_rate):
    docs_df = corpus(make_metadata_rows(20_000), METADATA_SCHEMA)
    sampled_df = sample_mixture(
        docs_df, fit_mixture(docs_df, TARGET_SHARES, size=size, max_rate=max_rate)
    )
    rows = sampled_df.select(*TARGET_SHARES, "n_tokens", "rate", "copies").collect()
    for group_col, target in TARGET_SHARES.items():
        assert compute_token_shares(rows, group_col, "rate") == pytest.approx(
            target, abs=1e-5
        )
        assert compute_token_shares(rows, group_col, "copies") == pytest.approx(
            target, abs=0.02
        )
    expected_tokens = sum(row.rate * row.n_tokens for row in rows)
    assert expected_tokens == pytest.approx(
        size * sum(row.n_tokens for row in rows), rel=1e-5
    )
    assert max(row.copies for row in rows) <= max_rate
    assert explode_copies(sampled_df).count() == sum(row.copies for row in rows)


def test_small_source_rate_is_capped_and_shortfall_redistributed(corpus):
    docs_df = corpus(
        [(1, "tiny", "en", 0, 10), (2, "mid", "en", 0, 290), (3, "huge", "en", 0, 700)],
        METADATA_SCHEMA,
    )
    sampled_df = sample_mixture(
        docs_df, fit_mixture(docs_df, {"source": TemperedTarget(0)})
    )
    assert dict(sampled_df.select("doc_id", "rate").collect()) == pytest.approx(
        {1: 1, 2: 245 / 290, 3: 245 / 700}
    )


def test_sampling_depends_on_seed_not_partitioning(corpus):
    docs_df = corpus(make_metadata_rows(500), METADATA_SCHEMA)
    mixture = fit_mixture(docs_df, {"source": TemperedTarget(0.5)})

    def sample_ids(df, seed):
        return sorted(
            row.doc_id
            for row in explode_copies(sample_mixture(df, mixture, seed=seed)).collect()
        )

    assert (
        sample_ids(docs_df, 0)
        == sample_ids(docs_df.repartition(7), 0)
        != sample_ids(docs_df, 1)
    )


def test_conflicting_targets_report_gap(corpus):
    docs_df = corpus(
        [(1, "web", "en", 0, 50), (2, "books", "de", 0, 50)], METADATA_SCHEMA
    )
    mixture = fit_mixture(
        docs_df, {"source": {"web": 1, "books": 1}, "lang": {"en": 4, "de": 1}}
    )
    assert mixture.gap == pytest.approx(0.3)


def test_edge_case_rows(corpus):
    rows = [(None, None, None, None, 5), (1, "a", "en", 0, None), (2, "b", "en", 0, -3)]
    rows += [(3, "c", "en", 0, 5)] * 2
    docs_df = corpus(rows, METADATA_SCHEMA)
    sampled_df = sample_mixture(
        docs_df,
        fit_mixture(docs_df, dict.fromkeys(TARGET_SHARES, TemperedTarget(1)), size=1),
    )
    assert_rows_equal(
        sampled_df.select("doc_id", "copies"),
        [(1, 0), (2, 0), (3, 1), (3, 1), (None, 1)],
    )


def test_adds_word_count_and_topic(corpus):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "Volcanoes and more volcanoes erupting"),
        (2, "a " * 10**6 + "volcanoes"),
    ]
    by_id = {
        row.doc_id: (row.n_tokens, row.topic)
        for row in with_words_and_topic(corpus(rows)).collect()
    }
    assert [by_id[doc_id] for doc_id in (-7, -6, -5, -4)] == [(0, None)] * 3 + [
        (2, None)
    ]
    assert by_id[1][1] in range(8) and (by_id[1], by_id[2]) == (
        (5, by_id[1][1]),
        (10**6 + 1, by_id[1][1]),
    )


def test_empty_table(corpus):
    docs_df = corpus([], METADATA_SCHEMA)
    assert_rows_equal(sample_mixture(docs_df, fit_mixture(docs_df, TARGET_SHARES)), [])
