"""Tests for the predefined corpus queries on the sample tables."""

import zlib

import numpy as np
import pytest

from stormkin.llm import queries
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def samples():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def token_ids(samples, encode):
    texts = fetch_sql_rows(
        samples, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    return {doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in texts}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "embedding_duplicates"]
)
def test_query_matches_reference_sql(spark, samples, name):
    reference_sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, samples), samples, reference_sql)


def test_toxicity_accuracy_on_held_out_documents(spark, samples):
    labels = dict(fetch_sql_rows(samples, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, samples).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.93


def test_language_accuracy_on_held_out_documents(spark, samples):
    languages = dict(fetch_sql_rows(samples, "SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, samples).collect()
    assert len(rows) == len(languages)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_stored_tokens_match_tokenizer_output(spark, samples, token_ids):
    offsets = np.cumsum([0, *map(len, token_ids.values())]).tolist()
    docs_with_offsets = zip(token_ids, offsets, token_ids.values())
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for doc_id, offset, ids in docs_with_offsets
    ]
    assert_rows_equal(queries.stored_tokens(spark, samples), expected)


def test_packed_pieces_cover_all_tokens_with_little_padding(spark, samples, token_ids):
    pieces = queries.packed_pieces(spark, samples).collect()
    total = sum(map(len, token_ids.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    assert (
        sum(piece.length for piece in pieces)
        == total
        > 0.99 * 2048 * len({p.sequence_id for p in pieces})
    )


def test_source_mixture_targets_half_of_total_tokens(spark, samples):
    rows = queries.source_mixture(spark, samples).collect()
    target_tokens = sum(row.n_tokens for row in rows) / 2
    assert sum(row.rate * row.n_tokens for row in rows) == pytest.approx(
        target_tokens, rel=1e-4
    )
    assert rows[0].target_gap <= 1e-6
