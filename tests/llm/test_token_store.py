"""Tests that token store reads, counts and searches match the token IDs that were written."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from stormkin.llm.token_store import TokenStore, write_token_store
from stormkin.llm.wavelet import WaveletMatrix
from tests.llm.corpora import EDGE_CASE_ROWS, random_words, texts_by_id
from tests.support import assert_rows_equal


@pytest.mark.parametrize("length", [0, 1, 63, 64, 511, 512, 513, 5000])
@pytest.mark.parametrize("alphabet", [1, 2, 37, 200_000])
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    ids = np.random.default_rng(length).integers(0, alphabet, length, dtype=np.uint32)
    ids[1000:3000] = 0
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {-1, 0, 1, 36, alphabet, 2**30, *ids[:3].tolist()}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token) == (ids == token).sum()
        start, end = length // 7, length // 2
        assert matrix.count(token, start, end) == (ids[start:end] == token).sum()


def test_round_trip_and_queries(spark, corpus, vocabulary, encode, tmp_path):
    rng = random.Random(7)
    store_dir = str(tmp_path / "store")
    rows = [
        *EDGE_CASE_ROWS,
        *((3 * n, " ".join(random_words(rng, rng.randrange(40)))) for n in range(200)),
    ]
    rows += [(100, " ".join(random_words(rng, 5000))), (2**62 + 1, "next to a huge id")]
    write_token_store(corpus(rows), store_dir, vocabulary, shard_tokens=1000)

    documents, stream = [], []
    for doc_id, text in texts_by_id(rows).items():
        ids = [*encode(text), 1]
        documents.append(
            (doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        stream += [
            (len(stream) + offset, doc_id, offset, token)
            for offset, token in enumerate(ids)
        ]
    store = TokenStore(spark, store_dir)
    common_token = encode("7")[0]
    hits = [entry[:3] for entry in stream if entry[3] == common_token]
    assert_rows_equal(store.documents(), documents)
    assert_rows_equal(
        store.tokens_at([-1, *range(0, len(stream) + 200, 97)]), stream[::97]
    )
    assert_rows_equal(store.occurrences(common_token), hits)
    assert_rows_equal(
        store.counts([1, common_token, 70_000]),
        [(1, len(documents)), (common_token, len(hits)), (70_000, 0)],
    )

    shards = [
        pq.read_table(file).to_pylist()
        for file in (tmp_path / "store" / "shards").glob("*.parquet")
    ]
    assert all(
        shard["n_tokens"] <= 1000 or len(shard["doc_ids"]) == 1 for (shard,) in shards
    )
    with pytest.raises(FileExistsError):
        write_token_store(corpus(rows), store_dir, vocabulary)


def test_empty_table(corpus, vocabulary, tmp_path):
    assert_rows_equal(
        write_token_store(corpus([]), str(tmp_path / "store"), vocabulary).documents(),
        [],
    )
