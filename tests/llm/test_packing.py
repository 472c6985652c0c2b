"""Tests that sequence packing emits every token exactly once and groups related documents."""

import random
from collections import Counter, defaultdict

import numpy as np

from stormkin.llm.packing import Bm25Index, pack_by_retrieval, explode_pieces
from stormkin.llm.ragged import Ragged, lengths_to_offsets
from tests.llm.corpora import EDGE_CASE_ROWS, random_words, texts_by_id
from tests.support import assert_rows_equal


def test_packing_fills_sequences_and_round_trips_documents(corpus, vocabulary, encode):
    rng = random.Random(5)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, " ".join(random_words(rng, rng.randrange(60))))
            for doc_id in range(300)
        ),
    ]
    rows += [
        (900, " ".join(random_words(rng, 9000))),
        (901, "cat " * 63),
        (902, "cat " * 127),
    ]
    sequences_df = pack_by_retrieval(
        corpus(rows), vocabulary, window=64, pad_id=7, shard_bytes=64_000
    )

    packed = sequences_df.collect()
    assert len({sequence.sequence_id for sequence in packed}) == len(packed)
    assert sum(sequence.n_tokens < 64 for sequence in packed) <= 3
    for sequence in packed:
        offsets = lengths_to_offsets(
            [piece.length for piece in sequence.pieces]
        ).tolist()
        assert [
            *(piece.offset for piece in sequence.pieces),
            sequence.n_tokens,
        ] == offsets
        padding = np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :]
        assert padding.tolist() == [7] * (64 - sequence.n_tokens)

    expected = {
        doc_id: [*encode(text), 1] for doc_id, text in texts_by_id(rows).items()
    }
    restored = defaultdict(list)
    for piece in sorted(explode_pieces(sequences_df).collect()):
        assert (piece.start, piece.doc_tokens) == (
            len(restored[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        restored[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert restored == expected


def test_packed_documents_share_topic_with_seed_document(corpus, vocabulary):
    rng = random.Random(6)
    topics = [
        "cat dog horse sheep",
        "red green blue pink",
        "bread milk rice soup",
        "rain snow wind storm",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 4].split(), k=15)))
        for doc_id in range(64)
    ]
    packed = pack_by_retrieval(corpus(rows), vocabulary, window=64).collect()
    assert [
        len({piece.doc_id % 4 for piece in sequence.pieces}) for sequence in packed
    ] == [1] * 16


def test_shards_by_keyword_and_splits_hot_keywords(corpus, vocabulary):
    rows = [
        (n, f"subject-{n % 30} text" if n < 90 else "hot-keyword text")
        for n in range(1000)
    ]
    pieces = explode_pieces(
        pack_by_retrieval(corpus(rows), vocabulary, shard_bytes=28_000)
    ).collect()
    shard_by_doc = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    assert all(
        shard_by_doc[n] == shard_by_doc[n + 30] == shard_by_doc[n + 60]
        for n in range(30)
    )
    assert max(Counter(shard_by_doc.values()).values()) < 200


def test_scores_match_bm25_formula():
    docs = [[1, 1, 2], [1, 3, 3, 3, 2], [2], [4]]
    index = Bm25Index(
        Ragged(
            np.concatenate(docs).astype(np.uint16),
            lengths_to_offsets([*map(len, docs)]),
        )
    )

    def score_term(term, doc):
        doc_freq = sum(term in other for other in docs)
        term_freq = doc.count(term)
        idf = np.log(1 + (4 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * len(doc) / 2.5))
        )

    assert np.allclose(
        index.scores(0, 32), [score_term(1, doc) + score_term(2, doc) for doc in docs]
    )


def test_empty_table(corpus, vocabulary):
    assert_rows_equal(pack_by_retrieval(corpus([]), vocabulary), [])
