"""Tests for posting lists against hand-computed occurrence counts."""

import numpy as np
import pyarrow as pa
import pytest

from stormkin.llm.postings import (
    POSTING_PACKS_SCHEMA,
    POSTINGS_SCHEMA,
    build_block_postings,
    find_seen_tokens,
    pack_postings,
    find_shared_postings,
    unpack_postings,
)


def test_seen_tokens_aggregate_across_blocks_and_exclude_first_document(table):
    # Each block lists one (doc_id, token) pair per occurrence.
    blocks = [
        [(-5, 7), (-5, 7), (-5, 1)],
        [(9, 7), (3, -2), (9, -2), (3, 7), (9, 4), (9, 4), (3, 7)],
        [(2**62, -2)],
    ]
    rows = [
        tuple(row.values())
        for block in blocks
        for row in build_block_postings(*np.array(block).T).to_pylist()
    ]
    seen_tokens_df = find_seen_tokens(
        find_shared_postings(table(POSTINGS_SCHEMA, rows))
    )
    assert {
        row.doc_id: sorted(map(tuple, row.old)) for row in seen_tokens_df.collect()
    } == {
        3: [(7, -5, 5)],
        9: [(-2, 3, 3), (7, -5, 5)],
        2**62: [(-2, 3, 3)],
    }


@pytest.mark.parametrize("buckets", [1, 7])
def test_unpack_returns_only_tokens_in_multiple_documents(spark, buckets):
    blocks = [([1, 2, 1, 2, 1, 2, 2], [-5, -5, 6, 6, 7, 8, 8]), ([3, 3, 4], [-5, 7, 9])]
    packed_batches = [
        pack_postings(build_block_postings(*map(np.array, block)), buckets)
        for block in blocks
    ]
    postings_df = unpack_postings(
        spark.createDataFrame(
            pa.Table.from_batches(packed_batches), POSTING_PACKS_SCHEMA
        )
    )
    assert sorted(map(tuple, postings_df.collect())) == [
        (1, -5, 2, [1, 2]),
        (1, 6, 2, [1, 2]),
        (1, 7, 1, [1]),
        (3, -5, 1, [3]),
        (3, 7, 1, [3]),
    ]
