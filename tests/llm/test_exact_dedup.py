"""Tests for exact deduplication against a dict-based reference implementation."""

import hashlib
from collections import defaultdict

from pyspark.sql.functions import length, lower

from stormkin.llm.exact_dedup import exact_copies
from tests.llm.corpora import EDGE_CASE_ROWS, texts_by_id
from tests.support import assert_rows_equal

LONG_TEXT = "x" * 3_000_000
ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (doc_id, "hot" if doc_id % 3 else f"text {doc_id % 40}")
        for doc_id in range(600)
    ],
    *enumerate([LONG_TEXT, LONG_TEXT, LONG_TEXT + "y", "Hot", "hot "], 1000),
]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in texts_by_id(rows).items():
        ids_by_text[text].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_duplicate_groups_match_reference(corpus):
    assert_rows_equal(exact_copies(corpus(ROWS)), reference_exact_dedup(ROWS))


def test_hash_collisions_do_not_merge_distinct_texts(corpus):
    result_df = exact_copies(
        corpus(ROWS), digest=lambda content: length(content) % 2, salts=3
    )
    assert_rows_equal(
        result_df.drop("digest"), [row[:-1] for row in reference_exact_dedup(ROWS)]
    )


def test_texts_are_compared_after_normalising(corpus):
    result_df = exact_copies(
        corpus([(1, "Same"), (2, "same"), (3, "other")]), normalise=lower
    )
    assert_rows_equal(result_df.select("doc_id", "keep_id"), [(1, 2), (2, 2), (3, 3)])


def test_empty_table(corpus):
    assert_rows_equal(exact_copies(corpus([])), [])
