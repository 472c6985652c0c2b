"""Small synthetic corpora for the tests."""

import random

DOCS_SCHEMA = "doc_id long, text string"

# Edge cases every operator must handle: null ID, null text, blank text, duplicate row and duplicate ID.
EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n"),
    (-4, "said twice"),
    (-4, "said twice"),
    (-3, "a lesser text"),
    (-3, "the greater text"),
    (2**62, "Ünïcödé 日本語 🙂 \x00 <|endoftext|> it's No.1, ok."),
]


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with new words at ``num_edits`` random positions."""
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"edit{rng.getrandbits(40)}"
    return edited


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null document ID to its lexicographically greatest text, treating null text as empty."""
    sorted_docs = sorted(
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    )
    return dict(sorted_docs)
