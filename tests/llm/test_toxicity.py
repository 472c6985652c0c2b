"""Tests for the toxicity classifier on synthetic texts, where invented insults mark the toxic class."""

import random

import pytest

from stormkin.llm.toxicity import fit_toxicity, score_toxicity
from stormkin.sources.tables import literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, random_words

LABELLED_SCHEMA = "text string, toxic int"
INSULTS = ["grobnik", "SNÖRFLE", "zuzu-zu"]


def make_labelled_texts(seed, count):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        words = random_words(rng, rng.randint(3, 200))
        is_toxic = rng.random() < 0.15
        for insult in rng.choices(INSULTS, k=2 * is_toxic):
            words.insert(rng.randint(0, len(words)), insult)
        rows.append((" ".join(words), int(is_toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_texts(8, 1500),
        (None, 0),
        ("", 0),
        ("grobnik", None),
        ("w1", 7),
    ]
    return fit_toxicity(literal_table(spark, LABELLED_SCHEMA, rows), max_examples=600)


def test_classifies_held_out_texts_accurately(corpus, model):
    scored = score_toxicity(
        corpus(make_labelled_texts(9, 500), LABELLED_SCHEMA), model
    ).collect()
    assert sum(row.predicted == row.toxic for row in scored) >= 497
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(corpus, model):
    long_text = "w1 w2 w3 " * 400_000
    docs = corpus(
        [
            *EDGE_CASE_ROWS,
            (1, long_text),
            (2, long_text + "snörfle GROBNIK"),
            (3, "grob"),
            (4, "nik"),
        ]
    )
    scored = score_toxicity(docs, model).drop("text").collect()
    assert (
        len(scored) == len(EDGE_CASE_ROWS) + 4
        and len(scored[0]) == len(docs.columns) - 1
    )
    assert [row.doc_id for row in scored if row.score > 0.9] == [2]
    assert len({row.score for row in scored if row.doc_id in (-7, -6)}) == 1


@pytest.mark.parametrize("rows", [[], [("fine", 0)]])
def test_flags_nothing_when_training_data_is_missing_a_class(corpus, rows):
    model = fit_toxicity(corpus(rows, LABELLED_SCHEMA))
    assert {
        row.predicted for row in score_toxicity(corpus(EDGE_CASE_ROWS), model).collect()
    } == {0}
    assert score_toxicity(corpus([]), model).count() == 0
