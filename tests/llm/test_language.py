"""Tests for language identification on synthetic languages, and for Viterbi decoding against brute force."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from stormkin.llm.language import fit_language_model, identify_languages, viterbi
from stormkin.llm.ragged import lengths_to_offsets
from stormkin.sources.tables import literal_table
from tests.llm.corpora import EDGE_CASE_ROWS

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "north": "sk ur ng th ei or a",
    "south": "la mi co ña re or a",
    "east": "ко ми на ст во",
    "far": "कि मा रो तु",
}


def random_sentence(rng, language, n_words):
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_labelled_texts(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=[6, 2, 1, 1], k=count)
    return [
        (random_sentence(rng, language, rng.randint(3, 40)), language)
        for language in languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_labelled_texts(1, 400), (None, "east"), ("x", None)]
    return fit_language_model(literal_table(spark, LABELLED_SCHEMA, rows))


def test_viterbi_finds_highest_scoring_path():
    offsets = lengths_to_offsets([3, 0, 7, 1, 6, 7])
    scores = np.random.default_rng(0).normal(size=(3, offsets[-1]))
    labels = viterbi(scores, offsets, 0.8)
    for start, end in pairwise(offsets):
        path_scores = {
            path: scores[path, range(start, end)].sum()
            - 0.8 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)


def test_classifies_held_out_texts(corpus, model):
    predictions = identify_languages(
        corpus(make_labelled_texts(2, 300), LABELLED_SCHEMA), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 and len(row.spans) == 1
        for row in predictions
    )


def test_spans_split_on_language_switch_but_not_single_loanword(corpus, model):
    north_text = "Skurng theisk lamico ngthur skeith urngei"
    parts = [("north", north_text), ("south", "lamiña coremi ñacola"), ("east", "КОМИ")]
    text = "🙂 " + "! ".join(part for _, part in parts) + "?"
    prediction = identify_languages(corpus([(1, text)]), model).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == parts
    assert prediction.lang_pred == "north" and prediction.score == pytest.approx(
        36 / 58, abs=0.01
    )


def test_edge_case_rows(corpus, model):
    long_text = "skurng " * 20_000 + "lamico " * 30_000
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 + 3 = 15 🙂"),
        (2, "́́"),
        (3, "日本語"),
        (4, long_text),
    ]
    predictions = (
        identify_languages(corpus(rows), model)
        .select("doc_id", "lang_pred", "score", "spans")
        .collect()
    )
    by_id = {row.doc_id: row[1:] for row in predictions}
    assert len(predictions) == len(rows)
    assert [by_id[doc_id] for doc_id in (-7, -6, -5, 1, 2)] == [("und", 0.0, [])] * 5
    assert by_id[3][:2] == ("north", 0.0)
    assert by_id[4][:2] == ("south", pytest.approx(0.6))


def test_empty_table(corpus):
    model = fit_language_model(corpus([], LABELLED_SCHEMA))
    assert identify_languages(corpus([]), model).count() == 0
    for text in ("words", None):
        prediction = identify_languages(corpus([(1, text)]), model).first()
        assert (prediction.lang_pred, prediction.score) == ("und", 0)
