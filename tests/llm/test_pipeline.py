"""Tests for the pipeline stages on synthetic documents with injected duplicates."""

import random

import numpy as np
import pytest

import corpus_pipeline
from stormkin.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, replace_random_words, random_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_synthetic_documents():
    rng = random.Random(1)
    texts = [random_words(rng, 150) for _ in range(119)] + [random_words(rng, 20_000)]
    rows = [(0, " ".join(texts[0]), None, None)]
    rows += [
        (n, " ".join(texts[n]), "en", "hot" if n % 4 else None) for n in range(1, 120)
    ]
    rows += [
        (200, " ".join(texts[1]), "en", "hot"),
        (201, " ".join(replace_random_words(rng, texts[2], 2)), "en", "hot"),
    ]
    rows += [
        (202, "1234 !!", "en", "hot"),
        *((doc_id, text, "en", "hot") for doc_id, text in EDGE_CASE_ROWS),
    ]
    return [(*row, None) for row in rows]


def test_each_stage_transforms_previous_stage_output(spark, corpus, encode):
    stage_dfs = [corpus(make_synthetic_documents(), DOCUMENTS_SCHEMA)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    known_lang_ids, exact_dedup_ids, near_dedup_ids, sampled_ids = (
        sorted(row.doc_id for row in df.collect()) for df in stage_dfs[1:5]
    )
    assert known_lang_ids == [-4, -3, *range(120), 200, 201, 2**62]
    assert stage_dfs[1].filter("lang IS NULL OR score <> 'extra'").count() == 0
    assert exact_dedup_ids == [doc_id for doc_id in known_lang_ids if doc_id != 1]
    assert near_dedup_ids == [doc_id for doc_id in exact_dedup_ids if doc_id != 201]
    assert (
        set(sampled_ids) < set(near_dedup_ids)
        and len(sampled_ids) == len(set(sampled_ids)) > 30
    )

    pieces = sorted(stage_dfs[5].select("doc_id", "start", "ids").collect())
    texts = sorted(stage_dfs[4].select("doc_id", "text").collect())
    expected = [token for _, text in texts for token in (*encode(text), 1)]
    assert (
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        == expected
    )


@pytest.fixture
def no_documents(table, tmp_path):
    table(DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_empty_table(spark, no_documents):
    assert corpus_pipeline.run(spark, no_documents).count() == 0
