"""Language identification for whole texts and for spans within mixed-language texts.

A word is a run of letters in one script. Its candidate languages are those that use the script in the
training data, and a character n-gram naive Bayes model scores each candidate. Viterbi decoding then
labels all words of a text jointly, with a penalty for every language switch.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from stormkin.llm.frames import (
    Batches,
    sum_corpus_counts,
    sanitize_text,
    with_text_columns,
)
from stormkin.llm.ragged import Ragged, lengths_to_offsets
from stormkin.llm.words import (
    CHUNK_BYTES,
    Words,
    to_lowercase_code_points,
    iter_text_chunks,
    hash_char_ngrams,
)

UNDETERMINED = "und"
NGRAM_SIZES = range(2, 5)
SWITCH_PENALTY = 12.0

# The model takes 256 KB per language, and every task holds it in memory.
MAX_LANGUAGES = 512

# Unicode blocks per script, as inclusive code point ranges. Unlisted letters share one fallback script.
SCRIPTS = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPTS) + 1
_MARK = len(SCRIPTS) + 2
_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS

# A language uses a script if more than this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.02
# The cap on one word's penalty for a language, and the much larger penalty for a script it does not use.
_WORD_EVIDENCE, _FOREIGN_SCRIPT = 10.0, 1000.0
_TRELLIS_BYTES = 16 * 2**20


def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id."""
    table = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, dtype=np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    table[~np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = (
        _NO_LETTER
    )
    table[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] = _MARK
    return table


@dataclass(frozen=True)
class _TokenizedChunk:
    """Dictionary-encoded ``words`` of a chunk: ``codes`` index the distinct ``spellings`` and their ``scripts``."""

    words: Words
    codes: np.ndarray
    spellings: Ragged
    scripts: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, script_table: np.ndarray) -> _TokenizedChunk:
        # The leading space stops a combining mark at the start of a text from attaching to the previous text.
        characters = to_lowercase_code_points(texts).padded(ord(" "), before=1)
        scripts = script_table.take(characters.values)
        mark_indices = np.flatnonzero(scripts == _MARK)
        base_indices = np.maximum.accumulate(
            np.where(scripts[mark_indices - 1] == _MARK, 0, mark_indices - 1)
        )
        scripts[mark_indices] = scripts[base_indices]
        words = Words.of_kinds(characters, scripts)
        spellings, codes = words.distinct()
        spelling_scripts = script_table[spellings.values[spellings.starts]]
        return cls(
            words, codes.values, spellings, spelling_scripts, characters.starts + 1
        )

    def grams(self) -> Iterator[Ragged]:
        return hash_char_ngrams(self.spellings, NGRAM_SIZES, _BUCKET_BITS)


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the highest-scoring label sequence for each text, subtracting ``penalty`` per label switch.

    ``scores`` has one row per label and one column per word. Words are reordered by position within
    their text, longest text first, so that each step is vectorized across all texts.
    """
    texts = Ragged(scores[0], offsets)
    positions = texts.places()
    step_offsets = lengths_to_offsets(np.bincount(positions))
    length_rank = np.argsort(np.argsort(-texts.lengths, kind="stable"))
    word_to_cell = step_offsets[positions] + np.repeat(length_rank, texts.lengths)
    cell_to_word = np.empty_like(word_to_cell)
    cell_to_word[word_to_cell] = np.arange(len(word_to_cell))

    # Each trellis cell stores the best path score for each label, relative to the best path overall.
    trellis = scores.take(cell_to_word, axis=1)
    prev_scores = np.zeros((len(scores), len(texts)), dtype=scores.dtype)
    step_bounds = list(pairwise(step_offsets.tolist()))
    for start, end in step_bounds:
        step_scores = trellis[:, start:end]
        step_scores += np.maximum(prev_scores[:, : end - start], -penalty)
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores = step_scores

    labels = trellis.argmax(axis=0)
    cells = np.arange(len(word_to_cell))
    can_keep_label = trellis >= -penalty
    for (start, end), (prev_start, _) in pairwise(reversed(step_bounds)):
        next_labels = labels[start:end]
        prev_slice = slice(prev_start, prev_start + end - start)
        np.copyto(
            labels[prev_slice],
            next_labels,
            where=can_keep_label[next_labels, cells[prev_slice]],
        )
    return labels[word_to_cell]


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities and script usage for each of ``languages``, ordered most frequent first."""

    languages: list[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray
    script_table: np.ndarray

    def _spelling_scores(self, chunk: _TokenizedChunk) -> np.ndarray:
        scores = np.zeros((len(self.languages), len(chunk.spellings)), dtype=np.float32)
        for ngrams in chunk.grams():
            nonempty = np.flatnonzero(ngrams.lengths)
            buckets = ngrams.values.astype(np.intp)
            for lang_scores, ngram_scores in zip(scores, self.gram_scores):
                lang_scores[nonempty] += np.add.reduceat(
                    ngram_scores.take(buckets), ngrams.starts[nonempty]
                )
        is_candidate = self.uses_script[:, chunk.scripts]
        best_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
        # N-grams of different sizes cover the same letters, so average over the sizes to avoid overcounting.
        relative_scores = np.maximum(
            (scores - best_scores) / len(NGRAM_SIZES), -_WORD_EVIDENCE
        )
        return np.where(
            is_candidate,
            relative_scores,
            np.float32(-_FOREIGN_SCRIPT) * is_candidate.any(axis=0),
        )

    def label(self, texts: pa.Array, penalty: float) -> pa.RecordBatch:
        chunk = _TokenizedChunk.of(texts, self.script_table)
        words = chunk.words
        names = pa.array([*self.languages, UNDETERMINED])
        scores = self._spelling_scores(chunk).take(chunk.codes, axis=1)
        labels = viterbi(scores, words.offsets, penalty)

        spans = Words.of_kinds(Ragged(labels, words.offsets), labels + 1)
        span_labels = labels[spans.starts]
        text_indices = Ragged(spans.starts, spans.offsets).owners()
        span_scores = np.add.reduceat(scores, spans.starts, axis=1, dtype=np.float64)
        posterior = np.exp(
            span_scores[span_labels, np.arange(len(span_labels))]
            - np.logaddexp.reduce(span_scores)
        )
        span_letters = np.add.reduceat(words.lengths, spans.starts)
        matches_script = self.uses_script[labels, chunk.scripts[chunk.codes]]
        support = np.zeros((len(texts), len(self.languages)))
        matching_letters = np.add.reduceat(words.lengths * matches_script, spans.starts)
        np.add.at(support, (text_indices, span_labels), posterior * matching_letters)
        total_letters = np.bincount(text_indices, span_letters, len(texts))

        span_batch = pa.record_batch(
            {
                "start": words.starts[spans.starts] - chunk.text_starts[text_indices],
                "end": words.ends[spans.ends - 1] - chunk.text_starts[text_indices],
                "lang": names.take(span_labels),
            }
        )
        return pa.record_batch(
            {
                "lang_pred": names.take(
                    np.where(total_letters > 0, support.argmax(axis=1), len(names) - 1)
                ),
                "score": np.minimum(
                    support.max(axis=1) / np.maximum(total_letters, 1), 1
                ),
                "spans": pa.ListArray.from_arrays(
                    spans.offsets.astype(np.int32), span_batch.to_struct_array()
                ),
            }
        )


def fit_language_model(
    train_df: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit a model from the n-gram and script counts of all texts with a non-null language.

    If there are no such texts, or the input is empty, the model's only language is ``und``.
    """
    text_df = (
        train_df.select(sanitize_text(text_col), col(lang_col).cast("string"))
        .toDF("text", "lang")
        .dropna()
    )
    top_languages_df = (
        text_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
    )
    languages = [row.lang for row in top_languages_df.collect()] or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    script_table = _build_script_table()
    row_width = _BUCKETS + _MARK

    def accumulate_counts(acc: np.ndarray, batches: Batches) -> None:
        for batch in iter_text_chunks(batches):
            for language in pc.unique(batch["lang"]):
                lang_counts = acc.reshape(-1, row_width)[
                    languages.index(language.as_py())
                ]
                chunk = _TokenizedChunk.of(
                    batch["text"].filter(pc.equal(batch["lang"], language)),
                    script_table,
                )
                word_counts = np.bincount(chunk.codes)
                np.add.at(
                    lang_counts[_BUCKETS:],
                    chunk.scripts,
                    word_counts * chunk.spellings.lengths,
                )
                for ngrams in chunk.grams():
                    np.add.at(
                        lang_counts,
                        ngrams.values,
                        np.repeat(word_counts, ngrams.lengths),
                    )

    counts = sum_corpus_counts(
        text_df, accumulate_counts, len(languages) * row_width
    ).reshape(-1, row_width)
    ngram_counts = counts[:, :_BUCKETS]
    letter_counts = counts[:, _BUCKETS:]
    ngram_probs = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    # Smooth all languages equally so that unseen n-grams do not favour those with the least training text.
    smoothing = 0.001 * ngram_probs.mean(axis=0) + 1 / (ngram_counts.sum() + _BUCKETS)
    uses_script = letter_counts > _MIN_SCRIPT_SHARE * letter_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        languages,
        np.log(ngram_probs + smoothing).astype(np.float32),
        uses_script,
        script_table,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns computed from each full text, without a shuffle.

    A span covers the code points from ``start`` to ``end`` (exclusive) in a single ``lang``. ``lang_pred``
    is the language with the most letters, weighted by span posterior, and ``score`` is that weighted
    count as a fraction of all letters.

    A text that is null or has no letters gets ``und``, score 0 and no spans. Letters in a script that
    no language uses count towards no language. Ties go to the language with the most training texts.
    All rows are preserved, including duplicates, and existing columns with these names are overwritten.
    """
    schema = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    chunk_bytes = min(2 * CHUNK_BYTES, _TRELLIS_BYTES // len(model.languages))
    label_texts = partial(model.label, penalty=switch_penalty)
    return with_text_columns(docs, text_col, label_texts, schema, chunk_bytes)
