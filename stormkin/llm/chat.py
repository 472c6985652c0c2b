"""Chat formatting: convert conversations of typed content parts to text, a loss mask and attachments.

Turns are flattened and their tokens counted map-side. A single shuffle then sorts them, and they are
streamed into segments of bounded size, so a full conversation never has to fit in memory.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, floor, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormkin.llm.chat_template import (
    TurnFormatter,
    MediaTokens,
    parse_turns,
    typed_part,
    unescape,
)
from stormkin.llm.frames import Batches, sanitize_text
from stormkin.llm.ragged import lengths_to_offsets
from stormkin.llm.tokens import Encoder, Vocabulary
from stormkin.llm.words import CHUNK_BYTES

PARTS = (
    "array<struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>>"
)
SECTION_TURNS = 1024
SEGMENT_CHARS = 2**20

_TURNS_PER_CHUNK = 2048
_CONTENT_SCHEMA = (
    "formatted string, loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<type: string, uri: string, offset: long, n_tokens: long>>, n_tokens long"
)
_TURNS_SCHEMA = f"conv_id long, turn long, {_CONTENT_SCHEMA}"
_SEGMENTS_SCHEMA = (
    f"conv_id long, section long, segment long, n_turns long, {_CONTENT_SCHEMA}"
)
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long, n_attachments long"
)


def text_parts(text_col: str = "text") -> Column:
    """Build a parts array containing a single text part."""
    return array(
        struct(lit("text").alias("type"), sanitize_text(text_col).alias("text"))
    )


def _iter_row_chunks(batches: Batches) -> Iterator[list[dict]]:
    """Yield a partition's rows in order, in chunks of bounded size."""
    for batch in batches:
        for start in range(0, len(batch), _TURNS_PER_CHUNK):
            yield batch.slice(start, _TURNS_PER_CHUNK).to_pylist()


def _flatten_turns(
    rows: list[dict], encoder: Encoder, media: MediaTokens, loss_roles: Collection[str]
) -> list[dict]:
    turns = [
        TurnFormatter.of(row["role"], map(typed_part, row["parts"] or ()), media)
        for row in rows
    ]
    texts_per_turn = [turn.plain_texts() for turn in turns]
    token_ids = encoder.encode(
        pa.array([text for texts in texts_per_turn for text in texts])
    )
    text_token_counts = np.diff(
        token_ids.offsets[lengths_to_offsets([len(texts) for texts in texts_per_turn])]
    )
    return [
        {
            "conv_id": row["conv_id"],
            "turn": row["turn"],
            "formatted": turn.formatted,
            "loss_spans": turn.runs if row["role"] in loss_roles else [],
            "attachments": turn.attachments,
            "n_tokens": num_text_tokens + turn.control_tokens(),
        }
        for row, turn, num_text_tokens in zip(rows, turns, text_token_counts.tolist())
    ]


def format_turns(
    turns: DataFrame,
    vocabulary: Vocabulary,
    parts: Column | str = "parts",
    media: MediaTokens = MediaTokens(),
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Apply the chat template to each row of ``conv_id``, ``turn``, ``role`` and ``parts`` (schema ``PARTS``).

    Returns ``conv_id``, ``turn``, the ``formatted`` text, the ``loss_spans`` (in code points) covering
    text from the ``loss_roles``, the ``attachments`` in order, and ``n_tokens`` with all placeholders
    expanded. Requires no shuffle.

    Null roles, part lists, parts and texts are treated as empty, and text is never truncated. An
    attachment without a valid size counts as ``media.unknown_size``. Every row is a turn, including
    duplicates. Other columns are ignored, and an empty input gives an empty result.
    """
    schema = to_arrow_schema(StructType.fromDDL(_TURNS_SCHEMA))

    def format_partition(batches: Batches) -> Batches:
        encoder = None
        for rows in _iter_row_chunks(batches):
            encoder = encoder or Encoder(vocabulary)
            yield pa.RecordBatch.from_pylist(
                _flatten_turns(rows, encoder, media, loss_roles), schema
            )

    typed_turns = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        sanitize_text("role"),
        parts,
    )
    return typed_turns.toDF("conv_id", "turn", "role", "parts").mapInArrow(
        format_partition, _TURNS_SCHEMA
    )


def _chunk_by_chars(rows: Iterable[dict], max_chars: int) -> Iterator[list[dict]]:
    """Yield chunks of rows with at most ``max_chars`` of formatted text; a longer row gets its own chunk."""
    chunk, num_chars = [], 0
    for row in rows:
        if chunk and num_chars + len(row["formatted"]) > max_chars:
            yield chunk
            chunk, num_chars = [], 0
        chunk.append(row)
        num_chars += len(row["formatted"])
    if chunk:
        yield chunk


def _concat_turns(turns: list[dict]) -> dict:
    offset_turns = list(
        zip(
            lengths_to_offsets([len(turn["formatted"]) for turn in turns]).tolist(),
            turns,
        )
    )
    return {
        "n_turns": len(turns),
        "formatted": "".join(turn["formatted"] for turn in turns),
        "loss_spans": [
            (offset + span["start"], offset + span["end"])
            for offset, turn in offset_turns
            for span in turn["loss_spans"]
        ],
        "attachments": [
            {**item, "offset": offset + item["offset"]}
            for offset, turn in offset_turns
            for item in turn["attachments"]
        ],
        "n_tokens": sum(turn["n_tokens"] for turn in turns),
    }


def join_turns(
    formatted_turns: DataFrame,
    section_turns: int | None = SECTION_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Concatenate the rows of :func:`format_turns` in order, typically into one row per conversation.

    Returns ``conv_id``, ``section``, ``segment``, ``n_turns`` and the content columns. Each range of
    ``section_turns`` turn numbers forms a section that can run in a separate task, which mitigates skew
    from long conversations. Sections are split at turn boundaries into segments of at most ``segment_chars``,
    numbered from 0. With ``section_turns=None``, one task emits all of a conversation's segments in order.

    Turns with the same number are ordered by their formatted text, and those with a null number come last,
    in a null section. Rows with a null ``conv_id`` form one conversation.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENTS_SCHEMA))

    def iter_segments(batches: Batches) -> Iterator[dict]:
        turns = (turn for rows in _iter_row_chunks(batches) for turn in rows)
        for (conv_id, section), group in groupby(
            turns, itemgetter("conv_id", "section")
        ):
            for segment, chunk in enumerate(_chunk_by_chars(group, segment_chars)):
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "segment": segment,
                    **_concat_turns(chunk),
                }

    def concat_partition(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pylist(rows, schema)
            for rows in _chunk_by_chars(iter_segments(batches), CHUNK_BYTES)
        )

    section = floor(col("turn") / section_turns) if section_turns else lit(0)
    return (
        formatted_turns.withColumn("section", section)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", asc_nulls_last("turn"), "formatted", "attachments"
        )
        .mapInArrow(concat_partition, _SEGMENTS_SCHEMA)
    )


def _digest_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_tokens", "n_attachments"], 0
    )
    for segment in segments:
        for role, text in parse_turns(segment["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            text = unescape(segment["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
        totals["formatted_chars"] += len(segment["formatted"])
        totals["n_tokens"] += segment["n_tokens"]
        totals["n_attachments"] += len(segment["attachments"])
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }


def compute_transcript_digests(
    formatted_turns: DataFrame, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Concatenate, parse and hash each conversation from :func:`format_turns` to verify a lossless round trip.

    ``turns_sha256`` covers the role and the text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. SHA-256 cannot be
    computed in parallel, so each conversation streams through one task, a segment at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DIGESTS_SCHEMA))

    def digest_partition(batches: Batches) -> Batches:
        segments = (segment for rows in _iter_row_chunks(batches) for segment in rows)
        digests = (
            _digest_conversation(*group)
            for group in groupby(segments, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _TURNS_PER_CHUNK)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return join_turns(formatted_turns, None, segment_chars).mapInArrow(
        digest_partition, _DIGESTS_SCHEMA
    )
