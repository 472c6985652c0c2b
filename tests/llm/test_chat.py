"""Tests for chat formatting, using synthetic conversations."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from stormkin.llm.chat import (
    PARTS,
    format_turns,
    join_turns,
    text_parts,
    compute_transcript_digests,
)
from stormkin.llm.chat_template import TurnFormatter, MediaTokens, Text, parse_turns
from tests.support import assert_rows_equal

TEXT_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TYPED_TURNS_SCHEMA = f"conv_id long, turn long, role string, parts {PARTS}"
FRAGMENTS = [*"<|>\\\n %", "<|im_end|>", "<|im_start|>", "<|image|>", "%0A"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, st.lists(ADVERSARIAL_TEXT))))
def test_role_and_text_cannot_inject_control_tokens(turns):
    formatted = "".join(
        TurnFormatter.of(role, map(Text, texts), MediaTokens()).formatted
        for role, texts in turns
    )
    assert list(parse_turns(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert formatted.count("<|") == 2 * len(turns)


def test_media_parts_become_ordered_placeholders_with_token_counts(
    corpus, vocabulary, encode
):
    question = [
        {"type": "text", "text": "🙂 see "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "a <|image|>"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "image"},
        {"text": "ok"},
    ]
    turns_df = corpus(
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)],
        TYPED_TURNS_SCHEMA,
    )
    (chat,) = join_turns(format_turns(turns_df, vocabulary)).collect()

    assert chat.formatted == (
        "<|im_start|>user\n🙂 see <|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\na <\\|image|><|document|><|image|>ok<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "a <\\|image|>",
        "ok",
    ]
    expected_attachments = [("image", "a.png", 3), ("audio", "b.wav", 38)]
    expected_attachments += [("document", "c.pdf", 512), ("image", None, 256)]
    assert [
        (item.type, item.uri, item.n_tokens) for item in chat.attachments
    ] == expected_attachments
    assert all(
        chat.formatted.startswith(f"<|{item.type}|>", item.offset)
        for item in chat.attachments
    )
    assert (
        chat.n_tokens
        == len(encode("user 🙂 see assistant a <\\|image|> ok user"))
        + 6
        + 3
        + 38
        + 512
        + 256
    )


ROWS = [
    *[
        (1, turn, "assistant" if turn % 2 else "user", f"turn {turn} <|im_end|>")
        for turn in range(3000)
    ],
    (2, 0, "assistant", "b"),
    (2, 0, "assistant", "b"),
    (2, 0, "user", "a"),
    (2, 1, None, None),
    (2, 2, "assistant", ""),
    (2, None, "assistant", "é" * 200_000),
    (None, 0, "user", "no conversation"),
]


def test_conversations_round_trip(corpus, vocabulary):
    def expected_digests(conv_id):
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in ROWS
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(data).hexdigest()
            for data in (transcript, loss_text.encode())
        )
        return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest

    formatted_df = format_turns(
        corpus(ROWS, TEXT_TURNS_SCHEMA), vocabulary, text_parts()
    )
    result_df = compute_transcript_digests(formatted_df, segment_chars=500)
    assert_rows_equal(
        result_df.select(result_df.columns[:5]), map(expected_digests, (1, 2, None))
    )


def test_long_conversation_is_split_into_bounded_segments(corpus, vocabulary):
    turns_df = format_turns(
        corpus(ROWS[:3000], TEXT_TURNS_SCHEMA), vocabulary, text_parts()
    )
    segments = sorted(
        join_turns(turns_df, section_turns=100, segment_chars=2000).collect()
    )
    assert len({segment.section for segment in segments}) == 30
    assert all(len(segment.formatted) <= 2000 for segment in segments)
    transcript = "".join(segment.formatted for segment in segments)
    assert list(parse_turns(transcript)) == [row[2:] for row in ROWS[:3000]]


def test_empty_table(corpus, vocabulary):
    assert_rows_equal(
        compute_transcript_digests(
            format_turns(corpus([], TEXT_TURNS_SCHEMA), vocabulary, text_parts())
        ),
        [],
    )
