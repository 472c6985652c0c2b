"""The chat template: typed content parts, a visitor that formats them, and a parser for the output.

A turn is ``<|im_start|>role``, a newline, its content, ``<|im_end|>`` and a newline. An
attachment appears as ``<|image|>``, ``<|audio|>`` or ``<|document|>``. Text is escaped by inserting a
backslash between ``<`` and ``|``, in addition to any already there, to prevent control token injection.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, fields
from typing import Any, NamedTuple, Protocol
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED_OPENING = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED_OPENING.sub(r"<\1|", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn, leaving attachments as placeholders."""
    return (
        (unquote(role), unescape(content)) for role, content in _TURN.findall(formatted)
    )


class PartVisitor(Protocol):
    """Visitor interface with one method per content part type."""

    def visit_text(self, part: Text) -> None: ...

    def visit_image(self, part: Image) -> None: ...

    def visit_audio(self, part: Audio) -> None: ...

    def visit_document(self, part: Document) -> None: ...


@dataclass(frozen=True)
class Text:
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def typed_part(record: Mapping[str, Any] | None) -> Part:
    """Build the part for a record's ``type``; unknown types become a document if ``uri`` is set, else text."""
    record = record or {}
    part_type = PART_TYPES.get(
        record.get("type"), Document if record.get("uri") else Text
    )
    return part_type(*(record.get(attribute.name) for attribute in fields(part_type)))


@dataclass(frozen=True)
class MediaTokens:
    """Settings for the number of tokens the model's encoders substitute for a media placeholder."""

    patch_pixels: int = 28
    per_audio_second: float = 25.0
    per_page: int = 256
    unknown_size: int = 256


class Attachment(NamedTuple):
    """An attachment with its placeholder's ``offset`` in code points and expanded token count."""

    type: str
    uri: str | None
    offset: int
    n_tokens: int


def _is_valid_size(value: float | None) -> bool:
    return value is not None and 0 < value < 2**31


@dataclass
class TurnFormatter:
    """Visitor that flattens the parts of one turn into formatted text.

    ``runs`` are the spans of ``formatted`` that hold the turn's text content. Consecutive text parts are
    escaped together, so a control token cannot be formed across part boundaries.
    """

    media: MediaTokens
    formatted: str = ""
    runs: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[Attachment] = field(default_factory=list)
    _texts: list[str] = field(default_factory=list)

    @classmethod
    def of(cls, role: str, parts: Iterable[Part], media: MediaTokens) -> TurnFormatter:
        turn = cls(media, f"{TURN_START}{quote(role)}\n")
        for part in parts:
            part.accept(turn)
        turn._end_run()
        turn.formatted += f"{TURN_END}\n"
        return turn

    def visit_text(self, part: Text) -> None:
        self._texts.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        dims = (part.width, part.height)
        patch_counts = (math.ceil(dim / self.media.patch_pixels) for dim in dims)
        self._attach(
            "image",
            part.uri,
            math.prod(patch_counts) if all(map(_is_valid_size, dims)) else None,
        )

    def visit_audio(self, part: Audio) -> None:
        num_frames = (
            math.ceil(part.seconds * self.media.per_audio_second)
            if _is_valid_size(part.seconds)
            else None
        )
        self._attach("audio", part.uri, num_frames)

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            part.pages * self.media.per_page if _is_valid_size(part.pages) else None,
        )

    def plain_texts(self) -> list[str]:
        """Return the text between control tokens: the role line, the text runs and the trailing newline."""
        role_line = self.formatted[len(TURN_START) : self.formatted.index("\n") + 1]
        return [
            role_line,
            *(self.formatted[start:end] for start, end in self.runs),
            "\n",
        ]

    def control_tokens(self) -> int:
        """Count the two turn delimiter tokens plus the tokens of all expanded placeholders."""
        return 2 + sum(attachment.n_tokens for attachment in self.attachments)

    def _end_run(self) -> None:
        if escaped := escape("".join(self._texts)):
            self.runs.append((len(self.formatted), len(self.formatted) + len(escaped)))
            self.formatted += escaped
        self._texts.clear()

    def _attach(self, kind: str, uri: str | None, num_tokens: int | None) -> None:
        self._end_run()
        self.attachments.append(
            Attachment(
                kind, uri, len(self.formatted), num_tokens or self.media.unknown_size
            )
        )
        self.formatted += f"<|{kind}|>"
