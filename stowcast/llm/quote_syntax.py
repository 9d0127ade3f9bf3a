"""Parse a message into the author's own text and quoted passages."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import xxhash

_QUOTE_MARKER_PATTERN = re.compile(r"(?:[ \t]{0,3}>)+[ \t]?")
# Quote attribution lines from email clients and forums in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^\n]{0,80}:\s*$", re.I
)
_MAX_ATTRIBUTION_LENGTH = 200


class Passage(NamedTuple):
    """A normalised line or paragraph. Level 0 is the author's own text, level 1 a direct quote."""

    level: int
    digest: int
    size: int


class _Line(NamedTuple):
    level: int
    text: str

    @property
    def is_blank(self) -> bool:
        return not self.text.strip()


def _parse_lines(text: str) -> list[_Line]:
    """Split text into lines, stripping quote markers and blanking out attribution lines."""
    parsed_lines, next_level = [], 0
    for raw_line in reversed(text.split("\n")):
        marker_match = _QUOTE_MARKER_PATTERN.match(raw_line)
        line = (
            _Line(marker_match[0].count(">"), raw_line[marker_match.end() :])
            if marker_match
            else _Line(0, raw_line)
        )
        is_attribution = (
            next_level > line.level
            and len(line.text) <= _MAX_ATTRIBUTION_LENGTH
            and _ATTRIBUTION_PATTERN.search(line.text)
        )
        parsed_lines.append(_Line(next_level, "") if is_attribution else line)
        next_level = next_level if line.is_blank else line.level
    return parsed_lines[::-1]


def _extract_passages(lines: list[_Line]) -> Iterator[Passage]:
    """Yield a passage for each non-blank line and each paragraph.

    Paragraphs match re-wrapped quotes, while single lines match partial quotes.
    """
    for (level, is_blank), group in groupby(
        lines, lambda line: (line.level, line.is_blank)
    ):
        if not is_blank:
            texts = [
                unicodedata.normalize("NFKC", line.text).casefold() for line in group
            ]
            texts = [" ".join(text.split()) for text in texts]
            for text in (*texts, " ".join(texts)):
                yield Passage(
                    level, xxhash.xxh3_64_intdigest(text.encode()) - 2**63, len(text)
                )


def _extract_unquoted_text(lines: list[_Line]) -> str:
    if not any(line.level for line in lines):
        return "\n".join(line.text for line in lines)
    unquoted_groups = (
        group
        for is_quoted, group in groupby(lines, lambda line: line.level > 0)
        if not is_quoted
    )
    parts = (
        "\n".join(line.text for line in group).lstrip("\r\n").rstrip()
        for group in unquoted_groups
    )
    return "\n\n".join(filter(None, parts))


def parse_message(text: str) -> tuple[str, list[Passage]]:
    """Return the text with quotes removed, and its distinct passages at all quote levels.

    Text without quotes is returned unchanged. Otherwise, each quote between two parts of the
    author's text is replaced with a blank line.
    """
    lines = _parse_lines(text)
    return _extract_unquoted_text(lines), sorted(set(_extract_passages(lines)))
