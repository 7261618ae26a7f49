"""Segment text for licence matching: extract passages, find grants and flag ambiguous sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

_TOKEN = re.compile(rb"[a-z]+|[0-9]+(?:\.[0-9]+)*")
_ALPHANUMERIC = re.compile(rb"[A-Za-z0-9]")
_LINE = re.compile(rb"[^\n]*\n?")
_SENTENCE_END = re.compile(
    rb"(?<=[.!?])\s|\n(?=[^\w\n]*(?:Licen[sc]e|Released|Distributed|SPDX|Copyright|This\b|All\b))"
)

# Phrases that start a grant. Most verbs only match when followed by a likely licence name.
_GRANT = re.compile(
    rb"""(?ix) \b(?: licen[sc]ed \W+ under \b (?! \W+ (?:this|these|the\W+same)\b )
    | (?:released|distributed|available|published|provided) \W+ under \b
      (?! \W+ (?:this|these|the\W+(?:same|licen[sc]e))\b )
      (?= [\s\S]{0,80}? (?:licen[sc]e|creative\W+commons)
        | \W+ (?:the\W+)? (?:terms\W+of\W+(?:the\W+)?)? (?-i: [A-Z]{2} | [A-Z]\w+[ -]v?\d ))
    | released \W+ into \W+ the \W+ public \W+ domain
    | (?-i: Licen[sc]e ) : (?= [ \t]* \w ))"""
)
_OTHER_GRANT_START = re.compile(rb"(?i)cc by|all rights|spdx")

# Words that negate or restrict a grant, and sentence subjects that refer to the text itself.
RESTRICTION = re.compile(
    rb"(?i)\b(?:not|never|no longer|formerly|previously|except|unless|proprietary|confidential"
    rb"|commons clause|(?:use|purposes?) only|for non-?commercial)\b|n't"
)
_SELF_REFERENCE = re.compile(
    rb"""(?isx) (?: .* \n (?= [^\w\n]* (?-i:[A-Z]) ))? \W*+ (?: (?:copyright|c\)) .*
    | (?: (?: this|these|the|all|our|source|code|files?|software|project|program|library|package
      |module|script|works?|text|contents?|document|documentation|page|site|article|data
      |repository|here|in|of|on|is|are|and|free|open|unencumbered|hereby|made ) \b \W*+ )* )"""
)


class Passage(NamedTuple):
    """A byte range from ``start`` to ``end``, with its tokens and its grant's offset, if any."""

    start: int
    end: int
    tokens: list[bytes]
    grant: int | None = None


def tokenize(text: bytes) -> list[bytes]:
    """Split text into lowercase words and version numbers."""
    return _TOKEN.findall(text.lower().replace(b"licence", b"license"))


def has_grant(text: bytes) -> bool:
    """Return whether the text contains a phrase that looks like a licence grant."""
    return (b"under" in text.lower() or b"Licen" in text) and bool(_GRANT.search(text))


class SegmentedText:
    """Text split into paragraphs and sentences.

    ``grants`` holds the start offset of each grant. A sentence is flagged as ambiguous if it
    contains a negation, a restriction, multiple grants, or a grant that applies to another work.
    """

    def __init__(self, text: bytes):
        self._text = text
        self._doubtful = bytearray(len(text))
        line_groups = groupby(
            _LINE.finditer(text), lambda line: _classify_line(line[0])
        )
        runs = (list(run) for (has_words, _), run in line_groups if has_words)
        self._paragraphs = [
            self._passage(run[0].start(), run[-1].end()) for run in runs
        ]
        self.grants: list[int] = []
        self._statements: list[tuple[int, int, int | None]] = []
        for start, end, *_ in self._paragraphs:
            for boundary in [
                *(m.end() for m in _SENTENCE_END.finditer(text, start, end)),
                end,
            ]:
                self._read_sentence(start, boundary)
                start = boundary

    def is_doubtful(self, passage: Passage) -> bool:
        """Return whether the passage overlaps an ambiguous sentence."""
        return self._doubtful.find(1, passage.start, passage.end) >= 0

    def passages(self, max_tokens: int, include_full_text: bool) -> Iterator[Passage]:
        """Yield each line, sentence, statement and window of consecutive paragraphs.

        A window stops growing once it reaches ``max_tokens``.
        """
        if include_full_text:
            yield self._passage(0, len(self._text))
        lines = ((*line.span(), None) for line in _LINE.finditer(self._text))
        yield from (
            self._passage(*span) for span in dict.fromkeys([*lines, *self._statements])
        )
        for index, (start, *_) in enumerate(self._paragraphs):
            window_tokens: list[bytes] = []
            for _, end, tokens, _ in self._paragraphs[index : index + max_tokens]:
                yield Passage(start, end, window_tokens := window_tokens + tokens)
                if len(window_tokens) >= max_tokens:
                    break

    def _passage(self, start: int, end: int, grant: int | None = None) -> Passage:
        return Passage(start, end, tokenize(self._text[start:end]), grant)

    def _read_sentence(self, start: int, end: int) -> None:
        text = self._text
        grants = [m.start() for m in _GRANT.finditer(text, start, end)]
        refers_to_other_work = grants and not _SELF_REFERENCE.fullmatch(
            text, start, grants[0]
        )
        if (
            refers_to_other_work
            or len(grants) > 1
            or RESTRICTION.search(text, start, end)
        ):
            self._doubtful[start:end] = b"\1" * (end - start)
        self.grants += grants

        self._statements += [
            (*line.span(), None) for line in _LINE.finditer(text, start, end)
        ]
        other_grant = _OTHER_GRANT_START.search(text, start, end)
        for span_start in (
            start,
            *grants[:1],
            other_grant.start() if other_grant else start,
        ):
            for span_end in (end, _LINE.match(text, span_start, end).end()):
                grant = grants[0] if grants and grants[0] < span_end else None
                self._statements.append((span_start, span_end, grant))


def _classify_line(line: bytes) -> tuple[bool, bool]:
    """Return ``(has_words, is_comment)``, the key that groups consecutive lines into paragraphs."""
    return bool(_ALPHANUMERIC.search(line)), line.lstrip()[:1] in b"#/*;%"
