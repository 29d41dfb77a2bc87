"""Detect record boundaries in multiline CSV files, using the same rule for any file size.

A record covers as many lines as its quoted fields span. If it is malformed (text after a closing
quote, more fields than the header, or an unclosed quote), only its first line is consumed and
parsing resumes on the next. A stray quote therefore affects one line and no later records.
"""

import re
from collections.abc import Iterable
from itertools import islice
from typing import NamedTuple

from emberline.functions.csv_text import FIELD_PATTERN, OPEN_QUOTED_FIELD_PATTERN

# A header with a quote still unclosed after this many lines is treated as malformed.
MAX_HEADER_LINES = 1000

_COMPLETE_RECORD_RE = re.compile(rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+".encode())
_UNCLOSED_RECORD_RE = re.compile(
    rf"(?:{FIELD_PATTERN},)*+{OPEN_QUOTED_FIELD_PATTERN}".encode()
)
_NEXT_FIELD_RE = re.compile(rf",{FIELD_PATTERN}".encode())

# Equivalent of `_UNCLOSED_RECORD_RE` for RE2, which lacks possessive quantifiers and lookahead.
UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),)*"(?:[^"]|"")*$'


class Header(NamedTuple):
    """A file's header record, which also determines the line ending (LF or CRLF)."""

    text: str | None
    lines: int
    width: int
    uses_crlf: bool


class OpenRecordTracker:
    """Track candidate start lines of the current record. Lines without quotes can skip `feed`."""

    def __init__(self, width: float, uses_crlf: bool):
        self._width = width
        self._ending = b"\r" * uses_crlf
        self._fields_since: dict[int, int] = {}

    @property
    def first(self) -> int | None:
        return next(iter(self._fields_since), None)

    @property
    def candidates(self) -> list[tuple[int, int]]:
        """The (start line, field count so far) pair of each candidate, earliest first."""
        return list(self._fields_since.items())

    def feed(self, line_number: int, line: bytes) -> int | None:
        """Process the next line. If it closes a valid multiline record, return its start line."""
        line = line.removesuffix(self._ending)
        if self._fields_since:
            field_count, is_open = _scan_line(b'"' + line)
            updated_candidates = (
                (start, count + field_count - 1)
                for start, count in self._fields_since.items()
            )
            self._fields_since = {
                start: n
                for start, n in updated_candidates
                if field_count and n <= self._width
            }
            if self._fields_since and not is_open:
                start_line, self._fields_since = self.first, {}
                return start_line
        field_count, is_open = _scan_line(line)
        if is_open and field_count <= self._width:
            self._fields_since[line_number] = field_count
        return None


class ParseTransition(NamedTuple):
    """The parser state transition that a chunk of lines applies to any records open before it.

    Each open record gains `fields` fields, then stays open, closes on line `last`, or becomes
    malformed. The candidates that the chunk itself leaves open are `after_closing` if one of
    those records closes, and `otherwise` if none does.
    """

    fields: int
    stays_open: bool
    last: int | None
    after_closing: list[tuple[int, int]]
    otherwise: list[tuple[int, int]]

    def on(
        self, candidates: list[tuple[int, int]], width: int
    ) -> tuple[int | None, list[tuple[int, int]]]:
        """Return the start line of the record ending on `last`, if any, and the open candidates."""
        updated_candidates = [
            (start, n + self.fields)
            for start, n in candidates
            if n + self.fields <= width
        ]
        if updated_candidates and self.last is not None:
            return updated_candidates[0][0], self.after_closing
        return None, (updated_candidates if self.stays_open else []) + self.otherwise


def compute_transition(
    lines: Iterable[tuple[int, bytes]], width: int
) -> ParseTransition:
    """Compute the state transition for a chunk of numbered lines with line endings stripped."""
    added_fields = 0
    stays_open = True
    closing_line = None
    after_close_tracker, no_close_tracker = (
        OpenRecordTracker(width, uses_crlf=False) for _ in range(2)
    )
    for line_number, line in lines:
        no_close_tracker.feed(line_number, line)
        if stays_open:
            field_count, stays_open = _scan_line(b'"' + line)
            added_fields += field_count - 1
            closing_line = line_number if field_count and not stays_open else None
        elif closing_line is not None:
            after_close_tracker.feed(line_number, line)
    return ParseTransition(
        added_fields,
        stays_open,
        closing_line,
        after_close_tracker.candidates,
        no_close_tracker.candidates,
    )


def is_record_boundary(line: bytes) -> bool:
    """Return whether a new record starts after this line, regardless of the preceding lines."""
    return not _UNCLOSED_RECORD_RE.fullmatch(
        line
    ) and not _UNCLOSED_RECORD_RE.fullmatch(b'"' + line)


def read_header(lines: Iterable[bytes]) -> Header:
    """Parse a file's header, consuming only as many lines as needed."""
    tracker = OpenRecordTracker(float("inf"), uses_crlf=True)
    header_lines = []
    for line_number, line in enumerate(islice(lines, MAX_HEADER_LINES)):
        header_lines.append(
            line if line_number else line.removeprefix("\N{BYTE ORDER MARK}".encode())
        )
        if tracker.feed(line_number, header_lines[-1]) == 0:
            return _build_header(header_lines)
        if tracker.first != 0:
            break
    return (
        _build_header(header_lines[:1]) if header_lines else Header(None, 0, 0, False)
    )


def _build_header(lines: list[bytes]) -> Header:
    text = b"\n".join(lines).removesuffix(b"\r")
    field_count, is_open = _scan_line(text)
    width = 0 if is_open else field_count
    return Header(
        text.decode(errors="replace"), len(lines), width, lines[-1].endswith(b"\r")
    )


def _scan_line(line: bytes) -> tuple[int, bool]:
    """Return the field count (0 if quoting is malformed) and whether the last field is unclosed."""
    is_open = bool(_UNCLOSED_RECORD_RE.fullmatch(line))
    closed_line = line + b'"' * is_open
    return (
        len(_NEXT_FIELD_RE.findall(b"," + closed_line))
        if _COMPLETE_RECORD_RE.fullmatch(closed_line)
        else 0
    ), is_open
