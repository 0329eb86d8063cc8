"""Split a JSON document ``{table: {key: record}}`` at record boundaries by scanning byte ranges independently.

A range can't be parsed in isolation, since it may start inside a string and at any depth. Its summary therefore records
its effect on the stack of open brackets for both start states. Folding the summaries in order yields each range's first
comma between records. The span between two such commas is then wrapped to form a standalone JSON document.
"""

import json
import math
import uuid
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Spark's JSON parser also rejects documents nested deeper than this.
MAX_DEPTH = 1_000
# Spark rejects integers with more digits than this, so they are passed through as strings.
MAX_DIGITS = 1_000

# Byte classes: valid only inside strings, only outside them or anywhere, followed by the delimiters.
_INSIDE, _OUTSIDE, _ANYWHERE, _QUOTE, _COMMA, _OPENS, _CLOSES = range(7)
_BYTES_BY_KIND = {
    _OUTSIDE: b"\t\n\r",
    _ANYWHERE: b" :0123456789+-.eE true false null",
    _QUOTE: b'"',
    _COMMA: b",",
    _OPENS: b"{[",
    _CLOSES: b"}]",
}
_BYTE_KINDS = bytes(
    next((kind for kind, chars in _BYTES_BY_KIND.items() if byte in chars), _INSIDE)
    for byte in range(256)
)

# Wrappers that complete a span, keyed by the brackets open at the split point. Sentinel keys can't collide with data.
_EARLIER = uuid.uuid4().hex
_LATER = uuid.uuid4().hex
_SPAN_PREFIXES = {"": "", "{": '{"K":0', "{{": '{"K":{"K":0', "{[": '{"K":[0'}
_SPAN_SUFFIXES = {"": "", "{": ',"K":0}', "{{": ',"K":0}}', "{[": ",0]}"}


class BracketDelta(NamedTuple):
    """Change to the bracket stack from a range's start to ``offset``: pop ``closed`` brackets, then push ``opened``."""

    offset: int
    closed: int
    opened: str


class RangeSummary(NamedTuple):
    """A range's bracket deltas at each comma shallower than all preceding commas, and at its ``end``."""

    commas: list[BracketDelta]
    end: BracketDelta
    ends_in_string: bool


class TableSection(NamedTuple):
    """The ``members`` of a table within one span, and whether the table ``closes`` in that span."""

    members: dict
    closes: bool


def summarize_range(data: bytes, start_offset: int) -> list[RangeSummary | None]:
    """Summarize a range assuming it starts outside a string, then inside one; ``None`` if its bytes rule a case out.

    The byte before the range must not be a backslash.
    """
    kinds = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__").translate(_BYTE_KINDS),
        np.uint8,
    )
    quote_parity = np.logical_xor.accumulate(kinds == _QUOTE)

    def summarize(in_string: np.ndarray) -> RangeSummary | None:
        if ((kinds == _OUTSIDE) & in_string).any() or (
            (kinds == _INSIDE) & ~in_string
        ).any():
            return None
        positions = np.flatnonzero((kinds >= _COMMA) & ~in_string)
        tokens = kinds[positions]
        # Nesting depth before each structural token, and at the end of the range.
        depths = np.append(
            0, np.cumsum((tokens == _OPENS).astype(int) - (tokens == _CLOSES))
        )
        if np.ptp(depths) > MAX_DEPTH:
            return None

        def compute_delta(token_count: int, offset: int) -> BracketDelta:
            suffix_min = np.minimum.accumulate(depths[token_count::-1])[::-1]
            unclosed = positions[np.flatnonzero(np.diff(suffix_min))]
            return BracketDelta(
                start_offset + int(offset),
                -int(suffix_min[0]),
                "".join(chr(data[pos]) for pos in unclosed),
            )

        commas = np.flatnonzero(tokens == _COMMA)
        candidates = commas[
            np.flatnonzero(
                np.diff(np.minimum.accumulate(depths[commas]), prepend=MAX_DEPTH + 1)
            )
        ]
        return RangeSummary(
            [compute_delta(i, positions[i]) for i in candidates],
            compute_delta(len(tokens), len(data)),
            bool(in_string[-1]),
        )

    return [summarize(quote_parity), summarize(~quote_parity)]


def find_split_points(
    range_summaries: Iterable[list[RangeSummary | None]],
) -> list[tuple[int, str]]:
    """Return ``(offset, open brackets)`` for the start, each range's first comma between records (if any), and the end.

    Return an empty list if the summaries already show that the document is not a JSON object.
    """
    split_points, stack, in_string, end = [(0, "")], "", False, 0
    for summary_pair in range_summaries:
        if summary_pair[in_string] is None:
            return []
        commas, (end, closed, opened), in_string = summary_pair[in_string]
        if closed > len(stack) or len(stack) > MAX_DEPTH:
            return []
        candidates = [
            (offset, stack[: len(stack) - num_popped] + pushed)
            for offset, num_popped, pushed in commas
        ]
        split_points += [
            (offset, brackets) for offset, brackets in candidates if len(brackets) <= 2
        ][:1]
        stack = stack[: len(stack) - closed] + opened
    is_object = all(brackets.startswith("{") for _, brackets in split_points[1:])
    return (
        [*split_points, (end, "")] if is_object and not stack and not in_string else []
    )


def parse_sections(
    span: bytes, start_stack: str, end_stack: str, table: str
) -> tuple[TableSection | None, TableSection | None]:
    """Return a span's sections of the table open at its start and of the last ``table`` that begins within it.

    Raise ``ValueError`` if the span is invalid between these bracket stacks. A document is valid if all its spans are.
    """
    text = (
        _SPAN_PREFIXES[start_stack].replace("K", _EARLIER)
        + span.decode()
        + _SPAN_SUFFIXES[end_stack].replace("K", _LATER)
    )
    tables = json.loads(
        text,
        parse_int=_parse_int,
        parse_float=_parse_float,
        parse_constant=_reject_constant,
    )
    if not isinstance(tables, dict):
        raise ValueError("The text is no JSON object")

    def extract_section(name: str) -> TableSection:
        members = tables[name] if isinstance(tables[name], dict) else {}
        members.pop(_EARLIER, None)
        return TableSection(members, closes=members.pop(_LATER, None) is None)

    return tuple(
        extract_section(name) if name in tables else None for name in (_EARLIER, table)
    )


def _parse_int(digits: str) -> int | str:
    return int(digits) if len(digits) <= MAX_DIGITS else digits


def _parse_float(digits: str) -> float | str:
    """Parse a float. JSON has no infinity, so on overflow return the string that Spark's parser would produce."""
    return number if math.isfinite(number := float(digits)) else json.dumps(number)


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is no JSON number")
