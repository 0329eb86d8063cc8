"""Strict timestamp parsing and formatting, independent of the session time zone."""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kickoff times look like "27/05/2023 18:30", with optional zero padding; storage timestamps are ISO 8601 with no zone.
KICKOFF_FORMAT = "%d/%m/%Y %H:%M"
ISO_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?\z"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_DIRECTIVE_PATTERNS = {"%Y": r"((?!0000)\d{4})"} | dict.fromkeys(
    ["%m", "%d", "%H", "%M", "%S"], r"(\d\d?)"
)


def parse_timestamp(text: Column, fmt: str = KICKOFF_FORMAT) -> Column:
    """Parse strings that fully match a format of ``%Y``, ``%m``, ``%d`` and optionally ``%H``, ``%M``, ``%S``.

    Years must have four digits and other fields one or two. Non-matching strings and invalid timestamps return null.
    """
    directives = re.findall("%.", fmt)
    if not {"%Y", "%m", "%d"} <= set(directives) <= set(_DIRECTIVE_PATTERNS):
        raise ValueError(f"Can't read dates in the layout {fmt!r}")
    pattern = (
        r"\A"
        + "".join(
            _DIRECTIVE_PATTERNS.get(part, re.escape(part))
            for part in re.split("(%.)", fmt)
        )
        + r"\z"
    )
    group_refs = (
        f"${directives.index(field) + 1}" if field in directives else "0"
        for field in _DIRECTIVE_PATTERNS
    )
    normalized = F.regexp_replace(
        text, pattern, "{}-{}-{} {}:{}:{}".format(*group_refs)
    )
    return F.when(text.rlike(pattern), normalized.try_cast("timestamp_ntz"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO date with an optional time, truncated to microseconds. Return null for any other input."""
    return F.when(text.rlike(ISO_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2024-05-06T07:08:09.000000``."""
    # date_format would convert through the session time zone and shift times that fall in a DST transition.
    return F.to_csv(F.struct(timestamp), {"timestampNTZFormat": ISO_FORMAT})


def from_microseconds(epoch_micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to ``timestamp_ntz``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + epoch_micros * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
