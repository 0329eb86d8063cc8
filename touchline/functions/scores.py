"""Parse match results from score text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches two complete digit sequences separated by a lowercase "x" and optional Unicode whitespace.
SCORE_PATTERN = r"(?<![0-9])([0-9]++)\p{IsWhite_Space}*+x\p{IsWhite_Space}*+([0-9]++)"


def goals(score: Column) -> tuple[Column, Column]:
    """Extract home and guest goals from the first score in the text. Each is null if missing or on bigint overflow."""
    home, guest = (
        F.regexp_extract(score, SCORE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    return home, guest


def winner(home_goals: Column, guest_goals: Column) -> Column:
    """Return ``home``, ``guest`` or ``draw``, or null if either goal count is null."""
    return (
        F.when(home_goals > guest_goals, "home")
        .when(home_goals < guest_goals, "guest")
        .when(home_goals == guest_goals, "draw")
    )
