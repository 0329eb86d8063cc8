"""Diagnostic reports that jobs emit alongside their results.

Reports go to the ``touchline.reports`` logger, or to standard error if the application has not configured logging.
Raising that logger's level suppresses them and skips computing them.
"""

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

MAX_DISPLAY_ROWS = 100

logger = logging.getLogger("touchline.reports")
logger.setLevel(logging.INFO)


def report(message: str, level: int = logging.INFO) -> None:
    """Log a message, falling back to standard error if no handler is configured."""
    if logger.hasHandlers():
        logger.log(level, "%s", message)
    elif logger.isEnabledFor(level):
        print(message, file=sys.stderr)


def warn(message: str) -> None:
    """Log a warning."""
    report(message, logging.WARNING)


def report_rows(title: str, df: DataFrame, level: int = logging.INFO) -> None:
    """Log up to ``MAX_DISPLAY_ROWS`` rows, unless ``df`` is empty. Results that may be larger should also be saved."""
    if logger.isEnabledFor(level) and (head := df.take(MAX_DISPLAY_ROWS + 1)):
        truncation_note = "\n(and more rows)" if len(head) > MAX_DISPLAY_ROWS else ""
        report(
            f"{title}\n{format_table([df.columns, *head[:MAX_DISPLAY_ROWS]])}{truncation_note}",
            level,
        )


def format_table(rows: Sequence[Sequence]) -> str:
    """Format equal-length rows as a text table with aligned columns."""
    cells = [
        [f"{value:.4f}" if isinstance(value, float) else str(value) for value in row]
        for row in rows
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return "\n".join("  ".join(map(str.ljust, row, widths)).rstrip() for row in cells)
