"""URL host and path extraction that tolerates malformed input."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
