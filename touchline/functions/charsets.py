"""Character encoding detection and decoding for raw HTML pages."""

import codecs
import re
import string
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Byte-order mark (BOM) -> (encoding name, Python codec).
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: ("utf-8", "utf-8"),
    codecs.BOM_UTF16_LE: ("utf-16", "utf-16-le"),
    codecs.BOM_UTF16_BE: ("utf-16", "utf-16-be"),
}
# Used when a page has no BOM or usable charset declaration and isn't valid UTF-8.
FALLBACK_ENCODING = "windows-1252"
# Decoding holds several copies of each page in memory, so Arrow batches are processed in chunks of this many pages.
DECODE_BATCH_SIZE = 256
# Charset labels known to browsers but not Python, mapped to codecs. Other such labels only add an "x-" prefix.
_CHARSET_ALIASES = {
    "dos-874": "cp874",
    "iso-8859-8-i": "iso-8859-8",
    "koi8": "koi8-r",
    "mac": "mac-roman",
    "unicode-1-1-utf-8": "utf-8",
    "windows-874": "cp874",
    "windows-949": "cp949",
}
# Codecs that browsers reject. Their escape sequences can decode to lone surrogates, which can't be stored in a table.
_ESCAPE_CODECS = {"punycode", "raw-unicode-escape", "unicode-escape", "utf-7"}

# Comments and scripts are matched only so that their contents are skipped.
_META_TAG = re.compile(
    rb"""<(?:!--.*?(?:-->|\Z)|script\b.*?(?:</script|\Z)|meta[\s/]((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?)""",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s/]*))?""")
_CHARSET_PARAMETER = re.compile(r"""charset\s*=\s*["']?([^\s;"']+)""")
_ASCII_PROBE = f"{string.ascii_letters}{string.digits} <>/=\"'&#;+-\\u0041"


def decode_page(content: bytes, declared_charset: str | None = None) -> tuple[str, str]:
    """Return a page's lowercase encoding name and full decoded text. Invalid bytes are replaced with U+FFFD.

    A BOM takes precedence, then the server's ``declared_charset`` if recognized, then the first meta tag with a usable
    charset anywhere in the page. Otherwise the page is decoded as UTF-8 if valid, or else as ``FALLBACK_ENCODING``.
    """
    for bom, (name, codec) in _BOM_ENCODINGS.items():
        if content.startswith(bom):
            return name, content[len(bom) :].decode(codec, "replace")
    if name := (
        declared_charset
        if _decode_ascii_probe(declared_charset or "")
        else next(_find_meta_charsets(content), None)
    ):
        return name.lower(), content.decode(_lookup_codec_name(name), "replace")
    try:
        return "utf-8", content.decode()
    except UnicodeDecodeError:
        return FALLBACK_ENCODING, content.decode(FALLBACK_ENCODING, "replace")


def decoded(content: Column) -> Column:
    """Apply :func:`decode_page` to a binary column, returning an ``(encoding, html)`` struct, or null for null."""
    # Marked non-deterministic only to stop the optimizer from re-evaluating the UDF for each field or filter.
    return F.arrow_udf(
        _decode_in_batches, "encoding string, html string"
    ).asNondeterministic()(content)


def _decode_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for pages in batched(batch, DECODE_BATCH_SIZE):
            results = [
                decode_page(page.as_py()) if page.is_valid else None for page in pages
            ]
            yield pa.array(
                results, pa.struct({"encoding": pa.string(), "html": pa.string()})
            )


def _find_meta_charsets(content: bytes) -> Iterator[str]:
    """Yield ASCII-compatible charsets from meta tags. A tag readable as ASCII can't validly declare any other kind."""
    for tag in _META_TAG.finditer(content):
        pairs = _ATTRIBUTE.findall((tag[1] or b"").decode("latin-1").lower())
        attributes = {
            name: value.strip("\"'").strip() for name, value in reversed(pairs)
        }
        charsets = [attributes.get("charset", "")]
        if attributes.get("http-equiv") == "content-type":
            charsets += _CHARSET_PARAMETER.findall(attributes.get("content", ""))
        if tag[0].endswith(b">"):
            yield from (
                charset
                for charset in charsets
                if _decode_ascii_probe(charset) == _ASCII_PROBE
            )


def _decode_ascii_probe(charset: str) -> str | None:
    """Decode the ASCII probe bytes with ``charset``. Return ``None`` if the charset is unknown or unsupported."""
    try:
        return (
            None
            if (codec := _lookup_codec_name(charset)) in _ESCAPE_CODECS
            else _ASCII_PROBE.encode().decode(codec, "replace")
        )
    except (LookupError, ValueError):
        return None


def _lookup_codec_name(charset: str) -> str:
    charset = charset.lower().removeprefix("x-")
    return codecs.lookup(_CHARSET_ALIASES.get(charset, charset)).name
