"""Tests for charset detection and decoding of binary pages. All pages, valid or corrupt, are synthetic."""

import codecs
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import build
from tests.support.compare import assert_same_rows
from touchline.functions.charsets import _decode_in_batches, decode_page
from touchline.operators import pages

BINARY_FETCH_LOG_SCHEMA = "page_id bigint, url string, status int, html binary"


@pytest.mark.parametrize(
    ("head", "codec", "name"),
    [
        ("", "utf-8", "utf-8"),
        ("", "cp1252", "windows-1252"),
        ('<meta charset="iso-8859-1">', "utf-8-sig", "utf-8"),
        ('<meta charset="utf-8">', "utf-16", "utf-16"),
        ("\0", "utf-16", "utf-16"),
        ("<META CharSet = ' ISO-8859-15 '>", "iso-8859-15", "iso-8859-15"),
        ("<meta charset=cp850/>", "cp850", "cp850"),
        (
            '<meta content="text/html; charset=Macintosh" http-equiv="Content-Type">',
            "mac-roman",
            "macintosh",
        ),
        (
            " " * 5_000 + '<meta name="a>b" charset="cp850"><meta charset="utf-8">',
            "cp850",
            "cp850",
        ),
        (
            '<meta charset="none-such"><meta charset="hex"><meta charset="\0"><meta charset="cp850">',
            "cp850",
            "cp850",
        ),
        (
            "<meta charset=utf-16><meta charset=utf-7><meta charset=unicode_escape><meta charset=idna>",
            "utf-8",
            "utf-8",
        ),
        (
            '<!-- <meta charset="cp850"> --><script>"<meta charset=cp850>"</script>',
            "utf-8",
            "utf-8",
        ),
        (
            '<meta name="about" content="charset=cp850"><metal charset="cp850"><meta charset=cp850 ',
            "utf-8",
            "utf-8",
        ),
    ],
    ids=lambda value: value.strip()[:20].replace("\0", ""),
)
def test_detects_encoding_from_bytes(head, codec, name):
    text = f"{head}Grêmio x São Paulo &#769;"
    assert decode_page(text.encode(codec)) == (name, text)


@pytest.mark.parametrize(
    ("name", "codec", "team"),
    [
        ("windows-874", "cp874", "บุรีรัมย์"),
        ("windows-949", "cp949", "울산"),
        ("X-SJIS", "shift_jis", "鹿島"),
        ("x-mac-cyrillic", "mac-cyrillic", "Зенит"),
        ("iso-8859-8-i", "iso-8859-8", "חיפה"),
    ],
    ids=ascii,
)
def test_supports_browser_only_charset_aliases(name, codec, team):
    page = f'<meta charset="{name}">{team}'
    assert decode_page(page.encode(codec)) == (name.lower(), page)
    assert decode_page(team.encode(codec), name) == (name.lower(), team)


@pytest.mark.parametrize(
    "declared", ["UTF-7", "unicode_escape", "raw_unicode_escape", "punycode"]
)
def test_ignores_declared_charsets_that_can_produce_lone_surrogates(declared):
    assert decode_page(rb"+2AA- \ud800", declared) == ("utf-8", r"+2AA- \ud800")


def test_charset_precedence_is_bom_then_header_then_meta_tag():
    page = '<meta charset="utf-8">ç'
    assert decode_page(codecs.BOM_UTF16_BE + page.encode("utf-16-be"), "latin-1") == (
        "utf-16",
        page,
    )
    assert decode_page(page.encode("utf-16-le"), "UTF-16LE") == ("utf-16le", page)
    assert decode_page(page.encode(), "none-such") == ("utf-8", page)


def test_replaces_invalid_bytes_without_raising():
    assert decode_page(b"") == ("utf-8", "")
    assert decode_page(b"\x80\x81") == ("windows-1252", "€\ufffd")
    assert decode_page(b"<meta charset=utf-8>\xe9") == (
        "utf-8",
        "<meta charset=utf-8>\ufffd",
    )
    assert decode_page(codecs.BOM_UTF16_LE + b"a\0b") == ("utf-16", "a\ufffd")
    rng = random.Random(0)
    fragments = [
        b"<meta ",
        b"charset",
        b"=",
        b'"',
        b"'",
        b">",
        b"<!--",
        b"punycode",
        b"\xff",
        b"\xfe",
    ]
    for content in [
        b'<meta a="' * 50_000,
        *(b"".join(rng.choices(fragments, k=8)) for _ in range(20_000)),
    ]:
        decode_page(content)[1].encode()


def test_decode_pages_deduplicates_fetches(spark):
    rows = [(1, "a", 200, "Zé".encode("cp1252"))] * 2 + [
        (2, "b", 500, None),
        (3, "c", 200, b""),
    ]
    assert sorted(
        pages.decode_pages(
            spark.createDataFrame(rows, BINARY_FETCH_LOG_SCHEMA)
        ).collect()
    ) == [
        (1, "a", 200, "windows-1252", "Zé"),
        (2, "b", 500, None, None),
        (3, "c", 200, "utf-8", ""),
    ]


@pytest.mark.parametrize(
    "extract", [pages.match_cards, pages.page_formations, pages.page_lineups]
)
def test_extraction_accepts_binary_html_and_preserves_accents(spark, extract):
    html = build.round_page_html(build.card_html("Grêmio", "1 x 0", "Avaí"))
    html += build.detail_page(
        "Grêmio (três-5-2)", tables=build.lineup_table_html("Tchê Tchê") * 2
    )
    contents = [html.encode("latin-1"), html.encode("utf-16"), html.encode(), b"", None]
    fetch_log_df = spark.createDataFrame(
        [(n, build.round_url(1), 200, content) for n, content in enumerate(contents)],
        BINARY_FETCH_LOG_SCHEMA,
    )
    extracted_df = extract(fetch_log_df)
    assert_same_rows(
        extracted_df,
        extract(fetch_log_df.filter("page_id < 3").withColumn("html", F.lit(html))),
    )
    assert all("ê" in str(row) for row in extracted_df.collect())


def test_decodes_large_batch_in_chunks_preserving_order():
    texts = [None if i % 7 == 0 else f"São {i}" for i in range(600)]
    chunks = list(_decode_in_batches(iter([pa.array(texts).cast(pa.binary())])))
    assert list(map(len, chunks)) == [256, 256, 88]
    assert [
        page and page["html"] for page in pa.concat_arrays(chunks).to_pylist()
    ] == texts
