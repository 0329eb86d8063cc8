"""Tests for main text extraction, using pages from synthetic sites."""

import html
import os
import random
import re
from functools import cache

import pytest

from tests.llm.corpus import create_pages_df, generate_text, with_conflicting_columns
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_stored_rows,
)
from touchline.llm import alignment, queries
from touchline.llm.alignment import lcs_mask
from touchline.llm.html_lines import text_lines
from touchline.llm.main_text import Page, extract_main_text, select_main_lines


def make_article_lines(story_id):
    return [
        f"Story {story_id}",
        *(" ".join(generate_text(100 * story_id + n, 30).split()) for n in range(3)),
    ]


def make_unlabelled_page(story_id, section):
    """Build a page whose markup does not distinguish boilerplate from article content."""
    title, *paragraphs = make_article_lines(story_id)
    lines = [
        "The Daily Example",
        f"You are in {section}",
        title,
        *paragraphs,
        "Thanks for reading",
        "© Example",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize("table_bits", [alignment.TABLE_BITS, 12])
def test_lcs_mask_selects_longest_common_subsequence(monkeypatch, table_bits):
    monkeypatch.setattr(alignment, "TABLE_BITS", table_bits)

    @cache
    def lcs_length(first, second):
        if not first or not second:
            return 0
        if first[0] == second[0]:
            return 1 + lcs_length(first[1:], second[1:])
        return max(lcs_length(first[1:], second), lcs_length(first, second[1:]))

    rng = random.Random(0)
    for _ in range(500):
        left, right = (
            "".join(rng.choices("abcde", k=rng.randint(0, 14))) for _ in range(2)
        )
        common = "".join(
            char for char, in_lcs in zip(left, lcs_mask(left, right)) if in_lcs
        )
        assert len(common) == lcs_length(left, right) == lcs_length(common, right)


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a &amp;\n b&#33; &lt;p&gt;<br>c <b>d</b>e<p>next",
            ["a & b! <p> c de", "next"],
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>no --><![x]>yes",
            ["yes"],
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><p>body</p><aside>s</aside><footer>f</footer>",
            ["body"],
        ),
        (
            "<p class='cookie-notice'>no<p>yes<span class=ad>no</span><form>no</form><div hidden>no</div>",
            ["yes"],
        ),
        (
            "<div class=has-sidebar><p>yes</p><ul><li><a href=/>Home</a><li>item</ul></div>",
            ["yes", "item"],
        ),
        (
            "out<article><header><h1>T</h1>by X</header>in<div id=userComments><p>no</div></article>out",
            ["T", "in"],
        ),
        (
            "<form><main><table><tr><td class=ad>no<td>1<tr><td>2</table></main></form>",
            ["1", "2"],
        ),
        (
            "<div class=sidebar-left><nav>m</nav><article><h1>T</h1><p>in</article></div>",
            ["T", "in"],
        ),
        (
            "<div id=site-header><h1>Site</h1></div><div class=post-header><h1>T</h1></div>",
            ["T"],
        ),
        ("<div><p>cut off</p><p>in the mid", ["cut off", "in the mid"]),
        (
            f"<p>a&#{'9' * 5_000};b&#{'0' * 5_000}66;</p><p>the rest</p>",
            ["a\ufffdbB", "the rest"],
        ),
        (
            f"<div><h1>T</h1><p>story</p></div><article><p>{'teaser' * 99}</p></article>",
            ["T", "story", "teaser" * 99],
        ),
        (
            "<div><p>story</p></div><article><p>a much longer teaser</p></article>",
            ["story", "a much longer teaser"],
        ),
        (
            "<h1>T</h1><p>the story</p><div class=related-posts><article><h1>no</h1></article></div>",
            ["T", "the story"],
        ),
        ("<h1>T</h1><div>no</div><main>in</main>", ["T", "in"]),
        (
            "<div class=content-sidebar-wrap><p>story</p><div class=sidebar>no</div></div>",
            ["story"],
        ),
        (
            "<form><h1>T</h1><div>story</div><div class=ad>no</div></form>",
            ["T", "story"],
        ),
        ("<form><nav>m</nav><p>one</p><p>two</p></form>", ["one", "two"]),
        ("<form><p>Search</p></form><div class=ad><p>no<p>no</div>", []),
        (
            "<p>Skip</p><div class=content-sidebar-wrap><article><h1>T</h1><p>in</article></div>",
            ["T", "in"],
        ),
        (
            "<p>Skip</p><div class=sidebar-left><form><article><h1>T</h1><p>in</article></form></div>",
            ["T", "in"],
        ),
        (
            "<article><section id=market-share><p>a</section><h2 id=related-work>b</h2><h2 id=cookies>c",
            ["a", "b", "c"],
        ),
        (
            "<pre>x <span class=hljs-comment># y</span> <span class='token comment'># z</span></pre>",
            ["x # y # z"],
        ),
        (
            "<article><header><h1>T</h1><p class=lead>lead</p></header><p>in</article>",
            ["T", "lead", "in"],
        ),
        ("<div>" * 5_000 + "deep" + "</span>" * 5_000, ["deep"]),
    ],
    ids=lambda value: value[:20] if isinstance(value, str) else "",
)
def test_selects_main_lines_from_markup_only(markup, expected):
    lines, flags = text_lines(markup)
    assert (
        select_main_lines(Page("", True, 0, "", lines, flags), [False] * len(lines))
        == expected
    )


def test_page_diff_removes_unlabelled_boilerplate(spark):
    sections = ["sport", "arts/film", "arts/music"]
    rows = [
        (
            n,
            f"https://{'ab'[n % 2]}.example/{sections[n % 3]}/{n}",
            make_unlabelled_page(n, n % 6),
        )
        for n in range(36)
    ]
    results = [
        collect_rows(extract_main_text(create_pages_df(spark, rows), range_rows))
        for range_rows in (3, 1_000)
    ]
    assert_same_rows(*results)
    for row in results[0]:
        assert row["text"] == "\n\n".join(make_article_lines(row["page_id"]))
        assert (row["partner_id"] % 6, row["n_shared_lines"]) == (row["page_id"] % 6, 4)
        assert row["n_chars"] == len(row["text"])


def test_page_pairing_and_line_removal_match_brute_force(spark):
    rng = random.Random(0)
    story_ids = [
        story_id
        for story_id in range(25)
        for _ in range(rng.choice([1, 1, 1, 2, 3, 15]))
    ]
    urls = sorted(
        f"https://{rng.choice('aab')}.example/{''.join(rng.choices('xyz', k=9))}"
        for _ in story_ids
    )
    rows = [
        (n, url, make_unlabelled_page(story_id, story_id // 3))
        for n, (url, story_id) in enumerate(zip(urls, story_ids))
    ]
    expected = {}
    for n, url, page in rows:
        candidates = [
            row
            for row in rows
            if row[1].split("/")[2] == url.split("/")[2] and row[2] != page
        ]
        neighbors = [row for row in candidates if row[0] < n][-1:] + [
            row for row in candidates if row[0] > n
        ][:1]
        partner = max(
            neighbors, key=lambda row: len(os.path.commonprefix([url, row[1]]))
        )
        lines, partner_lines = (
            re.findall("<div>(.*?)</div>", markup) for markup in (page, partner[2])
        )
        expected[n] = (
            partner[0],
            "\n\n".join(line for line in lines if line not in partner_lines),
        )
    for range_rows in (2, 1_000):
        actual = extract_main_text(create_pages_df(spark, rows), range_rows).collect()
        assert {row.page_id: (row.partner_id, row.text) for row in actual} == expected


def test_fully_aligns_long_pages_with_repeated_lines():
    rng = random.Random(1)
    lines = rng.choices(range(50), k=40_000)
    subsequence = [line for line in lines if rng.random() < 0.8]
    assert lcs_mask(subsequence, lines).all() and lcs_mask(
        lines, subsequence
    ).sum() == len(subsequence)


def test_handles_duplicate_pages_shared_paragraphs_and_edge_cases(spark):
    make_page_with_quote = "<article><h1>{}</h1><p>The same quote.</p><div>Pass it on</div></article>".format
    long_page = "".join(f"<p>line {n % 50}</p>" for n in range(20_000))
    rows = [
        (1, "https://a.example/1", make_unlabelled_page(1, "")),
        (2, "https://a.example/1?print", make_unlabelled_page(1, "")),
        (3, "https://a.example/3", make_unlabelled_page(3, "")),
        (3, "https://a.example/3", make_unlabelled_page(3, "")),
        (4, "https://b.example/4", make_page_with_quote("Four")),
        (None, "https://b.example/5", make_page_with_quote("Five")),
        (6, None, "<p>Shared</p><p>six</p>"),
        (7, "no url", "<p>Shared</p><p>seven</p>"),
        (8, "https://c.example/8", None),
        (9, "https://c.example/9", long_page),
    ]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, rows), "text", "key", "range"
    )
    extracted = collect_rows(extract_main_text(pages_df))
    texts = {row["page_id"]: row["text"] for row in extracted}
    assert len(extracted) == len(rows)
    assert texts[2] == "\n\n".join(make_article_lines(1)) == texts[1] and texts[
        3
    ] == "\n\n".join(make_article_lines(3))
    assert (texts[4], texts[None]) == (
        "Four\n\nThe same quote.",
        "Five\n\nThe same quote.",
    )
    assert (texts[6], texts[7], texts[8], texts[9].count("line")) == (
        "Shared\n\nsix",
        "Shared\n\nseven",
        "",
        20_000,
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_article_text_from_every_page(spark, medium_dir):
    texts = collect_by_key(queries.page_texts(spark, medium_dir), "page_id")
    for page in read_stored_rows(medium_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = [
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        ]
        assert texts.pop(page["page_id"])["text"] == "\n\n".join(filter(None, lines))
    assert not texts
