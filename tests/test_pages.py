"""Tests for HTML page parsing. The malformed markup is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import build
from tests.support import crawl_by_hand as by_hand
from tests.support.compare import assert_same_rows, collect_rows
from touchline.functions.markup import DOCUMENT_ROOT, ParsedPage
from touchline.functions.urls import extract_base_url, resolve_link
from touchline.operators import pages
from touchline.queries import crawl

FRAGMENTS = [
    "<div",
    "</div",
    "<p>",
    ">",
    "/",
    "=",
    '"',
    "'",
    " class",
    "<!--",
    "-->",
    "<script>",
    "x",
]


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def log(spark, *html_pages):
    return build.table(
        spark,
        "round_pages",
        [build.fetch(n, build.round_url(n), html) for n, html in enumerate(html_pages)],
    )


def test_cards_and_links_match_reference_parser(spark, data_dir):
    fetched_urls = {
        page["url"]
        for page in by_hand.read_successful_fetches(data_dir, "detail_pages")
    }
    cards = [
        (page, card)
        for page in by_hand.read_successful_fetches(data_dir, "round_pages")
        for card in by_hand.parse_cards(page)
    ]
    links = [
        {name: card[name] for name in ("page_id", "card_index", "details_link")}
        | {"detail_url": url, "fetched": url in fetched_urls}
        for page, card in cards
        if (url := by_hand.detail_url(page, card["details_link"]))
    ]
    assert_same_rows(crawl.match_cards(spark, data_dir), [card for _, card in cards])
    assert_same_rows(crawl.detail_links(spark, data_dir), links)


def test_formations_and_lineups_match_reference_parser(spark, data_dir):
    parsed_pages = [
        page | by_hand.parse_details(page)
        for page in by_hand.read_successful_fetches(data_dir, "detail_pages")
    ]
    columns = ("page_id", "url", "home_formation", "away_formation")
    formations = [{name: page[name] for name in columns} for page in parsed_pages]
    players = [
        {"page_id": page["page_id"], "side": side, "player_index": index} | player
        for page in parsed_pages
        for side, lineup in [("home", "home_lineup"), ("guest", "away_lineup")]
        for index, player in enumerate(page[lineup], start=1)
    ]
    assert_same_rows(crawl.page_formations(spark, data_dir), formations)
    assert_same_rows(crawl.page_lineups(spark, data_dir), players)


def test_round_status_reflects_latest_fetch(spark, data_dir):
    not_fetched = {
        "fetches": 0,
        "accepted_fetches": 0,
        "last_status": None,
        "n_matches": 0,
        "state": "not_fetched",
    }
    expected = {
        url: {"url": url} | not_fetched
        for url in by_hand.planned_competitions_by_url(data_dir)
    }
    for page in by_hand.read_deduplicated_fetches(data_dir, "round_pages"):
        if row := expected.get(page["url"]):
            accepted = bool(page["status"] == 200 and page["html"])
            row["fetches"] += 1
            row["accepted_fetches"] += accepted
            row["last_status"], row["n_matches"] = page["status"], (
                len(by_hand.parse_cards(page)) if accepted else 0
            )
            row["state"] = (
                "ok" if row["n_matches"] else "no_matches" if accepted else "failed"
            )
    assert_same_rows(crawl.round_status(spark, data_dir), list(expected.values()))


def test_parses_malformed_cards(spark):
    valid_card = build.card_html("A", "1 x 0", "B")
    html = (
        f"<script>let hidden = '{valid_card}';</script><!-- {valid_card} -->"
        + valid_card.replace('text-center"', 'text-center advert"', 1)
        + build.card_html(
            " Caça &amp; <b> Pesca </b>&nbsp;",
            "<b>2</b> x<!-- - --> <b>1</b>",
            "<img alt='a > b'>1 < 2",
            "",
        )
        + f"<DIV id=x CLASS='  {build.CARD_CLASSES} '></span></DIV>"
        + build.card_html("", "x", "D", "?a=1&amp;b=2&copy=3")
        + valid_card[: valid_card.index("1 x 0") + 3]
    )
    cards = (
        pages.match_cards(log(spark, html))
        .orderBy("card_index")
        .drop("page_id", "card_index")
        .collect()
    )
    assert cards == [
        ("Unknown", "06/01/2024 16:00", "Caça &Pesca", "2x1", "1 < 2", "Ground", None),
        ("Unknown", None, None, None, None, None, None),
        ("Unknown", "06/01/2024 16:00", "", "x", "D", "Ground", "?a=1&b=2&copy=3"),
        ("Unknown", "06/01/2024 16:00", "A", "1 x", None, None, None),
    ]


def test_heading_whitespace_is_preserved_and_long_pages_are_fully_parsed(spark):
    html = build.round_page_html(
        "<p>filler</p>" * 50_000,
        build.card_html("A", "1 x 0", "B"),
        heading=" Rodada <b>2</b>\n",
    )
    assert pages.match_cards(log(spark, html)).select(
        "round", "guest_team"
    ).collect() == [(" Rodada 2\n", "B")]


def test_formation_is_extracted_from_last_parentheses(spark):
    expected = {
        "Club (B) (4-4-2)": "4-4-2",
        "Club (B)": "B",
        "Club ( 3-5-2": " 3-5-2",
        "Club ()": "",
        "Club": None,
    }
    formations = pages.page_formations(
        log(spark, *map(build.detail_page, expected), "<p>No headings</p>")
    )
    assert [row.home_formation for row in formations.orderBy("page_id").collect()] == [
        *expected.values(),
        None,
    ]


def test_invalid_utf8_and_html_entities_do_not_fail_the_job(spark):
    corrupted_df = log(spark, build.detail_page("&#" + "9" * 5000 + "; (4-4-2)"))
    corrupted_df = corrupted_df.withColumn(
        "html", F.expr("concat(string(X'FF'), html)")
    )
    assert pages.page_formations(corrupted_df).first().home_formation == "4-4-2"


def test_parses_lineup_icons(spark):
    def build_arrow_svg(*fills):
        return "<svg>" + "".join(f'<path fill="{fill}"/>' for fill in fills) + "</svg>"

    home_table = build.lineup_table_html(
        "Ana"
        + build_arrow_svg("#222222")
        + build_arrow_svg("#399C00")
        + build_arrow_svg("#FA1200"),
        "Bia"
        + build_arrow_svg("none", "#FA1200")
        + build_arrow_svg("#fa1200")
        + build_arrow_svg(),
        "Cida"
        + '<img class="x gol-bola-icon">' * 2
        + "<img class=cartao-vermelho-icon>",
    ).replace(
        "<tr>", "<tr><th>Heading</th></tr><tr><td>Staff</td><td></td></tr><tr>", 1
    )
    two_table_page, one_table_page = (
        build.detail_page(tables=tables)
        for tables in (home_table + build.lineup_table_html(), home_table)
    )
    players = pages.page_lineups(log(spark, two_table_page, one_table_page)).orderBy(
        "player_index"
    )
    assert collect_rows(players.drop("page_id", "side", "player_index")) == [
        build.player("Ana", substitution_status="substituted_in"),
        build.player("Bia"),
        build.player("Cida", goals=2, red_card=True),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    page = ParsedPage("".join(fragments))
    assert all(
        page.text(element) in page.text(DOCUMENT_ROOT)
        for element in page.elements("div")
    )


def test_end_tags_close_nested_elements_and_unmatched_end_tags_are_ignored():
    page = ParsedPage(
        "<div>a<p>b</div>c</p><p>d</b>e"
        + "<i>" * 50_000
        + "</div>" * 50_000
        + "<!" * 50_000
    )
    assert [
        page.text(element) for tag in ("div", "p") for element in page.elements(tag)
    ] == ["ab", "b", "de"]


def test_links_resolve_per_rfc_3986(spark):
    expected = {
        **{
            "g:h": "g:h",
            "g": "http://a/b/c/g",
            "./g": "http://a/b/c/g",
            "g/": "http://a/b/c/g/",
            "/g": "http://a/g",
        },
        **{
            "//g": "http://g",
            "?y": "http://a/b/c/d;p?y",
            "#s": "http://a/b/c/d;p?q#s",
            "g?y#s": "http://a/b/c/g?y#s",
        },
        **{
            ".": "http://a/b/c/",
            "..": "http://a/b/",
            "../g": "http://a/b/g",
            "../..": "http://a/",
        },
        **{
            "../../../g": "http://a/g",
            "/./g": "http://a/g",
            "g.": "http://a/b/c/g.",
            "..g": "http://a/b/c/..g",
        },
        **{
            "g/../h": "http://a/b/c/h",
            "g?y/../x": "http://a/b/c/g?y/../x",
            "g//h?": "http://a/b/c/g//h?",
        },
        **{
            "são %41": "http://a/b/c/são %41",
            "https://b/./x": "https://b/./x",
            None: None,
        },
    }
    links = spark.createDataFrame([(link,) for link in expected], "link string")
    assert (
        dict(
            links.select(
                "link", resolve_link(F.lit("http://a/b/c/d;p?q"), F.col("link"))
            ).collect()
        )
        == expected
    )


def test_links_resolve_against_base_url_without_year_and_round(spark):
    expected = {
        "https://a/cup/b/2024/rodada/7": "https://a/cup/x",
        "https://a/2024/rodada/7": "https://a/x",
    }
    expected |= {"https://a/cup/2024/rodada/7?p=2": "https://a/cup/2024/rodada/x"}
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(
            urls.select(
                "url", resolve_link(extract_base_url(F.col("url")), F.lit("x"))
            ).collect()
        )
        == expected
    )
