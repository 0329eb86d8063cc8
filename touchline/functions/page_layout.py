"""CSS classes used by the results site, and column functions that extract match data from ``html``.

Pages may be strings or raw response bytes. For bytes, the encoding is detected per page.
"""

from collections.abc import Callable, Iterable
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from touchline.functions.charsets import decode_page
from touchline.functions.markup import ParsedPage
from touchline.schemas import DETAILS, FORMATIONS, ROUND_CONTENT

# CSS classes on a round page.
ROUND_HEADING_CLASSES = "mb-0 mt-1"
CARD_CLASSES = "card p-1 border-top-0 border-right border-left border-bottom rounded-0 bg-white text-center"
CARD_CAPTION_CLASSES = "text-center text-uppercase"
CARD_TEAMS_CLASSES = "row small"
CARD_TEAM_CELL_CLASS = "p-0"
CARD_LINK_CLASSES = "btn btn-sm btn-primary-3 smaller p-1"
# Default round name for a page without a heading.
UNKNOWN_ROUND = "Unknown"

# CSS classes and substitution arrow colors on a detail page.
TEAM_HEADING_CLASSES = {
    "home_formation": "col-sm-2 col-12 text-sm-left text-center",
    "away_formation": "col-sm-2 col-12 text-sm-right text-center",
}
LINEUP_TABLE_CLASS = "table"
YELLOW_CARD_ICON = "cartao-amarelo-icon"
RED_CARD_ICON = "cartao-vermelho-icon"
GOAL_ICON = "gol-bola-icon"
SUBSTITUTION_STATUS_BY_COLOR = {
    "#FA1200": "substituted_out",
    "#399C00": "substituted_in",
}


def extract_round_content(html: Column) -> Column:
    """Extract a round page's heading and match cards in document order. Missing card fields are null."""
    return _make_page_udf(_parse_round_content, ROUND_CONTENT)(html)


def extract_formations(html: Column) -> Column:
    """Extract both formations from a detail page, using the last parenthesized text in each team's heading."""
    return _make_page_udf(_parse_formations, FORMATIONS)(html)


def extract_match_details(html: Column) -> Column:
    """Extract both formations and lineups from a detail page. Lineups are null unless both are present."""
    return _make_page_udf(
        lambda page: _parse_formations(page) | _parse_lineups(page), DETAILS
    )(html)


def _make_page_udf(
    parse: Callable[[ParsedPage], dict], schema: StructType
) -> Callable[[Column], Column]:
    arrow_type = to_arrow_type(schema)

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                parse(ParsedPage(_decode_page_text(page))) if page.is_valid else None
                for page in pages
            ],
            arrow_type,
        )

    # Marked non-deterministic only to stop the optimizer from re-parsing a page for each field or filter.
    return F.arrow_udf(parse_pages, schema).asNondeterministic()


def _decode_page_text(page: pa.Scalar) -> str:
    is_binary = page.type in (pa.binary(), pa.large_binary())
    return (
        decode_page(page.as_py())[1]
        if is_binary
        else str(page.as_buffer(), "utf-8", "replace")
    )


def _texts(page: ParsedPage, elements: Iterable[int], *names: str) -> dict[str, str]:
    return dict(zip(names, map(page.text, elements)))


def _parse_round_content(page: ParsedPage) -> dict:
    headings = (
        page.text(heading, strip=False)
        for heading in page.with_classes("h6", ROUND_HEADING_CLASSES)
    )
    cards = [_parse_card(page, card) for card in page.with_classes("div", CARD_CLASSES)]
    return {"round": next(headings, UNKNOWN_ROUND), "cards": cards}


def _parse_card(page: ParsedPage, card: int) -> dict:
    fields = _texts(
        page,
        page.with_classes("div", CARD_CAPTION_CLASSES, card),
        "match_date",
        "stadium",
    )
    for teams in islice(page.with_classes("div", CARD_TEAMS_CLASSES, card), 1):
        fields |= _texts(
            page,
            page.having_class("div", CARD_TEAM_CELL_CLASS, teams),
            "home_team",
            "score",
            "guest_team",
        )
    for link in islice(page.with_classes("a", CARD_LINK_CLASSES, card), 1):
        fields["details_link"] = page.attribute(link, "href") or None
    return fields


def _parse_formations(page: ParsedPage) -> dict:
    formations = {}
    for name, classes in TEAM_HEADING_CLASSES.items():
        _, open_paren, rest = next(
            map(page.text, page.with_classes("div", classes)), ""
        ).rpartition("(")
        if open_paren:
            formations[name] = rest.partition(")")[0]
    return formations


def _parse_lineups(page: ParsedPage) -> dict:
    match page.having_class("table", LINEUP_TABLE_CLASS):
        case [home_table, away_table, *_]:
            return {
                "home_lineup": _parse_players(page, home_table),
                "away_lineup": _parse_players(page, away_table),
            }
    return {}


def _parse_players(page: ParsedPage, table: int) -> list[dict]:
    return [
        _texts(page, cells, "number", "position", "name")
        | _parse_player_events(page, row)
        for row in page.elements("tr", table)
        if len(cells := page.elements("td", row)) >= 3
    ]


def _parse_player_events(page: ParsedPage, row: int) -> dict:
    first_paths = [
        path
        for svg in page.elements("svg", row)
        for path in page.elements("path", svg)[:1]
    ]
    statuses = [
        SUBSTITUTION_STATUS_BY_COLOR.get(page.attribute(path, "fill"))
        for path in first_paths
    ]
    icons = [
        name for image in page.elements("img", row) for name in set(page.classes(image))
    ]
    return {
        "substitution_status": next(filter(None, statuses), None),
        "yellow_card": YELLOW_CARD_ICON in icons,
        "red_card": RED_CARD_ICON in icons,
        "goals": icons.count(GOAL_ICON),
    }
