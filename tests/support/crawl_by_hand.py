"""Pure-Python reference implementation of the crawl, using the standard library's HTML parser and URL resolver."""

import re
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement

from tests.support.build import CARD_CLASSES
from tests.support.compare import read_stored_rows

EMPTY_DETAILS = {
    "home_formation": None,
    "away_formation": None,
    "home_lineup": [],
    "away_lineup": [],
}


class _HtmlTreeParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.path = [Element("page")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "text").text = data


def _find_by_exact_classes(root: Element, tag: str, classes: str) -> list[Element]:
    return [
        element
        for element in root.findall(f".//{tag}")
        if element.get("class", "").split() == classes.split()
    ]


def _find_by_class(root: Element, tag: str, class_name: str) -> list[Element]:
    return [
        element
        for element in root.findall(f".//{tag}")
        if class_name in element.get("class", "").split()
    ]


def _text_at(elements: list[Element], index: int) -> str | None:
    return (
        "".join(text.strip() for text in elements[index].itertext())
        if index < len(elements)
        else None
    )


def read_deduplicated_fetches(data_dir: str, table_name: str) -> list[dict]:
    """Read a fetch log, deduplicated by ``page_id`` and sorted oldest first."""
    pages_by_id = {
        page["page_id"]: page for page in read_stored_rows(data_dir, table_name)
    }
    return sorted(
        pages_by_id.values(), key=lambda page: (page["fetched_at"], page["page_id"])
    )


def read_successful_fetches(data_dir: str, table_name: str) -> list[dict]:
    return [
        page
        for page in read_deduplicated_fetches(data_dir, table_name)
        if page["status"] == 200 and page["html"]
    ]


def parse_cards(page: dict) -> list[dict]:
    root = _HtmlTreeParser(page["html"]).path[0]
    headings = [
        "".join(heading.itertext())
        for heading in _find_by_exact_classes(root, "h6", "mb-0 mt-1")
    ]
    parsed_cards = []
    for card in _find_by_exact_classes(root, "div", CARD_CLASSES):
        captions = _find_by_exact_classes(card, "div", "text-center text-uppercase")
        cells = [
            cell
            for row in _find_by_exact_classes(card, "div", "row small")[:1]
            for cell in _find_by_class(row, "div", "p-0")
        ]
        links = _find_by_exact_classes(
            card, "a", "btn btn-sm btn-primary-3 smaller p-1"
        )
        parsed_cards.append(
            {
                "page_id": page["page_id"],
                "card_index": len(parsed_cards) + 1,
                "round": [*headings, "Unknown"][0],
                "match_date": _text_at(captions, 0),
                "home_team": _text_at(cells, 0),
                "score": _text_at(cells, 1),
                "guest_team": _text_at(cells, 2),
                "stadium": _text_at(captions, 1),
                "details_link": links and links[0].get("href") or None,
            }
        )
    return parsed_cards


def detail_url(page: dict, link: str | None) -> str | None:
    return link and urljoin(re.sub(r"/\d+/rodada/\d+$", "", page["url"]), link)


def parse_details(page: dict) -> dict:
    root = _HtmlTreeParser(page["html"]).path[0]
    details = dict(EMPTY_DETAILS)
    tables = _find_by_class(root, "table", "table")
    for index, (side, alignment) in enumerate([("home", "left"), ("away", "right")]):
        heading = _text_at(
            _find_by_exact_classes(
                root, "div", f"col-sm-2 col-12 text-sm-{alignment} text-center"
            ),
            0,
        )
        if formation_match := re.match(r"(?s).*\(([^)]*)", heading or ""):
            details[f"{side}_formation"] = formation_match[1]
        if len(tables) > 1:
            details[f"{side}_lineup"] = [
                _parse_player(row)
                for row in tables[index].iter("tr")
                if row.findall(".//td")[2:]
            ]
    return details


def _parse_player(row: Element) -> dict:
    cells = row.findall(".//td")
    fill_colors = [
        path.get("fill")
        for svg in row.iter("svg")
        for path in svg.findall(".//path")[:1]
    ]
    statuses = [
        {"#FA1200": "substituted_out", "#399C00": "substituted_in"}.get(color)
        for color in fill_colors
    ]
    return {
        "number": _text_at(cells, 0),
        "position": _text_at(cells, 1),
        "name": _text_at(cells, 2),
        "substitution_status": [*filter(None, statuses), None][0],
        "yellow_card": _find_by_class(row, "img", "cartao-amarelo-icon") != [],
        "red_card": _find_by_class(row, "img", "cartao-vermelho-icon") != [],
        "goals": len(_find_by_class(row, "img", "gol-bola-icon")),
    }


def planned_competitions_by_url(data_dir: str) -> dict[str, str]:
    """Map each round URL in the crawl plan to its competition."""
    return {
        f"{season['base_url']}/{season['season_year']}/rodada/{round_number}": season[
            "competition"
        ]
        for season in sorted(
            read_stored_rows(data_dir, "crawl_seasons"),
            key=lambda season: -season["plan_id"],
        )
        for round_number in range(season["first_round"], season["last_round"] + 1)
    }


def cards_with_details(data_dir: str) -> list[dict]:
    """Return every match card with its source page URL and latest match details."""
    latest_details = {
        page["url"]: parse_details(page)
        for page in read_successful_fetches(data_dir, "detail_pages")
    }
    records = []
    for page in read_successful_fetches(data_dir, "round_pages"):
        for card in parse_cards(page):
            url = detail_url(page, card.pop("details_link"))
            records.append(
                card
                | latest_details.get(url, EMPTY_DETAILS)
                | {"data_source": page["url"]}
            )
    return records


def expected_ingested_records(data_dir: str) -> list[dict]:
    """Return the expected records for all planned rounds, excluding the ingestion timestamp."""
    competitions = planned_competitions_by_url(data_dir)
    fetch_times = {
        page["page_id"]: page["fetched_at"]
        for page in read_deduplicated_fetches(data_dir, "round_pages")
    }
    return [
        record
        | {"competition": competitions[record["data_source"]]}
        | {
            "scraped_at": fetch_times[record["page_id"]].isoformat(
                timespec="microseconds"
            )
        }
        for record in cards_with_details(data_dir)
        if record["data_source"] in competitions
    ]
