"""Builders for small test tables and HTML pages. All teams, players and sites are fictional."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.schemas import TABLES

BASE_URL = "https://results.example/cup/main"
CARD_CLASSES = "card p-1 border-top-0 border-right border-left border-bottom rounded-0 bg-white text-center"


def day(offset: float) -> datetime:
    return datetime(2024, 1, 1, 16) + timedelta(days=offset)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def append_parquet_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table atomically, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def match(
    match_id: int,
    kickoff: datetime | None,
    home: str | None,
    guest: str | None,
    *score: int,
    **other,
) -> dict:
    """Build a cleaned match row. The match is complete unless ``score`` is omitted."""
    home_goals, guest_goals = score or (None, None)
    winner = None
    if score:
        winner = (
            "home"
            if home_goals > guest_goals
            else "guest" if home_goals < guest_goals else "draw"
        )
    return {
        "match_id": match_id,
        "competition": "league",
        "round": "Rodada 1",
        "match_date": kickoff,
        "home_team": home,
        "guest_team": guest,
        "stadium": "Ground",
        "home_formation": "4-4-2",
        "away_formation": "4-3-3",
        "home_lineup": [],
        "away_lineup": [],
        "scraped_at": "2024-06-01T00:00:00",
        "data_source": f"{BASE_URL}/2024/rodada/1",
        "date_added": day(200),
        "score_home_team": home_goals,
        "score_guest_team": guest_goals,
        "winning_team": winner,
    } | other


def raw(
    record_id: int,
    home: str | None = "A",
    score: str | None = "1 x 0",
    guest: str | None = "B",
    **other,
) -> dict:
    """Build a raw match record in the format written by the crawler."""
    string_fields = {
        "match_date": "01/02/2024 16:00",
        "score": score,
        "date_added": "2024-02-02T08:00:00",
    }
    record = (
        match(0, None, home, guest) | string_fields | {"record_id": record_id} | other
    )
    return {name: record[name] for name in TABLES["raw_matches"].names}


def player(name: str | None, **other) -> dict:
    defaults = {
        "substitution_status": None,
        "yellow_card": False,
        "red_card": False,
        "goals": 0,
    }
    return {"number": "9", "position": "ATA", "name": name} | defaults | other


def season(
    plan_id: int,
    first_round: int,
    last_round: int,
    year: int = 2024,
    competition: str = "cup",
    base_url: str = BASE_URL,
) -> dict:
    return dict(
        zip(
            TABLES["crawl_seasons"].names,
            (plan_id, competition, base_url, year, first_round, last_round),
        )
    )


def fetch(
    page_id: int,
    url: str,
    html: str | None,
    status: int = 200,
    fetched_at: datetime | None = None,
) -> dict:
    return {
        "page_id": page_id,
        "url": url,
        "status": status,
        "html": html,
        "fetched_at": fetched_at or day(page_id),
    }


def round_url(round_number: int, year: int = 2024) -> str:
    return f"{BASE_URL}/{year}/rodada/{round_number}"


def card_html(
    home: str,
    score: str,
    guest: str,
    link: str | None = None,
    kickoff: str = "06/01/2024 16:00",
) -> str:
    button = (
        ""
        if link is None
        else f'<a class="btn btn-sm btn-primary-3 smaller p-1" href="{link}">More</a>'
    )
    cells = "".join(
        f'<div class="col p-0">{text}</div>' for text in (home, score, guest)
    )
    return (
        f'<div class="{CARD_CLASSES}"><div class="text-center text-uppercase">{kickoff}</div>'
        f'<div class="row small">{cells}</div><div class="text-center text-uppercase">Ground</div>{button}</div>'
    )


def round_page_html(*cards: str, heading: str = "Rodada 1") -> str:
    return f'<html><body><h6 class="mb-0 mt-1">{heading}</h6>{"".join(cards)}</body></html>'


def lineup_table_html(*rows: str) -> str:
    """Build a lineup table. Each row is a player name, optionally followed by icon markup."""
    body = "".join(f"<tr><td>9</td><td>ATA</td><td>{row}</td></tr>" for row in rows)
    return f'<table class="table">{body}</table>'


def detail_page(
    home: str = "A (4-4-2)", guest: str = "B (3-5-2)", tables: str | None = None
) -> str:
    return (
        f'<div class="col-sm-2 col-12 text-sm-left text-center">{home}</div>'
        f'<div class="col-sm-2 col-12 text-sm-right text-center">{guest}</div>'
        f"{lineup_table_html('Ana') + lineup_table_html('Bia') if tables is None else tables}"
    )
