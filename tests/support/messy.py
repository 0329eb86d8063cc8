"""Generate a small synthetic dataset that is far dirtier and more skewed than real data.

One team plays a third of the matches, many with the same kickoff time; one fixture has dozens of duplicates;
and every nullable column contains frequent nulls.
"""

import json
import random
from datetime import datetime
from pathlib import Path

from tests.support import build

TEAMS = ["Ação", "ação", "Ação ", "", "Z", *(f"Team {number}" for number in range(14))]
SCORES = [
    "2 x 1",
    "2x1",
    "0 x 0",
    "1\xa0x\n03",
    "x",
    "3 X 2",
    "2 - 1",
    "1 x 1 (4 x 5)",
    "9" * 20 + " x 1",
    "",
    None,
]
KICKOFFS = [
    "10/03/2024 02:30",
    "1/4/2024 8:3",
    "31/02/2024 10:00",
    "13/04/24 18:30",
    " 13/04/2024 18:30",
    "",
    None,
]
STORED_TIMESTAMPS = [
    "2024-03-10T02:30:00.1234567",
    "2024-03-10",
    "2024-03-10 23:59",
    "2024-03-10T24:00",
    "2024",
    "ontem",
    None,
]
PROBABILITIES = [
    [0.5],
    [1.0],
    [0.0],
    [0.4, 0.4, 0.2],
    [0.0, 0.5, 0.5],
    [0.5, 0.5],
    [],
    None,
    [1.5],
    [0.2, None, 0.3],
]


def write_messy_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    records = [_random_raw_record(rng, record_id) for record_id in range(1, 241)]
    round_pages = [_random_round_fetch(rng, page_id) for page_id in range(1, 41)]
    detail_pages = [_random_detail_fetch(rng, page_id) for page_id in range(1, 41)]
    requests = [_random_request(rng, request_id) for request_id in range(150)]
    scores = [_random_score(rng, score_id) for score_id in range(600)]
    tables = {
        "match_history": [
            _random_match(rng, match_id)
            for match_id in rng.sample(range(-50, 5000), 700)
        ],
        "raw_matches": records,
        "match_files": [_file(rng, file_id, records) for file_id in range(30)],
        "crawl_seasons": [
            build.season(3, 1, 6),
            build.season(1, 5, 9, competition="first"),
            build.season(2, 12, 11),
        ],
        "round_pages": round_pages + round_pages[:9],
        "detail_pages": detail_pages + detail_pages[:9],
        "prediction_requests": requests + requests[:20],
        "model_scores": scores + scores[:50],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        build.append_parquet_file(data_dir, name, rows[::2])
        build.append_parquet_file(data_dir, name, rows[1::2])


def _team(rng: random.Random) -> str:
    return "Busy" if rng.random() < 0.3 else rng.choice(TEAMS)


def _random_kickoff(rng: random.Random) -> datetime:
    return build.day(100 if rng.random() < 0.25 else 12 * rng.randrange(-8, 40))


def _lineup(rng: random.Random) -> list:
    def random_player() -> dict | None:
        card_flags = {
            name: rng.choice([True, False, None])
            for name in ("yellow_card", "red_card")
        }
        status = rng.choice(["substituted_in", "substituted_out", None])
        name = rng.choice(["Ana", "Bia", 'Zé "[x]"\t\\', "", None])
        player = build.player(
            name,
            goals=rng.choice([0, 1, None]),
            substitution_status=status,
            **card_flags,
        )
        return None if rng.random() < 0.1 else player

    return [random_player() for _ in range(rng.choice([0, 0, 1, 4]))]


def _random_match(rng: random.Random, match_id: int) -> dict:
    home, guest = ("Busy", "Z") if rng.random() < 0.1 else (_team(rng), _team(rng))
    row = build.match(
        match_id,
        _random_kickoff(rng),
        home,
        "Always away" if rng.random() < 0.02 else guest,
        rng.randrange(3),
        rng.randrange(3),
        competition=rng.choice(["open", "open", "cup", ""]),
        data_source=build.round_url(rng.randrange(3)),
        scraped_at=f"2024-06-0{rng.randrange(1, 4)}T00:00:00",
        date_added=build.day(rng.randrange(450)),
        home_formation=rng.choice(["4-4-2", "3-5-2"]),
        home_lineup=_lineup(rng),
        away_lineup=_lineup(rng),
    )
    non_null_columns = ("match_id", "competition", "round")
    return {
        name: value if name in non_null_columns or rng.random() > 0.03 else None
        for name, value in row.items()
    }


def _random_raw_record(rng: random.Random, record_id: int) -> dict:
    home, guest = (
        ("Busy", "Z")
        if rng.random() < 0.4
        else (rng.choice([*TEAMS, None]), rng.choice([*TEAMS, None]))
    )
    return build.raw(
        record_id,
        home,
        rng.choice(SCORES),
        guest,
        competition=rng.choice(["open", "São/Paulo=1%", "007", ""]),
        match_date=rng.choice(KICKOFFS),
        date_added=rng.choice(STORED_TIMESTAMPS),
        data_source=build.round_url(rng.randrange(2)),
        scraped_at=f"2024-06-0{rng.randrange(1, 4)}T00:00:00",
        away_formation=rng.choice(["4-4-2", None]),
        home_lineup=_lineup(rng),
        away_lineup=_lineup(rng),
    )


def _file(rng: random.Random, file_id: int, records: list[dict]) -> dict:
    def sample_records() -> dict:
        sampled = [
            record | {"referee": {"name": None}}
            for record in rng.sample(records, rng.randrange(5))
        ]
        return {
            str(r["record_id"]): {
                name: r[name] for name in list(r)[2:] if rng.random() > 0.1
            }
            for r in sampled
        }

    tables = {
        name: sample_records()
        for name in ("friendlies", "matches", "Matches")
        if rng.random() < 0.8
    }
    text = json.dumps(
        tables, indent=rng.choice([None, 4]), ensure_ascii=rng.random() < 0.5
    )
    content = rng.choice(
        [text] * 8 + [text[:-1], text[: len(text) // 2], text + "}", "", None]
    )
    return {
        "file_id": file_id,
        "competition": "open",
        "file_path": f"{file_id}.json",
        "content": content,
    }


def _random_round_fetch(rng: random.Random, page_id: int) -> dict:
    links = [
        None,
        "",
        "/match/1",
        "../match/2",
        "//results.example/match/3",
        "https://results.example/match/4",
        "?m=5",
    ]
    cards = [
        build.card_html(
            _team(rng),
            rng.choice(SCORES[:5]),
            _team(rng),
            rng.choice(links),
            rng.choice(KICKOFFS[:3]),
        )
        for _ in range(rng.randrange(6))
    ]
    html = rng.choice([build.round_page_html(*cards)] * 6 + ["", None])
    url = build.round_url(rng.randrange(2, 12))
    return build.fetch(
        page_id, url, html, rng.choice([200] * 5 + [503]), build.day(rng.randrange(3))
    )


def _random_detail_fetch(rng: random.Random, page_id: int) -> dict:
    tables = "".join(
        build.lineup_table_html(f"Player {page_id}") for _ in range(rng.randrange(1, 4))
    )
    html = rng.choice(
        [build.detail_page(f"A ({page_id})", "B", tables)] * 4 + ["", None]
    )
    url = f"https://results.example/match/{rng.randrange(1, 7)}"
    return build.fetch(
        page_id, url, html, rng.choice([200, 200, 404]), build.day(rng.randrange(3))
    )


def _random_request(rng: random.Random, request_id: int) -> dict:
    home, guest = (
        (
            rng.choice(["Nobody", "Always away", None])
            if rng.random() < 0.1
            else _team(rng)
        )
        for _ in "hg"
    )
    kickoff = None if rng.random() < 0.1 else _random_kickoff(rng)
    return {
        "request_id": request_id,
        "home_team": home,
        "guest_team": guest,
        "match_date": kickoff,
    }


def _random_score(rng: random.Random, score_id: int) -> dict:
    labels_by_run = [
        [0, 1, 2, None],
        [1, 2, 3],
        [1, 3],
        [0, 1],
        [-1, 0],
        [None],
        [1, 2],
    ]
    run_id = rng.choice([0, 0, 0, *range(len(labels_by_run))])
    edge_case_probability = rng.choice([*PROBABILITIES, [float("nan"), 0.1, 0.2]])
    return {
        "score_id": score_id,
        "run_id": run_id,
        "match_id": rng.randrange(300),
        "y_true": rng.choice(labels_by_run[run_id]),
        "probability": (
            edge_case_probability
            if rng.random() < 0.5
            else [rng.random() for _ in range(3)]
        ),
        "scored_at": build.day(rng.randrange(90) + 0.34),
    }
