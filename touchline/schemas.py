"""Schemas of the tables the library reads and stores. Timestamps have no time zone."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_REAL = DoubleType()
_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()


def _make_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PLAYER = _make_struct(
    number=_TEXT,
    position=_TEXT,
    name=_TEXT,
    substitution_status=_TEXT,
    yellow_card=_FLAG,
    red_card=_FLAG,
    goals=_INT,
)
LINEUP = ArrayType(PLAYER)

CARD = _make_struct(
    match_date=_TEXT,
    home_team=_TEXT,
    score=_TEXT,
    guest_team=_TEXT,
    stadium=_TEXT,
    details_link=_TEXT,
)
ROUND_CONTENT = _make_struct(round=_TEXT, cards=ArrayType(CARD))
FORMATIONS = _make_struct(home_formation=_TEXT, away_formation=_TEXT)
DETAILS = StructType(
    [*FORMATIONS, *_make_struct(home_lineup=LINEUP, away_lineup=LINEUP)]
)

RAW_RECORD = StructType(
    [
        *_make_struct(
            round=_TEXT,
            match_date=_TEXT,
            home_team=_TEXT,
            score=_TEXT,
            guest_team=_TEXT,
            stadium=_TEXT,
        ),
        *DETAILS,
        *_make_struct(scraped_at=_TEXT, data_source=_TEXT, date_added=_TEXT),
    ]
)
RAW_MATCHES = StructType(
    [*_make_struct(record_id=_LONG, competition=_TEXT), *RAW_RECORD]
)

# Crawled records also track their source page and card; both are null for imported records.
MATCH_STORE = StructType([*RAW_MATCHES, *_make_struct(page_id=_LONG, card_index=_INT)])

MATCH_HISTORY = StructType(
    [
        *_make_struct(match_id=_LONG, competition=_TEXT, round=_TEXT, match_date=_TIME),
        *_make_struct(home_team=_TEXT, guest_team=_TEXT, stadium=_TEXT),
        *DETAILS,
        *_make_struct(scraped_at=_TEXT, data_source=_TEXT, date_added=_TIME),
        *_make_struct(
            score_home_team=_LONG, score_guest_team=_LONG, winning_team=_TEXT
        ),
    ]
)

MATCH_FILES = _make_struct(
    file_id=_LONG, competition=_TEXT, file_path=_TEXT, content=_TEXT
)
CRAWL_SEASONS = _make_struct(
    plan_id=_LONG,
    competition=_TEXT,
    base_url=_TEXT,
    season_year=_INT,
    first_round=_INT,
    last_round=_INT,
)
FETCH_LOG = _make_struct(
    page_id=_LONG, url=_TEXT, status=_INT, html=_TEXT, fetched_at=_TIME
)
FETCH_SUMMARY = _make_struct(
    page_id=_LONG,
    url=_TEXT,
    status=_INT,
    fetched_at=_TIME,
    accepted=_FLAG,
    n_cards=_INT,
)
PREDICTION_REQUESTS = _make_struct(
    request_id=_LONG, home_team=_TEXT, guest_team=_TEXT, match_date=_TIME
)
OUTCOME_ANSWERS = _make_struct(
    request_id=_LONG,
    home_matches=_INT,
    guest_matches=_INT,
    home_win=_REAL,
    away_win=_REAL,
    draw=_REAL,
)
MODEL_SCORES = _make_struct(
    score_id=_LONG,
    run_id=_LONG,
    match_id=_LONG,
    y_true=_INT,
    probability=ArrayType(_REAL),
    scored_at=_TIME,
)
DAILY_FETCHES = _make_struct(
    page_kind=_TEXT,
    fetch_day=DateType(),
    fetches=_LONG,
    accepted=_LONG,
    empty=_LONG,
    failed=_LONG,
)
MONTHLY_ACCURACY = _make_struct(
    run_id=_LONG,
    month_start=DateType(),
    scores=_LONG,
    judged=_LONG,
    correct=_LONG,
    accuracy=_REAL,
)

TABLES = {
    "crawl_seasons": CRAWL_SEASONS,
    "detail_pages": FETCH_LOG,
    "match_files": MATCH_FILES,
    "match_history": MATCH_HISTORY,
    "model_scores": MODEL_SCORES,
    "prediction_requests": PREDICTION_REQUESTS,
    "raw_matches": RAW_MATCHES,
    "round_pages": FETCH_LOG,
}
