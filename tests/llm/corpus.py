"""Helpers for building small document and page tables. All test text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe ri so tu va an en in on ar er ór ñe".split()
)


def generate_text(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  Words",
    "ÉCOLE école e\u0301cole ΟΔΟΣ İstanbul K 😀 漢字 no\u00a0break \u2003 em\x1c \x85 \x00 end.",
    "It's 12,345.6 we'll   pay!!  \n\n  (maybe?) a.b,c;d:e <|endoftext|>x<|startoftext|> <|endoftext ",
    "a" * 3_000,
    "same line\n" * 40 + "\n \n",
    generate_text(0, 30_000),
]


def document_table(texts, lang="en") -> pa.Table:
    """Build a documents table from ``(doc_id, text)`` pairs or plain texts, which use their index as the id."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text, "lang": lang} for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


def create_documents_df(spark, texts, lang="en"):
    return spark.createDataFrame(document_table(texts, lang)).coalesce(2)


def page_table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )


def create_pages_df(spark, rows):
    return spark.createDataFrame(page_table(rows)).coalesce(2)


def write_tables(path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with operators' own, plus two edge cases: map column ``a.b`` and ``column_0``."""
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in column_names),
        "map(1, 2) AS `a.b`",
        "7 AS column_0",
    )
