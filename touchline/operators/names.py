"""Canonicalize team names so spelling variants don't split a team's form, standings and history."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.sides import SIDES
from touchline.scaling.joins import broadcast_if_small, lookup_join
from touchline.scaling.scratch import materialize

# Exclude the four ASCII separators, which Python treats as whitespace but Unicode doesn't.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def normalize_team_name(name: Column) -> Column:
    """Normalize a team name to lowercase Unicode NFC, with whitespace collapsed and trimmed."""

    def normalize(spelling: str) -> str:
        return _WHITE_SPACE.sub(
            " ", unicodedata.normalize("NFC", spelling).lower()
        ).strip(" ")

    @F.arrow_udf("string")
    def normalize_batch(spellings: pa.Array) -> pa.Array:
        return pa.array(
            [spelling and normalize(spelling) for spelling in spellings.to_pylist()],
            pa.string(),
        )

    return normalize_batch(name)


def build_name_replacements(matches: DataFrame) -> DataFrame:
    """Map each variant ``spelling`` to its canonical name (``usual``), with the variant's count (``mentions``).

    The canonical name is the most frequent spelling across both sides, with ties broken by code point order.
    """
    counts = (
        matches.select(F.explode(F.array(*SIDES)).alias("spelling"))
        .dropna()
        .groupBy("spelling")
        .count()
    )
    spellings = materialize(
        counts.withColumn("team", normalize_team_name(F.col("spelling")))
    )
    canonical_names = spellings.groupBy("team").agg(
        F.expr("min(struct(-count, spelling)).spelling AS usual")
    )
    variants = lookup_join(spellings, canonical_names, ["team"], "inner").filter(
        "spelling != usual"
    )
    return variants.selectExpr("spelling", "usual", "count AS mentions")


def apply_name_replacements(matches: DataFrame, replacements: DataFrame) -> DataFrame:
    """Apply materialized :func:`build_name_replacements` output to both sides and add a ``renamed`` flag."""
    replacements = broadcast_if_small(replacements.select("spelling", "usual"))
    columns = matches.drop("renamed").columns
    for side in SIDES:
        matches = lookup_join(
            matches, replacements.toDF(side, f"_usual_{side}"), [side]
        )
    is_renamed = (
        F.coalesce(*(f"_usual_{side}" for side in SIDES)).isNotNull().alias("renamed")
    )
    return matches.withColumns(
        {side: F.coalesce(f"_usual_{side}", side) for side in SIDES}
    ).select(*columns, is_renamed)
