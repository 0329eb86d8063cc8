"""Data quality checks for crawled records: missing values, duplicates and inconsistencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.cleaning import clean_matches, has_value
from touchline.operators.fixtures import FIXTURE_KEY
from touchline.operators.sides import SIDES, join_by_kickoff, to_sides
from touchline.scaling.joins import BloomFilter, split_duplicate_candidates
from touchline.scaling.scratch import materialize

# HyperLogLog sketches with 2^14 registers have a relative error of about 0.8%.
HLL_LG_CONFIG_K = 14

RAW_QUALITY_CHECKS = {
    "no_result": "winning_team IS NULL",
    "no_date": "match_date IS NULL",
    "no_date_added": "date_added IS NULL",
    "no_team": "coalesce(home_team, '') = '' OR coalesce(guest_team, '') = ''",
    "no_formation": "home_formation IS NULL OR away_formation IS NULL",
    "no_lineup": "size(home_lineup) = 0 OR size(away_lineup) = 0",
}


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per input column with its position, data type and counts of present and missing values."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.expr(f"count_if({has_value(field)}) AS non_null"),
        )
        for field in df.schema
    ]
    return (
        df.agg(
            F.count("*").alias("total_rows"), F.array(*column_stats).alias("columns")
        )
        .selectExpr("total_rows", "posexplode(columns) AS (place, one)")
        .selectExpr(
            "one.column_name",
            "place + 1 AS column_index",
            "one.data_type",
            "total_rows",
            "one.non_null",
            "total_rows - one.non_null AS nulls",
        )
    )


def build_raw_quality_report(records: DataFrame) -> DataFrame:
    """Count duplicate fixtures and raw records failing each of ``RAW_QUALITY_CHECKS``, per competition."""
    return (
        clean_matches(records)
        .groupBy("competition")
        .agg(
            F.count("*").alias("records"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in RAW_QUALITY_CHECKS.items()
            ),
            (F.count("*") - F.count_distinct(F.struct(*FIXTURE_KEY))).alias("repeats"),
        )
    )


def find_kickoff_clashes(matches: DataFrame) -> DataFrame:
    """Find teams with multiple matches at the same kickoff.

    A single opponent suggests duplicate records; multiple opponents suggest different teams sharing a name.
    """
    sides = to_sides(
        matches.filter("match_date IS NOT NULL"), merge_self_matches=True
    ).filter("team IS NOT NULL")
    # Clashes are rare, so prefilter by key hash counts to limit the expensive distinct counts to a few rows.
    _, duplicate_candidates = split_duplicate_candidates(sides, ["team", "match_date"])
    return (
        duplicate_candidates.groupBy("team", "match_date")
        .agg(
            F.count("*").alias("matches"),
            F.count_distinct("opponent").alias("opponents"),
            F.count_distinct("competition").alias("competitions"),
            F.min("match_id").alias("first_match_id"),
            F.max("match_id").alias("last_match_id"),
        )
        .filter("matches > 1")
    )


def find_clashing_matches(matches: DataFrame) -> DataFrame:
    """Return matches flagged by :func:`find_kickoff_clashes`, with match and opponent counts per clashing side."""
    match_metadata = matches.select("match_id", "competition", "match_date", *SIDES)
    clashes = materialize(find_kickoff_clashes(matches))
    bloom_filter = BloomFilter(clashes, F.xxhash64("team", "match_date"))
    _, candidates = bloom_filter.separate(
        match_metadata, *(F.xxhash64(side, "match_date") for side in SIDES)
    )
    flagged = join_by_kickoff(candidates, clashes, ["matches", "opponents"])
    return flagged.filter(
        "home_team_matches IS NOT NULL OR guest_team_matches IS NOT NULL"
    )


def estimate_distinct_counts(matches: DataFrame) -> DataFrame:
    """Estimate distinct teams, pairings, stadiums and players per year, for undated matches and overall.

    The table is scanned once; the overall row merges the per-period HyperLogLog sketches.
    """
    value_exprs = {
        "teams": "array(home_team, guest_team)",
        "pairings": """IF(home_team IS NULL OR guest_team IS NULL, NULL,
            array(string(xxhash64(least(home_team, guest_team), greatest(home_team, guest_team)))))""",
        "stadiums": "array(stadium)",
        "players": "concat(coalesce(home_lineup.name, array()), coalesce(away_lineup.name, array()))",
    }
    map_args = ", ".join(f"'{kind}', {sql}" for kind, sql in value_exprs.items())
    sketches = (
        matches.selectExpr(
            "year(match_date) AS year", f"explode(map({map_args})) AS (kind, texts)"
        )
        .selectExpr("year", "kind", "explode(texts) AS text")
        # Hash the values first: sketches ignore empty strings, which must be counted here.
        .withColumn("hash", F.expr("IF(text IS NULL, NULL, xxhash64(text))"))
        .groupBy("year", "kind")
        .agg(
            F.count("*").alias("seen"),
            F.hll_sketch_agg("hash", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    merged_sketches = {
        kind: F.hll_union_agg(F.when(F.col("kind") == kind, F.col("sketch")))
        for kind in value_exprs
    }
    estimates = [
        # Every match has exactly one stadium entry, even if it is null.
        F.expr("coalesce(sum(seen) FILTER (WHERE kind = 'stadiums'), 0) AS matches"),
        *(
            F.hll_sketch_estimate(sketch).alias(kind)
            for kind, sketch in merged_sketches.items()
        ),
    ]
    period_estimates = sketches.groupBy(
        F.expr("coalesce(string(year), 'undated') AS period")
    ).agg(*estimates)
    return period_estimates.unionByName(
        sketches.agg(F.lit("all").alias("period"), *estimates)
    )
