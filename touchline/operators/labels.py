"""Label encodings for match outcomes, and weights that correct for class imbalance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.outcomes import OUTCOMES, encode_outcome


def encode_outcome_labels(matches: DataFrame) -> DataFrame:
    """Encode each outcome as an index into the sorted observed outcomes, a fixed code, a home-win flag and one-hot."""
    outcome = F.col("winning_team")
    observed_outcomes = matches.select(F.sort_array(F.collect_set(outcome))).scalar()
    return matches.select(
        "match_id",
        outcome,
        (F.array_position(observed_outcomes, outcome) - 1)
        .cast("int")
        .alias("alphabetical_code"),
        encode_outcome(outcome).alias("fixed_code"),
        (outcome == "home").cast("int").alias("home_wins"),
        *((outcome == name).alias(f"is_{name}") for name in sorted(OUTCOMES)),
    )


def class_weights(df: DataFrame, label_column: str = "winning_team") -> DataFrame:
    """Compute the row count, share and two inverse-frequency weights for each class of a low-cardinality label.

    Balanced weights give every class the same total weight; inverse weights are the same, normalized to sum to 1.
    """
    return (
        df.groupBy(label_column)
        .agg(F.count("*").alias("matches"))
        .agg(
            F.collect_list(F.struct(label_column, "matches")).alias("classes"),
            F.sum("matches").alias("total"),
            F.expr("sum(1 / matches) AS inverse_total"),
        )
        .selectExpr(
            "inline(classes)", "size(classes) AS class_count", "total", "inverse_total"
        )
        .select(
            label_column,
            "matches",
            F.expr("matches / total AS share"),
            F.expr("total / (class_count * matches) AS balanced_weight"),
            F.expr("1 / matches / inverse_total AS inverse_weight"),
        )
    )
