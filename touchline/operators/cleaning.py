"""Parse raw text records into typed match records."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
)

from touchline.functions.dates import KICKOFF_FORMAT, parse_iso, parse_timestamp
from touchline.functions.scores import goals, winner


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in required_cols if name not in existing_cols]:
        raise ValueError(f"The table lacks required columns: {', '.join(missing_cols)}")


def split_scores(df: DataFrame) -> DataFrame:
    """Replace the ``score`` string with each team's goal count and the winning side."""
    home_goals, guest_goals = goals(F.col("score"))
    return (
        df.withColumns({"score_home_team": home_goals, "score_guest_team": guest_goals})
        .withColumn(
            "winning_team", winner(F.col("score_home_team"), F.col("score_guest_team"))
        )
        .drop("score")
    )


def parse_dates(df: DataFrame, kickoff_format: str = KICKOFF_FORMAT) -> DataFrame:
    """Parse ``match_date`` and ``date_added`` as timestamps. A missing ``date_added`` column is added as null."""
    date_added = (
        F.col("date_added")
        if "date_added" in df.columns
        else F.lit(None).cast("string")
    )
    kickoff = parse_timestamp(F.col("match_date"), kickoff_format)
    return df.withColumns({"match_date": kickoff, "date_added": parse_iso(date_added)})


def clean_matches(df: DataFrame) -> DataFrame:
    """Parse scores and dates in a batch or streaming DataFrame. Malformed values become null; no rows are dropped."""
    return parse_dates(split_scores(df))


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    conditions = [
        has_value(df.schema[name])
        for name in (df.columns if columns is None else columns)
    ]
    return df.filter(" AND ".join(conditions) or "true")


def has_value(column: StructField) -> str:
    """Build a SQL predicate that a column is neither null nor NaN. Empty strings and empty arrays count as values."""
    name = _quote_identifier(column.name)
    data_type = column.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        # A field extracted from a lineup is null exactly when the lineup is, so checking one lets Parquet prune the rest.
        fields = data_type.elementType.fields
        narrowest_field = next(
            (field for field in fields if field.dataType == BooleanType()), fields[0]
        )
        return f"{name}.{_quote_identifier(narrowest_field.name)} IS NOT NULL"
    if isinstance(data_type, (FloatType, DoubleType)):
        return f"({name} IS NOT NULL AND NOT isnan({name}))"
    return f"{name} IS NOT NULL"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
