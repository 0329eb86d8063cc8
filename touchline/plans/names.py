"""Standardize the team names in a clean match table."""

from pyspark.sql import DataFrame

from touchline.operators.names import build_name_replacements, apply_name_replacements
from touchline.reporting import report_rows
from touchline.sources.tables import overwrite_table


def unify_team_names(matches: DataFrame, output_path: str) -> DataFrame:
    """Write the matches with one canonical name per team and return the written table.

    The mapping from replaced spellings to canonical names is written to the table at :func:`replacements_path`.
    """
    report_path = replacements_path(output_path)
    replacements = overwrite_table(build_name_replacements(matches), report_path)
    report_rows(f"Replaced spellings, all listed in {report_path}", replacements)
    return overwrite_table(apply_name_replacements(matches, replacements), output_path)


def replacements_path(output_path: str) -> str:
    """Return the path of the replaced spellings report."""
    return f"{output_path.rstrip('/').removesuffix('.parquet')}_replaced_spellings"
