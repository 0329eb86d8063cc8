"""CLI entry point for ``python -m touchline.llm``, which runs a predefined corpus query and writes the result."""

import argparse
from collections.abc import Sequence

from touchline.llm import queries
from touchline.session import build_session, write_parquet

QUERIES = {
    query.__name__: query
    for query in (
        queries.archive_round_trip,
        queries.url_verdicts,
        queries.page_texts,
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.fitted_quality_verdicts,
        queries.license_labels,
        queries.document_fingerprints,
        queries.near_duplicates,
        queries.token_round_trip,
        queries.packed_pieces,
        queries.source_mix,
        queries.repaired_conversations,
        queries.whitened_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line. Fails if the output directory already exists."""
    parser = argparse.ArgumentParser(
        "python -m touchline.llm",
        description="Apply a corpus operator to a whole table.",
    )
    parser.add_argument(
        "data_folder", help="holds the query's tables, such as documents.parquet"
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help=", ".join(QUERIES)
    )
    parser.add_argument("output_folder", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    write_parquet(
        QUERIES[args.query](build_session(), args.data_folder), args.output_folder
    )


if __name__ == "__main__":
    main()
