"""Run one corpus operator on a data directory: ``python -m surgeline.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from surgeline.llm import queries
from surgeline.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.language_predictions,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.source_mix,
    queries.token_counts,
    queries.sampled_pieces,
    queries.nearest_neighbours,
    queries.archived_pages,
    queries.phrase_collocations,
    queries.similarity_classes,
    queries.filter_interactions,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query in the active session, or in a new one, and show or save its result."""
    parser = argparse.ArgumentParser(
        "surgeline.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of Parquet tables"
        )
        subparser.add_argument("--save-as", help="new Parquet folder for the result")
        if query is queries.archived_pages:
            subparser.add_argument(
                "--out-dir", required=True, help="folder for the archive"
            )
    args = vars(parser.parse_args(argv))
    query = args.pop("query")
    save_as = args.pop("save_as")
    result = query(SparkSession.getActiveSession() or build_session(), **args)
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
