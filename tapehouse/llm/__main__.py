"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapehouse.llm import queries
from tapehouse.session import build_session

QUERIES = (
    queries.benchmark_leaks,
    queries.token_counts,
    queries.license_scan,
    queries.quality_scores,
    queries.language_predictions,
    queries.toxicity_scores,
    queries.document_shards,
    queries.embedding_duplicates,
    queries.bpe_round_trip,
    queries.jaccard_components,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tapehouse.llm", description=__doc__
    )
    subcommands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subcommands.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder of the Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    session = spark or build_session(f"tapehouse {args.query.__name__}")
    args.query(session, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
