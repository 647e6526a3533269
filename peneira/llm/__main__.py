"""Run one corpus operator on a data directory: ``python -m peneira.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from peneira.llm import queries
from peneira.session import build_session

JOBS = (
    queries.jaccard_join,
    queries.personal_data_spans,
    queries.line_dedup,
    queries.nearest_embeddings,
    queries.token_files,
    queries.bpe_round_trip,
    queries.language_id,
    queries.html_extraction,
    queries.source_mix,
    queries.quality_rules,
    queries.url_verdicts,
    queries.lexical_search,
    queries.token_alignment,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="peneira.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument(
            "--output",
            required=True,
            help="a new folder to write the result to as Parquet",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
