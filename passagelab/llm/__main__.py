"""Run one training-data job over a folder of tables and keep its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from passagelab.llm import queries
from passagelab.session import build_session

JOBS = [
    queries.shard_documents,
    queries.pack_sequences,
    queries.near_copy_classes,
    queries.exact_copies,
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.benchmark_overlap,
    queries.token_counts,
    queries.personal_data_spans,
    queries.document_languages,
    queries.spelling_variants,
    queries.simhash_components,
    queries.tokenizer_alignment,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write to a new subdirectory of the output directory. Fail if it already exists."""
    parser = argparse.ArgumentParser(prog="passagelab.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds documents, labels and benchmark"
        )
        subparser.add_argument("output_dir")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.job is queries.shard_documents:
        args.job(spark, args.data_dir, args.output_dir)
    else:
        args.job(spark, args.data_dir).write.parquet(
            f"{args.output_dir}/{args.job.__name__}"
        )


if __name__ == "__main__":
    main()
