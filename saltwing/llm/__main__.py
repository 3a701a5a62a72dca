"""Command-line entry point for the built-in corpus jobs: `python -m saltwing.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from saltwing.llm import jobs
from saltwing.plans.registry import get_job_summary
from saltwing.session import get_session, tune_session

JOBS = (
    jobs.toxicity_scores,
    jobs.secret_report,
    jobs.license_report,
    jobs.near_duplicate_texts,
    jobs.near_duplicate_embeddings,
    jobs.nearest_vectors,
    jobs.token_round_trip,
    jobs.packing_layout,
    jobs.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m saltwing.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=get_job_summary(job), description=job.__doc__
        )
        job_parser.add_argument(
            "dataset",
            help="folder with documents.parquet, labels.parquet and embeddings.parquet",
        )
        job_parser.add_argument("output", help="new folder for the result, as Parquet")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = get_session()
    tune_session(spark, args.dataset)
    args.job(spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
