"""CLI entry point for the corpus jobs: `python -m trackside.llm <job> --source S --output O`."""

import argparse
from collections.abc import Sequence

from trackside.llm import jobs
from trackside.session import build_session

JOBS = (
    jobs.score_quality,
    jobs.score_toxicity,
    jobs.find_exact_duplicates,
    jobs.find_near_duplicates,
    jobs.remove_repeated_passages,
    jobs.score_likelihood,
    jobs.find_neighbours,
    jobs.mix_sources,
    jobs.pack_sequences,
    jobs.assign_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="trackside.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source", required=True, help="folder of corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the Parquet result"
        )
    args = parser.parse_args(argv)
    args.job(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
