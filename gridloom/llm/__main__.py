"""Apply one corpus operator to a folder of Parquet tables: ``python -m gridloom.llm``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from gridloom.llm import queries
from gridloom.session import build_session

_JOBS = (
    queries.personal_data_spans,
    queries.secret_spans,
    queries.quality_scores,
    queries.pages_without_boilerplate,
    queries.near_duplicates,
    queries.document_fingerprints,
    queries.temperature_mix,
    queries.byte_pair_round_trip,
    queries.token_files_round_trip,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m gridloom.llm", description="Apply one corpus operator."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument("data_dir", help="the folder of Parquet tables")
        subparser.add_argument(
            "--output",
            help="write the result to this new folder as Parquet instead of showing it",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result = args.job(build_session("gridloom-corpus"), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
