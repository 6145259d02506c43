"""Command-line interface for the corpus jobs."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from stayrank.llm import jobs
from stayrank.session import build_session

JOBS = (
    jobs.extract_pages,
    jobs.score_quality,
    jobs.check_quality_rules,
    jobs.score_toxicity,
    jobs.scan_licences,
    jobs.fingerprint_documents,
    jobs.group_near_duplicates,
    jobs.format_conversations,
    jobs.encode_documents,
    jobs.pack_documents,
    jobs.build_windows,
    jobs.balance_windows,
    jobs.mine_collocations,
    jobs.whiten_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="stayrank.llm", description="Run one job over a folder of corpus tables."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--out", required=True, help="a new folder for the result as Parquet"
    )
    arguments = parser.parse_args(argv)
    jobs_by_name[arguments.job](build_session(), arguments.data).write.parquet(
        arguments.out
    )


if __name__ == "__main__":
    main()
