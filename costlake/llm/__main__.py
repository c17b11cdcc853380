"""Command-line entry point for running corpus jobs from a scheduler or ``spark-submit``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from costlake.llm import jobs
from costlake.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.judge_by_compression,
        jobs.score_quality,
        jobs.group_near_duplicates,
        jobs.measure_repeats,
        jobs.find_contamination,
        jobs.find_licenses,
        jobs.encode_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="costlake.llm",
        description="Report on every document of a corpus.",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("result", help="a new folder for the report")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    JOBS[args.job](spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
