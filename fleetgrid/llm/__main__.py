"""Run one corpus job with its default parameters and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetgrid.llm.jobs import JOBS
from fleetgrid.session import build_session
from fleetgrid.sources.folders import Folder
from fleetgrid.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and remove its scratch tables afterwards."""
    jobs = {job.__name__: job for job in JOBS}
    parser = ArgumentParser(prog="fleetgrid.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and the other tables",
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"fleetgrid {args.job}")
    Folder(spark, args.output).require_absent()
    with scratch_scope():
        jobs[args.job](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
