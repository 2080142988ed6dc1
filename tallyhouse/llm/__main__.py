"""Run a corpus job: ``python -m tallyhouse.llm JOB CORPUS [--output FOLDER]``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import jobs
from tallyhouse.session import build_session

JOBS = (
    jobs.benchmark_overlap,
    jobs.rule_verdicts,
    jobs.quality_grades,
    jobs.near_copy_groups,
    jobs.personal_data_spans,
    jobs.section_token_counts,
    jobs.formatted_chats,
    jobs.source_mix,
    jobs.shard_placements,
    jobs.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result as Parquet or print the first rows."""
    parser = ArgumentParser(
        prog="tallyhouse.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = subparsers.add_parser(job.__name__, help=job.__doc__.splitlines()[0])
        command.set_defaults(job=job)
        command.add_argument("corpus", help="the folder with the corpus's tables")
        command.add_argument("--output", help="a new folder for the result")
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for name in list(inspect.signature(job).parameters)[2:]:
            command.add_argument(f"--{name}")

    options = vars(parser.parse_args(argv))
    job, output, master = (options.pop(name) for name in ("job", "output", "master"))
    result = job(SparkSession.getActiveSession() or build_session(master), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()


if __name__ == "__main__":
    main()
