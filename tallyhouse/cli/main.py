"""Parse the command line, run the command and turn its outcome into an exit status."""

import sys
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tallyhouse.cli.catalogue import describe_jobs, discover_standalone_jobs
from tallyhouse.cli.commands import CHECK_SUITES, SNAPSHOTS_BY_SOURCE, Commands
from tallyhouse.functions.dates import GRAINS
from tallyhouse.metrics.definitions import ENTITIES, METRICS
from tallyhouse.metrics.exports import SAVED_QUERIES
from tallyhouse.metrics.slicing import MetricRequestError
from tallyhouse.models.intermediate import LATEST_OFFER_VERSION, OFFER_VERSIONS
from tallyhouse.models.star import MODELS
from tallyhouse.operators.schemas import SchemaError
from tallyhouse.plans.build import DEFAULT_SCHEMA
from tallyhouse.quality.failures import DEVELOPMENT_TARGET
from tallyhouse.quality.gate import GateError, build_staging_gates
from tallyhouse.quality.report import QualityError
from tallyhouse.quality.suites import ALL_CHECKS
from tallyhouse.session import build_session
from tallyhouse.sources.reader import MissingSourceError
from tallyhouse.timeline import EXTRACTED_AT

# Errors that say all there is to say without a traceback.
_USER_FACING_ERRORS = (
    FileNotFoundError,
    GateError,
    MetricRequestError,
    MissingSourceError,
    QualityError,
    SchemaError,
)


def _state_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--load", type=int, default=0, help="apply change loads up to this one"
    )
    command.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time that the run stands for; give a restart the same one. Without it, a run"
        " stands for now and reports use the stored calendar",
    )


def _refresh_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--full-refresh", action="store_true", help="discard incremental state"
    )


def _catalog_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--schema", default=DEFAULT_SCHEMA, help="of the tables in the catalog"
    )


def _check_options(command: ArgumentParser) -> None:
    command.add_argument("--store-failures", action="store_true", help="of every check")
    command.add_argument(
        "--warn",
        nargs="+",
        default=[],
        choices=[check.name for check in ALL_CHECKS],
        metavar="CHECK",
        help="checks to treat as warnings",
    )
    command.add_argument(
        "--target-name",
        default=DEVELOPMENT_TARGET,
        help="under any name but the default, stored failures are added to the history",
    )


def _request_options(command: ArgumentParser) -> None:
    dimensions = sorted(
        {name for entity in ENTITIES.values() for name in entity.dimensions}
    )
    command.add_argument("metrics", nargs="+", help=", ".join(METRICS))
    command.add_argument(
        "--group-by",
        nargs="+",
        default=[],
        metavar="DIMENSION",
        help=", ".join(dimensions),
    )
    command.add_argument("--grain", default="day", choices=GRAINS)
    command.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar=("DIMENSION", "VALUE"),
    )
    command.add_argument(
        "--since", type=date.fromisoformat, help="the first day to report"
    )
    command.add_argument(
        "--until", type=date.fromisoformat, help="the last day to report"
    )


def _job_options(command: ArgumentParser) -> None:
    command.epilog, command.formatter_class = (
        describe_jobs(),
        RawDescriptionHelpFormatter,
    )
    command.set_defaults(load=0, as_of=EXTRACTED_AT)
    command.add_argument(
        "job",
        choices=discover_standalone_jobs(),
        metavar="job",
        help="one of those below",
    )
    command.add_argument(
        "--built", help="a warehouse folder whose tables a report or audit reads"
    )
    command.add_argument(
        "--day", type=date.fromisoformat, help="today, for jobs that take a day"
    )
    command.add_argument(
        "--every", help="keep a stream running, with a batch at this interval"
    )
    command.add_argument(
        "--max-files", type=int, help="the most files in a batch of a stream"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse", description="Build, load, check and query sales."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Callable, *option_groups: Callable, stores: bool = True
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(action=action)
        command.add_argument(
            "--source", required=True, help="a folder, or catalog:<schema>"
        )
        command.add_argument("--target", required=stores, help="the warehouse folder")
        command.add_argument(
            "--into", help="also store the result as this table of the target"
        )
        command.add_argument(
            "--show", type=int, default=100, help="how many rows to print"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for add_options in option_groups:
            add_options(command)
        return command

    add(Commands.build, _state_options, _catalog_options)
    add(Commands.refresh, _state_options, _catalog_options, _refresh_options)
    add(
        Commands.checked_build,
        _state_options,
        _catalog_options,
        _refresh_options,
        _check_options,
    )
    add(Commands.catalog, _state_options, _catalog_options)

    add(Commands.load_order_items, _state_options, _refresh_options)
    offers = add(Commands.load_offers, _state_options, _refresh_options)
    offers.add_argument(
        "--version", type=int, choices=OFFER_VERSIONS, default=LATEST_OFFER_VERSION
    )
    backfill = add(Commands.backfill, _state_options)
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)
    snapshot = add(Commands.snapshot, _state_options)
    snapshot.add_argument("--of", choices=SNAPSHOTS_BY_SOURCE, default="raw_orders")
    snapshot.add_argument(
        "--updated-at", help="a column or SQL expression: when a row changed"
    )
    snapshot.add_argument(
        "--keep-deleted", action="store_true", help="leave their versions open"
    )
    add(Commands.compact, _state_options).add_argument("table")

    check = add(Commands.check, _state_options, _check_options, stores=False)
    check.add_argument("suites", nargs="+", choices=CHECK_SUITES)
    add(Commands.contracts, _state_options, stores=False)
    add(Commands.freshness, _state_options, stores=False)
    add(Commands.gate, _state_options).add_argument(
        "name", choices=build_staging_gates(EXTRACTED_AT)
    )

    add(Commands.metrics, _state_options, _request_options, stores=False)
    export = add(Commands.export, _state_options)
    export.add_argument(
        "--only", nargs="+", choices=SAVED_QUERIES, default=list(SAVED_QUERIES)
    )
    page = add(Commands.page, _state_options, stores=False)
    page.add_argument("model", choices=MODELS, metavar="model")
    page.add_argument("--size", type=int, default=10)
    page.add_argument("--offset", type=int, default=0)
    add(Commands.sql, _state_options, stores=False).add_argument("statement")
    add(Commands.run, _job_options, stores=False)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if data fails at error level or a request is refused, else 0."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not args.target and (args.into or getattr(args, "store_failures", False)):
        parser.error("storing anything needs a --target")
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        args.action(Commands(spark, args))
    except _USER_FACING_ERRORS as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0
