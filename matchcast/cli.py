"""Command-line interface: `python -m matchcast JOB --input FOLDER [--output FOLDER] ...`."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from matchcast.catalog import JOBS, Job
from matchcast.errors import InputError
from matchcast.models.boosted import TreeSettings
from matchcast.models.network_training import NetworkSettings
from matchcast.operators.features import BOOSTED_FEATURES, BOTH_TEAMS_FEATURES
from matchcast.session import build_session
from matchcast.sources import files, schemas
from matchcast.sources.csv_tables import LINE_BREAKS_SETTING
from matchcast.sources.inputs import Source
from matchcast.sources.outputs import Outputs
from matchcast.streaming.runner import TriggerConfig

# Maps each job parameter to a function that builds its value from the parsed arguments.
_OPTION_GETTERS = {
    "output_dir": lambda args: args.output,
    "model_dir": lambda args: args.models,
    "as_of": lambda args: args.as_of,
    "trees": lambda args: TreeSettings(trees=args.trees, depth=args.depth),
    "feature_names": lambda args: (
        BOTH_TEAMS_FEATURES if args.both_teams else BOOSTED_FEATURES
    ),
    "network": lambda args: NetworkSettings(max_epochs=args.max_epochs),
    "pace": lambda args: TriggerConfig(args.files_per_batch, args.every),
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job and show the first rows of its result."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("matchcast").setLevel(logging.INFO)
    job = jobs[args.job]
    parameters = inspect.signature(job).parameters
    options = {
        name: getter(args)
        for name, getter in _OPTION_GETTERS.items()
        if name in parameters
    }

    spark_conf = {LINE_BREAKS_SETTING: "true"} if args.csv_line_breaks else {}
    spark = build_session(args.master, spark_conf)
    try:
        result = job(spark, _source(args), **options)
    except InputError as error:
        parser.exit(2, f"matchcast: {error}\n")
    if args.output and "output_dir" not in parameters:
        result = Outputs(spark, args.output).write(args.job, result)
    result.show(args.show, truncate=40)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchcast",
        description="Football match analytics and score forecasting on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    add = subparser.add_argument
    parameters = inspect.signature(job).parameters
    add(
        "--input",
        metavar="FOLDER",
        help="holds the input tables as NAME.parquet or NAME.csv",
    )
    add(
        "--table",
        action="append",
        default=[],
        type=_parse_named_location,
        metavar="NAME=LOCATION",
        help="read one table from elsewhere; may be repeated",
    )
    add("--output", metavar="FOLDER", help="gets one subfolder per written table")
    add(
        "--csv-line-breaks",
        action="store_true",
        help="let quoted CSV fields span lines",
    )
    add("--show", type=int, default=20, metavar="ROWS", help="result rows to print")
    add("--master", help="Spark master URL, unless spark-submit sets it")
    if "as_of" in parameters:
        add(
            "--as-of",
            type=_day,
            default="today",
            help="the day to treat as today, as YYYY-MM-DD",
        )
    if "model_dir" in parameters:
        add("--models", metavar="FOLDER", help="the output folder of a training job")
    if "trees" in parameters:
        add(
            "--trees",
            type=int,
            default=TreeSettings.trees,
            help="trees per side (%(default)s)",
        )
        add(
            "--depth",
            type=int,
            default=TreeSettings.depth,
            help="tree depth (%(default)s)",
        )
    if "feature_names" in parameters:
        add(
            "--both-teams",
            action="store_true",
            help="also use the visitor's scoring record",
        )
    if "network" in parameters:
        epochs = NetworkSettings.max_epochs
        add(
            "--max-epochs",
            type=int,
            default=epochs,
            help="training limit (%(default)s)",
        )
    if "pace" in parameters:
        add("--files-per-batch", type=int, help="most input files to take at once")
        add(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every '30 seconds'",
        )


def _source(args: argparse.Namespace) -> Source:
    if args.input and not args.table:
        return args.input
    table_paths = {
        name: files.join_path(args.input, name) for name in schemas.TABLES if args.input
    }
    return table_paths | dict(args.table)


def _parse_named_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in schemas.TABLES or not location:
        names = ", ".join(schemas.TABLES)
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION with one of the names {names}"
        )
    return name, location


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)
