"""Command-line interface: one subcommand per job, with options derived from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tillroll.ingest.folders import read_csv_folders
from tillroll.ingest.target import LoadTarget
from tillroll.jobs import (
    GATE_FAILURE_CONDITIONS,
    JOBS,
    JOBS_BY_TOPIC,
    Job,
    get_job_summary,
)
from tillroll.schema import CSV_FILES, ORDERS, SHOP_TABLES
from tillroll.session import build_session
from tillroll.sources import files
from tillroll.sources.deliveries import DeliverySource
from tillroll.sources.shop import ShopSource, export_name, open_snapshot
from tillroll.sources.store import (
    StoredTable,
    list_current_folders,
    list_superseded_folders,
)

log = logging.getLogger(__name__)

EXIT_GATE_FAILED = 3

SOURCE_HELP = {
    DeliverySource: "a folder of CSV files, or one with the Parquet tables csv_files and csv_lines",
    ShopSource: "a folder of Parquet exports, the output of a snapshot or purge, or that of a CSV load",
    str: "the folder in which new Parquet exports arrive",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is ``EXIT_GATE_FAILED`` if a data quality gate fails."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return arguments.run(arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll",
        description="Retail analytics, data quality and loading jobs on Spark.",
        epilog="Every job is a command too; 'tillroll JOB --help' says what it does.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs").set_defaults(run=_list_jobs)
    versions_parser = subparsers.add_parser(
        "versions", help="tell the current from the superseded folders of an output"
    )
    versions_parser.add_argument("output")
    versions_parser.set_defaults(run=_list_versions)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "`")
        job_parser = subparsers.add_parser(
            name, description=description, formatter_class=argparse.RawTextHelpFormatter
        )
        _add_arguments(job_parser, job)
        job_parser.set_defaults(run=partial(_run_job, job))
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("source", help=SOURCE_HELP[_get_source_type(job)])
    if _get_source_type(job) == ShopSource:
        parser.add_argument(
            "--delivery",
            help="the delivery to read, where the source is the output of a CSV load",
        )
    for name, default in _get_job_options(job).items():
        parser.add_argument(
            "--" + name.replace("_", "-"),
            default=default,
            **_build_argument_kwargs(name, default),
        )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="store the returned rows as a table below this folder",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=25,
        help="how many of the returned rows to print",
    )


def _get_source_type(job: Job) -> object:
    return get_type_hints(job)["source"]


def _get_job_options(job: Job) -> dict[str, object]:
    """Map the job's parameters after ``spark`` and ``source`` to their default values."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def _build_argument_kwargs(name: str, default: object) -> dict[str, object]:
    if name == "output":
        return {
            "required": True,
            "metavar": "FOLDER",
            "help": "the folder below which the job writes",
        }
    if default is None:
        return {}
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, Mapping):
        pairs = ",".join(f"{key}={value}" for key, value in default.items())
        return {
            "type": partial(_parse_pairs, default),
            "metavar": "KEY=VALUE,...",
            "help": f"default: {pairs}",
        }
    return {
        "type": date.fromisoformat if isinstance(default, date) else type(default),
        "help": f"default: {default}",
    }


def _parse_pairs(example: Mapping, text: str) -> dict:
    key_type, value_type = map(type, next(iter(example.items())))
    try:
        return {
            key_type(key): value_type(value)
            for key, value in (pair.split("=") for pair in text.split(","))
        }
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"expected KEY=VALUE pairs joined by commas: {error}"
        ) from error


def _get_or_create_session() -> SparkSession:
    """The running session or a new one. Unless ``spark.log.level`` is set, Spark logs only its errors."""
    spark = SparkSession.getActiveSession() or build_session()
    spark.sparkContext.setLogLevel(spark.conf.get("spark.log.level", "ERROR"))
    return spark


def _run_job(job: Job, arguments: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    options = {name: getattr(arguments, name) for name in _get_job_options(job)}
    log.info("running %s on %s", job.__name__, arguments.source)
    result = job(spark, _open_source(spark, job, arguments), **options)
    if arguments.save:
        result = StoredTable(spark, arguments.save, job.__name__).replace(result)
    if arguments.show:
        result.show(arguments.show, truncate=False)
    return EXIT_GATE_FAILED if _fails_gate(job, result) else 0


def _fails_gate(job: Job, result: DataFrame) -> bool:
    failure_count = (
        result.filter(GATE_FAILURE_CONDITIONS[job]).count()
        if job in GATE_FAILURE_CONDITIONS
        else 0
    )
    if failure_count:
        log.error(
            "%s found %d rows with %s",
            job.__name__,
            failure_count,
            GATE_FAILURE_CONDITIONS[job],
        )
    return failure_count > 0


def _open_source(
    spark: SparkSession, job: Job, arguments: argparse.Namespace
) -> ShopSource | DeliverySource:
    """Resolve the job's input from its source type and the contents of the source folder."""
    if _get_source_type(job) == DeliverySource:
        return _find_deliveries(spark, arguments.source)
    if _get_source_type(job) == ShopSource:
        return _find_shop(spark, arguments.source, arguments.delivery)
    return arguments.source


def _find_deliveries(spark: SparkSession, folder: str) -> DeliverySource:
    if files.glob_paths(spark, folder, export_name(CSV_FILES)):
        return folder
    deliveries = read_csv_folders(spark, folder)
    if deliveries.files.isEmpty():
        raise SystemExit(f"{folder} holds no CSV files of shop tables")
    return deliveries


def _find_shop(spark: SparkSession, folder: str, delivery: str | None) -> ShopSource:
    if delivery is not None:
        shop = LoadTarget(spark, folder).shop(delivery)
        if all(shop.stored(table).isEmpty() for table in SHOP_TABLES):
            raise SystemExit(
                f"no rows of the delivery {delivery!r} are loaded in {folder}"
            )
        return shop
    if files.glob_paths(spark, folder, "*.parquet"):
        return folder
    if files.glob_paths(spark, folder, f"{ORDERS.name}/*/part=*"):
        raise SystemExit(
            f"{folder} holds loaded deliveries; choose one with --delivery"
        )
    return open_snapshot(spark, folder)


def _list_jobs(_: argparse.Namespace) -> int:
    width = max(map(len, JOBS))
    lines = []
    for topic, jobs in JOBS_BY_TOPIC.items():
        lines += [
            f"{topic}:",
            *(f"  {job.__name__:{width}}  {get_job_summary(job)}" for job in jobs),
        ]
    print("\n".join(lines))
    return 0


def _list_versions(arguments: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    for name in files.glob_paths(spark, arguments.output, "*"):
        location = files.child(arguments.output, name)
        superseded = list_superseded_folders(spark, location)
        for folder in sorted({*superseded, *list_current_folders(spark, location)}):
            print("superseded" if folder in superseded else "current", folder, sep="\t")
    return 0
