"""The command line: one command per job, for cron or any scheduler to call, and one per report."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from docklake import commands
from docklake.functions import clock
from docklake.jobs.maintenance import RowCountError
from docklake.learning.outlook import NotTrainedError
from docklake.operators.expectations import ExpectationError
from docklake.options import add_options, get_command_metadata
from docklake.reports import Reports
from docklake.session import build_session
from docklake.sources.table import UnfinishedWriteError
from docklake.sources.warehouse import (
    MissingLineageError,
    WarehouseNotInitializedError,
    Warehouse,
)

REPORTS = tuple(
    method for name, method in vars(Reports).items() if not name.startswith("_")
)

# argparse settings for each command or report parameter.
_OPTIONS = {
    "warehouse": {"help": "folder of the warehouse"},
    "run_time": {
        "type": clock.utc,
        "help": "ISO 8601, in UTC unless it has an offset; now by default",
    },
    "landing": {"help": "folder in which snapshot files land"},
    "districts": {"help": "Parquet export of the district boundaries"},
    "shapes": {"help": "Parquet export of WKB or GeoJSON shapes"},
    "listing": {"help": "Parquet inventory of the bucket"},
    "history": {"help": "Parquet table of the raw rows that an earlier loader left"},
    "file_registry": {"help": "Parquet table of that loader's file statuses"},
    "city": {"help": "commune whose stations are analysed"},
    "reports_after": {
        "type": clock.utc,
        "help": "a station with a report no later than this counts as dead",
    },
    "time_zone": {"help": "IANA name of the city's time zone"},
    "region_code": {"help": "ISO 3166-2 code to tag the districts with"},
    "archive_folder": {
        "help": "folder to move landed files to, on the same file system"
    },
    "file_name": {"help": "the name to give to rows that have none"},
    "max_attempts": {
        "type": int,
        "help": "give up on files that have failed this often",
    },
    "first": {"type": clock.utc, "help": "first tick, a full hour"},
    "last": {"type": clock.utc, "help": "last tick, a full hour"},
    "table": {"choices": commands.LIVE_TABLES, "help": "the table to keep up to date"},
    "every": {
        "help": 'keep running at this interval, such as "1 minute", and do not stop when caught up'
    },
    "split": {"type": clock.utc, "help": "learn before this time and test from it on"},
    "since": {
        "type": clock.utc,
        "help": "start of the period; a day before the run time by default",
    },
    "station": {"help": "code of the station"},
    "top": {"type": int, "help": "how many stations to list per day"},
    "output": {
        "help": "write all rows to this new folder, and do not show the first ones"
    },
    "output_format": {
        "choices": ("parquet", "csv", "json"),
        "help": "parquet by default",
    },
}
_EXPECTED_ERRORS = (
    ExpectationError,
    MissingLineageError,
    WarehouseNotInitializedError,
    NotTrainedError,
    RowCountError,
    UnfinishedWriteError,
)


def report(
    warehouse: Warehouse,
    method: Callable[..., DataFrame],
    run_time: datetime,
    since: datetime | None = None,
    output: str | None = None,
    output_format: str = "parquet",
    **options: object,
) -> None:
    """Show or export a dashboard tile or a report."""
    report_df = method(Reports(warehouse, run_time, since), **options)
    if output:
        report_df.write.option("header", True).save(output, output_format)
    else:
        report_df.show(truncate=False)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="docklake", description=__doc__)
    now = datetime.now(UTC)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands.ALL:
        command_parser = subparsers.add_parser(**get_command_metadata(command))
        command_parser.set_defaults(command=command)
        add_options(command_parser, command, _OPTIONS, run_time=now)
    report_subparsers = subparsers.add_parser(
        **get_command_metadata(report)
    ).add_subparsers(required=True, metavar="report")
    for method in REPORTS:
        report_parser = report_subparsers.add_parser(**get_command_metadata(method))
        report_parser.set_defaults(command=report, method=method)
        add_options(report_parser, report, _OPTIONS, run_time=now)
        add_options(report_parser, method, _OPTIONS)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a data or warehouse state error."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("docklake").setLevel(logging.INFO)
    warehouse = Warehouse.open(build_session(), options.pop("warehouse"))
    try:
        if command not in commands.SET_UP:
            warehouse.require_set_up()
        command(warehouse, **options)
    except _EXPECTED_ERRORS as error:
        print(f"docklake: {error}", file=sys.stderr)
        return 1
    return 0
