"""The command line: publish reports, backfill daily reports, or run a ready-made query."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import NoReturn

from pyspark.sql import SparkSession

from handover.catalog import all_queries
from handover.model import ERROR_CODES_SCHEMA
from handover.operators.code_book import DEFAULT_CODE_BOOK, CodeBook
from handover.plans.daily import DailyReports
from handover.plans.job import run_reports
from handover.plans.reports import REPORTS
from handover.plans.settings import RunSettings
from handover.plans.windows import InvalidSettingsError, ReportWindow
from handover.sources.parquet import read_parquet
from handover.storage.scratch import scratch_scope

log = logging.getLogger("handover")

# The event name that alert rules match on.
_FAILURE_LOG_FIELDS = {"event": "FAILED_TO_RUN_MAIN"}


class JsonLogFormatter(logging.Formatter):
    """Format each log record as a JSON object, including its `fields`, for log-based alerts."""

    def format(self, record: logging.LogRecord) -> str:
        entry = {
            "time": datetime.fromtimestamp(record.created, UTC).isoformat(),
            "level": record.levelname,
            "message": record.getMessage(),
        }
        if record.exc_info:
            entry["traceback"] = self.formatException(record.exc_info)
        return json.dumps(entry | getattr(record, "fields", {}), default=str)


class _RaisingArgumentParser(argparse.ArgumentParser):
    """Raises on bad arguments, so that a misconfigured run is logged like any other failure."""

    def error(self, message: str) -> NoReturn:
        self.print_usage()
        raise InvalidSettingsError(message)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. On error, log the exception and return 1."""
    handler = logging.StreamHandler()
    handler.setFormatter(JsonLogFormatter())
    logging.basicConfig(handlers=[handler])
    log.setLevel(logging.INFO)
    options = {}
    try:
        options = vars(_build_parser().parse_args(argv))
        options.pop("command")(**options)
    except Exception as error:
        log.exception(
            "%s", error, extra={"fields": _FAILURE_LOG_FIELDS | {"settings": options}}
        )
        return 1
    return 0


def _publish(reports: Sequence[str], error_codes: str | None = None, **given) -> None:
    settings = RunSettings(**given)
    spark = _get_spark_session()
    codes = DEFAULT_CODE_BOOK
    if error_codes:
        codes = CodeBook.from_table(
            read_parquet(spark, [error_codes], ERROR_CODES_SCHEMA)
        )
    with scratch_scope(spark):
        run_reports(
            spark, settings, [REPORTS[name] for name in dict.fromkeys(reports)], codes
        )


def _run_backfill(start: date, end: date, **store) -> None:
    days = ReportWindow.between(start, end).dates
    published = DailyReports(_get_spark_session(), **store).backfill(days)
    log.info(
        "Published %d of %d days; the others were finished", len(published), len(days)
    )


def _run_query(name: str, data_dir: str, output: str | None) -> None:
    spark = _get_spark_session()
    with scratch_scope(spark):
        result = all_queries()[name](spark, data_dir)
        if output:
            result.write.parquet(output)
        else:
            result.show()


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _get_spark_session() -> SparkSession:
    """Return a session with the `spark-submit` config and the UI disabled for unattended jobs."""
    return SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input-root", required=True, help="URI of the store of daily files"
    )
    common.add_argument(
        "--output-root", required=True, help="URI below which to publish"
    )
    common.add_argument(
        "--cutoff-days", required=True, type=int, help="which data set to read"
    )
    common.add_argument(
        "--build-tag", required=True, help="code version, kept in the metadata"
    )

    parser = _RaisingArgumentParser(prog="handover", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    publish = subparsers.add_parser(
        "publish",
        parents=[common],
        argument_default=argparse.SUPPRESS,
        help="publish reports",
    )
    publish.set_defaults(command=_publish)
    publish.add_argument(
        "reports", nargs="+", choices=REPORTS, metavar="NAME", help="%(choices)s"
    )
    publish.add_argument(
        "--start-datetime", type=datetime.fromisoformat, help="first midnight"
    )
    publish.add_argument(
        "--end-datetime", type=datetime.fromisoformat, help="excluded midnight"
    )
    publish.add_argument(
        "--number-of-days", type=int, help="trailing days, before the cutoff"
    )
    publish.add_argument(
        "--number-of-months", type=int, help="whole months before this one"
    )
    publish.add_argument(
        "--run-date", type=date.fromisoformat, help="today in UTC by default"
    )
    publish.add_argument(
        "--error-codes", help="Parquet table of codes and their descriptions"
    )
    publish.add_argument("--alert-enabled", action=argparse.BooleanOptionalAction)
    publish.add_argument(
        "--send-email-notification", action=argparse.BooleanOptionalAction
    )

    backfill = subparsers.add_parser(
        "backfill", parents=[common], help="publish daily hourly reports"
    )
    backfill.set_defaults(command=_run_backfill)
    backfill.add_argument("start", type=date.fromisoformat, help="first day")
    backfill.add_argument("end", type=date.fromisoformat, help="day after the last")

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query.set_defaults(command=_run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "data_dir", help="folder that holds transfers.parquet and the other tables"
    )
    query.add_argument(
        "--output", help="new Parquet folder for the result; else show some rows"
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser
