"""The command line: ``python -m tripmill <command> [period] --input ROOT --output ROOT``.

Arguments are checked before Spark starts. Rows that a command returns, rather than stores itself,
replace the Parquet table ``<output root>/reports/<command>``, with ``_<period>`` added if a report is
limited to one.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmill.commands import JOBS, REPORTS, STREAMS
from tripmill.jobs.exports import checked_state
from tripmill.session import build_session
from tripmill.sources.feeds import Inputs, SchemaMismatch
from tripmill.sources.folders import UnfinishedFolder
from tripmill.sources.periods import checked_day, checked_month, checked_period, days_in
from tripmill.sources.schemas import SCHEMAS
from tripmill.streaming.runner import StreamJob


def _checked_by(check: Callable[[str], str]) -> Callable[[str], str]:
    """An argument type that shows the check's own message."""

    def convert(text: str) -> str:
        try:
            return check(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return convert


def _location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of {', '.join(SCHEMAS)}, got {text!r}"
        )
    return name, path


_DAY, _MONTH, _PERIOD = map(_checked_by, (checked_day, checked_month, checked_period))

_POSITIONALS = {
    "day": {"type": _DAY, "help": "the day, as YYYYMMDD"},
    "first_day": {"type": _DAY, "help": "the first day, as YYYYMMDD"},
    "last_day": {"type": _DAY, "help": "the last day, as YYYYMMDD"},
    "month": {"type": _MONTH, "help": "the month, as YYYYMM"},
    "months": {"type": _MONTH, "nargs": "+", "help": "the months, as YYYYMM"},
    "state": {"type": _checked_by(checked_state), "help": "the state code, 1 to 9"},
}
_OPTIONS = {
    "input_root": ("--input", {"help": "the folder that holds the inputs"}),
    "locations": (
        "--at",
        {
            "type": _location,
            "action": "append",
            "help": "NAME=PATH of an input elsewhere",
        },
    ),
    "output_root": (
        "--output",
        {"required": True, "help": "the folder that holds the stored tables"},
    ),
    "days": (
        "--days",
        {"type": _DAY, "nargs": "+", "help": "only these delivery days (default: all)"},
    ),
    "period": (
        "--period",
        {
            "type": _PERIOD,
            "help": "only the deliveries of YYYYMM, YYYYMMDD or FIRST-LAST",
        },
    ),
    "every": (
        "--every",
        {"help": "keep looking for files at this interval, such as '5 minutes'"},
    ),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "the most files in a micro-batch"},
    ),
}


def _run_stream(
    job: type[StreamJob],
    spark: SparkSession,
    input_root: Inputs,
    output_root: str,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    job(spark, input_root, output_root, files_per_batch).start(every).awaitTermination()


def _run_report(
    query: Callable,
    spark: SparkSession,
    input_root: Inputs,
    output_root: str,
    period: str | None,
) -> DataFrame:
    return query(
        spark,
        input_root if period is None else replace(input_root, days=days_in(period)),
    )


def build_parser() -> argparse.ArgumentParser:
    """A parser with one command for each job, stream and report."""
    parser = argparse.ArgumentParser(
        prog="tripmill", description="Mobility analytics on PySpark."
    )
    commands = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add(name: str, run: Callable, documented: object) -> None:
        description = inspect.getdoc(documented)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(run=run)
        _spark, *parameters = inspect.signature(run).parameters
        for parameter in parameters + ["locations"] * ("input_root" in parameters):
            if parameter in _POSITIONALS:
                command.add_argument(parameter, **_POSITIONALS[parameter])
            else:
                flag, settings = _OPTIONS[parameter]
                command.add_argument(flag, dest=parameter, **settings)

    for name, job in JOBS.items():
        add(name, job, job)
    for stream in STREAMS:
        add(stream.name, partial(_run_stream, stream), stream)
    for query in REPORTS:
        add(query.__name__, partial(_run_report, query), query)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Exits with 2 on bad arguments, and with 1 if the job refuses to start."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    name = arguments.pop("command")
    run = arguments.pop("run")
    if "input_root" in arguments:
        inputs = arguments["input_root"] = Inputs(
            arguments["input_root"], dict(arguments.pop("locations") or ())
        )
        if inputs == Inputs():
            parser.error(f"{name} needs --input or --at")
    try:
        report = run(spark or build_session(f"tripmill {name}"), **arguments)
    except (
        FileExistsError,
        FileNotFoundError,
        SchemaMismatch,
        UnfinishedFolder,
    ) as error:
        parser.exit(1, f"tripmill {name}: {type(error).__name__}: {error}\n")
    if report is not None:
        table = "_".join(filter(None, (name, arguments.get("period"))))
        report.write.parquet(
            f"{arguments['output_root']}/reports/{table}", mode="overwrite"
        )
