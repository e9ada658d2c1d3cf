"""CLI with one subcommand per job. Options are derived from the job's keyword parameters."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from paytally.learning import (
    cheque_clearing,
    expected_pay,
    funding_forecast,
    movement_codes,
    suspicious_payees,
)
from paytally.plans import (
    audits,
    bank,
    cheque_book,
    corrections,
    cycle,
    estimates,
    intake,
    payroll,
    reconciliation,
    repairs,
    reports,
    requests,
    staff,
    upkeep,
)
from paytally.plans.run_input import RunChoice
from paytally.scratch import temporary_stages
from paytally.session import build_session
from paytally.sources.warehouse import Warehouse
from paytally.streaming import movements as movement_streams
from paytally.streaming import payroll as payroll_streams
from paytally.streaming.runner import Feed

_OPTIONS = {
    "year": {"type": int},
    "month": {"type": int},
    "period": {"help": "a half month, 01 to 24"},
    "periods": {"nargs": "+", "help": "half months, 01 to 24"},
    "through": {"help": "the last period, as year and half month: 2024-07"},
    "run_type": {
        "help": "Compuesta, Extraordinarios, Finiquitos, Honorarios or another name"
    },
    "state": {"choices": ["live", "pending", "cancelled"]},
    "status": {"choices": ["active", "inactive"]},
    "load_type": {"choices": ["Dispersion", "EstadosCuenta"]},
    "inbox": {
        "help": "read this folder of workbooks and statements instead of the staged rows"
    },
    "file": {"help": "a path below the inbox, or a file name"},
    "files": {"nargs": "+", "help": "paths below the inbox, or file names"},
    "user": {"help": "who loads the files, for the load log"},
    "first_number": {"type": int, "help": "the number of the first cheque"},
    "today": {"type": date.fromisoformat},
    "day": {"type": date.fromisoformat},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "learn from what happened before this day",
    },
    "share": {"type": float},
    "name": {"help": "resume the backfill of this name, or start one"},
    "paid_period": {"help": "the earlier half month that these transfers make up for"},
    "link_imported": {
        "action": "store_true",
        "help": "skip whom imported cheques have paid",
    },
    "requests": {"help": "a Parquet table of load requests"},
    "runs": {"type": int, "nargs": "+", "help": "run ids"},
    "run_types": {"nargs": "+"},
    "reason": {"type": int, "help": "the code to record for the cancelled runs"},
    "strict": {
        "action": "store_true",
        "help": "refuse runs with concepts that the catalog lacks",
    },
    "stale_days": {"type": int, "help": "how long a cheque may stay uncashed"},
    "by_date": {
        "action": "store_true",
        "help": "take statements by their first day, not by path",
    },
    "names": {"nargs": "+", "help": "names of tables"},
}


def _find_public_functions(
    modules: Sequence[ModuleType], takes: str
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `modules` that have a parameter of the type named `takes`."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and takes in function.__annotations__.values()
    }


JOBS = _find_public_functions(
    (intake, payroll, staff, bank, requests, reconciliation, cheque_book, corrections)
    + (repairs, reports, audits, cycle, estimates, upkeep)
    + (
        movement_codes,
        funding_forecast,
        cheque_clearing,
        expected_pay,
        suspicious_payees,
    ),
    takes="SparkSession",
)
STREAMS = _find_public_functions((movement_streams, payroll_streams), takes="Feed")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paytally")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, job in (JOBS | STREAMS).items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "--data-dir", required=True, help="the folder of the opening tables"
        )
        command.add_argument(
            "--store-dir", help="where to publish; without it, only rehearse"
        )
        command.add_argument(
            "--output", help="write the result to this new folder as Parquet"
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    command, option, required=parameter.default is parameter.empty
                )
            elif parameter.kind is parameter.VAR_KEYWORD:
                for run_option in RunChoice.__annotations__:
                    _add_option(command, run_option, required=False)
            elif parameter.annotation == "Feed":
                command.add_argument(
                    _flag(option),
                    required=True,
                    help="a folder where Parquet files arrive",
                )
        if name in STREAMS:
            command.add_argument("--files-per-batch", type=int)
            command.add_argument("--state-partitions", type=int)
            command.add_argument(
                "--every", help='keep running at an interval such as "5 minutes"'
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    output_path = options.pop("output")
    spark = spark or build_session(f"paytally {options['command']}")
    with temporary_stages(spark):
        result = _run_command(spark, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(truncate=40)


def _add_option(parser: argparse.ArgumentParser, name: str, required: bool) -> None:
    defaults = {"default": argparse.SUPPRESS, "required": required}
    parser.add_argument(_flag(name), **defaults | _OPTIONS[name])


def _flag(option: str) -> str:
    return f"--{option.replace('_', '-')}"


def _run_command(
    spark: SparkSession, command: str, data_dir: str, store_dir: str | None, **options
) -> DataFrame:
    if command in JOBS:
        return JOBS[command](spark, data_dir, store_dir, **options)
    stream_options = {
        name: options.pop(name)
        for name in ("files_per_batch", "every", "state_partitions")
    }
    feeds = {
        option: Feed(source_dir, **stream_options)
        for option, source_dir in options.items()
    }
    return STREAMS[command](Warehouse(spark, data_dir, store_dir), **feeds)
