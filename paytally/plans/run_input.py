"""Select payroll runs and locate their input, either in staging tables or in an inbox."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, TypedDict

from pyspark.sql import DataFrame

from paytally import tables
from paytally.operators import details, paths
from paytally.operators.calendar import PERIOD_KEYS, filter_through_period
from paytally.operators.runs import find_runs, filter_by_runs, collect_run_ids
from paytally.plans.bookkeeping import (
    filter_files,
    read_inbox_with_warnings,
    read_staged_sheets_for_runs,
)
from paytally.plans.summaries import get_next_sequence_value
from paytally.scratch import materialize
from paytally.sources.warehouse import Warehouse


class RunChoice(TypedDict, total=False):
    """Options shared by all jobs that process runs. By default, all pending runs are selected.

    `runs` (ids), `year`, `periods`, `run_type` and an end period (`through="2024-07"`) filter the
    runs. Input is read from staging or from an `inbox`; `files` filters it by path or name.
    """

    runs: Sequence[int]
    year: int
    periods: Sequence[str] | str
    run_type: str
    through: str
    files: Sequence[str]
    inbox: str


class RunInput(NamedTuple):
    runs: DataFrame
    """The runs to process. Runs with an unreadable file are excluded and remain pending."""

    sheets: DataFrame
    from_inbox: bool

    def detail(self, warehouse: Warehouse) -> DataFrame:
        """Return the runs' detail lines. Inbox lines continue the numbering of staged lines."""
        if self.from_inbox:
            return details.parse_detail_lines(
                self.sheets, get_next_sequence_value(warehouse, tables.DETAIL, "fila")
            )
        return warehouse.read(tables.DETAIL, collect_run_ids(self.runs))


def select_runs(
    warehouse: Warehouse, state: str | None, options: RunChoice
) -> DataFrame:
    """Return the registered runs in `state` (any if None) that match all filters in `options`."""
    if unknown_options := sorted(options.keys() - RunChoice.__annotations__):
        raise TypeError(f"unknown option {', '.join(unknown_options)}")
    filters = map(options.get, ("year", "periods", "run_type"))
    runs = filter_through_period(
        find_runs(warehouse.read(tables.RUNS), state, *filters), options.get("through")
    )
    return (
        runs if options.get("runs") is None else filter_by_runs(runs, options["runs"])
    )


def get_explicit_run_key(options: RunChoice) -> tuple[int, str, str] | None:
    """Return (year, period, run type) if `options` specifies exactly one of each, else None."""
    year, periods, run_type = map(options.get, ("year", "periods", "run_type"))
    periods = [periods] if isinstance(periods, str) else periods or []
    return (
        (year, periods[0], run_type)
        if year and run_type and len(periods) == 1
        else None
    )


def find_input(
    warehouse: Warehouse, runs: DataFrame, options: RunChoice, whole_files: bool = False
) -> RunInput:
    """Read the input sheets for `runs`, scanning only their partitions or inbox folders.

    A staged file's rows can belong to several runs, so `whole_files` scans all partitions.
    """
    files = options.get("files")
    inbox = options.get("inbox")
    if files is not None and not (get_explicit_run_key(options) or options.get("runs")):
        raise ValueError(
            "files belong to one run, so give its id, or its year, period and type"
        )
    if not inbox:
        staged = (
            warehouse.read(tables.SHEETS)
            if whole_files
            else read_staged_sheets_for_runs(warehouse, runs)
        )
        return RunInput(runs, filter_files(staged, files), from_inbox=False)

    def match_to_runs(df: DataFrame, target_runs: DataFrame = runs) -> DataFrame:
        return paths.assign_runs(filter_files(df, files), target_runs)

    inbox_data = read_inbox_with_warnings(
        warehouse, inbox, match_to_runs, places=paths.list_run_folders(runs)
    )
    blocked_runs = runs.join(
        match_to_runs(inbox_data.unreadable), "ctrl_idx", "left_semi"
    )
    ready_runs = runs.join(blocked_runs, ["run_type", *PERIOD_KEYS], "left_anti")
    return RunInput(
        ready_runs,
        materialize(match_to_runs(inbox_data.sheets, ready_runs)),
        from_inbox=True,
    )
