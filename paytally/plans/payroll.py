"""Payroll run load jobs.

`load_payroll` processes runs end to end, from pending to live. The other load jobs here and the
sync jobs in `staff` each run a single step, for backfills and repairs, without changing the run
state. All accept `run_input.RunChoice` to select runs and files from staging or an inbox.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, date, datetime
from itertools import chain
from typing import NamedTuple, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paytally import tables
from paytally.operators import admission, contractors, details, employees
from paytally.operators.ordering import next_free_number
from paytally.operators.rosters import HAS_ROSTER, Rosters
from paytally.operators.runs import (
    PENDING,
    find_runs,
    find_live_runs,
    filter_by_runs,
    collect_run_ids,
)
from paytally.operators.sheet_checks import check_widths
from paytally.operators.sheets import CONTRACTOR_FEES, CONTRACTOR_TOTALS
from paytally.operators.totals import build_totals, validate_totals
from paytally.plans import run_changes
from paytally.plans.bookkeeping import (
    log_run_outcomes,
    exclude_loaded_runs,
    append_warnings,
)
from paytally.plans.run_changes import ALL_STEPS, DETAILS_STEP, FEES_STEP, TOTALS_STEP
from paytally.plans.run_input import (
    RunChoice,
    RunInput,
    select_runs,
    find_input,
    get_explicit_run_key,
)
from paytally.scratch import materialize
from paytally.session import run_concurrently
from paytally.sources.warehouse import Append, Change, Replace, Warehouse


class _PayrollInput(NamedTuple):
    """Parsed input for a set of pending runs. Every DataFrame has a `ctrl_idx` column.

    `roster` holds only ids and amounts, which are enough to validate a run. The many employee
    fields are cast later from `rosters`, only for the rows that need them.
    """

    rosters: Rosters
    runs: DataFrame
    sheets: DataFrame
    detail: DataFrame
    roster_files: DataFrame
    roster: DataFrame
    totals: DataFrame


def load_payroll(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
    **choice: Unpack[RunChoice],
) -> DataFrame:
    """Validate and load pending runs in request order, and return each run's outcome.

    Accepted runs update the employee master, change log, totals, lines, fees and concepts, and
    become live. Rejected runs are cancelled with their error code and write no other data. With
    `strict`, a concept missing from the catalog rejects its run (708, 709) instead of being added.

    If year, period and type identify a run with no pending request, the request is created first.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    if get_explicit_run_key(choice) and not choice.get("runs"):
        _request_run(warehouse, *get_explicit_run_key(choice))
    run_input = find_input(warehouse, select_runs(warehouse, PENDING, choice), choice)
    payroll_input = _parse_input(warehouse, run_input)
    existing_employees = run_changes.read_employee_buckets(
        warehouse, payroll_input.roster
    )
    outcomes = _validate_runs(warehouse, payroll_input, existing_employees, strict)
    warehouse.publish(
        *_build_payroll_changes(
            warehouse,
            payroll_input,
            existing_employees,
            outcomes,
            stage_detail=run_input.from_inbox,
        )
    )
    return outcomes


def load_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    **choice: Unpack[RunChoice],
) -> DataFrame:
    """Load and return one totals row per pending run and employee.

    A run with the same pay date as a live run is rejected, because its files were already loaded.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    pending_runs = exclude_loaded_runs(
        warehouse, TOTALS_STEP, select_runs(warehouse, PENDING, choice)
    )
    run_input = find_input(warehouse, pending_runs.filter(HAS_ROSTER), choice)
    runs = run_input.runs
    detail = run_input.detail(warehouse)
    roster = Rosters(run_input.sheets, runs).rows(tables.PAY_AMOUNTS)
    totals = run_changes.assign_surrogate_keys(
        warehouse, build_totals(roster, detail, runs)
    )
    outcomes = materialize(
        validate_totals(
            runs, totals, detail, find_live_runs(warehouse.read(tables.RUNS))
        )
    )
    accepted_ids = collect_run_ids(outcomes.filter("codigoerror = 0"))
    written = warehouse.publish(
        Append(
            tables.TOTALS,
            filter_by_runs(totals, accepted_ids),
            accepted_ids,
            clustered=True,
        ),
        log_run_outcomes(warehouse, outcomes, TOTALS_STEP),
    )
    return written[tables.TOTALS].drop("pago_trf", "referencia")


def load_details(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    **choice: Unpack[RunChoice],
) -> DataFrame:
    """Split the detail lines of runs with totals into earnings and deductions, and return both.

    Missing concepts are added to the catalog. Each off-cycle run takes the name of its first
    concept as its description.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    totals = warehouse.read(tables.TOTALS)
    detail = _get_pending_detail_lines(warehouse, choice)
    outcomes = materialize(details.check_payroll_loaded(detail, totals))
    accepted_ids = collect_run_ids(outcomes.filter("codigoerror = 0"))
    runs = filter_by_runs(find_runs(warehouse.read(tables.RUNS)), accepted_ids)
    detail = filter_by_runs(detail, accepted_ids)
    written = warehouse.publish(
        *run_changes.build_detail_changes(
            warehouse, runs, detail, totals, warehouse.read_as_stored(tables.RUNS)
        ),
        *_stage_detail_lines(detail, accepted_ids, bool(choice.get("inbox"))),
        log_run_outcomes(warehouse, outcomes, DETAILS_STEP),
    )
    return details.union_sides(written[tables.EARNINGS], written[tables.DEDUCTIONS])


def load_details_strict(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    **choice: Unpack[RunChoice],
) -> DataFrame:
    """Like `load_details`, but reject runs with unknown concepts and return each run's outcome."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    totals = warehouse.read(tables.TOTALS)
    detail = _get_pending_detail_lines(warehouse, choice)
    outcomes = materialize(
        details.check_concepts(detail, totals, warehouse.read(tables.CONCEPTS))
    )
    accepted_ids = collect_run_ids(outcomes.filter("codigoerror = 0"))
    detail = filter_by_runs(detail, accepted_ids)
    warehouse.publish(
        *run_changes.write_lines(warehouse, detail, totals),
        *_stage_detail_lines(detail, accepted_ids, bool(choice.get("inbox"))),
        log_run_outcomes(warehouse, outcomes, DETAILS_STEP),
    )
    return outcomes


def load_contractors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    **choice: Unpack[RunChoice],
) -> DataFrame:
    """Load and return fees for pending contractor runs. Unexpected column counts only warn."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    pending_runs = exclude_loaded_runs(
        warehouse, FEES_STEP, select_runs(warehouse, PENDING, choice)
    )
    pending_runs = pending_runs.filter(f"NOT {HAS_ROSTER}")
    runs, sheets, _ = find_input(warehouse, pending_runs, choice, whole_files=True)
    sheets = materialize(contractors.get_run_sheets(sheets, runs))
    outcomes = materialize(contractors.validate_contractor_files(runs, sheets))
    accepted_ids = collect_run_ids(outcomes.filter("codigoerror = 0"))
    fees = contractors.join_contractor_sheets(filter_by_runs(sheets, accepted_ids))
    written = warehouse.publish(
        Append(tables.FEES, fees, accepted_ids),
        append_warnings(
            warehouse, check_widths(sheets, CONTRACTOR_FEES, CONTRACTOR_TOTALS)
        ),
        log_run_outcomes(warehouse, outcomes, FEES_STEP),
    )
    return written[tables.FEES].drop("pago_trf", "referencia")


def upsert_concepts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add the concepts referenced by detail lines to the catalog, and return the catalog."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    catalog = details.upsert_concepts(
        warehouse.read(tables.CONCEPTS), warehouse.read(tables.DETAIL)
    )
    return warehouse.publish(Replace(tables.CONCEPTS, catalog))[tables.CONCEPTS]


def describe_off_cycle_runs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Set each off-cycle run's registry description from the earning concept on its first line."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    detail = warehouse.read(tables.DETAIL)
    catalog = details.upsert_concepts(warehouse.read(tables.CONCEPTS), detail)
    runs = find_runs(warehouse.read(tables.RUNS))
    descriptions = materialize(details.describe_off_cycle_runs(runs, detail, catalog))
    registry = details.with_descriptions(
        warehouse.read_as_stored(tables.RUNS), descriptions
    )
    warehouse.publish(Replace(tables.RUNS, registry))
    return descriptions


def _get_pending_detail_lines(warehouse: Warehouse, choice: RunChoice) -> DataFrame:
    """Return the detail lines that have not been loaded yet.

    Staged lines may belong to any run, even an unknown one. Inbox files are assigned only to
    pending or explicitly selected runs.
    """
    if not choice:
        return exclude_loaded_runs(
            warehouse, DETAILS_STEP, warehouse.read(tables.DETAIL)
        )
    state = PENDING if choice.get("inbox") and not choice.get("runs") else None
    runs = exclude_loaded_runs(
        warehouse, DETAILS_STEP, select_runs(warehouse, state, choice)
    )
    return find_input(warehouse, runs, choice).detail(warehouse)


def _stage_detail_lines(
    detail: DataFrame, runs: list[int], from_inbox: bool
) -> list[Append]:
    """Build the staging table append for inbox lines, since reports read the staged lines."""
    return [Append(tables.DETAIL, detail, runs, clustered=True)] if from_inbox else []


def _parse_input(warehouse: Warehouse, run_input: RunInput) -> _PayrollInput:
    runs = run_input.runs
    detail = run_input.detail(warehouse)
    rosters = Rosters(run_input.sheets, run_input.runs)
    roster_files = rosters.check_required_columns(tables.EMPLOYEE_FIELDS)
    roster = materialize(rosters.rows(tables.PAY_AMOUNTS))
    totals = run_changes.assign_surrogate_keys(
        warehouse, build_totals(roster, detail, runs)
    )
    return _PayrollInput(
        rosters, runs, run_input.sheets, detail, roster_files, roster, totals
    )


def _validate_runs(
    warehouse: Warehouse,
    payroll_input: _PayrollInput,
    existing_employees: DataFrame,
    strict: bool,
) -> DataFrame:
    file_checks = admission.check_files(
        payroll_input.runs,
        payroll_input.sheets,
        payroll_input.roster_files,
        payroll_input.detail,
        payroll_input.totals,
    )
    concept_errors = details.find_concept_errors(
        payroll_input.detail.filter(lit(strict)), warehouse.read(tables.CONCEPTS)
    )
    requests = admission.describe_requests(
        file_checks,
        find_live_runs(warehouse.read(tables.RUNS)),
        warehouse.read(tables.CALENDAR),
        concept_errors,
    )
    return admission.admit_runs(requests, payroll_input.roster, existing_employees)


def _build_payroll_changes(
    warehouse: Warehouse,
    payroll_input: _PayrollInput,
    existing_employees: DataFrame,
    outcomes: DataFrame,
    stage_detail: bool,
) -> Iterator[Change]:
    accepted_ids = collect_run_ids(outcomes.filter("codigoerror = 0"))
    rosters, *input_dfs = payroll_input
    runs, sheets, detail, _, roster, totals = (
        filter_by_runs(df, accepted_ids) for df in input_dfs
    )
    updated_registry = admission.close_runs(
        warehouse.read_as_stored(tables.RUNS), outcomes, datetime.now(UTC)
    )
    yield log_run_outcomes(warehouse, outcomes, *ALL_STEPS)
    if not accepted_ids:
        yield Replace(tables.RUNS, updated_registry)
        return

    # Overwrite these runs' partitions in every table, so that stale rows from an interrupted or
    # single-step load do not become live with them.
    def write_employee_changes() -> list[Change]:
        hires, changes = run_changes.hire_and_terminate(
            warehouse, roster, runs, date.today(), existing_employees, rosters
        )
        incoming_employees = filter_by_runs(
            rosters.rows(tables.EMPLOYEE_FIELDS), accepted_ids
        )
        field_changes = employees.diff_fields(
            existing_employees.unionByName(hires),
            incoming_employees,
            tables.EMPLOYEE_FIELDS,
        )
        return warehouse.write_all(
            *changes, Append(tables.CHANGE_LOG, field_changes, accepted_ids)
        )

    def write_pay_changes() -> list[Change]:
        return warehouse.write_all(
            Append(tables.TOTALS, totals, accepted_ids, clustered=True),
            Append(
                tables.FEES, contractors.join_contractor_sheets(sheets), accepted_ids
            ),
            append_warnings(
                warehouse, check_widths(sheets, CONTRACTOR_FEES, CONTRACTOR_TOTALS)
            ),
            *_stage_detail_lines(detail, accepted_ids, stage_detail),
        )

    def build_line_changes() -> list[Change]:
        return run_changes.build_detail_changes(
            warehouse, runs, detail, totals, updated_registry, accepted_ids
        )

    yield from chain(
        *run_concurrently(
            warehouse.spark,
            write_employee_changes,
            write_pay_changes,
            build_line_changes,
        )
    )


def _request_run(warehouse: Warehouse, year: int, period: str, run_type: str) -> None:
    registry = warehouse.read(tables.RUNS)
    if find_runs(registry, PENDING, year, period, run_type).isEmpty():
        request = warehouse.spark.range(1, numPartitions=1).select(
            lit(next_free_number(registry, "ctrl_idx")).alias("ctrl_idx"),
            lit(year).alias("anio"),
            lit(period).alias("quincena"),
            lit(run_type).alias("nombre_nomina"),
        )
        warehouse.publish(Append(tables.RUNS, request))
