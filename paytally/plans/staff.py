"""Jobs that maintain and report on the employee master table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from paytally import codes, tables
from paytally.operators import employees, workforce
from paytally.operators.rosters import (
    HAS_ROSTER,
    UPDATES_EMPLOYEES,
    Rosters,
    validate_rosters,
)
from paytally.operators.runs import CANCELLED, PENDING, find_runs, find_live_runs
from paytally.plans.bookkeeping import (
    log_run_outcomes,
    exclude_loaded_runs,
    filter_accepted_runs,
    read_staged_sheets_for_runs,
)
from paytally.plans.run_changes import (
    PERSONAL_STEP,
    POSITION_STEP,
    hire_and_terminate,
    terminate,
)
from paytally.plans.run_input import RunChoice, select_runs, find_input
from paytally.scratch import materialize
from paytally.session import run_concurrently
from paytally.sources.warehouse import Append, Replace, Warehouse


def sync_employees(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    **choice: Unpack[RunChoice],
) -> DataFrame:
    """Validate the rosters of pending runs, insert new hires, and log changes to personal fields.

    Each selected run is validated independently against the stored master, and rejected runs change
    nothing. Stored fields are not overwritten; use `apply_roster_changes` for that. Returns the new
    change log rows.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    return _sync(
        warehouse, choice, PERSONAL_STEP, tables.PERSONAL_FIELDS, terminate_on=None
    )


def sync_positions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: date | None = None,
    **choice: Unpack[RunChoice],
) -> DataFrame:
    """Sync position codes like `sync_employees`, and terminate staff in accepted severance runs."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return _sync(
        warehouse, choice, POSITION_STEP, tables.POSITION_FIELDS, today or date.today()
    )


def insert_employees(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new employees from pending rosters without validation, and return the master."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    runs = _get_pending_runs(warehouse)
    roster = _read_rosters(warehouse, runs).rows(tables.EMPLOYEE_FIELDS)
    warehouse.publish(*hire_and_terminate(warehouse, roster, runs, today=None).changes)
    return warehouse.read(tables.EMPLOYEES).drop("terminated_by")


def terminate_employees(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: date | None = None,
) -> DataFrame:
    """Deactivate employees in pending severance runs without validation, and return all statuses.

    The termination date is the end of the run's period, or `today` if it is not in the calendar.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    runs = _get_pending_runs(warehouse, codes.SEVERANCE)
    calendar = warehouse.read(tables.CALENDAR)
    leavers = employees.find_leavers(
        _read_rosters(warehouse, runs).rows(), runs, calendar, today or date.today()
    )
    warehouse.publish(*terminate(warehouse, materialize(leavers)))
    master = warehouse.read(tables.EMPLOYEES)
    return master.select("id_empleado", "activo", "fecha_baja", "terminated_by")


def apply_roster_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the employee master with the latest values from pending rosters, and return it."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    roster = _read_rosters(warehouse, _get_pending_runs(warehouse)).rows(
        tables.EMPLOYEE_FIELDS
    )
    master = employees.apply_changes(warehouse.read_as_stored(tables.EMPLOYEES), roster)
    published = warehouse.publish(Replace(tables.EMPLOYEES, master))
    return published[tables.EMPLOYEES].drop("added_by", "terminated_by")


def absent_employees(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List active employees missing from a pending regular roster, with their last pay date."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    registry = warehouse.read(tables.RUNS)
    regular_runs = find_runs(registry, PENDING, run_type=codes.REGULAR)
    return workforce.find_absent_employees(
        _read_rosters(warehouse, regular_runs).rows(),
        warehouse.read(tables.EMPLOYEES),
        warehouse.read(tables.TOTALS).join(
            find_live_runs(registry), "ctrl_idx", "left_semi"
        ),
    )


def employees_as_of(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count active and inactive employees, hires and leavers per unit at each period's end."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return workforce.compute_period_headcounts(
        warehouse.read(tables.EMPLOYEES), warehouse.read(tables.CALENDAR)
    )


def staff_directory(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    day: date | None = None,
    status: str | None = None,
) -> DataFrame:
    """List employees with their position and active/inactive status, currently or as of `day`."""
    master = Warehouse(spark, data_dir, store_dir).read(tables.EMPLOYEES)
    directory = workforce.with_employee_status(master, day)
    if status is not None:
        directory = directory.filter(directory.status == status)
    name_columns = ["apellido_1", "apellido_2", "nombre"]
    return directory.select(
        "id_empleado", "status", "fecha_baja", *name_columns, *tables.POSITION_FIELDS
    )


def position_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each employee's unit, class, level, job and account."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    runs = find_runs(warehouse.read(tables.RUNS)).filter(
        f"state != '{CANCELLED}' AND {UPDATES_EMPLOYEES}"
    )
    roster = _read_rosters(warehouse, runs).rows(workforce.TRACKED_CODES)
    history_change = Replace(
        tables.POSITION_HISTORY, workforce.build_position_history(roster)
    )
    return warehouse.publish(history_change)[tables.POSITION_HISTORY]


def _sync(
    warehouse: Warehouse,
    choice: RunChoice,
    step: str,
    fields: Iterable[str],
    terminate_on: date | None,
) -> DataFrame:
    pending_runs = exclude_loaded_runs(
        warehouse, step, select_runs(warehouse, PENDING, choice)
    )
    runs, sheets, _ = find_input(warehouse, pending_runs.filter(HAS_ROSTER), choice)
    rosters = Rosters(sheets, runs)
    master = warehouse.read_as_stored(tables.EMPLOYEES)
    roster = materialize(rosters.rows(tables.EMPLOYEE_FIELDS))
    file_checks = rosters.check_required_columns(fields)
    outcomes = materialize(validate_rosters(runs, file_checks, roster, master))
    roster = filter_accepted_runs(roster, outcomes)
    change_log_append = Append(
        tables.CHANGE_LOG, employees.diff_fields(master, roster, fields)
    )
    staff_changes, change_log_write = run_concurrently(
        warehouse.spark,
        lambda: hire_and_terminate(warehouse, roster, runs, terminate_on),
        lambda: warehouse.write(change_log_append),
    )
    warehouse.publish(
        *staff_changes.changes,
        change_log_write,
        log_run_outcomes(warehouse, outcomes, step),
    )
    return change_log_write.rows


def _read_rosters(warehouse: Warehouse, runs: DataFrame) -> Rosters:
    return Rosters(read_staged_sheets_for_runs(warehouse, runs), runs)


def _get_pending_runs(warehouse: Warehouse, run_type: str | None = None) -> DataFrame:
    return find_runs(warehouse.read(tables.RUNS), PENDING, run_type=run_type)
