"""Build the warehouse changes for accepted payroll runs, without publishing them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from paytally import tables
from paytally.operators import details, employees
from paytally.operators.rosters import Rosters
from paytally.operators.totals import assign_row_keys
from paytally.plans.summaries import get_next_sequence_value
from paytally.scratch import materialize
from paytally.session import run_concurrently
from paytally.sources.warehouse import Append, Change, Replace, Warehouse, StagedWrite

# Load step names, as recorded in the run outcomes table.
ALL_STEPS = PERSONAL_STEP, POSITION_STEP, TOTALS_STEP, DETAILS_STEP, FEES_STEP = (
    "employees",
    "positions",
    "totals",
    "details",
    "fees",
)


class StaffChanges(NamedTuple):
    hires: DataFrame
    changes: list[Append]


def read_employee_buckets(warehouse: Warehouse, employee_ids: DataFrame) -> DataFrame:
    """Read the employee master buckets, as stored, that contain the given `id_empleado` values."""
    table = tables.EMPLOYEES
    buckets = (
        warehouse.slicing(table).of(employee_ids)
        if warehouse.is_partitioned(table)
        else None
    )
    return warehouse.read_as_stored(table, buckets)


def hire_and_terminate(
    warehouse: Warehouse,
    roster: DataFrame,
    runs: DataFrame,
    today: date | None,
    master: DataFrame | None = None,
    source: Rosters | None = None,
) -> StaffChanges:
    """Build changes that append new hires and rewrite only the master buckets with terminations.

    There are no changes if there are no hires or leavers. Terminations are skipped if `today` is
    None. Pass `master` to reuse an existing `read_employee_buckets` result for the roster. If the
    roster lacks the employee fields, pass its `source`, from which they are read for new ids only.
    """
    master = read_employee_buckets(warehouse, roster) if master is None else master
    candidate_rows = roster
    if source is not None:
        unmatched_rows = roster.join(master, "id_empleado", "left_anti")
        candidate_rows = source.rows(tables.EMPLOYEE_FIELDS, among=unmatched_rows)
    new_employees = tables.EMPLOYEES.conform(
        employees.find_new_employees(master, candidate_rows)
    )
    if today is None:
        hires, changes = materialize(new_employees), []
    else:
        leavers = employees.find_leavers(
            roster, runs, warehouse.read(tables.CALENDAR), today
        )
        hires, changes = run_concurrently(
            warehouse.spark,
            lambda: materialize(employees.terminate_employees(new_employees, leavers)),
            lambda: terminate(warehouse, leavers, master),
        )
    if not hires.isEmpty():
        changes.append(Append(tables.EMPLOYEES, hires))
    return StaffChanges(hires, changes)


def terminate(
    warehouse: Warehouse, leavers: DataFrame, master: DataFrame | None = None
) -> list[Append]:
    """Build the change, if any, that deactivates the `leavers` who are still active."""
    master = read_employee_buckets(warehouse, leavers) if master is None else master
    active_leavers = master.filter("activo").join(leavers, "id_empleado", "left_semi")
    apply_terminations = partial(employees.terminate_employees, leavers=leavers)
    return warehouse.revise(tables.EMPLOYEES, active_leavers, apply_terminations)


def assign_surrogate_keys(warehouse: Warehouse, totals: DataFrame) -> DataFrame:
    """Assign surrogate keys to new totals, continuing the stored key sequence."""
    return assign_row_keys(
        totals, get_next_sequence_value(warehouse, tables.TOTALS, "key_quincena")
    )


def write_lines(
    warehouse: Warehouse,
    detail_lines: DataFrame,
    totals: DataFrame,
    overwrite_partitions: Sequence[int] = (),
) -> list[StagedWrite]:
    """Cast and key the detail lines once, and write earnings and deductions in a single pass."""
    keyed_lines = details.attach_period_key(detail_lines, totals)
    return warehouse.write_to_each(
        [tables.EARNINGS, tables.DEDUCTIONS], keyed_lines, overwrite_partitions
    )


def build_detail_changes(
    warehouse: Warehouse,
    runs: DataFrame,
    detail_lines: DataFrame,
    totals: DataFrame,
    registry: DataFrame,
    overwrite_partitions: Sequence[int] = (),
) -> list[Change]:
    """Stage the runs' detail lines, the concept catalog upsert and `registry` with descriptions."""

    def write_catalog_and_registry() -> list[Change]:
        concepts = details.upsert_concepts(
            warehouse.read(tables.CONCEPTS), detail_lines
        )
        catalog_write = warehouse.write(Replace(tables.CONCEPTS, concepts))
        descriptions = details.describe_off_cycle_runs(
            runs, detail_lines, catalog_write.rows
        )
        registry_change = Replace(
            tables.RUNS, details.with_descriptions(registry, descriptions)
        )
        return [catalog_write, warehouse.write(registry_change)]

    line_writes, metadata_writes = run_concurrently(
        warehouse.spark,
        lambda: write_lines(warehouse, detail_lines, totals, overwrite_partitions),
        write_catalog_and_registry,
    )
    return [*line_writes, *metadata_writes]
