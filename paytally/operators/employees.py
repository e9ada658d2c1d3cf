"""Synchronize the employee master table with the rosters."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from paytally import codes
from paytally.functions.aggregates import first_row
from paytally.functions.text import non_blank_sql, trim_whitespace_sql
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.rosters import UPDATES_EMPLOYEES
from paytally.operators.sheets import FILE_ORDER
from paytally.tables import EMPLOYEE_FIELDS

NON_HIRING_TYPES = (codes.SEVERANCE, codes.OFF_CYCLE, codes.CONTRACTORS)

_ROSTER_ORDER = ["ctrl_idx", *FILE_ORDER]

# Enough optional digits to format any double without scientific notation.
_PLAIN_NUMBER_FORMAT = "0." + "#" * 340


def find_new_employees(employees: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each new employee's first row in a run that allows hiring; `added_by` is that run."""
    return (
        roster.filter(~col("run_type").isin(*NON_HIRING_TYPES))
        .join(employees, "id_empleado", "left_anti")
        .groupBy("id_empleado")
        .agg(
            first_row([*EMPLOYEE_FIELDS, "ctrl_idx AS added_by"], _ROSTER_ORDER).alias(
                "first"
            )
        )
        .selectExpr("id_empleado", "first.*", "true AS activo")
    )


def find_leavers(
    roster: DataFrame, runs: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Return the employee ids in severance runs, with the run and termination date as `severance`.

    The termination date is the period end of their first severance run, or `today` if unknown.
    """
    termination_dates = (
        runs.filter(col("run_type") == codes.SEVERANCE)
        .join(calendar, PERIOD_KEYS, "left")
        .select("ctrl_idx", coalesce("fecha_fin", lit(today)).alias("day"))
    )
    return (
        roster.join(termination_dates, "ctrl_idx")
        .groupBy("id_empleado")
        .agg(expr("min(struct(ctrl_idx, day)) AS severance"))
    )


def terminate_employees(employees: DataFrame, leavers: DataFrame) -> DataFrame:
    """Deactivate the active employees that appear in `leavers`."""
    should_terminate = "activo AND severance IS NOT NULL"
    return (
        employees.join(leavers, "id_empleado", "left")
        .withColumns(
            {
                "activo": expr("activo AND severance IS NULL"),
                "fecha_baja": expr(
                    f"IF({should_terminate}, severance.day, fecha_baja)"
                ),
                "terminated_by": expr(
                    f"IF({should_terminate}, severance.ctrl_idx, terminated_by)"
                ),
            }
        )
        .drop("severance")
    )


def diff_fields(
    employees: DataFrame, roster: DataFrame, fields: Iterable[str]
) -> DataFrame:
    """Build the change log: one row per run, employee and field that differs from the master.

    A null or blank value on either side does not count as a change. Employees are compared only
    with runs after the one that added them.
    """
    fields = list(fields)
    change_entries_sql = ", ".join(map(_change_entry_sql, fields))
    has_changes = " OR ".join(f"stored.{field} != sent.{field}" for field in fields)
    return (
        roster.filter(UPDATES_EMPLOYEES)
        .alias("sent")
        .join(employees.alias("stored"), "id_empleado")
        .filter("added_by IS NULL OR added_by < ctrl_idx")
        .filter(has_changes)
        # Expressions inside array_compact are interpreted (no codegen), so compare fields first.
        .selectExpr(
            "ctrl_idx", "id_empleado", f"array({change_entries_sql}) AS changes"
        )
        .selectExpr("ctrl_idx", "id_empleado", "inline(array_compact(changes))")
    )


def apply_changes(employees: DataFrame, roster: DataFrame) -> DataFrame:
    """Update each field of active employees to its latest value in the rosters.

    As in the change log, a null on either side does not count as a change. All string fields are
    trimmed in the result.
    """
    sort_key_sql = f"struct({', '.join(_ROSTER_ORDER)})"
    latest_values_sql = ", ".join(
        f"max_by({name}, sent_at) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in EMPLOYEE_FIELDS
    )
    latest_values = (
        roster.filter(UPDATES_EMPLOYEES)
        .selectExpr("*", f"{sort_key_sql} AS sent_at")
        .groupBy("id_empleado")
        .agg(expr(f"struct({latest_values_sql}) AS newest"))
    )
    updates = {}
    for name, dtype in EMPLOYEE_FIELDS.items():
        current_sql = trim_whitespace_sql(name) if dtype == "string" else name
        is_updatable = f"activo AND {_blank_to_null_sql(name, name)} IS NOT NULL"
        updates[name] = expr(
            f"coalesce(IF({is_updatable}, newest.{name}, NULL), {current_sql})"
        )
    return (
        employees.join(latest_values, "id_empleado", "left")
        .withColumns(updates)
        .drop("newest")
    )


def _change_entry_sql(field: str) -> str:
    """Build SQL for a field's change log entry, or null. Skips equal values before trimming."""
    old = _blank_to_null_sql(f"stored.{field}", field)
    new = f"sent.{field}"
    return f"""IF(stored.{field} != {new} AND {old} != {new}, struct(
        '{field}' AS campo,
        {_cast_to_string_sql(old, field)} AS valor_inicial,
        {_cast_to_string_sql(new, field)} AS valor_final
    ), NULL)"""


def _blank_to_null_sql(value_sql: str, field: str) -> str:
    return non_blank_sql(value_sql) if EMPLOYEE_FIELDS[field] == "string" else value_sql


def _cast_to_string_sql(value_sql: str, field: str) -> str:
    if EMPLOYEE_FIELDS[field] == "double":
        return f"format_number({value_sql} + 0D, '{_PLAIN_NUMBER_FORMAT}')"
    return f"CAST({value_sql} AS string)"
