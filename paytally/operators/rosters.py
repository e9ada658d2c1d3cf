"""Read and validate rosters: each run's list of employees with their personal data and pay."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, size

from paytally import codes
from paytally.functions.aggregates import first_row
from paytally.functions.conditions import explode_matching_rules, first_error_code
from paytally.operators.runs import filter_by_runs, collect_run_ids
from paytally.operators.sheets import (
    FILE_ORDER,
    ROSTER,
    bind_by_header,
    filter_data_rows,
    find_missing_headers,
    filter_by_layout,
    get_sheet_headers,
)
from paytally.scratch import materialize
from paytally.tables import EMPLOYEE_FIELDS, PAY_AMOUNTS

ROSTER_COLUMNS = {"id_empleado": "bigint", **EMPLOYEE_FIELDS, **PAY_AMOUNTS}

# Rosters for these run types update existing employee records, so their ids must be unique.
UPDATES_EMPLOYEES = f"run_type IN ('{codes.REGULAR}', '{codes.OFF_CYCLE}')"
HAS_ROSTER = f"run_type != '{codes.CONTRACTORS}'"


class Rosters:
    """Reader for the roster sheets that belong to `runs`. Scans skip all other runs.

    Headers are read once and materialized. Spark then knows their size and can broadcast them
    if they are small enough, instead of shuffling the wide rows by file.
    """

    def __init__(self, sheets: DataFrame, runs: DataFrame):
        self._runs = runs.filter(HAS_ROSTER).select("ctrl_idx", "run_type")
        self._sent = filter_by_runs(
            filter_by_layout(sheets, ROSTER), collect_run_ids(self._runs)
        )
        self._files = materialize(
            self._sent.select("ctrl_idx", "ruta")
            .distinct()
            .join(get_sheet_headers(sheets, ROSTER, ignore_case=True), "ruta", "left")
        )

    def rows(
        self, fields: Iterable[str] = (), among: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows with a parseable employee id, including `run_type` and typed `fields`.

        Pass rows from an earlier call as `among` to parse only that subset.
        """
        raw_rows = (
            filter_data_rows(self._sent, ROSTER)
            .drop("hoja")
            .join(self._runs, "ctrl_idx")
        )
        if among is not None:
            row_keys = materialize(among.select("ctrl_idx", *FILE_ORDER))
            raw_rows = raw_rows.join(row_keys, row_keys.columns, "left_semi")
        headers = self._files.select("ruta", "headers").distinct()
        column_types = {name: ROSTER_COLUMNS[name] for name in ("id_empleado", *fields)}
        return bind_by_header(raw_rows, headers, column_types).filter(
            "id_empleado IS NOT NULL"
        )

    def check_required_columns(self, fields: Iterable[str]) -> DataFrame:
        """Return `lacks_column` per run with rosters: true if any file lacks the id or a field."""
        has_missing_column = size(find_missing_headers(["id_empleado", *fields])) > 0
        return self._files.groupBy("ctrl_idx").agg(
            bool_or(has_missing_column).alias("lacks_column")
        )


def read_rosters_as_text(sheets: DataFrame) -> DataFrame:
    """Read the data rows of all rosters, regardless of run, as trimmed string columns."""
    headers = materialize(get_sheet_headers(sheets, ROSTER, ignore_case=True))
    raw_rows = filter_data_rows(sheets, ROSTER).drop("hoja")
    return bind_by_header(raw_rows, headers, dict.fromkeys(ROSTER_COLUMNS, "string"))


def get_first_row_per_employee(roster: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Deduplicate by run and employee, keeping `fields` from the first row in file order."""
    return (
        roster.groupBy("ctrl_idx", "id_empleado")
        .agg(first_row(fields, FILE_ORDER).alias("first"))
        .select("ctrl_idx", "id_empleado", "first.*")
    )


def check_roster_ids(roster: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row per run, employee id and error, with the id's row count and first location."""
    is_severance = f"run_type = '{codes.SEVERANCE}'"
    error_codes = explode_matching_rules(
        (f"{is_severance} AND activo IS NOT TRUE", codes.LEAVER_NOT_ACTIVE),
        (f"NOT {is_severance} AND NOT activo", codes.INACTIVE_EMPLOYEE),
        (f"run_type = '{codes.OFF_CYCLE}' AND activo IS NULL", codes.UNKNOWN_EMPLOYEE),
        (f"{UPDATES_EMPLOYEES} AND occurrences > 1", codes.DUPLICATE_EMPLOYEE),
    )
    return (
        roster.groupBy("ctrl_idx", "run_type", "id_empleado")
        .agg(expr("count(*) AS occurrences"), expr("min(struct(ruta, fila)) AS first"))
        .join(employees.select("id_empleado", "activo"), "id_empleado", "left")
        .select(
            "ctrl_idx",
            "id_empleado",
            error_codes.alias("codigoerror"),
            "occurrences",
            "first.*",
        )
    )


def validate_rosters(
    runs: DataFrame, files: DataFrame, roster: DataFrame, employees: DataFrame
) -> DataFrame:
    """Validate each run independently against the stored employees and return its `codigoerror`.

    `files` is the result of `Rosters.check_required_columns`.
    """
    # If several id checks fail, the lowest error code takes precedence.
    id_errors = (
        check_roster_ids(roster, employees)
        .groupBy("ctrl_idx")
        .agg(expr("min(codigoerror) AS id_fault"))
    )
    file_error_code = first_error_code(
        ("lacks_column IS NULL", codes.MISSING_FILE),
        ("lacks_column", codes.MISSING_COLUMN),
    )
    return (
        runs.filter(HAS_ROSTER)
        .join(files, "ctrl_idx", "left")
        .join(id_errors, "ctrl_idx", "left")
        .select("ctrl_idx", "id_fault", file_error_code)
        .selectExpr(
            "ctrl_idx", "coalesce(nullif(codigoerror, 0), id_fault, 0) AS codigoerror"
        )
    )
