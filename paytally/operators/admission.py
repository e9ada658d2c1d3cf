"""Admission checks for pending runs, where each outcome depends on the runs before it.

An accepted run hires or terminates employees and reserves its period and pay date, which affects
the validation of later runs. Loading runs sequentially would cost a set of Spark jobs per run.
Instead, all rosters are validated at once against an assumed set of accepted runs, which is
updated until it reaches a fixed point. Each iteration resolves at least the first misclassified
run, and only one row per run is ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, isnull, when

from paytally import codes
from paytally.functions.conditions import first_error_code
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.contractors import (
    get_contractor_pay_dates,
    validate_contractor_files,
)
from paytally.operators.employees import NON_HIRING_TYPES
from paytally.operators.rosters import HAS_ROSTER, UPDATES_EMPLOYEES
from paytally.operators.totals import (
    get_run_pay_dates,
    with_has_detail,
    with_pay_date_used,
)
from paytally.scratch import materialize
from paytally.session import run_concurrently

_OUTCOME_SCHEMA = pa.schema(
    [("ctrl_idx", pa.int64()), ("codigoerror", pa.int32()), ("fec_pago", pa.date32())]
)


class Outcome(NamedTuple):
    ctrl_idx: int
    codigoerror: int
    fec_pago: date | None


def check_files(
    pending: DataFrame,
    sheets: DataFrame,
    roster_files: DataFrame,
    detail: DataFrame,
    totals: DataFrame,
) -> DataFrame:
    """Add `file_fault` (the first file error code, or 0) and `fec_pago` to each pending run."""
    roster_checks = (
        with_has_detail(pending.filter(HAS_ROSTER), detail)
        .join(roster_files, "ctrl_idx", "left")
        .select(
            "ctrl_idx",
            first_error_code(
                ("lacks_column IS NULL OR NOT has_detail", codes.MISSING_FILE),
                ("lacks_column", codes.MISSING_COLUMN),
            ),
        )
        .join(get_run_pay_dates(totals), "ctrl_idx", "left")
    )
    contractor_checks = validate_contractor_files(
        pending.filter(f"NOT {HAS_ROSTER}"), sheets
    ).join(get_contractor_pay_dates(sheets), "ctrl_idx", "left")
    file_checks = roster_checks.unionByName(contractor_checks).withColumnRenamed(
        "codigoerror", "file_fault"
    )
    return pending.join(file_checks, "ctrl_idx")


def describe_requests(
    checked_runs: DataFrame,
    live_runs: DataFrame,
    calendar: DataFrame,
    concept_errors: DataFrame,
) -> DataFrame:
    """Add the calendar, live run and concept catalog checks to the output of `check_files`."""
    first_live = live_runs.groupBy(*PERIOD_KEYS, "run_type").agg(
        expr("min(ctrl_idx) AS first_live")
    )
    return (
        with_pay_date_used(checked_runs, live_runs)
        .join(
            calendar.selectExpr(*PERIOD_KEYS, "true AS in_calendar"),
            PERIOD_KEYS,
            "left",
        )
        .join(first_live, [*PERIOD_KEYS, "run_type"], "left")
        .join(concept_errors, "ctrl_idx", "left")
        .withColumn("repeats_live_run", expr("first_live < ctrl_idx"))
    )


def admit_runs(
    requests: DataFrame, roster: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return each request's `codigoerror` and, if it is accepted, its `fec_pago`."""
    runs, membership_patterns = run_concurrently(
        requests.sparkSession,
        requests.collect,
        lambda: materialize(_get_roster_membership_patterns(roster, employees)),
    )
    runs.sort(key=lambda run: run.ctrl_idx)
    assumed_run_ids = _get_hiring_and_severance_runs(runs, _decide_outcomes(runs, {}))
    while True:
        outcomes = _decide_outcomes(
            runs, _find_id_errors(membership_patterns, *assumed_run_ids)
        )
        updated_run_ids = _get_hiring_and_severance_runs(runs, outcomes)
        if updated_run_ids == assumed_run_ids:
            break
        assumed_run_ids = updated_run_ids
    outcome_table = pa.Table.from_pylist(
        [outcome._asdict() for outcome in outcomes], _OUTCOME_SCHEMA
    )
    return requests.sparkSession.createDataFrame(outcome_table)


def close_runs(registry: DataFrame, outcomes: DataFrame, now: datetime) -> DataFrame:
    """Return the registry updated with `outcomes`.

    Accepted runs are marked complete with their pay date, and rejected runs are cancelled with
    their error code.
    """
    updates = outcomes.selectExpr(
        "ctrl_idx", "codigoerror AS code", "fec_pago AS pay_date"
    )
    return (
        registry.join(updates, "ctrl_idx", "left")
        .withColumns(
            {
                "carga_completa": expr("nvl(code = 0, carga_completa)"),
                "reg_cancelado": expr("nvl(code != 0, reg_cancelado)"),
                "codigoerror": expr("IF(code IS NULL, codigoerror, nullif(code, 0))"),
                "fec_pago": expr("IF(code IS NULL, fec_pago, pay_date)"),
                "fin_carga": when(isnull("code"), col("fin_carga")).otherwise(now),
            }
        )
        .drop("code", "pay_date")
    )


def _get_roster_membership_patterns(
    roster: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return the distinct combinations of stored employee status and roster membership.

    Ids with the same combination cause the same errors, so each iteration reads only these few
    rows. An employee already terminated by a standalone step for one of these runs is treated as
    still active.
    """
    is_active = "activo OR array_contains(listings.ctrl_idx, terminated_by) IS TRUE"
    return (
        roster.groupBy("id_empleado", "ctrl_idx", "run_type")
        .agg(expr("count(*) > 1 AS repeated"))
        .groupBy("id_empleado")
        .agg(
            expr(
                "sort_array(collect_list(struct(ctrl_idx, run_type, repeated))) AS listings"
            )
        )
        .join(
            employees.select("id_empleado", "activo", "terminated_by"),
            "id_empleado",
            "left",
        )
        .selectExpr(f"{is_active} AS activo", "listings")
        .distinct()
    )


def _find_id_errors(
    membership_patterns: DataFrame,
    hiring_run_ids: Iterable[int],
    severance_run_ids: Iterable[int],
) -> dict[int, int]:
    """Return each run's lowest employee id error code, given accepted hiring and severance runs."""

    def first_matching_run_sql(run_ids: Iterable[int]) -> str:
        ids_sql = f"CAST(array({', '.join(map(str, run_ids))}) AS array<bigint>)"
        return f"array_min(array_intersect(listings.ctrl_idx, {ids_sql}))"

    error_code = first_error_code(
        (
            f"run_type = '{codes.SEVERANCE}' AND active IS NOT TRUE",
            codes.LEAVER_NOT_ACTIVE,
        ),
        ("NOT active", codes.INACTIVE_EMPLOYEE),
        (f"run_type = '{codes.OFF_CYCLE}' AND active IS NULL", codes.UNKNOWN_EMPLOYEE),
        (f"{UPDATES_EMPLOYEES} AND repeated", codes.DUPLICATE_EMPLOYEE),
    )
    errors = (
        membership_patterns.selectExpr(
            "activo",
            f"{first_matching_run_sql(hiring_run_ids)} AS hired_by",
            f"{first_matching_run_sql(severance_run_ids)} AS terminated_by",
            "inline(listings)",
        )
        .selectExpr(
            "*",
            """CASE WHEN terminated_by < ctrl_idx THEN false WHEN activo IS NOT NULL THEN activo
                WHEN hired_by < ctrl_idx THEN true END AS active""",
        )
        .select("ctrl_idx", error_code)
        .filter("codigoerror != 0")
        .groupBy("ctrl_idx")
        .min("codigoerror")
    )
    return dict(errors.collect())


def _decide_outcomes(
    runs: Sequence[Row], id_errors: Mapping[int, int]
) -> list[Outcome]:
    used_periods = set()
    used_pay_dates = set()
    outcomes = []
    for run in runs:
        period = (run.anio, run.quincena, run.run_type)
        has_date_conflict = run.pay_date_used or run.fec_pago in used_pay_dates
        if not run.in_calendar:
            code = codes.UNKNOWN_PERIOD
        elif run.repeats_live_run or period in used_periods:
            code = codes.DUPLICATE_RUN
        elif error_code := run.file_fault or id_errors.get(run.ctrl_idx):
            code = error_code
        elif has_date_conflict and run.run_type != codes.CONTRACTORS:
            code = codes.REUSED_PAY_DATE
        elif run.concept_fault and run.run_type != codes.CONTRACTORS:
            code = run.concept_fault
        else:
            code = codes.ACCEPTED
            used_periods.add(period)
            used_pay_dates |= {run.fec_pago} - {None}
        outcomes.append(Outcome(run.ctrl_idx, code, None if code else run.fec_pago))
    return outcomes


def _get_hiring_and_severance_runs(
    runs: Sequence[Row], outcomes: Sequence[Outcome]
) -> tuple[list, list]:
    accepted = [run for run, outcome in zip(runs, outcomes) if not outcome.codigoerror]
    return (
        [run.ctrl_idx for run in accepted if run.run_type not in NON_HIRING_TYPES],
        [run.ctrl_idx for run in accepted if run.run_type == codes.SEVERANCE],
    )
