"""Workforce analytics: headcounts, roster absences and position history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.rosters import get_first_row_per_employee

TRACKED_CODES = (
    "id_unidad_adm",
    "id_universo",
    "id_nivel_salarial",
    "id_puesto",
    "num_cuenta",
)

_HEADCOUNT_COLUMNS = ("active", "inactive", "on_staff")
_TURNOVER_COLUMNS = ("hired", "leavers")

# Each employee's count deltas and their effective dates. A null day marks the initial state.
# A terminated employee still counts as active on the termination date.
_HEADCOUNT_DELTAS_SQL = """
    stack(4,
        CAST(NULL AS date),      int(activo OR has_left), 0, 0, 0, 0,
        fec_alta_empleado,       0, 0, int(serves), int(fec_alta_empleado IS NOT NULL), 0,
        fecha_baja,              0, 0, 0, 0, int(has_left),
        date_add(fecha_baja, 1), -int(has_left), int(has_left), -int(has_left AND serves), 0, 0
    ) AS (day, active, inactive, on_staff, hired, leavers)"""


def with_employee_status(employees: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add `status` (active or inactive) on the `as_of` date, defaulting to the current status.

    A terminated employee is still active on the termination date. If that date is missing, their
    historical status is null.
    """
    is_active = (
        col("activo") if as_of is None else col("activo") | (col("fecha_baja") >= as_of)
    )
    return employees.withColumn(
        "status", when(is_active, "active").when(~is_active, "inactive")
    )


def compute_period_headcounts(employees: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute period-end headcounts per unit, with each period's hires and terminations.

    Employees are aggregated into daily deltas per unit, whose running sums are evaluated at both
    period boundaries. This avoids a cross join between employees and periods.
    """
    count_cols = (*_HEADCOUNT_COLUMNS, *_TURNOVER_COLUMNS)
    daily_deltas = (
        employees.selectExpr("*", "NOT activo AND fecha_baja IS NOT NULL AS has_left")
        .selectExpr(
            "*",
            "activo OR has_left AND nvl(fec_alta_empleado <= fecha_baja, true) AS serves",
        )
        .selectExpr("id_unidad_adm", _HEADCOUNT_DELTAS_SQL)
        .groupBy("id_unidad_adm", "day")
        .agg(*(expr(f"sum({name}) AS {name}") for name in count_cols))
    )
    period_boundaries = calendar.selectExpr(
        *PERIOD_KEYS,
        "stack(2, least(date_sub(fecha_ini, 1), fecha_fin), -1, fecha_fin, 1) AS (day, sign)",
    ).agg(expr("collect_list(struct(*))"))
    boundaries_per_unit = (
        employees.select("id_unidad_adm")
        .distinct()
        .withColumn("period_ends", period_boundaries.scalar())
        .selectExpr("id_unidad_adm", "inline(period_ends)")
    )
    cumulative_window = "OVER (PARTITION BY id_unidad_adm ORDER BY day NULLS FIRST)"
    return (
        daily_deltas.unionByName(boundaries_per_unit, allowMissingColumns=True)
        .withColumns(
            {name: expr(f"sum({name}) {cumulative_window}") for name in count_cols}
        )
        .filter("sign IS NOT NULL")
        .groupBy(*PERIOD_KEYS, "id_unidad_adm")
        .agg(
            *(
                expr(f"sum({name}) FILTER (WHERE sign = 1) AS {name}")
                for name in _HEADCOUNT_COLUMNS
            ),
            *(expr(f"sum(sign * {name}) AS {name}") for name in _TURNOVER_COLUMNS),
        )
    )


def find_absent_employees(
    roster: DataFrame, employees: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find the active employees missing from each run in `roster`, with their last pay date."""
    all_runs = roster.agg(collect_set("ctrl_idx")).scalar()
    employee_runs = roster.groupBy("id_empleado").agg(
        expr("collect_set(ctrl_idx) AS listed_in")
    )
    last_pay_dates = payments.groupBy("id_empleado").agg(
        expr("max(fec_pago) AS last_paid")
    )
    return (
        employees.filter("activo")
        .select("id_empleado", "id_unidad_adm")
        .join(employee_runs, "id_empleado", "left")
        .join(last_pay_dates, "id_empleado", "left")
        .withColumn("all_runs", all_runs)
        .selectExpr(
            "explode(array_except(all_runs, nvl(listed_in, array()))) AS ctrl_idx",
            "id_empleado",
            "id_unidad_adm",
            "last_paid",
        )
    )


def build_position_history(roster: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per employee, with a new version when any tracked code changes.

    Each employee has one row per run, so window partition size is bounded by the number of runs.
    """
    employee_window = Window.partitionBy("id_empleado").orderBy("ctrl_idx")
    cumulative_window = employee_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position = struct(
        *(
            last(code, ignorenulls=True).over(cumulative_window).alias(code)
            for code in TRACKED_CODES
        )
    )
    return (
        get_first_row_per_employee(roster, TRACKED_CODES)
        .withColumn("position", position)
        .withColumn("before", lag("position").over(employee_window))
        .filter("position IS DISTINCT FROM before")
        .select(
            "id_empleado",
            row_number().over(employee_window).alias("version"),
            col("ctrl_idx").alias("from_ctrl_idx"),
            lead("ctrl_idx").over(employee_window).alias("to_ctrl_idx"),
            "position.*",
        )
    )
