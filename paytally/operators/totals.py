"""Build pay totals, one row per run and employee, from rosters and detail lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paytally import codes
from paytally.functions.aggregates import first_row
from paytally.functions.conditions import first_error_code
from paytally.functions.parsing import to_pay_date
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.ordering import number_rows
from paytally.operators.rosters import get_first_row_per_employee
from paytally.tables import BUDGET_CODES, PAY_AMOUNTS

PAYEE_KEYS = ["ctrl_idx", "id_empleado"]


def build_totals(roster: DataFrame, detail: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each employee's first roster row (amounts) and first detail line (pay date, budget)."""
    first_lines = (
        detail.join(runs, "ctrl_idx", "left_semi")
        .groupBy(*PAYEE_KEYS)
        .agg(first_row(["fec_pago", *BUDGET_CODES], ["fila"]).alias("first"))
        .select(*PAYEE_KEYS, "first.*")
    )
    return (
        get_first_row_per_employee(roster, PAY_AMOUNTS)
        .join(first_lines, PAYEE_KEYS, "left")
        .join(runs.select("ctrl_idx", *PERIOD_KEYS), "ctrl_idx")
        .withColumn("fec_pago", to_pay_date("fec_pago"))
    )


def get_run_pay_dates(totals: DataFrame) -> DataFrame:
    """Return each run's `fec_pago`, taken from the row with the lowest employee id."""
    return totals.groupBy("ctrl_idx").agg(
        expr("min_by(fec_pago, id_empleado) AS fec_pago")
    )


def with_pay_date_used(runs: DataFrame, live_runs: DataFrame) -> DataFrame:
    """Add `pay_date_used`: whether a live run of any type was paid on the run's `fec_pago`."""
    used_dates = live_runs.selectExpr(
        "run_pay_date AS fec_pago", "true AS pay_date_used"
    ).distinct()
    return runs.join(used_dates, "fec_pago", "left").fillna({"pay_date_used": False})


def with_has_detail(runs: DataFrame, detail: DataFrame) -> DataFrame:
    """Add `has_detail`: whether the run has any detail lines."""
    runs_with_detail = detail.selectExpr("ctrl_idx", "true AS has_detail").distinct()
    return runs.join(runs_with_detail, "ctrl_idx", "left").fillna({"has_detail": False})


def validate_totals(
    runs: DataFrame, totals: DataFrame, detail: DataFrame, live_runs: DataFrame
) -> DataFrame:
    """Reject runs with missing input (701) or with files already loaded for another run (721)."""
    pay_dates = get_run_pay_dates(totals).selectExpr("*", "true AS has_roster")
    dated_runs = with_pay_date_used(runs.join(pay_dates, "ctrl_idx", "left"), live_runs)
    return with_has_detail(dated_runs, detail).select(
        "ctrl_idx",
        first_error_code(
            ("has_roster IS NULL OR NOT has_detail", codes.MISSING_FILE),
            ("pay_date_used", codes.REUSED_PAY_DATE),
        ),
    )


def assign_row_keys(totals: DataFrame, first_key: int) -> DataFrame:
    """Add the surrogate key `key_quincena`, numbered from `first_key` in run and employee order."""
    return number_rows(totals, PAYEE_KEYS, "key_quincena", first_key)
