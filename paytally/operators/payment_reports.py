"""Payment reports listing payees, payment methods and funding deposits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from paytally.functions.labels import (
    format_money,
    payment_method,
    payment_reference,
    payment_reference_status,
)
from paytally.functions.text import trim_whitespace_sql
from paytally.operators.calendar import PERIOD_KEYS, filter_by_periods
from paytally.operators.deposits import DAYS_LATE, IS_UNLINKED
from paytally.operators.joins import lookup, salted_join, replicated_left_join
from paytally.operators.payments import conform_contractors, join_run_facts
from paytally.scratch import materialize

REPORT_ORDER = ("fec_pago", "apellido_1")

_NAME_COLUMNS = ["apellido_1", "apellido_2", "nombre"]
_PAYMENT_COLUMNS = ["ctrl_idx", "id_empleado", "liquido", "fec_pago"]
_PAYROLL_KEYS = ["ctrl_idx", "nombre_nomina"]


def get_runs_by_month(
    runs: DataFrame,
    calendar: DataFrame,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Return runs with their period dates and `report_month`, based on the registered pay date.

    `period_in_month` is true when the calendar assigns the run's period to that same month.
    """
    runs = runs.filter("run_pay_date IS NOT NULL")
    if year is not None:
        runs = runs.filter(F.year("run_pay_date") == year)
    if month is not None:
        runs = runs.filter(F.month("run_pay_date") == month)
    is_same_month = (
        "anio = year(run_pay_date) AND try_cast(mes AS int) = month(run_pay_date)"
    )
    return runs.join(calendar, PERIOD_KEYS, "left").selectExpr(
        "ctrl_idx",
        *PERIOD_KEYS,
        "fecha_ini",
        "fecha_fin",
        "trunc(run_pay_date, 'month') AS report_month",
        f"{is_same_month} AS period_in_month",
    )


def build_employee_payments(
    totals: DataFrame, employees: DataFrame, classes: DataFrame
) -> DataFrame:
    """Enrich totals with each employee's name and the payroll of their class, where available."""
    employee_details = employees.join(classes, "id_universo", "left").select(
        "id_empleado", *_NAME_COLUMNS, "nombre_nomina"
    )
    return totals.select(*_PAYMENT_COLUMNS).join(
        employee_details, "id_empleado", "left"
    )


def build_contractor_payments(fees: DataFrame) -> DataFrame:
    """Conform fees to the `build_employee_payments` schema, with the full name as first surname."""
    return conform_contractors(fees).selectExpr(
        *_PAYMENT_COLUMNS,
        f"{trim_whitespace_sql('nombre_empleado')} AS apellido_1",
        "'' AS apellido_2",
        "'' AS nombre",
        "subprograma AS nombre_nomina",
    )


def linked_deposits(
    movements: DataFrame, runs: DataFrame, days_of_grace: int
) -> DataFrame:
    """Return deposits linked to `runs` that arrived in the report month or its grace period."""
    cutoff_date_sql = f"date_add(last_day(report_month), {days_of_grace})"
    return (
        movements.filter(f"NOT {IS_UNLINKED} AND nombre_nomina IS NOT NULL")
        .join(runs.select("ctrl_idx", "report_month"), "ctrl_idx")
        .filter(f"fecha_val BETWEEN report_month AND {cutoff_date_sql}")
    )


def aggregate_deposit_concepts(deposits: DataFrame) -> DataFrame:
    """Concatenate bank descriptions per run and payroll into `n_conceptos`, in arrival order."""
    entry_sql = f"struct(fecha_val, movto IS NULL, movto, {trim_whitespace_sql('concepto')} AS text)"
    return (
        deposits.filter("concepto IS NOT NULL")
        .groupBy(*_PAYROLL_KEYS)
        .agg(
            expr(
                f"array_join(sort_array(collect_list({entry_sql})).text, ', ') AS n_conceptos"
            )
        )
    )


def build_monthly_payment_report(
    payments: DataFrame,
    runs: DataFrame,
    transfers: DataFrame,
    cheques: DataFrame,
    movements: DataFrame,
) -> DataFrame:
    """Build one row per payment, transfer and cheque, listing all of the payroll's deposits."""
    concepts = aggregate_deposit_concepts(
        linked_deposits(movements, runs, days_of_grace=DAYS_LATE)
    )
    lines = lookup(
        _join_payment_methods(payments, runs, transfers, cheques),
        materialize(concepts),
        _PAYROLL_KEYS,
    )
    return _format_report(lines, "n_conceptos", payment_method)


def build_payment_report_by_deposit(
    payments: DataFrame,
    runs: DataFrame,
    transfers: DataFrame,
    cheques: DataFrame,
    movements: DataFrame,
) -> DataFrame:
    """Build one row per payment, transfer, cheque and deposit received in the report month."""
    deposits = linked_deposits(movements, runs, days_of_grace=0).select(
        *_PAYROLL_KEYS, "concepto"
    )
    payments_with_methods = _join_payment_methods(payments, runs, transfers, cheques)
    lines = replicated_left_join(
        payments_with_methods, deposits, _PAYROLL_KEYS, by="id_empleado"
    )
    return _format_report(lines, "concepto", payment_reference_status)


def build_contractor_report(fees: DataFrame, runs: DataFrame) -> DataFrame:
    """Format the fees of `runs` for display, reporting fee and tax as earnings and deductions."""
    return join_run_facts(fees, runs).select(
        expr("CAST(anio AS string) AS anio"),
        "quincena",
        "unidad_administrativa",
        "nombre_empleado",
        "nombre_puesto",
        "fecha_pago",
        "concepto_1_id",
        "desc_concepto1",
        format_money("valor_concepto_1").alias("percepciones"),
        "concepto_2_id",
        "desc_concepto2",
        format_money("valor_concepto_2").alias("deducciones"),
        format_money("liquido").alias("liquido"),
    )


def _join_payment_methods(
    payments: DataFrame, runs: DataFrame, transfers: DataFrame, cheques: DataFrame
) -> DataFrame:
    # Key transfers by run first, so that both joins share one shuffle of the payments.
    # The employee id comes first because sorting is faster with a high-cardinality leading key.
    join_keys = ["id_empleado", "ctrl_idx"]
    in_month_runs = runs.filter("period_in_month")
    transfer_accounts = (
        filter_by_periods(transfers, in_month_runs)
        .join(in_month_runs, PERIOD_KEYS)
        .select(*join_keys, "num_cuenta")
    )
    cheque_numbers = cheques.select(*join_keys, "num_cheque")
    return (
        join_run_facts(payments, runs)
        .transform(salted_join, transfer_accounts.dropna(subset=join_keys), join_keys)
        .transform(salted_join, cheque_numbers.dropna(), join_keys)
    )


def _format_report(
    lines: DataFrame, deposit_col: str, label_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    return lines.select(
        "report_month",
        "id_empleado",
        *_NAME_COLUMNS,
        "nombre_nomina",
        deposit_col,
        label_fn(lines.num_cuenta, lines.num_cheque).alias("bcheque"),
        payment_reference(lines.num_cuenta, lines.num_cheque).alias("refer_pago"),
        "fecha_ini",
        "fecha_fin",
        "liquido",
        "fec_pago",
    )
