"""Shared views of amounts owed and payments made."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from paytally import codes
from paytally.functions.labels import payroll_label
from paytally.functions.parsing import to_long
from paytally.operators.calendar import PERIOD_KEYS
from paytally.tables import MONEY_SUM, PAY_AMOUNTS

EMPLOYEE, CONTRACTOR = "employee", "contractor"

IS_UNCANCELLED = f"estado IS DISTINCT FROM '{codes.CANCELLED}'"

_PAY_COLUMNS = ("ctrl_idx", "id_empleado", *PAY_AMOUNTS, "fec_pago")


def join_run_facts(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Inner join facts to the given runs, always taking the period from the run."""
    return facts.drop(*PERIOD_KEYS).join(runs, "ctrl_idx")


def conform_contractors(fees: DataFrame) -> DataFrame:
    """Add the employee columns `id_empleado` and `fec_pago` to fees. Unparseable ids become null."""
    return fees.withColumns(
        {"id_empleado": to_long("identificador"), "fec_pago": fees.fecha_pago}
    )


def union_payees(
    totals: DataFrame, fees: DataFrame, columns: Sequence[str] = _PAY_COLUMNS
) -> DataFrame:
    """Union employee and contractor rows in a common schema, tagged by `source`."""
    return totals.selectExpr(f"'{EMPLOYEE}' AS source", *columns).unionByName(
        conform_contractors(fees).selectExpr(f"'{CONTRACTOR}' AS source", *columns)
    )


def get_employee_payrolls(employees: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the payroll (`nomina`) of each employee's current class, excluding unknown classes."""
    return employees.join(classes, "id_universo").selectExpr(
        "id_empleado", "nombre_nomina AS nomina"
    )


def join_payroll_star(
    totals: DataFrame, runs: DataFrame, employees: DataFrame, classes: DataFrame
) -> DataFrame:
    """Join totals to their run and payroll label (`nomina`) for employees with a known class."""
    return (
        join_run_facts(totals, runs)
        .join(get_employee_payrolls(employees, classes), "id_empleado")
        .withColumn("nomina", payroll_label(col("run_type"), col("nomina")))
    )


def compute_payroll_totals(
    payroll_star: DataFrame, fees: DataFrame, runs: DataFrame
) -> DataFrame:
    """Sum net pay by source, run, pay date and payroll to get the amounts deposits must fund."""
    employee_pay = payroll_star.selectExpr(
        f"'{EMPLOYEE}' AS source", "ctrl_idx", "fec_pago", "nomina", "liquido"
    )
    contractor_pay = fees.join(runs, "ctrl_idx", "left_semi").selectExpr(
        f"'{CONTRACTOR}' AS source",
        "ctrl_idx",
        "fecha_pago AS fec_pago",
        "subprograma AS nomina",
        "liquido",
    )
    return (
        employee_pay.unionByName(contractor_pay)
        .groupBy("source", "ctrl_idx", "fec_pago", "nomina")
        .agg(
            expr("count(*) AS payees"),
            expr(f"CAST(sum(liquido) AS {MONEY_SUM}) AS liquido"),
        )
    )


def with_paid_period(transfers: DataFrame) -> DataFrame:
    """Set `quincena` to the period each transfer paid for, falling back to its batch period."""
    return transfers.withColumn("quincena", coalesce("real_quincena", "quincena"))


def find_payees_without_transfer(payees: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return payee rows with no transfer for the same payee and period."""
    paid_keys = (
        with_paid_period(transfers).select("id_empleado", *PERIOD_KEYS).distinct()
    )
    return payees.join(paid_keys, paid_keys.columns, "left_anti")


def payees_without_bank(payees: DataFrame, employees: DataFrame) -> DataFrame:
    """Return payee rows for employees who have no bank and are therefore paid by cheque."""
    return payees.join(employees.filter("id_banco IS NULL"), "id_empleado", "left_semi")


def filter_uncancelled(cheques: DataFrame) -> DataFrame:
    """Return cheques that are not cancelled, including those with a null status."""
    return cheques.filter(IS_UNCANCELLED)
