"""Summaries with subtotals. `level` is 0 at the finest grain and increases with each rollup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, month

from paytally.functions.aggregates import money_sum
from paytally.functions.labels import format_money
from paytally.operators.calendar import PERIOD_KEYS, assign_period
from paytally.operators.details import unpivot_line_sides
from paytally.operators.joins import lookup
from paytally.operators.payments import (
    with_paid_period,
    join_run_facts,
    find_payees_without_transfer,
)
from paytally.task_sizes import estimate_task_count


def with_subtotals(
    df: DataFrame,
    group_keys: Sequence[str],
    rollup_keys: Sequence[str],
    *aggregations: Column,
) -> DataFrame:
    """Aggregate by `group_keys, ROLLUP(rollup_keys)`, without `DataFrame.rollup`'s grand total."""
    grouping_sets = [
        [*group_keys, *rollup_keys[:depth]] for depth in range(len(rollup_keys), -1, -1)
    ]
    level_sql = " + ".join(f"grouping({name})" for name in rollup_keys)
    return df.groupingSets(grouping_sets, *group_keys, *rollup_keys).agg(
        expr(f"int({level_sql}) AS level"), *aggregations
    )


def summarize_cashed_cheques(movements: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum monthly cheque debits and credits by bank code and pay period."""
    cheque_movements = (
        assign_period(movements.filter("cheque != 0"), "fecha_val", calendar)
        .filter("anio = year(fecha_val)")
        .withColumn("mes", month("fecha_val"))
    )
    return with_subtotals(
        cheque_movements,
        ["anio", "mes"],
        ["codigo", "quincena"],
        format_money(F.sum("cargo")).alias("cargo"),
        format_money(F.sum("abono")).alias("abono"),
        format_money(expr("sum(cargo) - sum(abono)")).alias("neto"),
    ).select("anio", "mes", "level", "codigo", "quincena", "cargo", "abono", "neto")


def summarize_untransferred_pay(
    pay_facts: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Sum the net pay of employees without a transfer by period and payroll."""
    untransferred = find_payees_without_transfer(pay_facts, transfers)
    return _rollup_pay_and_transfers(
        untransferred.selectExpr("*", "1 AS pairs", "0 AS monto")
    )


def compute_transfer_variance(pay_facts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Compare net pay with transfers, summed over all matching (payment, transfer) pairs.

    Net pay is therefore counted once per transfer, and a transfer once per run in the period.
    Transfers are pre-aggregated, so the pairs are never materialized. Use
    `settlement.compute_payee_settlement` to count each amount only once.
    """
    join_keys = ["id_empleado", *PERIOD_KEYS]
    transfer_totals = (
        with_paid_period(transfers)
        .groupBy(*join_keys)
        .agg(expr("count(*) AS pairs"), expr("sum(monto) AS monto"))
    )
    return _rollup_pay_and_transfers(
        lookup(pay_facts, transfer_totals, join_keys, "inner")
    )


def summarize_budget_concepts(
    detail: DataFrame, runs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Sum each period's earnings and deductions by budget programme and concept.

    Exact distinct employee counts use a bitmap with 64 ids per word, so adjacent ids share a
    group. There are still about as many groups as lines, so the lines are first repartitioned by
    period and word into fixed-size tasks, each of which fully aggregates its own words.
    """
    # A line with a null employee id sets no bit, so it can be assigned to any bitmap word.
    lines = (
        join_run_facts(detail, runs)
        .withColumn("word", expr("shiftright(nvl(id_empleado, fila), 6)"))
        .repartition(estimate_task_count(detail), *PERIOD_KEYS, "word")
    )
    unpivoted = unpivot_line_sides(
        lines, *PERIOD_KEYS, "word", "id_programa", "id_empleado"
    )
    # Explode each entry per subtotal level, since grouping sets would add another shuffle.
    entries = (
        unpivoted.filter("valor IS NOT NULL")
        .selectExpr("*", "explode(array(0, 1, 2)) AS level")
        .withColumn("id_programa", expr("IF(level < 2, id_programa, NULL)"))
        .withColumn("id_concepto", expr("IF(level < 1, id_concepto, NULL)"))
    )
    rollup_keys = ["id_programa", "id_concepto"]
    bitmap_words = entries.groupBy(
        *PERIOD_KEYS, "side", "word", "level", *rollup_keys
    ).agg(
        expr("count(*) AS entries"),
        expr("bit_or(shiftleft(1L, int(id_empleado & 63))) AS bits"),
        expr("sum(valor) AS amount"),
    )
    return (
        bitmap_words.groupBy(*PERIOD_KEYS, "side", "level", *rollup_keys)
        .agg(
            expr("sum(entries) AS entries"),
            expr("nvl(sum(bit_count(bits)), 0) AS employees"),
            money_sum("amount").alias("amount"),
        )
        .join(catalog, "id_concepto", "left")
        .select(
            *PERIOD_KEYS,
            "side",
            "level",
            "id_programa",
            "id_concepto",
            "nombre_concepto",
            "entries",
            "employees",
            "amount",
        )
    )


def _rollup_pay_and_transfers(df: DataFrame) -> DataFrame:
    return with_subtotals(
        df,
        PERIOD_KEYS,
        ["nomina"],
        expr("sum(pairs) AS payees"),
        expr("sum(liquido * pairs) AS liquido"),
        expr("sum(monto) AS monto"),
    ).select(
        *PERIOD_KEYS,
        "level",
        "nomina",
        "payees",
        format_money("liquido").alias("liquido"),
        format_money("monto").alias("monto"),
        format_money(expr("liquido - monto")).alias("diferencia"),
    )
