"""Reconcile amounts owed with amounts paid.

Sources are unioned and aggregated in one pass to avoid double counting from join fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paytally.functions.aggregates import money_sum
from paytally.functions.conditions import first_matching_rule
from paytally.operators.calendar import PERIOD_KEYS, assign_period
from paytally.operators.deposits import IS_UNLINKED
from paytally.operators.joins import lookup
from paytally.operators.ordering import with_neighbours, with_range_blocks
from paytally.operators.payments import (
    with_paid_period,
    join_run_facts,
    filter_uncancelled,
)
from paytally.tables import MONEY_SUM


def compute_payee_settlement(
    payees: DataFrame, transfers: DataFrame, cheques: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute owed, transfer and cheque totals, the difference and a status per period and payee."""
    group_keys = [*PERIOD_KEYS, "id_empleado"]
    sources = {
        "owed": (join_run_facts(payees, runs), "liquido"),
        **_get_payment_sources(transfers, cheques, runs),
    }
    status = first_matching_rule(
        ("difference = 0", "settled"),
        ("NOT is_payee", "not_owed"),
        ("transferred = 0 AND by_cheque = 0 AND owed > 0", "unpaid"),
        ("difference < 0", "underpaid"),
        ("transferred > 0 AND by_cheque > 0", "paid_twice"),
        otherwise="overpaid",
    )
    return (
        _union_sources(sources, group_keys)
        .filter("id_empleado != 0")
        .groupBy(*group_keys)
        .agg(*_sum_by_kind(sources), expr("bool_or(kind = 'owed') AS is_payee"))
        .selectExpr(
            "*", f"CAST(transferred + by_cheque - owed AS {MONEY_SUM}) AS difference"
        )
        .withColumn("status", status)
        .drop("is_payee")
    )


def compute_period_close(
    calendar: DataFrame,
    runs: DataFrame,
    totals: DataFrame,
    fees: DataFrame,
    transfers: DataFrame,
    cheques: DataFrame,
    movements: DataFrame,
) -> DataFrame:
    """Sum net pay owed, transfers, cheques, linked deposits and bank movements per period."""
    uncancelled_cheques = filter_uncancelled(cheques)
    imported_cheques = assign_period(
        uncancelled_cheques.filter("ctrl_idx IS NULL"), "fec_cheque", calendar
    )
    issued_cheques = join_run_facts(uncancelled_cheques, runs)
    period_movements = assign_period(movements, "fecha_val", calendar)
    sources = {
        "owed_employees": (join_run_facts(totals, runs), "liquido"),
        "owed_contractors": (join_run_facts(fees, runs), "liquido"),
        "transferred": (with_paid_period(transfers), "monto"),
        "by_cheque": (
            issued_cheques.unionByName(imported_cheques, allowMissingColumns=True),
            "monto",
        ),
        "linked_deposits": (
            join_run_facts(movements.filter(f"NOT {IS_UNLINKED}"), runs),
            "abono",
        ),
        "bank_debits": (period_movements, "cargo"),
        "bank_credits": (period_movements, "abono"),
    }
    # Pre-aggregate by kind so each row updates one sum, then pivot only the small result.
    totals_by_kind = (
        _union_sources(sources, PERIOD_KEYS)
        .groupBy(*PERIOD_KEYS, "kind")
        .agg(expr("sum(amount) AS amount"))
    )
    period_totals = totals_by_kind.groupBy(*PERIOD_KEYS).agg(*_sum_by_kind(sources))
    unpaid_sql = "owed_employees + owed_contractors - transferred - by_cheque"
    return (
        calendar.join(period_totals, PERIOD_KEYS, "left")
        .withColumns({kind: expr(f"nvl({kind}, 0)") for kind in sources})
        .selectExpr(
            *PERIOD_KEYS,
            "owed_employees",
            "owed_contractors",
            "transferred",
            "by_cheque",
            f"CAST({unpaid_sql} AS {MONEY_SUM}) AS unpaid",
            "linked_deposits",
            "bank_debits",
            "bank_credits",
        )
    )


def find_payments_after_termination(
    employees: DataFrame,
    transfers: DataFrame,
    cheques: DataFrame,
    runs: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Summarize payments to former employees for periods starting after their termination date."""
    former_employees = employees.filter("NOT activo").select(
        "id_empleado", "fecha_baja"
    )
    return (
        _union_sources(
            _get_payment_sources(transfers, cheques, runs),
            [*PERIOD_KEYS, "id_empleado"],
        )
        .groupBy("id_empleado", *PERIOD_KEYS, "kind")
        .agg(expr("count(*) AS payments"), expr("sum(amount) AS amount"))
        .join(former_employees, "id_empleado")
        .join(calendar, PERIOD_KEYS)
        .filter("fecha_ini > fecha_baja")
        .groupBy("id_empleado", "fecha_baja")
        .agg(
            expr("sum(IF(kind = 'transferred', payments, 0)) AS transfers"),
            expr("sum(IF(kind = 'by_cheque', payments, 0)) AS cheques"),
            money_sum("amount").alias("amount"),
            expr("min(fecha_ini) AS first_period_start"),
            expr("max(fecha_ini) AS last_period_start"),
        )
    )


def find_account_changes(transfers: DataFrame, employees: DataFrame) -> DataFrame:
    """Return transfers where the payee's account changed, with payroll diversion indicators."""
    history = with_range_blocks(
        transfers.filter("id_empleado != 0").select("id", "id_empleado", "num_cuenta"),
        ["id_empleado", "id"],
    )
    changes = with_neighbours(
        history, ["id_empleado"], "id", history.block, "num_cuenta"
    ).filter("num_cuenta != previous")
    payees_per_account = history.groupBy("num_cuenta").agg(
        expr("count(DISTINCT id_empleado) AS payees")
    )
    master_accounts = employees.selectExpr(
        "id_empleado", "num_cuenta AS master_account"
    )
    return (
        lookup(changes, payees_per_account, ["num_cuenta"])
        .join(master_accounts, "id_empleado", "left")
        .selectExpr(
            "id",
            "id_empleado",
            "num_cuenta",
            "previous AS previous_cuenta",
            "next <=> previous AS reverted",
            "master_account <=> num_cuenta AS matches_master",
            "payees - 1 AS other_payees",
        )
    )


# Maps each source kind to its DataFrame and the name of its amount column.
Sources = Mapping[str, tuple[DataFrame, str]]


def _get_payment_sources(
    transfers: DataFrame, cheques: DataFrame, runs: DataFrame
) -> Sources:
    return {
        "transferred": (with_paid_period(transfers), "monto"),
        "by_cheque": (join_run_facts(filter_uncancelled(cheques), runs), "monto"),
    }


def _union_sources(sources: Sources, keys: Sequence[str]) -> DataFrame:
    source_dfs = (
        df.selectExpr(*keys, f"'{kind}' AS kind", f"{amount_column} AS amount")
        for kind, (df, amount_column) in sources.items()
    )
    return reduce(DataFrame.unionByName, source_dfs)


def _sum_by_kind(sources: Sources) -> list:
    return [
        money_sum("amount", where=f"kind = '{kind}'").alias(kind) for kind in sources
    ]
