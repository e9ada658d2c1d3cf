"""Determine and apply the reversals required when active runs are cancelled."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from paytally import codes
from paytally.functions.aggregates import money_sum
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.cheques import with_bank_state
from paytally.operators.joins import lookup
from paytally.operators.payments import IS_UNCANCELLED, with_paid_period
from paytally.operators.runs import run_filter_sql, filter_by_runs
from paytally.tables import MONEY_SUM

VOID_CHEQUE = "void_cheque"
RECOVERY_ACTIONS = RECOVER_CHEQUE, RECOVER_TRANSFER = (
    "recover_cheque",
    "recover_transfer",
)


def with_cheque_actions(
    cheques: DataFrame, movements: DataFrame, run_ids: Sequence[int]
) -> DataFrame:
    """Add `action` to the uncancelled cheques of the given runs: recover if cashed, else void."""
    action_sql = f"""CASE WHEN {run_filter_sql(run_ids)} AND {IS_UNCANCELLED}
        THEN IF(at_bank = '{codes.CASHED}', '{RECOVER_CHEQUE}', '{VOID_CHEQUE}') END"""
    return (
        with_bank_state(cheques, movements)
        .withColumns({"at_bank": col("estado"), "estado": col("previous_estado")})
        .select(*cheques.columns, expr(action_sql).alias("action"))
    )


def list_actions(
    runs: DataFrame,
    run_ids: Sequence[int],
    payees: DataFrame,
    movements: DataFrame,
    cheques: DataFrame,
    transfers: DataFrame,
) -> DataFrame:
    """List the actions needed to cancel `run_ids`. `payees` must cover all active `runs`."""
    run_totals = (
        filter_by_runs(payees, run_ids)
        .groupBy("ctrl_idx")
        .agg(money_sum("liquido").alias("owed"))
    )
    cancelled_runs = filter_by_runs(runs, run_ids).join(run_totals, "ctrl_idx", "left")
    cheque_actions = with_cheque_actions(
        filter_by_runs(cheques, run_ids), movements, run_ids
    ).filter("action IS NOT NULL")
    transfers_to_recover = _find_transfers_to_recover(transfers, payees, run_ids)
    return (
        _build_action_rows(
            cancelled_runs, "'cancel_run'", "NULL", "NULL", "nvl(owed, 0)"
        )
        .union(
            _build_action_rows(
                get_linked_movements(movements, run_ids),
                "'unlink_deposit'",
                "movto",
                "NULL",
                "abono",
            )
        )
        .union(
            _build_action_rows(
                cheque_actions, "action", "num_cheque", "id_empleado", "monto"
            )
        )
        .union(
            _build_action_rows(
                transfers_to_recover,
                f"'{RECOVER_TRANSFER}'",
                "id",
                "id_empleado",
                "monto",
            )
        )
    )


def get_linked_movements(movements: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    return filter_by_runs(movements, run_ids).filter("ctrl_idx != 0")


def cancel(
    registry: DataFrame, run_ids: Sequence[int], reason_code: int, now: datetime
) -> DataFrame:
    """Mark the given runs as cancelled in the registry."""
    return _update_where(
        registry,
        run_filter_sql(run_ids),
        reg_cancelado=True,
        codigoerror=reason_code,
        fin_carga=now,
    )


def unlink_deposits(movements: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    """Unlink the deposits of the given runs so that they can be linked again."""
    is_linked = f"{run_filter_sql(run_ids)} AND ctrl_idx != 0"
    return _update_where(movements, is_linked, ctrl_idx=0, nombre_nomina=None)


def void_uncashed_cheques(
    cheques: DataFrame, movements: DataFrame, run_ids: Sequence[int]
) -> DataFrame:
    """Mark the uncashed cheques of the given runs as cancelled."""
    cheque_actions = with_cheque_actions(cheques, movements, run_ids)
    return _update_where(
        cheque_actions, f"action = '{VOID_CHEQUE}'", estado=codes.CANCELLED
    ).drop("action")


def _find_transfers_to_recover(
    transfers: DataFrame, payees: DataFrame, run_ids: Sequence[int]
) -> DataFrame:
    """Return transfers that match only cancelled runs, each with the lowest matching run id."""
    join_keys = ["id_empleado", *PERIOD_KEYS, "monto"]
    cancelled_payments = (
        payees.filter("id_empleado != 0")
        .withColumnRenamed("liquido", "monto")
        .groupBy(*join_keys)
        .agg(
            expr("min(ctrl_idx) AS ctrl_idx"),
            expr(f"every({run_filter_sql(run_ids)}) AS gone"),
        )
        .filter("gone")
    )
    return lookup(with_paid_period(transfers), cancelled_payments, join_keys, "inner")


def _build_action_rows(
    df: DataFrame, action_sql: str, reference_sql: str, payee_sql: str, amount_sql: str
) -> DataFrame:
    return df.selectExpr(
        "ctrl_idx",
        f"{action_sql} AS action",
        f"bigint({reference_sql}) AS reference",
        f"bigint({payee_sql}) AS id_empleado",
        f"CAST({amount_sql} AS {MONEY_SUM}) AS amount",
    )


def _update_where(df: DataFrame, condition: str, **values: object) -> DataFrame:
    return df.withColumns(
        {
            name: when(expr(condition), lit(value)).otherwise(col(name))
            for name, value in values.items()
        }
    )
