"""Find payments whose cheques were returned or went stale, and issue replacement cheques."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, asc_nulls_last, expr

from paytally import codes
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.cheques import with_event_state
from paytally.operators.joins import lookup
from paytally.operators.ordering import number_rows
from paytally.operators.payments import IS_UNCANCELLED, with_paid_period

# Composite payment key. Cheques that share it are attempts at the same payment.
PAYMENT_KEYS = ["ctrl_idx", "id_empleado", "id_honorarios", "monto"]

# Wrap the join key in a struct so that null receipt ids compare as equal.
_PAYMENT_STRUCT_SQL = f"struct({', '.join(PAYMENT_KEYS)}) AS payment"


def find_failed_payments(
    cheques: DataFrame, events: DataFrame, runs: DataFrame, stale_before: date
) -> DataFrame:
    """Return the payments in `runs` whose uncancelled cheques are all returned or stale.

    A cheque is stale if it was neither cashed nor returned, and is dated before `stale_before`.
    The result includes each payment's pay period.
    """
    attempts = cheques.filter(f"{IS_UNCANCELLED} AND id_empleado != 0 AND monto > 0")
    is_returned = f"estado <=> '{codes.RETURNED}'"
    is_stale = f"NOT estado <=> '{codes.CASHED}' AND (fec_cheque < DATE '{stale_before}') IS TRUE"
    return (
        with_event_state(attempts.join(runs, "ctrl_idx"), events)
        .groupBy(*PAYMENT_KEYS, *PERIOD_KEYS)
        .agg(
            expr(f"every({is_returned} OR {is_stale}) AS failed"),
            expr(f"IF(any({is_returned}), 'returned', 'stale') AS reason"),
            expr("max(num_cheque) AS old_cheque"),
        )
        .filter("failed")
        .drop("failed")
    )


def number_replacements(
    failed_payments: DataFrame, transfers: DataFrame, first_number: int
) -> DataFrame:
    """Assign consecutive `num_cheque` values, or null for payments since settled by transfer."""
    transfer_keys = with_paid_period(transfers).select(
        "id_empleado", "monto", *PERIOD_KEYS
    )
    paid = (
        transfer_keys.join(failed_payments, transfer_keys.columns, "left_semi")
        .selectExpr("*", "true AS paid")
        .distinct()
    )
    # Sort unpaid rows first so that their cheque numbers have no gaps.
    sort_order = [asc_nulls_first("paid"), *map(asc_nulls_last, PAYMENT_KEYS)]
    numbered = number_rows(
        lookup(failed_payments, paid, transfer_keys.columns),
        sort_order,
        "number",
        first_number,
    )
    return numbered.selectExpr(
        *PAYMENT_KEYS, "reason", "old_cheque", "IF(paid, NULL, number) AS num_cheque"
    )


def filter_by_payments(cheques: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the cheques whose payment key appears in `payments`."""
    keyed_cheques = cheques.selectExpr("*", _PAYMENT_STRUCT_SQL)
    return keyed_cheques.join(
        payments.selectExpr(_PAYMENT_STRUCT_SQL), "payment", "left_semi"
    ).drop("payment")


def cancel_attempts(cheques: DataFrame, payments: DataFrame) -> DataFrame:
    """Return all `cheques`, marking those that match `payments` as cancelled."""
    return (
        cheques.selectExpr("*", _PAYMENT_STRUCT_SQL)
        .join(
            payments.selectExpr(_PAYMENT_STRUCT_SQL, "true AS failed"),
            "payment",
            "left",
        )
        .withColumn("estado", expr(f"IF(failed, '{codes.CANCELLED}', estado)"))
        .select(*cheques.columns)
    )


def build_replacement_cheques(reissues: DataFrame) -> DataFrame:
    """Build new cheque rows from the output of `number_replacements` with `fec_cheque` added."""
    return reissues.filter("num_cheque IS NOT NULL").selectExpr(
        *PAYMENT_KEYS, "num_cheque", "num_cheque AS num_poliza", "fec_cheque"
    )


def drop_events_before_reissue(events: DataFrame, reissues: DataFrame) -> DataFrame:
    """Drop return events for a replacement's cheque number unless dated after it was issued."""
    replacements = reissues.selectExpr("num_cheque AS issued", "fec_cheque")
    precedes_reissue = "num_cheque = issued AND (fecha_val > fec_cheque) IS NOT TRUE"
    return events.join(
        replacements, expr(f"{precedes_reissue} AND is_return"), "left_anti"
    )
