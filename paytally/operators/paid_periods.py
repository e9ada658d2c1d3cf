"""Match each transfer to the payee row it paid.

For each payee, year and amount, unpaid rows form a LIFO stack: each period pushes its rows, and
its transfers then pop them. The stack height is a running sum of counts, and a transfer's stack
position identifies its row. This avoids row-by-row iteration, and the only window processes one
row per run and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, nvl

from paytally.functions.conditions import first_matching_rule
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.joins import lookup
from paytally.operators.ordering import number_rows
from paytally.operators.payments import EMPLOYEE

_MATCH_KEYS = ["id_empleado", "anio", "monto"]
# Within a period, the highest-priority row is pushed last, and transfers sort after all payee rows.
_RUNNING_WINDOW_SQL = f"""OVER (PARTITION BY {", ".join(_MATCH_KEYS)}
    ORDER BY quincena, change < 0, source = '{EMPLOYEE}', ctrl_idx DESC
    ROWS UNBOUNDED PRECEDING)"""


def assign(transfers: DataFrame, payees: DataFrame) -> DataFrame:
    """Return each transfer with the `ctrl_idx`, `source` and `paid_quincena` of the row it paid.

    In period and id order, each transfer matches an unpaid row with the same payee, year and amount
    from the latest period up to its own. Ties go to employees over contractors, then the lowest run.
    """
    numbered_transfers = number_rows(
        transfers.filter("id_empleado != 0")
        .select(*_MATCH_KEYS, "quincena", "id")
        .dropna(),
        [*_MATCH_KEYS, "quincena", "id"],
        "turn",
    )
    position_sql = "height - (turn - first_turn)"
    matches = (
        lookup(
            numbered_transfers,
            _build_payment_stacks(numbered_transfers, payees),
            [*_MATCH_KEYS, "quincena"],
            "inner",
        )
        .selectExpr(
            "id",
            f"try_element_at(filter(layers, it -> it.base < {position_sql}), -1) AS layer",
        )
        .selectExpr(
            "id", "layer.ctrl_idx", "layer.source", "layer.quincena AS paid_quincena"
        )
    )
    status = first_matching_rule(
        ("paid_quincena = quincena", "on_time"),
        ("paid_quincena < quincena", "late"),
        otherwise="unexplained",
    )
    return (
        transfers.select("id", *PERIOD_KEYS, "real_quincena")
        .join(matches, "id", "left")
        .withColumns(
            {
                "status": status,
                "conflict": expr("(paid_quincena != real_quincena) IS TRUE"),
            }
        )
    )


def backfill_paid_periods(transfers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Fill null `real_quincena` values with each transfer's assigned period."""
    return (
        transfers.join(assignments.select("id", "paid_quincena"), "id", "left")
        .withColumn("real_quincena", nvl("real_quincena", "paid_quincena"))
        .drop("paid_quincena")
    )


def _build_payment_stacks(
    numbered_transfers: DataFrame, payees: DataFrame
) -> DataFrame:
    """Compute the stack's `height` and `layers` just before each period's transfers are applied."""
    pushes = (
        payees.filter("id_empleado != 0 AND liquido IS NOT NULL")
        .withColumnRenamed("liquido", "monto")
        .groupBy(*_MATCH_KEYS, "quincena", "source", "ctrl_idx")
        .agg(expr("count(*) AS change"))
    )
    pops = numbered_transfers.groupBy(*_MATCH_KEYS, "quincena").agg(
        expr("-count(*) AS change"), expr("min(turn) AS first_turn")
    )
    # Popping an empty stack is a no-op, so subtract the running minimum balance if it is negative.
    height_sql = f"balance - least(min(balance) {_RUNNING_WINDOW_SQL}, 0)"
    layer_sql = (
        "IF(change > 0, struct(height AS base, ctrl_idx, source, quincena), NULL)"
    )
    return (
        pushes.unionByName(pops, allowMissingColumns=True)
        .selectExpr("*", f"sum(change) {_RUNNING_WINDOW_SQL} - change AS balance")
        .selectExpr("*", f"{height_sql} AS height")
        .selectExpr("*", f"collect_list({layer_sql}) {_RUNNING_WINDOW_SQL} AS layers")
        .filter("change < 0")
        .selectExpr(
            *(*_MATCH_KEYS, "quincena", "first_turn", "height"),
            "filter(layers, (it, n) -> it.base < nvl(get(layers, n + 1).base, height)) AS layers",
        )
    )
