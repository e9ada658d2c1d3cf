"""Streaming jobs for payroll detail lines and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paytally import tables
from paytally.functions.aggregates import money_sum
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.details import unpivot_line_sides
from paytally.operators.payments import with_paid_period, filter_uncancelled
from paytally.operators.runs import find_live_runs
from paytally.sources.warehouse import Append, Warehouse
from paytally.streaming.runner import Feed, StreamingAggregateTable, publish_batches
from paytally.tables import MONEY, MONEY_SUM, Table

DOUBLE_PAYMENTS = Table(
    "double_payments",
    {
        "id": "bigint",
        "num_cheque": "bigint",
        "ctrl_idx": "bigint",
        "id_empleado": "bigint",
        "anio": "int",
        "quincena": "string",
        "monto": MONEY,
    },
)
CONTROL_TOTALS = StreamingAggregateTable(
    "run_control_totals",
    keys={"ctrl_idx": "bigint", "side": "string", "id_concepto": "bigint"},
    values={
        "entries": "bigint",
        "amount": MONEY_SUM,
        "first_fila": "bigint",
        "unlisted": "boolean",
    },
)

# The salt is part of the checkpointed state, so a stream cannot resume with a different value.
_NUM_SALT_BUCKETS = 8


def alert_double_payments(
    books: Warehouse, transfers: Feed, cheques: Feed
) -> DataFrame:
    """Emit one alert per transfer-cheque pair with the same employee, period and amount.

    Either side may arrive first, with unbounded delay. The `transfers` feed sets the trigger
    interval. To mitigate skew, transfers are salted and the much smaller cheque side is
    replicated, which spreads a hot join key across several tasks.
    """
    join_keys = ["id_empleado", *PERIOD_KEYS, "monto"]
    is_employee_payment = "id_empleado != 0 AND monto > 0"
    transfers_df = with_paid_period(
        transfers.read(books.spark, tables.TRANSFERS)
    ).filter(is_employee_payment)
    replicated_cheques_df = (
        filter_uncancelled(cheques.read(books.spark, tables.CHEQUES))
        .filter(f"{is_employee_payment} AND num_cheque IS NOT NULL")
        .join(find_live_runs(books.read(tables.RUNS)), "ctrl_idx")
        .select("num_cheque", "ctrl_idx", *join_keys)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1})) AS salt")
    )
    salted_transfers_df = transfers_df.selectExpr(
        "id", *join_keys, f"pmod(hash(id), {_NUM_SALT_BUCKETS}) AS salt"
    )
    publish_batches(
        salted_transfers_df.join(replicated_cheques_df, [*join_keys, "salt"]).drop(
            "salt"
        ),
        books,
        DOUBLE_PAYMENTS.name,
        lambda alerts_df, _: [Append(DOUBLE_PAYMENTS, alerts_df)],
        transfers,
    )
    return books.read(DOUBLE_PAYMENTS)


def track_control_totals(books: Warehouse, detail: Feed) -> DataFrame:
    """Maintain counts and totals by run, side and concept, flagging concepts not in the catalog."""
    catalog_df = books.read(tables.CONCEPTS).selectExpr("id_concepto", "true AS listed")
    totals_df = (
        unpivot_line_sides(detail.read(books.spark, tables.DETAIL), "ctrl_idx", "fila")
        .filter("id_concepto IS NOT NULL OR valor IS NOT NULL")
        .groupBy("ctrl_idx", "side", "id_concepto")
        .agg(
            expr("count(*) AS entries"),
            money_sum("valor").alias("amount"),
            expr("min(fila) AS first_fila"),
        )
        .join(catalog_df, "id_concepto", "left")
        .selectExpr(
            "* EXCEPT (listed)",
            "id_concepto IS NOT NULL AND listed IS NULL AS unlisted",
        )
    )
    return CONTROL_TOTALS.maintain(totals_df, books, detail)
