"""Streaming jobs for bank statements and movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from paytally import codes, tables
from paytally.functions.aggregates import money_sum
from paytally.operators import cheques, deposits, statements
from paytally.operators.sheets import DAILY_STATEMENT, filter_by_layout
from paytally.plans.reconciliation import totals_to_fund
from paytally.scratch import materialize
from paytally.sources.warehouse import Append, Change, Replace, Warehouse
from paytally.streaming.runner import Feed, StreamingAggregateTable, publish_batches
from paytally.tables import MONEY, MONEY_SUM, Table

_PAYROLL_TOTAL_COLUMNS = {
    "source": "string",
    "ctrl_idx": "bigint",
    "fec_pago": "date",
    "nomina": "string",
    "liquido": MONEY_SUM,
}

ACCOUNT_MOVEMENTS = Table(
    "account_movements",
    {
        "account": "string",
        "fecha_op": "date",
        "fecha_val": "date",
        "movto": "bigint",
        "concepto": "string",
        "importe": MONEY,
    },
)
REFUSED_STATEMENTS = Table(
    "refused_statements", {"ruta": "string", "codigoerror": "int"}
)
DEPOSIT_LINKS = Table(
    "deposit_links",
    {"movto": "bigint", "fecha_val": "date", "abono": MONEY, **_PAYROLL_TOTAL_COLUMNS},
)
FUNDING_BOARD = Table(
    "funding_board",
    {
        **_PAYROLL_TOTAL_COLUMNS,
        "deposits": "bigint",
        "received": MONEY_SUM,
        "last_deposit": "date",
    },
)
CHEQUE_STATES = StreamingAggregateTable(
    "cheque_states",
    keys={"num_cheque": "bigint"},
    values={
        "estado": "string",
        "last_date": "date",
        "cashings": "bigint",
        "returns": "bigint",
    },
)
WEEKLY_CASH_FLOW = StreamingAggregateTable(
    "weekly_cash_flow",
    keys={"week_start": "date", "codigo": "string"},
    values={
        "movements": "bigint",
        "cargo": MONEY_SUM,
        "abono": MONEY_SUM,
        "neto": MONEY_SUM,
    },
)


def ingest_statements(books: Warehouse, sheets: Feed) -> DataFrame:
    """Ingest overlapping daily statements, deduplicating movements and logging malformed files.

    All rows of a statement must arrive in one file. Parsing them requires the header, so each
    micro-batch is parsed independently and deduplicated against the stored movements in its date
    range.
    """

    def build_changes(batch_df: DataFrame, _: int) -> list[Change]:
        files_df = materialize(statements.validate_daily_statements(batch_df))
        movements_df = statements.parse_daily_movements(batch_df, files_df)
        incoming_df = materialize(
            movements_df.select(*ACCOUNT_MOVEMENTS.columns).distinct()
        )
        min_date, max_date = incoming_df.agg(
            F.min("fecha_op"), F.max("fecha_op")
        ).first()
        existing_df = books.read(ACCOUNT_MOVEMENTS).filter(
            col("fecha_op").between(min_date, max_date)
        )
        rejected_df = files_df.filter(f"codigoerror != {codes.ACCEPTED}").select(
            "ruta", "codigoerror"
        )
        return [
            Append(ACCOUNT_MOVEMENTS, incoming_df.subtract(existing_df)),
            Append(REFUSED_STATEMENTS, rejected_df),
        ]

    stream_df = filter_by_layout(
        sheets.read(books.spark, tables.SHEETS), DAILY_STATEMENT
    )
    publish_batches(stream_df, books, ACCOUNT_MOVEMENTS.name, build_changes, sheets)
    return books.read(ACCOUNT_MOVEMENTS)


def track_cheques(books: Warehouse, movements: Feed) -> DataFrame:
    """Maintain each cheque's state from its latest event, even if events arrive out of order."""
    states_df = (
        cheques.extract_cheque_events(movements.read(books.spark, tables.MOVEMENTS))
        .select("num_cheque", "fecha_val", "movto", "codigo", "is_return")
        .distinct()
        .groupBy("num_cheque")
        .agg(
            cheques.latest_event_agg().alias("event"),
            expr("count_if(NOT is_return) AS cashings"),
            expr("count_if(is_return) AS returns"),
        )
        .withColumns(
            {
                "estado": cheques.derive_state_from_event("event"),
                "last_date": col("event.fecha_val"),
            }
        )
        .drop("event")
    )
    return CHEQUE_STATES.maintain(states_df, books, movements)


def track_cash_flow(books: Warehouse, movements: Feed) -> DataFrame:
    """Maintain debit and credit totals by week and bank code.

    A late-arriving movement updates the week it is dated in.
    """
    weekly_totals_df = (
        movements.read(books.spark, tables.MOVEMENTS)
        .select("fecha_op", "fecha_val", "movto", "codigo", "cargo", "abono", "saldo")
        .distinct()
        .groupBy(
            expr("trunc(nvl(fecha_val, fecha_op), 'week') AS week_start"), "codigo"
        )
        .agg(
            expr("count(*) AS movements"),
            money_sum("cargo").alias("cargo"),
            money_sum("abono").alias("abono"),
        )
        .withColumn("neto", expr("abono - cargo"))
    )
    return WEEKLY_CASH_FLOW.maintain(weekly_totals_df, books, movements)


def track_funding(books: Warehouse, movements: Feed) -> DataFrame:
    """Link each incoming deposit to a payroll at most once and maintain funding totals per payroll.

    Payroll totals are snapshotted when the stream starts.
    """
    amounts_due_df = materialize(deposits.amounts_due(totals_to_fund(books)))
    deposits_df = deposits.unlinked_deposits(
        movements.read(books.spark, tables.MOVEMENTS)
    ).distinct()

    def build_changes(batch_df: DataFrame, _: int) -> list[Change]:
        links_df = (
            deposits.join_fitting(batch_df, amounts_due_df)
            .groupBy(*deposits.DEPOSIT)
            .agg(deposits.first_total().alias("claim"))
            .select(*deposits.DEPOSIT, "claim.*")
        )
        written_links = books.write(Append(DEPOSIT_LINKS, links_df))
        funding_totals_df = (
            written_links.rows.selectExpr(
                *_PAYROLL_TOTAL_COLUMNS,
                "1 AS deposits",
                "abono AS received",
                "fecha_val AS last_deposit",
            )
            .unionByName(books.read(FUNDING_BOARD))
            .groupBy(*_PAYROLL_TOTAL_COLUMNS)
            .agg(
                expr("sum(deposits) AS deposits"),
                expr("sum(received) AS received"),
                expr("max(last_deposit) AS last_deposit"),
            )
        )
        return [written_links, Replace(FUNDING_BOARD, funding_totals_df)]

    publish_batches(deposits_df, books, DEPOSIT_LINKS.name, build_changes, movements)
    return books.read(FUNDING_BOARD)
