"""Compute daily balances per bank account from overlapping statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag

from paytally.functions.aggregates import first_row, money_sum
from paytally.functions.text import non_blank_sql
from paytally.operators.joins import lookup
from paytally.operators.sheets import MONTHLY_STATEMENT, filter_by_layout
from paytally.operators.statements import (
    ACCOUNT_TAG,
    parse_daily_movements,
    parse_monthly_lines,
)
from paytally.scratch import materialize
from paytally.tables import MONEY_SUM

_ACCOUNT_DAY_KEYS = ["account", "fecha_op"]
_SHEET_DAY_KEYS = [*_ACCOUNT_DAY_KEYS, "ruta", "hoja"]


def extract_account_movements(sheets: DataFrame) -> DataFrame:
    """Extract movements with their `account` and signed `amount` from both statement formats.

    In a monthly statement, the account is the text after the first account tag, provided that the
    tag precedes all movements. Movements without an account are dropped.
    """
    monthly_movements = parse_monthly_lines(sheets).filter("fecha_op IS NOT NULL")
    account_sql = (
        f"substr(first.line, instr(first.line, '{ACCOUNT_TAG}') + {len(ACCOUNT_TAG)})"
    )
    file_accounts = (
        filter_by_layout(sheets, MONTHLY_STATEMENT)
        .selectExpr("ruta", "fila", "get(celdas, 0) AS line")
        .filter(col("line").contains(ACCOUNT_TAG))
        .groupBy("ruta")
        .agg(expr("min(struct(fila, line)) AS first"))
        .join(
            monthly_movements.groupBy("ruta").agg(expr("min(fila) AS first_movement")),
            "ruta",
        )
        .filter("first.fila < first_movement")
        .selectExpr("ruta", f"{non_blank_sql(account_sql)} AS account")
    )
    columns = [*_SHEET_DAY_KEYS, "fila", "saldo"]
    return (
        lookup(monthly_movements, file_accounts, ["ruta"], "inner")
        .selectExpr(*columns, "nvl(abono, 0) - nvl(cargo, 0) AS amount")
        .unionByName(
            parse_daily_movements(sheets).selectExpr(
                *columns, "nvl(importe, 0) AS amount"
            )
        )
        .filter("account IS NOT NULL")
    )


def compute_daily_balances(movements: DataFrame) -> DataFrame:
    """Compute balances per account and day, using the sheet with the most movements that day.

    `closing` is the last printed balance plus any later movements that day, and `opening` is the
    previous day's closing. `unexplained` is the difference that the movements do not account for.
    """
    movements = materialize(movements)
    summary_columns = ["ruta", "hoja", "movements", "credits", "debits", "printed"]
    daily_totals = materialize(
        movements.groupBy(*_SHEET_DAY_KEYS)
        .agg(
            expr("count(*) AS movements"),
            money_sum("amount", where="amount > 0").alias("credits"),
            money_sum("-amount", where="amount < 0").alias("debits"),
            expr(
                "max(struct(fila, saldo)) FILTER (WHERE saldo IS NOT NULL) AS printed"
            ),
        )
        .groupBy(*_ACCOUNT_DAY_KEYS)
        .agg(
            first_row(summary_columns, ["-movements", "ruta", "hoja"]).alias("fullest")
        )
        .select(*_ACCOUNT_DAY_KEYS, "fullest.*")
    )
    trailing_totals = (
        lookup(
            movements.filter("saldo IS NULL"), daily_totals, _SHEET_DAY_KEYS, "inner"
        )
        .filter("fila > printed.fila")
        .groupBy(*_ACCOUNT_DAY_KEYS)
        .agg(money_sum("amount").alias("later"))
    )
    return (
        daily_totals.join(trailing_totals, _ACCOUNT_DAY_KEYS, "left")
        .withColumn(
            "closing", expr(f"CAST(printed.saldo + nvl(later, 0) AS {MONEY_SUM})")
        )
        .withColumn(
            "opening",
            lag("closing").over(Window.partitionBy("account").orderBy("fecha_op")),
        )
        .selectExpr(
            *(
                *_ACCOUNT_DAY_KEYS,
                "ruta",
                "movements",
                "opening",
                "credits",
                "debits",
                "closing",
            ),
            f"CAST(closing - opening - credits + debits AS {MONEY_SUM}) AS unexplained",
        )
    )
