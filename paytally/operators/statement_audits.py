"""Consistency checks within and across bank statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from paytally.functions.conditions import first_matching_rule
from paytally.operators.ordering import dense_block, with_earlier_max, with_neighbours
from paytally.tables import MONEY_SUM


def find_balance_breaks(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Find movements whose balance is not the previous balance in their sheet plus their amount."""
    columns = ["ruta", "hoja", "fila", "importe", "saldo"]
    movements = daily.select(*columns).unionByName(monthly.select(*columns))
    return (
        with_neighbours(
            movements,
            ["ruta", "hoja"],
            "fila",
            dense_block("fila"),
            struct("fila", "saldo"),
        )
        .selectExpr(
            "ruta",
            "hoja",
            "fila",
            "previous.fila AS previous_fila",
            f"CAST(previous.saldo + importe AS {MONEY_SUM}) AS expected",
            "saldo",
            f"CAST(saldo - previous.saldo - importe AS {MONEY_SUM}) AS difference",
        )
        .filter("difference != 0")
    )


def compare_formats(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Find numbered movements that appear in only one statement format or whose amounts differ."""
    columns = ["movto", "fecha_op", f"CAST(importe AS {MONEY_SUM}) AS amount"]
    finding = first_matching_rule(
        ("NOT in_long", "only_short"),
        ("NOT in_short", "only_long"),
        ("short_amount IS DISTINCT FROM long_amount", "amount"),
    )
    return (
        daily.selectExpr(*columns, "true AS is_short")
        .unionByName(monthly.selectExpr(*columns, "false AS is_short"))
        .filter("movto != 0")
        .groupBy("movto", "fecha_op")
        .agg(
            expr("bool_or(is_short) AS in_short"),
            expr("bool_or(NOT is_short) AS in_long"),
            expr("min(amount) FILTER (WHERE is_short) AS short_amount"),
            expr("min(amount) FILTER (WHERE NOT is_short) AS long_amount"),
        )
        .select(
            "movto", "fecha_op", finding.alias("finding"), "short_amount", "long_amount"
        )
        .filter("finding IS NOT NULL")
    )


def compute_coverage(daily: DataFrame) -> DataFrame:
    """Compute each file's date range per account and its gap from or overlap with earlier files."""
    file_ranges = (
        daily.filter("account IS NOT NULL")
        .groupBy("account", "ruta")
        .agg(
            expr("count(*) AS movements"),
            expr("min(fecha_op) AS first_day"),
            expr("max(fecha_op) AS last_day"),
        )
    )
    return (
        with_earlier_max(
            file_ranges, ["account"], ["ruta"], col("first_day"), "last_day"
        )
        .withColumn("gap_days", expr("datediff(first_day, earlier_max) - 1"))
        .drop("earlier_max")
    )
