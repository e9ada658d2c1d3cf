"""Infer the pay period of each bank or cheque file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from paytally.operators import sheets as layouts
from paytally.operators.calendar import PERIOD_KEYS, assign_period
from paytally.operators.cheques import extract_register_cheques, parse_register_rows
from paytally.operators.paths import parse_paths
from paytally.operators.statements import parse_daily_movements, parse_monthly_lines

_LAYOUTS = (
    layouts.TRANSFERS,
    layouts.CHEQUE_REGISTER,
    layouts.DAILY_STATEMENT,
    layouts.MONTHLY_STATEMENT,
)


def infer_file_periods(sheets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Infer each sheet's period from its path, falling back to the file's earliest date or null."""
    earliest_dates = (
        parse_daily_movements(sheets)
        .select("ruta", "fecha_op")
        .union(parse_monthly_lines(sheets).select("ruta", "fecha_op"))
        .union(
            extract_register_cheques(parse_register_rows(sheets)).select(
                "ruta", "fec_cheque"
            )
        )
        .groupBy("ruta")
        .agg(expr("min(fecha_op) AS first_day"))
    )
    content_periods = (
        assign_period(earliest_dates, "first_day", calendar)
        .groupBy("ruta")
        .agg(F.min(struct(*PERIOD_KEYS)).alias("content"))
    )
    return (
        parse_paths(
            layouts.filter_by_layout(sheets, *_LAYOUTS)
            .select("ruta", "hoja")
            .distinct()
        )
        .join(content_periods, "ruta", "left")
        .selectExpr(
            "ruta",
            "hoja",
            *(f"nvl({key}, content.{key}) AS {key}" for key in PERIOD_KEYS),
        )
    )
