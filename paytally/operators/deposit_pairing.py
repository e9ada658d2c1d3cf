"""One-to-one reconciliation, in which each total and each deposit is matched at most once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from paytally.operators.deposits import (
    DAYS_EARLY,
    DAYS_LATE,
    DEPOSIT,
    IS_DEPOSIT,
    PRIORITY,
    TOTAL,
)
from paytally.operators.pairing import match_greedily
from paytally.tables import MONEY


def match_one_to_one(totals: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each total with the `movto` and `fecha_val` of its matched deposit, if any."""
    expected_deposits = totals.selectExpr(
        *TOTAL,
        f"try_cast(liquido AS {MONEY}) AS amount",
        f"fec_pago - {DAYS_EARLY} AS first_day",
        f"fec_pago + {DAYS_LATE} AS last_day",
    )
    deposits = (
        movements.filter(f"{IS_DEPOSIT} AND abono > 0 AND fecha_val IS NOT NULL")
        .select(*DEPOSIT)
        .distinct()
        .selectExpr("movto", "fecha_val AS day", "abono AS amount")
    )
    matches = match_greedily(
        expected_deposits,
        list(map(expr, PRIORITY)),
        deposits,
        [asc_nulls_last("movto")],
    )
    return matches.selectExpr(*TOTAL, "movto", "day AS fecha_val")
