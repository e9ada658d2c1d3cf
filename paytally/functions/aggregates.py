"""Aggregates that support partial aggregation before the shuffle, keeping skewed keys cheap."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from paytally.tables import MONEY_SUM


def money_sum(amount_expr: str, where: str | None = None) -> Column:
    """Return the exact sum of a SQL expression over rows matching `where`, or 0 if none match."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return expr(f"CAST(coalesce(sum({amount_expr}){filter_clause}, 0) AS {MONEY_SUM})")


def first_row(columns: Iterable[str], order_by: Iterable[str]) -> Column:
    """Return a struct of `columns` from the first row sorted by `order_by`, nulls first."""
    return expr(f"min_by(struct({', '.join(columns)}), struct({', '.join(order_by)}))")


def nulls_last(*columns: str) -> list[str]:
    """Build sort keys for `first_row` that put nulls last."""
    return [key for column in columns for key in (f"{column} IS NULL", column)]
