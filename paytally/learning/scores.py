"""Evaluate models on holdout data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paytally.sources.warehouse import Replace
from paytally.tables import Table


def error_table(model_name: str) -> Table:
    """Define the table that stores the mean absolute error (MAE) of a model and its baseline."""
    columns = {"cases": "bigint", "model_error": "double", "rule_error": "double"}
    return Table(f"{model_name}_errors", columns)


def report_errors(
    table: Table, scored: DataFrame, actual: str, prediction: str, baseline: str
) -> Replace:
    """Compute MAE for the `prediction` and `baseline` SQL expressions where `actual` is known."""
    return Replace(
        table,
        scored.selectExpr(
            f"count({actual}) AS cases",
            f"avg(abs({actual} - {prediction})) AS model_error",
            f"avg(abs({actual} - {baseline})) AS rule_error",
        ),
    )
