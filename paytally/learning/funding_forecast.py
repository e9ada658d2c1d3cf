"""Forecast the funding each regular payroll needs in upcoming periods."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally import codes, tables
from paytally.functions.aggregates import money_sum
from paytally.learning.scores import error_table, report_errors
from paytally.operators.calendar import PERIOD_KEYS, number_periods
from paytally.operators.payments import get_employee_payrolls, join_run_facts
from paytally.operators.runs import find_live_runs
from paytally.scratch import materialize
from paytally.sources.warehouse import Replace, Warehouse

HORIZON = 2

ERRORS = error_table("funding_forecast")
FORECAST_TABLE = tables.Table(
    "funding_outlook", {"nomina": "string", "forecast": "double", "rule": "string"}
)

# Signals available for a payroll at the end of a period: its amount, its three-period rolling
# median, and the sum of the same rolling median for each of its current employees.
_SIGNALS = ("amount", "steady_amount", "steady_staff")
_WEIGHT_STEPS = 4


def forecast_payroll_funding(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backtest the latest two periods of each payroll, returning forecasts and actuals.

    The forecast is a weighted average of three signals, with weights that minimise the error over
    all earlier periods. The same weights are applied to the latest signals to forecast each of the
    next two periods, published as `funding_outlook`. The baseline repeats the last amount.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    runs = find_live_runs(warehouse.read(tables.RUNS), run_type=codes.REGULAR)
    periods = number_periods(runs.select(*PERIOD_KEYS).distinct())
    latest_period = periods.count()
    payrolls = get_employee_payrolls(
        warehouse.read(tables.EMPLOYEES), warehouse.read(tables.CLASSES)
    )
    payments = (
        join_run_facts(warehouse.read(tables.TOTALS), runs)
        .join(periods, PERIOD_KEYS)
        .join(payrolls.filter("nomina IS NOT NULL"), "id_empleado")
    )
    history = materialize(_build_signals(payments, latest_period))
    samples = history.selectExpr("*", "posexplode(next_amounts) AS (step, actual)")
    last_train_period = latest_period - HORIZON
    blend_expr = _find_best_blend(
        samples.filter(f"period_no + step < {last_train_period}")
    )
    backtest = (
        samples.filter(f"period_no = {last_train_period}")
        .selectExpr(
            "nomina",
            "period_no + step + 1 AS period_no",
            "actual",
            "amount",
            f"{blend_expr} AS forecast",
        )
        .join(periods, "period_no")
    )
    forecast = history.filter(f"period_no = {latest_period}").selectExpr(
        "nomina", f"{blend_expr} AS forecast", f"'{blend_expr}' AS rule"
    )
    warehouse.publish(
        report_errors(ERRORS, backtest, "actual", "forecast", "amount"),
        Replace(FORECAST_TABLE, forecast),
    )
    return backtest.select(*PERIOD_KEYS, "nomina", "actual", "forecast")


def _build_signals(payments: DataFrame, latest_period: int) -> DataFrame:
    """Return signals and future amounts for each payroll and every period since its first."""
    window = "OVER (PARTITION BY nomina ORDER BY period_no)"
    lead_exprs = ", ".join(
        f"lead(amount, {step + 1}) {window}" for step in range(HORIZON)
    )
    return (
        payments.groupBy("id_empleado", "nomina", "period_no")
        .agg(money_sum("liquido").alias("pay"))
        .selectExpr("*", f"{_median_of_last_three('pay', 'id_empleado')} AS steady_pay")
        .groupBy("nomina", "period_no")
        .agg(
            money_sum("pay").alias("amount"), F.expr("sum(steady_pay) AS steady_staff")
        )
        # Collect one entry per period for each payroll, then fill missing periods with 0.
        .groupBy("nomina")
        .agg(
            F.expr(f"sequence(min(period_no), {latest_period}) AS periods"),
            F.expr(
                "map_from_entries(collect_list((period_no, (amount, steady_staff)))) AS paid"
            ),
        )
        .selectExpr("nomina", "paid", "explode(periods) AS period_no")
        .selectExpr(
            "nomina",
            "period_no",
            "nvl(paid[period_no].amount, 0) AS amount",
            "nvl(paid[period_no].steady_staff, 0) AS steady_staff",
        )
        .selectExpr(
            "*",
            f"{_median_of_last_three('amount', 'nomina')} AS steady_amount",
            f"array({lead_exprs}) AS next_amounts",
        )
    )


def _median_of_last_three(column: str, partition_key: str) -> str:
    window = f"OVER (PARTITION BY {partition_key} ORDER BY period_no)"
    lag_1, lag_2 = (
        f"nvl(lag({column}, {offset}) {window}, {column})" for offset in (1, 2)
    )
    return f"greatest(least({lag_1}, {lag_2}), least(greatest({lag_1}, {lag_2}), {column}))"


def _find_best_blend(train_df: DataFrame) -> str:
    """Grid-search weights in one pass and return the blend with least absolute error, as SQL."""
    blends = [
        " + ".join(
            f"{weight / _WEIGHT_STEPS}D * {name}"
            for weight, name in zip(weights, _SIGNALS)
        )
        for weights in product(range(_WEIGHT_STEPS, -1, -1), repeat=len(_SIGNALS))
        if sum(weights) == _WEIGHT_STEPS
    ]
    candidates = [f"greatest({blend}, 0D)" for blend in blends]
    errors = train_df.selectExpr(
        *(f"nvl(sum(abs(actual - {expr})), 0)" for expr in candidates)
    ).first()
    return candidates[errors.index(min(errors))]
