"""Pay trends and outliers, computed from the totals per run and payee."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from paytally.functions.aggregates import money_sum
from paytally.operators.calendar import PERIOD_KEYS, number_periods
from paytally.operators.joins import lookup
from paytally.operators.payments import EMPLOYEE, join_run_facts
from paytally.tables import MONEY, MONEY_SUM, PAY_AMOUNTS

# A payment is an outlier beyond this many median absolute deviations, given enough history.
OUTLIER_DEVIATIONS = 6
MIN_PAYMENTS = 6


def compute_year_to_date_pay(payees: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each payee's pay per period, with year-to-date totals."""
    ytd_window_sql = "OVER (PARTITION BY id_empleado, anio ORDER BY quincena ROWS UNBOUNDED PRECEDING)"
    is_employee = f"source = '{EMPLOYEE}'"
    return (
        join_run_facts(payees.filter("id_empleado IS NOT NULL"), runs)
        .groupBy("id_empleado", *PERIOD_KEYS)
        .agg(
            *(money_sum(name).alias(name) for name in PAY_AMOUNTS),
            expr(
                f"bool_or({is_employee}) AND bool_or(NOT {is_employee}) AS both_sources"
            ),
        )
        .selectExpr(
            "id_empleado",
            *PERIOD_KEYS,
            "liquido",
            *(
                f"CAST(sum({name}) {ytd_window_sql} AS {MONEY_SUM}) AS ytd_{name}"
                for name in PAY_AMOUNTS
            ),
            "both_sources",
        )
    )


def build_change_bridge(
    totals: DataFrame, runs: DataFrame, payrolls: DataFrame
) -> DataFrame:
    """Split each payroll's change between periods of `runs` into joiners, leavers, rises and cuts."""
    periods = number_periods(runs.select(*PERIOD_KEYS).distinct())
    # Emit each payment twice: as current pay in its own period and as previous pay in the next.
    current_and_previous_sql = """stack(2,
        period_no, NULL, nvl(liquido, 0),
        period_no + 1, nvl(liquido, 0), NULL
    ) AS (period_no, before, now)"""
    return (
        join_run_facts(totals, runs)
        .join(periods, PERIOD_KEYS)
        .selectExpr("id_empleado", current_and_previous_sql)
        .groupBy("id_empleado", "period_no")
        .agg(expr("sum(before) AS before"), expr("sum(now) AS now"))
        .join(periods.filter("period_no > 1"), "period_no")
        .join(payrolls, "id_empleado", "left")
        .groupBy(*PERIOD_KEYS, "nomina")
        .agg(
            money_sum("before").alias("previous_total"),
            money_sum("now", where="before IS NULL").alias("joined"),
            money_sum("before", where="now IS NULL").alias("departed"),
            money_sum("now - before", where="now > before").alias("rises"),
            money_sum("before - now", where="now < before").alias("cuts"),
            money_sum("now").alias("current_total"),
        )
    )


def compute_pay_statistics(payments: DataFrame) -> DataFrame:
    """Compute each employee's payment count, exact `median` and median absolute deviation (`mad`).

    Equal amounts are counted first, so an employee's window holds only their distinct amounts.
    All arithmetic uses decimals, whereas Spark's built-in median converts to double.
    """
    employee_window = Window.partitionBy("id_empleado")

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        running_window = employee_window.orderBy(value_col).rowsBetween(
            Window.unboundedPreceding, 0
        )
        middle_value = expr(
            f"IF(payments BETWEEN 2 * (upto - count) AND 2 * upto, {value_col}, NULL)"
        )
        return df.withColumn("upto", F.sum("count").over(running_window)).withColumn(
            output_col, F.round(avg(middle_value).over(employee_window), 2)
        )

    amount_counts = (
        payments.filter("liquido IS NOT NULL")
        .groupBy("id_empleado", "liquido")
        .count()
        .withColumn("payments", F.sum("count").over(employee_window))
    )
    return (
        amount_counts.transform(with_median, "liquido", "median")
        .withColumn("gap", expr("abs(liquido - median)"))
        .transform(with_median, "gap", "mad")
        .selectExpr(
            "id_empleado",
            "payments",
            f"CAST(median AS {MONEY}) AS median",
            f"CAST(mad AS {MONEY_SUM}) AS mad",
        )
        .distinct()
    )


def find_net_pay_outliers(payments: DataFrame) -> DataFrame:
    """Find payments deviating from the employee's median beyond both MAD and relative thresholds."""
    pay_stats = compute_pay_statistics(payments).filter(f"payments >= {MIN_PAYMENTS}")
    return (
        lookup(payments, pay_stats, ["id_empleado"], "inner")
        .filter(
            f"abs(liquido - median) > greatest({OUTLIER_DEVIATIONS} * mad, abs(median) * 0.5)"
        )
        .select("ctrl_idx", "id_empleado", "liquido", "median", "mad")
    )
