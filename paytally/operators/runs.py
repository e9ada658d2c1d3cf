"""Run registry queries and checks. A run is one payroll load; only rows of live runs count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from paytally import codes
from paytally.functions.aggregates import first_row, money_sum, nulls_last
from paytally.functions.conditions import explode_matching_rules
from paytally.functions.parsing import to_pay_date
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.payments import filter_uncancelled
from paytally.tables import MONEY_SUM

LIVE = "live"
PENDING = "pending"
CANCELLED = "cancelled"

_STATE_PREDICATES = {
    CANCELLED: "reg_cancelado",
    LIVE: "carga_completa AND NOT reg_cancelado",
    PENDING: "NOT carga_completa AND NOT reg_cancelado",
}


def find_runs(
    registry: DataFrame,
    state: str | None = None,
    year: int | None = None,
    periods: Sequence[str] | str | None = None,
    run_type: str | None = None,
) -> DataFrame:
    """Return id, period, `run_type`, `run_pay_date` and `state` for runs matching all filters."""
    if state is not None:
        if state not in _STATE_PREDICATES:
            raise ValueError(
                f"state must be one of {', '.join(_STATE_PREDICATES)}, not {state!r}"
            )
        registry = registry.filter(_STATE_PREDICATES[state])
    if year is not None:
        registry = registry.filter(col("anio") == year)
    if periods is not None:
        period_list = [periods] if isinstance(periods, str) else list(periods)
        registry = registry.filter(col("quincena").isin(period_list))
    if run_type is not None:
        registry = registry.filter(col("nombre_nomina") == run_type)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _STATE_PREDICATES.items()
    )
    return registry.selectExpr(
        "ctrl_idx",
        *PERIOD_KEYS,
        "nombre_nomina AS run_type",
        "fec_pago AS run_pay_date",
        f"CASE {when_clauses} END AS state",
    )


def find_live_runs(
    registry: DataFrame,
    year: int | None = None,
    periods: Sequence[str] | str | None = None,
    run_type: str | None = None,
) -> DataFrame:
    """Return the complete, uncancelled runs that match all given filters."""
    return find_runs(registry, LIVE, year, periods, run_type)


def collect_run_ids(runs: DataFrame) -> list[int]:
    """Collect sorted run ids to the driver. There are only a few runs per half-month period."""
    return sorted(row.ctrl_idx for row in runs.select("ctrl_idx").collect())


def filter_by_runs(df: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    """Filter by run id. Unlike a join, the predicate can be pushed down to skip other runs."""
    return df.filter(run_filter_sql(run_ids))


def run_filter_sql(run_ids: Sequence[int]) -> str:
    return (
        f"ctrl_idx IN ({', '.join(f'{run_id:d}L' for run_id in run_ids)})"
        if run_ids
        else "false"
    )


def check_run_registry(
    runs: DataFrame, calendar: DataFrame, payees: DataFrame, detail: DataFrame
) -> DataFrame:
    """Return one row per uncancelled run and error, with the lowest conflicting run id, if any."""
    runs = runs.filter(col("state") != CANCELLED)
    pending_runs = runs.filter(col("state") == PENDING)
    requested_dates = (
        detail.filter("id_empleado IS NOT NULL")
        .join(pending_runs, "ctrl_idx", "left_semi")
        .groupBy("ctrl_idx")
        .agg(first_row(["fec_pago"], ["id_empleado", "fila"]).alias("line"))
        .select("ctrl_idx", to_pay_date("line.fec_pago").alias("requested_date"))
    )
    # Keep the two lowest run ids per pay date, since the lowest may be the run being checked.
    runs_by_pay_date = (
        runs.filter(col("state") == LIVE)
        .groupBy(col("run_pay_date").alias("pay_date"))
        .agg(expr("slice(sort_array(collect_list(ctrl_idx)), 1, 2) AS holders"))
    )
    first_run_id = F.min("ctrl_idx").over(Window.partitionBy(*PERIOD_KEYS, "run_type"))
    error_codes = explode_matching_rules(
        ("in_calendar IS NULL", codes.UNKNOWN_PERIOD),
        ("first_request < ctrl_idx", codes.DUPLICATE_RUN),
        (
            f"run_type != '{codes.CONTRACTORS}' AND holder IS NOT NULL",
            codes.REUSED_PAY_DATE,
        ),
        (f"state = '{LIVE}' AND has_payees IS NULL", codes.RUN_WITHOUT_TOTALS),
    )
    return (
        runs.withColumn("first_request", first_run_id)
        .join(
            calendar.selectExpr(*PERIOD_KEYS, "true AS in_calendar"),
            PERIOD_KEYS,
            "left",
        )
        .join(
            payees.selectExpr("ctrl_idx", "true AS has_payees").distinct(),
            "ctrl_idx",
            "left",
        )
        .join(requested_dates, "ctrl_idx", "left")
        .selectExpr(
            "*", f"IF(state = '{LIVE}', run_pay_date, requested_date) AS pay_date"
        )
        .join(runs_by_pay_date, "pay_date", "left")
        .selectExpr("*", "get(array_remove(holders, ctrl_idx), 0) AS holder")
        .withColumn("codigoerror", error_codes)
        .selectExpr(
            "ctrl_idx",
            "codigoerror",
            f"""CASE codigoerror WHEN {codes.DUPLICATE_RUN} THEN first_request
                WHEN {codes.REUSED_PAY_DATE} THEN holder END AS other_ctrl_idx""",
        )
    )


def run_status_board(
    runs: DataFrame,
    totals: DataFrame,
    fees: DataFrame,
    detail: DataFrame,
    cheques: DataFrame,
) -> DataFrame:
    """Summarize each run's row counts and net pay, with the pay date of its lowest payee id."""
    employee_stats = totals.groupBy("ctrl_idx").agg(
        expr("count(*) AS employee_rows"),
        money_sum("liquido").alias("employee_pay"),
        first_row(["fec_pago"], ["id_empleado", "key_quincena"]).alias("employee"),
    )
    contractor_stats = fees.groupBy("ctrl_idx").agg(
        expr("count(*) AS contractor_rows"),
        money_sum("liquido").alias("contractor_pay"),
        first_row(["fecha_pago"], nulls_last("identificador", "fecha_pago")).alias(
            "contractor"
        ),
    )
    line_counts = detail.groupBy("ctrl_idx").agg(expr("count(*) AS detail_rows"))
    cheque_counts = (
        filter_uncancelled(cheques).groupBy("ctrl_idx").agg(expr("count(*) AS cheques"))
    )
    for stats in (employee_stats, contractor_stats, line_counts, cheque_counts):
        runs = runs.join(stats, "ctrl_idx", "left")
    return runs.selectExpr(
        "ctrl_idx",
        *PERIOD_KEYS,
        "run_type AS nombre_nomina",
        "state",
        "nvl(employee_rows, 0) + nvl(contractor_rows, 0) AS payee_rows",
        f"CAST(nvl(employee_pay, 0) + nvl(contractor_pay, 0) AS {MONEY_SUM}) AS liquido",
        "nvl(detail_rows, 0) AS detail_rows",
        "nvl(cheques, 0) AS cheques",
        "IF(employee IS NULL, contractor.fecha_pago, employee.fec_pago) AS pay_date",
    )
