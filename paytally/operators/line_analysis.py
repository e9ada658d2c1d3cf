"""Analysis of payroll detail lines: payslips, reconciliation, accruals and loan repayments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lag, least, struct

from paytally.functions.aggregates import money_sum
from paytally.functions.conditions import first_matching_rule
from paytally.functions.parsing import to_dmy_date
from paytally.functions.text import non_blank_sql
from paytally.operators.calendar import PERIOD_KEYS, number_periods
from paytally.operators.details import DEDUCTION, EARNING, unpivot_line_sides
from paytally.operators.payments import join_run_facts
from paytally.operators.totals import PAYEE_KEYS
from paytally.tables import PAY_AMOUNTS

_HAS_VALID_SPAN = "first_day <= last_day"


def build_payslips(
    totals: DataFrame, detail: DataFrame, employees: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build one payslip per totals row, with its earnings and deductions in line order."""
    item_sql = """struct(no_linea IS NULL, no_linea, fila,
        struct(no_linea, id_concepto, nombre_concepto, valor) AS item)"""
    items_template = (
        f"sort_array(collect_list({item_sql}) FILTER (WHERE side = '{{}}')).item"
    )
    # Drop lines without a totals row first, to avoid collecting arrays that no payslip uses.
    line_items = (
        unpivot_line_sides(
            detail.join(totals, PAYEE_KEYS, "left_semi"),
            *PAYEE_KEYS,
            "no_linea",
            "fila",
        )
        .filter("id_concepto IS NOT NULL OR valor IS NOT NULL")
        .drop("nombre_concepto")
        .join(catalog, "id_concepto", "left")
        .groupBy(*PAYEE_KEYS)
        .agg(
            expr(items_template.format(EARNING)).alias("earnings"),
            expr(items_template.format(DEDUCTION)).alias("deductions"),
        )
    )
    name_parts_sql = ", ".join(
        map(non_blank_sql, ("apellido_1", "apellido_2", "nombre"))
    )
    full_names = employees.selectExpr(
        "id_empleado", f"concat_ws(' ', {name_parts_sql}) AS full_name"
    )
    return (
        totals.join(full_names, "id_empleado", "left")
        .join(line_items, PAYEE_KEYS, "left")
        .selectExpr(
            *PAYEE_KEYS,
            "nvl(full_name, '') AS full_name",
            "fec_pago",
            "liquido",
            "nvl(earnings, array()) AS earnings",
            "nvl(deductions, array()) AS deductions",
        )
    )


def find_detail_totals_mismatches(totals: DataFrame, detail: DataFrame) -> DataFrame:
    """Find employees per run whose totals do not reconcile with their lines or with each other."""
    detail_totals = (
        detail.filter("id_empleado IS NOT NULL")
        .groupBy(*PAYEE_KEYS)
        .agg(
            money_sum("valor").alias("detail_earnings"),
            money_sum("valor1").alias("detail_deductions"),
        )
    )
    finding = first_matching_rule(
        ("key_quincena IS NULL", "no_totals"),
        ("detail_earnings IS NULL", "no_detail"),
        (
            "percepciones IS NULL OR deducciones IS NULL OR liquido IS NULL",
            "null_amount",
        ),
        ("percepciones != detail_earnings", "earnings"),
        ("deducciones != detail_deductions", "deductions"),
        ("liquido != percepciones - deducciones", "net"),
    )
    return (
        totals.join(detail_totals, PAYEE_KEYS, "full")
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .select(
            *PAYEE_KEYS, "finding", *PAY_AMOUNTS, "detail_earnings", "detail_deductions"
        )
    )


def build_earning_spans(detail: DataFrame, runs: DataFrame) -> DataFrame:
    """Return earnings with their pay period and date range, counting identical rows in `lines`.

    Salaries repeat, so aggregating first greatly reduces date parsing and proration work.
    """
    return (
        join_run_facts(detail.filter("valor IS NOT NULL"), runs)
        .groupBy(*PERIOD_KEYS, "id_concepto", "valor", "fec_inicio_p", "fec_fin_p")
        .agg(expr("count(*) AS lines"))
        .select(
            struct(*PERIOD_KEYS).alias("paid_in"),
            "id_concepto",
            "valor",
            "lines",
            to_dmy_date("fec_inicio_p").alias("first_day"),
            to_dmy_date("fec_fin_p").alias("last_day"),
        )
    )


def summarize_invalid_spans(spans: DataFrame) -> DataFrame:
    """Count and sum, per period, the earnings whose dates are unparseable or reversed."""
    return (
        spans.filter(f"({_HAS_VALID_SPAN}) IS NOT TRUE")
        .groupBy("paid_in.anio", "paid_in.quincena")
        .agg(expr("sum(lines) AS lines"), money_sum("valor * lines").alias("amount"))
    )


def prorate(spans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Prorate each earning across the periods it overlaps and aggregate by period and concept.

    Each share is the difference of two rounded cumulative amounts, so shares add up to the cent.
    Spans are joined to periods by month, keeping only the first shared month to avoid duplicates.
    """

    def month_index_sql(date_sql: str) -> str:
        return f"(year({date_sql}) * 12 + month({date_sql}))"

    def accrued_sql(date_sql: str) -> str:
        span_days_sql = "(datediff(last_day, first_day) + 1)"
        return (
            f"round(valor * (datediff({date_sql}, first_day) + 1) / {span_days_sql}, 2)"
        )

    period_months = calendar.filter("fecha_ini <= fecha_fin").selectExpr(
        "*",
        f"explode(sequence({month_index_sql('fecha_ini')}, {month_index_sql('fecha_fin')})) AS month",
    )
    start_sql = "greatest(first_day, fecha_ini)"
    end_sql = "least(last_day, fecha_fin)"
    share_sql = f"{accrued_sql(end_sql)} - {accrued_sql(f'{start_sql} - 1')}"
    return (
        spans.filter(_HAS_VALID_SPAN)
        .withColumns(
            {
                "since": greatest(
                    "first_day", calendar.agg(F.min("fecha_ini")).scalar()
                ),
                "until": least("last_day", calendar.agg(F.max("fecha_fin")).scalar()),
            }
        )
        .filter("since <= until")
        .selectExpr(
            "*",
            f"explode(sequence({month_index_sql('since')}, {month_index_sql('until')})) AS month",
        )
        .join(period_months, "month")
        .filter(f"{start_sql} <= {end_sql} AND month = {month_index_sql(start_sql)}")
        .selectExpr("*", f"CAST({share_sql} AS decimal(19,2)) * lines AS share")
        .groupBy(*PERIOD_KEYS, "id_concepto")
        .agg(
            expr("sum(lines) AS lines"),
            money_sum("share").alias("earned"),
            money_sum("share", where="paid_in > struct(anio, quincena)").alias(
                "paid_later"
            ),
        )
    )


def find_loan_repayment_streaks(
    detail: DataFrame, runs: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find each loan's streaks of consecutive periods with a repayment (gaps and islands).

    Lines are aggregated first, so a window partition has at most one row per calendar period.
    """
    loan_keys = ["id_empleado", "id_tipo_prestamo", "id_subtipo_prestamo"]
    loan_window = Window.partitionBy(*loan_keys).orderBy("period_no")
    repayments = detail.filter(
        "id_empleado IS NOT NULL AND id_tipo_prestamo IS NOT NULL AND valor1 > 0"
    )
    return (
        join_run_facts(repayments, runs)
        .join(number_periods(calendar), PERIOD_KEYS)
        .groupBy(*loan_keys, "period_no", "fecha_ini", "fecha_fin")
        .agg(expr("sum(valor1) AS repaid"))
        .withColumn("missed", col("period_no") - lag("period_no").over(loan_window) - 1)
        .withColumn(
            "spell", expr("count_if(missed IS DISTINCT FROM 0)").over(loan_window)
        )
        .groupBy(*loan_keys, expr("int(spell) AS spell"))
        .agg(
            expr("min_by(fecha_ini, period_no) AS first_day"),
            expr("max_by(fecha_fin, period_no) AS last_day"),
            expr("int(count(*)) AS periods"),
            money_sum("repaid").alias("repaid"),
            expr("min_by(missed, period_no) AS missed_before"),
        )
    )
