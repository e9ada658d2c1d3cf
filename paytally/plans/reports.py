"""Reports for the payroll office and the ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally import codes, tables
from paytally.operators import (
    line_analysis,
    pay_analysis,
    payment_reports,
    payments,
    rollups,
)
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.ordering import sort_nulls_last
from paytally.operators.runs import find_live_runs, filter_by_runs, collect_run_ids
from paytally.scratch import materialize
from paytally.slicing import PeriodPartitioning
from paytally.sources.csv_reports import write_monthly_csv
from paytally.sources.warehouse import Append, Replace, Warehouse


def monthly_payment_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Report each month's payees with their payment method and funding deposits.

    Each month is also published as CSV, overwriting its previous report. Its folder is registered
    as the output `monthly_payment_report/<yyyy-mm>`.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    runs, ids, months = _get_report_scope(
        warehouse, "monthly_payment_report", year, month
    )
    contractor_payments = payment_reports.build_contractor_payments(
        filter_by_runs(warehouse.read(tables.FEES), ids)
    )
    payees = _read_employee_payments(warehouse, ids).unionByName(contractor_payments)
    payment_sources = _read_payment_sources(warehouse, runs, ids, months)
    report = payment_reports.build_monthly_payment_report(
        payees, runs, *payment_sources
    )
    return _publish_months(warehouse, "monthly_payment_report", report, months)


def payment_report_by_deposit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Like `monthly_payment_report`, but for employees only and with one row per deposit."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    runs, ids, months = _get_report_scope(
        warehouse, "payment_report_by_deposit", year, month
    )
    payees = _read_employee_payments(warehouse, ids)
    payment_sources = _read_payment_sources(warehouse, runs, ids, months)
    report = payment_reports.build_payment_report_by_deposit(
        payees, runs, *payment_sources
    )
    return _publish_months(warehouse, "payment_report_by_deposit", report, months)


def contractor_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """List contractor fees sorted by period and name, with amounts formatted for printing."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    runs = find_live_runs(warehouse.read(tables.RUNS), year, periods, codes.CONTRACTORS)
    report = payment_reports.build_contractor_report(warehouse.read(tables.FEES), runs)
    return sort_nulls_last(report, *PERIOD_KEYS, "nombre_empleado")


def rollup_cheques_cashed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    month: int | None = None,
) -> DataFrame:
    """Sum cheque debits and credits per month, bank code and pay period, with subtotals."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    movements = warehouse.read(tables.MOVEMENTS)
    if month is not None:
        movements = movements.filter(F.month("fecha_val") == month)
    return rollups.summarize_cashed_cheques(movements, warehouse.read(tables.CALENDAR))


def rollup_not_transferred(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """Sum net pay with no matching transfer, per period and payroll, with subtotals last."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    report = rollups.summarize_untransferred_pay(
        _read_payroll_star(warehouse, year, periods),
        _read_transfers_for_year(warehouse, year),
    )
    return sort_nulls_last(report, *PERIOD_KEYS, "level", "nomina")


def rollup_transfer_variance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """Compare net pay to the amounts transferred, per period and payroll, with subtotals last."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    report = rollups.compute_transfer_variance(
        _read_payroll_star(warehouse, year, periods),
        _read_transfers_for_year(warehouse, year),
    )
    return sort_nulls_last(report, *PERIOD_KEYS, "level", "nomina")


def budget_concept_rollup(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """Sum earnings and deductions per period, budget programme and concept, for the ledger."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    runs = find_live_runs(warehouse.read(tables.RUNS), year, periods)
    detail = filter_by_runs(warehouse.read(tables.DETAIL), collect_run_ids(runs))
    return rollups.summarize_budget_concepts(
        detail, runs, warehouse.read(tables.CONCEPTS)
    )


def payslips(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
    periods: Sequence[str] | None = None,
    run_type: str | None = None,
) -> DataFrame:
    """Publish and return one payslip per employee and live run, overwriting only those runs."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    run_ids = collect_run_ids(
        find_live_runs(warehouse.read(tables.RUNS), year, periods, run_type)
    )
    payslips_df = line_analysis.build_payslips(
        filter_by_runs(warehouse.read(tables.TOTALS), run_ids),
        filter_by_runs(warehouse.read(tables.DETAIL), run_ids),
        warehouse.read(tables.EMPLOYEES),
        warehouse.read(tables.CONCEPTS),
    )
    written = warehouse.publish(Append(tables.PAYSLIPS, payslips_df, run_ids))
    return written[tables.PAYSLIPS].select(*payslips_df.columns)


def year_to_date_pay(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
) -> DataFrame:
    """Compute each payee's year-to-date earnings, deductions and net pay across all live runs."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    payees = payments.union_payees(
        warehouse.read(tables.TOTALS), warehouse.read(tables.FEES)
    )
    return pay_analysis.compute_year_to_date_pay(
        payees, find_live_runs(warehouse.read(tables.RUNS), year)
    )


def prorate_earnings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Prorate earnings across the periods in which they were earned, exact to the cent.

    Lines without a valid date range are excluded and summed in the `undated_earnings` table.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    runs = find_live_runs(warehouse.read(tables.RUNS))
    spans = materialize(
        line_analysis.build_earning_spans(warehouse.read(tables.DETAIL), runs)
    )
    warehouse.publish(
        Replace(tables.UNDATED_EARNINGS, line_analysis.summarize_invalid_spans(spans))
    )
    return line_analysis.prorate(spans, warehouse.read(tables.CALENDAR))


def loan_deduction_spells(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group each loan's repayments into streaks of consecutive periods and count missed periods."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    runs = find_live_runs(warehouse.read(tables.RUNS))
    return line_analysis.find_loan_repayment_streaks(
        warehouse.read(tables.DETAIL), runs, warehouse.read(tables.CALENDAR)
    )


def payroll_change_bridge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Break down each period's change in regular net pay into joiners, leavers, rises and cuts."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return pay_analysis.build_change_bridge(
        warehouse.read(tables.TOTALS),
        find_live_runs(warehouse.read(tables.RUNS), run_type=codes.REGULAR),
        payments.get_employee_payrolls(
            warehouse.read(tables.EMPLOYEES), warehouse.read(tables.CLASSES)
        ),
    )


def _read_payroll_star(
    warehouse: Warehouse, year: int | None, periods: Sequence[str] | None
) -> DataFrame:
    runs = find_live_runs(warehouse.read(tables.RUNS), year, periods)
    totals = filter_by_runs(warehouse.read(tables.TOTALS), collect_run_ids(runs))
    return payments.join_payroll_star(
        totals, runs, warehouse.read(tables.EMPLOYEES), warehouse.read(tables.CLASSES)
    )


def _read_transfers_for_year(warehouse: Warehouse, year: int | None) -> DataFrame:
    """Read transfers for the whole year, since a period may have been paid in a later batch."""
    return warehouse.read(
        tables.TRANSFERS, None if year is None else PeriodPartitioning.of_year(year)
    )


def _get_report_scope(
    warehouse: Warehouse, name: str, year: int | None, month: int | None
) -> tuple[DataFrame, list[int], list[date]]:
    """Return the runs to report, their ids, and the months to publish.

    An explicitly requested or previously published month is included even if it has no runs left.
    """
    live_runs = find_live_runs(warehouse.read(tables.RUNS))
    calendar = warehouse.read(tables.CALENDAR)
    runs = materialize(
        payment_reports.get_runs_by_month(live_runs, calendar, year, month)
    )
    month_by_run = dict(runs.select("ctrl_idx", "report_month").collect())
    published_months = (
        date.fromisoformat(f"{output}-01") for output in warehouse.outputs_below(name)
    )
    months = {
        month_start
        for month_start in published_months
        if year in (None, month_start.year) and month in (None, month_start.month)
    }
    months.update([date(year, month, 1)] if year and month else month_by_run.values())
    return runs, list(month_by_run), sorted(months)


def _read_employee_payments(warehouse: Warehouse, ids: list[int]) -> DataFrame:
    totals = filter_by_runs(warehouse.read(tables.TOTALS), ids)
    return payment_reports.build_employee_payments(
        totals, warehouse.read(tables.EMPLOYEES), warehouse.read(tables.CLASSES)
    )


def _read_payment_sources(
    warehouse: Warehouse, runs: DataFrame, ids: list[int], months: list[date]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the runs' transfers (by period), cheques and deposits (through the following month)."""
    partitions = months and tables.MOVEMENTS.slicing.between(
        months[0], months[-1] + timedelta(days=31)
    )
    return (
        warehouse.read(tables.TRANSFERS, tables.TRANSFERS.slicing.of(runs)),
        filter_by_runs(warehouse.read(tables.CHEQUES), ids),
        filter_by_runs(warehouse.read(tables.MOVEMENTS, partitions), ids),
    )


def _publish_months(
    warehouse: Warehouse, name: str, report: DataFrame, months: list[date]
) -> DataFrame:
    report = materialize(report)
    folders = write_monthly_csv(
        report, warehouse.new_output(name), months, payment_reports.REPORT_ORDER
    )
    warehouse.publish(
        outputs={f"{name}/{month:%Y-%m}": folder for month, folder in folders.items()}
    )
    return report
