"""Read-only audits of runs, payments and statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paytally import codes, tables
from paytally.operators import (
    balances,
    identity,
    line_analysis,
    pay_analysis,
    runs,
    settlement,
    statement_audits,
)
from paytally.operators.payments import union_payees
from paytally.operators.sheets import DAILY_STATEMENT, STATEMENT_LAYOUTS
from paytally.operators.statements import (
    parse_daily_movements,
    parse_monthly_lines,
    extract_monthly_movements,
)
from paytally.plans.bookkeeping import read_staged_sheets
from paytally.sources.warehouse import Warehouse


def check_run_registry(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Audit uncancelled runs for unknown periods, duplicates, reused pay dates and missing totals."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return runs.check_run_registry(
        runs.find_runs(warehouse.read(tables.RUNS)),
        warehouse.read(tables.CALENDAR),
        _read_payees(warehouse),
        warehouse.read(tables.DETAIL),
    )


def run_status_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int | None = None,
    periods: Sequence[str] | None = None,
    run_type: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Report each run's state and stored rows, including rows left by failed loads."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return runs.run_status_board(
        runs.find_runs(warehouse.read(tables.RUNS), state, year, periods, run_type),
        warehouse.read(tables.TOTALS),
        warehouse.read(tables.FEES),
        warehouse.read(tables.DETAIL),
        warehouse.read(tables.CHEQUES),
    )


def detail_totals_mismatches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find employees whose stored totals are inconsistent with their detail lines or each other."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    live_runs = _read_live_runs(warehouse)
    return line_analysis.find_detail_totals_mismatches(
        warehouse.read(tables.TOTALS).join(live_runs, "ctrl_idx", "left_semi"),
        warehouse.read(tables.DETAIL).join(live_runs, "ctrl_idx", "left_semi"),
    )


def net_pay_outliers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flag regular payments that are outliers relative to the employee's typical net pay."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    regular_runs = runs.find_live_runs(
        warehouse.read(tables.RUNS), run_type=codes.REGULAR
    )
    payments = warehouse.read(tables.TOTALS).join(regular_runs, "ctrl_idx", "left_semi")
    return pay_analysis.find_net_pay_outliers(payments)


def period_close(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile each period's pay owed against transfers, cheques, deposits and bank movements."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return settlement.compute_period_close(
        warehouse.read(tables.CALENDAR),
        _read_live_runs(warehouse),
        warehouse.read(tables.TOTALS),
        warehouse.read(tables.FEES),
        warehouse.read(tables.TRANSFERS),
        warehouse.read(tables.CHEQUES),
        warehouse.read(tables.MOVEMENTS),
    )


def payee_settlement(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile pay per payee and period: unpaid, underpaid, overpaid or paid by both methods."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return settlement.compute_payee_settlement(
        _read_payees(warehouse),
        warehouse.read(tables.TRANSFERS),
        warehouse.read(tables.CHEQUES),
        _read_live_runs(warehouse),
    )


def payments_after_termination(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find payments to former employees for periods that began after their termination date."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return settlement.find_payments_after_termination(
        warehouse.read(tables.EMPLOYEES),
        warehouse.read(tables.TRANSFERS),
        warehouse.read(tables.CHEQUES),
        _read_live_runs(warehouse),
        warehouse.read(tables.CALENDAR),
    )


def transfer_account_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flag transfers where the payee's account changed, with indicators of payment diversion."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return settlement.find_account_changes(
        warehouse.read(tables.TRANSFERS), warehouse.read(tables.EMPLOYEES)
    )


def match_transfer_names(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Suggest an employee for each transfer with an unknown id using fuzzy name matching."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return identity.match_transfer_names(
        warehouse.read(tables.TRANSFERS),
        warehouse.read(tables.EMPLOYEES),
        warehouse.read(tables.FEES),
    )


def linked_identity_groups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group employees by shared identity key or account to detect duplicate and ghost employees."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    return identity.find_identity_groups(
        warehouse.read(tables.EMPLOYEES), warehouse.read(tables.TRANSFERS)
    )


def statement_balance_breaks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find missing, duplicate or corrupt statement lines by checking the running balance."""
    return statement_audits.find_balance_breaks(
        *_read_statement_movements(Warehouse(spark, data_dir, store_dir))
    )


def compare_statement_formats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the movements that differ between daily and monthly statements."""
    return statement_audits.compare_formats(
        *_read_statement_movements(Warehouse(spark, data_dir, store_dir))
    )


def statement_coverage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report each daily statement's date range per account, with gaps and overlaps."""
    sheets = read_staged_sheets(Warehouse(spark, data_dir, store_dir), DAILY_STATEMENT)
    return statement_audits.compute_coverage(parse_daily_movements(sheets))


def account_daily_balances(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report each account's daily balance and any difference not explained by its movements."""
    sheets = read_staged_sheets(
        Warehouse(spark, data_dir, store_dir), *STATEMENT_LAYOUTS
    )
    return balances.compute_daily_balances(balances.extract_account_movements(sheets))


def _read_live_runs(warehouse: Warehouse) -> DataFrame:
    return runs.find_live_runs(warehouse.read(tables.RUNS))


def _read_payees(warehouse: Warehouse) -> DataFrame:
    return union_payees(warehouse.read(tables.TOTALS), warehouse.read(tables.FEES))


def _read_statement_movements(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    sheets = read_staged_sheets(warehouse, *STATEMENT_LAYOUTS)
    return parse_daily_movements(sheets), extract_monthly_movements(
        parse_monthly_lines(sheets)
    )
