"""Check that every job expressible in plain SQL exactly matches its reference query.

Query plans must also be free of Cartesian products, nested loop joins and Python UDFs.
"""

import re
from pathlib import Path

import pytest

from paytally.plans import (
    audits,
    audits_sql,
    bank,
    bank_sql,
    cheque_book,
    cheque_book_sql,
    intake,
    intake_sql,
    payroll,
    payroll_sql,
    reports,
    reports_sql,
    staff,
    staff_sql,
)
from tests.damage import corrupt_tables
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    audits.account_daily_balances: audits_sql.DAILY_BALANCES,
    audits.check_run_registry: audits_sql.REGISTRY_FAULTS,
    audits.compare_statement_formats: audits_sql.FORMAT_DIFFERENCES,
    audits.detail_totals_mismatches: audits_sql.TOTALS_MISMATCHES,
    audits.linked_identity_groups: audits_sql.IDENTITY_GROUPS,
    audits.match_transfer_names: audits_sql.NAME_MATCHES,
    audits.net_pay_outliers: audits_sql.PAY_OUTLIERS,
    audits.payee_settlement: audits_sql.SETTLEMENT,
    audits.payments_after_termination: audits_sql.PAYMENTS_TO_LEAVERS,
    audits.period_close: audits_sql.PERIOD_CLOSE,
    audits.run_status_board: audits_sql.STATUS_BOARD,
    audits.statement_balance_breaks: audits_sql.BALANCE_BREAKS,
    audits.statement_coverage: audits_sql.STATEMENT_COVERAGE,
    audits.transfer_account_changes: audits_sql.ACCOUNT_CHANGES,
    bank.load_bank_files: bank_sql.FILE_OUTCOMES,
    bank.load_long_statement: bank_sql.NEW_MONTHLY_MOVEMENTS,
    bank.load_short_statement: bank_sql.NEW_DAILY_MOVEMENTS,
    bank.load_transfers: bank_sql.NEW_TRANSFERS,
    bank.mark_paid_by_transfer: bank_sql.TRANSFER_MARKS,
    bank.reconcile_incoming_statements: bank_sql.INCOMING_DEPOSIT_LINKS,
    bank.transfer_control_totals: bank_sql.CONTROL_TOTALS,
    cheque_book.check_cheque_requests: cheque_book_sql.CHEQUE_REQUESTS,
    cheque_book.cheque_clearing_exceptions: cheque_book_sql.CLEARING_EXCEPTIONS,
    cheque_book.cheque_number_gaps: cheque_book_sql.NUMBER_GAPS,
    cheque_book.clean_cheque_listings: cheque_book_sql.LISTED_PAYEES,
    cheque_book.import_cheques: cheque_book_sql.IMPORTED_CHEQUES,
    cheque_book.issue_cheques: cheque_book_sql.CHEQUES_FOR_UNBANKED,
    cheque_book.issue_cheques_untransferred: cheque_book_sql.CHEQUES_FOR_UNTRANSFERRED,
    cheque_book.link_imported_cheques: cheque_book_sql.IMPORTED_CHEQUE_LINKS,
    cheque_book.outstanding_cheques: cheque_book_sql.OUTSTANDING_CHEQUES,
    cheque_book.reissue_cheques: cheque_book_sql.REISSUED_CHEQUES,
    cheque_book.update_cheque_status: cheque_book_sql.CHEQUE_STATES,
    intake.check_roster_ids: intake_sql.ROSTER_ID_VIOLATIONS,
    intake.check_sheet_layouts: intake_sql.LAYOUT_VIOLATIONS,
    intake.drop_empty_columns: intake_sql.EMPTY_COLUMNS,
    intake.find_period_files: intake_sql.PERIOD_FILES,
    intake.quarantine_unreadable_cells: intake_sql.UNREADABLE_CELLS,
    payroll.describe_off_cycle_runs: payroll_sql.OFF_CYCLE_DESCRIPTIONS,
    payroll.load_contractors: payroll_sql.NEW_FEES,
    payroll.load_details: payroll_sql.EARNINGS_AND_DEDUCTIONS,
    payroll.load_details_strict: payroll_sql.STRICT_OUTCOMES,
    payroll.load_totals: payroll_sql.NEW_TOTALS,
    payroll.upsert_concepts: payroll_sql.NEXT_CATALOG,
    reports.budget_concept_rollup: reports_sql.BUDGET_CONCEPTS,
    reports.contractor_report: reports_sql.CONTRACTOR_LISTING,
    reports.loan_deduction_spells: reports_sql.LOAN_SPELLS,
    reports.monthly_payment_report: reports_sql.MONTHLY_PAYMENTS,
    reports.payment_report_by_deposit: reports_sql.PAYMENTS_BY_DEPOSIT,
    reports.payroll_change_bridge: reports_sql.CHANGE_BRIDGE,
    reports.payslips: reports_sql.PAYSLIPS,
    reports.prorate_earnings: reports_sql.PRORATED_EARNINGS,
    reports.rollup_cheques_cashed: reports_sql.CHEQUES_CASHED,
    reports.rollup_not_transferred: reports_sql.NOT_TRANSFERRED,
    reports.rollup_transfer_variance: reports_sql.TRANSFER_VARIANCE,
    reports.year_to_date_pay: reports_sql.YEAR_TO_DATE,
    staff.absent_employees: staff_sql.ABSENT_EMPLOYEES,
    staff.apply_roster_changes: staff_sql.UPDATED_MASTER,
    staff.employees_as_of: staff_sql.HEADCOUNTS,
    staff.insert_employees: staff_sql.MASTER_WITH_HIRES,
    staff.position_history: staff_sql.POSITION_HISTORY,
    staff.staff_directory: staff_sql.DIRECTORY,
    staff.sync_employees: staff_sql.PERSONAL_CHANGES,
    staff.sync_positions: staff_sql.POSITION_CHANGES,
    staff.terminate_employees: staff_sql.TERMINATIONS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def damaged_dir(sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("damaged")
    corrupt_tables(Path(sample_dir), output_dir)
    return str(output_dir)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, written, capsys, job):
    result_df = job(spark, sample_dir)
    assert_matches_sql(result_df, SQL_BY_JOB[job], sample_dir)
    for df in (*written, result_df):
        df.explain()
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )


@parametrize_jobs
def test_matches_sql_on_corrupted_tables_with_many_blocks(
    spark, damaged_dir, many_blocks, job
):
    assert_matches_sql(job(spark, damaged_dir), SQL_BY_JOB[job], damaged_dir)
