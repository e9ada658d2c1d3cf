"""Tests for reports on small datasets with hand-calculated expected results."""

import pytest

from paytally import codes, tables
from paytally.plans import reports
from tests.support import (
    JobHarness,
    assert_rows,
    cheque,
    detail,
    employee,
    make_fee,
    live,
    make_movement,
    make_pending_run,
    total,
    make_transfer,
)


@pytest.fixture
def books(office) -> JobHarness:
    office.put(tables.CLASSES, {"id_universo": "A", "nombre_nomina": "STAFF"})
    office.put(
        tables.EMPLOYEES, *map(employee, (1, 2, 3, 4)), employee(5, id_universo=None)
    )
    next_year_run = live(7, "01", codes.OFF_CYCLE) | {"anio": 2025}
    runs = [live(1, paid="2024-01-15"), live(2, "02"), live(4, "04", codes.OFF_CYCLE)]
    office.put(tables.RUNS, *runs, make_pending_run(5, "03"), next_year_run)
    return office


def test_payment_is_listed_once_per_deposit_in_same_month(books):
    books.put(
        tables.TOTALS,
        *(total(1, employee_id, 10) for employee_id in (1, 2, 5)),
        total(2, 1, 10),
    )
    books.put(
        tables.TRANSFERS,
        make_transfer(1, 1, 10),
        make_transfer(2, 2, 10, "02", real_quincena="01"),
    )
    cancelled_cheque = cheque(8, ctrl_idx=1, id_empleado=2, estado="cancelado")
    books.put(tables.CHEQUES, cheque(7, ctrl_idx=1, id_empleado=1), cancelled_cheque)
    deposit_dates = {"FIRST": "2024-01-01", "LAST": "2024-01-31", "LATE": "2024-02-01"}
    books.put(
        tables.MOVEMENTS,
        *(
            make_movement(
                1, date, concepto=description, ctrl_idx=1, nombre_nomina="STAFF "
            )
            for description, date in deposit_dates.items()
        ),
    )
    report_df = books.run(reports.payment_report_by_deposit)
    assert_rows(
        report_df.select("id_empleado", "concepto", "bcheque", "refer_pago"),
        *[
            "1 FIRST 7 01",
            "1 LAST 7 01",
            "2 FIRST REFER OK 8",
            "2 LAST REFER OK 8",
            "5 - SIN REFER -",
        ],
    )


def test_cashed_cheques_are_subtotalled_by_month(books):
    books.put(
        tables.MOVEMENTS,
        *[make_movement(1, "2024-01-15", cheque=1, codigo="875", cargo="0.25")] * 2,
        make_movement(2, "2024-01-16", cheque=1, codigo="875", abono=1235),
        *(
            make_movement(3, "2024-01-16", cheque=number, codigo="875", cargo=9)
            for number in (0, None)
        ),
        make_movement(4, "2030-01-16", cheque=1, codigo="875", cargo=9),
    )
    assert_rows(
        books.run(reports.rollup_cheques_cashed),
        "2024 1 0 875 01 .50 .00 .50",
        "2024 1 0 875 02 .00 1,235.00 -1,235.00",
        "2024 1 1 875 - .50 1,235.00 -1,234.50",
        "2024 1 2 - - .50 1,235.00 -1,234.50",
    )


def test_rollup_distinguishes_null_programme_from_subtotal(books):
    books.put(tables.CONCEPTS, {"id_concepto": 1, "nombre_concepto": "WAGE"})
    wage = {"id_concepto": 1, "valor": 10, "id_programa": "P", "id_concepto1": 9}
    books.put(
        tables.DETAIL,
        *detail((1, 1, wage), (1, 1, wage), (1, None, {"valor": 1}), (5, 1, wage)),
    )
    assert_rows(
        books.run(reports.budget_concept_rollup),
        "2024 01 earning 0 P 1 WAGE 2 1 20",
        "2024 01 earning 0 - - - 1 0 1",
        "2024 01 earning 1 P - - 2 1 20",
        "2024 01 earning 1 - - - 1 0 1",
        "2024 01 earning 2 - - - 3 1 21",
    )


def test_year_to_date_pay_combines_totals_and_fees_and_resets_each_year(books):
    books.put(
        tables.TOTALS,
        total(1, 1, 10),
        total(2, 1, None),
        total(5, 1, 99),
        total(7, 1, 3),
    )
    books.put(
        tables.FEES, make_fee(2, "01", 5) | {"percepciones": 6}, make_fee(2, "X1", 99)
    )
    assert_rows(
        books.run(reports.year_to_date_pay),
        *[
            "1 2024 01 10 0 0 10 False",
            "1 2024 02 5 6 0 15 True",
            "1 2025 01 3 0 0 3 False",
        ],
    )


def test_prorated_amounts_round_away_from_zero_and_sum_to_total(books):
    def make_earning_line(
        concept: int, amount: str, start_date: str, end_date: str
    ) -> tuple:
        return (
            2,
            1,
            {
                "id_concepto": concept,
                "valor": amount,
                "fec_inicio_p": start_date,
                "fec_fin_p": end_date,
            },
        )

    books.put(
        tables.DETAIL,
        *detail(
            make_earning_line(1, "100", "15/1/2024", "17/1/2024"),
            make_earning_line(2, "-0.01", "15/1/2024", "16/1/2024"),
            make_earning_line(1, "7", "17/1/2024", "15/1/2024"),
        ),
    )
    assert_rows(
        books.run(reports.prorate_earnings),
        *["2024 01 1 1 33.33 33.33", "2024 02 1 1 66.67 0"],
        *["2024 01 2 1 -0.01 -0.01", "2024 02 2 1 0 0"],
    )


def test_missed_period_ends_consecutive_loan_deductions(books):
    loan = {"id_tipo_prestamo": "L", "valor1": 5}
    books.put(
        tables.DETAIL,
        *detail(
            *((run, 1, loan) for run in (1, 1, 2, 5, 4)), (1, 2, loan | {"valor1": 0})
        ),
    )
    assert_rows(
        books.run(reports.loan_deduction_spells),
        "1 L - 1 2024-01-01 2024-01-31 2 15 -",
        "1 L - 2 2024-02-16 2024-02-29 1 5 1",
    )


def test_payroll_bridge_components_sum_to_total_change(books):
    previous_pay = {1: 100, 2: 50, 3: 7}
    current_pay = {1: 110, 2: None, 4: 20, 5: 1}
    books.put(
        tables.TOTALS,
        *(
            total(run, *payment)
            for run, run_pay in ((1, previous_pay), (2, current_pay))
            for payment in run_pay.items()
        ),
    )
    assert_rows(
        books.run(reports.payroll_change_bridge),
        *["2024 02 STAFF 157 20 7 10 50 130", "2024 02 - 0 1 0 0 0 1"],
    )
