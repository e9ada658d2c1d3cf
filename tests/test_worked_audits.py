"""Tests for audits on small datasets with hand-calculated expected results."""

from paytally import codes, tables
from paytally.plans import audits, bank
from tests.support import (
    assert_rows,
    cheque,
    make_daily_statement_cells,
    detail,
    employee,
    make_fee,
    live,
    make_movement,
    make_pending_run,
    sheet,
    make_statement_line,
    total,
    make_transfer,
)


def build_monthly_statement(path: str, header: str, *movements: tuple) -> list[dict]:
    """Build a monthly statement from (number, day of January, debit, credit, balance) tuples."""
    lines = (
        make_statement_line(
            movto=n,
            fecha_op=f"2024-01-{day:02}",
            cargo=debit,
            abono=credit,
            saldo=balance,
        )
        for n, day, debit, credit, balance in movements
    )
    return sheet(path, "TEXTO", [[header], *([line] for line in lines)])


def build_daily_statement(path: str, *movements: tuple) -> list[dict]:
    """Build a daily statement for account 01 from (number, day, amount) tuples; balances are 0."""
    rows = (
        (number, f"2024-01-{day}", "TEXT", amount) for number, day, amount in movements
    )
    return sheet(path, "MOVIMIENTOS", make_daily_statement_cells(*rows))


def test_reports_run_registry_errors(office):
    contractor_run = live(2, "01", codes.CONTRACTORS, "2024-01-15")
    cancelled_run = make_pending_run(0) | {"reg_cancelado": True}
    office.put(
        tables.RUNS,
        cancelled_run,
        live(1, paid="2024-01-15"),
        contractor_run,
        make_pending_run(3),
        make_pending_run(4, "25"),
    )
    office.put(tables.TOTALS, total(1, 1, 5))
    office.put(
        tables.DETAIL,
        *detail((3, 2, {"fec_pago": "1/1/24"}), (3, 1, {"fec_pago": "15/1/24"})),
    )
    assert_rows(
        office.run(audits.check_run_registry),
        "1 721 2",
        "2 707 -",
        "3 716 1",
        "3 721 1",
        "4 724 -",
    )


def test_reports_first_mismatch_between_totals_and_detail_lines(office):
    amounts = {
        2: (9, 2, 7),
        3: (9, None, 7),
        4: ("9.01", 3, 7),
        5: (9, 3, 7),
        6: (9, 2, 8),
        7: (9, 2, 7),
    }
    office.put(tables.RUNS, live(1))
    office.put(
        tables.TOTALS,
        *(total(1, n, 0) | dict(zip(tables.PAY_AMOUNTS, amounts[n])) for n in amounts),
    )
    office.put(
        tables.DETAIL,
        *detail(*((1, n, {"valor": 9, "valor1": 2}) for n in (None, 1, 3, 4, 5, 6, 7))),
    )
    assert_rows(
        office.run(audits.detail_totals_mismatches).drop("ctrl_idx"),
        *["1 no_totals - - - 9 2", "2 no_detail 9 2 7 - -", "3 null_amount 9 - 7 9 2"],
        *["4 earnings 9.01 3 7 9 2", "5 deductions 9 3 7 9 2", "6 net 9 2 8 9 2"],
    )


def test_outlier_must_exceed_both_thresholds(office):
    net_pay = {
        1: [100] * 5 + ["150.01"],
        2: [100] * 5 + [150],
        3: [100] * 4 + [900, None],
    }
    net_pay[4] = [70, 80, 100, "100.01", 120, 230]
    office.put(tables.RUNS, *map(live, range(6)))
    office.put(
        tables.TOTALS,
        *(total(run, n, net) for n in net_pay for run, net in enumerate(net_pay[n])),
    )
    assert_rows(
        office.run(audits.net_pay_outliers), "5 1 150.01 100 0", "5 4 230 100.01 20"
    )


def test_period_close_aggregates_sources_without_join_fanout(office):
    office.put(tables.RUNS, live(1), make_pending_run(2))
    office.put(tables.TOTALS, total(1, 1, 100), total(2, 1, 999))
    office.put(tables.FEES, *[make_fee(1, "X", 20)] * 2)
    office.put(
        tables.TRANSFERS,
        make_transfer(1, 1, 50),
        make_transfer(2, 1, 10, "02", real_quincena="01"),
    )
    imported_cheque = cheque(2, monto=3, fec_cheque="2024-01-15")
    cancelled_status = {"estado": "cancelado"}
    office.put(
        tables.CHEQUES,
        cheque(1, monto=4, ctrl_idx=1),
        imported_cheque,
        imported_cheque | cancelled_status,
    )
    office.put(
        tables.MOVEMENTS,
        make_movement(1, "2024-01-16", abono=9, ctrl_idx=1),
        make_movement(2, "2024-01-01", cargo=2),
    )
    assert_rows(
        office.run(audits.period_close).filter("quincena <= '03'"),
        *[
            "2024 01 100 40 60 7 73 9 2 0",
            "2024 02 0 0 0 0 0 0 0 9",
            "2024 03 0 0 0 0 0 0 0 0",
        ],
    )


def test_payee_settlement_assigns_each_status(office):
    office.put(tables.RUNS, live(1))
    office.put(tables.TOTALS, *(total(1, n, 10) for n in (0, 1, 3, 4, 5, 6)))
    office.put(tables.FEES, make_fee(1, "01", 5))
    transfers = [(1, 7), (1, 8), (2, 1), (4, "9.99"), (5, 10), (6, 11), (None, 1)]
    office.put(
        tables.TRANSFERS,
        *(make_transfer(n, *transfer) for n, transfer in enumerate(transfers)),
    )
    cheque_fields = {"ctrl_idx": 1, "monto": 10}
    office.put(
        tables.CHEQUES,
        cheque(1, id_empleado=5, **cheque_fields),
        cheque(2, id_empleado=3, estado="cancelado", **cheque_fields),
    )
    assert_rows(
        office.run(audits.payee_settlement).drop("anio", "quincena"),
        *["1 15 15 0 0 settled", "2 0 1 0 1 not_owed", "3 10 0 0 -10 unpaid"],
        *[
            "4 10 9.99 0 -0.01 underpaid",
            "5 10 10 10 10 paid_twice",
            "6 10 11 0 1 overpaid",
        ],
    )


def test_payments_in_termination_period_are_not_flagged(office):
    office.put(tables.RUNS, live(4, "04"))
    office.put(
        tables.EMPLOYEES,
        employee(1, activo=False, fecha_baja="2024-01-16"),
        employee(2, activo=False),
    )
    transfers = [
        make_transfer(1, 1, 1, "02"),
        make_transfer(2, 1, 2, "03"),
        make_transfer(3, 2, 4, "03"),
    ]
    office.put(
        tables.TRANSFERS, *transfers, make_transfer(4, 1, 8, "05", real_quincena="01")
    )
    office.put(tables.CHEQUES, cheque(1, ctrl_idx=4, id_empleado=1))
    assert_rows(
        office.run(audits.payments_after_termination),
        "1 2024-01-16 1 1 2 2024-02-01 2024-02-16",
    )


def test_detects_transfer_account_changes(office):
    office.put(tables.EMPLOYEES, employee(1, num_cuenta=" 7"))
    transfers = [
        (1, "7"),
        (1, "7 "),
        (1, "07"),
        (1, "7"),
        (2, "07"),
        (0, "07"),
        (0, "8"),
    ]
    office.put(
        tables.TRANSFERS,
        *(
            make_transfer(n, payee, 1, num_cuenta=account)
            for n, (payee, account) in enumerate(transfers)
        ),
    )
    assert_rows(
        office.run(audits.transfer_account_changes),
        "2 1 07 7 True False 1",
        "3 1 7 07 False True 0",
    )


def test_detects_duplicate_batches_by_four_control_totals(office):
    office.put(tables.EMPLOYEES, employee(1), employee(2, activo=False))
    transfers = [
        (1, 1, "A"),
        (1, 2, "a"),
        (2, 1, "A"),
        (2, None, "A"),
        (3, 9, "A"),
        (3, 9, "A"),
    ]
    office.put(
        tables.TRANSFERS,
        *(
            make_transfer(n, payee, 5, ctrl_id=batch_id, nota_desc=note)
            for n, (batch_id, payee, note) in enumerate(transfers)
        ),
    )
    assert_rows(
        office.run(bank.transfer_control_totals),
        *["1 1 5 1 5 2 - False", "2 1 5 1 5 1 1 False", "3 0 0 2 10 1 - True"],
    )


def test_balance_break_requires_both_balances_and_amount(office):
    lines = [
        (1, 1, "", 5, 100),
        (2, 1, 10, "", "90.01"),
        (3, 1, "?", "", 7),
        (4, 1, "", 1, 8),
    ]
    office.put(
        tables.SHEETS,
        *build_monthly_statement("m", "", *lines, (5, 1, 1, "", ""), (6, 1, 1, "", 0)),
    )
    assert_rows(
        office.run(audits.statement_balance_breaks), "m TEXTO 3 2 90 90.01 0.01"
    )


def test_statement_formats_are_compared_by_movement_number_and_date(office):
    office.put(
        tables.SHEETS,
        *build_daily_statement(
            "d", (1, 1, -5), (1, 1, 9), (2, 1, 3), (3, 1, 4), (0, 1, 1)
        ),
        *build_monthly_statement(
            "m", "", (1, 1, 5, "", 0), (2, 2, "", 3, 0), (3, 1, "?", 4, 0)
        ),
    )
    assert_rows(
        office.run(audits.compare_statement_formats),
        *[
            "2 2024-01-01 only_short 3 -",
            "2 2024-01-02 only_long - 3",
            "3 2024-01-01 amount 4 -",
        ],
    )


def test_coverage_gaps_use_latest_end_date_of_preceding_files(office):
    day_ranges = {"a": (1, 10), "b": (2, 3), "c": (11, 12), "d": (15, 15)}
    office.put(
        tables.SHEETS,
        *(
            row
            for path in day_ranges
            for row in build_daily_statement(
                path, *((1, day, 1) for day in day_ranges[path])
            )
        ),
    )
    assert_rows(
        office.run(audits.statement_coverage).select("ruta", "gap_days"),
        "a -",
        "b -9",
        "c 0",
        "d 2",
    )


def test_daily_balance_uses_sheet_with_most_movements(office):
    lines = [
        (1, 1, "", 5, 100),
        (2, 1, 30, "?", ""),
        (3, 2, "", 4, 75),
        (4, 4, 1, "", ""),
    ]
    office.put(
        tables.SHEETS,
        *build_monthly_statement("m", "BANK CUENTA: 01 ", *lines),
        *build_daily_statement("z", (1, 1, 5), (3, 2, 4), (5, 3, -70), (5, 3, "?")),
        *build_monthly_statement("nameless", "", *lines * 2),
    )
    assert_rows(
        office.run(audits.account_daily_balances),
        "01 2024-01-01 m 2 - 5 30 70 -",
        "01 2024-01-02 m 1 70 4 0 75 1",
        "01 2024-01-03 z 2 75 0 70 0 -5",
        "01 2024-01-04 m 1 0 0 1 - -",
    )
