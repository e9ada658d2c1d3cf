"""Tests for cheque audits on small datasets with hand-calculated expected results."""

from paytally import tables
from paytally.plans import cheque_book
from tests.support import (
    assert_rows,
    cheque,
    employee,
    make_fee,
    live,
    make_movement,
    total,
)

CANCELLED_STATUS = {"estado": "cancelado"}


def test_requested_ranges_count_distinct_numbers_in_use(office):
    office.put(tables.RUNS, live(1), live(2), live(3))
    office.put(tables.EMPLOYEES, employee(1), employee(2), employee(3, id_banco=""))
    office.put(
        tables.TOTALS,
        total(1, 1, 5),
        total(1, 2, 5),
        total(2, 3, 5),
        total(3, 1, 5),
        total(3, 9, 5),
    )
    office.put(
        tables.CHEQUES,
        cheque(9),
        cheque(11),
        cheque(11, ctrl_idx=3),
        cheque(12, ctrl_idx=1, **CANCELLED_STATUS),
    )
    assert_rows(
        office.run(cheque_book.check_cheque_requests, first_number=10),
        *["1 2 10 11 1 False", "3 1 12 12 0 True"],
    )


def test_returned_cheque_is_outstanding_again(office):
    issue_dates = {1: "2024-01-01", 2: "2023-12-31", 4: "2024-01-31", 8: "2024-01-10"}
    office.put(
        tables.CHEQUES,
        *(cheque(n, monto=n, fec_cheque=date) for n, date in issue_dates.items()),
    )
    events = [
        (4, "01-31", "875"),
        (4, "02-01", "874"),
        (8, "01-20", "439"),
        (8, "01-20", "438"),
    ]
    office.put(
        tables.MOVEMENTS,
        *(
            make_movement(1, f"2024-{month_day}", cheque=n, codigo=code)
            for n, month_day, code in events
        ),
        make_movement(2, "2024-02-29", cheque=1, codigo="875"),
    )
    assert_rows(
        office.run(cheque_book.outstanding_cheques).filter("month_end < '2024-03-01'"),
        *[
            "2024-01-31 0-30 2 9",
            "2024-01-31 31-90 1 2",
            "2024-02-29 0-30 1 4",
            "2024-02-29 31-90 2 10",
        ],
    )


def test_reports_each_clearing_exception_type(office):
    valid_fields = {"monto": 5, "fec_cheque": "2024-01-20"}
    office.put(
        tables.CHEQUES,
        cheque(2, **CANCELLED_STATUS),
        cheque(3, monto="5.01", fec_cheque="2024-01-21"),
        *(cheque(number, **valid_fields) for number in (4, 5, 6)),
    )
    events = [(1, 1), (2, 1), (3, 1), (4, 1), (4, 2), (5, 1), (5, 1), (6, 1), (6, 3)]
    office.put(
        tables.MOVEMENTS,
        *(
            make_movement(
                movement_id, "2024-01-20", cheque=number, codigo="875", cargo=5
            )
            for number, movement_id in events
        ),
        make_movement(2, "2024-01-20", cheque=6, codigo="874", abono=5),
    )
    assert_rows(
        office.run(cheque_book.cheque_clearing_exceptions),
        *[
            "1 unknown 1 0 5",
            "2 cancelled 1 0 5",
            "3 amount 1 0 5",
            "3 early 1 0 5",
            "4 twice 2 0 10",
        ],
    )


def test_detects_gaps_and_reused_cheque_numbers(office):
    office.put(
        tables.CHEQUES,
        *map(cheque, (1, 1, 2, 5, None, None, 10**12)),
        cheque(2, **CANCELLED_STATUS),
        cheque(3, **CANCELLED_STATUS),
    )
    assert_rows(
        office.run(cheque_book.cheque_number_gaps),
        *["reused 1 1 2", "gap 4 4 1", "gap 6 999999999999 999999999994"],
    )


def test_imported_cheque_links_to_latest_payment_as_of_issue_date(office):
    office.put(tables.RUNS, live(1), live(2), live(3))
    office.put(tables.TOTALS, total(2, 1, 5), total(2, 0, 5))
    office.put(tables.FEES, make_fee(1, 1, 5), make_fee(3, 1, 5, "2024-01-31"))
    imported_cheques = [
        (1, "01-14"),
        (1, "01-15"),
        (1, "03-01"),
        (1, "03-02"),
        (0, "01-15"),
    ]
    office.put(
        tables.CHEQUES,
        *(
            cheque(n, id_empleado=payee, monto=5, fec_cheque=f"2024-{month_day}")
            for n, (payee, month_day) in enumerate(imported_cheques)
        ),
    )
    assert_rows(
        office.run(cheque_book.link_imported_cheques).select(
            "num_cheque", "ctrl_idx", "source"
        ),
        *["0 - -", "1 2 employee", "2 3 contractor", "3 - -", "4 - -"],
    )
