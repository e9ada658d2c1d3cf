"""Tests for step-by-step loading of selected runs, live run repair, and cheque reissue."""

import pytest

from paytally import codes, tables
from paytally.cli import build_parser
from paytally.plans import cheque_book, payroll, repairs, reports, staff
from tests.support import (
    JobHarness,
    Stopped,
    assert_rows,
    cheque,
    make_contractor_cells,
    parse_date,
    detail,
    live,
    make_movement,
    make_pending_run,
    make_roster_cells,
    sheet,
    total,
    make_transfer,
    values,
    write_workbook,
)

SALARY = {"id_concepto": 1, "nombre_concepto": "SALARY"}


def write_payroll_to_inbox(
    office: JobHarness,
    prefix: str,
    pay_date: str,
    net_by_employee: dict[int, int],
    concept: int = 1,
) -> list[str]:
    """Write a regular run's roster and detail workbooks to the inbox and return the file names."""
    folder = office.inbox / "nomina Compuesta/Respaldos/2024"
    roster = make_roster_cells(
        *({"id_empleado": n, "liquido": net} for n, net in net_by_employee.items())
    )
    header = ["ID_EMPLEADO", "ID_CONCEPTO", "NOMBRE_CONCEPTO", "VALOR", "FEC_PAGO"]
    lines = [
        header,
        *([n, concept, "BONUS", net, pay_date] for n, net in net_by_employee.items()),
    ]
    workbooks = {f"{prefix}_staff.xlsx": roster, f"{prefix}_lines.xlsx": lines}
    for file_name, cells in workbooks.items():
        write_workbook(folder / file_name, {"Hoja1": cells})
    return list(workbooks)


def test_individual_steps_load_only_selected_run_from_inbox(office):
    contractor_runs = [
        make_pending_run(n, f"0{n - 2}", codes.CONTRACTORS) for n in (3, 4)
    ]
    office.put(
        tables.RUNS, make_pending_run(1), make_pending_run(2, "02"), *contractor_runs
    )
    write_payroll_to_inbox(office, "01", "15/1/24", {1: 10})
    write_payroll_to_inbox(office, "02_draft", "31/1/24", {9: 99})
    files = write_payroll_to_inbox(office, "02", "31/1/24", {2: 20})
    for period in ("01", "02"):
        path = office.inbox / f"nomina Honorarios/Respaldos/2024/{period}_a.xlsx"
        write_workbook(path, make_contractor_cells(period))
    inbox = str(office.inbox)
    steps = (
        staff.sync_employees,
        staff.sync_positions,
        payroll.load_totals,
        payroll.load_details,
    )
    for step in steps:
        office.run(
            step,
            year=2024,
            periods="02",
            run_type=codes.REGULAR,
            files=files,
            inbox=inbox,
        )
    office.run(payroll.load_contractors, runs=[4], inbox=inbox)

    assert office.rows(tables.EMPLOYEES, "id_empleado") == [2]
    assert office.rows(tables.TOTALS, "ctrl_idx", "key_quincena", "liquido") == [
        (2, 1, 20)
    ]
    assert office.rows(tables.EARNINGS, "ctrl_idx", "key_quincena", "valor") == [
        (2, 1, 20)
    ]
    assert office.rows(tables.DETAIL, "ctrl_idx") == [2]
    assert office.rows(tables.FEES, "ctrl_idx", "identificador") == [(4, "02")]
    assert office.rows(tables.RUN_LOG, "ctrl_idx") == [2, 2, 2, 2, 4]
    assert set(office.rows(tables.RUNS, "carga_completa", "reg_cancelado")) == {
        (False, False)
    }


def test_run_options_are_validated_and_exposed_in_cli(office):
    with pytest.raises(TypeError, match="unknown option period"):
        office.run(payroll.load_totals, period="01")
    args = build_parser().parse_args(
        "repair_runs --data-dir d --runs 3 4 --strict".split()
    )
    assert (args.runs, args.strict) == ([3, 4], True)


def test_strict_load_cancels_runs_with_unknown_concepts(office):
    concepts_by_run = {
        1: {"id_concepto": 5, "id_concepto1": 6},
        2: SALARY | {"id_concepto1": 6},
        3: SALARY,
    }
    office.put(tables.CONCEPTS, SALARY)
    office.put(tables.RUNS, *(make_pending_run(run) for run in concepts_by_run))
    office.put(
        tables.DETAIL,
        *detail(*((run, run, fields) for run, fields in concepts_by_run.items())),
    )
    rosters = (
        sheet(str(run), "PLANTILLA", make_roster_cells(run), run)
        for run in concepts_by_run
    )
    office.put(tables.SHEETS, *sum(rosters, []))
    assert_rows(
        office.run(payroll.load_payroll, strict=True), "1 708 -", "2 709 -", "3 0 -"
    )
    assert office.rows(tables.EMPLOYEES, "id_empleado") == [3]
    assert office.rows(tables.CONCEPTS, "id_concepto") == [1]


@pytest.fixture
def paid(office) -> JobHarness:
    runs = (
        live(1, paid="2024-01-15"),
        live(2, "02", paid="2024-01-31"),
        make_pending_run(3, "03"),
    )
    office.put(tables.RUNS, *runs)
    office.put(tables.CONCEPTS, SALARY)
    paid_by_transfer = total(1, 1, 70) | {"pago_trf": True, "referencia": "A"}
    office.put(tables.TOTALS, paid_by_transfer, total(1, 2, 30), total(2, 1, 70))
    # Run 5 is not registered, but a cheque references it, so a new run must not reuse its ID.
    office.put(tables.CHEQUES, *(cheque(n, ctrl_idx=n) for n in (1, 2, 5)))
    office.put(tables.MOVEMENTS, make_movement(1, "2024-01-14", abono=100, ctrl_idx=1))
    return office


def test_run_repair_is_atomic_and_idempotent(paid, stop_publication):
    def repair(files):
        run_filter = {"year": 2024, "periods": "01", "run_type": codes.REGULAR}
        return paid.run(
            repairs.repair_runs, **run_filter, files=files, inbox=str(paid.inbox)
        )

    write_payroll_to_inbox(paid, "01", "15/1/24", {1: 70, 2: 30})
    corrected_files = write_payroll_to_inbox(
        paid, "01_fixed", "16/1/24", {1: 75, 3: 20}, concept=2
    )
    stop_publication()
    with pytest.raises(Stopped):
        repair(corrected_files)
    assert paid.rows(tables.RUNS, "ctrl_idx") == [1, 2, 3]

    assert_rows(
        repair(corrected_files),
        "1 0 6 1 70 75 5",
        "1 0 6 2 30 - -30",
        "1 0 6 3 - 20 20",
    )
    state_columns = (
        "ctrl_idx",
        "quincena",
        "carga_completa",
        "reg_cancelado",
        "fec_pago",
    )
    assert_rows(
        paid.books.read(tables.RUNS).select(*state_columns),
        "1 01 True True 2024-01-15",
        "2 02 True False 2024-01-31",
        "3 03 False False -",
        "6 01 True False 2024-01-16",
    )
    assert paid.rows(
        tables.TOTALS, "ctrl_idx", "id_empleado", "pago_trf", "referencia"
    )[-2:] == [
        (6, 1, True, "A"),
        (6, 3, False, None),
    ]
    assert paid.rows(tables.EARNINGS, "ctrl_idx", "key_quincena") == [
        (6, 2002),
        (6, 2003),
    ]
    assert paid.rows(tables.CHEQUES, "num_cheque", "ctrl_idx") == [
        (1, 6),
        (2, 2),
        (5, 5),
    ]
    assert paid.rows(tables.MOVEMENTS, "ctrl_idx") == [6]
    assert paid.rows(tables.CONCEPTS, "nombre_concepto") == ["BONUS", "SALARY"]
    payslips_df = paid.run(reports.payslips, periods=["01"])
    assert values(payslips_df, "liquido", "earnings.valor") == [(20, [20]), (75, [75])]
    assert repair(corrected_files).isEmpty()
    assert paid.run(payroll.load_details).isEmpty()


def test_rejected_repairs_leave_runs_unchanged(paid):
    duplicate_date = {"fec_pago": "31/1/24"}
    unknown_concept = {"fec_pago": "31/1/24", "id_concepto1": 9}
    paid.put(tables.DETAIL, *detail((1, 1, duplicate_date), (2, 1, unknown_concept)))
    rosters = (
        sheet(str(run), "PLANTILLA", make_roster_cells(1), run) for run in (1, 2)
    )
    paid.put(tables.SHEETS, *sum(rosters, []))
    rejected_df = paid.run(repairs.repair_runs, runs=[1, 2, 3], strict=True)
    assert_rows(rejected_df, "1 721 - - - - -", "2 709 - - - - -")
    assert paid.rows(tables.RUN_LOG) == [("repair", 1, 721), ("repair", 2, 709)]
    assert {path.parts[-3] for path in paid.files()} == {tables.RUN_LOG.name}
    with pytest.raises(ValueError, match="name the runs"):
        paid.run(repairs.repair_runs, year=2024)


def test_returned_and_stale_cheques_are_reissued_once(office, stop_publication):
    def make_issued_cheque(number, payee, issue_date="2024-01-15", **overrides):
        return (
            cheque(
                number, ctrl_idx=1, id_empleado=payee, monto=10, fec_cheque=issue_date
            )
            | overrides
        )

    def reissue(**options):
        options |= {"day": parse_date("2024-02-15"), "stale_days": 30}
        return office.run(cheque_book.reissue_cheques, **options)

    office.put(tables.RUNS, live(1), make_pending_run(2, "02"))
    office.put(
        tables.CHEQUES,
        make_issued_cheque(1, 1, None),  # Returned according to the bank movements.
        make_issued_cheque(2, 2, estado=None),  # Stale by one day.
        make_issued_cheque(3, 2, "2024-02-10", estado="devuelto"),
        make_issued_cheque(
            4, 2, id_honorarios=7
        ),  # Separate payment to the same payee.
        make_issued_cheque(5, 3, "2024-01-16"),  # Not stale yet.
        make_issued_cheque(6, 4, estado="devuelto"),  # Marked as returned, but cashed.
        make_issued_cheque(7, 5),  # Paid by a late transfer.
        make_issued_cheque(8, 6, ctrl_idx=2),
        make_issued_cheque(9, 0),
    )
    codes_by_cheque = {1: "874", 6: "875", 10: "874"}
    movements = (
        make_movement(n, "2024-02-01", cheque=n, codigo=code)
        for n, code in codes_by_cheque.items()
    )
    office.put(tables.MOVEMENTS, *movements)
    office.put(tables.TRANSFERS, make_transfer(1, 5, 10, "02", real_quincena="01"))
    with pytest.raises(cheque_book.ChequeNumbersInUseError):
        reissue(first_number=9)
    stop_publication()
    with pytest.raises(Stopped):
        reissue()

    assert_rows(
        reissue(),
        "1 1 - 10 returned 1 10",
        "1 2 7 10 stale 4 11",
        "1 2 - 10 returned 3 12",
        "1 5 - 10 stale 7 -",
    )
    cheques_df = office.books.read(tables.CHEQUES)
    assert values(cheques_df.filter("estado = 'cancelado'"), "num_cheque") == [
        1,
        2,
        3,
        4,
        7,
    ]
    assert_rows(
        cheques_df.filter("num_cheque > 9").select(
            "num_poliza", "id_empleado", "fec_cheque", "estado"
        ),
        *(f"{prefix} 2024-02-15 creado" for prefix in ("10 1", "11 2", "12 2")),
    )
    # The bank's return of cheque number 10 predates the new cheque, so it must be ignored.
    assert reissue().isEmpty()
    assert (
        len(office.rows(tables.CHEQUES)) == 12
        and len(office.rows(tables.REISSUES)) == 4
    )
