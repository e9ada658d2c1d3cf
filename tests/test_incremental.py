"""Incremental processing tests. Files a job should skip are corrupted, so reading them fails."""

import pytest

from paytally import codes, tables
from paytally.plans import bank, cheque_book, payroll, reports
from paytally.sources.warehouse import Append
from tests.support import (
    cheque,
    make_daily_statement_cells,
    detail,
    employee,
    live,
    make_movement,
    make_pending_run,
    make_roster_cells,
    sheet,
    total,
    make_transfer,
    values,
)


def test_statements_and_reports_prune_unrelated_months(office):
    office.put(tables.RUNS, live(1, paid="2024-01-15"))
    office.put(tables.TOTALS, total(1, 1, 70))
    office.put(tables.TRANSFERS, make_transfer(1, 1, 70), make_transfer(2, 1, 70, "09"))
    office.put(
        tables.MOVEMENTS,
        make_movement(1, "2024-01-20", abono=5),
        make_movement(2, "2024-05-01"),
    )
    statement = make_daily_statement_cells(
        (1, "2024-01-20", "KNOWN", 5), (2, "2024-01-21", "NEW", 6)
    )
    office.put(tables.SHEETS, *sheet("day", "MOVIMIENTOS", statement))
    office.books.compact(tables.MOVEMENTS, tables.TRANSFERS)
    office.spoil("edocta/*/slice=2024050", "dispersion/*/period=202409")
    assert values(office.run(bank.load_short_statement), "concepto") == ["NEW"]
    report_df = office.run(reports.monthly_payment_report, year=2024, month=1)
    assert values(report_df, "bcheque") == ["TRF"]


def test_load_prunes_staged_sheets_by_run_or_sheet_type(office):
    office.put(tables.RUNS, make_pending_run(1), make_pending_run(2, "02"))
    office.put(tables.DETAIL, *detail((1, 7, {})))
    header, *data_rows = sheet("first", "PLANTILLA", make_roster_cells(7), run=1)
    office.put(
        tables.SHEETS,
        header | {"ctrl_idx": 2},
        *data_rows,
        *sheet("second", "PLANTILLA", make_roster_cells(8), run=2),
        *sheet(
            "Dispersion/2024/01_a.xlsx", "DISPERSION", [[7, "01", 70, "PAY", "ONE"]]
        ),
        *sheet(
            "day",
            "MOVIMIENTOS",
            make_daily_statement_cells((1, "2024-01-20", "PLAIN", 5)),
        ),
        *sheet(
            "marked",
            "MOVIMIENTOS",
            make_daily_statement_cells((2, "2024-01-21", "WITH A RUN", 5)),
            run=2,
        ),
    )
    office.books.compact(tables.SHEETS)
    office.spoil("hojas/*/slice=2", "hojas/*/slice=-1")
    assert values(office.run(payroll.load_totals, runs=[1]), "id_empleado") == [7]
    office.spoil("hojas/*/slice=1")
    assert values(office.run(bank.load_short_statement), "concepto") == [
        "PLAIN",
        "WITH A RUN",
    ]


@pytest.mark.parametrize("by_date, owner", [(False, "a late"), (True, "b early")])
def test_overlapping_statements_are_deduplicated_in_path_or_date_order(
    office, by_date, owner
):
    shared_movement = (2, "2024-01-20", "BOTH", 5)
    office.put(
        tables.SHEETS,
        *sheet(
            "a late",
            "MOVIMIENTOS",
            make_daily_statement_cells(shared_movement, (3, "2024-01-21", "", 5)),
        ),
        *sheet(
            "b early",
            "MOVIMIENTOS",
            make_daily_statement_cells((1, "2024-01-02", "", 5), shared_movement),
        ),
    )
    loaded_df = office.run(bank.load_short_statement, by_date=by_date)
    assert values(loaded_df, "movto", "ruta") == [
        (1, "b early"),
        (2, owner),
        (3, "a late"),
    ]


def test_cheque_status_update_is_incremental_and_rerun_writes_nothing(office, written):
    def update_statuses():
        return values(
            office.run(cheque_book.update_cheque_status), "num_cheque", "estado"
        )

    office.put(
        tables.CHEQUES, *(cheque(n, fec_cheque=f"2024-0{n}-01") for n in (1, 2, 3))
    )
    clearing_movements = (
        make_movement(n, "2024-04-10", cheque=n, codigo="875") for n in (1, 2, 4)
    )
    office.put(tables.MOVEMENTS, *clearing_movements)
    office.books.compact(tables.MOVEMENTS)
    assert update_statuses() == [(1, "cobrado"), (2, "cobrado"), (3, "creado")]

    office.spoil("edocta/*/*")
    written.clear()
    assert update_statuses() == [(1, "cobrado"), (2, "cobrado"), (3, "creado")]
    assert written == []

    # Cheque 1 is returned after clearing. Cheque 2's late-arriving return is not its latest event.
    returns_df = office.spark.sql(
        """SELECT *, '874' AS codigo
           FROM VALUES (1, DATE '2024-05-01'), (2, DATE '2024-03-01') AS t(cheque, fecha_val)"""
    )
    imported_df = office.spark.sql("SELECT 4 AS num_cheque")
    office.books.publish(
        Append(tables.MOVEMENTS, returns_df), Append(tables.CHEQUES, imported_df)
    )
    assert update_statuses() == [
        (1, "devuelto"),
        (2, "cobrado"),
        (3, "creado"),
        (4, "cobrado"),
    ]
    assert len(office.files("t_cheques/*/slice=202402")) == 1


def test_hires_are_appended_and_terminations_rewrite_only_affected_buckets(office):
    def load_and_count_new_files(run_id: int) -> int:
        files_before = office.files("empleados/*/*")
        assert values(
            office.run(payroll.load_payroll, runs=[run_id]), "codigoerror"
        ) == [0]
        return len(office.files("empleados/*/*") - files_before)

    ids_by_run = {1: [1, 2], 2: [1, 500], 3: [7]}
    office.put(tables.EMPLOYEES, *map(employee, range(200)))
    office.put(
        tables.RUNS,
        make_pending_run(1),
        make_pending_run(2, "02"),
        make_pending_run(3, "03", codes.SEVERANCE),
    )
    office.put(
        tables.DETAIL,
        *detail(*((run_id, ids[0], {}) for run_id, ids in ids_by_run.items())),
    )
    rosters = (
        sheet(str(run_id), "PLANTILLA", make_roster_cells(*ids), run_id)
        for run_id, ids in ids_by_run.items()
    )
    office.put(tables.SHEETS, *sum(rosters, []))
    office.put(tables.TOTALS, total(9, 1, 70))
    assert [load_and_count_new_files(1), load_and_count_new_files(2)] == [0, 1]
    # New keys are derived from rows written since the previous load, not a full scan of totals.
    office.spoil("empleados_totales/*/ctrl_idx=1")
    assert load_and_count_new_files(3) == 1
    assert values(office.books.read(tables.TOTALS, [3]), "key_quincena") == [9006]
    employees_df = office.books.read(tables.EMPLOYEES)
    assert values(employees_df, "id_empleado") == [*range(200), 500]
    assert values(
        employees_df.filter("NOT activo"), "id_empleado", "terminated_by"
    ) == [(7, 3)]


def test_transfer_load_reads_only_candidate_duplicate_batches(office):
    def load_file(file_name: str) -> int:
        office.run(bank.load_transfers, files=[file_name])
        return dict(office.rows(tables.FILE_LOG, "right(ruta, 9)", "codigoerror"))[
            file_name
        ]

    periods = [f"0{n}" for n in range(1, 7)]
    office.put(tables.EMPLOYEES, employee(1))
    office.put(tables.RUNS, *(live(n, period) for n, period in enumerate(periods, 1)))
    office.put(tables.TOTALS, *(total(n, 1, 70) for n in range(1, 7)))
    office.put(
        tables.TRANSFERS,
        make_transfer(1, 1, 10),
        make_transfer(8, 1, 20, "02", ctrl_id=4),
    )
    amounts_by_file = {
        "03_a.xlsx": 30,
        "04_a.xlsx": 20,
        "01_b.xlsx": 40,
        "05_a.xlsx": 50,
        "06_a.xlsx": 60,
    }
    transfer_sheets = (
        sheet(
            f"Dispersion/2024/{file_name}",
            "DISPERSION",
            [[1, "01", amount, "PAY", "ONE"]],
        )
        for file_name, amount in amounts_by_file.items()
    )
    office.put(tables.SHEETS, *sum(transfer_sheets, []))
    office.books.compact(tables.TRANSFERS)
    assert load_file("03_a.xlsx") == 0

    # Transfers inserted outside the load job are also detected.
    manual_transfer_sql = "SELECT 20 id, 9 ctrl_id, 2024 anio, '06' quincena, 1 monto"
    office.books.publish(
        Append(tables.TRANSFERS, office.spark.sql(manual_transfer_sql))
    )
    assert load_file("06_a.xlsx") == codes.PERIOD_ALREADY_TRANSFERRED

    office.spoil(*(f"dispersion/*/period=20240{n}" for n in (1, 3, 6)))
    assert load_file("04_a.xlsx") == codes.DUPLICATE_BATCH
    office.spoil("dispersion/*/period=202402")
    assert load_file("01_b.xlsx") == codes.PERIOD_ALREADY_TRANSFERRED
    assert load_file("05_a.xlsx") == 0
    assert values(office.books.read(tables.TRANSFERS, [202405]), "id", "ctrl_id") == [
        (21, 10)
    ]
