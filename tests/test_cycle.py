from pathlib import Path

import pytest

from paytally import tables
from paytally.cli import JOBS, STREAMS, build_parser, main
from paytally.plans import cycle
from tests.support import (
    Stopped,
    assert_rows,
    make_daily_statement_cells,
    detail,
    make_pending_run,
    make_roster_cells,
    sheet,
    values,
)


def test_interrupted_backfill_resumes_to_expected_state(office, stop_publication):
    banked_employee = {
        "id_empleado": 1,
        "id_universo": "A",
        "id_banco": "B",
        "liquido": 70,
    }
    unbanked_employee = {"id_empleado": 2, "id_universo": "A", "liquido": 30}
    office.put(tables.CLASSES, {"id_universo": "A", "nombre_nomina": "STAFF"})
    office.put(tables.RUNS, make_pending_run(1))
    detail_rows = (
        {"fila": n, "ctrl_idx": 1, "id_empleado": n, "fec_pago": "15/1/24"}
        for n in (1, 2)
    )
    office.put(tables.DETAIL, *detail_rows)
    statement = make_daily_statement_cells(
        (1, "2024-01-16", "CLC", 100), (2, "2024-01-18", "Camara:1", -30)
    )
    office.put(
        tables.SHEETS,
        *sheet(
            "roster",
            "PLANTILLA",
            make_roster_cells(banked_employee, unbanked_employee),
            run=1,
        ),
        *sheet(
            "Dispersion/2024/01_a.xlsx", "DISPERSION", [[1, "01", 70, "PAY", "ONE"]]
        ),
        *sheet("statement", "MOVIMIENTOS", statement),
        *sheet("undated", "MOVIMIENTOS", [["EMPTY"]]),
    )
    stop_publication(5)
    with pytest.raises(Stopped):
        office.run(cycle.replay_full_cycle)
    assert (
        len(office.rows(tables.TRANSFERS)) == 1 and office.rows(tables.MOVEMENTS) == []
    )

    # Corrupt the source files on purpose: the backfill has already partitioned the input it needs.
    for table in (tables.SHEETS, tables.DETAIL):
        Path(office.data_dir, f"{table.name}.parquet").write_bytes(b"spoilt")
    assert values(office.books.read(tables.DETAIL, [1]), "fila") == [1, 2]
    period_close_df = office.run(cycle.replay_full_cycle)
    period_close_df = period_close_df.filter("runs_live = 1 AND files_loaded = 1")
    amount_columns = (
        "owed_employees",
        "transferred",
        "by_cheque",
        "unpaid",
        "linked_deposits",
    )
    assert values(period_close_df, *amount_columns) == [(100, 70, 30, 0, 100)]
    assert office.rows(tables.CHEQUES, "num_cheque", "estado") == [(1, "cobrado")]
    assert office.rows(tables.FILE_LOG, "codigoerror") == [0, 0, 725]
    report_df = office.spark.read.csv(
        office.books.output("monthly_payment_report/2024-01"), header=True
    )
    assert values(report_df, "bcheque", "n_conceptos") == [
        ("CHE", "CLC"),
        ("TRF", "CLC"),
    ]


def test_backfill_does_not_duplicate_payments_or_cheque_numbers(office):
    roster = make_roster_cells(
        {"id_empleado": 1, "liquido": 30}, {"id_empleado": 2, "liquido": 40}
    )
    # The later period was requested first, and its register has the highest cheque number.
    office.put(tables.RUNS, make_pending_run(1, "02"), make_pending_run(2, "01"))
    pay_dates = {1: {"fec_pago": "31/1/24"}, 2: {"fec_pago": "15/1/24"}}
    office.put(
        tables.DETAIL,
        *detail(
            *((run_id, n, pay_dates[run_id]) for run_id in pay_dates for n in (1, 2))
        ),
    )
    office.put(
        tables.SHEETS,
        *sheet("second", "PLANTILLA", roster, run=1),
        *sheet("first", "PLANTILLA", roster, run=2),
        *sheet(
            "early", "CHEQUES", [["TITLE"], [1, "2024-01-15", 1, 5, 5, "ONE", 30, "01"]]
        ),
        *sheet(
            "late", "CHEQUES", [["TITLE"], [1, "2024-02-02", 2, 6, 6, "TWO", 40, "02"]]
        ),
    )
    office.run(cycle.replay_full_cycle)
    cheques_df = office.books.read(tables.CHEQUES).select(
        "num_cheque", "ctrl_idx", "id_empleado"
    )
    assert_rows(cheques_df, "5 2 1", "6 1 2", "7 1 1", "8 2 2")
    assert office.rows(tables.EMPLOYEES, "added_by") == [2, 2]


def test_cli_exposes_all_jobs_and_streams():
    usage = build_parser().format_help()
    assert {"load_payroll", "learn_expected_pay"} <= set(
        JOBS
    ) and "track_cheques" in STREAMS
    assert all(name in usage for name in JOBS | STREAMS)


def test_cli_passes_options_and_writes_output(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "board")
    filters = ["--year", "2024", "--periods", "03", "04", "--state", "cancelled"]
    main(
        [
            "run_status_board",
            "--data-dir",
            sample_dir,
            "--output",
            output_path,
            *filters,
        ],
        spark,
    )
    assert set(
        values(spark.read.parquet(output_path), "anio", "quincena", "state")
    ) == {
        (2024, "03", "cancelled"),
        (2024, "04", "cancelled"),
    }
