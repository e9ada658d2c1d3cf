"""Tests that every inbox file is read or reported, and that loads touch only the data they need."""

import re

import pytest

from paytally import codes, tables
from paytally.plans import bank, cheque_book, payroll, reports, requests, staff
from paytally.sources import workbooks
from paytally.sources.inbox import read_inbox
from tests.support import (
    JobHarness,
    assert_rows,
    cheque,
    make_contractor_cells,
    make_daily_statement_cells,
    employee,
    live,
    make_movement,
    make_pending_run,
    make_statement_line,
    total,
    values,
    write_workbook,
)

# Synthetic file content, deliberately corrupt.
INVALID_ZIP_BYTES = b"not a zip archive"
EMPLOYEE_LISTING_ROWS = [
    ["BANNER"],
    [],
    [],
    [],
    ["NO", "NOMBRE DEL EMPLEADO"],
    [1, "ANA"],
    [2, "EL JEFE"],
]


@pytest.fixture
def paying(office) -> JobHarness:
    office.put(tables.EMPLOYEES, employee(1), employee(2))
    office.put(tables.RUNS, live(1), live(2, "02"))
    office.put(tables.TOTALS, total(1, 1, 70), total(2, 1, 80), total(2, 2, 90))
    office.inbox.mkdir()
    return office


def drop(office: JobHarness, name: str, content: bytes | list) -> None:
    path = office.inbox / name
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, bytes):
        path.write_bytes(content)
    else:
        write_workbook(path, {"Sheet1": content})


def run(office: JobHarness, job, **options):
    return office.run(job, inbox=str(office.inbox), **options)


def test_every_file_is_read_or_reported_as_unreadable(office):
    for name in ("UP.XLSX", "odd [1]*.xlsx", "_old/a.xlsx", "_old.xlsx", "legacy.xls"):
        drop(office, name, [["cell"]])
    for name in ("empty.xlsx", "EstadosCuenta/empty.txt"):
        drop(office, name, b"")
    for name in ("corrupt.xlsx", "EstadosCuenta/MONTH.TXT", "EstadosCuenta/_month.txt"):
        drop(office, name, INVALID_ZIP_BYTES)
    scan = read_inbox(office.spark, str(office.inbox))
    readable = values(scan.sheets, "ruta")
    unreadable = values(scan.unreadable, "ruta")
    assert readable == [
        "EstadosCuenta/MONTH.TXT",
        "UP.XLSX",
        "_old/a.xlsx",
        "odd [1]*.xlsx",
    ]
    assert len(unreadable) == 6 and sorted(readable + unreadable) == values(
        scan.files, "ruta"
    )


@pytest.mark.parametrize(
    "name, content", [("01_b.xlsx", b""), ("01_b.xls", INVALID_ZIP_BYTES)]
)
def test_run_with_corrupt_file_stays_pending(office, name, content):
    office.put(tables.RUNS, make_pending_run(1, "01", codes.CONTRACTORS))
    folder = "nomina Honorarios/Respaldos/2024"
    write_workbook(office.inbox / folder / "01_a.xlsx", make_contractor_cells(1))
    drop(office, f"{folder}/{name}", content)
    assert run(office, payroll.load_payroll).isEmpty()
    assert office.rows(tables.RUNS, "carga_completa", "reg_cancelado") == [
        (False, False)
    ]
    assert office.rows(tables.WARNINGS, "ruta", "codigoerror") == [
        (f"{folder}/{name}", 700)
    ]


def test_corrupt_transfer_file_blocks_its_period_until_repaired(paying):
    drop(paying, "Dispersion/2024/01_a.xlsx", [[1, "A", 70, "PAY", "ONE"]])
    drop(paying, "Dispersion/2024/02_a.XLSX", [[1, "A", 80, "PAY", "ONE"]])
    drop(paying, "Dispersion/2024/02_b.xlsx", INVALID_ZIP_BYTES)
    outcomes_df = run(paying, bank.load_bank_files, load_type=codes.TRANSFER_FILE)
    assert values(outcomes_df, "right(ruta, 9)", "codigoerror") == [
        ("01_a.xlsx", 0),
        ("02_b.xlsx", 700),
    ]

    drop(paying, "Dispersion/2024/02_b.xlsx", [[2, "B", 90, "PAY", "TWO"]])
    assert values(run(paying, bank.load_transfers), "monto") == [80, 90]


def test_load_transfers_accepts_any_filename_with_explicit_periods(paying):
    drop(paying, "late.xlsx", [[1, "A", 70, "PAY", "ONE"]])
    run(
        paying,
        bank.load_transfers,
        files=["late.xlsx"],
        year=2024,
        period="02",
        paid_period="01",
    )
    assert paying.rows(tables.TRANSFERS, "quincena", "real_quincena") == [("02", "01")]
    assert values(paying.books.read(tables.TOTALS).filter("pago_trf"), "ctrl_idx") == [
        1
    ]
    assert values(paying.run(cheque_book.issue_cheques_untransferred), "ctrl_idx") == [
        2,
        2,
    ]


@pytest.mark.parametrize(
    "load",
    [
        bank.load_transfers,
        bank.load_short_statement,
        bank.load_long_statement,
        cheque_book.import_cheques,
    ],
)
def test_missing_requested_file_is_logged(paying, load):
    assert paying.run(load, files=["nope.xlsx"]).isEmpty()
    assert paying.rows(tables.FILE_LOG, "ruta", "codigoerror") == [("nope.xlsx", 701)]


def test_header_distinguishes_cheque_listing_from_register(paying):
    drop(paying, "Cheques/printed.xlsx", EMPLOYEE_LISTING_ROWS)
    drop(
        paying,
        "Cheques/kept.xlsx",
        [["TITLE"], [1, "2024-01-15", 1, 5, 5, "ANA", 9, "01"]],
    )
    assert values(run(paying, cheque_book.clean_cheque_listings), "nombre") == ["ANA"]
    assert values(run(paying, cheque_book.import_cheques), "ruta") == [
        "Cheques/kept.xlsx"
    ]


def test_requests_for_all_load_types_are_logged_and_retried_idempotently(paying):
    def submit_requests():
        rows = [
            ("ana", load_type, name, 2024, "02", None)
            for name, load_type in load_types.items()
        ]
        requests_df = paying.spark.createDataFrame(rows, tables.LOAD_REQUESTS.ddl)
        log_df = run(paying, requests.load_requested_files, requests=requests_df)
        return log_df.select("ruta", "user_carga", "codigoerror", "rows_loaded")

    load_types = dict.fromkeys(("a.xlsx", "b.xlsx"), codes.TRANSFER_FILE) | {
        "c.xlsx": codes.CHEQUE_LISTING,
        "d.xlsx": codes.DAILY_STATEMENT,
        "e.txt": codes.MONTHLY_STATEMENT,
        "f.xlsx": codes.CHEQUE_REGISTER,
    }
    drop(paying, "a.xlsx", [[1, "A", 80, "PAY", "ONE"]])
    drop(paying, "c.xlsx", EMPLOYEE_LISTING_ROWS)
    drop(paying, "d.xlsx", make_daily_statement_cells((1, "2024-01-20", "CLC", 5)))
    drop(
        paying,
        "e.txt",
        make_statement_line(fecha_op="2024-01-21", movto=2, cargo="n/a").encode(),
    )
    drop(paying, "f.xlsx", INVALID_ZIP_BYTES)
    loaded = [f"{name} ana 0 1" for name in ("a.xlsx", "c.xlsx", "d.xlsx", "e.txt")]
    assert_rows(submit_requests(), *loaded, "b.xlsx ana 701 0", "f.xlsx ana 700 0")

    drop(paying, "b.xlsx", [[2, "B", 90, "PAY", "TWO"]])
    duplicates = [
        "a.xlsx ana 727 0",
        "c.xlsx ana 0 0",
        "d.xlsx ana 722 0",
        "e.txt ana 722 0",
    ]
    assert_rows(submit_requests(), *duplicates, "b.xlsx ana 0 1", "f.xlsx ana 700 0")
    assert paying.rows(tables.TOTALS, "referencia") == [None, "A", "B"]
    assert paying.rows(tables.CHEQUE_LISTINGS, "nombre") == ["ANA"]
    assert paying.rows(tables.MOVEMENTS, "movto", "cargo") == [(1, 0), (2, 0)]
    assert paying.rows(tables.ZEROED_AMOUNTS) == [("e.txt", 1, "cargo", "n/a")]


def test_loaded_period_accepts_only_files_first_attempted_before_its_load(paying):
    def submit_requests(*names: str) -> list:
        rows = [("ana", codes.TRANSFER_FILE, name, 2024, "02", None) for name in names]
        requests_df = paying.spark.createDataFrame(rows, tables.LOAD_REQUESTS.ddl)
        log_df = run(paying, requests.load_requested_files, requests=requests_df)
        return values(log_df, "ruta", "codigoerror")

    drop(paying, "narrow.xlsx", [[2, "B", 90]])
    drop(paying, "first.xlsx", [[1, "A", 80, "PAY", "ONE"]])
    assert submit_requests("narrow.xlsx") == [("narrow.xlsx", 718)]
    assert submit_requests("first.xlsx") == [("first.xlsx", 0)]
    assert submit_requests("late.xlsx") == [("late.xlsx", 701)]
    drop(paying, "narrow.xlsx", [[2, "B", 90, "PAY", "TWO"]])
    drop(paying, "late.xlsx", [[2, "B", 95, "PAY", "TWO"]])
    assert submit_requests("narrow.xlsx", "late.xlsx") == [
        ("late.xlsx", 727),
        ("narrow.xlsx", 0),
    ]


def test_load_lists_only_its_source_folders(paying):
    paying.put(tables.RUNS, make_pending_run(3, "03"))
    in_scope_paths = ["Cheques/_a.xlsx", "nomina Compuesta/Respaldos/2024/03_a.xlsx"]
    for name in (
        *in_scope_paths,
        "Dispersion/2024/01_a.xlsx",
        "nomina Compuesta/Respaldos/2023/03_a.xlsx",
    ):
        drop(paying, name, b"")
    run(paying, cheque_book.import_cheques)
    run(paying, payroll.load_totals)
    assert paying.rows(tables.WARNINGS, "ruta") == in_scope_paths


def test_statement_load_rewrites_only_affected_partitions_and_rerun_is_noop(
    paying, monkeypatch
):
    def list_partitions() -> list[str]:
        folders = paying.inbox.parent.glob("store/*/*/slice=*")
        return sorted(f"{folder.parts[-3]} {folder.name}" for folder in folders)

    paying.put(
        tables.CHEQUES,
        cheque(7, fec_cheque="2023-12-15"),
        cheque(8, fec_cheque="2023-11-15"),
    )
    paying.put(
        tables.MOVEMENTS,
        make_movement(1, "2023-10-01", abono=3),
        make_movement(2, None, abono=4),
    )
    drop(
        paying,
        "EstadosCuenta/day.xlsx",
        make_daily_statement_cells((3, "2024-01-30", "Camara:7", -5)),
    )
    run(paying, bank.load_bank_files)
    assert list_partitions() == ["edocta slice=2024010", "t_cheques slice=202312"]
    assert paying.rows(tables.CHEQUES, "num_cheque", "estado") == [
        (7, "cobrado"),
        (8, "creado"),
    ]

    opened_paths = []
    original_literal_paths = workbooks.literal_paths

    def spy_literal_paths(root, files) -> list[str]:
        opened_paths.extend(paths := original_literal_paths(root, files))
        return paths

    monkeypatch.setattr(workbooks, "literal_paths", spy_literal_paths)
    assert run(paying, bank.load_bank_files).isEmpty()
    assert opened_paths == [] and len(list_partitions()) == 2


@pytest.mark.parametrize(
    "job, options, table, column",
    [
        (
            reports.monthly_payment_report,
            {"year": 2024, "month": 3},
            "dispersion",
            "anio",
        ),
        (
            reports.payment_report_by_deposit,
            {"year": 2024, "month": 3},
            "dispersion",
            "anio",
        ),
        (cheque_book.import_cheques, {}, "t_cheques", "fec_cheque"),
    ],
)
def test_filters_are_pushed_down_to_fact_table_scans(
    sample, written, capsys, job, options, table, column
):
    result_df = sample.run(job, **options)
    for df in (*written, result_df):
        df.explain("formatted")
    scans = re.findall(rf"/(?:{table})\.parquet\]\n(.*)", capsys.readouterr().out)
    assert scans
    assert all(
        re.search(rf"(In|EqualTo|ThanOrEqual)\({column},", scan) for scan in scans
    )


def test_pending_run_filter_is_pushed_down_to_roster_scans(sample, written, capsys):
    sample.run(staff.sync_employees)
    for df in written:
        df.explain("formatted")
    scans = re.findall(r"/hojas\.parquet\]\n(.*)", capsys.readouterr().out)
    row_scans = [scan for scan in scans if "EqualTo(fila,1)" not in scan]
    assert row_scans and all("In(ctrl_idx," in scan for scan in row_scans)
