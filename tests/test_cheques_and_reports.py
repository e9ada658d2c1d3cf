import csv
from pathlib import Path

import pytest

from paytally import codes, tables
from paytally.plans import cheque_book, reports
from paytally.sources.warehouse import Append
from tests.support import JobHarness, cheque, employee, live, sheet, total, values


@pytest.fixture
def unbanked(office) -> JobHarness:
    office.put(tables.EMPLOYEES, *map(employee, (1, 2, 3)), employee(4, id_banco=""))
    office.put(
        tables.RUNS,
        live(1, paid="2024-01-15"),
        live(2, "01", codes.OFF_CYCLE, "2024-02-01"),
    )
    office.put(
        tables.TOTALS,
        *(total(1, number, number) for number in (3, 1, 2)),
        total(2, 4, 1),
    )
    office.put(
        tables.CHEQUES,
        cheque(101, estado="cancelado", ctrl_idx=1),
        cheque(103, estado=None),
    )
    return office


def test_issue_cheques_is_idempotent_and_rejects_numbers_in_use(unbanked):
    with pytest.raises(cheque_book.ChequeNumbersInUseError, match="103"):
        unbanked.run(cheque_book.issue_cheques, first_number=101)
    assert unbanked.run(cheque_book.issue_cheques, periods=["02"]).isEmpty()

    issued_df = unbanked.run(cheque_book.issue_cheques, first_number=100)
    assert values(issued_df, "num_cheque", "id_empleado") == [
        (100, 1),
        (101, 2),
        (102, 3),
    ]
    needed_counts = unbanked.rows(
        tables.CHEQUES_NEEDED, "ctrl_idx", "needed", "needed_in_period"
    )
    assert needed_counts == [(1, 3, 3), (2, 0, 3)]
    assert unbanked.run(cheque_book.issue_cheques).isEmpty()
    assert unbanked.rows(tables.CHEQUES, "num_cheque") == [100, 101, 101, 102, 103]


def test_import_cheques_is_idempotent_and_logs_warnings(office):
    rows = [
        ["TITLE"],
        [1, "2024-01-15", "S/N", 5, None, "NAME", 9],
        [2, "soon"],
        [None, None, "SUM"],
    ]
    office.put(tables.SHEETS, *sheet("r", "CHEQUES", rows))
    for _ in range(2):
        office.run(cheque_book.import_cheques)
        stored = office.rows(
            tables.CHEQUES, "num_cheque", "ctrl_idx", "id_empleado", "estado"
        )
        assert stored == [(5, None, 0, "creado")]
        warnings = office.rows(tables.WARNINGS, "check_name", "detail")
        assert warnings == [("incomplete_row", "3"), ("width", "7")]


def test_clean_cheque_listings_drops_signature_rows_and_warns_on_missing_name_column(
    office,
):
    names = ["Jefe de unidad", "J.U.D. DE PAGOS", "JOURDAN", None]
    listing = [[], [], [], [], ["Firma", " NOMBRE DEL EMPLEADO", "FIRMA", None]]
    listing += [["x", name] for name in names]
    office.put(
        tables.SHEETS,
        *sheet("a", "LISTADO", listing),
        *sheet("b", "LISTADO", listing[1:]),
    )
    for _ in range(2):
        assert values(
            office.run(cheque_book.clean_cheque_listings), "nombre", "columnas"
        ) == [("JOURDAN", ["firma_1", "nombre_del_empleado_2", "firma_3", "column_4"])]
        assert office.rows(tables.WARNINGS, "ruta") == ["b"]


def read_report_rows(office: JobHarness, month: str) -> list[dict]:
    folder = Path(
        office.books.output(f"monthly_payment_report/{month}").removeprefix("file:")
    )
    parts = (
        path.read_text().splitlines(keepends=True)
        for path in sorted(folder.glob("part-*"))
    )
    return [row for lines in parts for row in csv.DictReader(lines)]


def test_monthly_report_rerun_overwrites_only_requested_month(unbanked):
    unbanked.run(reports.monthly_payment_report)
    assert [row["bcheque"] for row in read_report_rows(unbanked, "2024-01")] == [
        "SIN REF"
    ] * 3
    unbanked.run(cheque_book.issue_cheques_untransferred)
    unbanked.run(reports.monthly_payment_report, year=2024, month=1)
    assert [row["bcheque"] for row in read_report_rows(unbanked, "2024-01")] == [
        "CHE"
    ] * 3
    assert [row["bcheque"] for row in read_report_rows(unbanked, "2024-02")] == [
        "SIN REF"
    ]


def test_monthly_report_csv_is_complete_and_sorted(sample, many_blocks):
    report_df = sample.run(reports.monthly_payment_report, year=2024, month=3)
    expected = sorted(
        values(report_df, "string(fec_pago)", "apellido_1"),
        key=lambda row: [(value is None, value) for value in row],
    )
    actual = [
        (row["fec_pago"], row["apellido_1"])
        for row in read_report_rows(sample, "2024-03")
    ]
    assert actual == [
        tuple("NA" if value is None else value for value in row) for row in expected
    ]


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (reports.contractor_report, ["anio", "quincena", "nombre_empleado"]),
        (reports.rollup_not_transferred, ["anio", "quincena", "level", "nomina"]),
        (reports.rollup_transfer_variance, ["anio", "quincena", "level", "nomina"]),
    ],
)
def test_reports_are_filtered_by_period_and_sorted(sample, report, order):
    rows = sample.run(report, year=2024, periods=["05", "06"]).collect()
    assert {(int(row.anio), row.quincena) for row in rows} == {
        (2024, "05"),
        (2024, "06"),
    }
    sort_keys = [
        [(row[column] is None, row[column]) for column in order] for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_payslips_rerun_overwrites_only_selected_run(unbanked):
    unbanked.run(reports.payslips)
    corrected_df = unbanked.books.read(tables.TOTALS).selectExpr(
        "* EXCEPT (liquido)", "50 AS liquido"
    )
    unbanked.books.publish(Append(tables.TOTALS, corrected_df, replacing=[1, 2]))
    unbanked.run(reports.payslips, run_type=codes.OFF_CYCLE)
    assert unbanked.rows(tables.PAYSLIPS, "ctrl_idx", "liquido") == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 50),
    ]
