import pytest

from paytally import codes, tables
from paytally.plans import bank
from tests.support import (
    JobHarness,
    Stopped,
    cheque,
    make_daily_statement_cells,
    employee,
    make_fee,
    live,
    make_movement,
    sheet,
    make_statement_line,
    total,
    make_transfer,
    values,
    write_workbook,
)


def build_dispersion_sheet(name: str, *rows: list) -> list[dict]:
    return sheet(f"Dispersion/2024/{name}.xlsx", "DISPERSION", rows)


@pytest.fixture
def paying(office) -> JobHarness:
    office.put(tables.CLASSES, {"id_universo": "A", "nombre_nomina": "STAFF"})
    office.put(tables.EMPLOYEES, employee(1), employee(2), employee(3, activo=False))
    office.put(tables.RUNS, live(1), live(2, "02"), live(3, "02", codes.CONTRACTORS))
    office.put(
        tables.TOTALS,
        total(1, 1, 70),
        total(2, 1, 100, "2024-01-31"),
        total(2, 3, 0, None),
    )
    office.put(tables.FEES, make_fee(3, " 09", 40, "2024-01-28"))
    office.put(tables.TRANSFERS, make_transfer(5, 1, 70))
    office.put(tables.CHEQUES, cheque(7), cheque(8))
    office.put(tables.MOVEMENTS, make_movement(1, "2024-01-27", abono=40))
    batch = [
        [1, "A1", 60, None, 1, "ONE"],
        [1, "A2", 40, "N"],
        [9, "C", "x"],
        [3, "L", 1],
        [None, " "],
    ]
    office.put(
        tables.SHEETS,
        *build_dispersion_sheet("01_late", [1, "A", 1, "N", "ONE"]),
        *build_dispersion_sheet("02_a", *batch),
        *build_dispersion_sheet("02_b", *batch),
        *build_dispersion_sheet("02_c", [2, "A", 70, "N", "TWO"]),
        *build_dispersion_sheet("02_d", *[[1, "A", 1, "N", "ONE"]] * 3),
        *build_dispersion_sheet("02_e", [1, "A", 1]),
        *build_dispersion_sheet("03_early", [1, "A", 1, "N", "ONE"]),
        *sheet(
            "s1",
            "MOVIMIENTOS",
            make_daily_statement_cells(
                (1, "2024-01-27", "STORED", 40),
                (2, "2024-01-29", "CLC", "100"),
                (3, "2024-01-30", "Camara:7", -5),
            ),
        ),
        *sheet(
            "s2",
            "MOVIMIENTOS",
            make_daily_statement_cells((3, "2024-01-30", "Camara:7", -5)),
        ),
        *sheet("s3", "MOVIMIENTOS", [list("ABCDEFG")]),
        *sheet("s4", "MOVIMIENTOS", [list("ABC")]),
    )
    return office


def test_files_are_validated_and_loaded_exactly_once_after_failure(
    paying, stop_publication
):
    stop_publication()
    with pytest.raises(Stopped):
        paying.run(bank.load_bank_files)
    assert paying.rows(tables.FILE_LOG) == paying.rows(tables.TRANSFER_BATCHES) == []

    result = paying.run(bank.load_bank_files, user="clerk")
    assert [
        row[1:] for row in values(result, "ruta", "codigoerror", "rows_loaded")
    ] == [
        *[(727, 0), (0, 4), (720, 0), (720, 0), (717, 0), (718, 0), (726, 0)],
        *[(0, 2), (722, 0), (726, 0), (725, 0)],
    ]
    assert paying.run(bank.load_bank_files).isEmpty()
    log_rows = paying.rows(
        tables.FILE_LOG, "user_carga", "carga_completa", "reg_cancelado"
    )
    assert log_rows == [("clerk", False, True)] * 9 + [("clerk", True, False)] * 2
    assert paying.rows(
        tables.TRANSFERS, "id", "ctrl_id", "monto", "nota_desc", "emp_nombre"
    )[1:] == [
        (6, 2, 60, "NO DESC", "ONE"),
        (7, 2, 40, "N", None),
        (8, 2, 0, "NO DESC", None),
        (9, 2, 1, "NO DESC", None),
    ]
    assert paying.rows(tables.TRANSFER_BATCHES)[0][4:] == (2, 100, 2, 1, 2)
    assert paying.rows(tables.TOTALS, "ctrl_idx", "id_empleado", "referencia") == [
        (1, 1, None),
        (2, 1, "A2"),
        (2, 3, None),
    ]
    assert paying.rows(tables.FEES, "identificador", "pago_trf", "referencia") == [
        (" 09", True, "C")
    ]
    assert paying.rows(
        tables.MOVEMENTS, "movto", "ctrl_idx", "nombre_nomina", "cuenta_pago"
    ) == [
        (1, 3, "P", ""),
        (2, 2, "STAFF", ""),
        (3, 0, None, ""),
    ]
    assert paying.rows(tables.CHEQUES, "num_cheque", "estado") == [
        (7, "cobrado"),
        (8, "creado"),
    ]


def test_requested_file_is_reported_missing_until_it_arrives_in_inbox(paying):
    paying.inbox.mkdir()
    options = {
        "file": "day.xlsx",
        "load_type": "EstadosCuenta",
        "inbox": str(paying.inbox),
    }
    options |= {"year": 2024, "period": "02"}
    assert values(paying.run(bank.load_bank_files, **options), "codigoerror") == [701]
    statement = make_daily_statement_cells(
        (5, "2024-01-30", "Devolucion:8", "1,000.00")
    )
    write_workbook(
        paying.inbox / "EstadosCuenta" / "day.xlsx",
        {"Sheet1": [r[::-1] for r in statement]},
    )
    assert values(
        paying.run(bank.load_bank_files, **options), "codigoerror", "rows_loaded"
    ) == [(0, 1)]
    assert paying.rows(tables.FILE_LOG, "anio", "quincena") == [(2024, "02")] * 2
    assert (8, "devuelto") in paying.rows(tables.CHEQUES, "num_cheque", "estado")


@pytest.mark.parametrize(
    "load", [bank.load_short_statement, bank.reconcile_incoming_statements]
)
def test_statement_loads_are_idempotent(paying, load):
    assert not paying.run(load).isEmpty()
    assert paying.run(load).isEmpty()
    assert paying.rows(tables.MOVEMENTS, "movto") == [1, 2, 3]


def test_parses_multiline_monthly_movements_across_blocks_and_at_eof(
    office, many_blocks
):
    def make_header(number: int, code: int, text: str = "ORDEN") -> str:
        dates = {"fecha_op": "2024-03-05", "fecha_val": "2024-03-05"}
        return make_statement_line(
            **dates, movto=number, codigo=code, concepto=text, cargo="1,000.50"
        )

    details = [
        make_statement_line(concepto=text)
        for text in ("CUENTA: 0011", "NOM BENEF: PEÑA")
    ]
    details += ["PAGE 2", "", "", "", make_statement_line(concepto="CONCEPTO: RENTA")]
    lines = [
        *details,
        make_header(1, 212),
        *details,
        make_header(2, 875, "CUENTA:7"),
        *details,
        make_header(3, 212),
    ]
    lines += [*details, make_header(4, 213), *details]
    (office.inbox / "EstadosCuenta").mkdir(parents=True)
    for name in ("march.txt", "sent again.txt"):
        (office.inbox / "EstadosCuenta" / name).write_bytes(
            "\r\n".join(lines).encode("latin-1")
        )
    office.put(
        tables.MOVEMENTS, make_movement(3, "2024-03-31"), make_movement(4, "2024-02-29")
    )
    office.put(tables.CHEQUES, cheque(7))

    result = office.run(bank.load_long_statement, inbox=str(office.inbox))
    assert values(
        result, "movto", "cargo", "abono", "cheque", "cuenta_pago", "nombre_benef"
    ) == [
        (1, 1000.5, 0, 0, "0011", "PEÑA"),
        (2, 1000.5, 0, 7, "", ""),
        (4, 1000.5, 0, 0, "0011", "RENTA"),
    ]
    assert office.run(bank.load_long_statement, inbox=str(office.inbox)).isEmpty()
    assert office.rows(tables.FILE_LOG, "codigoerror") == [0, 722]
    assert office.rows(tables.CHEQUES, "estado") == ["creado"]
