from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from paytally import codes, tables
from paytally.codes import CONTRACTORS, OFF_CYCLE, REGULAR, SEVERANCE
from paytally.plans import intake, payroll, reports, staff
from paytally.plans import shared_sql as sql
from tests.support import (
    JobHarness,
    Stopped,
    make_contractor_cells,
    parse_date,
    employee,
    make_pending_run,
    query_duckdb,
    make_roster_cells,
    sheet,
    total,
    values,
    write_workbook,
)


@dataclass
class LoadRequest:
    number: int
    period: tuple
    run_type: str
    pay_date: date | None
    file_fault: int = 0
    ids: list[int] = field(default_factory=list)


def simulate_sequential_loads(
    requests, live_runs, periods, active_by_id
) -> list[tuple]:
    """Return the expected outcomes of validating and applying the runs one at a time."""
    outcomes, live_runs, active_by_id = [], list(live_runs), dict(active_by_id)
    for run in requests:
        active_flags = [active_by_id.get(emp_id) for emp_id in run.ids]
        prior_run_keys = [
            (r.period, r.run_type) for r in live_runs if r.number < run.number
        ]
        used_pay_dates = {r.pay_date for r in live_runs} - {None}
        checks = [
            (724, run.period not in periods),
            (716, (run.period, run.run_type) in prior_run_keys),
            (run.file_fault, run.file_fault),
            (703, run.run_type == SEVERANCE and not all(active_flags)),
            (704, False in active_flags),
            (705, run.run_type == OFF_CYCLE and None in active_flags),
            (
                706,
                run.run_type in (REGULAR, OFF_CYCLE)
                and len(set(run.ids)) < len(run.ids),
            ),
            (721, run.run_type != CONTRACTORS and run.pay_date in used_pay_dates),
        ]
        error_code = next((code for code, failed in checks if failed), 0)
        outcomes.append((run.number, error_code, None if error_code else run.pay_date))
        if not error_code:
            live_runs.append(run)
            active_by_id |= dict.fromkeys(run.ids, run.run_type != SEVERANCE)
    return outcomes


def build_payroll_line(
    row_number: int, run_id: int, emp_id: int, pay_date: str, **fields
) -> dict:
    return {
        "fila": row_number,
        "ctrl_idx": run_id,
        "id_empleado": emp_id,
        "fec_pago": pay_date,
    } | fields


def test_sample_run_outcomes_match_sequential_loads(sample):
    required_columns = ["id_empleado", *tables.EMPLOYEE_FIELDS]
    runs = query_duckdb(
        f"""WITH {sql.RUNS}, {sql.roster()},
        listed AS (SELECT *, {sql.cell("celdas[3]")} AS id FROM hojas WHERE fila > 10 AND id <> ''),
        unequal AS (SELECT ctrl_idx FROM listed GROUP BY ctrl_idx, ruta
            HAVING count_if(hoja = 'POSTNOMINA') <> count_if(hoja = 'ANEXO I')),
        ids AS (SELECT ctrl_idx, list(id_empleado) AS ids FROM roster GROUP BY ALL),
        dates AS (
            SELECT ctrl_idx, first({sql.pay_date("fec_pago")} ORDER BY fila) AS paid
            FROM detalle JOIN ids USING (ctrl_idx) WHERE id_empleado = list_min(ids) GROUP BY ALL
            UNION ALL SELECT ctrl_idx, first({sql.dmy("celdas[7]")} ORDER BY id, ruta, fila)
            FROM listed WHERE hoja = 'POSTNOMINA' GROUP BY ALL)
        SELECT state, ctrl_idx, (anio, quincena), run_type, if(state = 'live', run_pay_date, paid),
            CASE WHEN NOT EXISTS (FROM hojas WHERE ctrl_idx = r.ctrl_idx) THEN 701
                WHEN run_type = 'Honorarios' THEN if(ctrl_idx IN (FROM unequal), 714, 0)
                WHEN NOT EXISTS (FROM detalle WHERE ctrl_idx = r.ctrl_idx) THEN 701
                WHEN EXISTS (FROM roster_cells
                    WHERE ctrl_idx = r.ctrl_idx AND NOT list_has_all(names, {required_columns})) THEN 702
                ELSE 0 END, coalesce(ids, [])
        FROM runs r LEFT JOIN ids USING (ctrl_idx) LEFT JOIN dates USING (ctrl_idx)
        ORDER BY ctrl_idx""",
        sample.data_dir,
    )
    runs_by_state = defaultdict(list)
    for state, *request_fields in runs.fetchall():
        runs_by_state[state].append(LoadRequest(*request_fields))
    expected = simulate_sequential_loads(
        runs_by_state["pending"],
        runs_by_state["live"],
        sample.rows(tables.CALENDAR, "anio", "trim(quincena)"),
        sample.rows(tables.EMPLOYEES, "id_empleado", "activo"),
    )
    assert len({code for _, code, _ in expected}) >= 8
    assert values(sample.run(payroll.load_payroll)) == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_interdependent_run_outcomes_match_sequential_loads(office, seed):
    rng = Random(seed)
    requests = [
        LoadRequest(
            run_id,
            (2024, f"{rng.randint(1, 25):02}"),
            rng.choice([REGULAR, OFF_CYCLE, SEVERANCE, "Suplencias"]),
            date(2024, rng.randint(1, 3), rng.randint(1, 28)),
            ids=rng.choices(range(run_id // 4, run_id // 4 + 5), k=rng.randint(1, 2)),
        )
        for run_id in range(1, 41)
    ]
    office.put(tables.EMPLOYEES, employee(0), employee(1), employee(6, activo=False))
    office.put(
        tables.RUNS,
        *(
            make_pending_run(run.number, run.period[1], run.run_type)
            for run in requests
        ),
    )
    rosters = (
        sheet(f"r{r.number}", "PLANTILLA", make_roster_cells(*r.ids), r.number)
        for r in requests
    )
    office.put(tables.SHEETS, *(row for roster in rosters for row in roster))
    lines = (
        build_payroll_line(r.number, r.number, min(r.ids), f"{r.pay_date:%d/%m/%y}")
        for r in requests
    )
    office.put(tables.DETAIL, *lines)
    periods = office.rows(tables.CALENDAR, "anio", "quincena")
    expected = simulate_sequential_loads(
        requests, [], periods, {0: True, 1: True, 6: False}
    )
    assert values(office.run(payroll.load_payroll)) == expected


@pytest.fixture
def waiting(office) -> JobHarness:
    """Return a harness with five pending runs.

    Run 1 hires employee 3, run 2 updates that employee, run 3 is rejected,
    run 4 terminates employee 2, and run 5 pays a contractor.
    """
    office.put(
        tables.EMPLOYEES, employee(1, nombre="A", curp="X", id_turno="1"), employee(2)
    )
    office.put(
        tables.RUNS,
        make_pending_run(1),
        make_pending_run(2, "01", OFF_CYCLE),
        make_pending_run(3, "02"),
        make_pending_run(4, "02", SEVERANCE),
        make_pending_run(5, "01", CONTRACTORS),
    )
    updated_employee = {
        "id_empleado": 1,
        "nombre": "B",
        "calle": "NEW",
        "id_turno": "2",
        "liquido": "9.995",
    }
    office.put(
        tables.SHEETS,
        *sheet(
            "a",
            "PLANTILLA",
            make_roster_cells(updated_employee, {"id_empleado": 3, "dias_lab": 15}),
            1,
        ),
        *sheet(
            "b",
            "PLANTILLA",
            make_roster_cells({"id_empleado": "3.0", "dias_lab": 7}),
            2,
        ),
        *sheet("c", "PLANTILLA", make_roster_cells(4, 4), 3),
        *sheet("d", "PLANTILLA", make_roster_cells(2), 4),
        *(
            row
            for sheet_name, rows in make_contractor_cells("007").items()
            for row in sheet("e", sheet_name, rows, 5)
        ),
    )
    office.put(
        tables.DETAIL,
        build_payroll_line(
            1,
            1,
            1,
            "15/01/2024",
            id_concepto1=7,
            nombre_concepto1="AS DEDUCTION",
            valor1=2,
        ),
        build_payroll_line(
            2, 1, 1, "16/01/2024", id_concepto=7, nombre_concepto=" BONUS ", valor=12
        ),
        build_payroll_line(3, 2, 3, "14/01/2024", id_concepto=7),
        build_payroll_line(
            4, 3, 4, "31/01/2024", id_concepto=8, nombre_concepto="REFUSED"
        ),
        build_payroll_line(5, 4, 2, "30/01/2024"),
    )
    office.put(tables.TOTALS, total(1, 99, 1))
    return office


def test_interrupted_load_commits_nothing_and_retry_commits_exactly_once(
    waiting, stop_publication
):
    stop_publication()
    with pytest.raises(Stopped):
        waiting.run(payroll.load_payroll)
    assert not any(waiting.rows(tables.RUNS, "carga_completa"))
    assert waiting.rows(tables.EMPLOYEES, "id_empleado") == [1, 2]

    assert values(waiting.run(payroll.load_payroll), "codigoerror") == [0, 0, 0, 0, 706]
    assert waiting.run(payroll.load_payroll).isEmpty()
    registry_columns = (
        "ctrl_idx",
        "carga_completa",
        "reg_cancelado",
        "codigoerror",
        "fec_pago",
        "desc_extraor",
    )
    assert waiting.rows(tables.RUNS, *registry_columns) == [
        (1, True, False, None, parse_date("2024-01-15"), None),
        (2, True, False, None, parse_date("2024-01-14"), "BONUS"),
        (3, False, True, 706, None, None),
        (4, True, False, None, parse_date("2024-01-30"), None),
        (5, True, False, None, parse_date("2024-01-12"), None),
    ]
    assert waiting.rows(
        tables.EMPLOYEES, "id_empleado", "nombre", "activo", "fecha_baja"
    ) == [
        (1, "A", True, None),
        (2, None, False, parse_date("2024-01-31")),
        (3, None, True, None),
    ]
    assert waiting.rows(tables.CHANGE_LOG) == [
        (1, 1, "id_turno", "1", "2"),
        (1, 1, "nombre", "A", "B"),
        (2, 3, "dias_lab", "15", "7"),
    ]
    assert waiting.rows(tables.TOTALS, "ctrl_idx", "id_empleado", "liquido") == [
        (1, 1, Decimal(10)),
        (1, 3, None),
        (2, 3, None),
        (4, 2, None),
    ]
    totals_keys = set(
        waiting.rows(tables.TOTALS, "ctrl_idx", "id_empleado", "key_quincena")
    )
    for table in (tables.EARNINGS, tables.DEDUCTIONS):
        assert waiting.rows(table, "fila") == [1, 2, 3, 5]
        assert (
            set(waiting.rows(table, "ctrl_idx", "id_empleado", "key_quincena"))
            <= totals_keys
        )
    assert waiting.rows(tables.CONCEPTS) == [(7, "BONUS", 1)]
    assert waiting.rows(tables.FEES, "identificador", "liquido") == [("007", 90)]
    assert waiting.rows(tables.WARNINGS, "hoja", "detail") == [
        ("ANEXO I", "12"),
        ("POSTNOMINA", "13"),
    ]


def test_individual_load_steps_are_idempotent(waiting):
    steps = (
        staff.sync_positions,
        payroll.load_totals,
        payroll.load_details,
        payroll.load_contractors,
    )
    output_tables = (
        tables.EMPLOYEES,
        tables.CHANGE_LOG,
        tables.TOTALS,
        tables.EARNINGS,
        tables.FEES,
    )
    for _ in range(2):
        for step in steps:
            waiting.run(step)
        assert [len(waiting.rows(table)) for table in output_tables] == [3, 1, 5, 5, 1]
    assert waiting.rows(tables.EMPLOYEES, "id_empleado", "activo") == [
        (1, True),
        (2, False),
        (3, True),
    ]
    assert ("positions", 3, 706) in waiting.rows(tables.RUN_LOG)
    assert not any(waiting.rows(tables.RUNS, "carga_completa"))


def test_strict_load_excludes_rejected_runs_and_their_concepts(waiting):
    waiting.put(tables.CONCEPTS, {"id_concepto": 7})
    waiting.put(tables.TOTALS, total(1, 1, 1), total(3, 4, 1))
    for _ in range(2):
        waiting.run(payroll.load_details_strict)
        assert waiting.rows(tables.RUN_LOG, "ctrl_idx", "codigoerror") == [
            (1, 0),
            (2, 707),
            (3, 708),
            (4, 707),
        ]
        assert waiting.rows(tables.DEDUCTIONS, "fila") == [1, 2]
        assert waiting.rows(tables.CONCEPTS, "id_concepto") == [7]


def test_run_is_registered_and_loaded_from_workbooks(office):
    folder = office.inbox / "nomina Compuesta" / "Respaldos" / "2024"
    write_workbook(
        folder / "07_staff.xlsx",
        {"Hoja1": make_roster_cells({"id_empleado": 5, "liquido": 80})},
    )
    detail_cells = [
        ["ID_EMPLEADO", "ID_CONCEPTO", "VALOR", "FEC_PAGO"],
        [5, 1, 80, "15/4/24"],
    ]
    write_workbook(folder / "07_lines.xlsx", {"Hoja1": detail_cells})
    (folder / "07_other.xlsx").write_bytes(b"damaged on purpose")
    request = {
        "year": 2024,
        "periods": ["07"],
        "run_type": REGULAR,
        "inbox": str(office.inbox),
    }

    assert office.run(payroll.load_payroll, **request).isEmpty()
    assert office.rows(tables.WARNINGS, "codigoerror") == [codes.UNREADABLE_FILE]

    request["files"] = ["07_staff.xlsx", "07_lines.xlsx"]
    assert values(office.run(payroll.load_payroll, **request)) == [
        (1, 0, parse_date("2024-04-15"))
    ]
    assert values(office.run(reports.payslips), "liquido", "earnings.valor") == [
        (80, [80])
    ]
    assert values(office.run(payroll.load_payroll, **request)) == [
        (2, codes.DUPLICATE_RUN, None)
    ]


def test_duplicate_payroll_requests_are_loaded_once(office):
    office.put(
        tables.RUNS,
        make_pending_run(1, "01", CONTRACTORS),
        make_pending_run(2, "01", CONTRACTORS),
    )
    write_workbook(
        office.inbox / "nomina Honorarios/Respaldos/2024/01_a.xlsx",
        make_contractor_cells(7),
    )
    with pytest.raises(ValueError, match="one run"):
        office.run(payroll.load_payroll, files=["01_a.xlsx"])
    outcomes_df = office.run(payroll.load_payroll, inbox=str(office.inbox))
    assert values(outcomes_df, "ctrl_idx", "codigoerror") == [
        (1, 0),
        (2, codes.DUPLICATE_RUN),
    ]
    assert office.rows(tables.FEES, "ctrl_idx") == [1]


def test_inbox_staging_is_idempotent_and_skips_unrequested_payrolls(office):
    office.put(tables.RUNS, make_pending_run(1), make_pending_run(2, "01", CONTRACTORS))
    workbooks = {
        "nomina Compuesta/Respaldos/2024/01_lines.xlsx": {
            "S": [["id_concepto"], [4], [3]]
        },
        "nomina Compuesta/Respaldos/2024/02_early.xlsx": {"S": make_roster_cells(1)},
        "nomina Honorarios/Respaldos/2024/01_fees.xlsx": {
            "NOTES": [["x"]],
            **make_contractor_cells(7),
        },
        "Cheques/register.xlsx": {"S": [["TITLE"]]},
    }
    for path, sheets in workbooks.items():
        write_workbook(office.inbox / path, sheets)
    staged_df = office.run(intake.stage_inbox, inbox=str(office.inbox))
    assert values(staged_df, "ctrl_idx", "hoja") == [
        (None, "CHEQUES"),
        (1, "DETALLE"),
        *[(2, "ANEXO I"), (2, "NOTES"), (2, "POSTNOMINA")],
    ]
    assert office.run(intake.stage_inbox, inbox=str(office.inbox)).isEmpty()
    assert office.rows(tables.DETAIL, "fila", "id_concepto") == [(1, 4), (2, 3)]
    assert values(office.run(payroll.load_contractors), "identificador") == ["7"]


def test_publishes_cleaned_copies_of_input(office):
    office.put(
        tables.SHEETS,
        *sheet("a", "CHEQUES", [["H", "H", "H"], [1, " ", 3], [None, "", 4]]),
    )
    office.put(
        tables.DETAIL,
        build_payroll_line(1, 1, 1, "1/2/24", fec_fin_p="1/2/24", fec_inicio_p=" "),
    )
    office.run(intake.drop_empty_columns)
    assert office.rows(intake.COMPACT_SHEETS, "fila", "celdas") == [
        (2, ["1", "3"]),
        (3, [None, "4"]),
    ]
    office.run(intake.quarantine_unreadable_cells)
    assert office.rows(tables.QUARANTINE, "campo", "raw_value") == [
        ("fec_fin_p", "1/2/24")
    ]
    typed_df = office.spark.read.parquet(office.books.output("typed_detail"))
    assert values(typed_df, "fec_pago", "fec_fin_p") == [
        (parse_date("2024-02-01"), None)
    ]


def test_employee_is_still_active_on_termination_date(office):
    termination_dates = {2: "2024-01-14", 3: "2024-01-15", 4: None}
    terminated = (
        employee(emp_id, activo=False, fecha_baja=day)
        for emp_id, day in termination_dates.items()
    )
    office.put(tables.EMPLOYEES, employee(1), *terminated)
    statuses = values(
        office.run(staff.staff_directory, day=parse_date("2024-01-15")),
        "id_empleado",
        "status",
    )
    assert statuses == [(1, "active"), (2, "inactive"), (3, "active"), (4, None)]
    assert values(
        office.run(staff.staff_directory, status="inactive"), "id_empleado"
    ) == [2, 3, 4]
