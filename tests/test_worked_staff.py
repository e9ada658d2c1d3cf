"""Test the intake and staff jobs on small datasets against hand-calculated expected rows."""

from paytally import codes, tables
from paytally.plans import intake, payroll, staff
from tests.support import (
    JobHarness,
    assert_rows,
    make_contractor_cells,
    detail,
    employee,
    live,
    make_pending_run,
    make_roster_cells,
    sheet,
    total,
)


def write_rosters_to_inbox(harness: JobHarness, *rosters: list) -> None:
    """Write one roster sheet per run, numbering the runs from 1."""
    sheets = (
        sheet(f"r{run_id}", "PLANTILLA", make_roster_cells(*roster), run_id)
        for run_id, roster in enumerate(rosters, 1)
    )
    harness.put(tables.SHEETS, *(row for rows in sheets for row in rows))


def test_find_period_files_requires_exact_path_match(office):
    office.put(
        tables.RUNS, make_pending_run(1), make_pending_run(2), make_pending_run(3, "02")
    )
    file_names = ["01_a_b.xlsx", "02_.xlsx", "02_a.XLSX", "02_a/b.xlsx", "2_a.xlsx"]
    office.put(
        tables.SHEETS,
        *(
            sheet(f"nomina Compuesta/Respaldos/2024/{name}", "X", [[1]])[0]
            for name in file_names
        ),
    )
    assert_rows(
        office.run(intake.find_period_files).drop("ruta"),
        "1 a_b 0",
        "2 a_b 0",
        "3 - 701",
    )


def test_check_sheet_layouts_reports_all_violations(office):
    header = [f" {name}" for name in make_roster_cells()[0] if name != "CURP"]
    office.put(
        tables.SHEETS,
        *sheet("r", "PLANTILLA", [header]),
        *sheet("t", "DISPERSION", ["12345", "1234567"]),
        *sheet("m", "MOVIMIENTOS", ["ABCDEFG"]),
        *sheet("c", "POSTNOMINA", make_contractor_cells(1, " ", 2)["POSTNOMINA"]),
    )
    assert_rows(
        office.run(intake.check_sheet_layouts),
        *["r PLANTILLA missing_column 702 curp", "t DISPERSION width 718 7"],
        *[
            "m MOVIMIENTOS header 726 -",
            "c POSTNOMINA width 0 13",
            "c POSTNOMINA row_count 714 2/0",
        ],
    )


def test_check_roster_ids_reports_all_invalid_ids(office):
    office.put(
        tables.RUNS,
        make_pending_run(1),
        make_pending_run(2, "01", codes.OFF_CYCLE),
        make_pending_run(3, "01", codes.SEVERANCE),
    )
    office.put(tables.EMPLOYEES, employee(1), employee(2, activo=False))
    write_rosters_to_inbox(office, [1, "1.0", 2, 9, "x"], [9, 9], [1, 1, 2, 9])
    assert_rows(
        office.run(intake.check_roster_ids),
        *["1 1 706 2 r1 2", "1 2 704 1 r1 4", "2 9 705 2 r2 2", "2 9 706 2 r2 2"],
        *["3 2 703 1 r3 4", "3 9 703 1 r3 5"],
    )


def test_sync_employees_logs_changes_cast_to_column_type(office):
    office.put(tables.RUNS, make_pending_run(1), make_pending_run(2, "02"))
    existing = {
        "nombre": " Ana",
        "curp": "C",
        "fec_nac": "1990-02-01",
        "dias_lab": 15,
        "ahorr_soli_porc": 2,
    }
    office.put(tables.EMPLOYEES, employee(1, **existing))
    incoming = {
        "nombre": "ANA",
        "calle": "NEW",
        "fec_nac": "2/1/1990",
        "dias_lab": "15.9",
        "ahorr_soli_porc": "1.50",
    }
    write_rosters_to_inbox(
        office,
        [{"id_empleado": 1} | incoming, 2],
        [{"id_empleado": 1} | incoming, 3, 3],
    )
    assert_rows(
        office.run(staff.sync_employees),
        *[
            "1 1 nombre Ana ANA",
            "1 1 fec_nac 1990-02-01 1990-01-02",
            "1 1 ahorr_soli_porc 2 1.5",
        ],
    )
    assert office.rows(tables.EMPLOYEES, "id_empleado", "nombre") == [
        (1, " Ana"),
        (2, None),
    ]


def test_apply_roster_changes_uses_latest_valid_value_per_field(office):
    office.put(tables.RUNS, make_pending_run(1), make_pending_run(2, "02"))
    existing = {"nombre": "OLD", "dias_lab": 1, "curp": "C"}
    office.put(
        tables.EMPLOYEES, employee(1, **existing), employee(2, activo=False, **existing)
    )
    first_update = {"nombre": "A", "dias_lab": 2, "calle": "S"}
    second_update = {"nombre": "B", "dias_lab": "x"}
    write_rosters_to_inbox(
        office,
        *(
            [{"id_empleado": n} | fields for n in (1, 2, 3)]
            for fields in (first_update, second_update)
        ),
    )
    employees_df = office.run(staff.apply_roster_changes).select(
        "id_empleado", *existing, "calle"
    )
    assert_rows(employees_df, "1 B 2 C -", "2 OLD 1 C -")


def test_absent_employees_last_pay_date_uses_only_live_runs(office):
    office.put(tables.RUNS, make_pending_run(1), make_pending_run(2), live(3))
    office.put(
        tables.EMPLOYEES,
        employee(1),
        employee(2, id_unidad_adm="U"),
        employee(3),
        employee(4, activo=False),
    )
    office.put(tables.TOTALS, total(3, 2, 5), total(1, 2, 5, "2024-06-30"))
    write_rosters_to_inbox(office, [1], ["unreadable"])
    assert_rows(office.run(staff.absent_employees), "1 2 U 2024-01-15", "1 3 - -")


def test_computes_headcounts_at_period_end(office):
    inactive_employees = [
        employee(2, activo=False, fecha_baja="2024-01-15"),
        employee(3, activo=False),
    ]
    office.put(
        tables.EMPLOYEES,
        employee(1, fec_alta_empleado="2024-01-16"),
        *inactive_employees,
    )
    headcounts_df = office.run(staff.employees_as_of).filter("quincena <= '02'")
    assert_rows(headcounts_df, "2024 01 - 2 0 1 0 1", "2024 02 - 1 1 1 1 0")


def test_position_history_skips_blank_code_and_adds_version_on_revert(office):
    office.put(tables.RUNS, *map(live, (1, 2, 3, 4)))
    job_codes_by_run = [["A", "IGNORED"], [None], ["B"], ["A"]]
    write_rosters_to_inbox(
        office,
        *(
            [{"id_empleado": 1, "id_puesto": code} for code in job_codes]
            for job_codes in job_codes_by_run
        ),
    )
    history_df = office.run(staff.position_history)
    assert_rows(
        history_df.select("version", "from_ctrl_idx", "to_ctrl_idx", "id_puesto"),
        "1 1 3 A",
        "2 3 4 B",
        "3 4 - A",
    )


def test_severance_run_goes_live_after_position_sync(office):
    office.put(
        tables.RUNS,
        make_pending_run(1, "01", codes.SEVERANCE),
        make_pending_run(2, "02"),
    )
    office.put(tables.EMPLOYEES, employee(1))
    office.put(
        tables.DETAIL,
        *detail((1, 1, {"fec_pago": "15/1/24"}), (2, 1, {"fec_pago": "31/1/24"})),
    )
    write_rosters_to_inbox(office, [1], [1])
    office.run(staff.sync_positions)
    assert_rows(office.run(payroll.load_payroll), "1 0 2024-01-15", "2 704 -")
    assert office.rows(tables.EMPLOYEES, "activo", "terminated_by") == [(False, 1)]
