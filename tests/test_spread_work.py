"""Tests that loads split a large slice or run across tasks and skip rows that need no work."""

from paytally import tables, task_sizes
from paytally.operators import details
from paytally.plans import cheque_book, payroll
from paytally.sources.warehouse import Append
from tests.support import (
    assert_rows,
    cheque,
    detail,
    employee,
    make_fee,
    live,
    make_pending_run,
    make_roster_cells,
    sheet,
    total,
    values,
)


def test_single_sheets_file_is_read_by_multiple_tasks(office, configure, monkeypatch):
    monkeypatch.setattr(task_sizes, "BYTES_PER_ROW_GROUP", 50_000)
    lines_df = office.spark.range(20_000, numPartitions=1).selectExpr(
        "'statement' AS ruta",
        "'TEXTO' AS hoja",
        "id AS fila",
        "array(sha(string(id))) AS celdas",
    )
    office.books.publish(Append(tables.SHEETS, lines_df))
    configure("spark.sql.files.maxPartitionBytes", "100k")
    stored_df = office.books.read(tables.SHEETS)
    assert len(stored_df.inputFiles()) == 1
    task_counts_df = (
        stored_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    rows_per_task = values(task_counts_df, "count")
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 5_000


def test_large_run_is_repartitioned_across_available_cores(office, monkeypatch):
    monkeypatch.setattr(type(office.spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(details, "LINES_KEPT_TOGETHER", 20)
    monkeypatch.setattr(details, "LINES_DEALT_TOGETHER", 1)
    payees = [(1, number % 50) for number in range(200)] + [
        (2, number) for number in range(10)
    ]
    office.put(
        tables.TOTALS, *(total(run, employee_id, 5) for run, employee_id in set(payees))
    )
    office.put(
        tables.DETAIL, *detail(*((run, employee_id, {}) for run, employee_id in payees))
    )
    office.run(payroll.load_details)
    expected_keys = [run * 1000 + employee_id for run, employee_id in payees]
    assert office.rows(tables.EARNINGS, "fila", "key_quincena") == list(
        enumerate(expected_keys, start=1)
    )
    files = [
        office.files(f"*/*/table={tables.EARNINGS.name}/ctrl_idx={run}")
        for run in (1, 2)
    ]
    assert list(map(len, files)) == [4, 1]


def test_payroll_load_stages_employee_fields_for_new_hires_only(office, written):
    office.put(tables.RUNS, make_pending_run(1), make_pending_run(2))
    office.put(
        tables.EMPLOYEES,
        *(employee(employee_id, nombre="OLD") for employee_id in (1, 2, 3)),
    )
    names = {1: "OLD", 2: "CHANGED", 3: " ", 4: "HIRED"}
    accepted_roster = make_roster_cells(
        *({"id_empleado": n, "nombre": name} for n, name in names.items())
    )
    rejected_roster = make_roster_cells(
        {"id_empleado": 1, "nombre": "NO"}, {"id_empleado": 5, "nombre": "NO"}
    )
    office.put(
        tables.SHEETS,
        *sheet("first", "PLANTILLA", accepted_roster, run=1),
        *sheet("repeat", "PLANTILLA", rejected_roster, run=2),
    )
    office.put(tables.DETAIL, *detail((1, 1, {}), (2, 1, {})))
    office.run(payroll.load_payroll)
    staged_dfs = [df for df in written if "nombre" in df.columns]
    assert {
        employee_id for df in staged_dfs for employee_id in values(df, "id_empleado")
    } == {4}
    assert office.rows(tables.EMPLOYEES, "nombre") == ["HIRED", "OLD", "OLD", "OLD"]
    assert_rows(office.books.read(tables.CHANGE_LOG), "1 2 nombre OLD CHANGED")


def test_imported_cheque_is_linked_once_despite_duplicate_payments(office):
    office.put(tables.RUNS, live(1))
    office.put(tables.FEES, *[make_fee(1, 7, 5)] * 3)
    office.put(
        tables.CHEQUES, cheque(1, id_empleado=7, monto=5, fec_cheque="2024-01-20")
    )
    linked_df = office.run(cheque_book.link_imported_cheques)
    assert_rows(linked_df.select("num_cheque", "ctrl_idx", "source"), "1 1 contractor")
