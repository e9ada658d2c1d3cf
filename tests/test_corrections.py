from collections import defaultdict
from random import Random

import pytest

from paytally import codes, tables
from paytally.operators.payments import join_run_facts, union_payees
from paytally.operators.runs import find_live_runs
from paytally.plans import corrections, corrections_sql, reports
from tests.support import (
    JobHarness,
    Stopped,
    assert_matches_sql,
    assert_rows,
    cheque,
    make_fee,
    live,
    make_movement,
    total,
    make_transfer,
    values,
)


def test_cancel_runs_is_atomic_and_idempotent(office, stop_publication):
    office.put(
        tables.RUNS,
        live(1, paid="2024-01-15"),
        live(2, "01", codes.OFF_CYCLE, "2024-02-01"),
    )
    office.put(
        tables.TOTALS, total(1, 1, 10), total(2, 1, 10), total(2, 2, 20), total(2, 0, 5)
    )
    transfers = [
        make_transfer(1, 1, 10),
        make_transfer(2, 2, 20, "02", real_quincena="01"),
        make_transfer(3, 0, 5),
    ]
    office.put(tables.TRANSFERS, *transfers)
    cheque_states = {1: "creado", 2: "cobrado", 3: "cobrado", 4: None, 5: "cancelado"}
    issued_cheques = (
        cheque(number, ctrl_idx=2, estado=state, monto=1)
        for number, state in cheque_states.items()
    )
    office.put(tables.CHEQUES, *issued_cheques, cheque(6, ctrl_idx=1))
    office.put(
        tables.MOVEMENTS,
        *(
            make_movement(
                run_id, "2024-01-15", abono=35, ctrl_idx=run_id, nombre_nomina="X "
            )
            for run_id in (1, 2)
        ),
        make_movement(3, "2024-01-20", cheque=1, codigo="875"),
        *(make_movement(4, None, cheque=2, codigo=code) for code in ("874", "875")),
    )
    office.run(reports.monthly_payment_report)
    with pytest.raises(ValueError):
        office.run(corrections.cancel_runs, reason=716)
    stop_publication()
    with pytest.raises(Stopped):
        office.run(corrections.cancel_runs, runs=[2], reason=716)

    assert_rows(
        office.run(corrections.cancel_runs, runs=[2], reason=716),
        *[
            "2 cancel_run - - 35",
            "2 unlink_deposit 2 - 35",
            "2 recover_transfer 2 2 20",
        ],
        *["2 recover_cheque 1 0 1", "2 void_cheque 2 0 1"],
        *["2 recover_cheque 3 0 1", "2 void_cheque 4 0 1"],
    )
    assert office.run(corrections.cancel_runs, runs=[2], reason=700).isEmpty()
    assert office.rows(tables.RUNS, "reg_cancelado", "codigoerror") == [
        (False, None),
        (True, 716),
    ]
    cheques = office.rows(tables.CHEQUES, "num_cheque", "left(estado, 3)")
    assert [state for _, state in cheques] == ["cre", "can", "cob", "can", "can", "cre"]
    run_links = office.rows(tables.MOVEMENTS, "movto", "ctrl_idx", "nombre_nomina")
    assert run_links[:2] == [(1, 1, "X "), (2, 0, None)] and len(run_links) == 5
    assert (
        len(office.rows(tables.RECOVERIES)) == 3
        and len(office.rows(tables.TOTALS)) == 4
    )

    office.run(reports.monthly_payment_report)
    february_path = office.books.output("monthly_payment_report/2024-02")
    assert office.spark.read.csv(february_path, header=True).isEmpty()


def test_cancel_runs_matches_reference_sql(sample):
    run_types = [codes.OFF_CYCLE, codes.CONTRACTORS]
    actions_df = sample.run(corrections.cancel_runs, run_types=run_types, reason=716)
    assert_matches_sql(
        actions_df,
        corrections_sql.OFF_CYCLE_AND_CONTRACTOR_CANCELLATION,
        sample.data_dir,
    )


def assert_paid_periods_assigned_sequentially(office: JobHarness) -> None:
    warehouse = office.books
    unmatched_by_key = defaultdict(list)
    expected = []
    payees_df = union_payees(warehouse.read(tables.TOTALS), warehouse.read(tables.FEES))
    for row in join_run_facts(
        payees_df, find_live_runs(warehouse.read(tables.RUNS))
    ).collect():
        unmatched_by_key[row.id_empleado, row.anio, row.liquido].append(row)
    for transfer in (
        warehouse.read(tables.TRANSFERS).orderBy("quincena", "id").collect()
    ):
        candidates = (
            unmatched_by_key[transfer.id_empleado, transfer.anio, transfer.monto]
            if transfer.id_empleado
            else []
        )
        eligible = [row for row in candidates if row.quincena <= transfer.quincena]
        if not eligible:
            expected.append(
                (transfer.id, None, None, "unexplained", False, transfer.real_quincena)
            )
            continue
        row = max(eligible, key=lambda row: (row.quincena, row.source, -row.ctrl_idx))
        candidates.remove(row)
        status = "on_time" if row.quincena == transfer.quincena else "late"
        stored = transfer.real_quincena or row.quincena
        expected.append(
            (
                transfer.id,
                row.ctrl_idx,
                row.source,
                status,
                stored != row.quincena,
                stored,
            )
        )
    for _ in range(2):
        result_df = office.run(corrections.assign_paid_periods).drop("paid_quincena")
        stored = office.books.read(tables.TRANSFERS).select("id", "real_quincena")
        assert values(result_df.join(stored, "id", "full")) == sorted(expected)


def test_assign_paid_periods_on_sample_data(sample):
    assert_paid_periods_assigned_sequentially(sample)


def test_assign_paid_periods_with_many_duplicate_keys(office, many_blocks):
    rng = Random(5)
    periods = ["01", "02", "03", "04", "05", "06"]
    payee_ids = range(9)
    office.put(
        tables.RUNS, *(live(run_id, rng.choice(periods)) for run_id in range(12))
    )
    office.put(
        tables.TOTALS,
        *(total(rng.randrange(13), rng.choice(payee_ids), 5) for _ in range(70)),
    )
    office.put(
        tables.FEES,
        *(make_fee(rng.randrange(12), rng.choice(payee_ids), 5) for _ in range(70)),
    )
    office.put(
        tables.TRANSFERS,
        *(
            make_transfer(n, rng.choice([None, *payee_ids]), 5, rng.choice(periods))
            | {"real_quincena": rng.choice([None, None, "02"])}
            for n in range(150)
        ),
    )
    assert_paid_periods_assigned_sequentially(office)
