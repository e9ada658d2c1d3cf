"""Tests that each stream recovers from a crash and then handles late and duplicate rows."""

import pytest
from pyspark.errors import StreamingQueryException

from paytally import codes, tables
from paytally.cli import main
from paytally.sources.warehouse import Warehouse
from paytally.streaming import movements, payroll, runner
from paytally.streaming.runner import Feed
from tests.support import (
    Stopped,
    cheque,
    make_daily_statement_cells,
    parse_date,
    make_fee,
    live,
    make_movement,
    sheet,
    make_transfer,
    values,
    write_parquet,
)


@pytest.fixture
def deliver(tmp_path):
    def write_feed_file(table: tables.Table, *rows: dict) -> Feed:
        folder = tmp_path / "feeds" / table.name
        write_parquet(folder / f"{len(list(folder.glob('*')))}.parquet", table, rows)
        return Feed(str(folder), files_per_batch=1, state_partitions=2)

    return write_feed_file


@pytest.fixture
def crash(office, monkeypatch):
    """Run a stream with a failure injected just before or after it publishes its first batch."""

    def run_with_failure(stream, *feeds: Feed, published: bool) -> None:
        original_publish = Warehouse.publish

        def failing_publish(*args, **kwargs):
            if published:
                original_publish(*args, **kwargs)
            raise Stopped

        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patcher.setattr(Warehouse, "publish", failing_publish)
            stream(office.books, *feeds)

    return run_with_failure


def test_older_event_does_not_overwrite_newer_state(office, deliver, crash):
    return_event = make_movement(2, "2024-01-09", cheque=7, codigo="874")
    feed = deliver(
        tables.MOVEMENTS,
        return_event,
        make_movement(3, "2024-01-09", cheque=0, codigo="875"),
    )
    crash(movements.track_cheques, feed, published=True)
    deliver(
        tables.MOVEMENTS,
        return_event,
        make_movement(1, "2020-01-01", cheque=7, codigo="439"),
    )
    states_df = movements.track_cheques(office.books, feed)
    assert values(states_df) == [(7, "devuelto", parse_date("2024-01-09"), 1, 1)]


def test_late_movements_update_weekly_cash_flow(office, deliver, crash, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 2)
    sunday_debit = make_movement(1, "2024-01-07", cargo=5)
    feed = deliver(
        tables.MOVEMENTS, sunday_debit, make_movement(2, "2024-01-08", abono=3)
    )
    crash(movements.track_cash_flow, feed, published=False)
    deliver(tables.MOVEMENTS, sunday_debit, make_movement(None, None, abono=1))
    assert values(movements.track_cash_flow(office.books, feed)) == [
        (parse_date("2024-01-01"), "", 2, 5, 1, -4),
        (parse_date("2024-01-08"), "", 1, 0, 3, 3),
    ]
    assert len(office.rows(movements.WEEKLY_CASH_FLOW.table)) == 2


def test_each_deposit_is_linked_once(office, deliver, crash):
    office.put(tables.RUNS, live(1, "01", codes.CONTRACTORS))
    office.put(tables.FEES, make_fee(1, 5, 40), make_fee(1, 6, 40, programme="Q"))
    first_deposit = make_movement(1, "2024-01-12", abono=40)
    feed = deliver(tables.MOVEMENTS, first_deposit)
    crash(movements.track_funding, feed, published=True)
    deliver(
        tables.MOVEMENTS,
        first_deposit,
        make_movement(2, "2024-01-02", abono=40),
        make_movement(3, None, abono=40),
    )
    funding_df = movements.track_funding(office.books, feed)
    assert values(funding_df, "nomina", "deposits", "received", "last_deposit") == [
        ("P", 2, 80, parse_date("2024-01-12"))
    ]
    assert office.rows(movements.DEPOSIT_LINKS, "movto") == [1, 2]


def test_movements_are_deduplicated_across_overlapping_statements(
    office, deliver, crash
):
    def make_statement(path: str, *rows: tuple) -> list[dict]:
        return sheet(path, "MOVIMIENTOS", make_daily_statement_cells(*rows))

    feed = deliver(
        tables.SHEETS,
        *make_statement("b", *[(None, "2024-01-02", "X", "1,200.00")] * 2),
    )
    crash(movements.ingest_statements, feed, published=True)
    overlapping_rows = make_statement(
        "a", (None, "2024-01-02", " X", 1200), (None, "2023-01-02", "X", 1200)
    )
    deliver(
        tables.SHEETS,
        *overlapping_rows,
        *sheet("c", "MOVIMIENTOS", [["TOO", "NARROW"]]),
    )
    ingested_df = movements.ingest_statements(office.books, feed)
    assert values(ingested_df, "fecha_op") == [
        parse_date("2023-01-02"),
        parse_date("2024-01-02"),
    ]
    assert office.rows(movements.REFUSED_STATEMENTS) == [("c", 725)]


def test_double_payments_are_detected_regardless_of_arrival_order(
    office, deliver, crash
):
    office.put(tables.RUNS, live(1))
    early_cheque = cheque(7, ctrl_idx=1, id_empleado=1, monto=9)
    feeds = deliver(tables.TRANSFERS, make_transfer(20, 2, 9)), deliver(
        tables.CHEQUES, early_cheque
    )
    crash(payroll.alert_double_payments, *feeds, published=True)
    deliver(
        tables.TRANSFERS,
        make_transfer(10, 1, 9, "03", real_quincena="01 "),
        make_transfer(11, 1, 8),
    )
    late_cheque = cheque(8, ctrl_idx=1, id_empleado=2, monto=9)
    deliver(
        tables.CHEQUES,
        early_cheque,
        late_cheque,
        late_cheque | {"num_cheque": 9, "estado": "cancelado"},
    )
    alerts_df = payroll.alert_double_payments(office.books, *feeds)
    assert values(alerts_df, "id", "num_cheque") == [(10, 7), (20, 8)]


def test_control_totals_accumulate_across_restart(office, deliver, crash):
    office.put(tables.CONCEPTS, {"id_concepto": 1})
    line = {"ctrl_idx": 1, "id_concepto": 1, "valor": 5}
    feed = deliver(tables.DETAIL, line | {"fila": 9, "valor1": 2})
    crash(payroll.track_control_totals, feed, published=True)
    deliver(tables.DETAIL, line | {"fila": 3, "id_concepto1": 4})
    assert values(payroll.track_control_totals(office.books, feed)) == [
        (1, "deduction", None, 1, 2, 9, False),
        (1, "deduction", 4, 1, 0, 3, True),
        (1, "earning", 1, 2, 10, 3, False),
    ]


def test_stream_runs_from_cli_and_restores_session_config(office, deliver):
    feed = deliver(
        tables.MOVEMENTS, make_movement(1, "2024-01-09", cheque=7, codigo="875")
    )
    dir_args = ["--data-dir", office.data_dir, "--store-dir", office.store_dir]
    main(
        [
            "track_cheques",
            *dir_args,
            "--movements",
            feed.folder,
            "--state-partitions",
            "1",
        ],
        office.spark,
    )
    assert values(movements.CHEQUE_STATES.read(office.books), "estado") == ["cobrado"]
    assert office.spark.conf.get("spark.sql.shuffle.partitions") == "8"
