"""Prepare the warehouse changes for each kind of bank or cheque file without publishing them."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from paytally import tables
from paytally.operators import cheques, statements, transfers
from paytally.operators.calendar import PERIOD_KEYS
from paytally.operators.ordering import number_rows
from paytally.operators.payments import with_paid_period
from paytally.operators.runs import find_live_runs, collect_run_ids
from paytally.operators.sheet_checks import check_required_headers, check_widths
from paytally.operators.sheets import (
    CHEQUE_LISTING,
    CHEQUE_REGISTER,
    Layout,
    filter_by_layout,
)
from paytally.plans.bookkeeping import append_warnings
from paytally.plans.summaries import Summary, get_batch_summaries
from paytally.scratch import materialize
from paytally.session import run_concurrently
from paytally.sources.warehouse import Append, Change, Warehouse, StagedWrite


class FileLoad(NamedTuple):
    outcomes: DataFrame
    """`ruta`, `codigoerror` and `rows_loaded` of each file."""

    rows: DataFrame
    """The new rows loaded from the files."""

    changes: list[Change]


def prepare_transfer_load(
    books: Warehouse, sheets: DataFrame, file_periods: DataFrame
) -> FileLoad:
    """Validate transfer files and prepare the changes that load the accepted ones.

    `file_periods` holds each file's `ruta`, period and paid period (`real_quincena`, nullable).
    """
    employees = books.read(tables.EMPLOYEES)
    runs = find_live_runs(books.read(tables.RUNS))
    matched, (summary, next_batch_id, next_transfer_id), period_run_ids = (
        run_concurrently(
            books.spark,
            lambda: materialize(
                transfers.match_transfers(
                    transfers.parse_transfer_rows(sheets), employees
                )
            ),
            lambda: _get_batch_summary_and_next_ids(books),
            lambda: collect_run_ids(runs.join(file_periods, PERIOD_KEYS, "left_semi")),
        )
    )
    runs_with_totals = runs.join(
        books.read(tables.TOTALS, period_run_ids).select("ctrl_idx").distinct(),
        "ctrl_idx",
    )
    incoming_files = materialize(
        transfers.describe_files(file_periods, sheets, matched)
    )
    # Read stored transfers only for batches that an incoming file might duplicate.
    similar_batches = transfers.find_similar_batches(incoming_files, summary.rows)
    pruned_transfers = books.read(
        tables.TRANSFERS, tables.TRANSFERS.slicing.of(similar_batches)
    )
    duplicate_candidates = pruned_transfers.join(
        similar_batches, "ctrl_id", "left_semi"
    )
    validated_files = transfers.check_transfer_files(
        incoming_files, runs_with_totals, summary.rows, duplicate_candidates, employees
    )
    files = transfers.reject_duplicate_files(materialize(validated_files))
    batches = number_rows(
        files.filter("codigoerror = 0"), ["ruta"], "ctrl_id", next_batch_id
    )

    def write_transfers() -> StagedWrite:
        rows = transfers.batch_transfers(matched, batches, next_transfer_id)
        return books.write(Append(tables.TRANSFERS, rows, clustered=True))

    staged, paid_run_ids = run_concurrently(
        books.spark,
        write_transfers,
        lambda: collect_run_ids(
            runs.join(with_paid_period(batches), PERIOD_KEYS, "left_semi")
        ),
    )
    # Rewrite only the runs in the paid periods, with their paid-by-transfer flags set.
    totals, fees = transfers.mark_paid_by_transfer(
        books.read_as_stored(tables.TOTALS, paid_run_ids),
        books.read_as_stored(tables.FEES, paid_run_ids),
        runs,
        with_paid_period(staged.rows),
        employees,
    )
    changes = [
        staged,
        Append(
            tables.TRANSFER_BATCHES, batches.select(*tables.TRANSFER_BATCHES.columns)
        ),
        *summary.changes,
        Append(tables.BATCH_SUMMARIES, transfers.summarize_batches(staged.rows)),
    ]
    if paid_run_ids:
        changes += [
            Append(tables.TOTALS, totals, paid_run_ids),
            Append(tables.FEES, fees, paid_run_ids),
        ]
    rows_loaded_expr = (
        "IF(codigoerror = 0, total_empleados + total_no_emp, 0) AS rows_loaded"
    )
    return FileLoad(
        files.selectExpr("ruta", "codigoerror", rows_loaded_expr), staged.rows, changes
    )


def get_new_daily_movements(
    books: Warehouse, sheets: DataFrame, by_date: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return each daily statement's validation result, and the new movements from valid ones."""
    validation_results = materialize(statements.validate_daily_statements(sheets))
    movements = materialize(
        statements.normalize_daily_movements(
            statements.parse_daily_movements(sheets, validation_results)
        )
    )
    return validation_results, _exclude_existing_movements(
        books, movements, statements.get_value_date_windows(movements), by_date
    )


def prepare_movement_load(
    books: Warehouse, validation_results: DataFrame, new_movements: DataFrame
) -> FileLoad:
    """Stage the movements from `get_new_daily_movements` and the resulting cheque state updates."""
    staged = books.write(Append(tables.MOVEMENTS, new_movements))
    cheque_updates = build_cheque_state_updates(
        books, cheques.get_latest_events(cheques.extract_cheque_events(staged.rows))
    )
    return FileLoad(
        statements.reject_files_without_new_rows(validation_results, staged.rows),
        staged.rows,
        [staged, *cheque_updates],
    )


def build_cheque_state_updates(books: Warehouse, events: DataFrame) -> list[Append]:
    """Build cheque state updates from the output of `get_latest_events`.

    Only month partitions that contain a state change are rewritten.
    """
    cheque_states = cheques.with_event_state(books.read(tables.CHEQUES), events)
    changed_cheques = cheque_states.filter("estado IS DISTINCT FROM previous_estado")
    update_status = partial(cheques.update_cheque_status, events=events)
    return books.revise(tables.CHEQUES, changed_cheques, update_status)


def daily_statements(
    books: Warehouse, sheets: DataFrame, by_date: bool = False
) -> FileLoad:
    return prepare_movement_load(
        books, *get_new_daily_movements(books, sheets, by_date)
    )


def monthly_statements(
    books: Warehouse, sheets: DataFrame, by_date: bool = False
) -> FileLoad:
    lines = materialize(statements.parse_monthly_lines(sheets))
    movements = statements.extract_monthly_movements(lines)
    new_movements = _exclude_existing_movements(
        books, movements, statements.get_month_windows(movements), by_date
    )
    staged = books.write(
        Append(tables.MOVEMENTS, statements.assemble_movements(new_movements, lines))
    )
    zeroed_amounts = Append(
        tables.ZEROED_AMOUNTS, statements.find_unparseable_amounts(lines, staged.rows)
    )
    incoming_files = lines.selectExpr("ruta", "0 AS codigoerror").distinct()
    return FileLoad(
        statements.reject_files_without_new_rows(incoming_files, staged.rows),
        staged.rows,
        [staged, zeroed_amounts],
    )


def cheque_registers(books: Warehouse, sheets: DataFrame) -> FileLoad:
    rows = materialize(cheques.parse_register_rows(sheets))
    incoming_cheques = cheques.extract_register_cheques(rows)
    months = tables.CHEQUES.slicing.spanned(
        incoming_cheques, "fec_cheque", "fec_cheque"
    )
    new_cheques = cheques.filter_new_cheques(
        incoming_cheques, books.read(tables.CHEQUES, months)
    )
    staged = books.write(Append(tables.CHEQUES, new_cheques))
    warnings = check_widths(sheets, CHEQUE_REGISTER).unionByName(
        cheques.find_incomplete_cheques(rows)
    )
    outcomes = _build_accepted_outcomes(sheets, CHEQUE_REGISTER, staged.rows)
    return FileLoad(outcomes, staged.rows, [staged, append_warnings(books, warnings)])


def cheque_listings(books: Warehouse, sheets: DataFrame) -> FileLoad:
    staged = books.write(
        Append(tables.CHEQUE_LISTINGS, cheques.clean_cheque_listings(sheets))
    )
    missing_headers = check_required_headers(
        sheets, CHEQUE_LISTING, [cheques.NAME_HEADER]
    )
    outcomes = _build_accepted_outcomes(sheets, CHEQUE_LISTING, staged.rows)
    return FileLoad(
        outcomes, staged.rows, [staged, append_warnings(books, missing_headers)]
    )


def _get_batch_summary_and_next_ids(books: Warehouse) -> tuple[Summary, int, int]:
    """Return the summary of stored transfers, the next batch id and the next transfer id."""
    summary = get_batch_summaries(books)
    batch_ids = books.read(tables.TRANSFER_BATCHES).selectExpr("ctrl_id", "NULL")
    used_ids = summary.rows.select("ctrl_id", "last_id").union(batch_ids)
    return (
        summary,
        *used_ids.selectExpr(
            "nvl(max(ctrl_id), 0) + 1", "nvl(max(last_id), 0) + 1"
        ).first(),
    )


def _exclude_existing_movements(
    books: Warehouse, incoming_movements: DataFrame, windows: DataFrame, by_date: bool
) -> DataFrame:
    months = tables.MOVEMENTS.slicing.spanned(windows, "first_day", "last_day")
    return statements.filter_new_movements(
        incoming_movements, books.read(tables.MOVEMENTS, months), windows, by_date
    )


def _build_accepted_outcomes(
    sheets: DataFrame, layout: Layout, loaded_rows: DataFrame
) -> DataFrame:
    incoming_files = (
        filter_by_layout(sheets, layout)
        .selectExpr("ruta", "0 AS codigoerror")
        .distinct()
    )
    return statements.with_rows_loaded(incoming_files, loaded_rows)
