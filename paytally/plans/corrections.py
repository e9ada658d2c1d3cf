"""Correction jobs for data that was loaded in error or under the wrong period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paytally import tables
from paytally.operators import cancellation, paid_periods
from paytally.operators.calendar import PERIOD_KEYS, filter_by_periods
from paytally.operators.payments import with_paid_period, join_run_facts, union_payees
from paytally.operators.runs import find_live_runs, filter_by_runs, collect_run_ids
from paytally.scratch import materialize
from paytally.session import run_concurrently
from paytally.sources.warehouse import Append, Replace, Warehouse


def cancel_runs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    reason: int,
    runs: Sequence[int] | None = None,
    year: int | None = None,
    periods: Sequence[str] | None = None,
    run_types: Sequence[str] | None = None,
) -> DataFrame:
    """Cancel live runs, unlink their deposits and void their uncashed cheques.

    Runs are selected by id or type, optionally filtered by year and periods. Their payee rows are
    retained, and `reason` is recorded as their code. Returns one row per action. Cashed cheques,
    and transfers that match no remaining run, are also appended to `payments_to_recover`.
    """
    if runs is None and run_types is None:
        raise ValueError("name the runs to cancel, by id or by type")
    warehouse = Warehouse(spark, data_dir, store_dir)
    all_runs = warehouse.read(tables.RUNS)
    movements = warehouse.read(tables.MOVEMENTS)
    selected_runs = find_live_runs(all_runs, year, periods)
    if run_types is not None:
        selected_runs = selected_runs.filter(col("run_type").isin(*run_types))
    run_ids = collect_run_ids(
        selected_runs if runs is None else filter_by_runs(selected_runs, runs)
    )
    # A transfer can only be matched to another run in the same period.
    same_period_runs = find_live_runs(all_runs).join(
        filter_by_runs(selected_runs, run_ids), PERIOD_KEYS, "left_semi"
    )
    payees = filter_by_runs(
        union_payees(warehouse.read(tables.TOTALS), warehouse.read(tables.FEES)),
        collect_run_ids(same_period_runs),
    )
    cheques = filter_by_runs(warehouse.read(tables.CHEQUES), run_ids)
    transfers = filter_by_periods(
        with_paid_period(warehouse.read(tables.TRANSFERS)), same_period_runs
    )
    actions, movement_updates, cheque_updates = run_concurrently(
        spark,
        lambda: materialize(
            cancellation.list_actions(
                same_period_runs,
                run_ids,
                join_run_facts(payees, same_period_runs),
                movements,
                cheques,
                transfers,
            )
        ),
        lambda: warehouse.revise(
            tables.MOVEMENTS,
            cancellation.get_linked_movements(movements, run_ids),
            lambda stored: cancellation.unlink_deposits(stored, run_ids),
        ),
        lambda: warehouse.revise(
            tables.CHEQUES,
            cheques,
            lambda stored: cancellation.void_uncashed_cheques(
                stored, movements, run_ids
            ),
        ),
    )
    if run_ids:
        updated_runs = cancellation.cancel(
            warehouse.read_as_stored(tables.RUNS), run_ids, reason, datetime.now(UTC)
        )
        recoveries = actions.filter(col("action").isin(*cancellation.RECOVERY_ACTIONS))
        warehouse.publish(
            Replace(tables.RUNS, updated_runs),
            *movement_updates,
            *cheque_updates,
            Append(tables.RECOVERIES, recoveries),
        )
    return actions


def assign_paid_periods(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each transfer to the run it paid and backfill missing paid periods.

    A late transfer is attributed to the period it settles, so the payee is not also issued a
    cheque. Existing paid periods are preserved, with any mismatch flagged in `conflict`.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    payees = union_payees(warehouse.read(tables.TOTALS), warehouse.read(tables.FEES))
    payments_due = join_run_facts(payees, find_live_runs(warehouse.read(tables.RUNS)))
    assignments = materialize(
        paid_periods.assign(warehouse.read(tables.TRANSFERS), payments_due)
    )
    to_backfill = assignments.filter(
        "real_quincena IS NULL AND paid_quincena IS NOT NULL"
    )
    warehouse.publish(
        *warehouse.revise(
            tables.TRANSFERS,
            to_backfill,
            lambda stored: paid_periods.backfill_paid_periods(stored, to_backfill),
        )
    )
    return assignments.select(
        "id", "ctrl_idx", "source", "paid_quincena", "status", "conflict"
    )
