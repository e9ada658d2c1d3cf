"""End-to-end backfill of the payroll cycle, from pending files to reports."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, nvl

from paytally import tables
from paytally.operators import sheets as layouts
from paytally.operators.calendar import PERIOD_KEYS, format_period
from paytally.operators.file_periods import infer_file_periods
from paytally.operators.runs import PENDING, find_runs, collect_run_ids
from paytally.plans import audits, bank, cheque_book, payroll, reconciliation, reports
from paytally.scratch import temporary_stages
from paytally.sources.warehouse import Append, Replace, Warehouse

# Snapshot of a backfill's inputs: pending files with their layout, and pending runs.
BACKLOG = tables.Table(
    "backlog",
    {
        "ruta": "string",
        "hoja": "string",
        "anio": "int",
        "quincena": "string",
        "ctrl_idx": "bigint",
    },
)

# Sorts after every real period, so that files without one come last.
_NO_PERIOD = "undated"
_STATE = ("carga_completa", "reg_cancelado")

Step = Callable[[SparkSession, str, str], DataFrame]


def replay_full_cycle(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    name: str = "backfill",
) -> DataFrame:
    """Load pending input in period order, issue cheques, reconcile, report and close the periods.

    Payrolls and transfers are loaded period by period, since each depends on employee updates
    from earlier loads. All cheque registers are imported before any cheque is issued, to avoid
    duplicate cheque numbers and duplicate payments. Statements are loaded last, ordered by the
    dates they cover. The pending input is partitioned up front, so each step reads only its own
    partitions instead of rescanning all staged rows.

    Completed steps are checkpointed under `name`: reusing a name resumes that backfill, and a new
    name starts a new one. Returns `audits.period_close` with run and file counts per period.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    store_dir = warehouse.store.uri
    if not warehouse.has_batch(name):
        warehouse.publish(
            Replace(BACKLOG, _build_backlog(warehouse)),
            *_partition_input_tables(warehouse),
            batch=name,
        )
    for step_name, step in _plan_steps(warehouse.read(BACKLOG)):
        checkpoint = f"{name}/{step_name}"
        if not warehouse.has_batch(checkpoint):
            # Steps are idempotent, so a failure between a step and its checkpoint is safe.
            with temporary_stages(spark):
                step(spark, data_dir, store_dir)
            warehouse = Warehouse(spark, data_dir, store_dir)
            warehouse.publish(batch=checkpoint)
    close_report = audits.period_close(spark, data_dir, store_dir)
    return close_report.join(
        _summarize_progress(warehouse), PERIOD_KEYS, "left"
    ).fillna(0)


def _build_backlog(warehouse: Warehouse) -> DataFrame:
    pending_sheets = warehouse.read(tables.SHEETS).join(
        warehouse.read(tables.FILE_LOG), "ruta", "left_anti"
    )
    pending_runs = find_runs(warehouse.read(tables.RUNS), PENDING).selectExpr(
        f"'{layouts.ROSTER.sheet}' AS hoja", *PERIOD_KEYS, "ctrl_idx"
    )
    files = infer_file_periods(pending_sheets, warehouse.read(tables.CALENDAR))
    return files.unionByName(pending_runs, allowMissingColumns=True)


def _partition_input_tables(warehouse: Warehouse) -> list[Append]:
    run_ids = collect_run_ids(find_runs(warehouse.read(tables.RUNS), PENDING))
    sheet_partitions = tables.SHEETS.slicing.needed(tables.BANK_SHEETS, run_ids)
    return [
        *warehouse.partition(tables.SHEETS, sheet_partitions),
        *warehouse.partition(tables.DETAIL, run_ids),
    ]


def _plan_steps(backlog: DataFrame) -> Iterator[tuple[str, Step]]:
    yield from _plan_period_loads(
        backlog.withColumn("period", nvl(format_period(), lit(_NO_PERIOD)))
    )
    yield "registers", cheque_book.import_cheques
    yield "cheques", partial(cheque_book.issue_cheques, link_imported=True)
    # Load daily statements first, since only their new movements update cheque states.
    yield "daily statements", partial(bank.load_short_statement, by_date=True)
    yield "monthly statements", partial(bank.load_long_statement, by_date=True)
    yield "reconcile", reconciliation.reconcile_deposits
    yield "report", reports.monthly_payment_report


def _plan_period_loads(backlog: DataFrame) -> Iterator[tuple[str, Step]]:
    """Yield load steps in period order, with each period's payrolls before its transfers.

    A load processes runs in id order and files in path order. When that matches period order,
    consecutive loads of the same kind are merged into one step with the same result.
    """
    loads = (
        layouts.filter_by_layout(backlog, layouts.ROSTER, layouts.TRANSFERS)
        .groupBy("period", isnull("ctrl_idx").alias("is_transfer"))
        .agg(expr("min(ctrl_idx) AS first_run"), expr("max(ctrl_idx) AS last_run"))
    )
    for load, next_load in pairwise([*sorted(loads.collect()), None]):
        same_kind = next_load and next_load.is_transfer == load.is_transfer
        if same_kind and (load.is_transfer or load.last_run < next_load.first_run):
            continue
        if load.is_transfer:
            files = backlog.filter(col("period") <= load.period)
            yield f"{load.period}/transfers", partial(bank.load_transfers, files=files)
        else:
            yield f"{load.period}/payroll", partial(
                payroll.load_payroll, through=load.period
            )


def _summarize_progress(warehouse: Warehouse) -> DataFrame:
    """Count live and cancelled runs, and loaded and rejected backlog files, per period."""
    runs = warehouse.read(tables.RUNS).selectExpr(
        *PERIOD_KEYS, "true AS is_run", *_STATE
    )
    files = (
        warehouse.read(BACKLOG)
        .join(warehouse.read(tables.FILE_LOG).select("ruta", *_STATE), "ruta")
        .selectExpr(*PERIOD_KEYS, "false AS is_run", *_STATE)
    )
    return (
        runs.unionByName(files)
        .groupBy(*PERIOD_KEYS)
        .agg(
            expr(
                "count_if(is_run AND carga_completa AND NOT reg_cancelado) AS runs_live"
            ),
            expr("count_if(is_run AND reg_cancelado) AS runs_cancelled"),
            expr("count_if(NOT is_run AND carga_completa) AS files_loaded"),
            expr("count_if(NOT is_run AND reg_cancelado) AS files_refused"),
        )
    )
